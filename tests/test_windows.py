"""Windowed operators: blocked running maxima, rolling z-scores and spoofing alerts."""

from __future__ import annotations

import random

import pytest


def test_zscore_window_reaches_into_the_previous_day(spark):
    from datetime import datetime, timezone
    from decimal import Decimal

    from ticklake import schema
    from ticklake.operators.spoofing import order_size_zscore

    def tick(seq, day, h, m, s, size):
        ts = datetime(2026, 3, day, h, m, s, tzinfo=timezone.utc)
        return (seq, 0, ts, "QXR", "BUY", Decimal("100.0000"), size, "LIMIT", f"O{seq:010d}")

    # Made-up ticks on both sides of midnight.
    rows = [tick(1, 9, 23, 58, 30, 10), tick(2, 9, 23, 59, 10, 30), tick(3, 9, 23, 59, 50, 20),
            tick(4, 10, 0, 0, 20, 50), tick(5, 10, 0, 6, 0, 40)]
    got = {r.seq: r for r in order_size_zscore(spark.createDataFrame(rows, schema.TICK), 300).collect()}
    assert got[4].window_ticks == 3 and got[4].mean_size == pytest.approx(20.0)
    assert got[4].zscore == pytest.approx((50 - 20) / (200 / 3) ** 0.5)
    assert got[5].window_ticks == 0 and got[5].zscore is None


def test_spoofing_alert_on_large_limits_followed_by_cancels(spark):
    from datetime import datetime, timedelta, timezone
    from decimal import Decimal

    from ticklake import schema
    from ticklake.operators.spoofing import spoofing_alerts

    start = datetime(2026, 3, 10, 15, 0, 0, tzinfo=timezone.utc)
    rows, seq = [], 0

    def add(offset_s, size, order_type, symbol="QXR"):
        nonlocal seq
        seq += 1
        ts = start + timedelta(seconds=offset_s)
        rows.append((seq, 0, ts, symbol, "BUY", Decimal("100.0000"), size, order_type, f"O{seq:010d}"))

    # Made-up order flow: two minutes of small orders, then a burst of three
    # very large limits at 120 s and three cancels within the next five seconds.
    for i in range(120):
        add(i, 10 + i % 5, "LIMIT")
        add(i + 0.5, 10 + (i * 3) % 5, "LIMIT", "AAA")
    for k in range(3):
        add(120 + k / 10, 5000, "LIMIT")
    for k in range(3):
        add(122 + k, 5000, "CANCEL")
    alerts = spoofing_alerts(spark.createDataFrame(rows, schema.TICK)).collect()
    assert [(a.symbol, a.alert_second.replace(tzinfo=None), a.large_orders, a.cancels_after) for a in alerts] == [
        ("QXR", datetime(2026, 3, 10, 15, 2, 0), 3, 3)
    ]
