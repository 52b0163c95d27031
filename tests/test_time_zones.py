"""Results do not depend on the session time zone: buckets, dates and texts are UTC."""

from __future__ import annotations

import pytest

from compare import normalize
from ticklake.plans import jobs

ZONE_SENSITIVE = [
    "tick_buckets",
    "candles_event_time",
    "candles_1m",
    "rollup_candles_1m",
    "daily_ohlcv",
    "tick_stats_by_symbol",
    "order_type_counts_per_minute",
    "ticks_candles_reconciliation",
    "decode_feed",
    "parse_event_time",
    "encode_ticks",
    "symbol_lookback",
    "market_snapshot",
    "answer_snapshot_requests",
    "cancel_to_fill_ratio_5s",
    "spoofing_alert_seconds",
]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_same_result_in_another_session_zone(spark, sf001, name):
    utc = normalize(getattr(jobs, name)(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = normalize(getattr(jobs, name)(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
