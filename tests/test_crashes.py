"""Price crashes and the orders around them against plain versions, over whole test tables."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from paths import data_root
from ticklake import schema
from ticklake.operators import crashes, decode
from ticklake.operators.candles import upsert_candles
from ticklake.session import written_once
from ticklake.sources.tables import Tables

WINDOW = timedelta(seconds=300)
SHARE = Decimal("0.95")


def plain_crashes(candles):
    by_symbol, out = defaultdict(list), {}
    for c in candles:
        by_symbol[c["symbol"]].append(c)
    for symbol, rows in by_symbol.items():
        rows.sort(key=lambda c: c["ts_bucket"])
        groups, first = [], 0
        for i, c in enumerate(rows):
            while rows[first]["ts_bucket"] < c["ts_bucket"] - WINDOW:
                first += 1
            peak = max((r["high"] for r in rows[first:i]), default=0)
            if peak > 0 and c["low"] <= SHARE * peak:
                if not groups or c["ts_bucket"] - groups[-1][-1][0] > WINDOW:
                    groups.append([])
                groups[-1].append((c["ts_bucket"], c["low"], peak))
        for g in groups:
            trough, at = min((low, ts) for ts, low, _ in g)
            peak = max(p for ts, _, p in g if ts <= at)
            recovered = next((c["ts_bucket"] for c in rows if c["ts_bucket"] > at and c["close"] > SHARE * peak), None)
            out[symbol, g[0][0]] = (g[-1][0], peak, trough, at, float(peak - trough) / float(peak), recovered)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crashes_and_their_orders_equal_plain_versions(spark, folder):
    tables = Tables(spark, str(data_root() / folder)) if (data_root() / folder).exists() else pytest.skip("no such tables")
    accepted = written_once(decode.decode_feed(tables.feed()), "accepted")
    candles = written_once(upsert_candles(tables.candles(), accepted), "candles")
    found = written_once(crashes.price_crashes(candles), "crashes")
    expected = plain_crashes(candles.collect())
    got = {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()}
    assert got == {k: (v[0], v[1], v[2], v[3], pytest.approx(v[4]), v[5]) for k, v in expected.items()} and got

    ticks = defaultdict(list)
    for t in tables.ticks().unionByName(accepted).collect():
        ticks[t["symbol"]].append(t)
    flow = {tuple(r)[:3]: tuple(r)[3:] for r in crashes.crash_order_flow(found, tables.ticks().unionByName(accepted)).collect()}
    assert len(flow) == 2 * len(expected)
    for (symbol, start), crash in expected.items():
        for phase, begin, end in (("before", start - WINDOW, start), ("during", start, crash[0] + timedelta(seconds=1))):
            own = [t for t in ticks[symbol] if begin <= t["ts"] < end]
            n = [sum(t["order_type"] == k for t in own) for k in ("CANCEL", "LIMIT", "MARKET")]
            volumes = [sum(t["size"] for t in own if t["order_type"] != "CANCEL" and t["side"] == s) for s in ("BUY", "SELL")]
            assert flow[symbol, start, phase] == (len(own), *n, n[0] / len(own) if own else 0.0, *volumes)


def test_crashes_across_hours_and_days(spark):
    at = lambda seconds: datetime(2026, 3, 9, 23, 59, 0, tzinfo=timezone.utc) + timedelta(seconds=seconds)
    made = lambda seconds, price, symbol="AAA": (at(seconds), symbol, *[Decimal(price)] * 4, 1, 1)
    rows = [made(0, 100), made(90, 95), made(390, 90), made(391, 96), made(3 * 86_400, "95.0001"), made(0, 0, "ZERO"), made(5, -1, "ZERO")]
    rows += [made(0, 100, "SLOW"), made(301, 50, "SLOW"), made(601, "47.5", "SLOW")]
    candles = spark.createDataFrame(rows, schema.CANDLE)
    found = {r["symbol"]: r for r in crashes.price_crashes(candles).collect()}
    assert set(found) == {"AAA", "SLOW"}
    # The second fall is 5% below the first one's price, 300 seconds later: one crash, from the first peak.
    aaa = found["AAA"].asDict()
    expected = {tuple([k[0]]): (k[1], *v) for k, v in plain_crashes(candles.collect()).items()}
    assert (aaa["started_at"], aaa["ended_at"], aaa["peak"], aaa["trough"], aaa["trough_at"], pytest.approx(aaa["fall"]), aaa["recovered_at"]) == expected[("AAA",)]
    assert crashes.price_crashes(candles.limit(0)).count() == 0
