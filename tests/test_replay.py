"""The replayed feed against exact fractions, over whole test tables."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from paths import data_root
from ticklake import schema
from ticklake.operators import decode
from ticklake.operators.replay import on_course, replay_ticks
from ticklake.plans.stream_jobs import crash_replay
from ticklake.sources.tables import Tables

#: Minutes of the UTC day, and the price as a share of the opening one.
POINTS = [(0, "1"), (810, "1"), (1112, "0.97"), (1122, "0.96"), (1127, "0.908"), (1147, "0.965"), (1200, "0.968"), (1440, "0.968")]


def plain_price(price, ts):
    minutes = Fraction((ts - ts.replace(hour=0, minute=0, second=0, microsecond=0)) // timedelta(microseconds=1), 60_000_000)
    for (a, low), (b, high) in zip(POINTS, POINTS[1:]):
        if a <= minutes < b:
            exact = Fraction(price) * (Fraction(low) + (Fraction(high) - Fraction(low)) * (minutes - a) / (b - a))
            return max(Decimal(1), Decimal((exact * 10_000 + Fraction(1, 2)).__floor__()) / 10_000)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_equals_exact_fractions(spark, folder):
    tables = str(data_root() / folder)
    ticks = Tables(spark, tables).ticks()
    micros = F.unix_micros("ts").alias("us")
    expected = sorted(ticks.select(micros, "seq", "symbol", "side", "price", "size", "order_type").collect(), key=lambda r: (r["us"], r["seq"]))
    feed = crash_replay(spark, tables)
    found = sorted(feed.collect())
    assert [r["seq"] for r in found] == list(range(1, len(expected) + 1))
    for old, (seq, value) in zip(expected, found):
        ts = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=old["us"])
        new = json.loads(value, parse_float=Decimal)
        assert new == {
            "ts": f"{ts:%Y-%m-%dT%H:%M:%S.%f}0Z", "symbol": old["symbol"], "side": old["side"], "price": plain_price(old["price"], ts),
            "size": old["size"], "order_type": old["order_type"], "order_id": f"O{seq:010d}"}
    messages = feed.select("seq", F.lit(0).cast("long").alias("batch_id"), F.current_timestamp().alias("received_at"), F.lit(False).alias("redelivered"), F.col("value").cast("binary").alias("value"))
    assert decode.decode_feed(messages).count() == len(expected)


def test_prices_at_the_points_of_the_course_and_at_both_limits(spark):
    times = ["00:00:00", "13:29:59.999999", "18:32:00", "18:42:00", "18:47:00", "18:46:59.999999", "19:07:00", "20:00:00", "23:59:59.999999"]
    prices = ["99999999.9999", "1.0000", "0.5000", "-3.0000", "100.0125"]
    rows = [(datetime.fromisoformat(f"1969-12-30T{t}+00:00"), Decimal(p)) for t in times for p in prices]
    made = spark.createDataFrame(rows, "ts timestamp, price decimal(12,4)")
    found = made.select(on_course(F.col("price"), F.col("ts"))).collect()
    assert [r[0] for r in found] == [plain_price(p, ts) for ts, p in rows]


def test_an_empty_table_gives_no_messages(spark):
    assert replay_ticks(spark.createDataFrame([], schema.TICK)).count() == 0
