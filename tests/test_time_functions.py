"""Zone-free time expressions at bucket edges and before 1970 (negative epoch values)."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from ticklake.functions.time import floor_time, iso_text, utc_date


@pytest.mark.parametrize(
    "instant, second, minute, day, text",
    [
        (datetime(1969, 12, 31, 23, 59, 59, 999999), datetime(1969, 12, 31, 23, 59, 59),
         datetime(1969, 12, 31, 23, 59), date(1969, 12, 31), "1969-12-31T23:59:59.9999990Z"),
        (datetime(1970, 1, 1), datetime(1970, 1, 1), datetime(1970, 1, 1), date(1970, 1, 1),
         "1970-01-01T00:00:00.0000000Z"),
        (datetime(2026, 3, 11, 14, 3, 22, 123456), datetime(2026, 3, 11, 14, 3, 22),
         datetime(2026, 3, 11, 14, 3), date(2026, 3, 11), "2026-03-11T14:03:22.1234560Z"),
    ],
)
def test_edges(spark, instant, second, minute, day, text):
    df = spark.createDataFrame([(instant.replace(tzinfo=timezone.utc),)], "ts timestamp")
    row = df.select(
        floor_time(F.col("ts"), 1).alias("s"),
        floor_time(F.col("ts"), 60).alias("m"),
        utc_date(F.col("ts")).alias("d"),
        iso_text(F.col("ts")).alias("t"),
    ).first()

    def utc(ts):
        return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)

    assert utc(row.s) == second.replace(tzinfo=timezone.utc)
    assert utc(row.m) == minute.replace(tzinfo=timezone.utc)
    assert row.d == day and row.t == text
