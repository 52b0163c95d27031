"""Declared schemas of the tick tables.

Every reader in the library passes one of these to Spark, so no job depends
on schema inference and every table keeps the same column types end to end.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 4)

# Raw queue messages: delivery order, drain batch, broker metadata, body.
FEED = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("redelivered", T.BooleanType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Typed, stored order ticks.
TICK = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("price", PRICE),
        T.StructField("size", T.IntegerType()),
        T.StructField("order_type", T.StringType()),
        T.StructField("order_id", T.StringType()),
    ]
)
TICK_COLUMNS = [f.name for f in TICK.fields]

# The seven fields a producer puts in one JSON message, in wire order.
WIRE_FIELDS = ["ts", "symbol", "side", "price", "size", "order_type", "order_id"]

# Open/high/low/close/volume candles keyed by (ts_bucket, symbol).
CANDLE = T.StructType(
    [
        T.StructField("ts_bucket", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("open", PRICE),
        T.StructField("high", PRICE),
        T.StructField("low", PRICE),
        T.StructField("close", PRICE),
        T.StructField("volume", T.LongType()),
        T.StructField("tick_count", T.LongType()),
    ]
)
CANDLE_COLUMNS = [f.name for f in CANDLE.fields]
CANDLE_KEY = ["ts_bucket", "symbol"]

# Logged dashboard polls.
SNAPSHOT_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("viewer_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("lookback_min", T.IntegerType()),
        T.StructField("refresh_sec", T.IntegerType()),
    ]
)

# Quarantined messages: the feed row plus why it was refused.
REJECT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)
