"""OHLCV candles: bucketing, building, merging, upserting and rolling up.

Open and close depend on an order. Each order is a sort key, and open and
close are ``min_by`` / ``max_by`` of price on that key, so a candle is one
grouped aggregate with map-side partial aggregation and a single exchange on
``(ts_bucket, symbol)``; no global sort, no Python. Partial candles carry
their smallest and largest key (``open_key``, ``close_key``), which makes
merging associative: merging any split of the input equals building the
candles from the whole input.

Orders:

* ``event_time`` -- key ``(ts, seq)``: first and last by event time.
* ``batch`` -- key ``(batch_id, ts, seq)``: what a per-batch consumer plus an
  upsert that keeps the stored open and takes the incoming close leaves.
* ``arrival`` -- key ``seq``: first and last to arrive.

Busy symbols do not skew the shuffle: the time bucket is part of the key and
partial aggregation leaves one row per key and map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.time import floor_time, width_micros
from ticklake.schema import CANDLE_COLUMNS, CANDLE_KEY, PRICE

ORDER_KEYS = {
    "event_time": ("ts", "seq"),
    "batch": ("batch_id", "ts", "seq"),
    "arrival": ("seq",),
}

CANCEL = "CANCEL"


def is_cancel(order_type: Column) -> Column:
    """True exactly when ``order_type`` is the text CANCEL (case-sensitive, null-safe)."""
    return order_type.eqNullSafe(F.lit(CANCEL))


def tick_buckets(ticks: DataFrame, width=1) -> DataFrame:
    """``(seq, symbol, ts, ts_bucket)`` for every tick, cancels included."""
    return ticks.select("seq", "symbol", "ts", floor_time(F.col("ts"), width).alias("ts_bucket"))


def bucket_ticks(ticks: DataFrame, width=1) -> DataFrame:
    """All tick columns plus ``ts_bucket``, the start of the UTC bucket ``[t, t + width)`` holding ``ts``."""
    return ticks.withColumn("ts_bucket", floor_time(F.col("ts"), width))


def exclude_cancels(ticks: DataFrame) -> DataFrame:
    """Ticks that can enter candles: every order type except exactly CANCEL."""
    return ticks.where(~is_cancel(F.col("order_type")))


def order_key(order: str) -> Column:
    """Sort key of an order name; a struct compares field by field."""
    try:
        cols = ORDER_KEYS[order]
    except KeyError:
        raise ValueError(f"unknown candle order {order!r}; use one of {sorted(ORDER_KEYS)}") from None
    if len(cols) == 1:
        return F.col(cols[0])
    return F.struct(*[F.col(c) for c in cols])


def candle_aggs(key: Column, with_keys: bool) -> list[Column]:
    aggs = [
        F.min_by("price", key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", key).alias("close"),
        F.sum(F.col("size").cast("long")).alias("volume"),
        F.count(F.lit(1)).alias("tick_count"),
    ]
    if with_keys:
        aggs += [F.min(key).alias("open_key"), F.max(key).alias("close_key")]
    return aggs


def candles(ticks: DataFrame, width=1, order: str = "event_time") -> DataFrame:
    """Candles of the non-cancel ticks, one row per ``(ts_bucket, symbol)`` that has any.

    ``width`` is the bucket width in seconds; buckets are UTC
    ``[ts_bucket, ts_bucket + width)``; symbols compare exactly.
    """
    bucketed = exclude_cancels(ticks).withColumn("ts_bucket", floor_time(F.col("ts"), width))
    return bucketed.groupBy(*CANDLE_KEY).agg(*candle_aggs(order_key(order), with_keys=False)).select(*CANDLE_COLUMNS)


def partial_candles(ticks: DataFrame, width=1, order: str = "event_time") -> DataFrame:
    """Candles plus ``open_key`` and ``close_key``, ready for :func:`merge_candles`."""
    return (
        exclude_cancels(ticks)
        .withColumn("ts_bucket", floor_time(F.col("ts"), width))
        .groupBy(*CANDLE_KEY)
        .agg(*candle_aggs(order_key(order), with_keys=True))
    )


def merge_candles(*partials: DataFrame) -> DataFrame:
    """Merges partial candles of the same order into one row per key.

    Open comes from the smallest ``open_key``, close from the largest
    ``close_key``; high, low, volume and tick_count combine as max, min and
    sums. The result keeps the keys, so it can be merged again.
    """
    if not partials:
        raise ValueError("merge_candles needs at least one input")
    union = partials[0]
    for p in partials[1:]:
        union = union.unionByName(p)
    return union.groupBy(*CANDLE_KEY).agg(
        F.min_by("open", "open_key").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "close_key").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("tick_count").alias("tick_count"),
        F.min("open_key").alias("open_key"),
        F.max("close_key").alias("close_key"),
    )


def _upsert_key(rank: int, batch_id: Column, ts: Column, seq: Column) -> Column:
    return F.struct(
        F.lit(rank).alias("rank"),
        batch_id.cast("long").alias("batch_id"),
        ts.alias("ts"),
        seq.cast("long").alias("seq"),
    )


def stored_as_partials(stored: DataFrame) -> DataFrame:
    """Stored candles as partials that rank before any incoming tick.

    A stored open therefore always survives a merge and an incoming close
    always replaces the stored one.
    """
    none_ts = F.lit(None).cast("timestamp")
    none_long = F.lit(None).cast("long")
    key = _upsert_key(0, none_long, none_ts, none_long)
    return stored.select(
        *CANDLE_KEY,
        "open",
        "high",
        "low",
        "close",
        F.col("volume").cast("long").alias("volume"),
        F.col("tick_count").cast("long").alias("tick_count"),
        key.alias("open_key"),
        key.alias("close_key"),
    )


def incoming_partials(ticks: DataFrame, width=1) -> DataFrame:
    """Candles of incoming ticks in batch order, ranked after stored candles."""
    key = _upsert_key(1, F.col("batch_id"), F.col("ts"), F.col("seq"))
    return (
        exclude_cancels(ticks)
        .withColumn("ts_bucket", floor_time(F.col("ts"), width))
        .groupBy(*CANDLE_KEY)
        .agg(*candle_aggs(key, with_keys=True))
    )


def upsert_candles(stored: DataFrame, ticks: DataFrame, width=1) -> DataFrame:
    """Folds the non-cancel ``ticks`` into the ``stored`` candle state.

    One row per key in either input. A stored-only key is copied; an
    incoming-only key is built with batch order; a key in both keeps the
    stored open and takes the greater high, the lesser low, the incoming
    close, and stored plus incoming volume and tick_count. One exchange on
    ``(ts_bucket, symbol)``.
    """
    return as_candles(merge_candles(stored_as_partials(stored), incoming_partials(ticks, width)))


def as_candles(partials: DataFrame) -> DataFrame:
    """Merged partial candles as rows of the candle table."""
    return partials.select(
        *CANDLE_KEY,
        *[F.col(c).cast(PRICE).alias(c) for c in ("open", "high", "low", "close")],
        F.col("volume").cast("long").alias("volume"),
        F.col("tick_count").cast("long").alias("tick_count"),
    )


def backfill_candles(stored: DataFrame, ticks: DataFrame, width=1) -> DataFrame:
    """The candle table rebuilt from its ticks, with ``rebuilt`` telling which rows are new.

    Ticks equal in everything but ``seq`` and ``batch_id`` are redelivered
    copies and count once. Where there are trades, the candle is built from
    them alone; other stored candles stay as they are.
    """
    content = ["ts", "symbol", "side", "price", "size", "order_type", "order_id"]
    rebuilt = candles(ticks.groupBy(*content).agg(F.min("seq").alias("seq")), width, "event_time")
    values = [c for c in CANDLE_COLUMNS if c not in CANDLE_KEY]
    both = stored.select(*CANDLE_COLUMNS, F.lit(False).alias("rebuilt")).unionByName(rebuilt.withColumn("rebuilt", F.lit(True)))
    # A rebuilt candle is greater than a stored one, so it wins without a join.
    best = both.groupBy(*CANDLE_KEY).agg(F.max(F.struct("rebuilt", *values)).alias("best"))
    return best.select(*CANDLE_KEY, *[F.col(f"best.{c}") for c in (*values, "rebuilt")])


def rollup_candles(candles_df: DataFrame, width=60) -> DataFrame:
    """Rolls candles up into wider buckets, merging seconds in time order.

    Open is the open of the earliest source bucket, close the close of the
    latest; high, low, volume and tick_count combine as max, min and sums.
    """
    return (
        candles_df.groupBy(floor_time(F.col("ts_bucket"), width).alias("wide_bucket"), "symbol")
        .agg(
            F.min_by("open", "ts_bucket").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "ts_bucket").alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("tick_count").alias("tick_count"),
        )
        .withColumnRenamed("wide_bucket", "ts_bucket")
        .select(*CANDLE_COLUMNS)
    )


def order_divergence(ticks: DataFrame, width=1) -> DataFrame:
    """Candles whose open or close differs between event-time, batch and arrival order.

    All three opens and closes come from one aggregation over the same
    groups, so the three candle sets are never joined.
    """
    keys = {name: order_key(name) for name in ORDER_KEYS}
    aggs = []
    for name, label in (("event_time", "event"), ("batch", "batch"), ("arrival", "arrival")):
        aggs.append(F.min_by("price", keys[name]).alias(f"open_{label}"))
        aggs.append(F.max_by("price", keys[name]).alias(f"close_{label}"))
    out = (
        exclude_cancels(ticks)
        .withColumn("ts_bucket", floor_time(F.col("ts"), width))
        .groupBy(*CANDLE_KEY)
        .agg(*aggs)
    )
    opens_differ = ~(
        F.col("open_event").eqNullSafe(F.col("open_batch")) & F.col("open_event").eqNullSafe(F.col("open_arrival"))
    )
    closes_differ = ~(
        F.col("close_event").eqNullSafe(F.col("close_batch"))
        & F.col("close_event").eqNullSafe(F.col("close_arrival"))
    )
    return out.where(opens_differ | closes_differ).select(
        *CANDLE_KEY,
        "open_event",
        "open_batch",
        "open_arrival",
        "close_event",
        "close_batch",
        "close_arrival",
    )
