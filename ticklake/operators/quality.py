"""Data-quality checks over the feed, the tick store and the candle store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.time import MICROS_PER_SECOND, utc_date
from ticklake.operators import decode
from ticklake.operators.candles import is_cancel
from ticklake.operators.ordering import max_before

TICK_CONTENT = ["ts", "symbol", "side", "price", "size", "order_type", "order_id"]


def _repeated(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``df`` whose values in ``cols`` occur more than once.

    First finds repeated 64-bit hashes (a shuffle of 8-byte keys with
    map-side counting), then keeps only rows with such a hash, so the wide
    rows of the rare repeats are all that reach the exact grouping.
    """
    hashed = df.withColumn("_h", F.xxhash64(*cols))
    repeated_hashes = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_h")
    return hashed.join(repeated_hashes, "_h", "left_semi").drop("_h")


def duplicate_messages(feed: DataFrame) -> DataFrame:
    """Bodies carried by more than one message, compared byte for byte.

    ``first_seq, last_seq, copies, redelivered_copies, batches, decodable``:
    redeliveries are flagged by the broker, producer retries are not.
    """
    candidates = decode.classify_feed(_repeated(feed, ["value"]))
    return (
        candidates.groupBy("value")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count(F.lit(1)).alias("copies"),
            F.count_if(F.col("redelivered")).alias("redelivered_copies"),
            F.count_distinct("batch_id").alias("batches"),
            F.bool_and(F.col("reason").isNull()).alias("decodable"),
        )
        .where(F.col("copies") > 1)
        .drop("value")
    )


def duplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks repeated in every column but ``seq`` and ``batch_id``, and the volume they double-count."""
    groups = (
        _repeated(ticks, TICK_CONTENT)
        .groupBy(*TICK_CONTENT)
        .agg(
            F.min("seq").alias("first_seq"),
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("batch_id").alias("batches"),
        )
        .where(F.col("copies") > 1)
    )
    extra = F.col("copies") - F.lit(1)
    return groups.select(
        "first_seq",
        "copies",
        "batches",
        extra.alias("extra_ticks"),
        F.when(is_cancel(F.col("order_type")), F.lit(0).cast("long"))
        .otherwise(extra * F.col("size").cast("long"))
        .alias("extra_volume"),
    )


def canonical_symbol(symbol):
    """Symbol with surrounding Unicode white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(symbol, r"(?U)^\s+|\s+$", ""))


def symbol_variants(ticks: DataFrame) -> DataFrame:
    """Exact symbols whose canonical form is shared with another exact symbol.

    Counting is per exact symbol first (partial aggregation), so the window
    over a canonical form sees one row per variant.
    """
    per_symbol = ticks.groupBy("symbol").agg(F.count(F.lit(1)).alias("ticks"))
    with_canon = per_symbol.withColumn("canonical", canonical_symbol(F.col("symbol")))
    variants = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return (
        with_canon.withColumn("_variants", variants)
        .where(F.col("_variants") > 1)
        .select("symbol", "canonical", "ticks")
    )


CANDLE_RULES = {
    "open_outside": lambda: (F.col("open") < F.col("low")) | (F.col("open") > F.col("high")),
    "close_outside": lambda: (F.col("close") < F.col("low")) | (F.col("close") > F.col("high")),
    "low_above_high": lambda: F.col("low") > F.col("high"),
    "no_ticks": lambda: F.col("tick_count") < 1,
    "not_whole_second": lambda: F.pmod(F.unix_micros(F.col("ts_bucket")), F.lit(MICROS_PER_SECOND)) != 0,
}


def candle_invariants(candles: DataFrame) -> DataFrame:
    """``(ts_bucket, symbol, rule)`` for every stored candle and every candle law it breaks."""
    broken = F.filter(
        F.array(*[F.when(check(), F.lit(name)) for name, check in CANDLE_RULES.items()]),
        lambda r: r.isNotNull(),
    )
    return (
        candles.select("ts_bucket", "symbol", F.explode(broken).alias("rule"))
        .dropDuplicates(["ts_bucket", "symbol", "rule"])
    )


def ticks_candles_reconciliation(ticks: DataFrame, candles: DataFrame) -> DataFrame:
    """Per UTC day and exact symbol: non-cancel tick count and volume against the candle table's.

    Both sides are reduced to measure rows and unioned into one aggregate, so
    there is one exchange and no join.
    """
    trade = ~is_cancel(F.col("order_type"))
    zero = F.lit(0).cast("long")
    tick_side = ticks.select(
        utc_date(F.col("ts")).alias("trade_date"),
        "symbol",
        trade.cast("long").alias("tick_trades"),
        F.when(trade, F.col("size").cast("long")).otherwise(zero).alias("tick_volume"),
        zero.alias("candle_trades"),
        zero.alias("candle_volume"),
    )
    candle_side = candles.select(
        utc_date(F.col("ts_bucket")).alias("trade_date"),
        "symbol",
        zero.alias("tick_trades"),
        zero.alias("tick_volume"),
        F.col("tick_count").cast("long").alias("candle_trades"),
        F.col("volume").cast("long").alias("candle_volume"),
    )
    sums = tick_side.unionByName(candle_side).groupBy("trade_date", "symbol").agg(
        *[F.coalesce(F.sum(c), zero).alias(c) for c in ("tick_trades", "tick_volume", "candle_trades", "candle_volume")]
    )
    return sums.withColumn(
        "matches",
        (F.col("tick_trades") == F.col("candle_trades")) & (F.col("tick_volume") == F.col("candle_volume")),
    )


def late_ticks_by_symbol(ticks: DataFrame) -> DataFrame:
    """Per exact symbol: ticks, late ticks and the greatest lateness in seconds.

    A tick is late when an earlier batch already stored a later-timed tick
    of its symbol. The mark (latest time of earlier batches) is computed per
    ``(symbol, batch_id)`` with bounded windows, then joined back on that key.
    """
    per_batch = ticks.groupBy("symbol", "batch_id").agg(F.max("ts").alias("batch_max_ts"))
    marks = max_before(per_batch, ["symbol"], "batch_id", "batch_max_ts").select("symbol", "batch_id", "mark")
    marked = ticks.select("symbol", "batch_id", "ts").join(marks, ["symbol", "batch_id"], "left")
    late = F.col("ts") < F.col("mark")
    lateness = (F.unix_micros(F.col("mark")) - F.unix_micros(F.col("ts"))) / F.lit(float(MICROS_PER_SECOND))
    return marked.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(late).alias("late_ticks"),
        F.max(F.when(late, lateness)).alias("max_lateness_s"),
    )
