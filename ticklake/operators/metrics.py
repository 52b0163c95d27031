"""Per-batch consumer metrics computed from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.time import floor_time
from ticklake.operators import decode
from ticklake.operators.candles import is_cancel


def batch_metrics(feed: DataFrame, width=1) -> DataFrame:
    """Per ``batch_id``: messages, accepted, rejected, cancels and candle keys touched.

    ``candles`` counts distinct ``(ts_bucket, symbol)`` among the batch's
    accepted non-cancel ticks. A batch holds at most a bounded number of
    messages, so grouping by it cannot skew. Law: accepted + rejected = messages.
    """
    return metrics_of(decode.classify_feed(feed), width)


def metrics_of(classified: DataFrame, width=1) -> DataFrame:
    """:func:`batch_metrics` of already classified messages (see ``decode.classify_feed``)."""
    ok = F.col("reason").isNull()
    trade = ok & ~is_cancel(F.col("order_type"))
    candle_key = F.when(trade, F.struct(floor_time(F.col("ts"), width).alias("b"), F.col("symbol").alias("s")))
    return classified.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(ok).alias("accepted"),
        F.count_if(~ok).alias("rejected"),
        F.count_if(ok & is_cancel(F.col("order_type"))).alias("cancels"),
        F.count_distinct(candle_key).alias("candles"),
    )
