"""Running aggregates over the feed stream: live candles and order-flow statistics.

Both are Spark streaming aggregations in ``update`` mode with checkpointed
state and no watermark: a tick of any age updates its row. Each micro-batch
emits the rows it changed as running totals; the sink appends them per
epoch (a replay is a new attempt, and only committed attempts are read) and
a reader takes, per key, the row of the latest epoch, which is the current
value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType

from ticklake.functions.time import floor_time
from ticklake.operators import decode
from ticklake.operators.candles import candle_aggs, exclude_cancels, order_key
from ticklake.operators.stats import flow_aggs
from ticklake.schema import CANDLE_COLUMNS, CANDLE_KEY
from ticklake.sources.store import ATTEMPT, LOAD_ID, CommitLog, _path_exists, append_attempt, committed_only
from ticklake.streaming.feed import start_with_trigger


def candle_updates(messages: DataFrame, width=1) -> DataFrame:
    """Streaming event-time candles of the decoded, non-cancel ticks (no watermark)."""
    ticks = exclude_cancels(decode.decode_feed(messages))
    return (
        ticks.withColumn("ts_bucket", floor_time(F.col("ts"), width))
        .groupBy(*CANDLE_KEY)
        .agg(*candle_aggs(order_key("event_time"), with_keys=False))
        .select(*CANDLE_COLUMNS)
    )


def stats_updates(messages: DataFrame) -> DataFrame:
    """Streaming order-flow statistics per exact symbol over every decoded tick."""
    return decode.decode_feed(messages).groupBy("symbol").agg(*flow_aggs())


def _write_epoch(df: DataFrame, epoch: int, sink_dir: str) -> None:
    """Appends one epoch's changed rows as an attempt, committed once written.

    A replayed epoch that already committed is skipped; one that did not is
    written again as a new attempt, and readers see only the committed one.
    """
    log = CommitLog(df.sparkSession, sink_dir)
    if log.is_committed(epoch):
        return
    attempt = log.begin(epoch)
    append_attempt(df, sink_dir, [], epoch, attempt)
    log.commit(epoch, attempt)


def start_updates(updates: DataFrame, sink_dir: str, checkpoint: str, available_now: bool = True,
                  trigger: str | None = None) -> StreamingQuery:
    """Runs a streaming aggregate in update mode, keeping each epoch's changed rows."""
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda df, epoch: _write_epoch(df, epoch, sink_dir))
        .option("checkpointLocation", checkpoint)
    )
    return start_with_trigger(writer, available_now, trigger)


def latest_rows(spark: SparkSession, sink_dir: str, key: list[str], schema: StructType) -> DataFrame:
    """Per key, the row written by the latest epoch: the current running value. ``schema`` is that of the updates."""
    columns = schema.names
    if not _path_exists(spark, sink_dir):
        return spark.createDataFrame([], schema)
    stored = StructType(list(schema.fields)).add(LOAD_ID, LongType()).add(ATTEMPT, StringType())
    rows = committed_only(spark.read.schema(stored).parquet(sink_dir), CommitLog(spark, sink_dir).committed())
    value_cols = [c for c in columns if c not in key]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*value_cols), F.col(LOAD_ID)).alias("_v"))
    return latest.select(*key, *[F.col("_v").getField(c).alias(c) for c in value_cols]).select(*columns)
