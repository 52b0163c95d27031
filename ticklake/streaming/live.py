"""The dashboard refresh over growing stores.

After each micro-batch of the ingest stream has committed its ticks and
candles, the snapshot is re-evaluated against the committed state only and
appended under the epoch id, so a reader always sees a snapshot of complete
batches; a replayed epoch that had not committed its snapshot writes it
again as a new attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.operators.lookback import candle_series, cutoff
from ticklake.operators.snapshot import SNAPSHOT_COLUMNS, market_snapshot
from ticklake.sources.store import LOAD_ID, CommitLog, Store, append_attempt, committed_only
from ticklake.streaming.feed import start_with_trigger
from ticklake.streaming.ingest import DEFAULT_TRIGGER, ingest_epoch


def store_snapshot(store: Store, symbol: str, minutes: int, as_of) -> tuple[DataFrame, DataFrame]:
    """One dashboard refresh over the committed store: ``(candle series, statistics row)``.

    Both halves use the same ``as_of`` and read only loads whose writes all
    completed.
    """
    candles = store.candles.read(since=cutoff(as_of, minutes))
    series = candle_series(candles, symbol, minutes, as_of)
    stats = market_snapshot(candles, store.ticks.read(), symbol, minutes, as_of)
    return series, stats


class LiveSnapshot:
    """Ingest plus a snapshot of one symbol after every micro-batch."""

    def __init__(self, spark: SparkSession, store: Store, symbol: str, minutes: int, as_of):
        self.spark = spark
        self.store = store
        self.symbol = symbol
        self.minutes = minutes
        self.as_of = as_of
        self.path = f"{store.root}/snapshots"
        self.log = CommitLog(spark, self.path)

    def current(self) -> DataFrame:
        """The snapshot over the stores as they are now (committed loads only)."""
        since = cutoff(self.as_of, self.minutes)
        return market_snapshot(
            self.store.candles.read(since=since), self.store.ticks.read(), self.symbol, self.minutes, self.as_of
        )

    def process(self, messages: DataFrame, epoch: int) -> None:
        ingest_epoch(self.store, messages, epoch)
        if self.log.is_committed(epoch):
            return
        attempt = self.log.begin(epoch)
        append_attempt(self.current(), self.path, [], epoch, attempt)
        self.log.commit(epoch, attempt)

    def latest(self) -> DataFrame:
        """The snapshot written after the latest committed micro-batch."""
        if not self.log.committed():
            return self.current()
        rows = committed_only(self.spark.read.parquet(self.path), self.log.committed())
        last = rows.agg(F.max_by(F.struct(*SNAPSHOT_COLUMNS), F.col(LOAD_ID)).alias("s"))
        return last.select(*[F.col("s").getField(c).alias(c) for c in SNAPSHOT_COLUMNS])

    def start(self, messages: DataFrame, checkpoint: str, available_now: bool = False,
              trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
        self.store.log.fix_load_kind("stream")
        writer = messages.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return start_with_trigger(writer, available_now, trigger)
