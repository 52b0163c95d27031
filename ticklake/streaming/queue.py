"""The consumer on a plain message queue, which delivers bodies in order but no batch numbers.

The consumer drains a fixed number of waiting messages at a time, whatever
their ids. Which drain a message belongs to follows from how many came before
it, so the count is carried from one micro-batch to the next, in a marker that
the store keeps for each. A micro-batch that is replayed finds the same count.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.operators.ordering import in_order, numbered
from ticklake.sources.store import Store, _markers, _path_exists, _touch
from ticklake.streaming.feed import start_with_trigger
from ticklake.streaming.ingest import DEFAULT_TRIGGER, FOLD_EVERY, ingest_epoch

DRAIN = 1000


class QueueConsumer:
    """Stores the messages ``(seq, value)`` of a queue stream; ``seq`` rises but may have gaps."""

    def __init__(self, store: Store, drain: int = DRAIN, fold_every: int = FOLD_EVERY):
        self.store, self.drain, self.fold_every = store, drain, fold_every
        self._counts = f"{store.root}/_drained"

    def _count_before(self, epoch: int) -> int:
        """Messages of all earlier micro-batches, undecodable ones included."""
        if epoch == 0:
            return 0
        found = _markers(self.store.spark, self._counts, epoch - 1)
        if not found:
            raise ValueError(f"micro-batch {epoch - 1} left no count in {self._counts}; was the store used with another checkpoint?")
        return int(found[0][1])

    def process(self, messages: DataFrame, epoch: int) -> None:
        first = self._count_before(epoch)
        ordered = in_order(messages.select("seq", "value"), "seq").persist(StorageLevel.MEMORY_AND_DISK)
        feed = numbered(ordered, first).select(
            F.col("seq").cast("long").alias("seq"),
            F.floor(F.col("number") / self.drain).cast("long").alias("batch_id"),
            F.current_timestamp().alias("received_at"),
            F.lit(False).alias("redelivered"),
            F.col("value").cast("binary").alias("value"),
        )
        ingest_epoch(self.store, feed, epoch, self.fold_every)
        marker = f"{self._counts}/{epoch}.{first + ordered.count()}"
        ordered.unpersist()
        if not _path_exists(self.store.spark, marker):
            _touch(self.store.spark, marker)

    def start(self, messages: DataFrame, checkpoint: str, available_now: bool = False, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
        self.store.log.fix_load_kind("stream")
        writer = messages.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return start_with_trigger(writer, available_now, trigger)
