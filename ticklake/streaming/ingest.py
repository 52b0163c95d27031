"""The consumer: decode a batch of feed messages and fold it into the stores.

:func:`ingest_load` is the whole per-batch job. It runs as a plain batch job
over any feed DataFrame, and unchanged as the ``foreachBatch`` body of
:func:`start_ingest`, where the stream's epoch id is the load id. Spark
replays an uncommitted epoch with the same id after a failure; the replay
is a new attempt at that load and only a completed attempt is ever read, so
a restart neither loses nor doubles a row, even when it stopped between the
tick write and the candle write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.time import floor_time
from ticklake.operators import decode, metrics
from ticklake.sources.store import Store
from ticklake.streaming.feed import start_with_trigger

DEFAULT_TRIGGER = "2 seconds"
LIVE_METRICS = "ingest_batch"
#: Micro-batches after which their small files are folded together.
FOLD_EVERY = 500


def observed(messages: DataFrame) -> DataFrame:
    """Messages that report their count per micro-batch while streaming.

    The count appears in ``StreamingQueryProgress.observedMetrics`` under
    ``ingest_batch``; accepted, rejected and cancelled counts per feed batch
    are stored durably with each load (``Store.metrics``).
    """
    return messages.observe(LIVE_METRICS, F.count(F.lit(1)).alias("messages"))


def ingest_load(store: Store, feed: DataFrame, load_id: int, persist: bool = True,
                classified: bool = False, also: Sequence[int] = ()) -> None:
    """Stores one load: ticks, rejects, batch metrics, candle partials, then the commit marker.

    ``feed`` holds raw messages, or messages already classified by
    ``decode.classify_feed`` when ``classified`` is true. The decoded batch
    feeds four writes, so it is persisted for their duration (loads are
    bounded; ``persist=False`` decodes once per write instead). An empty feed
    writes nothing. If ``feed`` holds the messages of several loads, ``also``
    names the others; all are committed at once.
    """
    if store.log.is_committed(load_id):
        return
    rows = feed if classified else decode.classify_feed(feed)
    if persist:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if rows.isEmpty():
            return
        attempt = store.begin(load_id, *also)
        store.append_ticks(decode.ticks_of(rows), load_id, attempt)
        store.quarantine(decode.rejects_of(rows), load_id, attempt)
        store.record_metrics(metrics.metrics_of(rows), load_id, attempt)
        store.upsert_candles(decode.ticks_of(rows), load_id, attempt)
        store.commit(load_id, attempt, *also)
    finally:
        if persist:
            rows.unpersist()


def ingest_feed(store: Store, feed: DataFrame, batches_per_load: int = 100_000) -> list[int]:
    """Ingests a whole feed table as a batch job, in loads of consecutive feed batches.

    Load ``k`` holds the feed batches with ``batch_id // batches_per_load ==
    k``. Neighbouring loads are stored by one job as long as they have no more
    than ``batches_per_load`` feed batches in all. So jobs are as few as the
    messages allow, whatever gaps the ids have, and each has a bounded size
    (it is persisted while its writes run) and can be rerun on its own; loads
    already committed are skipped. The filter on ``batch_id`` reaches the Parquet scan.
    A store keeps the ``batches_per_load`` it was first filled with (and
    refuses stream epochs), so a rerun with another width cannot store the
    same batches twice. Returns the load ids.
    """
    width = int(batches_per_load)
    load = F.expr(f"(batch_id - pmod(batch_id, {width}L)) div {width}L")
    found = feed.where("batch_id is not null").groupBy(load.alias("load")).agg(F.count_distinct("batch_id").alias("batches"))
    sizes = sorted((r["load"], r["batches"]) for r in found.collect())
    if not sizes:
        return []
    store.log.fix_load_kind(f"batches-{width}")
    for first, *also in _jobs(sizes, set(store.log.committed()), width):
        lo, hi = first * width, ((also or [first])[-1] + 1) * width
        part = feed.where((F.col("batch_id") >= F.lit(lo)) & (F.col("batch_id") < F.lit(hi)))
        ingest_load(store, part, first, also=also)
    return [n for n, _ in sizes]


def _jobs(sizes: list[tuple[int, int]], committed: set[int], most: int) -> list[list[int]]:
    """Runs of neighbouring loads that aren't committed, each with at most ``most`` feed batches."""
    jobs: list[list[int]] = []
    room = 0
    for load, batches in sizes:
        if load in committed:
            room = 0
            continue
        if batches > room:
            jobs.append([])
            room = most
        jobs[-1].append(load)
        room -= batches
    return jobs


def ingest_epoch(store: Store, messages: DataFrame, epoch: int, fold_every: int = FOLD_EVERY) -> None:
    """Stores one micro-batch of a stream; every ``fold_every`` of them, the loads so far are folded together."""
    ingest_load(store, messages, epoch)
    if (epoch + 1) % fold_every == 0:
        store.fold_loads()


def start_ingest(messages: DataFrame, store: Store, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                 available_now: bool = False, query_name: str | None = None, fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Runs the consumer over a stream of feed messages.

    ``trigger`` is the processing-time interval (2 seconds by default);
    ``available_now`` drains what is waiting and stops, for backfills and
    tests. The checkpoint ties the stream to this store: a new checkpoint
    restarts epoch ids at 0. The stream keeps its store compacted: after every
    ``fold_every`` micro-batches, readers open their rows as a few large files. The store records that its load ids are epoch
    ids and refuses batch loads.
    """
    store.log.fix_load_kind("stream")
    writer = observed(messages).writeStream.foreachBatch(
        lambda df, epoch: ingest_epoch(store, df, epoch, fold_every)
    ).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return start_with_trigger(writer, available_now, trigger)
