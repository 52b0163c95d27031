"""Jobs that maintain stores or run streams over a folder of tick tables.

Each job works in a fresh folder under the session's checkpoint root
(``spark.checkpoint.dir``), runs to completion (streams use the
``availableNow`` trigger and stop when the feed is drained) and returns what
it stored, read back from storage.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake import schema
from ticklake.operators import crashes, decode, metrics, replay, spoofing
from ticklake.operators.candles import backfill_candles
from ticklake.plans.jobs import DEFAULT_MINUTES, DEFAULT_SYMBOL, LIVE_AS_OF
from ticklake.session import fresh_work_dir, written_once
from ticklake.sources.store import CandleStore, Store, TickStore
from ticklake.sources.tables import Tables, table_path
from ticklake.streaming import feed as feed_stream
from ticklake.streaming import running
from ticklake.streaming.ingest import ingest_feed as ingest_feed_loads
from ticklake.streaming.ingest import start_ingest
from ticklake.streaming.live import LiveSnapshot
from ticklake.streaming.queue import QueueConsumer
from ticklake.streaming.watermarked import WatermarkedCandles

WATERMARK_DELAY_S = 2.0
OLDEST_DATE_KEPT = date(2026, 3, 10)


def _waiting_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole feed as a backlog that a stream drains in large micro-batches."""
    return feed_stream.read_feed_stream(spark, table_path(tables_dir, "tick_feed"), max_bytes_per_trigger=feed_stream.BACKLOG_BYTES)


def _run(query) -> None:
    query.awaitTermination()


def candle_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the stored candles merged with the feed's accepted ticks, and reads them back.

    The feed's ticks are applied as one load, twice: the repeat changes
    nothing. The merged table is then compacted into a new base, one row per
    key.
    """
    t = Tables(spark, tables_dir)
    root = fresh_work_dir(spark, "candle_upsert")
    store = CandleStore(spark, root, base_path=table_path(tables_dir, "candles_1s"))
    incoming = decode.decode_feed(t.feed())
    store.apply(incoming, 0)
    # Applying the same batch again finds the load committed and changes nothing.
    store.apply(incoming, 0)
    store.compact()
    return store.read()


def candle_store_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candle table after loads arrive out of order and are folded into the base twice.

    Every feed batch is one load. Odd ones are committed and compacted first,
    then the even ones: the order of batches, not of commits, decides open and
    close.
    """
    t = Tables(spark, tables_dir)
    store = CandleStore(spark, fresh_work_dir(spark, "compaction"), base_path=table_path(tables_dir, "candles_1s"))
    ticks = decode.decode_feed(t.feed()).persist()
    for odd in (1, 0):
        store.apply_loads(ticks.where(F.abs(F.col("batch_id") % 2) == odd), "batch_id")
        store.compact()
    ticks.unpersist()
    return store.read()


def _all_ticks(t: Tables) -> DataFrame:
    """Stored ticks and the feed's accepted ones."""
    return t.ticks().unionByName(decode.decode_feed(t.feed()))


def candle_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds the stored candle table from its ticks, which undoes what redelivered messages counted twice.

    Returns the new table, with ``rebuilt`` telling the candles made anew from the old ones kept.
    """
    t = Tables(spark, tables_dir)
    store = CandleStore(spark, fresh_work_dir(spark, "backfill"), base_path=table_path(tables_dir, "candles_1s"))
    candles = written_once(backfill_candles(store.read(), _all_ticks(t)), "backfilled")
    store.replace(candles)
    return store.read().join(candles.select(*schema.CANDLE_KEY, "rebuilt"), schema.CANDLE_KEY)


def tick_store_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removes the stored ticks of all dates before the oldest one kept, and returns those left; candles stay."""
    t = Tables(spark, tables_dir)
    store = TickStore(spark, fresh_work_dir(spark, "retention"))
    store.append(t.ticks(), 0)
    store.append(decode.decode_feed(t.feed()), 1)
    store.drop_before(OLDEST_DATE_KEPT)
    store.compact()
    return store.read().select(*schema.TICK_COLUMNS, "trade_date")


def price_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fall of 5% within five minutes in the candle table, with its peak, trough and recovery."""
    return crashes.price_crashes(written_once(candle_upsert(spark, tables_dir), "candles"))


def crash_order_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders of each crash's symbol in the five minutes before it and during it."""
    return crashes.crash_order_flow(written_once(price_crashes(spark, tables_dir), "crashes"), _all_ticks(Tables(spark, tables_dir)))


def queue_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer on a queue of bare messages: returns the ticks it stored, numbered by drains of 1,000."""
    root = fresh_work_dir(spark, "queue")
    store = Store(spark, f"{root}/store")
    messages = _waiting_feed(spark, tables_dir).select("seq", "value")
    _run(QueueConsumer(store).start(messages, f"{root}/checkpoint", available_now=True))
    return store.ticks.read().select(*schema.TICK_COLUMNS)


def crash_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the stored ticks as a new feed in which prices collapse as on 2010-05-06, and reads its messages back."""
    feed = written_once(feed_stream.queue_feed(replay.replay_ticks(Tables(spark, tables_dir).ticks())), "replayed_feed")
    return feed.select("seq", F.col("value").cast("string").alias("value"))


def tick_store_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores ``ticks`` and the feed's accepted ticks as one date-partitioned table and reads it back.

    The feed's load is written twice; the repeat adds no rows. A retry after
    a failed attempt writes a new attempt, and only the committed one is read.
    """
    t = Tables(spark, tables_dir)
    root = fresh_work_dir(spark, "tick_store")
    store = TickStore(spark, root)
    store.append(t.ticks(), 0)
    accepted = decode.decode_feed(t.feed())
    store.append(accepted, 1)
    # Writing the batch again finds the load committed and adds nothing.
    store.append(accepted, 1)
    return store.read().select(*schema.TICK_COLUMNS, "trade_date")


def ingest_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer as one batch job: returns the ticks it stored.

    Rejects go to the quarantine table and candles are merged into the
    stored candle state; rerunning the job changes nothing.
    """
    root = fresh_work_dir(spark, "ingest")
    store = Store(spark, root, base_candles=table_path(tables_dir, "candles_1s"))
    feed = Tables(spark, tables_dir).feed()
    ingest_feed_loads(store, feed)
    # A rerun skips committed loads and leaves every table unchanged.
    ingest_feed_loads(store, feed)
    return store.ticks.read().select(*schema.TICK_COLUMNS)


def feed_stream_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed message exactly once, copied through a checkpointed stream."""
    root = fresh_work_dir(spark, "feed_scan")
    messages = _waiting_feed(spark, tables_dir)
    _run(feed_stream.start_feed_copy(messages, f"{root}/out", f"{root}/checkpoint"))
    return spark.read.schema(schema.FEED).parquet(f"{root}/out")


def ingest_feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer as a stream; returns the candle table once the feed is drained."""
    root = fresh_work_dir(spark, "ingest_stream")
    store = Store(spark, f"{root}/store", base_candles=table_path(tables_dir, "candles_1s"))
    messages = _waiting_feed(spark, tables_dir)
    _run(start_ingest(messages, store, f"{root}/checkpoint", available_now=True))
    return store.candles.read()


def candle_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live one-second candles with no watermark: the current row of every key."""
    root = fresh_work_dir(spark, "candle_stream")
    messages = _waiting_feed(spark, tables_dir)
    updates = running.candle_updates(messages)
    _run(running.start_updates(updates, f"{root}/out", f"{root}/checkpoint"))
    return running.latest_rows(spark, f"{root}/out", schema.CANDLE_KEY, updates.schema)


def candles_with_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live candles with a two-second watermark over the feed's batches."""
    root = fresh_work_dir(spark, "watermarked")
    sink = WatermarkedCandles(spark, f"{root}/out", WATERMARK_DELAY_S)
    messages = _waiting_feed(spark, tables_dir)
    _run(sink.start(messages, f"{root}/checkpoint"))
    return sink.read()


def tick_stats_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running order-flow statistics per symbol: the current row of every symbol."""
    root = fresh_work_dir(spark, "stats_stream")
    messages = _waiting_feed(spark, tables_dir)
    updates = running.stats_updates(messages).select("symbol", "total_ticks", "cancels", "limits", "markets", "avg_price")
    _run(running.start_updates(updates, f"{root}/out", f"{root}/checkpoint"))
    return running.latest_rows(spark, f"{root}/out", ["symbol"], updates.schema)


def batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed batch: messages, accepted, rejected, cancels and candle keys touched."""
    return metrics.batch_metrics(Tables(spark, tables_dir).feed())


def live_market_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard snapshot after the ingest stream has drained the feed."""
    root = fresh_work_dir(spark, "live_snapshot")
    store = Store(
        spark,
        f"{root}/store",
        base_ticks=table_path(tables_dir, "ticks"),
        base_candles=table_path(tables_dir, "candles_1s"),
    )
    live = LiveSnapshot(spark, store, DEFAULT_SYMBOL, DEFAULT_MINUTES, LIVE_AS_OF)
    messages = _waiting_feed(spark, tables_dir)
    _run(live.start(messages, f"{root}/checkpoint", available_now=True))
    return live.latest()


def spoofing_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags bursts of large limit orders followed by rapid cancels, writes them to an alerts table
    and returns this run's alerts read back from it."""
    root = fresh_work_dir(spark, "alerts")
    run_id = root.rsplit("-", 1)[-1]
    alerts = spoofing.spoofing_alerts(Tables(spark, tables_dir).ticks())
    spoofing.write_alerts(alerts, f"{root}/alerts", run_id)
    return (
        spark.read.schema(spoofing.ALERTS).parquet(f"{root}/alerts")
        .where(F.col("run_id") == F.lit(run_id))
        .select("symbol", "alert_second", "large_orders", "large_volume", "cancels_after", "cancel_share")
    )

