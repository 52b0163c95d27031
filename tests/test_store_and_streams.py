"""Stores survive retries and partial failures; streams equal the batch results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ticklake import schema
from ticklake.operators import candles as C
from ticklake.operators import decode, metrics
from ticklake.sources.store import Store, TickStore
from ticklake.sources.tables import Tables, table_path
from ticklake.streaming.ingest import ingest_load
from ticklake.streaming.live import store_snapshot

from compare import normalize


def rows(df):
    return normalize(df.collect())


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return Tables(spark, sf001)


def test_ingest_rerun_and_crash_between_writes(spark, tables, workdir, sf001):
    store = Store(spark, workdir, base_candles=table_path(sf001, "candles_1s"))
    feed = tables.feed()
    # A crash after the tick write: nothing is visible until the load commits.
    crashed = store.begin(0)
    store.append_ticks(decode.decode_feed(feed), 0, crashed)
    assert store.ticks.read().count() == 0
    ingest_load(store, feed, 0)
    ingest_load(store, feed, 0)
    assert store.log.committed()[0] != crashed
    assert store.log.abandoned() == [(0, crashed)]
    assert rows(store.ticks.read().select(*schema.TICK_COLUMNS)) == rows(decode.decode_feed(feed))
    assert rows(store.rejects.read()) == rows(decode.rejected_messages(feed))
    assert rows(store.metrics.read()) == rows(metrics.batch_metrics(feed))
    expected = C.upsert_candles(tables.candles(), decode.decode_feed(feed))
    assert rows(store.candles.read()) == rows(expected)
    store.candles.compact()
    assert rows(store.candles.read()) == rows(expected)


def test_tick_store_reads_only_the_committed_attempt(spark, tables, workdir):
    store = TickStore(spark, workdir)
    ticks = tables.ticks()
    failed = store.log.begin(3)
    store.write(ticks, 3, failed)
    retry = store.log.begin(3)
    store.write(ticks, 3, retry)
    store.log.commit(3, retry)
    store.log.commit(3, failed)
    back = store.read()
    assert back.count() == ticks.count()
    assert back.where(F.col("trade_date") != F.to_date("ts")).count() == 0


def test_store_snapshot_halves_share_as_of(spark, tables, workdir, sf001):
    store = Store(spark, workdir, base_ticks=table_path(sf001, "ticks"), base_candles=table_path(sf001, "candles_1s"))
    ingest_load(store, tables.feed(), 0)
    series, row = store_snapshot(store, "QXR", 5, "2026-03-11T19:00:00Z")
    one = row.first()
    got = series.collect()
    assert one.candle_rows == len(got)
    if got:
        assert (one.first_bucket, one.last_bucket, one.last_close) == (got[0].ts_bucket, got[-1].ts_bucket, got[-1].close)


def test_batch_ingest_in_small_loads_equals_one_load(spark, tables, workdir, sf001):
    from ticklake.streaming.ingest import ingest_feed

    store = Store(spark, workdir, base_candles=table_path(sf001, "candles_1s"))
    loads = ingest_feed(store, tables.feed(), batches_per_load=1)
    assert len(loads) > 1 and sorted(store.log.committed()) == loads
    expected = C.upsert_candles(tables.candles(), decode.decode_feed(tables.feed()))
    assert rows(store.candles.read()) == rows(expected)
    assert rows(store.rejects.read()) == rows(decode.rejected_messages(tables.feed()))


@pytest.fixture()
def growing_feed(spark, tables, workdir):
    """A feed folder holding the first half of the messages; the second half is appended later."""
    path = os.path.join(workdir, "growing")
    feed = tables.feed()
    middle = feed.approxQuantile("seq", [0.5], 0.0)[0]
    feed.where(F.col("seq") <= middle).write.parquet(path)

    def add_rest():
        feed.where(F.col("seq") > middle).write.mode("append").parquet(path)

    return path, add_rest


def test_candle_store_apply_twice_changes_nothing(spark, tables, workdir, sf001):
    from ticklake.sources.store import CandleStore

    store = CandleStore(spark, workdir, base_path=table_path(sf001, "candles_1s"))
    incoming = decode.decode_feed(tables.feed())
    store.apply(incoming, 0)
    once = rows(store.read())
    store.apply(incoming, 0)
    assert rows(store.read()) == once == rows(C.upsert_candles(tables.candles(), incoming))
    # A failed attempt at the next load is never read; its retry is.
    failed = store.log.begin(1)
    store.write(incoming, 1, failed)
    assert rows(store.read()) == once


def test_tick_compaction_keeps_every_row_and_later_loads(spark, tables, workdir, sf001):
    from ticklake.streaming.ingest import ingest_feed

    store = Store(spark, workdir, base_ticks=table_path(sf001, "ticks"))
    feed = tables.feed()
    middle = feed.approxQuantile("batch_id", [0.5], 0.0)[0]
    ingest_feed(store, feed.where(F.col("batch_id") <= middle), batches_per_load=1)
    before = rows(store.ticks.read())
    assert store.ticks.compact() == max(store.log.committed())
    assert rows(store.ticks.read()) == before
    ingest_feed(store, feed.where(F.col("batch_id") > middle), batches_per_load=1)
    expected = tables.ticks().unionByName(decode.decode_feed(feed))
    assert rows(store.ticks.read().select(*schema.TICK_COLUMNS)) == rows(expected)
    store.ticks.compact()
    assert rows(store.ticks.read().select(*schema.TICK_COLUMNS)) == rows(expected)


def test_commit_markers_of_one_load_do_not_match_another(spark, workdir):
    from ticklake.sources.store import CommitLog

    log = CommitLog(spark, workdir)
    a10 = log.begin(10)
    log.commit(10, a10)
    assert not log.is_committed(1) and log.is_committed(10)
    assert log.begin(1) == "a0"
    assert log.begin(10) != "a0"
    assert log.committed() == {10: a10}


def test_batch_ids_with_gaps_make_few_jobs(spark, tables, workdir):
    from ticklake.streaming.ingest import ingest_feed

    far = tables.feed().withColumn("seq", F.col("seq") + 2**50).withColumn("batch_id", F.col("batch_id") + 2**45)
    feed = tables.feed().unionByName(far)
    store = Store(spark, workdir)
    loads = ingest_feed(store, feed)
    assert len(loads) == 2 and sorted(store.log.committed()) == loads
    assert len(set(store.log.committed().values())) == 1
    ingest_feed(store, feed)
    assert rows(store.ticks.read().select(*schema.TICK_COLUMNS)) == rows(decode.decode_feed(feed))
    assert rows(store.rejects.read()) == rows(decode.rejected_messages(feed))
    with pytest.raises(ValueError):
        store.ticks.append(decode.decode_feed(feed), loads[1])
