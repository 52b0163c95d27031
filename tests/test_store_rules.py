"""Stores keep every load exactly once, and jobs accept empty input."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from compare import normalize
from ticklake import schema
from ticklake.operators import decode, spoofing
from ticklake.operators.candles import backfill_candles, candles, upsert_candles
from ticklake.plans import stream_jobs
from ticklake.sources.store import Store, committed_only
from ticklake.sources.tables import Tables, table_path
from ticklake.streaming.ingest import ingest_load


def rows(df):
    return normalize(df.collect())


@pytest.fixture(scope="module")
def ticks(spark, sf001):
    return decode.decode_feed(Tables(spark, sf001).feed()).persist()


def test_loads_committed_after_compaction_count_once(spark, ticks, workdir, sf001):
    base = table_path(sf001, "candles_1s")
    halves = [ticks.where(F.col("batch_id") % 2 == i) for i in (0, 1)]
    whole, store = (Store(spark, f"{workdir}/{n}", base_candles=base) for n in ("whole", "parts"))
    whole.candles.apply(ticks, 0)
    for load in (1, 0):
        store.candles.apply(halves[load], load)
        before = rows(store.candles.read())
        store.candles.compact()
        assert rows(store.candles.read()) == before
    assert before == rows(whole.candles.read())
    for load in (3, 2):
        store.ticks.append(halves[load - 2], load)
        store.ticks.compact()
    assert rows(store.ticks.read().select("seq")) == rows(ticks.select("seq"))


def test_a_load_written_again_replaces_its_compacted_rows(spark, ticks, workdir, monkeypatch):
    store = Store(spark, workdir)
    old, new, other = (ticks.where(F.pmod("seq", F.lit(3)) == i) for i in range(3))
    store.ticks.append(old, 0)
    store.ticks.append(other, 1)
    write = store.ticks.compactions.write
    # The first load is written again while a compaction of its old rows runs.
    monkeypatch.setattr(store.ticks.compactions, "write", lambda *a, **b: (store.ticks.append(new, 0), write(*a, **b)))
    store.ticks.compact()
    monkeypatch.undo()
    both = rows(new.unionByName(other).select("seq"))
    assert rows(store.ticks.read().select("seq")) == both
    store.ticks.compact()
    assert rows(store.ticks.read().select("seq")) == both
    store.ticks.append(old, 0)
    assert rows(store.ticks.read().select("seq")) == rows(old.unionByName(other).select("seq"))


def test_dropped_dates_stay_gone(spark, ticks, workdir):
    store = Store(spark, workdir)
    store.ticks.append(ticks, 0)
    store.ticks.compact()
    whole, day = store.ticks.read().persist(), date(2026, 3, 11)
    assert 0 < whole.where(F.col("trade_date") < day).count() < whole.count()
    for _ in range(2):
        store.ticks.drop_before(day)
        store.ticks.compact()
        assert rows(store.ticks.read()) == rows(whole.where(F.col("trade_date") >= day))
    store.ticks.append(ticks, 1)  # old dates among them, arriving late
    assert store.ticks.read().agg(F.min("trade_date")).first()[0] == day
    store.ticks.drop_before(date(2100, 1, 1))
    assert store.ticks.read().count() == 0


def test_many_loads_in_one_job_equal_one_by_one(spark, ticks, workdir, sf001):
    base = table_path(sf001, "candles_1s")
    bulk, single = (Store(spark, f"{workdir}/{n}", base_candles=base).candles for n in ("bulk", "single"))
    grouped = ticks.withColumn("load", F.floor(F.col("batch_id") / 5))
    loads = sorted(r[0] for r in grouped.select("load").distinct().collect())
    single.apply(grouped.where(F.col("load") == loads[0]), loads[0])
    single.fold()
    for n in loads[1:]:
        single.apply(grouped.where(F.col("load") == n), n)
    bulk.apply_loads(grouped.where(F.col("load") > loads[1]), "load")
    bulk.fold()
    bulk.apply_loads(grouped, "load")
    assert rows(bulk.read()) == rows(single.read())
    bulk.apply_loads(grouped, "load")
    bulk.compact()
    assert rows(bulk.read()) == rows(single.read())


def test_thousands_of_loads_with_gaps_are_merged_and_read(spark, ticks, workdir):
    odd = {n: "a0" for n in range(1, 20_000, 2)}
    stored = spark.range(20_000).select(F.col("id").alias("load_id"), F.lit("a0").alias("attempt"))
    assert committed_only(stored, odd).count() == len(odd)
    many = ticks.crossJoin(spark.range(20).withColumnRenamed("id", "copy")).withColumn("load", 2 * F.xxhash64("seq", "copy").bitwiseAND(2**40 - 1) + 1)
    store = Store(spark, workdir).candles
    store.apply_loads(many, "load")
    store.compact()
    store.apply_loads(many.withColumn("load", F.col("load") - 1), "load")
    twice = many.unionByName(many).drop("copy", "load")
    for _ in range(2):
        assert rows(store.read()) == rows(candles(twice, order="batch"))
        store.compact()


def test_backfill_undoes_double_counts(spark, ticks, sf001):
    stored = Tables(spark, sf001).candles()
    once = backfill_candles(stored, ticks)
    again = ticks.limit(50).withColumn("seq", F.col("seq") + 10**9)
    assert rows(backfill_candles(once, ticks.unionByName(again))) == rows(once)
    distinct = ticks.dropDuplicates(["ts", "symbol", "side", "price", "size", "order_type", "order_id"]).where("order_type != 'CANCEL'")
    assert once.where("rebuilt").agg(F.sum("volume")).first()[0] == distinct.agg(F.sum("size")).first()[0]
    kept = once.where("not rebuilt").drop("rebuilt")
    assert rows(kept) == rows(stored.join(once.where("rebuilt"), schema.CANDLE_KEY, "left_anti").select(*kept.columns))


def test_reading_since_a_time_equals_filtering(spark, ticks, workdir, sf001):
    store = Store(spark, workdir, base_candles=table_path(sf001, "candles_1s"))
    store.candles.apply(ticks, 0)
    since = datetime(2026, 3, 10, 15, 0, tzinfo=timezone.utc)
    assert rows(store.candles.read(since)) == rows(store.candles.read().where(F.col("ts_bucket") >= F.lit(since)))


def test_writing_a_load_again_replaces_it(spark, ticks, workdir):
    store = Store(spark, workdir)
    store.ticks.append(ticks.limit(5), 0)
    store.ticks.append(ticks.where("size > 100"), 0)
    assert rows(store.ticks.read().select("seq")) == rows(ticks.where("size > 100").select("seq"))


def test_a_load_does_not_read_earlier_ones(spark, sf001, workdir, monkeypatch):
    store = Store(spark, workdir)
    monkeypatch.setattr(store.ticks, "loads", None)
    ingest_load(store, Tables(spark, sf001).feed(), 0)
    assert store.log.is_committed(0)


@pytest.mark.parametrize("job", ["ingest_feed", "ingest_feed_stream", "candle_stream", "candles_with_watermark", "tick_stats_stream", "live_market_snapshot", "candle_upsert", "spoofing_alerts"])
def test_jobs_accept_an_empty_feed_and_quiet_days(spark, sf001, workdir, job):
    for name, columns in (("tick_feed", schema.FEED), ("ticks", schema.TICK), ("candles_1s", schema.CANDLE)):
        spark.createDataFrame([], columns).coalesce(1).write.parquet(f"{workdir}/{name}.parquet")
    assert getattr(stream_jobs, job)(spark, workdir).count() in (0, 1)


def _tick(seq, ts, size=10, kind="LIMIT"):
    return (seq, 0, ts, "AAA", "BUY", None, size, kind, "")


def test_zscore_window_of_two_days_reaches_back_two_days(spark):
    at = [datetime(2026, 3, day, 12, tzinfo=timezone.utc) for day in (9, 10, 11)]
    ticks = spark.createDataFrame([_tick(i, t, 10 * i) for i, t in enumerate(at)], schema.TICK)
    found = {r["seq"]: r["window_ticks"] for r in spoofing.order_size_zscore(ticks, 2 * 86_400).collect()}
    assert found == {0: 0, 1: 1, 2: 2}


@pytest.mark.parametrize("cancelled_ms, alerts", [(100, 0), (950, 1)])
def test_only_cancels_after_the_burst_raise_an_alert(spark, cancelled_ms, alerts):
    day = lambda s, ms=0: datetime(2026, 3, 9, 12, 0, s, ms * 1000, tzinfo=timezone.utc)
    quiet = [_tick(i, day(i), 10 + i % 2) for i in range(20)]
    burst = [_tick(20 + i, day(30, 900), 500) for i in range(2)] + [_tick(30 + i, day(30, cancelled_ms), 1, "CANCEL") for i in range(2)]
    assert spoofing.spoofing_alerts(spark.createDataFrame(quiet + burst, schema.TICK)).count() == alerts
