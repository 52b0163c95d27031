"""Physical plans: filters reach the Parquet scan and no job evaluates Python per row."""

from __future__ import annotations

import contextlib
import io

import pytest

from ticklake.plans import jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_lookback_filters_are_pushed_to_the_scan(spark, sf01):
    plan = plan_text(jobs.symbol_lookback(spark, sf01))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "EqualTo(symbol,QXR)" in pushed[0] and "GreaterThanOrEqual(ts," in pushed[0]


def test_candle_series_reads_only_needed_columns(spark, sf01):
    plan = plan_text(jobs.candle_series(spark, sf01))
    schema_line = next(line for line in plan.splitlines() if "ReadSchema" in line)
    assert "volume" in schema_line and "EqualTo(symbol,QXR)" in plan


def test_candles_shuffle_once(spark, sf01):
    plan = plan_text(jobs.candles_event_time(spark, sf01))
    tree = plan.split("\n\n", 1)[0]
    assert tree.count("Exchange (") == 1
    assert "hashpartitioning(ts_bucket" in plan


@pytest.mark.parametrize(
    "name",
    [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
     and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__ and n not in {"instant"}],
)
def test_no_python_evaluation(spark, sf01, name):
    plan = plan_text(getattr(jobs, name)(spark, sf01))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_daily_plan_does_not_depend_on_the_size_of_ids(spark, sf01):
    from pyspark.sql import functions as F

    from ticklake.operators.stats import daily_ohlcv

    ticks = spark.read.parquet(f"{sf01}/ticks.parquet")
    nodes = [[w for w in plan_text(daily_ohlcv(t)).split() if w.endswith("Aggregate")] for t in (ticks, ticks.withColumn("seq", F.col("seq") + 2**40))]
    assert nodes[0] == nodes[1]


def test_store_lookback_prunes_date_and_load_partitions(spark, sf001, workdir):
    from ticklake.sources.store import Store
    from ticklake.sources.tables import Tables, table_path
    from ticklake.streaming.ingest import ingest_load
    from ticklake.streaming.live import store_snapshot

    store = Store(spark, workdir, base_ticks=table_path(sf001, "ticks"), base_candles=table_path(sf001, "candles_1s"))
    ingest_load(store, Tables(spark, sf001).feed(), 0)
    _, stats = store_snapshot(store, "QXR", 5, "2026-03-11T19:00:00Z")
    partition_filters = [line for line in plan_text(stats).splitlines() if line.startswith("PartitionFilters")]
    assert len(partition_filters) == 2
    for line in partition_filters:
        assert "trade_date" in line and "2026-03-11" in line and "load_id" in line
