"""The command line lists every job and runs one."""

from __future__ import annotations

import os

from ticklake.plans.cli import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("candles_event_time", "answer_snapshot_requests", "ingest_feed_stream", "decode_feed"):
        assert name in out
    assert len(available_jobs()) >= 40


def test_runs_a_job_to_parquet(spark, sf001, workdir):
    out = os.path.join(workdir, "out")
    assert main(["run", "tick_stats", sf001, "--out", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.total_ticks >= row.cancels + row.limits + row.markets


def test_compacts_a_store(spark, sf001, workdir, capsys):
    from ticklake.sources.store import Store
    from ticklake.sources.tables import Tables
    from ticklake.streaming.ingest import ingest_load

    store = Store(spark, workdir)
    ingest_load(store, Tables(spark, sf001).feed(), 0)
    before = store.ticks.read().count()
    assert main(["compact", workdir]) == 0
    assert "through load 0" in capsys.readouterr().out
    assert store.ticks.read().count() == before
