"""Each job with reference SQL returns exactly what the SQL returns in DuckDB."""

from __future__ import annotations

import pytest

from compare import duckdb_rows, normalize
from ticklake.plans import jobs, stream_jobs
from ticklake.plans.reference_sql import reference_sql

SQL = reference_sql()


def job(name: str):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf01, name):
    df = job(name)(spark, sf01)
    expected = duckdb_rows(sf01, SQL[name])
    got = df.collect()
    assert len(got) == len(expected)
    assert normalize(got) == normalize(expected)


def test_ordered_series_is_in_time_order(spark, sf01):
    rows = jobs.candle_series(spark, sf01).collect()
    buckets = [r.ts_bucket for r in rows]
    assert buckets == sorted(buckets) and len(set(buckets)) == len(buckets)
