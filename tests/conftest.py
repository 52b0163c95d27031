"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import tempfile

import pytest

from paths import data_root
from ticklake.session import tuned_builder


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="ticklake-tests-")
    session = (
        tuned_builder("ticklake-tests", master="local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", work)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture()
def workdir(spark) -> str:
    """A fresh folder under the session's checkpoint root."""
    return tempfile.mkdtemp(prefix="case-", dir=spark.conf.get("spark.checkpoint.dir"))
