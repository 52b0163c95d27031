"""Batch readers for the stored tick tables.

Each reader passes a declared schema, so Spark skips inference and only the
columns a query uses are read from Parquet (column pruning), while filters on
``symbol``, ``ts`` and ``ts_bucket`` are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake import schema


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Raw queue messages ``(seq, batch_id, received_at, redelivered, value)``."""
    return spark.read.schema(schema.FEED).parquet(path)


def read_ticks(spark: SparkSession, path: str) -> DataFrame:
    """Stored typed ticks."""
    return spark.read.schema(schema.TICK).parquet(path)


def read_candles(spark: SparkSession, path: str) -> DataFrame:
    """Stored one-second candle state."""
    return spark.read.schema(schema.CANDLE).parquet(path)


def read_snapshot_requests(spark: SparkSession, path: str) -> DataFrame:
    """Logged dashboard polls."""
    return spark.read.schema(schema.SNAPSHOT_REQUEST).parquet(path)


def tables(spark: SparkSession, tables_dir: str) -> "Tables":
    return Tables(spark, tables_dir)


class Tables:
    """The four tick tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def feed(self) -> DataFrame:
        return read_feed(self.spark, table_path(self.dir, "tick_feed"))

    def ticks(self) -> DataFrame:
        return read_ticks(self.spark, table_path(self.dir, "ticks"))

    def candles(self) -> DataFrame:
        return read_candles(self.spark, table_path(self.dir, "candles_1s"))

    def snapshot_requests(self) -> DataFrame:
        return read_snapshot_requests(self.spark, table_path(self.dir, "snapshot_requests"))
