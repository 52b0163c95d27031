"""Writing an intermediate table once, so that later steps and lost executors read it instead of recomputing it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ticklake.session import fresh_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, written as Parquet under the session's checkpoint folder and read back."""
    spark = df.sparkSession
    path = fresh_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
