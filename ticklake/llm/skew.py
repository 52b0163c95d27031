"""Joining rows to a table of values where a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one row in so many is matched by broadcast; there are at most as many such keys.
HOT_SHARE = 2000


def join_values(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` to ``values``, which has each key once.

    Rows of frequent keys stay where they are, so that no task gets all of
    them. ``rows`` is read three times and should be a stored table. Rows with
    a null key stay, without values.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).count()
    total = rows.count()
    hot = F.broadcast(counts.where(F.col("count") * HOT_SHARE > total).select(key, F.lit(True).alias("_hot")))
    marked = rows.join(hot, key, "left")
    frequent = marked.where("_hot").drop("_hot").join(F.broadcast(values.join(hot, key, "left_semi")), key, "left")
    return marked.where("_hot is null").drop("_hot").join(values, key, "left").unionByName(frequent)
