"""Comparing all members of a group with each other in pieces of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, group: str, member: str, block_size: int) -> DataFrame:
    """Copies each group's members to all pairs of its blocks; adds ``low``, ``high`` and ``block``.

    Rows with equal group, low and high are one piece of about twice
    ``block_size`` members at most. If low equals high, the piece stands for
    all pairs within it, else for those between its two blocks. Groups of one
    member are left out.
    """
    counts = members.groupBy(group).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block_size).cast("int")
    dealt = members.join(counts, group).withColumn("_n", blocks).withColumn("block", F.pmod(F.xxhash64(F.col(member), F.lit(7)), F.col("_n")).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    return dealt.withColumn("low", F.least("block", "_other")).withColumn("high", F.greatest("block", "_other")).drop("_n", "_other")
