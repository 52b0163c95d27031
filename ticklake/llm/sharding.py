"""Cutting a corpus into shards of near-equal bytes without separating equal texts."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of the text hash. Equal texts share a cell, and a cell is never cut.
CELLS = 1 << 16
#: Parts in which a cell's rows are numbered, so that a text with very many copies is no single task.
PARTS = 256


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """Where to cut ordered sizes into at most ``shards`` runs so that the largest run is as small as possible.

    Returns the end (exclusive) of every run. Binary search finds the smallest
    capacity for which filling runs greedily needs no more than ``shards``.
    """
    ends = list(accumulate(sizes))

    def cuts(capacity: int) -> list[int]:
        out, done = [], 0
        while len(out) < shards and (not out or out[-1] < len(sizes)):
            out.append(bisect_right(ends, done + capacity))
            done = ends[out[-1] - 1] if out[-1] else 0
        return out

    low, high = max(sizes, default=0), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if cuts(middle)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return cuts(high)


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, shard and slot (its place there, without gaps from 0).

    A document's size is its UTF-8 bytes plus 1. Texts are ordered by hash;
    groups of equal texts fall whole into one of ``CELLS`` hash ranges, whose
    sizes (at most ``CELLS`` numbers) are all the driver sees. A null text
    counts as an empty one. Repeated rows each get a slot; ties of id keep an
    arbitrary but gapless order. Other columns are ignored, and an empty table
    gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - (CELLS - 1).bit_length()).cast("int").alias("cell"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(PARTS)).cast("int").alias("part"),
    )
    parts = rows.groupBy("cell", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    cells = parts.groupBy("cell").agg(F.sum("bytes").alias("bytes")).orderBy("cell").collect()
    ends = cut_points([c["bytes"] for c in cells], shards)
    firsts = [cells[i]["cell"] for i in ends[:-1] if i < len(cells)]
    shard = sum((F.col("cell") >= first).cast("int") for first in firsts) if firsts else F.lit(0)

    # Rows before a part: the cells before its cell in the shard, then the parts before it in the cell.
    in_cell = Window.partitionBy("cell").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    in_shard = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cell_starts = (
        parts.groupBy("cell").agg(F.sum("n").alias("n"))
        .withColumn("shard", shard)
        .select("cell", "shard", F.coalesce(F.sum("n").over(in_shard), F.lit(0)).alias("cell_start"))
    )
    starts = (
        parts.select("cell", "part", F.coalesce(F.sum("n").over(in_cell), F.lit(0)).alias("part_start"))
        .join(F.broadcast(cell_starts), "cell")  # at most CELLS rows
    )
    place = F.row_number().over(Window.partitionBy("cell", "part").orderBy("id", "text_crc32", "size"))
    return (
        rows.withColumn("place", place - 1)
        .join(starts, ["cell", "part"])
        .select(F.col("id").alias(id_col), "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
                (F.col("cell_start") + F.col("part_start") + F.col("place")).alias("slot"))
    )
