"""Connected components of a table of links, by star contractions that never gather a component in one place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ticklake.llm.stored import stored


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the links a-b, every node that isn't the smallest of its component, and that smallest node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        for side in (x, y):
            np.minimum.at(new, root[side], low)
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    rest = root != np.arange(len(nodes))
    return nodes[rest], nodes[root[rest]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the links of each batch by the shortest ones that connect the same nodes."""
    for batch in batches:
        u, v = forest(batch.column("u").to_numpy(), batch.column("v").to_numpy())
        yield pa.record_batch([pa.array(u), pa.array(v)], names=["u", "v"])


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every linked node but the smallest of its component, which names it.

    Nodes are long integers. Links may repeat, in either direction; links of a
    node to itself are ignored, and no links give no rows. Both sides of every
    join are shuffled, so no table of links passes through the driver.
    """
    def ordered(df: DataFrame, x: str, y: str) -> DataFrame:
        return df.select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v")).where("u > v")

    def mark(df: DataFrame) -> Row:
        return df.select(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    edges = stored(ordered(links, a, b).mapInArrow(_contract, "u long, v long").distinct(), "links")
    before = mark(edges)
    while before[0]:
        # Every node's neighbours above it move to its smallest neighbour, then those below it do.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        up = both.join(low.hint("merge"), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(low.hint("merge"), "u")
        down = ordered(down, "v", "m").unionByName(low.select("u", F.col("m").alias("v"))).distinct()
        edges = stored(down, "links")
        if (after := mark(edges)) == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
