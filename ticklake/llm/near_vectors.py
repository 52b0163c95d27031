"""Finding near-duplicate vectors by cross-polytope hashing.

A few fast random rotations (sign flips and Hadamard transforms) turn each
vector, and the coordinate largest in size names the closest corner of the
cross-polytope. Three such corners make a bucket. As near vectors may fall on
either side of a border, each also goes to the buckets of its next-best
corners. Vectors that share a bucket and a label are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.blocks import block_pairs
from ticklake.llm.graph import components, forest
from ticklake.llm.stored import stored
from ticklake.llm.words import mix

#: Independent tables, the rotations that make a bucket, and the corners tried for each. Of pairs with a cosine of
#: 0.98 in 64 dimensions, one table finds 93%, so four miss one in 40,000.
TABLES, ROTATIONS, CORNERS = 4, 3, 2
BLOCK = 1000
#: Members of a piece up to which its pairs are listed instead of multiplied as matrices.
SMALL = 48


def rotate(x: np.ndarray, seed: int) -> np.ndarray:
    """A random rotation of each row; the number of columns is a power of two."""
    signs = np.random.default_rng([seed, x.shape[1]]).choice([-1.0, 1.0], (3, x.shape[1]))
    for sign in signs:
        x, width = x * sign, 1
        while width < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, width)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), -1)
            width *= 2
        x = x / np.sqrt(x.shape[1])
    return x


def buckets(vectors: np.ndarray) -> np.ndarray:
    """The bucket keys of each vector, ``CORNERS ** 2`` for each table."""
    x = np.zeros((len(vectors), 1 << max(1, (vectors.shape[1] - 1).bit_length())))
    x[:, : vectors.shape[1]] = vectors
    keys = []
    for table in range(TABLES):
        both = np.full((len(x), 1), table, np.uint64)
        for part in range(ROTATIONS):
            turned = rotate(x, ROTATIONS * table + part)
            best = np.argsort(-np.abs(turned), axis=1)[:, :CORNERS]
            corner = (2 * best + (np.take_along_axis(turned, best, 1) < 0)).astype(np.uint64)
            both = (both[:, :, None] * np.uint64(2 * x.shape[1]) + corner[:, None, :]).reshape(len(x), -1)
        keys.append(mix(both + np.uint64(vectors.shape[1] << 44)))
    return np.concatenate(keys, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equally long lists as unit vectors in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column("dims").to_numpy()
        label = mix(batch.column("label_hash").to_numpy().view(np.uint64))
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            part = batch.take(pa.array(rows))
            keys = (mix(buckets(_matrix(part.column("vector"))) ^ label[rows, None])).view(np.int64)
            yield pa.record_batch([part.column("node"), pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), keys.shape[1]).cast(pa.list_(pa.int64()))], names=["node", "keys"])


def _common_before(bucket: np.ndarray | int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of bucket keys share one smaller than ``bucket``; keys are in the last axis and broadcast."""
    out = np.zeros(np.broadcast_shapes(a.shape[:-1], b.shape[:-1]), bool)
    width = CORNERS**ROTATIONS
    for k in range(a.shape[-1]):
        key = np.where(a[..., k] < bucket, a[..., k], -1)
        if (key != -1).any():
            for m in range(k // width * width, (k // width + 1) * width):  # only keys of one table can be equal
                out |= key == b[..., m]
    return out


def _links(piece: np.ndarray, bucket: np.ndarray, ends: tuple[np.ndarray, np.ndarray], x: np.ndarray, keys: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all linked pairs; ``piece`` numbers the rows' pieces, ``ends`` says on which sides of its piece a row stands.

    A pair that meets in several buckets counts in the one with the smallest key.
    """
    first = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
    length = np.diff(np.append(first, len(piece)))
    place, size = np.arange(len(piece)) - np.repeat(first, length), np.repeat(length, length)
    found = []
    for step in range(1, min(SMALL, int(length.max()))):
        j = np.flatnonzero((place >= step) & (size <= SMALL))
        i = j - step
        i, j = (r[(x[i] * x[j]).sum(1) >= min_cosine] for r in (i, j))
        new = ~_common_before(bucket[i], keys[i], keys[j])
        found.append((i[new], j[new]))
    for at, n in zip(first[length > SMALL], length[length > SMALL]):
        left, right = (at + np.flatnonzero(e[at : at + n]) for e in ends)
        linked = (x[left] @ x[right].T >= min_cosine) & ~_common_before(bucket[at], keys[left][:, None], keys[right][None])
        i, j = np.nonzero(linked)
        i, j = left[i], right[j]
        within = ends[0][at] and ends[1][at]
        found.append((i[i < j], j[i < j]) if within else (i, j))
    return tuple(np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in (0, 1))


def _compare(min_cosine: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The links in whole pieces: for each vector how many it has, and a few that connect the same vectors."""
        waiting: list[pa.RecordBatch] = []

        def links(table: pa.Table) -> Iterator[pa.RecordBatch]:
            table = table.combine_chunks()
            dims = np.array([len(v) for v in table.column("vector")]) if table.num_rows else np.zeros(0)
            for size in np.unique(dims):
                rows = table.filter(pa.array(dims == size)).combine_chunks()
                node, copies, block, bucket, low, high = (rows.column(c).to_numpy() for c in ("node", "copies", "block", "bucket", "low", "high"))
                keys = rows.column("keys").combine_chunks().flatten().to_numpy().reshape(len(node), -1)
                piece = np.cumsum(np.append(0, (bucket[1:] != bucket[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])))
                i, j = _links(piece, bucket, (block == low, block == high), _matrix(rows.column("vector").combine_chunks()), keys, min_cosine)
                n = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
                u, v = forest(node[i], node[j])
                linked = np.flatnonzero(n)
                yield pa.record_batch([pa.array(np.append(node[linked], u)), pa.array(np.append(node[linked], v)), pa.array(np.append(n[linked].astype(np.int64), np.zeros(len(u), np.int64)))], names=["a", "b", "n"])

        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            place = [batch.column(c).to_numpy() for c in ("bucket", "low", "high")]
            last = np.logical_and.reduce([p == p[-1] for p in place])
            cut = batch.num_rows - int(last.sum())  # the last piece may go on in the next batch
            if cut:
                yield from links(pa.Table.from_batches([*waiting[:-1], batch.slice(0, cut)]))
                waiting = [batch.slice(cut)]
        if waiting:
            yield from links(pa.Table.from_batches(waiting))

    return compare


def link_near_vectors(vectors: DataFrame, min_cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: id, n_links, component_id, kept.

    Vectors with equal labels and a cosine of at least ``min_cosine`` are
    linked. ``n_links`` counts a vector's direct links, ``component_id`` is the
    smallest id reachable over links, and one vector of each component is
    kept. Vectors that are null, empty, zero or hold null or non-finite
    components, and those without a label, link with nothing; nor do vectors
    of different length. Equal vectors are compared once and counted each.
    Ids are long integers and should be unique; other columns are ignored.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(vector, lambda v: v != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.xxhash64(F.col(label_col)).alias("label_hash"),
                          F.coalesce(finite & F.col(label_col).isNotNull(), F.lit(False)).alias("usable"))
    # Two hashes name a vector and its label; the smallest id stands for all its copies.
    rows = rows.withColumn("h", F.xxhash64("vector", "label_hash")).withColumn("g", F.xxhash64("label_hash", "vector", F.lit(1)))
    groups = rows.where("usable").groupBy("h", "g").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    copies = stored(rows.select("id", "h", "g", "usable").join(groups, ["h", "g"], "left").select("id", F.when(F.col("usable"), F.col("node")).alias("node"), "copies"), "copies")
    distinct = rows.where("usable").join(copies.where("id = node").select("id", "node", "copies").distinct(), "id").dropDuplicates(["node"])
    distinct = stored(distinct.select("node", "copies", "vector", "label_hash", F.size("vector").alias("dims")), "vectors")
    keys = stored(distinct.mapInArrow(_hashed, "node long, keys array<long>"), "buckets")

    # Only buckets with company get their vectors.
    places = keys.select("node", F.explode("keys").alias("bucket"))
    shared = block_pairs(places, "bucket", "node", BLOCK)
    pieces = shared.join(keys, "node").join(distinct.select("node", "copies", "vector"), "node")
    pieces = pieces.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    links = stored(pieces.mapInArrow(_compare(min_cosine), "a long, b long, n long"), "links")
    near = links.where("n > 0").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("near"))
    joined = components(links.where("n = 0"))
    found = copies.join(near, "node", "left").join(joined, "node", "left")
    component = F.coalesce("component", "node", "id")
    return found.select(F.col("id").alias(id_col), (F.coalesce("near", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("long").alias("n_links"),
                        component.alias("component_id"), (F.col("id") == component).alias("kept"))
