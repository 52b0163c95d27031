"""Finding all documents whose sets of word shingles have a Jaccard similarity of 0.75 or more.

Every set is put in one order, rare shingles first. Two similar sets share
three quarters of either, so they meet among the first quarter of their
shingles and one more. An index of these, and of some more so that they meet
several times, yields the pairs to verify. Which shingles are frequent is
learned from a sample of the documents. This decides how many pairs there are
to verify, and never which links are found.

Documents with equal sets count as one throughout. Pairs are verified in two
rounds: first one promising partner for each set, then every remaining pair
that would join two components. This gives exactly the components of all
links, while a group of near copies is never compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.blocks import block_pairs
from ticklake.llm.graph import components, forest
from ticklake.llm.stored import stored
from ticklake.llm.url_filter import bloom_filter, may_contain
from ticklake.llm.words import SPACED, mix, slices, text_buffers, word_hashes

WORDS = 5
#: Of so many sets, one is in the sample that tells the frequent shingles; the sets it has at most; the shingles it names at most.
SAMPLE_EVERY, SAMPLED_SETS, FREQUENT = 16, 50_000, 1 << 18
#: Similar sets share one index entry, and one more for so many shingles of the smaller set.
SHINGLES_PER_SPARE = 16
#: Members of an index entry up to which all pairs are candidates.
FULL_ENTRY = 24
#: Sets that are compared at once where families are compared in full.
BLOCK = 500
#: Members of an entry that a task holds at once.
LONGEST_RUN = 2_000_000
#: Sets that a task remembers to have sent.
REMEMBERED_SETS = 1_000_000


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted 64-bit hashes of every text's different shingles; a shorter text is one shingle of all its words."""
    words, at = word_hashes(*text_buffers(texts), SPACED)
    spread = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)
    n = max(0, len(words) - WORDS + 1)
    rolling = np.zeros(n, np.uint64)
    for i in range(WORDS):
        rolling += words[i : i + n] * spread[i]
    rolling = mix(rolling)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= WORDS:
            yield np.unique(rolling[a : b - WORDS + 1])
        else:
            yield mix((words[a:b] * spread[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)) if b > a else words[:0]


def set_key(shingles: np.ndarray) -> int:
    """Identifies a set by its content."""
    return int(mix(mix(shingles).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64)[0])


def frequent_shingles(heads: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The sample's most frequent shingles in ascending order, and how often each occurs there."""
    one_in = max(1, heads.count() // (SAMPLE_EVERY * SAMPLED_SETS))
    sample = heads.where(F.col("sample").isNotNull() & (F.pmod(F.xxhash64("node"), F.lit(one_in)) == 0))
    counts = sample.select(F.explode("sample").alias("shingle")).groupBy("shingle").count().where("count > 2")
    found = counts.orderBy(F.desc("count"), "shingle").limit(FREQUENT).toArrow()
    shingles = found.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], np.minimum(found.column("count").to_numpy(), 65535).astype(np.uint16)[order]


def index_entries(shingles: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The set's first shingles, rare ones before frequent ones: as many as make it meet similar sets often enough."""
    known, counts = frequent
    often = np.zeros(len(shingles), np.uint16)
    if len(known):
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        often = np.where(known[at] == shingles, counts[at], often)
    return shingles[np.argsort(often, kind="stable")[: len(shingles) // 4 + 1 + len(shingles) // SHINGLES_PER_SPARE]]


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Key and shingles of every different non-empty set that a task meets."""
    sent: set[int] = set()
    for batch in (s for b in batches for s in slices(b, "text")):
        for shingles in shingle_sets(batch.column("text")):
            if len(shingles) and (key := set_key(shingles)) not in sent:
                if len(sent) >= REMEMBERED_SETS:
                    sent.clear()
                sent.add(key)
                yield key, shingles


def _heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key and size of each document's set, and for some sets the shingles, as a sample."""
    for batch in (s for b in batches for s in slices(b, "text")):
        keys, sizes, sample = [], [], {}
        for shingles in shingle_sets(batch.column("text")):
            keys.append(set_key(shingles))
            sizes.append(len(shingles))
            if keys[-1] % SAMPLE_EVERY == 0:
                sample.setdefault(keys[-1], (len(keys) - 1, shingles.view(np.int64)))
        shown = dict(sample.values())
        columns = pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array([shown.get(i) for i in range(len(keys))], pa.list_(pa.int64()))
        yield pa.record_batch([batch.column("id"), *columns], names=["id", "node", "n", "sample"])


def _index(frequent: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Makes the index's rows: entry, set, its size, and the entry's place in the set's order."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, int, int]] = []

        def rows() -> pa.RecordBatch:
            lengths = [len(e) for e, _, _ in waiting]
            entries = np.concatenate([e for e, _, _ in waiting]).view(np.int64)
            node, n = (np.repeat(np.array([w[i] for w in waiting], kind), lengths) for i, kind in ((1, np.int64), (2, np.int32)))
            place = np.concatenate([np.arange(x, dtype=np.int32) for x in lengths])
            return pa.record_batch([pa.array(c) for c in (entries, node, n, place)], names=["entry", "node", "n", "place"])

        total = 0
        for key, shingles in _sets(batches):
            waiting.append((index_entries(shingles, frequent.value), key, len(shingles)))
            total += len(waiting[-1][0])
            if total > 200_000:
                yield rows()
                waiting, total = [], 0
        if waiting:
            yield rows()

    return index


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of the sets that share an entry; rows come sorted by entry and size.

    Entries with many members give each one two partners, and also rows
    without a partner, which tell who is in them, their first member and size,
    and how many entries the set can spare and still share one with each similar set.
    For a pair, ``spare`` is the number of entries that it shares beyond one if it is similar.
    """
    tail = [np.zeros(0, np.int64)] * 4
    parted = 0, 0  # the last entry that was too long to be held at once, and its first member

    def of(entry: np.ndarray, node: np.ndarray, n: np.ndarray, rank: np.ndarray) -> pa.RecordBatch:
        if len(entry):  # copies of a set that several tasks have sent
            new = np.append(True, (entry[1:] != entry[:-1]) | (node[1:] != node[:-1]))
            entry, node, n, rank = entry[new], node[new], n[new], rank[new]
        first = np.flatnonzero(np.append(True, entry[1:] != entry[:-1])) if len(entry) else np.zeros(0, np.int64)
        length = np.diff(np.append(first, len(entry)))
        place = np.arange(len(entry)) - np.repeat(first, length)
        size = np.repeat(length, length)
        a, b = [], []
        for step in range(1, min(FULL_ENTRY, int(length.max(initial=1)))):
            later = np.flatnonzero((place >= step) & ((size <= FULL_ENTRY) | (step == 1)))
            a.append(later - step)
            b.append(later)
        in_parts = entry == parted[0]
        large = np.flatnonzero((size > FULL_ENTRY) | in_parts)
        leader = np.where(in_parts, parted[1], node[np.repeat(first, length)])[large]
        members = np.where(in_parts, LONGEST_RUN, np.minimum(size, LONGEST_RUN))[large]
        # In a large entry, the first set of every size class of a fifth is the other partner.
        if len(large):
            classes = np.stack([entry[large], np.floor(np.log(n[large]) / np.log(1.2)).astype(np.int64)])
            starts = np.flatnonzero(np.append(True, (classes[:, 1:] != classes[:, :-1]).any(0)))
            a.append(np.repeat(large[starts], np.diff(np.append(starts, len(large)))))
            b.append(large)
        a, b = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (a, b))
        # What follows an entry in both sets must be enough for them to be similar, but for the spare entries before it.
        most = np.minimum(n[a] - rank[a], n[b] - rank[b]) + n[a] // SHINGLES_PER_SPARE
        near = (node[a] != node[b]) & (4 * n[a] >= 3 * n[b]) & (7 * most >= 3 * (n[a] + n[b]))
        low, high = np.minimum(node[a], node[b])[near], np.maximum(node[a], node[b])[near]
        order = np.lexsort((high, low))
        low, high, smaller = low[order], high[order], n[a][near][order]
        new = np.flatnonzero(np.append(True, (low[1:] != low[:-1]) | (high[1:] != high[:-1]))) if len(low) else np.zeros(0, np.int64)
        none, shared = np.zeros(len(new), np.int64), np.diff(np.append(new, len(low)))
        spare = smaller[new] // SHINGLES_PER_SPARE, -(-3 * n[large] // 4) // SHINGLES_PER_SPARE
        columns = (low[new], node[large]), (high[new], entry[large]), (shared, np.zeros(len(large), np.int64)), (none, leader), (none, members), spare
        return pa.record_batch([pa.array(np.append(*c)) for c in columns], names=["a", "b", "shared", "leader", "members", "spare"])

    for batch in batches:
        columns = [np.concatenate([t, batch.column(c).to_numpy()]) for t, c in zip(tail, ("entry", "node", "n", "place"))]
        if not len(columns[0]):
            continue
        cut = int(np.searchsorted(columns[0], columns[0][-1]))  # the last entry may go on in the next batch
        tail = [c[cut:] for c in columns]
        yield of(*(c[:cut] for c in columns))
        if len(tail[0]) > LONGEST_RUN:  # its parts stay connected through one common member
            if tail[0][0] != parted[0]:
                parted = tail[0][0], tail[1][0]
            yield of(*tail)
            tail = [c[-1:] for c in tail]
    yield of(*tail)


#: Bytes kept of each shingle's hash for verifying; two different shingles of a pair look alike once in a trillion.
KEPT = 5


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets are similar enough."""
    for batch in batches:
        left, right, keep = batch.column("left"), batch.column("right"), []
        for i in range(batch.num_rows):
            x, y = (np.frombuffer(c[i].as_buffer(), f"V{KEPT}") for c in (left, right))
            wide = np.zeros((len(x) + len(y), 8), np.uint8)
            wide[: len(x), :KEPT], wide[len(x) :, :KEPT] = (z.view(np.uint8).reshape(-1, KEPT) for z in (x, y))
            values = np.sort(wide.view(np.uint64).ravel())
            both = int((values[1:] == values[:-1]).sum())
            keep.append(100 * both >= 75 * (len(values) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links_across(piece: pa.Table) -> pa.Table:
    """Links between the parts of a family within one pair of blocks, as few as connect the same sets."""
    node, part, block = (piece.column(c).to_numpy() for c in ("node", "part", "block"))
    raw = piece.column("set").combine_chunks()
    sets = [np.frombuffer(s.as_buffer(), np.uint8).reshape(-1, KEPT) for s in raw]
    n = np.array([len(s) for s in sets])
    # Shingles counted by a part of their hash: rows that share too few counts can't share enough shingles.
    counts = np.zeros((len(sets), 4096), np.float32)
    for row, s in zip(counts, sets):
        row[:] = np.bincount(s[:, 0].astype(np.int64) << 4 | s[:, 1] & 15, minlength=4096)
    left, right = (np.flatnonzero(block == piece.column(c)[0].as_py()) for c in ("low", "high"))
    most = counts[left] @ counts[right].T
    x, y = n[left][:, None], n[right]
    i, j = np.nonzero((100 * most >= 75 * (x + y - most)) & (4 * x >= 3 * y) & (4 * y >= 3 * x) & (part[left][:, None] != part[right]))
    pairs = pa.record_batch([pa.array(node[left[i]]), pa.array(node[right[j]]), pa.array(left[i]), pa.array(right[j])], names=["a", "b", "x", "y"])
    found = []
    for at in range(0, len(i), 2000):
        some = pairs.slice(at, 2000)
        whole = pa.record_batch([*some.columns[:2], raw.take(some.column("x")), raw.take(some.column("y"))], names=["a", "b", "left", "right"])
        found += _linked(iter([whole]))
    linked = pa.Table.from_batches(found, pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    a, b = forest(linked.column("a").to_numpy(), linked.column("b").to_numpy())
    return pa.table({"a": a, "b": b})


def _kept_sets(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """(node, set) for the named sets and perhaps a few others, made again from the texts."""
    blocks = docs.sparkSession.sparkContext.broadcast(bloom_filter(nodes, F.col("node")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, kept, size = [], [], 0

        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(keys, pa.int64()), pa.array(kept, pa.binary())], names=["node", "set"])

        for key, shingles in _sets(batches):
            if may_contain(blocks.value, np.array([key]))[0]:
                keys.append(key)
                kept.append(shingles.view(np.uint8).reshape(-1, 8)[:, :KEPT].tobytes())
                size += len(kept[-1])
            if size > 1 << 20:
                yield rows()
                keys, kept, size = [], [], 0
        yield rows()

    return docs.mapInArrow(sets, "node long, set binary").dropDuplicates(["node"])


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that are linked."""
    left, right = (sets.select(F.col("node").alias(x), F.col("set").alias(side)) for x, side in (("a", "left"), ("b", "right")))
    return pairs.select("a", "b").join(left.hint("merge"), "a").join(right.hint("merge"), "b").mapInArrow(_linked, "a long, b long")


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_shingles, component_id (the smallest id reachable over links, itself included).

    Words are what ASCII white space separates, with A-Z lower-cased. Null
    texts and texts without words have no shingles and link with nothing;
    repeated rows are documents of their own; other columns are ignored. Joins
    shuffle both sides, as these tables grow with the corpus and a broadcast
    would gather them in the driver.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    heads = stored(source.mapInArrow(_heads, f"id {id_type}, node long, n long, sample array<long>"), "documents")
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(heads))
    index = source.mapInArrow(_index(frequent), "entry long, node long, n int, place int").repartition("entry").sortWithinPartitions("entry", "n", "node")
    pairs = index.mapInArrow(_pairs, "a long, b long, shared long, leader long, members long, spare long").groupBy("a", "b")
    pairs = stored(pairs.agg(F.sum("shared").alias("shared"), *(F.max(c).alias(c) for c in ("leader", "members", "spare"))), "pairs")

    # Entries with many members are not compared in full, so a similar pair may share none but these. If each set leaves
    # out the most crowded ones that it can spare, an entry common to both remains.
    crowded = pairs.where("shared = 0").groupBy(F.col("a").alias("node")).agg(F.max("spare").alias("spare"), F.sort_array(F.collect_list(F.struct("members", "b", "leader"))).alias("entries"))
    crowded = stored(crowded.select("node", F.size("entries").alias("crowded"), F.slice("entries", F.lit(1), F.greatest(F.lit(0), F.size("entries") - F.col("spare").cast("int"))).alias("telling")), "crowded")
    telling = crowded.select("node", F.explode("telling").alias("e")).select("node", F.col("e.b").alias("entry"), F.col("e.leader").alias("leader"))

    # Pairs that share too few entries, even if all crowded ones of either set are common to both, are not similar.
    found = pairs.where("shared > 0")
    for end in ("a", "b"):
        found = found.join(crowded.select(F.col("node").alias(end), F.col("crowded").alias(f"{end}_crowded")).hint("merge"), end, "left")
    found = stored(found.where("shared + least(coalesce(a_crowded, 0), coalesce(b_crowded, 0)) > spare").select("a", "b", "shared"), "found")
    met = found.select(F.col("a").alias("node")).unionByName(found.select(F.col("b").alias("node"))).unionByName(telling.select("node")).distinct()
    sets = stored(_kept_sets(met, source), "sets")

    # First round: of the partners that share most entries with a set, the one with the smallest key.
    sides = found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b"), "shared"))
    most = sides.groupBy("a").agg(F.max("shared").alias("most"))
    first = sides.join(most.hint("merge"), "a").where("2 * shared >= most").groupBy("a").agg(F.min("b").alias("b"))
    first = stored(first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    links = stored(_verified(first, sets), "verified")
    groups = components(links)

    def across(candidates: DataFrame) -> DataFrame:
        """The pairs whose ends are in different components so far."""
        for end in ("a", "b"):
            candidates = candidates.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_in")).hint("merge"), end, "left")
        return candidates.where(F.coalesce("a_in", "a") != F.coalesce("b_in", "b")).select("a", "b")

    rest = stored(across(found.select("a", "b")).join(first.hint("merge"), ["a", "b"], "left_anti"), "pairs")
    links = links.unionByName(stored(_verified(rest, sets), "verified"))
    groups = components(links)

    # Where the members of a telling entry are still in different components, they hang together as a family, which is
    # compared in blocks.
    placed = stored(telling.join(groups.hint("merge"), "node", "left").withColumn("part", F.coalesce("component", "node")), "telling")
    apart = placed.groupBy("entry").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("entry")
    ties = stored(placed.join(apart.hint("merge"), "entry").select("node", "part", "leader").distinct(), "ties")
    if not ties.isEmpty():
        families = components(ties, "node", "leader").withColumnRenamed("component", "family")
        inside = ties.select("node", "part").distinct().join(families.hint("merge"), "node", "left")
        inside = stored(inside.select("node", F.coalesce("family", "node").alias("family"), "part"), "families")
        pieces = block_pairs(inside, "family", "node", BLOCK).join(sets.select("node", "set").hint("merge"), "node")
        links = links.unionByName(pieces.groupBy("family", "low", "high").applyInArrow(_links_across, "a long, b long"))
        groups = components(stored(links, "verified"))

    placed = heads.join(groups.hint("merge"), "node", "left").withColumn("root", F.coalesce("component", "node"))
    smallest = placed.where("n > 0").groupBy("root").agg(F.min("id").alias("smallest"))
    return placed.join(smallest.hint("merge"), "root", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id"))
