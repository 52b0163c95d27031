"""Packing documents into training sequences along a space-filling curve.

Every document becomes a hashed vector of its token ids, which a fixed random
projection takes to three dimensions. Documents sorted by their place on the
Hilbert curve through that space have similar neighbours, and sequences are
filled along the curve, so a sequence holds related texts. Documents are cut
wherever a sequence is full, so only the very last sequence has padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.stored import stored
from ticklake.llm.token_ids import encoder
from ticklake.llm.words import mix, slices

DIMENSIONS, BITS = 3, 10
FEATURES = 4096


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place on the Hilbert curve of each row of grid coordinates (integers below 2**bits)."""
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    # Undo the curve's rotations and reflections from the coarsest bit down, then Gray-code the axes.
    for b in range(bits - 1, 0, -1):
        bit, rest = 1 << b, (1 << b) - 1
        for i in range(dims):
            on = (x[i] & bit) != 0
            swap = np.where(on, 0, (x[0] ^ x[i]) & rest)
            x[0] ^= np.where(on, rest, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << b), (1 << b) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(dims):
            key = key << 1 | x[i] >> b & 1
    return key


def curve_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The Hilbert key of each text's hashed and projected token counts; every text has at least one id."""
    projection = np.random.default_rng(5).normal(size=(FEATURES, DIMENSIONS))
    feature = (mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(FEATURES)).astype(np.int64)
    rows = projection[feature[ids & 0xFFFF]]
    means = np.add.reduceat(rows, offsets[:-1]) / np.diff(offsets)[:, None]
    cells = (1 << BITS) / (1 + np.exp(-8 * means))
    return hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1))


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Packs all documents into sequences of ``length`` ids; one row per piece of a document.

    Returns doc_id, start (the document's ids before the piece), length, ids
    (unsigned little-endian 32-bit integers), doc_tokens, sequence_id and
    offset (the piece's place in its sequence). Sequences are numbered along
    the curve; all but the last are full. A null or empty text is a lone end
    id. Repeated rows are packed once each, other columns are ignored, and an
    empty table gives no rows.
    """
    spark = docs.sparkSession

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, uid = encoder(tokenizer_file), TaskContext.get().partitionId() << 40
        for batch in (s for b in batches for s in slices(b, "text")):
            ids, offsets = to_ids.encode(batch.column("text"), end_id)
            keys = curve_keys(ids, offsets)
            raw = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(offsets.astype(np.int64) * ids.itemsize), pa.py_buffer(ids)])
            yield pa.record_batch([pa.array(np.arange(uid, uid + batch.num_rows)), batch.column("id"), pa.array(keys), pa.array(np.diff(offsets), pa.int64()), raw.cast(pa.binary())],
                                  names=["uid", "id", "key", "n", "ids"])
            uid += batch.num_rows

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    encoded = stored(source.mapInArrow(encode, f"uid long, id {id_type}, key long, n long, ids binary"), "encoded")

    def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = done + np.cumsum(batch.column("n").to_numpy())
            if len(ends):
                yield pa.record_batch([batch.column("uid"), pa.array(np.append(done, ends[:-1])), pa.array(np.full(len(ends), part, np.int32)), batch.column("n")], names=["uid", "at", "part", "n"])
                done = int(ends[-1])

    # Places along the curve: within each range first, then the ranges before it.
    along = encoded.select("uid", "key", "n").repartitionByRange("key", "uid").sortWithinPartitions("key", "uid")
    along = stored(along.mapInArrow(running, "uid long, at long, part int, n long"), "curve")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    ranges = along.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    places = along.join(F.broadcast(ranges), "part").select("uid", (F.col("at") + F.col("before")).alias("place"))

    width = encoder(tokenizer_file).dtype

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, n = batch.column("place").to_numpy(), batch.column("n").to_numpy()
            first, last = place // length, (place + n - 1) // length
            row = np.repeat(np.arange(len(n)), last - first + 1)
            sequence = np.arange(len(row)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1) + first[row]
            begin = np.maximum(place[row], sequence * length)
            end = np.minimum(place[row] + n[row], (sequence + 1) * length)
            start = begin - place[row]
            raw = batch.column("ids")
            texts = [np.frombuffer(raw[i].as_buffer(), width) for i in range(len(n))]
            ids = [texts[r][s : s + m].astype("<u4").tobytes() for r, s, m in zip(row.tolist(), start.tolist(), (end - begin).tolist())]
            yield pa.record_batch([batch.column("id").take(pa.array(row)), pa.array(start), pa.array(end - begin), pa.array(ids, pa.binary()), pa.array(n[row]), pa.array(sequence), pa.array(begin - sequence * length)],
                                  names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return encoded.join(places, "uid").select("id", "place", "n", "ids").mapInArrow(
        cut, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
