"""Token ids in Arrow files that allow random access without copying.

A dataset is a folder of pairs of Arrow IPC files, one pair per range of
document ids, in ascending order:

* ``part-N.ids.arrow``: the ids of all documents of the range, end ids
  included, one after another, cut into sequences of equal length. Every row
  has ``ids`` and ``mask``, both fixed-size lists; the mask is true for an id
  and false for the padding that fills the range's last sequence. All record batches
  but the last have the same number of rows, so the place of any sequence
  follows from its number, and a memory-mapped file serves it in place.
* ``part-N.docs.arrow``: ``doc_id`` and ``n_tokens`` of these documents.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.token_ids import encoder
from ticklake.llm.words import slices

SEQUENCE_LENGTH = 2048
ROWS_PER_BATCH = 256
DOCS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


def ids_schema(dtype: np.dtype, length: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))])


class _Sequences:
    """Cuts a growing run of ids into record batches of equal-length sequences."""

    def __init__(self, writer: pa.RecordBatchWriter, schema: pa.Schema):
        self._writer, self._schema = writer, schema
        self._length = schema.field("ids").type.list_size
        self._waiting: list[np.ndarray] = []
        self._n = 0

    def add(self, ids: np.ndarray) -> None:
        self._waiting.append(ids)
        self._n += len(ids)
        size = self._length * ROWS_PER_BATCH
        if self._n >= size:
            run = np.concatenate(self._waiting)
            whole = len(run) // size * size
            for at in range(0, whole, size):
                self._write(run[at : at + size], size)
            self._waiting, self._n = [run[whole:]], len(run) - whole

    def close(self) -> None:
        if self._n:
            self._write(np.concatenate(self._waiting), self._n)

    def _write(self, ids: np.ndarray, n: int) -> None:
        padded = np.zeros(-(-n // self._length) * self._length, ids.dtype)
        padded[:n] = ids
        mask = np.arange(len(padded)) < n
        arrays = [pa.FixedSizeListArray.from_arrays(pa.array(x), self._length) for x in (padded, mask)]
        self._writer.write_batch(pa.record_batch(arrays, schema=self._schema))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, length: int = SEQUENCE_LENGTH,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes whole texts, appends ``end_id`` to each, and writes them under ``path`` in ascending id order.

    Returns the dataset's list of files: part, n_docs, n_tokens. A null text is
    an empty one and still gets its end id; repeated ids stay side by side,
    null ids come first, and other columns are ignored. An empty table gives
    an empty list. A task that runs again replaces its files by equal ones.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        part, encode = task.partitionId(), encoder(tokenizer_file)
        store, folder = fs.FileSystem.from_uri(path)
        n_docs = n_tokens = 0
        files = {}
        try:
            for batch in (s for b in batches for s in slices(b, "text")):
                if not files:
                    store.create_dir(folder, recursive=True)
                    schemas = {"ids": ids_schema(encode.dtype, length), "docs": DOCS_SCHEMA}
                    for kind, schema in schemas.items():
                        name = posixpath.join(folder, f"part-{part:06d}.{kind}.arrow")
                        sink = store.open_output_stream(f"{name}.{task.taskAttemptId()}")
                        files[kind] = name, sink, pa.ipc.new_file(sink, schema)
                    sequences = _Sequences(files["ids"][2], schemas["ids"])
                ids, offsets = encode.encode(batch.column("text"), end_id)
                sequences.add(ids)
                files["docs"][2].write_batch(pa.record_batch([batch.column("id").cast(pa.int64()), pa.array(np.diff(offsets), pa.int64())], schema=DOCS_SCHEMA))
                n_docs, n_tokens = n_docs + batch.num_rows, n_tokens + len(ids)
            if files:
                sequences.close()
        finally:
            for _, sink, writer in files.values():
                writer.close()
                sink.close()
        for name, _, _ in files.values():
            store.move(f"{name}.{task.taskAttemptId()}", name)
        if files:
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([n_docs]), pa.array([n_tokens])], names=["part", "n_docs", "n_tokens"])

    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    files = ordered.mapInArrow(write, "part int, n_docs long, n_tokens long")
    files.write.parquet(f"{path.rstrip('/')}/files")
    return docs.sparkSession.read.schema(files.schema).parquet(f"{path.rstrip('/')}/files")


@dataclass
class TokenFile:
    """Random access to one file of sequences; views of a memory-mapped file aren't copied."""

    reader: pa.ipc.RecordBatchFileReader

    def __post_init__(self) -> None:
        self.length = self.reader.schema.field("ids").type.list_size
        self._at, self._ids = -1, np.zeros(0)

    def batch(self, number: int) -> np.ndarray:
        """The ids of one record batch, as one flat array."""
        if number != self._at:
            self._at, self._ids = number, self.reader.get_batch(number).column("ids").flatten().to_numpy()
        return self._ids

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of one sequence."""
        batch = self.reader.get_batch(number // ROWS_PER_BATCH)
        row = number % ROWS_PER_BATCH
        return tuple(batch.column(c)[row].values.to_numpy(zero_copy_only=c == "ids") for c in ("ids", "mask"))

    def ids(self, start: int, n: int) -> np.ndarray:
        """The n ids from place ``start`` of the file."""
        size, parts = self.length * ROWS_PER_BATCH, []
        while n > 0:
            parts.append(self.batch(start // size)[start % size :][:n])
            start, n = start + len(parts[-1]), n - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, np.uint32)])


def open_arrow(path: str, name: str) -> pa.ipc.RecordBatchFileReader:
    """One of the dataset's files, memory-mapped where it is local."""
    store, folder = fs.FileSystem.from_uri(path)
    name = posixpath.join(folder, name)
    return pa.ipc.open_file(pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name))


def read_token_files(files: DataFrame, path: str) -> DataFrame:
    """One row per document of the dataset, read from its files: doc_id, start, n_tokens, ids.

    ``start`` is the number of ids of all documents before it; ``ids`` holds
    unsigned little-endian 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            tokens, at = TokenFile(open_arrow(path, f"part-{row['part']:06d}.ids.arrow")), 0
            docs = open_arrow(path, f"part-{row['part']:06d}.docs.arrow")
            for i in range(docs.num_record_batches):
                batch = docs.get_batch(i)
                ends = at + np.cumsum(batch.column("n_tokens").to_numpy())
                starts = np.append(at, ends[:-1])
                ids = [tokens.ids(int(a), int(b - a)).astype("<u4").tobytes() for a, b in zip(starts, ends)]
                at = int(ends[-1])
                yield pa.record_batch([batch.column("doc_id"), pa.array(starts + row["before"]), batch.column("n_tokens"), pa.array(ids, pa.binary())],
                                      names=["doc_id", "start", "n_tokens", "ids"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks, "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
