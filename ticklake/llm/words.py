"""Word boundaries and word hashes of whole Arrow text columns, computed with numpy on the UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words made of digits, letters and everything beyond ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[97:123] = ALNUM[128:] = True

#: Bytes of words that only ASCII white space separates.
SPACED = np.ones(256, bool)
SPACED[9:14] = SPACED[32] = False

_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 18


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    def powers(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return powers(_BASE), powers(pow(_BASE, -1, 2**64))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column and its n + 1 row offsets into them; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text_col: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch cut between rows into parts of about ``max_bytes`` of text, which bounds working memory and what a reused worker keeps of it."""
    pa.default_memory_pool().release_unused()  # what earlier batches and tasks have left
    _, offsets = text_buffers(batch.column(text_col))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def word_places(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word, in text order; ``word_bytes`` tells which bytes belong to words."""
    is_word = word_bytes[data]
    first = is_word.copy()
    first[1:] &= ~is_word[:-1]
    rows_at = offsets[:-1][offsets[:-1] < len(data)]
    first[rows_at] = is_word[rows_at]
    last = is_word.copy()
    last[:-1] &= ~is_word[1:] | first[1:]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hashes_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end; places are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _BLOCK, "right")))
        a, b = starts[at], ends[to - 1]
        powers, inverses = _powers(max(_BLOCK, int(b - a)))
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[a:b]] * powers[: b - a], out=sums[1:])
        out[at:to] = (sums[ends[at:to] - a] - sums[starts[at:to] - a]) * inverses[starts[at:to] - a]
        at = to
    return mix(out)


def word_hashes(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every lower-cased word, in text order, and each row's n + 1 offsets into the words."""
    low = LOWER[data]
    starts, ends = word_places(low, offsets, word_bytes)
    return hashes_of(low, starts, ends), np.searchsorted(starts, offsets)
