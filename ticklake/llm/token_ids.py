"""Token ids of whole text columns from a tokenizer file of the ``tokenizers`` library.

Most words of a corpus repeat, so each distinct word goes through the
tokenizer once per worker and the ids of a text are gathered from those of its
words. This holds for tokenizers that never join what white space separates,
drop the white space itself, and start a new token where a word's letters give
way to marks.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ticklake.llm.words import SPACED, hashes_of, text_buffers, word_places

#: Words whose ids a worker remembers between batches.
REMEMBERED_WORDS = 600_000
#: Words that share one call of the tokenizer.
RUN = 500

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
#: ASCII marks, but for the bar with which special tokens end.
_MARK = np.zeros(256, bool)
_MARK[33:48] = _MARK[58:65] = _MARK[91:97] = _MARK[[123, 125, 126]] = True


def _parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words; marks that end a word after an ASCII letter are a word of their own, so that "end." shares the ids of "end"."""
    starts, ends = word_places(data, offsets, SPACED)
    rest = np.arange(len(data), dtype=np.int32)
    rest[_MARK[data]] = 0
    cut = np.maximum.accumulate(rest)[ends - 1].astype(np.int64) + 1 if len(ends) else ends
    cut = cut[(cut > starts) & (cut < ends) & _LETTER[data[cut - 1]]]
    return np.sort(np.append(starts, cut), kind="stable"), np.sort(np.append(ends, cut), kind="stable")


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The text at some places, as an Arrow column."""
    n = ends - starts
    at = np.append(0, np.cumsum(n))
    raw = data[np.arange(at[-1]) + np.repeat(starts - at[:-1], n)]
    return pa.Array.from_buffers(pa.large_string(), len(n), [None, pa.py_buffer(at), pa.py_buffer(raw)])


class WordEncoder:
    """Encodes text columns; made once per Python worker and file by ``encoder``."""

    def __init__(self, tokenizer_file: str):
        # Spark's tasks use all cores already; threads of the tokenizer's own would only keep memory in every worker.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        wide = self._tokenizer.get_vocab_size(with_added_tokens=True) > 1 << 16
        self.dtype = np.dtype("<u4" if wide else "<u2")
        # Where the vocabulary marks the end of a word, many words can share one call.
        self._word_end = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends = np.zeros(1 << 20, bool)
        if self._word_end:
            self._ends[[i for t, i in self._tokenizer.get_vocab().items() if t.endswith(self._word_end)]] = True
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)  # of the known words, sorted
        self._first, self._n = np.zeros(0, np.int64), np.zeros(0, np.int64)  # where their ids are
        self._ids = np.zeros(0, self.dtype)

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self._hashes, hashes)
        return np.append(self._hashes, np.uint64(0))[at] == hashes if len(self._hashes) else np.zeros(len(hashes), bool)

    def _learn(self, hashes: np.ndarray, words: pa.Array) -> None:
        """Remembers the ids of words, encoding runs of purely alphabetic ones together."""
        alone = np.ones(len(words), bool)
        found, order = [], []
        if self._word_end:
            plain = np.flatnonzero(np.asarray(pc.utf8_is_alpha(words)))
            runs = [plain[i : i + RUN] for i in range(0, len(plain), RUN)]
            texts = [" ".join(words.take(pa.array(r)).to_pylist()) for r in runs]
            for run, encoding in zip(runs, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                ids = np.array(encoding.ids, self.dtype)
                ends = np.flatnonzero(self._ends[ids]) + 1
                if len(ends) == len(run):  # else a letter became several tokens' worth of text
                    alone[run] = False
                    order.append(run)
                    found.append((ids, np.diff(ends, prepend=0)))
        rest = np.flatnonzero(alone)
        encodings = [e.ids for e in self._tokenizer.encode_batch_fast(words.take(pa.array(rest)).to_pylist(), add_special_tokens=False)]
        found.append((np.array([i for e in encodings for i in e], self.dtype), np.array([len(e) for e in encodings], np.int64)))
        n = np.concatenate([f[1] for f in found])
        hashes = np.append(self._hashes, hashes[np.concatenate([*order, rest])])
        first = np.append(self._first, len(self._ids) + np.cumsum(n) - n)
        self._ids = np.concatenate([self._ids, *(f[0] for f in found)])
        order = np.argsort(hashes, kind="stable")
        self._hashes, self._first, self._n = hashes[order], first[order], np.append(self._n, n)[order]

    def encode(self, column: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column's texts in one array, and each text's n + 1 offsets into it.

        A null is an empty text. ``end_id`` is appended to every text.
        """
        data, offsets = text_buffers(column)
        starts, ends = _parts(data, offsets)
        distinct, word = np.unique(hashes_of(data, starts, ends), return_inverse=True)
        place = np.zeros(len(distinct), np.int64)
        place[word] = np.arange(len(word))
        new = np.flatnonzero(~self._known(distinct))
        if len(self._hashes) + len(new) > REMEMBERED_WORDS:
            self._forget()
            new = np.arange(len(distinct))
        if len(new):
            self._learn(distinct[new], _strings(data, starts[place[new]], ends[place[new]]))
        known = np.searchsorted(self._hashes, distinct)[word]
        n = self._n[known]
        word_at = np.append(0, np.cumsum(n))
        ids = self._ids[np.arange(word_at[-1]) + np.repeat(self._first[known] - word_at[:-1], n)]
        offsets = word_at[np.searchsorted(starts, offsets)]
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return ids, offsets


@lru_cache(2)
def encoder(tokenizer_file: str) -> WordEncoder:
    """The worker's own encoder for a file."""
    return WordEncoder(tokenizer_file)
