"""Finding passages of test questions and answers in a corpus.

Words are runs of ASCII digits, ASCII letters (lower-cased) and everything
beyond ASCII. A document word is hit when it lies in ``WINDOW`` consecutive
words that also stand in a benchmark item, or in a copy of a whole shorter item.

One Aho-Corasick automaton holds the items' aligned runs of ``ANCHOR`` words.
Every window contains such a run, so one scan of a text meets every copied
window; each match is then extended word by word on both sides.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.words import ALNUM, LOWER, text_buffers

WINDOW = 13
ANCHOR = 7  # at most (WINDOW + 1) // 2, so that every window holds an aligned run
#: Largest benchmark, in bytes of text, whose automaton every worker can hold (about 60 bytes each).
MAX_BENCHMARK_BYTES = 8_000_000

#: Lower-cases letters and turns every byte between words into a space.
_NORMAL = bytes(int(LOWER[b]) if ALNUM[LOWER[b]] else 32 for b in range(256))


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


class ItemMatcher:
    """The automaton over a list of benchmark texts."""

    def __init__(self, texts: tuple[bytes, ...]):
        self.items = [normal_words(t) for t in texts]
        places = defaultdict(list)
        for item, words in enumerate(self.items):
            run = ANCHOR if len(words) >= WINDOW else len(words)
            for at in range(0, len(words) - run + 1, run or 1):
                if run:
                    places[b" ".join(words[at : at + run])].append((item, at, run))
        self._automaton = ahocorasick.Automaton()
        for key, found in places.items():
            self._automaton.add_word(f" {key.decode('latin-1')} ", found)  # one character per byte
        if places:
            self._automaton.make_automaton()
        self._empty = not places

    def runs(self, words: list[bytes]) -> set[tuple[int, int, int]]:
        """(item, first word, end) of every longest copied run that counts as a hit."""
        out: set[tuple[int, int, int]] = set()
        if self._empty or not words:
            return out
        text = f" {b' '.join(words).decode('latin-1')} "
        matches = list(self._automaton.iter(text))
        if not matches:
            return out
        ends = np.cumsum([len(w) + 1 for w in words])  # of each word's trailing space in the text
        seen: dict[tuple[int, int], int] = {}  # where the last run of an item and a diagonal ended
        for end, places in matches:
            last = int(np.searchsorted(ends, end)) + 1
            for item, at, run in places:
                begin = last - run
                diagonal = item, begin - at
                if seen.get(diagonal, -1) >= last:
                    continue
                copy, first = self.items[item], begin
                stop, j = last, at + run
                while first and at and words[first - 1] == copy[at - 1]:
                    first, at = first - 1, at - 1
                while stop < len(words) and j < len(copy) and words[stop] == copy[j]:
                    stop, j = stop + 1, j + 1
                seen[diagonal] = stop
                if stop - first >= min(WINDOW, len(copy)):
                    out.add((item, first, stop))
        return out


@lru_cache(2)
def _matcher(texts: tuple[bytes, ...]) -> ItemMatcher:
    return ItemMatcher(texts)


def _spans(raw: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Character offsets in the original text of every unbroken run of hit words."""
    data = np.frombuffer(raw, np.uint8)
    inside = np.concatenate([[False], ALNUM[LOWER[data]], [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
    edges = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return [{"begin": int(characters[starts[a]]), "end": int(characters[ends[b - 1]])} for a, b in zip(np.flatnonzero(edges > 0), np.flatnonzero(edges < 0))]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: id, n_words, n_hit, item_ids, spans, contaminated.

    ``item_ids`` are the items found, sorted as strings; ``spans`` are the
    copied passages as character offsets into the text. A document is
    contaminated when at least one word in twenty is hit. Texts that are null
    or have no words match nothing, items without an id are matched but not
    named, repeated rows are judged one by one, and other columns are ignored.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.encode(item_text_col, "UTF-8").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; match it in parts of at most {MAX_BENCHMARK_BYTES}")
    rows = sorted(((r["id"], bytes(r["text"])) for r in items.collect()), key=lambda r: (r[0] or "", r[1]))
    held = docs.sparkSession.sparkContext.broadcast((tuple(i for i, _ in rows), tuple(t for _, t in rows)))

    found = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string())), ("spans", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))])

    @F.arrow_udf("struct<n_words:long,n_hit:long,item_ids:array<string>,spans:array<struct<begin:int,end:int>>>")
    def scan(column: pa.Array) -> pa.Array:
        ids, texts = held.value
        matcher = _matcher(texts)
        data, offsets = text_buffers(column)
        raw = memoryview(data)
        out = []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            text = bytes(raw[a:b])
            words = normal_words(text)
            runs = matcher.runs(words)
            hit = np.zeros(len(words) if runs else 0, bool)
            for _, first, stop in runs:
                hit[first:stop] = True
            out.append({"n_words": len(words), "n_hit": int(hit.sum()), "item_ids": sorted({ids[i] for i, _, _ in runs} - {None}), "spans": _spans(text, hit) if runs else []})
        return pa.array(out, found)

    # Texts are scanned once, whatever is selected of the result.
    hits = docs.select(F.col(id_col), scan.asNondeterministic()(text_col).alias("found")).select(id_col, "found.*")
    return hits.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
