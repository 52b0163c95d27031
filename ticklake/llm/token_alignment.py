"""Aligning the tokens of two tokenizers over a corpus, and counting which of them end together.

Both tokenizers cut the bytes of a text into tokens. Where a token of each ends
at the same byte, the two are linked. The corpus is encoded once; a first pass
over the token ids counts every pair of linked ids, and a second one aligns the
ids again and looks the counts up.

Of two linked tokens, one's bytes are a suffix of the other's. So the two
vocabularies alone bound the pairs that can occur, to a few hundred thousand
for vocabularies of 50,000. A minimal perfect hash numbers these pairs, and a
task counts them in a dense vector of that length; vectors are summed in a tree.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticklake.llm.stored import stored
from ticklake.llm.words import mix, slices, text_buffers

#: Pairs that share one seed of the perfect hash, on average.
GROUP = 3
#: Vectors that one task of the tree sums.
FAN_IN = 32
#: Words whose ids a worker remembers, and the longest of them in characters.
REMEMBERED_WORDS, LONGEST_WORD = 200_000, 64

#: A word with the space before it. What white space other than a single space precedes stays with the word before.
_WORD = re.compile(r"(?s).[^ ]*+(?:(?<=[\s\u180e\u200b]) [^ ]*+)*+")


class Vocabulary:
    """What both kinds of tokenizers share: the bytes of each token."""

    tokens: dict[int, bytes]

    @cached_property
    def lengths(self) -> np.ndarray:
        """Each token's length in bytes."""
        lengths = np.zeros(max(self.tokens) + 1, np.int64)
        lengths[list(self.tokens)] = [len(t) for t in self.tokens.values()]
        return lengths


class ByteLevel(Vocabulary):
    """A byte-level tokenizer file of the ``tokenizers`` library; strings of special tokens are plain text.

    Such a tokenizer ends a token before a space that follows a word. So texts
    are encoded word by word, and the ids of the first words met, which are
    mostly the frequent ones, are remembered.
    """

    def __init__(self, path: str):
        self._ids: dict[str, bytes] = {}
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        # The vocabulary writes each byte as one character: printable ones as themselves, the others from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        self.tokens = {i: bytes(byte_of[c] for c in t) for t, i in self._tokenizer.get_vocab(with_added_tokens=False).items() if all(c in byte_of for c in t)}

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word. All are encoded as one text, if its tokens end where the words do."""
        joined = "".join(words)
        if len(words) > 1 and _WORD.findall(joined) == words:
            ids = np.array(self._encode_whole(joined), "<u4")
            ends, word_ends = np.cumsum(self.lengths[ids]), np.cumsum([len(w.encode()) for w in words])
            if ends[-1] == word_ends[-1]:
                last = np.searchsorted(ends, word_ends)
                if (ends[last] == word_ends).all():
                    at, raw = [0, *((last + 1) * 4).tolist()], ids.tobytes()
                    return [raw[a:b] for a, b in zip(at, at[1:])]
        return [np.array(self._encode_whole(w), "<u4").tobytes() for w in words]

    def encode(self, text: str) -> bytes:
        """The ids of a space and the text, as little-endian 32-bit integers."""
        words = _WORD.findall(f" {text}")
        new = [w for w in dict.fromkeys(words) if w not in self._ids]
        self._ids.update(zip(new, self._encode_words(new)))
        ids = b"".join(map(self._ids.__getitem__, words))
        full = len(self._ids) > REMEMBERED_WORDS
        for word in new:
            if full or len(word) > LONGEST_WORD:
                del self._ids[word]
        return ids


class Pieces(Vocabulary):
    """A ``sentencepiece`` model that puts a space before each text."""

    def __init__(self, path: str):
        self._model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.tokens = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.tokens[i] = bytes([int(piece[3:5], 16)])
            elif not model.is_control(i) and not model.is_unknown(i):
                self.tokens[i] = piece.replace("▁", " ").encode()

    def encode(self, text: str) -> bytes:
        """The ids of a space and the text, as little-endian 32-bit integers."""
        return np.array(self._model.encode(text), "<u4").tobytes()


@lru_cache(4)
def tokenizer(path: str) -> ByteLevel | Pieces:
    """The worker's own tokenizer for a file."""
    return Pieces(path) if path.endswith(".model") else ByteLevel(path)


def possible_pairs(a: dict[int, bytes], b: dict[int, bytes]) -> np.ndarray:
    """Every pair of ids (first id * 2**32 + second id) of which one's bytes are a suffix of the other's, sorted."""
    by_bytes: tuple[dict, dict] = defaultdict(list), defaultdict(list)
    for ids, tokens in zip(by_bytes, (a, b)):
        for i, token in tokens.items():
            if token:
                ids[token].append(i)
    pairs = [(i << 32) + j for token, own in by_bytes[0].items() for at in range(len(token)) for j in by_bytes[1].get(token[at:], ()) for i in own]
    pairs += [(i << 32) + j for token, own in by_bytes[1].items() for at in range(1, len(token)) for i in by_bytes[0].get(token[at:], ()) for j in own]
    return np.array(sorted(pairs), np.int64)


class PerfectHash:
    """Numbers n different keys from 0 to n - 1 without storing them in order of their number.

    Keys are dealt to groups, and each group gets the first seed that takes its
    keys to places still free, the largest groups first. ``place`` checks each
    key against the one stored at its place.
    """

    def __init__(self, keys: np.ndarray):
        n = len(keys)
        self.groups = max(1, n // GROUP)
        self.seeds = np.zeros(self.groups, np.int64)
        self.keys = np.full(max(1, n), -1, np.int64)
        group = self._group(keys)
        order = np.argsort(group, kind="stable")
        sizes = np.bincount(group, minlength=self.groups)
        first = np.cumsum(sizes) - sizes
        waiting = np.argsort(-sizes, kind="stable")
        waiting = waiting[sizes[waiting] > 0]
        free, claim = np.ones(len(self.keys), bool), np.zeros(len(self.keys), np.int64)
        # All waiting groups of one size try a seed at once; those that meet others may have to try the next one.
        for size in sorted(set(sizes[waiting].tolist()), reverse=True):
            left = waiting[sizes[waiting] == size]
            if size == 1:  # a single key takes any free place; its seed is that place
                open_places = np.flatnonzero(free)[: len(left)]
                self.seeds[left] = -1 - open_places
                self.keys[open_places] = keys[order[first[left]]]
                free[open_places] = False
                continue
            seed = 0
            while len(left):
                members = keys[order[first[left][:, None] + np.arange(size)]]
                places = self._slots(members, np.full(len(left), seed)[:, None])
                sorted_places = np.sort(places, axis=1)
                fits = free[places].all(1) & (sorted_places[:, 1:] != sorted_places[:, :-1]).all(1)
                tries = np.flatnonzero(fits)
                claim[places[tries].ravel()] = np.repeat(tries, size)
                wins = tries[(claim[places[tries]] == tries[:, None]).all(1)]
                self.seeds[left[wins]] = seed
                self.keys[places[wins].ravel()] = members[wins].ravel()
                free[places[wins].ravel()] = False
                left = np.delete(left, wins)
                seed += 1

    def _group(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64)) % np.uint64(self.groups)).astype(np.int64)

    def _slots(self, keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64) + mix(seeds.astype(np.uint64) + np.uint64(1))) % np.uint64(len(self.keys))).astype(np.int64)

    def place(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that wasn't given raises ``KeyError``."""
        seeds = self.seeds[self._group(keys)]
        places = np.where(seeds < 0, -1 - seeds, self._slots(keys, np.maximum(seeds, 0)))
        if (self.keys[places] != keys).any():
            raise KeyError("a pair of tokens that can't end together")
        return places


class Alignment:
    """The links between two vocabularies in a column of encoded texts."""

    def __init__(self, lengths: tuple[np.ndarray, np.ndarray], ids: tuple[pa.Array, pa.Array]):
        raw = [i.cast(pa.large_binary()) for i in ids]
        self.ids = [np.frombuffer(r.buffers()[2] or b"", "<u4")[np.frombuffer(r.buffers()[1], np.int64)[r.offset] // 4 :] for r in raw]
        self.counts = [np.diff(np.frombuffer(r.buffers()[1], np.int64)[r.offset : r.offset + len(r) + 1]) // 4 for r in raw]
        self.ids = [i[: n.sum()] for i, n in zip(self.ids, self.counts)]
        # Both tokenizers cover the same bytes of each text, so ends can be compared over the whole column.
        ends = [np.cumsum(length[i]) for length, i in zip(lengths, self.ids)]
        shared = np.zeros((2, int(ends[0][-1]) + 1 if len(ends[0]) else 1), bool)
        for mark, end in zip(shared, ends):
            mark[end] = True
        both = shared[0] & shared[1]
        #: For each tokenizer, whether each token is linked.
        self.linked = [both[end] for end in ends]
        self.pairs = (self.ids[0][self.linked[0]].astype(np.int64) << 32) + self.ids[1][self.linked[1]]

    def links_per_text(self) -> np.ndarray:
        """The n + 1 offsets of the texts into the links."""
        return np.append(0, np.cumsum(self.linked[0]))[np.append(0, np.cumsum(self.counts[0]))]

    def groups(self, texts: pa.Array) -> list[str]:
        """A digest of each text's groups, written as a1,a2|b1;a3|b2,b3; ``texts`` holds "0," to "n;" for all ids."""
        before = [np.cumsum(x) - x for x in self.linked]  # the group of each token
        size = [np.bincount(g, minlength=len(self.pairs)) for g in before]
        start = [np.cumsum(s) - s for s in size]
        # A group's first tokens follow both sides of all groups before it, its second ones also its own first side.
        place = [np.arange(len(before[0])) + start[1][before[0]], np.arange(len(before[1])) + (start[0] + size[0])[before[1]]]
        code = np.zeros(len(before[0]) + len(before[1]), np.int64)
        code[place[0]] = self.ids[0].astype(np.int64) * 3 + self.linked[0]
        code[place[1]] = self.ids[1].astype(np.int64) * 3 + 2 * self.linked[1]
        written = texts.take(pa.array(code))
        at = np.frombuffer(written.buffers()[1], np.int64)
        raw = memoryview(written.buffers()[2] or b"")
        ends = at[np.append(0, np.cumsum(self.counts[0] + self.counts[1]))].tolist()
        return [hashlib.sha256(raw[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(ends, ends[1:])]


@lru_cache(2)
def _vocabularies(first: str, second: str) -> tuple[tuple[np.ndarray, np.ndarray], pa.Array]:
    """The byte lengths of both vocabularies' tokens, and the texts that ``Alignment.groups`` needs."""
    lengths = [tokenizer(path).lengths for path in (first, second)]
    n = max(map(len, lengths))
    return tuple(lengths), pa.array([f"{i}{mark}" for i in range(n) for mark in ",|;"], pa.large_string())


def _encoded(batches: Iterator[pa.RecordBatch], first: str, second: str) -> Iterator[pa.RecordBatch]:
    """The ids of both tokenizers for each text; none where either doesn't give the text back."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and every thread would keep memory of its own
    for batch in (s for b in batches for s in slices(b, "text", 1 << 20)):
        data, offsets = text_buffers(batch.column("text"))
        columns: tuple[list, list] = [], []
        for a, b in zip(offsets[:-1], offsets[1:]):
            text = data[a:b].tobytes().decode()
            own = [tokenizer(path).encode(text) if text else b"" for path in (first, second)]
            whole = b > a and all(_gives_back(path, np.frombuffer(i, "<u4"), data[a:b]) for path, i in zip((first, second), own))
            for column, i in zip(columns, own):
                column.append(i if whole else b"")
        yield pa.record_batch([batch.column("id"), *(pa.array(c, pa.binary()) for c in columns)], names=["id", "first", "second"])


@lru_cache(4)
def _token_bytes(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes in a row, and each id's place and length in them."""
    tokens = tokenizer(path).tokens
    n = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)], np.int64)
    return np.frombuffer(b"".join(tokens.get(i, b"") for i in range(len(n))), np.uint8), np.cumsum(n) - n, n


def _gives_back(path: str, ids: np.ndarray, text: np.ndarray) -> bool:
    """Whether the tokens' bytes are a space and the text."""
    data, first, n = _token_bytes(path)
    if len(ids) and int(ids.max()) >= len(n):
        return False
    n, first = n[ids], first[ids]
    at = np.append(0, np.cumsum(n))
    if at[-1] != len(text) + 1:
        return False
    joined = data[np.arange(at[-1]) + np.repeat(first - at[:-1], n)]
    return joined[0] == 32 and np.array_equal(joined[1:], text)


def _summed(vectors: DataFrame, length: int) -> np.ndarray:
    """The sum of all vectors (task, counts as 64-bit integers), added up in a tree of tasks."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, np.int64)
        for batch in batches:
            for raw in batch.column("counts"):
                total += np.frombuffer(raw.as_buffer(), np.int64)
        yield pa.record_batch([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([total.tobytes()], pa.binary())], names=["task", "counts"])

    n = vectors.count()
    while n > FAN_IN:
        n = -(-n // FAN_IN)
        vectors = stored(vectors.repartition(n, "task").mapInArrow(add, "task int, counts binary"), "sums")
    return sum((np.frombuffer(r["counts"], np.int64) for r in vectors.toLocalIterator()), np.zeros(length, np.int64))


def align_tokens(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``first`` and ``second`` are tokenizer files, byte-level or sentencepiece.
    n_a and n_b are a text's tokens. Places where both tokenizers end a token
    cut these into groups, whose last tokens are linked. A pair of ids counts
    as often as it is linked in all documents; ``count_sum`` adds this up over
    a text's links, and ``n_best`` counts the links whose second id is linked
    to no other first id more often. ``groups_sha256`` is a digest of the
    groups' ids. Texts that are null or empty, or that a tokenizer doesn't give
    back byte by byte, have no tokens: zeros and an empty digest. Repeated rows
    count each time, other columns are ignored, an empty table gives no rows.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    encoded = stored(source.mapInArrow(lambda batches: _encoded(batches, first, second), f"id {id_type}, first binary, second binary"), "token_ids")

    numbers = PerfectHash(possible_pairs(tokenizer(first).tokens, tokenizer(second).tokens))
    held = spark.sparkContext.broadcast(numbers)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
        lengths, _ = _vocabularies(first, second)
        for batch in (s for b in batches for s in slices(b, "first", 1 << 20)):
            yield batch, Alignment(lengths, (batch.column("first"), batch.column("second")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(held.value.keys), np.int64)
        for _, alignment in aligned(batches):
            total += np.bincount(held.value.place(alignment.pairs), minlength=len(total))
        yield pa.record_batch([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([total.tobytes()], pa.binary())], names=["task", "counts"])

    counts = _summed(stored(encoded.mapInArrow(count, "task int, counts binary"), "counts"), len(numbers.keys))
    # A second id's highest count, looked up at each pair's place.
    second_id = numbers.keys & 0xFFFFFFFF
    highest = np.zeros(int(second_id.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, second_id, counts)
    looked_up = spark.sparkContext.broadcast((counts, counts == highest[second_id]))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, texts = _vocabularies(first, second)
        for batch, alignment in aligned(batches):
            place, at = held.value.place(alignment.pairs), alignment.links_per_text()
            found = [np.append(0, np.cumsum(x[place]))[at] for x in looked_up.value]
            links = pa.array(np.diff(at))
            columns = [*map(pa.array, alignment.counts), links, links, pa.array(np.diff(found[1])), pa.array(np.diff(found[0])), pa.array(alignment.groups(texts), pa.string())]
            yield pa.record_batch([batch.column("id"), *columns], names=["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    schema = f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return encoded.mapInArrow(report, schema).withColumnRenamed("id", id_col)
