"""Token counts, token alignment and ranked search against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import subprocess
import sys
from collections import Counter, defaultdict
from math import floor, log
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rows import ODD_TEXTS, made
from ticklake.llm import ranked_search, token_alignment, token_counts
from ticklake.llm.skew import join_values

BYTE_LEVEL, PIECES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json"))
TEXTS = [*ODD_TEXTS, "a▁b", "a b", "<s> </s> <unk> <0x41>", " two  spaces ", "tab\tand more", "👩‍🚀 ok", "The quick brown fox", "The quick brown fix"]


def pieces_of(text):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=PIECES).encode(text or "")


def test_counts_equal_the_librarys_and_are_stored_once(spark, workdir):
    cache, docs = f"{workdir}/cache", made(spark, TEXTS)
    for asked in (docs.limit(0), docs.where("doc_id < 9"), docs, docs):
        rows = token_counts.count_tokens(asked, cache, PIECES).collect()
        assert len(rows) == asked.count()
        for r in rows:
            assert (r["n_bytes"], r["n_tokens"]) == (len((TEXTS[r["doc_id"]] or "").encode()), len(pieces_of(TEXTS[r["doc_id"]])))
    different = {(t or "").replace("▁", " ") for t in TEXTS}
    assert spark.read.schema(token_counts.CACHE).parquet(cache).count() == len(different)


def test_each_tokenizer_has_counts_of_its_own(spark, workdir):
    from tokenizers import Tokenizer

    docs = made(spark, TEXTS)
    token_counts.count_tokens(docs, workdir, PIECES)
    rows = token_counts.count_tokens(docs, workdir, WORDS).collect()
    plain = Tokenizer.from_file(WORDS)
    assert all(r["n_tokens"] == len(plain.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids) for r in rows)


def test_frequent_and_null_keys_keep_their_rows(spark):
    keys = [1] * 500 + [None] * 3 + [*range(2, 40)]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, key long")
    values = spark.range(30).select(F.col("id").alias("key"), (F.col("id") * 7).alias("value"))
    found = {r["id"]: r["value"] for r in join_values(rows, values, "key").collect()}
    assert found == {i: k * 7 if k is not None and k < 30 else None for i, k in enumerate(keys)}


def library_ids(text):
    """The byte-level tokenizer's own ids of a space and the text."""
    library = Tokenizer.from_file(BYTE_LEVEL)
    library.encode_special_tokens = True
    return library.encode(f" {text}", add_special_tokens=False).ids


def plain_alignment(texts):
    a, b = token_alignment.tokenizer(BYTE_LEVEL), token_alignment.tokenizer(PIECES)
    counts, found = Counter(), []
    for text in texts:
        ids = [library_ids(text or ""), pieces_of(text)]
        if not text or any(b"".join(t.tokens[i] for i in own) != f" {text}".encode() for t, own in zip((a, b), ids)):
            found.append(None)
            continue
        ends = [np.cumsum([len(t.tokens[i]) for i in own]).tolist() for t, own in zip((a, b), ids)]
        groups, links, start = [], [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            sides = [[i for i, e in zip(own, of) if start < e <= end] for own, of in zip(ids, ends)]
            groups.append("|".join(",".join(map(str, s)) for s in sides))
            links.append((sides[0][-1], sides[1][-1]))
            start = end
        counts.update(links)
        found.append((*map(len, ids), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = defaultdict(int)
    for (_, second), n in counts.items():
        most[second] = max(most[second], n)
    return [(0,) * 6 + ("",) if f is None else (f[0], f[1], len(f[2]), len(f[2]), sum(counts[x] == most[x[1]] for x in f[2]), sum(counts[x] for x in f[2]), f[3]) for f in found]


def test_alignment_equals_comparing_every_end(spark):
    texts = [t for t in TEXTS if not t or len(t) < 1000]
    docs = made(spark, texts).repartition(5, "doc_id")
    found = {r[0]: tuple(r)[1:] for r in token_alignment.align_tokens(docs, BYTE_LEVEL, PIECES).collect()}
    assert found == dict(enumerate(plain_alignment(texts)))
    assert token_alignment.align_tokens(docs.limit(0), BYTE_LEVEL, PIECES).count() == 0


def test_vectors_of_many_tasks_are_summed(spark):
    docs = made(spark, [f"word{i % 3} and more" for i in range(80)]).repartition(2 * token_alignment.FAN_IN + 3)
    found = {r[0]: tuple(r)[1:] for r in token_alignment.align_tokens(docs, BYTE_LEVEL, PIECES).collect()}
    assert found == dict(enumerate(plain_alignment([f"word{i % 3} and more" for i in range(80)])))


@pytest.mark.parametrize("n", [0, 1, 2, 7, 5000])
def test_perfect_hash_numbers_all_keys(n):
    keys = np.random.default_rng(n).choice(1 << 40, n, replace=False)
    numbers = token_alignment.PerfectHash(keys)
    assert sorted(numbers.place(keys).tolist()) == list(range(n))
    with pytest.raises(KeyError):
        numbers.place(np.array([1 << 41]))


def plain_ranking(texts, searches, k=10):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    docs = [Counter(words(t)) for t in texts]
    n = [sum(d.values()) for d in docs]
    total, holding = sum(map(bool, n)), Counter(w for d in docs for w in d)
    out = []
    for item, search in enumerate(searches):
        scores = Counter()
        for word in words(search):
            weight = floor(1000 * log((2 * total + 2) / (2 * holding[word] + 1)))
            for i, d in enumerate(docs):
                if d[word]:
                    scores[i] += weight * (1_000_000_000 * d[word] // (1000 * d[word] + 8 * (25 + 75 * n[i] * total // sum(n))))
        ranked = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(ranked)]
    return out


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    rng = np.random.default_rng(12)
    texts = [" ".join(f"T{min(99, int(w))}" for w in rng.pareto(0.6, rng.integers(1, 60))) for _ in range(400)]
    texts += texts[:30] + ODD_TEXTS  # copies tie
    searches = [" ".join(f"t{i}" for i in rng.integers(0, 100, n)) for n in (1, 2, 5, 20, 60)] + ["t0 t0 t1", "nowhere", "", None, "SAME text"]
    items = spark.createDataFrame(list(enumerate(searches)), "item_id long, text string")
    docs = made(spark, texts).repartition(3, "doc_id")
    expected = plain_ranking(texts, searches)
    assert sorted(map(tuple, ranked_search.rank_documents(docs, items).collect())) == expected
    monkeypatch.setattr(ranked_search, "PART_BYTES", 100)
    assert sorted(map(tuple, ranked_search.rank_documents(docs, items).collect())) == expected
    assert ranked_search.rank_documents(docs.limit(0), items).count() == ranked_search.rank_documents(docs, items.limit(0)).count() == 0


def test_reading_ends_before_the_lists_do():
    n = 20_000
    doc, term = np.repeat(np.arange(n), 2), np.tile([0, 1], n)
    impact = np.repeat(n - np.arange(n), 2)
    lists = ranked_search.ImpactLists(doc, term, impact, n, 2)
    found, scores = lists.best(np.array([0, 1]), np.array([1, 1]), np.zeros(3, np.int64))
    assert sorted(zip(-scores, found))[:3] == [(-2 * n, 0), (-2 * (n - 1), 1), (-2 * (n - 2), 2)]
    assert len(found) <= 3  # of the 16 read, only those as good as the third stay


def test_words_encoded_once_give_the_ids_of_whole_texts(monkeypatch):
    """Texts of random words, marks and white space, made up for the test, which repeat and outgrow the memory."""
    monkeypatch.setattr(token_alignment, "REMEMBERED_WORDS", 500)
    own = token_alignment.ByteLevel(BYTE_LEVEL)
    library = Tokenizer.from_file(BYTE_LEVEL)
    library.encode_special_tokens = True
    parts = [" ", " ", " ", "a", "word", "'s", "17", "\n", "\t", " ", "\u0085", "　", "​", "\x1c", "é", "中文", ".", "!!", "́", "<|endoftext|>"]
    chosen = random.Random(5)
    texts = ["", " ", "  ", "a ", "\n", *("".join(chosen.choices(parts, k=chosen.randint(1, 30))) for _ in range(3000))]
    for text in texts + texts[::-1]:
        ids = library.encode(f" {text}", add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids, repr(text)


def test_encoding_starts_no_threads():
    """Reused workers would keep the memory of each."""
    code = """
import os, sys
import pyarrow as pa
from ticklake.llm.token_ids import WordEncoder
encoder, threads = WordEncoder(sys.argv[1]), len(os.listdir("/proc/self/task"))
encoder.encode(pa.array([f"word{i} and {i}" for i in range(2000)]))
print(len(os.listdir("/proc/self/task")) - threads)
"""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"}
    assert subprocess.run([sys.executable, "-c", code, path], cwd=Path(__file__).parents[2], env=env, capture_output=True, text=True, check=True).stdout == "0\n"
