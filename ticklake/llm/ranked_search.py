"""Ranking a corpus for a set of search texts, without scoring every document.

Every block of documents has an impact list for each search term: the
documents that hold the term, those for which it counts most first. The lists
of a search are read from the top. A document met in one list is looked up in
all others, which gives its whole score and its positions there. The best
position of a list is the last one before the first document not met yet, so a
document not met at all can't score more than the sum of the impacts at the
best positions. Reading ends once that sum is below the last score wanted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.stored import stored
from ticklake.llm.words import ALNUM, slices, text_buffers, word_hashes

#: Bytes of search texts that are ranked together; more are ranked in several parts.
PART_BYTES = 4_000_000
#: Positions read from each list at first; every later step reads twice as many.
FIRST_STEP = 16
#: How much a document's length counts, in percent.
LENGTH_SHARE = 75


def term_weight(documents: int, holding: int) -> int:
    """What a term is worth that ``holding`` of all documents hold."""
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


class ImpactLists:
    """The impact lists of one block of documents."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, docs: int, terms: int):
        """Postings come by document; documents and terms are numbered from 0."""
        order = np.argsort(term, kind="stable")
        self.key = term[order].astype(np.int64) * docs + doc[order]  # sorted, for direct access
        falling = np.lexsort((-impact[order], term[order]))
        self.doc, self.impact = doc[order][falling], impact[order][falling]
        self.position = np.empty(len(order), np.int64)
        self.position[falling] = np.arange(len(order))
        self.length = np.bincount(term, minlength=terms)
        self.first = np.cumsum(self.length) - self.length
        self.docs = docs
        self._met = np.zeros(docs, bool)

    def best(self, terms: np.ndarray, times: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the best for a search, and their scores.

        ``times`` tells how often the search holds each of its ``terms``.
        ``scores`` are the best scores known so far, the highest first; a lower
        score than the last of them isn't wanted.
        """
        terms, times = terms[self.length[terms] > 0], times[self.length[terms] > 0]
        first, length = self.first[terms], self.length[terms]
        base = np.cumsum(length) - length
        seen = np.zeros(int(length.sum()) + 1, bool)  # of all lists in a row; the last is never seen
        found, points = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        depth, step = 0, FIRST_STEP
        while len(terms) and depth < length.max():
            n = np.clip(length - depth, 0, step)
            rows = np.arange(n.sum()) + np.repeat(first + depth - (np.cumsum(n) - n), n)
            new = np.unique(self.doc[rows])
            new = new[~self._met[new]]
            self._met[new] = True
            keys = terms[:, None] * self.docs + new
            at = np.minimum(np.searchsorted(self.key, keys), len(self.key) - 1)
            there = self.key[at] == keys
            position = self.position[at]
            seen[(position + (base - first)[:, None])[there]] = True
            found.append(new)
            points.append((np.where(there, self.impact[position], 0) * times[:, None]).sum(0))
            scores = np.sort(np.append(scores, points[-1]))[::-1][: len(scores)]
            unseen = np.flatnonzero(~seen)
            best = np.minimum(unseen[np.searchsorted(unseen, base)] - base, length)
            # A list read to its end has nothing left for documents not met.
            most = (np.where(best < length, self.impact[first + np.maximum(best, 1) - 1], 0) * times).sum()
            if most < scores[-1] or most == 0:
                break
            depth, step = depth + step, 2 * step
        found, points = np.concatenate(found), np.concatenate(points)
        self._met[found] = False
        wanted = (points > 0) & (points >= scores[-1])
        return found[wanted], points[wanted]


def _rank(docs: DataFrame, searches: list[str | None], k: int) -> DataFrame:
    """(search, id, score): the best documents for each text, and some more."""
    spark = docs.sparkSession
    hashes, at = word_hashes(*text_buffers(pa.array(searches, pa.string())), ALNUM)
    terms, number = np.unique(hashes, return_inverse=True)
    held_terms = spark.sparkContext.broadcast(terms)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = held_terms.value
        for batch in (s for b in batches for s in slices(b, "text")):
            words, rows = word_hashes(*text_buffers(batch.column("text")), ALNUM)
            doc = np.repeat(np.arange(batch.num_rows), np.diff(rows))
            term = np.searchsorted(wanted, words)
            known = np.append(wanted, np.uint64(0))[term] == words if len(wanted) else np.zeros(len(words), bool)
            pairs, times = np.unique(doc[known] * len(wanted) + term[known], return_counts=True)
            ends = 4 * np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(wanted))
            columns = [pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(x.astype("<i4"))]).cast(pa.binary()) for x in (pairs % max(1, len(wanted)), times)]
            yield pa.record_batch([batch.column("id"), pa.array(np.diff(rows), pa.int64()), *columns], names=["id", "n", "terms", "times"])

    postings = stored(docs.mapInArrow(find, f"id {docs.schema['id'].dataType.simpleString()}, n long, terms binary, times binary"), "postings")

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(held_terms.value), np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), "<i4"), minlength=len(total))
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], names=["term", "n"])

    size = postings.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    weights = np.zeros(len(terms), np.int64)
    for row in postings.select("terms").mapInArrow(holding, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        weights[row["term"]] = term_weight(size["documents"], row["n"])
    wanted = [Counter(number[a:b].tolist()) for a, b in zip(at[:-1], at[1:])]
    wanted = [(np.array(list(w), np.int64), np.array(list(w.values()), np.int64)) for w in wanted]
    held = spark.sparkContext.broadcast((weights, wanted))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted = held.value
        top = np.zeros((len(wanted), k), np.int64)  # the best scores of this task's blocks so far
        for batch in (s for b in batches for s in slices(b, "terms", 2 << 20)):
            lists = [np.frombuffer(b"".join(batch.column(c).to_pylist()), "<i4").astype(np.int64) for c in ("terms", "times")]
            term, times = lists
            doc = np.repeat(np.arange(batch.num_rows), [len(t.as_buffer()) // 4 for t in batch.column("terms")])
            length = 100 - LENGTH_SHARE + LENGTH_SHARE * batch.column("n").to_numpy() * size["documents"] // max(1, size["words"])
            impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
            block = ImpactLists(doc, term, impact, batch.num_rows, len(weights))
            found = []
            for i, (terms, times) in enumerate(wanted):
                docs, scores = block.best(terms, times, top[i])
                if len(docs):
                    top[i] = np.sort(np.append(top[i], scores))[::-1][:k]
                    found.append((np.full(len(docs), i), docs, scores))
            if found:
                search, docs, scores = map(np.concatenate, zip(*found))
                yield pa.record_batch([pa.array(search, pa.int32()), batch.column("id").take(pa.array(docs)), pa.array(scores)], names=["search", "id", "score"])

    return postings.mapInArrow(search, f"search int, id {docs.schema['id'].dataType.simpleString()}, score long")


def rank_documents(docs: DataFrame, searches: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   search_id_col: str = "item_id", search_text_col: str = "text") -> DataFrame:
    """The k best documents for each search text: search id, rank (from 1), id, score.

    Terms are runs of ASCII digits, ASCII letters (lower-cased) and everything
    beyond ASCII. A document scores for each of the search's terms, repeats
    included, the more the rarer the term is in the corpus and the more often
    it stands in the document for its length. Equal scores go by ascending id,
    and documents without a term of the search aren't ranked. Null and empty
    texts hold no terms; repeated documents and searches are ranked one by one;
    other columns are ignored; an empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    searches = searches.select(F.col(search_id_col).alias("search_id"), F.col(search_text_col).alias("search_text"))
    size = searches.agg(F.sum(F.octet_length("search_text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    dealt = stored(searches.withColumn("part", F.pmod(F.xxhash64("search_text"), F.lit(parts)).cast("int")), "searches")
    ranked = []
    for part in range(parts):
        rows = dealt.where(F.col("part") == part).select("search_id", "search_text").collect()
        names = docs.sparkSession.createDataFrame([(i, r["search_id"]) for i, r in enumerate(rows)], f"search int, search_id {searches.schema['search_id'].dataType.simpleString()}")
        best = Window.partitionBy("search").orderBy(F.desc("score"), "id")
        found = _rank(docs, [r["search_text"] for r in rows], k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        ranked.append(found.join(names, "search").select(F.col("search_id").alias(search_id_col), "rank", F.col("id").alias(id_col), "score"))
    return reduce(DataFrame.unionByName, ranked)
