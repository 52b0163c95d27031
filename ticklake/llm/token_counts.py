"""Token counts of whole texts, remembered between runs in a cache of content digests.

The cache is a Parquet table of (tokenizer, digest, n_tokens). A run joins the
digests of its texts to the stored counts, encodes one copy of every text that
isn't there, and appends the new counts. The tokenizer's part of the key is a
digest of its file and of the library's version, so a changed tokenizer starts
anew beside the old counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.skew import join_values
from ticklake.llm.stored import stored
from ticklake.llm.url_filter import bloom_filter, may_contain
from ticklake.llm.words import slices

CACHE = "tokenizer string, digest binary, n_tokens long"
#: Stands for a space in the vocabulary of ``sentencepiece`` models, which read it as one in texts too.
SPACE_MARK = "▁"


def tokenizer_version(tokenizer_file: str) -> str:
    """Changes with the file's content and with the version of the library that reads it."""
    library = sentencepiece if tokenizer_file.endswith(".model") else tokenizers
    with open(tokenizer_file, "rb") as file:
        return hashlib.sha256(f"{library.__name__} {library.__version__} ".encode() + file.read()).hexdigest()


@lru_cache(2)
def counter(tokenizer_file: str) -> Callable[[list[str]], list[int]]:
    """The worker's own function that counts the tokens of texts, without special, begin and end tokens."""
    if tokenizer_file.endswith(".model"):
        pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, add_bos=False, add_eos=False, num_threads=1)]
    encode = tokenizers.Tokenizer.from_file(tokenizer_file)
    encode.no_truncation()
    encode.no_padding()
    return lambda texts: [len(e.ids) for e in encode.encode_batch_fast(texts, add_special_tokens=False)]


def normalised(text: Column, tokenizer_file: str) -> Column:
    """The text with differences removed that never change its number of tokens."""
    text = F.coalesce(text, F.lit(""))
    return F.replace(text, F.lit(SPACE_MARK), F.lit(" ")) if tokenizer_file.endswith(".model") else text


def _missing_texts(docs: DataFrame, missing: DataFrame) -> DataFrame:
    """One text for each missing digest; other texts are left where they are by a filter of bounded size."""
    blocks = docs.sparkSession.sparkContext.broadcast(bloom_filter(missing, F.xxhash64("digest")))

    @F.arrow_udf("boolean")
    def passes(hashes: pa.Array) -> pa.Array:
        return pa.array(may_contain(blocks.value, hashes.to_numpy(zero_copy_only=False)))

    return docs.where(passes(F.xxhash64("digest"))).groupBy("digest").agg(F.first("text").alias("text")).join(missing, "digest", "left_semi")


def count_tokens(docs: DataFrame, cache: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_bytes (UTF-8), n_tokens.

    ``cache`` is the cache's folder, made by the first run. Null texts count as
    empty, repeated rows are counted one by one, other columns are ignored, and
    an empty table gives no rows. Two runs at once may both store a text's
    count, which is the same; what a failed run didn't store, the next encodes.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer_file)
    text = normalised(F.col(text_col), tokenizer_file)
    digest = F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    heads = stored(docs.select(F.col(id_col).alias("id"), size.alias("n_bytes"), digest), "digests")

    def known() -> DataFrame:
        try:
            rows = spark.read.schema(CACHE).parquet(cache)
        except AnalysisException:  # no run has stored anything yet
            rows = spark.createDataFrame([], CACHE)
        return rows.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(tokenizer_file)
        for batch in (s for b in batches for s in slices(b, "text", 1 << 20)):
            yield pa.record_batch([batch.column("digest"), pa.array(count(batch.column("text").to_pylist()), pa.int64())], names=["digest", "n_tokens"])

    missing = stored(heads.select("digest").distinct().join(known(), "digest", "left_anti"), "missing")
    texts = _missing_texts(docs.select(digest, text.alias("text")), missing)
    counts = texts.mapInArrow(encode, "digest binary, n_tokens long")
    counts.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").partitionBy("tokenizer").parquet(cache)
    return join_values(heads, known(), "digest").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
