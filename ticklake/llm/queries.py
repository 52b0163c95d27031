"""The corpus operators applied to a folder of tables, with the parameters a production run would use."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.curve_packing import pack_documents
from ticklake.llm.decontamination import benchmark_hits
from ticklake.llm.language import identify_language, learn_dictionaries
from ticklake.llm.licenses import scan_licenses
from ticklake.llm.near_vectors import link_near_vectors
from ticklake.llm.ngram_join import join_similar
from ticklake.llm.ranked_search import rank_documents
from ticklake.llm.secret_scan import made_up_findings, scan_secrets, train
from ticklake.llm.sharding import shard_documents
from ticklake.llm.token_alignment import align_tokens
from ticklake.llm.token_counts import count_tokens
from ticklake.llm.token_files import read_token_files, write_token_files
from ticklake.llm.url_filter import judge_urls
from ticklake.session import fresh_work_dir
from ticklake.sources.tables import table_path

#: The id that ends every document.
END_ID = 2

#: Tokens that a model reads at once.
TOKEN_LIMIT = 4096

#: Sites and paths with an editorial decision: host, path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Gambling, pharmacy and advertising sites, blocked where no rule decides.
BLOCKED_SITES = ["casino-win.example.com", "free-bets.example.com", "cheap-pills.example.com", "ads-track.example.com"]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 4,096 ids, one row per piece, with a checksum of its ids."""
    packed = pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file(), END_ID)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def write_token_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as files of token ids and returns each document's place and checksum, read from the files."""
    path = fresh_work_dir(spark, "token_files")
    files = write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_file(), END_ID)
    return read_token_files(files, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def shard_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, equal texts side by side in one shard."""
    placed = shard_documents(_table(spark, tables_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def held_out(doc_id: str = "doc_id"):
    """A fifth of all documents, from which nothing is learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    judged = identify_language(docs.select("doc_id", "text"), learn_dictionaries(docs, ~held_out()))
    return judged.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_rejected")


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's verdict by the editorial rules, else by the blocked sites."""
    listed = spark.createDataFrame([(*r, True) for r in URL_RULES] + [(site, "", "block", False) for site in BLOCKED_SITES], "host string, path string, verdict string, named boolean")
    return judge_urls(_table(spark, tables_dir, "pages"), listed)


def find_benchmark_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    hits = benchmark_hits(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "spans")


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence phrases and notices in every document."""
    return scan_licenses(_table(spark, tables_dir, "documents"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key-like string in the documents with the forest's verdict; the string itself is left out."""
    found = scan_secrets(_table(spark, tables_dir, "documents"), train(made_up_findings(spark)))
    return found.select("doc_id", "begin", F.length("candidate").alias("length"), F.sha2("candidate", 256).alias("candidate_sha256"), "score", "is_secret")


def join_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies."""
    return join_similar(_table(spark, tables_dir, "documents"))


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its near duplicates of the same label."""
    return link_near_vectors(_table(spark, tables_dir, "embeddings"))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut every document, and how common each of its links is."""
    return align_tokens(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def count_corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size of every document in bytes and tokens, counted through a cache that starts empty."""
    counts = count_tokens(_table(spark, tables_dir, "documents"), fresh_work_dir(spark, "token_counts"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def search_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that resemble each benchmark item most."""
    return rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
