"""Prepares a corpus for training: five stages, each working on all that the one before it kept.

Run it with ``run(spark, folder)``, the folder holding ``documents.parquet``
and ``benchmark.parquet``. Every stage's result is written as Parquet under
the session's checkpoint folder and read again by the next one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.curve_packing import pack_documents
from ticklake.llm.decontamination import benchmark_hits
from ticklake.llm.language import identify_language, learn_dictionaries
from ticklake.llm.ngram_join import join_similar
from ticklake.llm.queries import END_ID, tokenizer_file
from ticklake.llm.secret_scan import made_up_findings, redact_secrets, train
from ticklake.llm.stored import stored
from ticklake.sources.tables import table_path


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one value beside its text, so that no column name clashes and no id is needed."""
    return docs.select(F.struct("*").alias("document"), "text")


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose language can't be told: no letters, or two languages fit alike."""
    judged = identify_language(_whole_rows(docs), learn_dictionaries(docs, F.lit(True)))
    return judged.where(~F.col("lang_rejected")).select("document.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near copies.

    Documents without an id go after all others. Rows that are equal or share
    an id are told apart by their place in the files that ``docs`` is read from.
    """
    try:
        docs.select("_metadata")
    except AnalysisException:  # not read from files
        docs = stored(docs, "documents")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    rows = docs.select(place.alias("place"), F.struct("*").alias("document"), "text")
    kept = join_similar(rows, "place").where("place = component_id").select("place")
    return rows.join(kept.hint("merge"), "place", "left_semi").select("document.*")


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more stands in benchmark items."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return benchmark_hits(_whole_rows(docs), benchmark, "document").where("not contaminated").select("document.*")


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces credentials in the texts by a mark; every document stays."""
    clean = redact_secrets(docs, train(made_up_findings(spark)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents into training sequences: one row per piece, with its token ids."""
    return pack_documents(docs, tokenizer_file(), END_ID)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("benchmarks", free_of_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the packed sequences."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
