"""Finding licence notices in a corpus by voting on diagonals.

All rolling two-word grams of the texts are joined to their places in a small
set of templates. Matches with the same distance between the text's and the
template's place lie on one diagonal. A phrase stands where a diagonal holds
all of its grams; a longer notice may have words added or missing, so its
neighbouring diagonals are merged. What they hold together is verified: the
grams must follow each other in the text as in the notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words that must stand consecutively, and the label they give.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices that may be worded slightly differently, and their labels; at most 63 words each.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license version 3": "gpl",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}
#: Words inserted or left out in one notice, all in all.
MAX_SHIFT = 3
#: Share of a notice's grams that must match.
MIN_SHARE = 0.7

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of ASCII digits, ASCII letters (lower-cased) and everything beyond ASCII."""
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _grams(df: DataFrame) -> DataFrame:
    """Every pair of neighbouring words, its place and its hash; ``df`` has ``words``."""
    kept = [c for c in df.columns if c != "words"]
    following = F.when(F.size("words") > 1, F.slice("words", 2, F.size("words")))
    pairs = df.select(*kept, F.posexplode(F.arrays_zip(F.col("words").alias("word"), following.alias("next"))).alias("at", "pair"))
    return pairs.select(*kept, "at", "pair.word", "pair.next").where("next is not null").withColumn("gram", F.xxhash64("word", "next"))


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    rows = [(t, label, exact) for texts, exact in ((phrases, True), (notices, False)) for t, label in texts.items()]
    named = spark.createDataFrame(rows, "template string, label string, exact boolean")
    return _grams(named.withColumn("words", F.split("template", " ")).withColumn("grams", F.size("words") - 1)).withColumnsRenamed({"at": "place", "word": "t_word", "next": "t_next"})


def _in_order(near: Column, grams: Column) -> Column:
    """How many of a notice's grams stand in the text one after another, on any of the diagonals ``near``."""
    def step(seen: Column, place: Column) -> Column:
        here = F.filter(near, lambda d: (F.getbit(d["found"], place) == 1) & (d["diagonal"] + place > seen["last"]))
        at = F.array_min(F.transform(here, lambda d: d["diagonal"] + place))
        return F.struct(F.coalesce(at, seen["last"]).alias("last"), (seen["n"] + at.isNotNull().cast("int")).alias("n"))

    start = F.struct(F.lit(-1).alias("last"), F.lit(0).alias("n"))
    return F.aggregate(F.sequence(F.lit(0), grams - 1), start, step, lambda seen: seen["n"])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document: id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base`` counts the places of ``phrases``, from the word ``first_word``
    to ``last_word`` (null without any). ``labels`` adds those of ``notices``
    found nearly whole; both lists are sorted and comma-joined, or empty.
    ``score`` is the best share of a template found: 1 for a phrase. A null
    text has no words, repeated rows are judged alike, and other columns are
    ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # What is found depends on the text alone, so equal texts share one result.
    texts = docs.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("key"), words(text).alias("words"))
    templates = F.broadcast(_templates(docs.sparkSession, phrases, notices))  # a few hundred rows
    votes = (
        _grams(texts.select("key", "words"))
        .join(templates, "gram")
        .where("word = t_word and next = t_next")
        .groupBy("key", "template", "label", "exact", "grams", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place"))).alias("found"))
    )
    base = votes.where("exact and bit_count(found) = grams").select("key", "label", "diagonal", F.lit(True).alias("exact"), F.lit(1.0).alias("share"))
    # Each diagonal with those up to MAX_SHIFT words further on; so a notice's span exceeds it by no more.
    near = Window.partitionBy("key", "template").orderBy("diagonal").rangeBetween(0, MAX_SHIFT)
    notice = (
        votes.where("not exact")
        .withColumn("all", F.bit_or("found").over(near))
        .withColumn("near", F.collect_list(F.struct("diagonal", "found")).over(near))
        .where(F.bit_count("all") >= MIN_SHARE * F.col("grams"))
        .withColumn("share", _in_order(F.col("near"), F.col("grams")) / F.col("grams"))
        .where(F.col("share") >= MIN_SHARE)
        .select("key", "label", "diagonal", F.lit(False).alias("exact"), "share")
    )
    start = F.when(F.col("exact"), F.col("diagonal").cast("long"))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    found = base.unionByName(notice).groupBy("key").agg(
        F.count(start).alias("n_base"), F.min(start).alias("first_word"), F.max(start).alias("last_word"),
        joined(F.collect_set(F.when(F.col("exact"), F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"), F.max("share").alias("score"),
    )
    return texts.select("id", "key", F.size("words").cast("long").alias("n_words")).join(found, "key", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
