"""Made-up documents that every corpus operator must handle."""

from __future__ import annotations

LONG = " ".join(f"word{i % 977}" for i in range(30_000))
ODD_TEXTS = [None, "", " \n\t ", "a", "Don't stop.'s", "Σίσυφος ΟΔΟΣ. naïve", "a\x1cb a\x85b\r\n c", "<|endoftext|>.", "<|ENDOFTEXT|> x<|endoftext|>y", "PEKİ. PEKİ", "ΑΣ. ΑΣ.Β ñmimici...'", "日本語。 ok", "!!", LONG, "same text here", "same text here"]
DOCS = "doc_id long, text string, shard int, n string"  # the last two clash with names that operators use


def made(spark, texts):
    return spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], DOCS)
