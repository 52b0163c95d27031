"""Language identification by compression.

Every language gets a dictionary of sample texts. A text is compressed with
each of them, and the language whose dictionary makes it smallest is the
prediction; where the runner-up comes too close, the text is rejected.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sample texts for each language at most, and the characters taken from each: they bound what is learned from.
SAMPLE_TEXTS, SAMPLE_CHARS = 64, 400
#: Texts are compressed in blocks of so many bytes, so that the dictionary counts throughout a long text.
BLOCK = 1024
#: The runner-up must be larger by this share of the smallest size.
MIN_MARGIN = 0.002
#: Shorter texts aren't rejected for a narrow margin: their sizes are whole bytes and tie by chance.
SHORT = 64
#: Matches from three bytes on and a thorough search, as words share little more than syllables.
PARAMETERS = zstandard.ZstdCompressionParameters(window_log=18, chain_log=16, hash_log=16, search_log=4, min_match=3, target_length=16, strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=False, write_dict_id=False)
UNKNOWN = "und"


def learn_dictionaries(docs: DataFrame, learnable: Column, text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """Raw-content dictionaries from the labelled texts for which ``learnable`` holds.

    Of each language, at most ``SAMPLE_TEXTS`` different texts are taken,
    spread evenly over all by their hash.
    """
    rows = docs.where(learnable & F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash"))
    slot = F.pmod("hash", F.lit(SAMPLE_TEXTS))
    chosen = rows.groupBy("lang", slot.alias("slot")).agg(F.min("hash").alias("hash")).drop("slot")
    # From the middle, where titles and boilerplate are rarer.
    excerpt = F.substr("text", F.greatest(F.lit(1), (F.length("text") - SAMPLE_CHARS) / 2).cast("int"), F.lit(SAMPLE_CHARS))
    sample = rows.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min(excerpt).alias("text"))
    texts: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "hash").collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return {lang: "\n".join(parts).lower().encode() for lang, parts in texts.items()}


@lru_cache(2)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[zstandard.ZstdCompressor]:
    out = []
    for _, content in dictionaries:
        held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(compression_params=PARAMETERS)
        out.append(zstandard.ZstdCompressor(compression_params=PARAMETERS, dict_data=held))
    return out


def compressed_sizes(text: str, dictionaries: tuple[tuple[str, bytes], ...]) -> np.ndarray:
    """The text's compressed size with each dictionary."""
    raw = text.lower().encode()
    blocks = [raw[i : i + BLOCK] for i in range(0, len(raw), BLOCK)]
    return np.array([sum(len(c.compress(b)) for b in blocks) for c in _compressors(dictionaries)])


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_rejected`` to the documents.

    Only the text is looked at, and all of it. A text that is null or has no
    letters gets ``und``, score 0 and is rejected; so does every text if there
    are no dictionaries. Of languages that tie, the first by name wins, with
    the text rejected unless it has under ``SHORT`` bytes. Columns of these
    three names are replaced.
    """
    known = tuple(sorted(dictionaries.items()))
    held = docs.sparkSession.sparkContext.broadcast(known)

    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        names = [lang for lang, _ in held.value]
        langs, scores, rejected = [], [], []
        for text in texts:
            text = text.as_py()
            if not names or not text or not any(map(str.isalpha, text)):
                lang, score, reject = UNKNOWN, 0.0, True
            else:
                sizes = compressed_sizes(text, held.value)
                best = int(sizes.argmin())
                over = sizes / sizes[best] - 1
                lang, score = names[best], float(1 / np.exp(-50 * over).sum())
                reject = len(names) > 1 and float(np.delete(over, best).min()) < MIN_MARGIN and len(text.encode()) >= SHORT
            langs.append(lang)
            scores.append(score)
            rejected.append(reject)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())], names=["lang", "score", "rejected"])

    # Texts are judged once, whatever is selected of the verdict.
    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score", "lang_rejected")]
    judged = docs.select(*kept, judge.asNondeterministic()(text_col).alias("_verdict"))
    return judged.select(*kept, F.col("_verdict.lang").alias("lang_pred"), F.col("_verdict.score").alias("lang_score"), F.col("_verdict.rejected").alias("lang_rejected"))
