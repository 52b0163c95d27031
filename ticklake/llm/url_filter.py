"""Judging page addresses by a list of sites and path prefixes of any length.

A blocked Bloom filter of the listed addresses drops most of a page's
candidates; what passes meets the list in an exact hash join, which removes
the filter's false positives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter for each listed address, and the largest filter: 2**21 blocks of 64 bits are 16 MB.
BITS_PER_ENTRY, MAX_BLOCKS = 16, 1 << 21
#: Bits that an address sets within its block.
PROBES = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (lower-cased) and path of an address; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def _block_and_mask(key_hash: Column, blocks: int) -> tuple[Column, Column]:
    mask = F.lit(0).cast("long")
    for i in range(PROBES):
        bit = F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return F.shiftrightunsigned(key_hash, 40).bitwiseAND(blocks - 1), mask


def bloom_filter(keys: DataFrame, key_hash: Column) -> np.ndarray:
    """The filter's blocks over 64-bit hashes of keys; its size is bounded whatever the number of keys."""
    blocks = min(MAX_BLOCKS, 1 << max(4, keys.count() * BITS_PER_ENTRY // 64).bit_length())
    block, mask = _block_and_mask(key_hash, blocks)
    out = np.zeros(blocks, np.int64)
    found = keys.groupBy(block.alias("block")).agg(F.bit_or(mask).alias("mask")).toArrow()
    out[found.column("block").to_numpy()] = found.column("mask").to_numpy()
    return out


def may_contain(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False only where a key with that hash is surely not in the filter."""
    h = hashes.astype(np.uint64)
    mask = np.zeros(len(h), np.uint64)
    for i in range(PROBES):
        mask |= np.uint64(1) << (h >> np.uint64(6 * i) & np.uint64(63))
    return blocks.view(np.uint64)[(h >> np.uint64(40) & np.uint64(len(blocks) - 1)).astype(np.int64)] & mask == mask


def judge_urls(pages: DataFrame, listed: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: id, host, path, rule, verdict.

    ``listed`` has host, path, verdict and ``named``. An entry fits its host
    and all subdomains if the page's path starts with the entry's; the longest
    entry wins, and of equally long ones the first in alphabetical order.
    ``rule`` is the winner's text where ``named`` is true, else null; named
    entries go before others. Pages that nothing fits, null addresses
    included, are allowed. Repeated pages are judged one by one, other columns
    are ignored, and without listed entries every page is allowed.
    """
    host, path = host_and_path(F.col(url_col))
    judged = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    listed = listed.select(F.concat("host", "path").alias("entry"), "verdict", "named", "host", "path").where("entry is not null")
    # Depths of listed hosts and lengths of listed paths: a handful of small numbers.
    depths = [r[0] for r in listed.select(F.size(F.split("host", r"\."))).distinct().collect()]
    lengths = [r[0] for r in listed.select(F.length("path")).distinct().collect()]
    entries = (
        listed.groupBy("entry")
        .agg(F.min(F.struct(~F.col("named"), "verdict")).alias("first"))
        .select("entry", F.col("first.verdict").alias("verdict"), (~F.col("first.col1")).alias("named"))
    )
    blocks = pages.sparkSession.sparkContext.broadcast(bloom_filter(entries, F.xxhash64("entry")))

    @F.pandas_udf("array<boolean>")
    def passes(hashes: pd.Series) -> pd.Series:
        ends = np.cumsum([len(h) for h in hashes])
        return pd.Series(np.split(may_contain(blocks.value, np.concatenate([*hashes, np.zeros(0, np.int64)])), ends[:-1]) if len(ends) else [], dtype=object)

    candidates = F.array_distinct(F.array(*[F.concat(F.substring_index("host", ".", -d), F.substring("path", 1, n)) for d in depths for n in lengths]).cast("array<string>"))
    hits = F.filter(F.arrays_zip("keys", "hit"), lambda x: x["hit"])
    judged = (
        judged.withColumn("keys", candidates)
        .withColumn("hit", passes(F.transform("keys", lambda k: F.xxhash64(k))))
        .select("id", "host", "path", F.transform(hits, lambda x: x["keys"]).alias("keys"))
    )
    listed_page = F.size("keys") > 0
    best = F.min(F.when(F.col("verdict").isNotNull(), F.struct(~F.col("named"), -F.length("entry"), "entry", "verdict"))).alias("best")
    met = (
        judged.where(listed_page)
        .withColumn("row", F.monotonically_increasing_id())
        .select("row", "id", "host", "path", F.explode("keys").alias("entry"))
        .join(entries, "entry", "left")
        .groupBy("row", "id", "host", "path").agg(best)
        .select("id", "host", "path", F.when(~F.col("best.col1"), F.col("best.entry")).alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
    )
    free = judged.where(~listed_page).select("id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    return met.unionByName(free).withColumnRenamed("id", id_col)
