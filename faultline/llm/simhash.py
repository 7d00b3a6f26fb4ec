"""Near-duplicates by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.common import components, keep_rows, keyed, saved

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of ``text``, repeats included; 0 without words.

    A bit is set if it is set in over half of the shingles' XXH64 hashes.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, shingles, _SHINGLES_AT_ONCE):
        stop = min(shingles, start + _SHINGLES_AT_ONCE)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED) for i in range(start, stop)),
            np.uint64,
            stop - start,
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view(np.int64)[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Rows (doc_id, version, fingerprint as a signed long), one per input row."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return keyed(docs, id_col, text_col).select("doc_id", "version", of("text").alias("fingerprint"))


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of nodes whose fingerprints differ in 1 to ``max_bits`` bits.

    ``prints`` holds distinct fingerprints with a node each.  The 64 bits are cut into
    ``max_bits`` + 2 blocks; changed bits touch at most ``max_bits`` of them, so a close pair
    agrees on at least two whole blocks.  Rows are joined on every choice of two blocks, and
    the distance is then counted.
    """
    blocks = max_bits + 2
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), 2):
        mask = sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.explode(
        F.array(*[
            F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
            for i, m in enumerate(masks)
        ])
    )
    dealt = prints.select("node", "fingerprint", keys.alias("key")).select("node", "fingerprint", "key.*")
    other = dealt.select("choice", "bits", F.col("node").alias("b"), F.col("fingerprint").alias("print_b"))
    close = (F.col("fingerprint") < F.col("print_b")) & (
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("print_b"))) <= max_bits
    )
    return (
        dealt.join(other, ["choice", "bits"]).where(close).select(F.col("node").alias("a"), "b").distinct()
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Group documents linked by fingerprints at most ``max_bits`` bits apart.

    Returns one row per input row: doc_id, version, fingerprint (16 hex digits) and
    component_id, the smallest identifier reachable over links.  Documents with one
    fingerprint are represented by their smallest identifier, so copies are never paired.
    Null and blank texts have fingerprint zero and are linked like any other.  Rows without
    an identifier link nothing and get the component of their fingerprint, if it has one.
    """
    prints = saved(fingerprints(docs, id_col, text_col, shingle_words))
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null"))
    roots = components(close_pairs(nodes, max_bits))
    nodes = nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(nodes, "fingerprint", "left").select(
        "doc_id", "version", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest identifier.

    Rows without an identifier stay unless a named document has their group.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    return keep_rows(docs, found.where("component_id <=> doc_id"), id_col, text_col)
