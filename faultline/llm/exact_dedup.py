"""Exact duplicates by sorting the documents' contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.common import keep_rows, keyed, saved

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Splitters are sampled from this many leading characters, so that the sample stays small.
SPLITTER_CHARS = 64
# A start that more than one in so many rows share is dealt out to several sort ranges, as is
# one of so many rows at least.
SPREAD = 4096
LEAST_SPREAD = 1000


def sorted_runs(docs: DataFrame, id_col: str, text_col: str, least_spread: int = LEAST_SPREAD) -> DataFrame:
    """The documents in order of their normalised texts, with their place in the run of equal neighbours.

    Returns rows (doc_id, version, digest, rank, first, place, copies, split): ``first`` is the
    rank of the run's best row, and ``split`` tells whether equal texts may stand in other runs
    too.  That is so only where very many texts begin alike.
    """
    rows = keyed(docs, id_col, text_col).select(
        "doc_id",
        "version",
        F.char_length("text").alias("size"),
        F.regexp_replace("text", WHITE_SPACE, "").alias("content"),
    )
    rows = rows.withColumn("start", F.substring("content", 1, SPLITTER_CHARS))
    most = max(docs.count() // SPREAD, least_spread)
    # At most SPREAD starts are so common, so they may be broadcast.
    common = rows.groupBy("start").count().where(F.col("count") > most)
    common = saved(common.select("start", F.ceil(F.col("count") / most).alias("parts")))
    rows = rows.join(F.broadcast(common), "start", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    run = Window.partitionBy("start", "part", "content").orderBy(F.desc("size"), F.asc_nulls_last("doc_id"))
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rank = F.struct((-F.col("size")).alias("size"), F.isnull("doc_id").alias("unnamed"), "doc_id")
    return rows.repartitionByRange("start", "part").select(
        "doc_id",
        "version",
        F.unhex(F.sha2("content", 256)).alias("digest"),
        rank.alias("rank"),
        F.first(rank).over(whole).alias("first"),
        F.row_number().over(run).alias("place"),
        F.count("*").over(whole).alias("copies"),
        (F.col("parts") > 1).alias("split"),
    )


def equal_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_spread: int = LEAST_SPREAD
) -> DataFrame:
    """Group the documents whose texts are equal apart from white space.

    Sampled splitters deal the normalised texts out to ranges, each range is sorted, and a
    row starts a new run when its whole text differs from its neighbour's.  Texts that begin
    like very many others span several ranges; only their runs' heads, one row each, are merged.

    Returns one row per input row: doc_id, version, keep_id, group_size, kept, text_sha256.
    The row with the longest original text stays, among equals the one with the smallest
    identifier.  Null texts count as empty; all empty texts are equal.  A null identifier
    comes after all others.  Of repeated rows exactly one is kept.
    """
    runs = saved(sorted_runs(docs, id_col, text_col, least_spread))
    # Saved, so that the join below reads both sides from plain shuffles, which adaptive
    # execution can split where one text has very many copies.
    groups = saved(
        runs.where("split and place = 1").groupBy("digest").agg(F.min("rank").alias("best"), F.sum("copies").alias("total"))
    )
    columns = ["doc_id", "version", "digest", "rank", "place"]
    whole = runs.where("not split").select(*columns, F.col("first").alias("best"), F.col("copies").alias("total"))
    merged = runs.where("split").select(*columns).join(groups, "digest").select(*columns, "best", "total")
    return whole.unionByName(merged).select(
        "doc_id",
        "version",
        F.col("best.doc_id").alias("keep_id"),
        F.col("total").alias("group_size"),
        ((F.col("place") == 1) & F.col("rank").eqNullSafe(F.col("best"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, chosen as in ``equal_texts``."""
    kept = equal_texts(docs, id_col, text_col).where("kept")
    return keep_rows(docs, kept, id_col, text_col)
