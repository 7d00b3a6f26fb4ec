"""Row identity, row filters and connected components shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import checkpoint_root

# A repeated passage of so many words counts however few lines or sentences it has.
LONG_WORDS = 50
# Scripts without spaces have a word for every so many bytes.
WORD_BYTES = 12


def text_or_empty(text_col: str) -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``doc_id``, ``version`` (a hash of the text) and ``text``.

    ``version`` tells rows apart that share an identifier but not a text.
    """
    text = text_or_empty(text_col)
    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("version"), text.alias("text"))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, cut from its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` named by ``kept`` (doc_id, version), with all their columns.

    Rows that repeat both identifier and text come back once.
    """
    packed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(id_col).alias("doc_id"),
        F.xxhash64(text_or_empty(text_col)).alias("version"),
    )
    kept = kept.select(F.col("doc_id").alias("kept_id"), F.col("version").alias("kept_version"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("version") == F.col("kept_version"))
    one = Window.partitionBy("doc_id", "version").orderBy("version")
    return (
        packed.join(kept, same, "left_semi")
        .withColumn("copy", F.row_number().over(one))
        .where("copy = 1")
        .select("row.*")
    )


def _star(links: DataFrame) -> DataFrame:
    """Links (node, least) from every node to the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected ``links`` (a, b), as rows (node, root).

    ``root`` is the smallest node that can be reached.  Each pass first links every larger
    neighbour of a node to the node's smallest neighbour, then does the same among smaller
    neighbours; passes needed grow with the logarithm of the graph's width.  Minima are
    combined before the shuffle, so a node with very many links costs no task more.
    """
    links = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        total = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(total) == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = tuple(total)
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _star(both.union(links.select("a", F.col("a").alias("b"))).union(links.select("b", "b")))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = _star(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        links = saved(small.union(least.select("a", F.col("m").alias("b"))).distinct())
