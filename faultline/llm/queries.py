"""Each text operator applied to the tables under a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import (
    decontamination,
    exact_dedup,
    fill_middle,
    language_model,
    line_dedup,
    quality,
    resampling,
    segmentation,
    simhash,
    span_dedup,
    toxicity,
    warc,
)
from faultline.session import scratch_path
from faultline.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _one_in(n: int) -> Column:
    """Picks about one document in ``n`` by its identifier."""
    return F.crc32(F.col("doc_id").cast("string")) % n == 0


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the equal document that stays."""
    return exact_dedup.equal_texts(_table(spark, root, "documents")).drop("version")


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its fingerprint and the group of near-duplicates it is in."""
    return simhash.near_duplicates(_table(spark, root, "documents")).drop("version")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """The documents that repeat passages of others, with the repeats cut out."""
    return span_dedup.without_repeats(_table(spark, root, "documents"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The documents that repeat runs of lines, with the repeats deleted."""
    return line_dedup.without_repeats(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds."""
    items = decontamination.question_and_answer(_table(spark, root, "benchmark"))
    return decontamination.leaks(_table(spark, root, "documents"), items)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxic documents, with the probability of each category."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    return toxicity.toxic_documents(docs, labels, toxicity.labelled_categories())


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its log-probability under a model of nine tenths of the documents."""
    scored = language_model.score_texts(_table(spark, root, "documents"), _one_in(10))
    first = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select(*first, "n_bytes", "bits_per_byte")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """For every document, a quality score learnt from the labels of four fifths of them."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    return quality.score_quality(docs, labels, F.col("quality") == 1, _one_in(5))


def sampled_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """For every document, distinct sampled segmentations, each decoded again and compared."""
    return segmentation.sample_segmentations(_table(spark, root, "documents")).select("doc_id", "samples")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its likeness to the benchmark's texts and its rank in a draw by it."""
    found = resampling.draw_scores(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as it is read back from the archives that it was written to."""
    pages = _table(spark, root, "pages")
    read = warc.read_archives(warc.write_archives(pages, scratch_path(spark, "archives")), with_payload=False)
    id_type = pages.schema["page_id"].dataType
    return read.select(
        F.col("id").cast(id_type).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"),
        "archive",
        "problem",
    )


def fill_in_middle_texts(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how its text is rearranged, with digests of the result and of the text restored from it."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    made = fill_middle.fill_in_middle(docs).select("doc_id", "rearranged.*")
    text = fill_middle.restored(F.col("output"), F.col("form"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(text, 256).alias("restored_sha256"),
    )
