"""Turns raw documents into training data: filter, deduplicate, decontaminate and segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.llm import decontamination, exact_dedup, segmentation, simhash, toxicity
from faultline.session import stored
from faultline.sources.tables import table_path


def clean_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, as the labels beside them mark such."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return toxicity.drop_toxic(docs, labels, toxicity.labelled_categories())


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_equal_texts(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return decontamination.drop_leaks(docs, decontamination.question_and_answer(items))


def segmented(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled subword segmentations of every text."""
    return segmentation.sample_segmentations(docs).select("doc_id", "samples")


STAGES = [
    ("toxicity", clean_language),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_content),
    ("decontamination", unseen_benchmarks),
    ("segmentation", segmented),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``, each written before the next reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
