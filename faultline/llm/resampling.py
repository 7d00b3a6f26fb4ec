"""Draws documents that look like a target corpus, by importance weights of hashed word runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.buffers import runs, text_parts
from faultline.llm.common import keep_rows, keyed, saved, text_or_empty
from faultline.llm.span_crc import crc32_spans
from faultline.operators.ranking import position_within

BUCKETS = 10_000
LONGEST_RUN = 2
# Documents of fewer words are not drawn.
LEAST_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7

_BYTE = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
# Digits, ASCII letters and every byte of a character beyond ASCII.
_IN_WORD = ((_BYTE >= 48) & (_BYTE <= 57)) | ((_LOWER >= 97) & (_LOWER <= 122)) | (_BYTE >= 128)


def _features(data: np.ndarray, offsets: np.ndarray, buckets: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, bucket) of every run of one word, then of two, and so on, in one buffer of texts."""
    starts, ends, text = runs(_IN_WORD[data], offsets)
    sizes = ends - starts
    # The words in lower case, each with a space behind it, so that every run is one span.
    begins = np.cumsum(sizes + 1) - sizes - 1
    spaced = np.full(int((sizes + 1).sum()), 32, np.uint8)
    letters = np.flatnonzero(_IN_WORD[data])
    spaced[np.arange(len(letters)) + np.repeat(np.arange(len(sizes)), sizes)] = _LOWER[data[letters]]
    for length in range(1, longest + 1):
        first = np.flatnonzero(text[: len(text) - length + 1] == text[length - 1 :])
        stops = begins[first + length - 1] + sizes[first + length - 1]
        yield text[first], (crc32_spans(spaced, begins[first], stops) % np.uint32(buckets)).astype(np.int64)


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many features of all texts fall in each bucket; ``buckets`` numbers reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, data, offsets in text_parts(batch.column(0)):
                for _, found in _features(data, offsets, buckets, longest):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(text_or_empty(text_col).alias("text")).mapInArrow(count, "bucket long, n long")
    result = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        result[bucket] = n
    return result


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of how much likelier it is in the target, rounded down."""
    buckets, source, target = len(source), source.astype(float), target.astype(float)
    ratio = (target + 1) * (source.sum() + buckets) / ((source + 1) * (target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def importance(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
    buckets: int = BUCKETS,
    longest: int = LONGEST_RUN,
) -> DataFrame:
    """Per document, how much likelier its words are in the ``target`` texts than in ``docs``.

    Features are all runs of one to ``longest`` words, hashed to ``buckets`` by their CRC-32.
    Words are runs of digits, ASCII letters in any case and characters beyond ASCII.

    Returns one row per input row: doc_id, version, n_words, n_features, weight (the mean gain
    of its features, rounded down).  Null texts count as empty; a text without words has weight 0.
    An empty target is a flat distribution.
    """
    gains = bucket_gains(
        bucket_counts(docs, text_col, buckets, longest), bucket_counts(target, target_col, buckets, longest)
    )

    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(texts: pa.Array) -> pa.Array:
        words, features, weights = (np.zeros(len(texts), np.int64) for _ in range(3))
        for rows, data, offsets in text_parts(texts):
            n = len(offsets) - 1
            for length, (text, bucket) in enumerate(_features(data, offsets, buckets, longest), 1):
                found = np.bincount(text, minlength=n)
                if length == 1:
                    words[rows] = found
                features[rows] += found
                weights[rows] += np.bincount(text, gains[bucket], n).astype(np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(words), pa.array(features), pa.array(weights // np.maximum(features, 1))],
            ["n_words", "n_features", "weight"],
        )

    found = keyed(docs, id_col, text_col).select("doc_id", "version", weigh("text").alias("found"))
    return found.select("doc_id", "version", "found.*")


def draw_scores(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
    percent: int = DRAWN_PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Every document's score, and its rank if it is among the ``percent`` that are drawn.

    A score is the weight plus Gumbel noise from a hash of the identifier, so the highest
    scores are a draw without replacement in proportion to the weights, the same on each run.

    Returns one row per input row: doc_id, version, n_words, n_features, weight, score, rank
    (from 1; null if not drawn).  Documents under ``least_words`` words are never drawn and
    don't count for the percentage, nor are rows without an identifier, whose score is null.
    Ties go to the smaller identifier, then to a hash of the text.
    """
    dice = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((dice.cast("double") + 0.5) / 2.0**32)))
    scored = saved(
        importance(docs, target, id_col, text_col, target_col)
        .withColumn("score", (F.col("weight") + noise).cast("long"))
        .withColumn("eligible", F.col("score").isNotNull() & (F.col("n_words") >= least_words))
    )
    drawn = scored.where("eligible").count() * percent // 100
    order = [F.desc("score"), F.asc("doc_id"), F.asc("version")]
    placed = position_within(scored, ["eligible"], order, name="place")
    rank = F.when(F.col("eligible") & (F.col("place") <= drawn), F.col("place"))
    return placed.select("doc_id", "version", "n_words", "n_features", "weight", "score", rank.alias("rank"))


def draw(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns; ``how`` is as in ``draw_scores``."""
    return keep_rows(docs, draw_scores(docs, target, id_col, text_col, **how).where("rank is not null"), id_col, text_col)
