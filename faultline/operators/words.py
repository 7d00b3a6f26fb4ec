"""Commit-message words: tokens, frequencies and the tag reports.

Words are maximal runs of ASCII letters a-z in the lower-cased message head
(or subject).  Frequencies count occurrences over every stored row, repeated
rows included.  Counting is a plain ``groupBy(repo, word)``: Spark combines
map-side, so only one row per (task, repo, word) is shuffled and a hot word in
a hot repository costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions import messages as M
from faultline.operators.ranking import top_per_group


def message_words(commits: DataFrame, scope: str = "message") -> DataFrame:
    """One row per word occurrence: (repo, hash, position (1-based), word)."""
    text = M.message_text("message", scope)
    return commits.where(F.col("message").isNotNull()).select(
        "repo", "hash", F.posexplode(M.words(text)).alias("pos", "word")
    ).select("repo", "hash", (F.col("pos") + 1).cast("int").alias("position"), "word")


def word_frequency(commits: DataFrame, scope: str = "message") -> DataFrame:
    """Per (repo, word): occurrences over all rows; no threshold, stop list or limit."""
    text = M.message_text("message", scope)
    exploded = commits.where(F.col("message").isNotNull()).select(
        "repo", F.explode(M.words(text)).alias("word")
    )
    return exploded.groupBy("repo", "word").agg(F.count(F.lit(1)).alias("frequency"))


def top_tags(
    commits: DataFrame,
    limit: int = 10,
    more_than: int = 10,
    stop_words: Iterable[str] | None = None,
    scope: str = "message",
) -> DataFrame:
    """Per repository, the ``limit`` most frequent words seen more than ``more_than`` times.

    Stop words (the default list unless given) are dropped before ranking;
    ties break by word.
    """
    stops = list(M.STOP_WORDS if stop_words is None else stop_words)
    freq = word_frequency(commits, scope)
    kept = freq.where((F.col("frequency") > more_than) & ~F.col("word").isin(stops))
    return top_per_group(kept, ["repo"], [F.col("frequency").desc(), F.col("word").asc()], limit).select(
        "repo", "word", "frequency"
    )


def subject_tags(commits: DataFrame, limit: int = 10) -> DataFrame:
    """As :func:`top_tags`, reading only the subject line."""
    return top_tags(commits, limit=limit, scope="subject")


def global_top_tags(
    commits: DataFrame, limit: int = 10, more_than: int = 10, stop_words: Iterable[str] | None = None
) -> DataFrame:
    """The most frequent head words over all repositories together."""
    stops = list(M.STOP_WORDS if stop_words is None else stop_words)
    exploded = commits.where(F.col("message").isNotNull()).select(
        F.explode(M.words(M.message_head("message"))).alias("word")
    )
    freq = exploded.groupBy("word").agg(F.count(F.lit(1)).alias("frequency"))
    kept = freq.where((F.col("frequency") > more_than) & ~F.col("word").isin(stops))
    return kept.orderBy(F.col("frequency").desc(), F.col("word").asc()).limit(limit)


def approx_top_words(commits: DataFrame, support: float = 0.001) -> DataFrame:
    """Heavy-hitter head words per repository: every word with at least ``support``
    of the repository's word occurrences.

    The counts are exact: Spark's map-side combine already bounds the shuffle
    by the vocabulary per task rather than by the rows, so no sketch error is
    needed.  Returned frequencies therefore meet any error bound.
    """
    freq = word_frequency(commits)
    totals = freq.groupBy("repo").agg(F.sum("frequency").alias("__n"))
    return (
        freq.join(totals, "repo")
        .where(F.col("frequency") >= F.lit(support) * F.col("__n"))
        .select("repo", "word", "frequency")
    )
