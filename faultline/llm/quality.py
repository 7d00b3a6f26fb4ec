"""Text quality, learnt from pairs of a better and a worse document."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.common import saved, text_or_empty
from faultline.llm.linear import Sparse, fit, sigmoid

# The ranking is fitted to at most this many labelled documents.
SAMPLE_ROWS = 20_000
PAIRS_PER_ROW = 8
BINS = 16
PENALTY = 1.0
PASS_SCORE = 0.3
SEED = 11

_BYTES = np.arange(256)
_GROUPS = np.stack(
    [
        np.isin(_BYTES, list(b"abcdefghijklmnopqrstuvwxyz")),
        np.isin(_BYTES, list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        np.isin(_BYTES, list(b"0123456789")),
        np.isin(_BYTES, list(b" \t\r\f\v")),
        *[_BYTES == c for c in b"\n.,!?;:'\"-_|#$%&*/\\<>=+@~^()[]{}"],
        _BYTES >= 128,
    ],
    axis=1,
).astype(float)
MEASURES = _GROUPS.shape[1] + 7


def measures(text: str) -> np.ndarray:
    """Numbers that tell prose from junk: shares of characters, repetition, and lengths of words and lines."""
    data = text.encode("utf-8", "surrogatepass")
    if not data:
        return np.zeros(MEASURES)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _GROUPS / len(data)
    words, lines = data.split(), data.split(b"\n")
    count, kinds = len(words) or 1, len(set(words)) or 1
    following = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return np.concatenate([
        shares,
        [
            np.log(count),
            np.log(kinds) / np.log(count + 1),
            following / count,
            len(set(lines)) / len(lines),
            len(data) / count,
            max(map(len, words), default=0) / len(data),
            np.log(len(data) / len(lines)),
        ],
    ])


@dataclass
class Ranking:
    """A Bradley-Terry model: the chance that one text is better than another is the
    logistic function of the difference of their strengths."""

    edges: np.ndarray  # measure x inner bin edge
    weights: np.ndarray  # one per measure and bin

    def columns(self, rows: np.ndarray) -> np.ndarray:
        """The bin of every measure, as a column number."""
        bins = [np.searchsorted(edges, rows[:, i], "right") for i, edges in enumerate(self.edges)]
        return np.stack(bins, axis=1) + np.arange(len(bins)) * BINS

    def strengths(self, rows: np.ndarray) -> np.ndarray:
        return self.weights[self.columns(rows)].sum(axis=1)


def fit_ranking(rows: np.ndarray, good: np.ndarray) -> Ranking:
    """Learn from pairs of a ``good`` row and another, each row in ``PAIRS_PER_ROW`` pairs or more."""
    if not len(rows):
        return Ranking(np.zeros((MEASURES, BINS - 1)), np.zeros(MEASURES * BINS))
    edges = np.quantile(rows, np.arange(1, BINS) / BINS, axis=0).T
    model = Ranking(edges, np.zeros(MEASURES * BINS))
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        return model
    dice = np.random.default_rng(SEED)
    both = [np.tile(x, PAIRS_PER_ROW) for x in (better, worse)]
    winner = np.concatenate([both[0], dice.choice(better, len(both[1]))])
    loser = np.concatenate([dice.choice(worse, len(both[0])), both[1]])

    def slope(scores: np.ndarray) -> np.ndarray:
        miss = sigmoid(scores[loser] - scores[winner])
        return np.bincount(loser, miss, len(rows)) - np.bincount(winner, miss, len(rows))

    model.weights = fit(Sparse.of_lists(list(model.columns(rows)), MEASURES * BINS), slope, PENALTY)
    return model


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Ranking:
    """A ranking from ``docs`` (doc_id, text) and at most ``sample_rows`` rows of ``labels`` (doc_id, good)."""
    some = labels.where("doc_id is not null and good is not null").orderBy(F.xxhash64("doc_id"), "good").limit(sample_rows)
    measured = F.pandas_udf(lambda texts: pd.Series([measures(t) for t in texts]), "array<double>")
    rows = docs.join(F.broadcast(some), "doc_id").select(measured("text").alias("m"), "good").toArrow()
    table = np.array(rows["m"].to_pylist(), float).reshape(-1, MEASURES)
    return fit_ranking(table, rows["good"].to_numpy().astype(bool))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    good: Column,
    held_out: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    pass_score: float = PASS_SCORE,
) -> DataFrame:
    """Score every text by a ranking learnt from ``labels``, where ``good`` marks the better ones.

    ``held_out`` is a condition on the identifier; such rows teach nothing.  The share of
    rows that aren't good sets the quantile of all documents' strengths below which a text
    fails; scores are shifted so that ``pass_score`` lies there.

    Returns one row per input row: doc_id, held_out, score (0 to 1) and predicted (1 from
    ``pass_score`` on).  Null texts count as empty and get a score like any other.  Rows with
    a null label are no labels.  Without labels all scores are equal and pass.
    """
    held = F.coalesce(held_out, F.lit(False))
    texts = docs.select(F.col(id_col).alias("doc_id"), held.alias("held_out"), text_or_empty(text_col).alias("text"))
    known = labels.where(~held).select(F.col(id_col).alias("doc_id"), good.alias("good"))
    model = learn(texts.select("doc_id", "text"), known)
    strength = F.pandas_udf(
        lambda texts: pd.Series(model.strengths(np.array([measures(t) for t in texts]).reshape(-1, MEASURES))), "double"
    )
    rows = saved(texts.select("doc_id", "held_out", strength("text").alias("strength")))
    bad = known.agg(F.avg(F.when(F.col("good"), 0.0).otherwise(F.when(~F.col("good"), 1.0)))).first()[0] or 0.0
    cut = rows.agg(F.percentile_approx("strength", F.lit(bad), F.lit(10_000))).first()[0] or 0.0
    score = 1 / (1 + F.exp(cut - F.col("strength")) * ((1 - pass_score) / pass_score))
    return rows.select("doc_id", "held_out", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= pass_score).cast("int")
    )
