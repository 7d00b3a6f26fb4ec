"""Toxic documents, found by a chain of linear classifiers."""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.llm.common import text_or_empty
from faultline.llm.linear import Sparse, fit, sigmoid

WORD = re.compile(r"\w+")
BUCKETS = 1 << 20
STEM_CHARS = 4
# The chain is fitted to at most this many labelled documents.
SAMPLE_ROWS = 20_000
FOLDS = 3
# A word enters a classifier if it tells this much about the label (a chi-square of one degree).
LEAST_RATIO = 16.0
LEAST_ROWS = 4
PENALTY = 0.02
THRESHOLD = 0.5
_WORDS_KEPT = 1 << 18


class _Buckets(dict):
    """The two columns of each word: its own and that of its first letters, as one number."""

    def __missing__(self, word: str) -> int:
        if len(self) >= _WORDS_KEPT:
            self.clear()
        own = crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS
        stem = crc32(("^" + word[:STEM_CHARS]).encode("utf-8", "surrogatepass")) % BUCKETS
        self[word] = both = own << 32 | stem
        return both


_buckets = _Buckets()


def columns_of(text: str) -> np.ndarray:
    """The columns that ``text`` has: one for each distinct word and one for each word beginning."""
    words = set(WORD.findall(text.lower()))
    both = np.fromiter(map(_buckets.__getitem__, words), np.int64, len(words))
    return np.unique(np.concatenate([both >> 32, both & 0xFFFFFFFF]))


@dataclass
class Chain:
    """Classifiers in order.  Each sees the words and the probabilities given by those before it."""

    words: np.ndarray  # column x category
    earlier: np.ndarray  # earlier category x category
    start: np.ndarray  # per category

    def chances(self, columns: np.ndarray) -> list[float]:
        scores, found = self.words[columns].sum(axis=0, dtype=float) + self.start, []
        for i, score in enumerate(scores):
            found.append(float(sigmoid(score + np.dot(found, self.earlier[:i, i]))))
        return found


def _telling(features: Sparse, label: np.ndarray) -> np.ndarray:
    """Columns clearly more frequent in the labelled rows, by their log-likelihood ratio.

    Columns that speak against a label are left out: a long text has many of them, which
    would hide a few abusive words.
    """
    seen, share = features.counts(np.ones(len(label))), label.sum() / max(1, len(label))
    yes = features.counts(label.astype(float))
    expected = seen * share
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.nan_to_num(yes * np.log(yes / expected)) + np.nan_to_num(
            (seen - yes) * np.log((seen - yes) / (seen - expected))
        )
    return (yes > expected) & (2 * ratio >= LEAST_RATIO)


def _classifier(features: Sparse, earlier: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Weights of the columns, then of the earlier categories, then a constant."""
    more = np.column_stack([earlier, np.ones(features.rows)])
    own = features.only(_telling(features, label)).beside(more)
    used = np.unique(own.column)
    small = Sparse(own.row, np.searchsorted(used, own.column), own.values, own.rows, len(used))
    weights = np.zeros(own.columns)
    weights[used] = fit(small, lambda scores: sigmoid(scores) - label, PENALTY)
    return weights


def fit_chain(lists: list[np.ndarray], labels: np.ndarray) -> Chain:
    """A chain fitted to rows with the given columns and ``labels`` (rows x categories).

    The probabilities that a later classifier learns from are out of fold: a row's come from
    a classifier that did not see that row.
    """
    features, count = Sparse.of_lists(lists, BUCKETS), labels.shape[1]
    features = features.only(features.counts(np.ones(len(lists))) >= LEAST_ROWS)
    fold = np.arange(len(lists)) % FOLDS
    earlier = np.zeros((len(lists), 0))
    chain = Chain(np.zeros((BUCKETS, count), np.float32), np.zeros((count, count)), np.zeros(count))
    for i in range(count):
        label = labels[:, i].astype(bool)
        weights = _classifier(features, earlier, label)
        chain.words[:, i], chain.start[i] = weights[:BUCKETS], weights[-1]
        chain.earlier[:i, i] = weights[BUCKETS:-1]
        if i + 1 < count:
            chance = np.zeros(len(lists))
            for k in range(FOLDS):
                rest, own = fold != k, fold == k
                part = _classifier(features.take(rest), earlier[rest], label[rest])
                side = features.take(own).beside(np.column_stack([earlier[own], np.ones(own.sum())]))
                chance[own] = sigmoid(side.scores(part))
            earlier = np.column_stack([earlier, chance])
    return chain


def learn(
    docs: DataFrame,
    labels: DataFrame,
    categories: dict[str, Column],
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> Chain:
    """A chain for ``categories``, conditions on the columns of ``labels``, in their order.

    Learns from at most ``sample_rows`` labelled rows, chosen by a hash of their identifier.
    A null condition is no label, and rows without any are left out.
    """
    some = labels.select(F.col(id_col).alias("doc_id"), F.array(*categories.values()).alias("label")).where(
        "doc_id is not null and not exists(label, x -> x is null)"
    )
    some = some.orderBy(F.xxhash64("doc_id"), "label").limit(sample_rows)
    columns = F.pandas_udf(lambda texts: pd.Series([columns_of(t).astype(np.int32) for t in texts]), "array<int>")
    rows = (
        docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
        .join(F.broadcast(some), "doc_id")
        .select(columns("text").alias("columns"), "label")
        .toArrow()
    )
    lists = [x.values.to_numpy() for x in rows["columns"]]
    return fit_chain(lists, np.array(rows["label"].to_pylist(), bool).reshape(len(lists), len(categories)))


def chances(docs: DataFrame, chain: Chain, categories: list[str], text_col: str = "text") -> Column:
    """A struct of each category's probability for the text in ``text_col``."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def of(texts: pd.Series) -> pd.DataFrame:
        rows = [shared.value.chances(columns_of(t)) for t in texts]
        return pd.DataFrame(np.array(rows, float).reshape(len(texts), len(categories)), columns=categories)

    kind = T.StructType([T.StructField(c, T.DoubleType()) for c in categories])
    return F.pandas_udf(of, kind)(text_or_empty(text_col))


def toxic_documents(
    docs: DataFrame,
    labels: DataFrame,
    categories: dict[str, Column],
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """The documents that the chain finds toxic, with the probability of each category.

    The last of ``categories`` decides: its probability must reach ``threshold``.  Returns
    rows (doc_id, one double per category).  Null and empty texts are judged like texts
    without any known word; repeated rows each give their row.  Without labels every
    probability is one half and nothing is returned.
    """
    found = chances(docs, learn(docs, labels, categories, id_col, text_col), list(categories), text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), found.alias("chance")).select("doc_id", "chance.*")
    return rows.where(F.col(list(categories)[-1]) > threshold)


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    categories: dict[str, Column],
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """``docs`` without the documents that ``toxic_documents`` returns, all columns kept."""
    found = chances(docs, learn(docs, labels, categories, id_col, text_col), list(categories), text_col)
    return docs.where(found[list(categories)[-1]] <= threshold)


def labelled_categories(quality: str = "quality", toxic: str = "toxic") -> dict[str, Column]:
    """Toxicity categories told by a toxic mark and a quality mark, from the rarest to the widest."""
    abuse = F.col(toxic) == 1
    return {
        "toxic_junk": abuse & (F.col(quality) == 0),
        "toxic_prose": abuse & (F.col(quality) == 1),
        "toxic": abuse,
    }
