"""Benchmark items that leaked into the documents, found with a BM25 index of the items."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.llm.common import keyed, text_or_empty

WORD = re.compile(r"\w+")
K1, B = 1.2, 0.75
# Documents are searched in passages of two strides, so that any piece lies whole in one.
STRIDE = PIECE_WORDS = 64
# Part of a piece's BM25 weight that a passage must hold to be a candidate.
MIN_SCORE = 0.75
SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
# An index is sent to every worker; more items than this many characters make several.
INDEX_CHARS = 8_000_000
BLOCKS = 256
_WORDS_AT_ONCE = STRIDE * 1024


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def shingles(words: list[str], size: int) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def overlaps(part: list[str], words: list[str], windows: list[tuple[int, int]]) -> list[float]:
    """Per window of ``words``, the share of the part's word shingles in it; 1 for a part without words.

    Windows are (start, stop) in order.  Where they overlap, words are read once.
    """
    size = min(SHINGLE_WORDS, len(part))
    wanted = shingles(part, size) if size else set()
    if not wanted:
        return [1.0] * len(windows)
    places, found, done = [], [], 0
    for start, stop in windows:
        for i in range(max(start, done), stop - size + 1):
            shingle = tuple(words[i : i + size])
            if shingle in wanted:
                places.append(i)
                found.append(shingle)
        done = max(done, stop - size + 1)
    return [
        len(set(found[bisect_left(places, start) : bisect_left(places, stop - size + 1)])) / len(wanted)
        for start, stop in windows
    ]


@dataclass
class Index:
    """Inverted index of item pieces.  Weights are shares of the piece's whole BM25 weight."""

    items: list[tuple]  # (identifier, question words, answer words)
    piece_item: list[int]
    terms: dict[str, int]
    postings: list[tuple[list[int], list[float]]]  # per term: pieces in order, weights
    block_size: int
    block_max: np.ndarray  # term x block

    def search(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """All (piece, score) with a score of at least ``least``, by block-max WAND."""
        top = self.block_max.max(axis=1)
        cursors = [[self.postings[t][0][0], 0, t] for t in terms]  # piece, position, term
        found = []

        def advance(cursor: list, piece: int) -> None:
            pieces = self.postings[cursor[2]][0]
            cursor[1] = bisect_left(pieces, piece, cursor[1])
            cursor[0] = pieces[cursor[1]] if cursor[1] < len(pieces) else len(self.piece_item)

        while True:
            cursors = sorted(c for c in cursors if c[0] < len(self.piece_item))
            bound, pivot = 0.0, -1
            for i, cursor in enumerate(cursors):
                bound += top[cursor[2]]
                if bound >= least:
                    pivot = i
                    break
            if pivot < 0:
                return found
            piece = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == piece:
                pivot += 1
            head, block = cursors[: pivot + 1], piece // self.block_size
            if self.block_max[[c[2] for c in head], block].sum() < least:
                beyond = (block + 1) * self.block_size
                if pivot + 1 < len(cursors):
                    beyond = min(beyond, cursors[pivot + 1][0])
                for cursor in head:
                    advance(cursor, beyond)
            elif head[0][0] == piece:
                score = sum(self.postings[t][1][at] for _, at, t in head)
                if score >= least:
                    found.append((piece, score))
                for cursor in head:
                    advance(cursor, piece + 1)
            else:
                for cursor in head:
                    advance(cursor, piece)

    def matches(self, text: str) -> list[tuple]:
        """(identifier, score, question overlap, answer overlap) of each item that ``text`` holds."""
        words, best = words_of(text), {}
        for begin in range(0, max(1, len(words) - STRIDE), _WORDS_AT_ONCE):
            part = words[begin : begin + _WORDS_AT_ONCE + STRIDE]
            ids = np.fromiter(map(self.terms.get, part, repeat(-1)), np.int64, len(part))
            known = np.flatnonzero(ids >= 0)
            if not len(known):
                continue
            # Each term once in every passage that it is in: the one that begins with its stride and the one before.
            stride, term = known // STRIDE, ids[known]
            keys = np.unique(np.concatenate([stride, stride + 1]) * len(self.terms) + np.tile(term, 2))
            passages, starts = np.unique(keys // len(self.terms), return_index=True)
            bounds = np.add.reduceat(self.block_max[keys % len(self.terms)], starts, axis=0).max(axis=1)
            places: dict[int, dict[int, float]] = defaultdict(dict)  # per item: place, best score there
            # A little slack for sums in single precision.
            for at in passages[bounds >= MIN_SCORE - 1e-3].tolist():
                passage = ids[max(0, at - 1) * STRIDE : (at + 1) * STRIDE]
                for piece, score in self.search(np.unique(passage[passage >= 0]).tolist(), MIN_SCORE):
                    item = self.piece_item[piece]
                    place = begin + (at - 1) * STRIDE
                    places[item][place] = max(score, places[item].get(place, 0.0))
            for item, scores in places.items():
                held = self._held(item, words, scores)
                if held and held[0] > best.get(item, (0.0,))[0]:
                    best[item] = held
        return [(self.items[item][0], *held) for item, held in best.items()]

    def _held(self, item: int, words: list[str], scores: dict[int, float]) -> tuple[float, float, float] | None:
        """Score and overlaps at the best of the places, given in order, around which ``words`` hold the item.

        A short piece of common words scores high in many passages, so no place stands for the others.
        """
        _, question, answer = self.items[item]
        reach = len(question) + len(answer)
        windows = [(max(0, at - reach), min(len(words), at + 2 * STRIDE + reach)) for at in scores]
        both = zip(scores.values(), overlaps(question, words, windows), overlaps(answer, words, windows), strict=True)
        held = [(float(score), q, a) for score, q, a in both if min(q, a) >= MIN_OVERLAP]
        return max(held, key=lambda h: h[0], default=None)


def build_indexes(items: DataFrame, id_col: str, question_col: str, answer_col: str) -> list[Index]:
    """BM25 indexes of the items, each over at most about ``INDEX_CHARS`` characters.

    Document frequencies and lengths are counted over all items, so the division into
    indexes changes no score.
    """

    @F.pandas_udf("array<array<string>>")
    def pieces_of(questions: pd.Series, answers: pd.Series) -> pd.Series:
        both = (words_of(q) + words_of(a) for q, a in zip(questions, answers, strict=True))
        return pd.Series([[w[i : i + PIECE_WORDS] for i in range(0, len(w), PIECE_WORDS)] for w in both])

    rows = items.select(
        F.col(id_col).alias("item"), text_or_empty(question_col).alias("question"), text_or_empty(answer_col).alias("answer")
    ).distinct()
    rows = rows.withColumn("key", F.xxhash64("item", "question", "answer"))
    chars = rows.agg(F.sum(F.length("question") + F.length("answer"))).first()[0] or 0
    shards = 1 + chars // INDEX_CHARS
    pieces = rows.select("key", F.posexplode(pieces_of("question", "answer")).alias("piece", "words"))
    count, mean = pieces.agg(F.count("*"), F.avg(F.size("words"))).first()
    if not count:
        return []
    terms = pieces.select("key", "piece", F.size("words").alias("size"), F.explode("words").alias("term"))
    counts = terms.groupBy("key", "piece", "size", "term").agg(F.count("*").alias("tf"))
    spread = counts.groupBy("term").agg(F.count("*").alias("df"))
    rarity = F.log(1 + (count - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = rarity * F.col("tf") * (K1 + 1) / (F.col("tf") + K1 * (1 - B + B * F.col("size") / mean))
    weights = counts.join(spread, "term").select("key", "piece", "term", weight.alias("weight"))
    indexes = []
    for shard in range(shards):
        own = F.pmod(F.col("key"), F.lit(shards)) == shard
        indexes.append(_index(rows.where(own).collect(), weights.where(own).collect()))
    return [x for x in indexes if x.piece_item]


def _index(rows: list, weights: list) -> Index:
    items = [(r.item, words_of(r.question), words_of(r.answer)) for r in rows]
    number = {r.key: i for i, r in enumerate(rows)}
    total: dict[tuple, float] = defaultdict(float)
    for w in weights:
        total[number[w.key], w.piece] += w.weight
    place = {piece: i for i, piece in enumerate(sorted(total))}
    terms: dict[str, int] = {}
    entries = sorted(
        (terms.setdefault(w.term, len(terms)), place[number[w.key], w.piece], w.weight / total[number[w.key], w.piece])
        for w in weights
    )
    postings: list[tuple[list[int], list[float]]] = [([], []) for _ in terms]
    block_size = 1 + len(place) // BLOCKS
    block_max = np.zeros((len(terms), BLOCKS), np.float32)
    for term, piece, share in entries:
        postings[term][0].append(piece)
        postings[term][1].append(share)
        block_max[term, piece // block_size] = max(block_max[term, piece // block_size], share)
    return Index(items, [item for item, _ in sorted(total)], terms, postings, block_size, block_max)


def _matches(index: Index, item_type: T.DataType):
    found = T.StructType(
        [T.StructField("item_id", item_type)]
        + [T.StructField(c, T.DoubleType()) for c in ("score", "question_overlap", "answer_overlap")]
    )

    @F.pandas_udf(T.ArrayType(found))
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(found.names, m, strict=True)) for m in index.matches(t)] for t in texts])

    return of


def leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    question_col: str = "question",
    answer_col: str = "answer",
) -> DataFrame:
    """Pairs of a document and a benchmark item whose question and answer it holds.

    Every passage of every document is a query to a BM25 index of the items, which returns
    all items above ``MIN_SCORE``; those whose question and answer both share
    ``MIN_OVERLAP`` of their five-word shingles with the text around any such passage are leaks.

    Returns rows (doc_id, item_id, score, question_overlap, answer_overlap).  Null and empty
    texts hold no item, and items without words are in no text.  Repeated documents each
    give their rows; repeated items count once.
    """
    item_type = items.schema[item_id_col].dataType
    texts, result = keyed(docs, id_col, text_col), None
    for index in build_indexes(items, item_id_col, question_col, answer_col):
        rows = texts.select("doc_id", F.explode(_matches(index, item_type)("text")).alias("m")).select("doc_id", "m.*")
        result = rows if result is None else result.union(rows)
    if result is None:
        none = F.lit(0.0)
        return texts.where("false").select(
            "doc_id",
            F.lit(None).cast(item_type).alias("item_id"),
            none.alias("score"),
            none.alias("question_overlap"),
            none.alias("answer_overlap"),
        )
    return result


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    question_col: str = "question",
    answer_col: str = "answer",
) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, found as in ``leaks``."""
    item_type = items.schema[item_id_col].dataType
    for index in build_indexes(items, item_id_col, question_col, answer_col):
        docs = docs.where(F.size(_matches(index, item_type)(text_or_empty(text_col))) == 0)
    return docs


def question_and_answer(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Items given as one text, cut into ``question`` and, as ``answer``, the last sentence.

    A text of one sentence is both.
    """
    text = text_or_empty(text_col)
    cut = r"(?s)^(.*[.!?])\s+(\S.*)$"
    question, answer = (F.when(text.rlike(cut), F.regexp_extract(text, cut, n)).otherwise(text) for n in (1, 2))
    return items.select(F.col(id_col).alias("item_id"), question.alias("question"), answer.alias("answer"))
