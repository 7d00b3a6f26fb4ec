"""How likely each text is under a byte model of the corpus, by context-tree weighting.

Every byte is coded as eight binary choices.  Each choice has a node in the tree of every
context of 0 to ``DEPTH`` preceding bytes, with a Krichevsky-Trofimov estimate from the
training texts; the estimates of all depths are mixed with the weights that the training
texts themselves gave them.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.llm.common import text_or_empty
from faultline.session import stored

DEPTH = 5
# Texts are scored in blocks of about this many bytes, which share one request for estimates.
BLOCK_BYTES = 1 << 25
# Contexts that share this many last bytes are weighed together, and about as many grams in all.
LOCAL_DEPTH = 3
GRAMS_AT_ONCE = 1 << 16
END = b"\xff"  # ends a text and stands before it; no UTF-8 text holds this byte
SMOOTHING = 0.1
_BYTES_AT_ONCE = 1 << 21
_ODD = np.int64(-7046029254386353131)


def grams(text: bytes, depth: int = DEPTH) -> Iterator[np.ndarray]:
    """Each byte of ``text`` and its end, together with the ``depth`` bytes before it, as a number."""
    padded = END * depth + text + END
    for start in range(0, len(text) + 1, _BYTES_AT_ONCE):
        size = min(_BYTES_AT_ONCE, len(text) + 1 - start)
        part = np.frombuffer(padded, np.uint8, size + depth, start).astype(np.int64)
        key = part[:size]
        for shift in range(1, depth + 1):
            key = key << 8 | part[shift : shift + size]
        yield key


def word_key(word: bytes) -> int:
    """Hash of a word as a negative number, apart from the grams; the end of a text is the empty word."""
    return xxhash.xxh64_intdigest(word) % (1 << 63) - (1 << 63)


class _Block:
    """Texts gathered by one task, with the training counts of all their grams and words."""

    def __init__(self, depth: int):
        self.depth, self.bytes = depth, 0
        self.ids: list = []
        self.held: list[bool] = []
        self.texts: list[bytes] = []  # compressed
        self.packer = zstandard.ZstdCompressor(3).compressobj()
        self.words: Counter = Counter()
        self.keys: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.waiting: dict[bool, list[np.ndarray]] = {True: [], False: []}

    def add(self, name, held: bool, text: bytes) -> None:
        self.ids.append(name)
        self.held.append(held)
        self.texts.append(self.packer.compress(text + END))
        words = text.split()
        words.append(b"")
        self.words.update(dict.fromkeys(words, 0) if held else words)
        for part in grams(text, self.depth):
            self.waiting[held].append(part)
            if sum(map(len, self.waiting[held])) >= _BYTES_AT_ONCE:
                self.count(held)
        self.bytes += len(text) + 1

    def count(self, held: bool) -> None:
        if self.waiting[held]:
            keys, counts = np.unique(np.concatenate(self.waiting[held]), return_counts=True)
            self.keys.append(keys)
            self.counts.append(counts * (not held))
            self.waiting[held] = []
            if sum(map(len, self.keys)) >= _BYTES_AT_ONCE:
                self.merge()

    def merge(self) -> None:
        keys, place = np.unique(np.concatenate(self.keys), return_inverse=True)
        self.counts = [np.bincount(place, np.concatenate(self.counts), len(keys)).astype(np.int64)]
        self.keys = [keys]

    def row(self, id_type: pa.DataType) -> pa.RecordBatch:
        self.count(True)
        self.count(False)
        self.merge()
        keys, counts = self.keys[0], self.counts[0]
        words = np.fromiter(map(word_key, self.words), np.int64, len(self.words))
        seen = np.fromiter(self.words.values(), np.int64, len(words))
        columns = {
            "block": pa.array([uuid.uuid4().int >> 65]),
            "ids": pa.array([self.ids], pa.list_(id_type)),
            "held": pa.array([self.held]),
            "texts": pa.array([b"".join(self.texts) + self.packer.flush()]),
            "keys": pa.array([np.concatenate([words, keys])]),
            "counts": pa.array([np.concatenate([seen, counts])]),
        }
        return pa.RecordBatch.from_pydict(columns)


def _blocks(docs: DataFrame, depth: int) -> DataFrame:
    """``docs`` (doc_id, held_out, text) gathered in blocks, one row each."""

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, id_type = _Block(depth), None
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for name, held, text in zip(*(batch.column(c) for c in ("doc_id", "held_out", "text")), strict=True):
                block.add(name.as_py(), held.as_py(), text.as_py().encode("utf-8", "surrogatepass").lower())
                if block.bytes >= BLOCK_BYTES:
                    yield block.row(id_type)
                    block = _Block(depth)
        if block.ids:
            yield block.row(id_type)

    schema = T.StructType([
        T.StructField("block", T.LongType()),
        T.StructField("ids", T.ArrayType(docs.schema["doc_id"].dataType)),
        T.StructField("held", T.ArrayType(T.BooleanType())),
        T.StructField("texts", T.BinaryType()),
        T.StructField("keys", T.ArrayType(T.LongType())),
        T.StructField("counts", T.ArrayType(T.LongType())),
    ])
    return docs.mapInArrow(gathered, schema)


def _log_gamma(z: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for z >= 1/2, by Stirling's series above 8."""
    low = np.log(z * (z + 1) * (z + 2) * (z + 3)) + np.log((z + 4) * (z + 5) * (z + 6) * (z + 7))
    y = z + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - low


@dataclass
class _Level:
    """All nodes of the contexts of one length, with the mixture of their own estimate and all deeper ones."""

    node: np.ndarray  # context and node number
    zeros: np.ndarray
    ones: np.ndarray
    below: np.ndarray | None = None  # log-probability that the next longer contexts give; none at the last depth
    up: np.ndarray | None = None  # place of each node's counterpart in the next shorter context

    def __post_init__(self) -> None:
        own = _log_gamma(self.zeros + 0.5) + _log_gamma(self.ones + 0.5) - _log_gamma(self.zeros + self.ones + 1.0)
        own -= math.log(math.pi)
        self.one = (self.ones + 0.5) / (self.zeros + self.ones + 1)
        if self.below is None:
            self.weighted, self.share = own, np.ones(len(own))
        else:
            self.weighted = np.logaddexp(own, self.below) - math.log(2)
            self.share = np.exp(own - math.log(2) - self.weighted)

    def shorter(self, size: int) -> _Level:
        """The level of the contexts of ``size`` bytes, made of this one."""
        parents, self.up = np.unique(self.node & ((1 << 8 * size + 8) - 1), return_inverse=True)
        sums = (np.bincount(self.up, x, len(parents)) for x in (self.zeros, self.ones, self.weighted))
        return _Level(parents, *sums)

    def mix(self, chance: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Add this depth to the chance of a one so far, where ``left`` is the weight not yet given away."""
        return chance + left * self.share * self.one, left * (1 - self.share)


def _levels(keys: np.ndarray, counts: np.ndarray, depth: int) -> tuple[list[_Level], np.ndarray, np.ndarray]:
    """Levels from ``depth`` down to ``LOCAL_DEPTH``, and the node and bit of each gram's eight choices."""
    byte, context = keys & 255, keys >> 8
    steps = np.arange(8)[:, None]
    bits = byte >> 7 - steps & 1
    node, place = np.unique(context << 8 | 1 << steps | byte >> 8 - steps, return_inverse=True)
    place = place.reshape(bits.shape)
    ones, both = (np.bincount(place.ravel(), (x * counts).ravel(), len(node)) for x in (bits, np.ones_like(bits)))
    levels = [_Level(node, both - ones, ones)]
    for size in range(depth - 1, LOCAL_DEPTH - 1, -1):
        levels.append(levels[-1].shorter(size))
    return levels, place, bits


def _mixed(levels: list[_Level], chance: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add all ``levels``, the last one first, to what the shorter contexts of its nodes gave."""
    chance, left = levels[-1].mix(chance, left)
    for level in levels[-2::-1]:
        chance, left = level.mix(chance[level.up], left[level.up])
    return chance, left


def _gram_columns(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows["key"].to_numpy(), rows["n"].to_numpy().astype(float)


def estimates(counts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Rows (key, value): the model's log10 probability of each gram's last byte.

    ``counts`` (key, n) holds the training count of every gram that will be asked for, also
    of those never seen in training; a node without counts gives both bits one half.  The
    contexts that end in the same ``LOCAL_DEPTH`` bytes form a branch of the tree.  One task
    weighs some branches at a time, whose number follows the grams.  Shorter contexts are weighed
    on the driver, however large the corpus: UTF-8 has about 33,000 pairs of bytes, with up to
    150 nodes each and far fewer in most corpora.
    """
    inner = np.int64((1 << 8 * LOCAL_DEPTH) - 1)  # node and context, one byte shorter than a branch

    def branches(rows: pa.Table) -> pa.Table:
        top = _levels(*_gram_columns(rows), depth)[0][-1]
        short = top.shorter(LOCAL_DEPTH - 1)
        return pa.table({"node": short.node, "zeros": short.zeros, "ones": short.ones, "below": short.below})

    groups = counts.count() // GRAMS_AT_ONCE + 1
    branch = F.shiftright("key", 8) % (1 << 8 * LOCAL_DEPTH)
    grams_of = counts.groupBy(F.pmod(F.xxhash64(branch), F.lit(groups)).alias("branches"))
    found = (
        grams_of.applyInArrow(branches, "node long, zeros double, ones double, below double")
        .groupBy("node")
        .agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")])
        .toArrow()
        .sort_by("node")
    )
    levels = [_Level(*(found[c].to_numpy() for c in ("node", "zeros", "ones", "below")))]
    for size in range(LOCAL_DEPTH - 2, -1, -1):
        levels.append(levels[-1].shorter(size))
    nodes, roots = levels[0].node, len(levels[-1].node)
    outer = np.stack(_mixed(levels, np.zeros(roots), np.ones(roots)))

    def values(rows: pa.Table) -> pa.Table:
        keys, own = _gram_columns(rows)
        levels, place, bits = _levels(keys, own, depth)
        one = _mixed(levels, *outer[:, np.searchsorted(nodes, levels[-1].node & inner)])[0][place]
        return pa.table({"key": keys, "value": np.log10(np.where(bits == 1, one, 1 - one)).sum(axis=0)})

    return grams_of.applyInArrow(values, "key long, value double")


class _Values:
    """Values by gram, found from a table of the first place of each leading part of a hash."""

    _BITS = 22

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashed = keys * _ODD
        order = np.argsort(hashed)
        self.hashed, self.values = hashed[order], values[order]
        first = np.searchsorted(self._slot(self.hashed), np.arange(1 << self._BITS))
        self.first = np.minimum(first, max(0, len(keys) - 1)).astype(np.int32)

    def _slot(self, hashed: np.ndarray) -> np.ndarray:
        return (hashed >> 64 - self._BITS) + (1 << self._BITS - 1)

    def total(self, keys: np.ndarray) -> float:
        """Sum of the values of ``keys``, which must all be known."""
        hashed = keys * _ODD
        at = self.first[self._slot(hashed)]
        other = np.flatnonzero(self.hashed[at] != hashed)
        while len(other):
            at[other] += 1
            other = other[self.hashed[at[other]] != hashed[other]]
        return float(self.values[at].sum())


class _Places(dict):
    """Place of each word's key among the sorted ``keys``, looked up once a word."""

    def __init__(self, keys: np.ndarray):
        super().__init__()
        self.keys = keys

    def __missing__(self, word: bytes) -> int:
        self[word] = place = int(np.searchsorted(self.keys, word_key(word)))
        return place


def _scored(blocks: DataFrame, answers: DataFrame, depth: int) -> DataFrame:
    """Rows (doc_id, held_out, n_bytes, n_tokens, n_known, base_score, score)."""

    names = ["doc_id", "held_out", "n_bytes", "n_tokens", "n_known", "base_score", "score"]

    def of(block: pa.Table, found: pa.Table) -> pa.Table:
        order = np.argsort(found["key"].to_numpy())
        keys, values, seen = (found[c].to_numpy()[order] for c in ("key", "value", "known"))
        grams_from = np.searchsorted(keys, 0)
        of_grams, places, rows = _Values(keys[grams_from:], values[grams_from:]), _Places(keys), []
        ids, held_out, texts = (block[c][0].as_py() for c in ("ids", "held", "texts"))
        whole = zstandard.ZstdDecompressor().decompressobj().decompress(texts)
        for name, held, text in zip(ids, held_out, whole.split(END)[:-1], strict=True):
            words = text.split()
            words.append(b"")
            at = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
            score = sum(map(of_grams.total, grams(text, depth)))
            rows.append((name, held, len(text), len(words), int(seen[at].sum()), float(values[at].sum()), score))
        columns = dict(zip(names, map(list, zip(*rows, strict=True)), strict=True))
        columns["doc_id"] = pa.array(columns["doc_id"], block.schema.field("ids").type.value_type)
        return pa.table(columns)

    types = [
        blocks.schema["ids"].dataType.elementType, T.BooleanType(), *[T.LongType()] * 3, *[T.DoubleType()] * 2
    ]
    schema = T.StructType([T.StructField(n, t) for n, t in zip(names, types, strict=True)])
    return blocks.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(of, schema)


def score_texts(
    docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", depth: int = DEPTH
) -> DataFrame:
    """Log10 probability of every text under a model of the texts that aren't ``held_out``.

    ``held_out`` is a condition on the columns of ``docs``; null means false.  Letters A-Z
    count as a-z.  Grams and words are counted over all training texts.  A block of texts
    asks once for each distinct gram and word that it holds, so that neither the model nor
    the occurrences are ever in one place.

    Returns one row per input row: doc_id, held_out, n_bytes, n_tokens (words and one end),
    n_known (tokens seen in training), train_tokens, base_score (log10 probability of the
    tokens by their smoothed training frequency), score, and bits_per_byte, the code length
    of the text and its end for each of its bytes.  Null texts count as empty: their score is
    that of an immediate end.  Without training texts every bit has probability one half.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), text_or_empty(text_col).alias("text")
    )
    blocks = stored(_blocks(rows, depth))
    asked = blocks.select("block", F.explode(F.arrays_zip("keys", "counts")).alias("k")).select(
        "block", F.col("k.keys").alias("key"), F.col("k.counts").alias("n")
    )
    counts = stored(asked.groupBy("key").agg(F.sum("n").alias("n")))
    words = counts.where("key < 0")
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    share = (F.col("n") + SMOOTHING) / (total + SMOOTHING * (kinds + 1))
    answers = words.select("key", F.log10(share).alias("value"), (F.col("n") > 0).alias("known")).union(
        estimates(counts.where("key >= 0"), depth).select("key", "value", F.lit(True))
    )
    wanted = asked.select(F.col("block").alias("asked_by"), "key").join(answers, "key")
    scored = _scored(blocks.select("block", "ids", "held", "texts"), wanted, depth)
    return scored.withColumn("train_tokens", F.lit(total).cast("long")).withColumn(
        "bits_per_byte", -F.col("score") * math.log2(10) / (F.col("n_bytes") + 1)
    )
