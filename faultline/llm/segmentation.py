"""Sampled subword segmentations, distinct and without replacement, and their decoding.

Gumbel top-k: every segmentation's log-probability is perturbed by Gumbel noise and the k
largest are emitted.  The search over the lattice is best-first: a node stands for all
segmentations that begin alike, and its value is the largest perturbed log-probability among
them, drawn from their total probability, so no other node ever needs to be opened.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.common import text_or_empty

MODEL_FILE = "piece_bpe_32k.model"
SAMPLES = 2
SPACE = "▁"  # stands for a space in pieces
_LITERAL = "\ud800"  # stands for U+2581 in a text; no valid text holds it
# Pieces hold SPACE only at their start, so that none reaches beyond one of these.
_UNIT = re.compile(f"{SPACE}+[^{SPACE}]*")
_CHARS_AT_ONCE = 1 << 20
# Strings are kept between parts of a task's texts up to so many characters.
_CHARS_KEPT = 3 << 19
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_FIELDS = ("pieces", "log_prob", "log_inclusion", "exact")
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _key(codes: np.ndarray, before: np.ndarray | int) -> np.ndarray:
    """Hash of a string from its last character and the hash of the string before it."""
    return (np.asarray(before, np.uint64) + codes.astype(np.uint64) + np.uint64(1)) * _PRIME


class Vocabulary:
    """Pieces with log-probabilities that fall with their rank by Zipf's law, and byte pieces for other characters."""

    def __init__(self, model: bytes):
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(own.get_piece_size())
        plain = [i for i in ids if not (own.is_byte(i) or own.is_control(i) or own.is_unknown(i) or own.is_unused(i))]
        plain.sort(key=own.get_score, reverse=True)
        self.bytes = [b""] * len(ids)
        self.byte_ids = np.array([own.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])
        share = -np.log(np.arange(1, len(plain) + 2) * (1 / np.arange(1, len(plain) + 2)).sum())
        self.byte_chance = float(share[-1])
        found: dict[int, tuple[int, float]] = {}
        with np.errstate(over="ignore"):
            for i, chance in zip(plain, share, strict=False):
                piece, key = own.id_to_piece(i), np.uint64(0)
                self.bytes[i] = piece.replace(SPACE, " ").encode()
                for at, char in enumerate(piece, 1):
                    key = _key(np.array(ord(char)), key)
                    if at == len(piece):
                        found[int(key)] = (i, float(chance))
                    else:
                        found.setdefault(int(key), (-1, 0.0))
        self.keys = np.array(sorted(found), np.uint64)
        self.pieces = np.array([found[int(k)][0] for k in self.keys])
        self.chances = np.array([found[int(k)][1] for k in self.keys])
        top = (self.keys >> np.uint64(44)).astype(np.int64)
        self.slots = np.minimum(np.searchsorted(top, np.arange(1 << 20)), len(top) - 1)
        self.longest = int(np.bincount(top).max())

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key among the known ones, or of some other key if it isn't known."""
        at = self.slots[(keys >> np.uint64(44)).astype(np.int64)]
        for _ in range(self.longest - 1):
            at += self.keys[at] < keys
            np.minimum(at, len(self.keys) - 1, out=at)
        return at

    def decode(self, pieces: np.ndarray) -> str:
        """The text of a segmentation: pieces joined, without the space put before the text."""
        return b"".join(map(self.bytes.__getitem__, pieces.tolist()))[1:].decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


class Lattice:
    """All pieces at all places of some strings, with the chance that a sampled path takes each."""

    def __init__(self, units: list[str], words: Vocabulary):
        codes = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        end = np.repeat(self.ends, sizes)
        places, key, found = np.arange(len(codes)), np.zeros(len(codes), np.uint64), []
        length = 0
        while len(places):
            with np.errstate(over="ignore"):
                key = _key(codes[places + length], key)
            at = words.find(key)
            known = words.keys[at] == key
            places, key, at = places[known], key[known], at[known]
            length += 1
            whole = words.pieces[at] >= 0
            found.append((places[whole], places[whole] + length, words.pieces[at[whole]], words.chances[at[whole]]))
            more = places + length < end[places]
            places, key = places[more], key[more]
        single = np.zeros(len(codes), bool)
        single[found[0][0]] = True
        other = np.flatnonzero(~single)
        # A character without a piece has an edge to its bytes, numbered below zero by their place in ``spelt``.
        kinds, kind = np.unique(codes[other], return_inverse=True)
        bytes_ = [(SPACE if c == 0xD800 else chr(c)).encode("utf-8") for c in kinds.tolist()]
        size = np.fromiter(map(len, bytes_), np.int64, len(bytes_))
        self.spelt = words.byte_ids[np.frombuffer(b"".join(bytes_) + b"\0", np.uint8)]
        found.append((other, other + 1, -1 - (np.cumsum(size) - size)[kind], size[kind] * words.byte_chance))
        start, self.end, self.piece, chance = map(np.concatenate, zip(*found, strict=True))
        self.spelt_size = np.zeros(len(self.spelt), np.int64)
        self.spelt_size[np.cumsum(size) - size] = size
        order = np.argsort(start << 5 | self.end - start)
        self.start, self.end, self.piece = (x[order].astype(np.int32) for x in (start, self.end, self.piece))
        self.first = np.searchsorted(self.start, np.arange(len(codes) + 1, dtype=np.int32)).astype(np.int32)
        self.closes = self.end == end[self.start]
        self._weigh(chance[order], end[self.start] - self.start)

    def extend(self, other: Lattice) -> None:
        """Add the strings of another lattice behind the own ones."""
        places, edges = len(self.first) - 1, len(self.start)
        piece = np.where(other.piece < 0, other.piece - len(self.spelt), other.piece)
        first = np.concatenate([self.first[:-1], other.first + edges])
        for name in ("starts", "ends", "start", "end"):
            setattr(self, name, np.concatenate([getattr(self, name), getattr(other, name) + places]))
        for name in ("spelt", "spelt_size", "closes", "log_chance", "chance"):
            setattr(self, name, np.concatenate([getattr(self, name), getattr(other, name)]))
        self.piece, self.first = np.concatenate([self.piece, piece]), first

    def _weigh(self, chance: np.ndarray, left: np.ndarray) -> None:
        """Sum the probability of all ways from each place to the end of its string, last places first."""
        order = np.argsort(left.astype(np.uint16) if left.max(initial=0) < 1 << 16 else left, kind="stable")
        bounds = np.searchsorted(left[order], np.arange(1, left.max(initial=0) + 2))
        total, self.log_chance = np.zeros(len(self.first)), np.empty(len(left))
        for a, b in zip(bounds, bounds[1:], strict=False):
            own = order[a:b]
            ways = chance[own] + np.where(self.closes[own], 0.0, total[self.end[own]])
            if len(own):
                begins = np.flatnonzero(np.diff(self.start[own], prepend=-1))
                total[self.start[own[begins]]] = np.logaddexp.reduceat(ways, begins)
                self.log_chance[own] = ways - total[self.start[own]]
        self.chance = np.exp(self.log_chance)

    def pieces(self, path: np.ndarray) -> np.ndarray:
        """The piece identifiers of a path, with characters spelt in bytes where they have no piece."""
        pieces = self.piece[path]
        other = pieces < 0
        place = np.where(other, -1 - pieces, 0)
        size = np.where(other, self.spelt_size[place], 1)
        if size.max(initial=1) == 1:
            return np.where(other, self.spelt[place], pieces).astype(np.int32)
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        spelt = self.spelt[np.repeat(place, size) + within]
        return np.where(np.repeat(other, size), spelt, np.repeat(pieces, size)).astype(np.int32)


def uniform(seeds: np.ndarray, number: np.ndarray | int) -> np.ndarray:
    """Numbers between 0 and 1 (neither included) that depend only on the seed and ``number``."""
    with np.errstate(over="ignore"):
        x = seeds + np.asarray(number, np.uint64) * _PRIME
        x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return ((x >> np.uint64(12)).astype(float) + 0.5) / (1 << 52)


def _walk(lattice: Lattice, units: np.ndarray, place: np.ndarray, seeds: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """A random way through each of ``units`` from ``place`` on: edges in order, and their number for each unit."""
    active, steps, count = np.flatnonzero(place < lattice.ends[units]), [], np.zeros(len(units), np.int64)
    place = place.copy()
    while len(active):
        edge = lattice.first[place[active]]
        draw = uniform(seeds[active], (number << 40) + len(steps))
        last = lattice.first[place[active] + 1] - 1
        open_ = np.arange(len(active))
        while len(open_):
            draw[open_] -= lattice.chance[edge[open_]]
            open_ = open_[(draw[open_] > 0) & (edge[open_] < last[open_])]
            edge[open_] += 1
        steps.append((active, edge))
        count[active] += 1
        place[active] = lattice.end[edge]
        active = active[place[active] < lattice.ends[units[active]]]
    begin = np.cumsum(count) - count
    path = np.empty(int(count.sum()), np.int64)
    for number, (who, edge) in enumerate(steps):
        path[begin[who] + number] = edge
    return path, count


class _Known(dict):
    """Numbers of the strings that a task has met, less their leading space, and their lattice."""

    lattice: Lattice | None = None

    def __missing__(self, unit: str) -> int:
        self[unit] = number = len(self)
        return number

    def units(self, text: str) -> np.ndarray:
        """The numbers of a text's strings, each of which begins with a space."""
        if SPACE in text:
            text = text.replace(SPACE, _LITERAL)
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            found = [unit[1:] for unit in _UNIT.findall(SPACE + text.replace(" ", SPACE))]
        else:
            found = text.split(" ") if text else []
        return np.fromiter(map(self.__getitem__, found), np.int64, len(found))

    def complete(self, words: Vocabulary) -> Lattice:
        """The lattice of all strings met so far."""
        known = len(self.lattice.starts) if self.lattice else 0
        if known < len(self) or not self.lattice:
            new = Lattice([SPACE + unit for unit in islice(self, known, None)], words)
            if self.lattice:
                self.lattice.extend(new)
            else:
                self.lattice = new
        return self.lattice

    def trim(self) -> None:
        """Forget all strings once they are long together."""
        if self.lattice and len(self.lattice.first) > _CHARS_KEPT:
            self.clear()
            self.lattice = None


@dataclass
class _Search:
    """One text's search: its units, the segmentations found and the nodes not yet opened."""

    units: np.ndarray
    seed: int
    found: list = field(default_factory=list)  # (edges, log-probability before each and of all)
    # (-value, segmentation, step, taken): all that branch off a segmentation from a step on,
    # but for the (step, edge) branches already taken.
    nodes: list = field(default_factory=list)

    def draws(self, purpose: int, steps: np.ndarray | int = 0) -> np.ndarray:
        """Random numbers for ``purpose`` in the present round."""
        return uniform(np.array([self.seed ^ purpose], np.uint64), (len(self.found) << 40) + steps)


@dataclass
class _Node:
    """An opened node: its best value and the edges with which its best segmentation begins."""

    search: _Search
    value: float
    path: np.ndarray


def _branches(search: _Search, lattice: Lattice, number: int, step: int, taken: tuple) -> np.ndarray:
    """Per step of a segmentation, the log-probability of what branches off there and isn't taken."""
    path, before = search.found[number]
    places = lattice.start[path[step:]]
    left, used = 1 - lattice.chance[path[step:]], np.ones(len(places), np.int64)
    for at, edge in taken:
        left[at - step] -= lattice.chance[edge]
        used[at - step] += 1
    more = lattice.first[places + 1] - lattice.first[places] > used
    return np.where(more, before[step:-1] + np.log(np.maximum(left, 1e-300)), -np.inf)


def _add(search: _Search, lattice: Lattice, value: float, number: int, step: int, taken: tuple, purpose: int) -> None:
    """Add a node with a random best value below ``value``, unless nothing is left in it."""
    path, before = search.found[number]
    if step >= len(path):
        return
    left = 1 - np.exp(before[-1] - before[step])
    left -= sum(np.exp(before[at] - before[step]) * lattice.chance[edge] for at, edge in taken)
    if left > 1e-6:
        mass = before[step] + np.log(left)
    else:  # too little to tell by subtraction
        mass = np.logaddexp.reduce(_branches(search, lattice, number, step, taken))
    if mass > -np.inf:
        best = -np.logaddexp(-value, np.log(-np.log(search.draws(purpose)[0])) - mass)
        heapq.heappush(search.nodes, (-float(best), number, step, taken))


def _open(search: _Search, lattice: Lattice) -> _Node | None:
    """The node with the best segmentation not yet found."""
    if not search.found:
        return _Node(search, float(-np.log(-np.log(search.draws(0x1F)[0]))), np.empty(0, np.int64))
    if not search.nodes:
        return None
    value, number, step, taken = heapq.heappop(search.nodes)
    path, mass = search.found[number][0], _branches(search, lattice, number, step, taken)
    share = np.cumsum(np.exp(mass - mass.max()))
    at = step + int(np.searchsorted(share, search.draws(0x3F00)[0] * share[-1]))
    place = lattice.start[path[at]]
    used = [path[at], *(edge for s, edge in taken if s == at)]
    rest = np.array([e for e in range(lattice.first[place], lattice.first[place + 1]) if e not in used])
    share = np.cumsum(lattice.chance[rest])
    edge = int(rest[min(np.searchsorted(share, search.draws(0x2F0)[0] * share[-1]), len(rest) - 1)])
    _add(search, lattice, -value, number, step, (*taken, (at, edge)), 0x5F0000)
    return _Node(search, -value, np.append(path[:at], edge))


def _close(node: _Node, lattice: Lattice, path: np.ndarray) -> None:
    """Keep the segmentation ``path`` and add what branches off it beyond the node's own edges."""
    before = np.concatenate([[0.0], np.cumsum(lattice.log_chance[path])])
    node.search.found.append((path, before))
    _add(node.search, lattice, node.value, len(node.search.found) - 1, len(node.path), (), 0x7F000000)


def _results(search: _Search, lattice: Lattice) -> list[tuple[np.ndarray, float, float]]:
    """Pieces, log-probability and log of the chance to be among the samples, given the best one left out."""
    results, limit = [], -search.nodes[0][0] if search.nodes else -np.inf
    for path, before in search.found:
        chance = float(before[-1])
        gap = chance - limit
        included = gap if gap < -30 else float(np.log(-np.expm1(-np.exp(min(gap, 700)))))
        results.append((lattice.pieces(path), chance, included))
    return results


def sample_texts(
    texts: list[str], names: list[str], words: Vocabulary, samples: int, known: _Known | None = None
) -> list[list[tuple]]:
    """Per text, up to ``samples`` tuples (pieces, log-probability, log of the inclusion probability).

    ``known`` keeps what was worked out for the strings of earlier texts.
    """
    known = _Known() if known is None else known
    known.trim()
    searches = [_Search(known.units(t), xxhash.xxh64_intdigest(n)) for t, n in zip(texts, names, strict=True)]
    lattice = known.complete(words)
    for number in range(samples):
        nodes = [n for n in (_open(s, lattice) for s in searches) if n]
        if not nodes:
            break
        done = [int(lattice.closes[n.path].sum()) for n in nodes]
        units = np.concatenate([n.search.units[d:] for n, d in zip(nodes, done, strict=True)])
        ends = np.cumsum([len(n.search.units) - d for n, d in zip(nodes, done, strict=True)])
        begins = np.concatenate([[0], ends[:-1]])
        place = lattice.starts[units]
        for node, begin in zip(nodes, begins, strict=True):
            if len(node.path) and not lattice.closes[node.path[-1]]:
                place[begin] = lattice.end[node.path[-1]]
        seeds = np.repeat(np.array([n.search.seed for n in nodes], np.uint64), ends - begins)
        seeds = seeds + (np.arange(len(units)) - np.repeat(begins, ends - begins)).astype(np.uint64) * _STEP
        edges, count = _walk(lattice, units, place, seeds, number)
        cuts = np.concatenate([[0], np.cumsum(count)])
        for node, begin, end in zip(nodes, begins, ends, strict=True):
            _close(node, lattice, np.concatenate([node.path, edges[cuts[begin] : cuts[end]]]))
    return [_results(search, lattice) for search in searches]


def _parts(texts: list[str]) -> Iterator[slice]:
    """Slices of ``texts`` with about ``_CHARS_AT_ONCE`` characters each."""
    start = size = 0
    for at, text in enumerate(texts):
        size += len(text)
        if size >= _CHARS_AT_ONCE:
            yield slice(start, at + 1)
            start, size = at + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def _as_arrow(found: list[list[tuple]], exact: list[bool]) -> pa.Array:
    """The samples of some texts as an Arrow column."""
    pieces, log_prob, log_inclusion = zip(*(s for own in found for s in own), strict=True)
    lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, pieces)], dtype=np.int32), np.concatenate(pieces))
    samples = pa.StructArray.from_arrays([lists, pa.array(log_prob), pa.array(log_inclusion), pa.array(exact)], _FIELDS)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), samples)


def read_model(model_path: str | None) -> bytes:
    """The public SentencePiece model, by default that in the folder ``TOKENIZER_DIR`` names."""
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def sample_segmentations(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    samples: int = SAMPLES,
    model_path: str | None = None,
) -> DataFrame:
    """``docs`` with the column ``samples``: distinct random segmentations of the whole text.

    Each is a struct of ``pieces`` (identifiers of the model's pieces), ``log_prob`` (among
    all segmentations), ``log_inclusion`` (log of the chance to be among the samples, given
    the best value left out) and ``exact`` (whether the pieces decode to the text).  They come in the order of a draw without replacement
    that depends only on the row's identifier and text.  A text with fewer segmentations gets
    them all; a null or empty text has one, without pieces.  Repeated rows get equal samples.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    @F.arrow_udf("array<struct<pieces:array<int>,log_prob:double,log_inclusion:double,exact:boolean>>")
    def sampled(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        words, known = vocabulary(shared.value), _Known()
        for batch in batches:
            texts, names = (x.to_pylist() for x in batch)
            for part in _parts(texts):
                found = sample_texts(texts[part], names[part], words, samples, known)
                exact = [words.decode(s[0]) == text for text, own in zip(texts[part], found, strict=True) for s in own]
                yield _as_arrow(found, exact)

    name = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    return docs.withColumn("samples", sampled(text_or_empty(text_col), name))


def decoded(docs: DataFrame, pieces: Column, model_path: str | None = None) -> Column:
    """The text of a segmentation given as an array of piece identifiers; null becomes empty."""
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    @F.pandas_udf("string")
    def text_of(lists: pd.Series) -> pd.Series:
        words = vocabulary(shared.value)
        return pd.Series([words.decode(x) for x in lists], dtype=object)

    return text_of(F.coalesce(pieces, F.array().cast("array<int>")))
