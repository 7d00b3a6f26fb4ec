"""Token counts that follow edits without encoding the whole text again."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.common import text_or_empty

# The split pattern that belongs to the public rank files of byte-level BPE.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANKS_FILE = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 512
# No pre-token spans a place where white space follows another character.
CUT = re.compile(r"(?<=\S)(?=[ \t\r\n])")


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def leaves_of(text: str) -> list[str]:
    """``text`` cut into runs of whole pre-tokens of about ``LEAF_CHARS`` characters."""
    found, start = [], 0
    while start < len(text):
        cut = CUT.search(text, start + LEAF_CHARS)
        stop = cut.start() if cut else len(text)
        found.append(text[start:stop])
        start = stop
    return found or [""]


class SegmentTree:
    """Sums of characters and tokens over the leaves of one text; node 1 is the whole text."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.size = 1 << (len(chars) - 1).bit_length()
        self.sums = np.zeros((2 * self.size, 2), np.int64)
        self.sums[self.size : self.size + len(chars)] = np.column_stack([chars, tokens])
        level = self.size
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level].reshape(-1, 2, 2).sum(axis=1)
            level //= 2

    @classmethod
    def of_sums(cls, sums: np.ndarray) -> SegmentTree:
        tree = cls.__new__(cls)
        tree.sums, tree.size = np.array(sums, np.int64).reshape(-1, 2), len(sums) // 4
        return tree

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and the place within it."""
        node = 1
        while node < self.size:
            node *= 2
            if place >= self.sums[node, 0] and self.sums[node + 1, 0]:
                place -= int(self.sums[node, 0])
                node += 1
        return node - self.size, place

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.size
        change = np.array([chars, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2


class CountedText:
    """A text with its segment tree.  ``encoded`` counts the characters encoded for edits."""

    def __init__(self, text: str, tree: SegmentTree, coder: tiktoken.Encoding):
        self.tree, self.coder, self.encoded = tree, coder, 0
        ends = np.cumsum(tree.sums[tree.size :, 0])
        self.leaves = [text[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def edit(self, start: int, stop: int, new: str) -> None:
        """Replace the characters from ``start`` up to ``stop`` by ``new``; places past the end mean the end."""
        start = min(max(start, 0), int(self.tree.sums[1, 0]))
        stop = min(max(stop, start), int(self.tree.sums[1, 0]))
        first, before = self.tree.find(start)
        last, after = self.tree.find(stop)
        text = self.leaves[first][:before] + new + self.leaves[last][after:]
        # Boundary context: a neighbour joins in where the border is no longer one between pre-tokens.
        low, high = self._beside(first, -1), self._beside(last, 1)
        while low is not None and not (text and CUT.match(self.leaves[low][-1] + text[0], 1)):
            text, first, low = self.leaves[low] + text, low, self._beside(low, -1)
        while high is not None and not (text and CUT.match(text[-1] + self.leaves[high][0], 1)):
            text, last, high = text + self.leaves[high], high, self._beside(high, 1)
        self.encoded += len(text)
        parts = leaves_of(text)
        if len(parts) <= last - first + 1:
            for leaf in range(first, last + 1):
                self._put(leaf, parts[leaf - first] if leaf - first < len(parts) else "")
        else:
            self._insert(first, last, parts)

    def _beside(self, leaf: int, step: int) -> int | None:
        leaf += step
        while 0 <= leaf < len(self.leaves) and not self.leaves[leaf]:
            leaf += step
        return leaf if 0 <= leaf < len(self.leaves) else None

    def _count(self, part: str) -> int:
        return len(self.coder.encode_ordinary(part))

    def _put(self, leaf: int, part: str) -> None:
        self.leaves[leaf] = part
        self.tree.put(leaf, len(part), self._count(part))

    def _insert(self, first: int, last: int, parts: list[str]) -> None:
        """Make room for more leaves; the counts of all other leaves are taken over."""
        old = self.tree.sums[self.tree.size :]
        new = np.array([(len(p), self._count(p)) for p in parts], np.int64)
        sums = np.concatenate([old[:first], new, old[last + 1 :]])
        self.leaves[first : last + 1] = parts
        used = np.flatnonzero(sums[:, 0])
        self.leaves = [self.leaves[i] for i in used]
        self.tree = SegmentTree(sums[used, 0].tolist(), sums[used, 1].tolist())
        self.leaves += [""] * (self.tree.size - len(self.leaves))


def count(text: str, coder: tiktoken.Encoding) -> SegmentTree:
    leaves = leaves_of(text)
    return SegmentTree([len(x) for x in leaves], [len(coder.encode_ordinary(x)) for x in leaves])


def read_ranks(ranks_path: str | None) -> bytes:
    """The public rank file, by default that in the folder ``TOKENIZER_DIR`` names."""
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def count_tokens(docs: DataFrame, text_col: str = "text", ranks_path: str | None = None) -> DataFrame:
    """``docs`` with the column ``token_tree``: the segment tree of each text, to be kept for later edits.

    The tree is a flat list of character and token sums; its third and fourth numbers are
    those of the whole text.  Null texts count as empty: no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("array<long>")
    def trees(texts: pd.Series) -> pd.Series:
        coder = encoding(shared.value)
        return pd.Series([count(t, coder).sums.reshape(-1) for t in texts])

    return docs.withColumn("token_tree", trees(text_or_empty(text_col)))


def recount_edited(
    docs: DataFrame, text_col: str = "text", edits_col: str = "edits", ranks_path: str | None = None
) -> DataFrame:
    """``docs`` (with ``token_tree``) with the column ``edited``: text, tokens, encoded_chars and token_tree.

    ``edits_col`` holds an array of structs (start, stop, text), applied in order, each to the
    text that the one before left.  Only leaves that an edit touches are encoded again, with
    a neighbour where their border no longer separates pre-tokens.  A null array or no edits
    leave text and count as they are; null numbers in an edit mean 0 and a null text is empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("text string, tokens long, encoded_chars long, token_tree array<long>")
    def edited(texts: pd.Series, trees: pd.Series, edits: pd.Series) -> pd.DataFrame:
        coder, rows = encoding(shared.value), []
        for text, tree, changes in zip(texts, trees, edits, strict=True):
            own = CountedText(text, SegmentTree.of_sums(tree), coder)
            for start, stop, new in changes:
                own.edit(int(start), int(stop), new)
            rows.append(("".join(own.leaves), own.tree.tokens, own.encoded, own.tree.sums.reshape(-1)))
        return pd.DataFrame(rows, columns=["text", "tokens", "encoded_chars", "token_tree"])

    whole = F.transform(
        F.coalesce(F.col(edits_col), F.array()),
        lambda e: F.array(*[F.coalesce(e[c].cast("string"), F.lit(d)) for c, d in (("start", "0"), ("stop", "0"), ("text", ""))]),
    )
    return docs.withColumn("edited", edited(text_or_empty(text_col), "token_tree", whole))
