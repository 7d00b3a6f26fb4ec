"""Repeated runs of lines, found by hashes of short windows of lines."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.common import LONG_WORDS, WORD_BYTES, keyed, saved

# Shorter runs count only when they are long in words.
RUN_LINES = 3


def line_keys(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers, hashes and words of the lines of ``text`` that aren't blank; case and spacing don't count."""
    lines = [line.lower().split() for line in text.encode("utf-8", "surrogatepass").split(b"\n")]
    at = np.array([i for i, line in enumerate(lines) if line], np.int64)
    keys = np.fromiter((xxhash.xxh64_intdigest(b" ".join(lines[i])) for i in at), np.uint64, len(at)).view(np.int64)
    words = (max(len(lines[i]), sum(map(len, lines[i])) // WORD_BYTES) for i in at)
    return at, keys, np.fromiter(words, np.int64, len(at))


def in_runs(equal: np.ndarray, words: np.ndarray, run: int) -> np.ndarray:
    """Positions inside stretches of true values that have at least ``run`` lines or ``LONG_WORDS`` words."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], equal.astype(np.int8), [0]))))
    return np.concatenate(
        [
            np.arange(a, b)
            for a, b in zip(edges[::2], edges[1::2], strict=True)
            if b - a >= run or words[a:b].sum() >= LONG_WORDS
        ]
        or [np.empty(0, np.int64)]
    )


def windows_of(keys: np.ndarray, words: np.ndarray, run: int) -> list[tuple[int, int]]:
    """(hash, place) of every window of ``run`` lines, and of each shorter one that just reaches ``LONG_WORDS``.

    Every run that counts holds such a window.
    """
    total = np.concatenate(([0], np.cumsum(words)))
    found = []
    for size in range(1, run + 1):
        places = np.arange(len(keys) - size + 1)
        if size < run:
            long = total[size:] - total[:-size] >= LONG_WORDS if len(places) else np.empty(0, bool)
            places = places[long]
            if size > 1:  # a shorter window inside stands for it
                inner = np.maximum(total[places + size - 1] - total[places], total[places + size] - total[places + 1])
                places = places[inner < LONG_WORDS]
        found += [(xxhash.xxh64_intdigest(keys[i : i + size].tobytes()) - (1 << 63), i) for i in places.tolist()]
    return found


def own_repeats(windows: list[tuple[int, int]], keys: np.ndarray, words: np.ndarray, run: int) -> np.ndarray:
    """Positions of lines in runs that repeat an earlier run of the same document."""
    last: dict[int, int] = {}
    shifts = set()
    for key, i in windows:
        if key in last:
            shifts.add(i - last[key])
        last[key] = i
    found = [in_runs(keys[s:] == keys[:-s], words[s:], run) + s for s in shifts]
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run_lines: int = RUN_LINES
) -> DataFrame:
    """Per document, the lines that belong to a run found earlier in the corpus.

    A run has at least ``run_lines`` lines or ``LONG_WORDS`` words.  Windows of so many lines or
    words are joined with their first occurrence by (doc_id, version); each match is then
    extended both ways by comparing the two documents' lines at that distance, and the later
    run is listed.  Runs that repeat inside one document are compared there.

    Returns rows (doc_id, version, repeated: line numbers from 0), only for documents with
    such lines.
    """

    @F.pandas_udf(
        "numbers array<long>, keys array<long>, words array<long>, windows array<long>, places array<long>, own array<long>"
    )
    def hashed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            numbers, keys, words = line_keys(text)
            windows = windows_of(keys, words, run_lines)
            own = numbers[own_repeats(windows, keys, words, run_lines)]
            first = dict(reversed(windows))
            rows.append((numbers, keys, words, list(first), list(first.values()), own))
        return pd.DataFrame(rows, columns=["numbers", "keys", "words", "windows", "places", "own"])

    @F.pandas_udf("array<long>")
    def extended(
        numbers: pd.Series, words: pd.Series, later: pd.Series, earlier: pd.Series, shifts: pd.Series
    ) -> pd.Series:
        found = []
        for n, w, a, b, shift in zip(numbers, words, later, earlier, shifts, strict=True):
            start, stop = max(0, shift), min(len(a), len(b) + shift)
            equal = a[start:stop] == b[start - shift : stop - shift]
            found.append(n[in_runs(equal, w[start:stop], run_lines) + start])
        return pd.Series(found)

    lines = saved(
        keyed(docs, id_col, text_col)
        .where("doc_id is not null")
        .select("doc_id", "version", hashed("text").alias("w"))
        .select("doc_id", "version", "w.*")
    )
    marks = lines.select("doc_id", "version", F.explode(F.arrays_zip("windows", "places")).alias("m")).select(
        "doc_id", "version", F.col("m.windows").alias("window"), F.col("m.places").alias("place")
    )
    first = saved(
        marks.groupBy("window")
        .agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "version", "place")).alias("first"))
        .where("times > 1")
    )
    matches = (
        marks.join(first, "window")
        .where("struct(doc_id, version) > struct(first.doc_id, first.version)")
        .select(
            "doc_id",
            "version",
            F.col("first.doc_id").alias("first_id"),
            F.col("first.version").alias("first_version"),
            (F.col("place") - F.col("first.place")).alias("shift"),
        )
        .distinct()
    )
    earlier = lines.select(
        F.col("doc_id").alias("first_id"), F.col("version").alias("first_version"), F.col("keys").alias("first_keys")
    )
    across = (
        matches.join(lines.select("doc_id", "version", "numbers", "words", "keys"), ["doc_id", "version"])
        .join(earlier, ["first_id", "first_version"])
        .select("doc_id", "version", extended("numbers", "words", "keys", "first_keys", "shift").alias("repeated"))
    )
    return (
        across.union(lines.select("doc_id", "version", "own"))
        .select("doc_id", "version", F.explode("repeated").alias("at"))
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_set("at")).alias("repeated"))
    )


def without_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run_lines: int = RUN_LINES
) -> DataFrame:
    """The documents that repeat an earlier run of lines, with those lines deleted.

    Returns rows (doc_id, lines, removed, text), one for each changed input row; all other
    documents stay as they are.  Blank lines neither break a run nor belong to one.  Null and
    empty texts have no lines.  Rows without an identifier are left alone.  Rows that repeat
    an identifier and a text are one document, not copies of each other.
    """
    found = repeated_lines(docs, id_col, text_col, run_lines)
    parts = keyed(docs, id_col, text_col).join(found, ["doc_id", "version"]).withColumn("parts", F.split("text", "\n"))
    kept = F.array_except(F.sequence(F.lit(0).cast("long"), F.size("parts").cast("long") - 1), "repeated")
    return parts.select(
        "doc_id",
        F.size("parts").alias("lines"),
        F.size("repeated").alias("removed"),
        F.array_join(F.transform(kept, lambda i: F.get("parts", i.cast("int"))), "\n").alias("text"),
    )
