"""Repeated passages: runs of sentences that occur more than once in the corpus."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.common import WORD_BYTES, keyed, saved
from faultline.session import stored

# A sentence ends after a stop mark, at a line end, or where a capital follows without a stop
# mark, as in headings, lists and passages pasted into other text.
SENTENCE_END = re.compile(
    r"[.!?][\x20\x09-\x0D]+|[。！？]|\n[\x20\x09-\x0D]*|(?<=[^\W\d_])[\x20\x09-\x0D]+(?=[A-ZÀ-ÖØ-ÞΑ-ΩЀ-Я])"
)
# Spans of fewer words are stock phrases that unrelated texts share.
SPAN_WORDS = 40
# Odd, so that multiplying by it loses nothing.
_FACTOR = 0x9E3779B97F4A7C15
_SPAN = pa.struct([("at", pa.int32()), ("length", pa.int32()), ("span", pa.int64())])


def sentences(text: str) -> list[str]:
    """The sentences of a text, each with the white space behind it; joined they give the text."""
    cuts = [0, *(m.end() for m in SENTENCE_END.finditer(text)), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]


def _runs(text: str, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first sentence, number of sentences, hash) of the shortest runs of ``min_words`` words.

    There is one run from each sentence on and one up to each, so that they cover a repeated
    passage from its first to its last sentence.
    """
    at, sizes, keys = [], [], []
    for i, sentence in enumerate(sentences(text)):
        words = sentence.lower().split()
        if words:
            key = "".join(words).encode()
            at.append(i)
            sizes.append(max(len(words), len(key) // WORD_BYTES))
            keys.append(xxhash.xxh64_intdigest(key))
    total = np.cumsum([0, *sizes])
    start = np.arange(len(at))
    end = np.searchsorted(total, total[:-1] + min_words)
    stop = np.flatnonzero(total >= min_words)
    begin = np.searchsorted(total, total[stop] - min_words, "right") - 1
    fits = end <= len(at)
    pairs = np.unique(np.concatenate([start[fits] * len(total) + end[fits], begin * len(total) + stop]))
    start, end = pairs // len(total), pairs % len(total)
    # Sums of the sentences' hashes times a power that grows from each to the next, modulo 2^64:
    # any run's hash then comes from two sums.
    powers = np.cumprod(np.full(len(total), _FACTOR, np.uint64))
    inverse = np.cumprod(np.full(len(total), pow(_FACTOR, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.array(keys, np.uint64) * powers[:-1], dtype=np.uint64)])
    places = np.array(at, np.int64)
    return places[start], places[end - 1] - places[start] + 1, ((sums[end] - sums[start]) * inverse[start]).view(np.int64)


def spans(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """One row (doc_id, version, at, length, span) for every shortest run of ``min_words`` words.

    ``at`` is the number of the first sentence, ``length`` the number of sentences and ``span``
    a hash of the run, which ignores case and white space.
    """

    @F.arrow_udf("array<struct<at:int,length:int,span:long>>")
    def found(texts: pa.Array) -> pa.Array:
        runs = [_runs(text.as_py(), min_words) for text in texts]
        columns = [np.concatenate([r[i] for r in runs]) for i in range(3)]
        values = [pa.array(c, field.type) for c, field in zip(columns, _SPAN, strict=True)]
        ends = np.cumsum([0, *(len(r[0]) for r in runs)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(values, fields=list(_SPAN)))

    named = keyed(docs, id_col, text_col).where("doc_id is not null")
    return named.select("doc_id", "version", F.inline(found("text")))


def repeated_sentences(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = SPAN_WORDS
) -> DataFrame:
    """Per document, the sentences that a later copy of a repeated span covers.

    From each sentence on, and up to each, the fewest sentences with ``min_words`` words are
    hashed and counted over the whole corpus.  Of equal spans the first by (doc_id, version,
    place) stays; the sentences under all others are listed.  Counts are combined before each
    shuffle, and only spans that repeat take part in the search for the first.

    Returns rows (doc_id, version, repeated: sentence numbers from 0, first_docs: the
    documents that hold the first copies), only for documents with such sentences.
    """
    every = stored(spans(docs, id_col, text_col, min_words))
    often = saved(every.groupBy("span").count().where("count > 1").select("span"))
    repeated = saved(every.join(often, "span", "left_semi"))
    place = F.struct("doc_id", "version", "at")
    covered = F.flatten(F.transform("runs", lambda r: F.sequence(r["at"], r["at"] + r["length"] - 1)))
    first = saved(repeated.groupBy("span").agg(F.min(place).alias("first")))
    return (
        repeated.join(first, "span")
        .where(place > F.col("first"))
        .select(
            "doc_id",
            "version",
            F.col("first.doc_id").alias("first_doc"),
            F.struct("at", "length").alias("run"),
        )
        .groupBy("doc_id", "version")
        .agg(F.collect_list("run").alias("runs"), F.sort_array(F.collect_set("first_doc")).alias("first_docs"))
        .select("doc_id", "version", F.array_sort(F.array_distinct(covered)).alias("repeated"), "first_docs")
    )


def without_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = SPAN_WORDS
) -> DataFrame:
    """The documents that hold later copies of a passage, with those copies cut out.

    Returns rows (doc_id, sentences, removed, first_docs, text), one for each changed input
    row; all other documents stay as they are.  Null and empty texts have no spans.  Rows
    without an identifier are left alone.  Rows that repeat an identifier and a text are one
    document, so they don't count as copies of each other.
    """

    @F.arrow_udf("struct<sentences:int,text:string>")
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        rows = []
        for text, gone in zip(texts, repeated, strict=True):
            parts, gone = sentences(text.as_py()), set(gone.as_py())
            rows.append((len(parts), "".join(p for i, p in enumerate(parts) if i not in gone)))
        sizes, kept = zip(*rows, strict=True) if rows else ((), ())
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), pa.array(kept, pa.string())], ["sentences", "text"])

    found = repeated_sentences(docs, id_col, text_col, min_words)
    rows = keyed(docs, id_col, text_col).join(found, ["doc_id", "version"])
    rows = rows.withColumn("cut", cut("text", "repeated"))
    return rows.select(
        "doc_id", "cut.sentences", F.size("repeated").alias("removed"), "first_docs", F.col("cut.text").alias("text")
    )
