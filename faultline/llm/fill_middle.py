"""Rearranges texts so that a model learns to fill in their middle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.buffers import WHITE_SPACE, runs, text_parts
from faultline.llm.common import text_or_empty
from faultline.llm.rank_index import RankIndex

# Stand before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
# Percent of texts that are rearranged, and of these, how many start with the suffix.
REARRANGED = 50
SUFFIX_FIRST = 80
SEED = 42


def _boundaries(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(where each text's units begin and its last one ends, number of the first one by text).

    A unit is a word with the white space before it; white space at the end is one more.
    """
    _, ends, _ = runs(~WHITE_SPACE[data], offsets)
    filled = offsets[1:][np.diff(offsets) > 0]
    ends = np.union1d(ends, filled)
    first = np.searchsorted(ends, offsets[:-1], "right")
    return np.insert(ends, first, offsets[:-1]), first + np.arange(len(first))


def _cut(text: bytes, start: int, stop: int, suffix_first: bool, markers: list[bytes]) -> bytes:
    before, after, between = markers
    prefix, middle, suffix = text[:start], text[start:stop], text[stop:]
    if suffix_first:
        return b"".join([after, suffix, before, prefix, between, middle])
    return b"".join([before, prefix, after, suffix, between, middle])


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    out_col: str = "rearranged",
    rearranged: int = REARRANGED,
    suffix_first: int = SUFFIX_FIRST,
    markers: tuple[str, str, str] = MARKERS,
    seed: int = SEED,
) -> DataFrame:
    """``docs`` with a column ``out_col``: each text, some of them cut in three and rearranged.

    Two cuts fall between units (words with the white space before them), each anywhere with
    equal chance, by a hash of ``seed`` and the identifier.  ``out_col`` holds n (units of the
    text), form ('plain', 'psm' for prefix, suffix, middle, or 'spm' for suffix, prefix,
    middle), prefix_chars, middle_chars (null if plain) and output.

    Null texts count as empty.  Empty texts and texts that hold a marker stay plain, as do
    rows without an identifier.  Rows that repeat an identifier and a text come out alike.  A
    column ``out_col`` that ``docs`` already has raises an error.
    """
    if out_col.lower() in (c.lower() for c in docs.columns):
        raise ValueError(f"docs already has a column {out_col}")
    marks = [m.encode() for m in markers]

    @F.arrow_udf("struct<n:long,prefix_chars:long,middle_chars:long,output:string>")
    def rearrange(texts: pa.Array, first: pa.Array, second: pa.Array, form: pa.Array) -> pa.Array:
        units = np.zeros(len(texts), np.int64)
        outputs, prefix_chars, middle_chars = ([None] * len(texts) for _ in range(3))
        dice = [np.asarray(c.fill_null(0)) for c in (first, second)]
        forms = form.to_numpy(zero_copy_only=False)
        for rows, data, offsets in text_parts(texts):
            positions, base = _boundaries(data, offsets)
            n = np.diff(np.append(base, len(positions))) - 1
            units[rows] = n
            chosen = np.flatnonzero(forms[rows] != "plain")
            index = RankIndex(positions)
            a, b = (index[base[chosen] + d[rows][chosen] % (n[chosen] + 1)] for d in dice)
            starts, stops = np.minimum(a, b), np.maximum(a, b)
            for i, start, stop in zip(chosen, starts, stops, strict=True):
                row, begin = rows.start + i, offsets[i]
                text = data[begin : offsets[i + 1]].tobytes()
                outputs[row] = _cut(text, start - begin, stop - begin, forms[row] == "spm", marks)
                prefix_chars[row] = len(text[: start - begin].decode())
                middle_chars[row] = len(text[start - begin : stop - begin].decode())
        columns = [pa.array(units), pa.array(prefix_chars, pa.int64()), pa.array(middle_chars, pa.int64())]
        columns.append(pa.array(outputs, pa.binary()).cast(pa.string()))
        return pa.StructArray.from_arrays(columns, ["n", "prefix_chars", "middle_chars", "output"])

    text = text_or_empty(text_col)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    dice = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = text.contains(markers[0]) | text.contains(markers[1]) | text.contains(markers[2])
    plain = (text == "") | marked | digest.isNull() | (dice[2] % 100 >= rearranged)
    form = F.when(plain, "plain").when(dice[3] % 100 < suffix_first, "spm").otherwise("psm")
    made = rearrange(text, dice[0], dice[1], form)
    output = F.coalesce(made["output"], text).alias("output")
    return docs.withColumn(
        out_col, F.struct(made["n"].alias("n"), form.alias("form"), made["prefix_chars"], made["middle_chars"], output)
    )


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that a rearranged ``output`` was made of."""
    before, after, between = markers

    def part(start: str, end: str | None = None) -> Column:
        rest = F.substring_index(output, start, -1)
        return rest if end is None else F.substring_index(rest, end, 1)

    middle = part(between)
    psm = F.concat(part(before, after), middle, part(after, between))
    spm = F.concat(part(before, between), middle, part(after, before))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
