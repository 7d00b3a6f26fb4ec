"""Texts of an Arrow column as plain bytes, for work on many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are taken together up to about this many bytes, which bounds the memory of one step.
PART_BYTES = 1 << 21
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def text_parts(texts: pa.Array, part_bytes: int = PART_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of whole texts: (their rows, their UTF-8 bytes, where each starts, and the end).

    A text of over ``part_bytes`` is a run of its own.  Null texts count as empty.
    """
    texts = texts.cast(pa.large_binary())
    if len(texts) == 0:
        return
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + part_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield slice(first, last), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, text of each) of the longest runs of true bytes that cross no text's end."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins, ends = offsets[:-1][np.diff(offsets) > 0], offsets[1:][np.diff(offsets) > 0]
    first[begins] = inside[begins]
    last[ends - 1] = inside[ends - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, "right") - 1
