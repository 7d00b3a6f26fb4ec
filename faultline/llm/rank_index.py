"""A learned index from ranks to positions: straight lines with exact corrections."""

from __future__ import annotations

import numpy as np

# Corrections are stored in one byte each.
MAX_ERROR = 127
_LONGEST = 4096


class RankIndex:
    """Finds the i-th of many ascending positions without keeping them.

    Positions are covered by lines that miss none by more than ``max_error``; what a line
    misses a position by is stored in one byte, so every answer is exact.
    """

    def __init__(self, positions: np.ndarray, max_error: int = MAX_ERROR):
        if not 0 <= max_error <= MAX_ERROR:
            raise ValueError(f"max_error must be from 0 to {MAX_ERROR}")
        self.residuals = np.zeros(len(positions), np.int8)
        first = np.arange(0, len(positions), _LONGEST)
        sizes = np.minimum(len(positions) - first, _LONGEST)
        kept = [np.zeros((0, 3))]
        # Lines through both ends of a stretch; stretches that a line doesn't fit are halved.
        while len(first):
            last = first + sizes - 1
            slopes = (positions[last] - positions[first]) / np.maximum(sizes - 1, 1)
            before = np.cumsum(sizes) - sizes
            step = np.arange(int(sizes.sum())) - np.repeat(before, sizes)
            ranks = step + np.repeat(first, sizes)
            line = np.repeat(positions[first], sizes) + np.rint(step * np.repeat(slopes, sizes)).astype(np.int64)
            missed = positions[ranks] - line
            fits = np.maximum.reduceat(np.abs(missed), before) <= max_error
            inside = np.repeat(fits, sizes)
            self.residuals[ranks[inside]] = missed[inside]
            kept.append(np.stack([first[fits], positions[first[fits]], slopes[fits]], 1))
            first, sizes = first[~fits], sizes[~fits]
            half = (sizes + 1) // 2
            first, sizes = np.concatenate([first, first + half]), np.concatenate([half, sizes - half])
        lines = np.concatenate(kept)
        lines = lines[np.argsort(lines[:, 0], kind="stable")]
        self.ranks, self.starts, self.slopes = lines[:, 0].astype(np.int64), lines[:, 1].astype(np.int64), lines[:, 2]

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.ranks, ranks, "right") - 1
        step = ranks - self.ranks[line]
        return self.starts[line] + np.rint(step * self.slopes[line]).astype(np.int64) + self.residuals[ranks]
