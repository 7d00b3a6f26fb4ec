"""Linear models over sparse features, fitted to a bounded sample of labelled rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

STEPS = 200
RATE = 0.1
# Values that are summed in one step, which bounds the memory for their products.
AT_ONCE = 1 << 20


@dataclass
class Sparse:
    """Feature values of many rows: ``values[i]`` belongs to row ``row[i]`` and column ``column[i]``."""

    row: np.ndarray
    column: np.ndarray
    values: np.ndarray
    rows: int
    columns: int

    @classmethod
    def of_lists(cls, lists: list[np.ndarray], columns: int) -> Sparse:
        """Rows that have the value 1 in the listed columns."""
        row = np.repeat(np.arange(len(lists), dtype=np.int32), [len(x) for x in lists])
        column = np.concatenate([np.empty(0, np.int32), *lists]).astype(np.int32)
        return cls(row, column, np.ones(len(row), np.float32), len(lists), columns)

    def take(self, rows: np.ndarray) -> Sparse:
        """The rows where ``rows`` is true."""
        place, own = np.cumsum(rows) - 1, rows[self.row]
        return Sparse(place[self.row[own]], self.column[own], self.values[own], int(rows.sum()), self.columns)

    def only(self, columns: np.ndarray) -> Sparse:
        """The same rows with the values of the chosen columns alone."""
        own = columns[self.column]
        return Sparse(self.row[own], self.column[own], self.values[own], self.rows, self.columns)

    def beside(self, more: np.ndarray) -> Sparse:
        """The same rows with one more column for each column of ``more`` (rows x new columns)."""
        row, column = np.indices(more.shape).reshape(2, -1)
        return Sparse(
            np.concatenate([self.row, row]),
            np.concatenate([self.column, column + self.columns]),
            np.concatenate([self.values, more.reshape(-1)]),
            self.rows,
            self.columns + more.shape[1],
        )

    def _sums(self, to: np.ndarray, of: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
        total = np.zeros(size)
        for at in range(0, len(to), AT_ONCE):
            part = slice(at, at + AT_ONCE)
            total += np.bincount(to[part], weights[of[part]] * self.values[part], size)
        return total

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return self._sums(self.row, self.column, weights, self.rows)

    def counts(self, weights: np.ndarray) -> np.ndarray:
        """Per column, the sum of the rows' weights."""
        return self._sums(self.column, self.row, weights, self.columns)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit(features: Sparse, slope: Callable[[np.ndarray], np.ndarray], penalty: float) -> np.ndarray:
    """Weights that minimise a loss plus ``penalty`` times half their squared length.

    ``slope`` takes the rows' scores and returns the loss's derivative by each of them.
    """
    weights, first, second = (np.zeros(features.columns) for _ in range(3))
    for step in range(1, STEPS + 1):
        slopes = features.counts(slope(features.scores(weights))) + penalty * weights
        first += 0.1 * (slopes - first)
        second += 0.01 * (slopes**2 - second)
        moved = (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-12)
        weights -= RATE * (1 - step / (STEPS + 1)) * moved
    return weights
