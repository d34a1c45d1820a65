"""Sparse matrices in compressed rows, built and multiplied with NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Rows:
    """A matrix of counts: row ``i`` has ``values`` in ``columns`` from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_ones(cls, sizes: np.ndarray, columns: np.ndarray, width: int) -> Rows:
        return cls(np.concatenate([[0], np.cumsum(sizes)]), columns, np.ones(len(columns), np.int64), width)

    def owners(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        sizes = np.bincount(self.columns, minlength=self.width)
        return Rows(np.concatenate([[0], np.cumsum(sizes)]), self.owners()[order], self.values[order],
                    len(self.starts) - 1)

    def times(self, other: Rows) -> Rows:
        """The matrix product, row by row (Gustavson): every entry of a row brings in one row of ``other``."""
        sizes = np.diff(other.starts)[self.columns]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        taken = np.arange(total) - np.repeat(ends - sizes - other.starts[self.columns], sizes)
        cell = np.repeat(self.owners(), sizes) * other.width + other.columns[taken]
        value = np.repeat(self.values, sizes) * other.values[taken]
        if (cell[1:] < cell[:-1]).any():
            order = np.argsort(cell, kind="stable")
            cell, value = cell[order], value[order]
        heads = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])) if total else np.zeros(0, np.int64)
        row, column = np.divmod(cell[heads], max(other.width, 1))
        sums = np.add.reduceat(value, heads) if total else value
        return Rows(np.searchsorted(row, np.arange(len(self.starts))), column, sums, other.width)
