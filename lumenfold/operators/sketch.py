"""A mergeable rank sketch, vectorized over hundreds of columns, with a worst-case error bound."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class RankSketch:
    """A sample of each column's values at evenly spaced ranks.

    Each of a column's ``points`` represents an equal fraction of its ``count`` values. The number
    of values below any threshold can be estimated from the points to within ``error``.
    """

    points: np.ndarray
    count: np.ndarray
    error: np.ndarray

    @classmethod
    def of(
        cls, matrix: np.ndarray, size: int, weights: np.ndarray | None = None
    ) -> RankSketch:
        """Sketch each column of ``matrix`` with ``size`` points, ignoring NaN.

        ``weights`` are frequency weights, equivalent to repeating each row that many times.
        """
        if weights is not None:
            return cls._weighted(matrix.T, size, weights)
        sorted_values = np.array(matrix.T, order="C")
        count = len(matrix) - np.count_nonzero(np.isnan(sorted_values), axis=1)
        sorted_values.sort(axis=1)
        ranks = np.outer(count, 2 * np.arange(size) + 1) // (2 * size)
        return cls(
            np.take_along_axis(sorted_values, ranks, axis=1), count, count / (2 * size)
        )

    @classmethod
    def _weighted(
        cls, columns: np.ndarray, size: int, weights: np.ndarray
    ) -> RankSketch:
        order = columns.argsort(axis=1)
        sorted_values = np.take_along_axis(columns, order, axis=1)
        cum_weights = np.where(np.isnan(sorted_values), 0, weights[order]).cumsum(
            axis=1
        )
        count = cum_weights[:, -1].copy()
        # Count the evenly spaced ranks below each cumulative weight.
        n_ranks_below = -(
            (count[:, None] - 2 * size * cum_weights)
            // np.maximum(2 * count, 1)[:, None]
        )
        n_ranks_below[:, -1], sorted_values[count == 0] = size, np.nan
        points = sorted_values.ravel().repeat(np.diff(n_ranks_below, prepend=0).ravel())
        return cls(points.reshape(len(count), size), count, count / (2 * size))

    @classmethod
    def merge(cls, sketches: Sequence[RankSketch]) -> RankSketch:
        """Merge ``sketches`` into a single sketch of the same size."""
        size = sketches[0].size
        sketch_counts = np.column_stack([sketch.count for sketch in sketches])
        count = sketch_counts.sum(axis=1)
        points = np.full_like(sketches[0].points, np.nan)
        for column in np.flatnonzero(count):
            values = np.concatenate([sketch.points[column] for sketch in sketches])
            order = values.argsort(kind="stable")
            cum_weights = np.cumsum(sketch_counts[column][order // size])
            ranks = (2 * np.arange(size) + 1) * count[column] // 2
            points[column] = values[
                order[cum_weights.searchsorted(ranks, side="right")]
            ]
        return cls(
            points, count, sum(sketch.error for sketch in sketches) + count / (2 * size)
        )

    @property
    def size(self) -> int:
        """The number of points per column."""
        return self.points.shape[1]

    @property
    def spacing(self) -> np.ndarray:
        """The number of values each point represents, per column."""
        return np.maximum(self.count, 1) / self.size

    def near(
        self, rank: np.ndarray, lower_default: np.ndarray, upper_default: np.ndarray
    ) -> np.ndarray:
        """Return a value per column whose zero-based rank is within ``error`` of ``rank``.

        Ranks below or above the sketched range return ``lower_default`` or ``upper_default``.
        """
        index = np.clip(rank // self.spacing, 0, self.size - 1).astype(int)
        point = self.points[np.arange(len(index)), index]
        return np.select(
            [rank < 0, rank >= self.count], [lower_default, upper_default], point
        )
