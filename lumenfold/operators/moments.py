"""Column means and centred cross products of a matrix, with numerically stable merging."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Relative differences within this tolerance are treated as floating-point rounding error.
ROUNDING_TOLERANCE = 4 * float(np.finfo(float).eps)
# Columns with magnitudes above HUGE are divided by HUGE_UNIT to avoid overflow when squared.
HUGE, HUGE_UNIT = 1e100, 2.0**600


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for least squares and PCA.

    ``scatter`` is computed on columns divided by ``unit``, which is 1 except for very large values.
    """

    count: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        """Compute the moments of a matrix with at least one row."""
        low, high = matrix.min(axis=0), matrix.max(axis=0)
        unit = _scale_unit(low, high)
        centred = matrix / unit
        mean = centred.mean(axis=0)
        centred -= mean
        return cls(len(matrix), mean * unit, centred.T @ centred, low, high)

    @classmethod
    def merge(cls, parts: Sequence[Moments]) -> Moments:
        """Merge partial moments into those of all rows (Chan, Golub and LeVeque, 1979)."""
        low = np.min([part.low for part in parts], axis=0)
        high = np.max([part.high for part in parts], axis=0)
        counts = np.array([part.count for part in parts])
        unit = _scale_unit(low, high)
        means = np.array([part.mean for part in parts]) / unit
        mean = means[0] + counts @ (means - means[0]) / counts.sum()
        deltas = means - mean
        scatter = (
            sum(part.scaled(1 / unit) for part in parts) + (deltas.T * counts) @ deltas
        )
        return cls(int(counts.sum()), mean * unit, scatter, low, high)

    @property
    def unit(self) -> np.ndarray:
        """The per-column divisor applied before computing cross products."""
        return _scale_unit(self.low, self.high)

    def scaled(self, factors: np.ndarray) -> np.ndarray:
        """Return the centred cross products with each column scaled by its factor."""
        return self.scatter * np.outer(factors * self.unit, factors * self.unit)

    def require_finite(self, names: Sequence[str]) -> None:
        """Raise a ``ValueError`` listing any columns with missing or infinite values."""
        sums_of_squares = zip(names, self.scatter.diagonal())
        if invalid_cols := [
            name for name, sum_sq in sums_of_squares if not np.isfinite(sum_sq)
        ]:
            raise ValueError(
                f"These columns lack fill values: {', '.join(invalid_cols)}."
            )

    @property
    def deviation(self) -> np.ndarray:
        """Each column's population standard deviation, exactly 0 for a constant column."""
        varies = self.high - self.low > ROUNDING_TOLERANCE * np.abs(self.high)
        return np.where(
            varies, np.sqrt(self.scatter.diagonal() / self.count) * self.unit, 0.0
        )


def _scale_unit(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return np.where(np.maximum(-low, high) > HUGE, HUGE_UNIT, 1.0)


def inverse_std(std: np.ndarray) -> np.ndarray:
    """Return ``1 / std`` for standardizing centred columns, or 0 for constant columns."""
    return np.divide(1.0, std, out=np.zeros_like(std), where=std > 0)
