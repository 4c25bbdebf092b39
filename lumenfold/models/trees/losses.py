"""Loss functions for tree training.

Each row's gradient and hessian are packed into the real and imaginary parts of one complex number,
so a single scatter-add accumulates both into a histogram.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Reserve a few of a double's 53 significand bits as headroom for larger-than-expected terms.
SUM_BITS = 50


@dataclass(frozen=True)
class FixedPointGrid:
    """Quantizes values to multiples of a power of two, so sums are exact and order-independent."""

    step: float

    @classmethod
    def up_to(cls, max_sum: float) -> FixedPointGrid:
        """Return the finest grid that can represent sums up to ``max_sum``."""
        return cls(math.ldexp(1, math.frexp(max_sum)[1] - SUM_BITS))

    def round(self, values: np.ndarray) -> np.ndarray:
        """Round ``values`` to the nearest grid points."""
        return np.rint(values * (1 / self.step)) * self.step


class SquaredError:
    """Squared error loss with an identity link: the raw score is the prediction."""

    lowest_label = -math.inf
    largest_step = math.inf

    @staticmethod
    def scale(low: float, high: float) -> float:
        """Return the expected magnitude of derivatives and errors for the given label range."""
        return high - low

    @staticmethod
    def start(mean_label: float) -> float:
        """Return the optimal base score."""
        return mean_label

    @staticmethod
    def derivatives(
        labels: np.ndarray, scores: np.ndarray, grid: FixedPointGrid
    ) -> np.ndarray:
        """Return ``gradient + 1j * hessian`` for each row."""
        return grid.round(scores - labels) + 1j

    @staticmethod
    def output(scores: np.ndarray) -> np.ndarray:
        """Convert raw scores to predictions."""
        return scores


class PoissonDeviance:
    """Poisson deviance with a log link. Rows with negative labels are excluded from training."""

    lowest_label = 0.0
    # Cap Newton steps, which overshoot when the prediction is far below the label.
    largest_step = 1.0

    @staticmethod
    def scale(low: float, high: float) -> float:
        """Return the expected magnitude of derivatives and errors for the given label range."""
        return high - min(low, 0)

    @staticmethod
    def start(mean_label: float) -> float:
        """Return the optimal base score, clamped to stay finite when all labels are 0."""
        return math.log(max(mean_label, 1e-9))

    @staticmethod
    def derivatives(
        labels: np.ndarray, scores: np.ndarray, grid: FixedPointGrid
    ) -> np.ndarray:
        """Return ``gradient + 1j * hessian`` for each row."""
        return grid.round(np.exp(scores)) * (1 + 1j) - grid.round(labels)

    @staticmethod
    def output(scores: np.ndarray) -> np.ndarray:
        """Convert raw scores to predictions."""
        return np.exp(scores)


LOSSES = {"squared": SquaredError, "poisson": PoissonDeviance}
