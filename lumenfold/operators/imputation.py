"""Exact and approximate column medians for imputing missing values in a wide table.

Each pass builds a quantile sketch of the median candidates and reduces them about a hundredfold.
Once few enough remain, they are collected to the driver and the other values are only counted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from lumenfold.operators.batches import Batches
from lumenfold.operators.feature_set import FeatureSet
from lumenfold.operators.sketch import RankSketch
from lumenfold.sources import storage

EXACT_SKETCH_SIZE = 1024
# Each merge level adds rank error. This many sketch points per level keeps the total within 0.1%.
ESTIMATE_POINTS_PER_LEVEL = 512
# Maximum number of values, across all columns, collected by the final pass of an exact search.
MAX_FETCHED_VALUES = 8_000_000


@dataclass(frozen=True)
class Medians:
    """Each feature's median fill value and the number of values it was computed from."""

    fill_values: dict[str, float]
    n_values: dict[str, int]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the medians to ``fill_values.json`` in ``folder``."""
        storage.write_json(spark, f"{folder}/fill_values.json", vars(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Medians:
        """Load medians written by :meth:`save`."""
        return cls(**storage.read_json(spark, f"{folder}/fill_values.json"))


@dataclass(frozen=True)
class _MedianBounds:
    """Lower and upper bounds on each feature's median, with a sketch of the values in between."""

    low: np.ndarray
    high: np.ndarray
    n_values: np.ndarray
    n_up_to_low: np.ndarray
    between: RankSketch

    @classmethod
    def merge(cls, parts: Sequence[_MedianBounds]) -> _MedianBounds:
        return cls(
            parts[0].low,
            parts[0].high,
            sum(part.n_values for part in parts),
            sum(part.n_up_to_low for part in parts),
            RankSketch.merge([part.between for part in parts]),
        )

    def near_middle(self, offset: np.ndarray | float) -> np.ndarray:
        rank = (self.n_values - 1) / 2 - self.n_up_to_low + offset
        return self.between.near(rank, self.low, self.high)

    @property
    def margin(self) -> np.ndarray:
        """A rank offset from the median that is guaranteed to exceed the sketch's error."""
        return self.between.error + self.between.spacing + 2

    def tighter_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return bounds with fewer than ``4 * margin`` values strictly between them."""
        return self.near_middle(-self.margin), self.near_middle(self.margin)


def _refine_bounds(
    batches: Batches,
    features: FeatureSet,
    sketch_size: int,
    previous: _MedianBounds | None = None,
) -> _MedianBounds | None:
    unbounded = np.full(len(features.names), np.inf)
    low, high = previous.tighter_bounds() if previous else (-unbounded, unbounded)

    def summarize(table: pa.Table) -> _MedianBounds:
        n_values, n_up_to_low, count = np.empty((3, len(low)), int)
        points = np.empty((len(low), sketch_size))
        error = np.empty(len(low))
        for family in features.families(table):
            span, values = family.features, family.values
            low_mask = values <= low[span, None]
            high_mask = values >= high[span, None]
            n_values[span], n_up_to_low[span] = family.count(
                ~np.isnan(values)
            ), family.count(low_mask)
            np.putmask(values, low_mask | high_mask, np.nan)
            sketch = RankSketch.of(values.T, sketch_size, family.weights)
            points[span], count[span], error[span] = (
                sketch.points,
                sketch.count,
                sketch.error,
            )
        return _MedianBounds(
            low, high, n_values, n_up_to_low, RankSketch(points, count, error)
        )

    return batches.gathered().summarize(summarize, _MedianBounds.merge)


def _resolve_exact_medians(
    batches: Batches, features: FeatureSet, bounds: _MedianBounds
) -> np.ndarray:
    low, high = bounds.tighter_bounds()

    def summarize(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
        n_up_to_low = np.empty(len(low), int)
        candidates = []
        for family in features.families(table):
            span = family.features
            values = family.values
            weights = family.weights
            n_up_to_low[span] = family.count(values <= low[span, None])
            for feature_values, mask in zip(
                values, (values > low[span, None]) & (values < high[span, None])
            ):
                candidates.append(
                    feature_values[mask].repeat(1 if weights is None else weights[mask])
                )
        return n_up_to_low, candidates

    def merge(parts: Sequence[tuple]) -> tuple[np.ndarray, list[np.ndarray]]:
        counts, values = zip(*parts)
        return sum(counts), [np.concatenate(chunks) for chunks in zip(*values)]

    n_up_to_low, candidates = batches.gathered().summarize(summarize, merge)
    medians = np.empty(len(low))
    for column, n in enumerate(bounds.n_values):
        sorted_values = np.concatenate(
            [[low[column]], np.sort(candidates[column]), [high[column]]]
        )
        middle_indices = np.array([(n - 1) // 2, n // 2]) - n_up_to_low[column] + 1
        lower, upper = sorted_values.take(middle_indices, mode="clip").tolist()
        medians[column] = lower if lower == upper else lower / 2 + upper / 2
    return medians


def _build_medians(
    features: FeatureSet, medians: np.ndarray, n_values: np.ndarray
) -> Medians:
    fills = np.where(np.isfinite(medians) & (n_values > 0), medians, 0.0)
    names = features.names
    return Medians(
        dict(zip(names, fills.tolist())), dict(zip(names, n_values.tolist()))
    )


def _empty_medians(features: FeatureSet) -> Medians:
    return Medians(dict.fromkeys(features.names, 0.0), dict.fromkeys(features.names, 0))


def exact_medians(
    batches: Batches, features: FeatureSet, max_fetched: int = MAX_FETCHED_VALUES
) -> Medians:
    """Compute each feature's exact median, averaging the two middle values for an even count.

    Nulls and NaN are ignored, but infinite values are included. The fill value is 0 if the median
    is undefined or not finite.
    """
    bounds = _refine_bounds(batches, features, EXACT_SKETCH_SIZE)
    if bounds is None:
        return _empty_medians(features)
    # The margin is always at least two ranks, so a smaller limit might never be reached.
    fetch_limit = max(max_fetched, 16 * len(features.names))
    while 4 * bounds.margin.sum() > fetch_limit:
        bounds = _refine_bounds(batches, features, EXACT_SKETCH_SIZE, bounds)
    return _build_medians(
        features, _resolve_exact_medians(batches, features, bounds), bounds.n_values
    )


def approx_medians(
    batches: Batches, features: FeatureSet, rank_error: float = 0.001
) -> Medians:
    """Approximate :func:`exact_medians` to within ``rank_error``, usually in a single pass."""
    sketch_size = ESTIMATE_POINTS_PER_LEVEL * batches.summary_levels
    bounds = _refine_bounds(batches, features, sketch_size)
    if bounds is None:
        return _empty_medians(features)
    while np.any(bounds.between.error > np.maximum(rank_error * bounds.n_values, 0.25)):
        bounds = _refine_bounds(batches, features, sketch_size, bounds)
    return _build_medians(features, bounds.near_middle(0.5), bounds.n_values)
