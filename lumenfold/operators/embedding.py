"""Reusable PCA embedding of each key's standardized time series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lumenfold.operators.batches import Batches, to_array_column
from lumenfold.operators.feature_set import FeatureSet
from lumenfold.operators.moments import Moments, inverse_std
from lumenfold.operators.pivot import Pivot
from lumenfold.sources import storage
from lumenfold.sources.tables import create_small_df

# Name of the block that spans all measures' columns. Other blocks are named after their measure.
ALL_MEASURES = "all"

# Randomized PCA oversamples by this many dimensions. It converges once the relative gain in
# cumulative explained variance is within the tolerance for every number of leading components.
OVERSAMPLING = 10
CONVERGENCE_TOLERANCE = 1e-4
MAX_POWER_PASSES = 50


def score_features(n_components: Mapping[str, int]) -> FeatureSet:
    """Return the ``{block}_pc`` array features, given the number of components per block."""
    return FeatureSet(
        {
            f"{name}_pc": [f"{name}_pc_{i:03}" for i in range(n)]
            for name, n in n_components.items()
        }
    )


@dataclass(frozen=True)
class Components:
    """Principal components of a block of columns, with one row of ``loadings`` per component."""

    columns: list[int]
    loadings: list[list[float]]
    variance_shares: list[float | None]

    @classmethod
    def leading(
        cls,
        columns: list[int],
        variances: np.ndarray,
        axes: np.ndarray,
        n: int,
        total_var: float,
    ) -> Components:
        """Select the top ``n`` components from ``axes``, which are sorted by ascending variance.

        Signs are normalized so that each component's largest absolute loading is positive.
        """
        top_axes = axes.T[::-1][:n]
        loadings = [
            (axis * np.sign(axis[np.abs(axis).argmax()])).tolist() for axis in top_axes
        ]
        ratios = [
            max(v, 0.0) / total_var if total_var else None
            for v in variances[::-1][:n].tolist()
        ]
        return cls(columns, loadings, ratios)

    def project(self, standardized: np.ndarray) -> np.ndarray:
        """Compute this block's component scores from the full standardized matrix."""
        axes = np.reshape(self.loadings, (len(self.loadings), len(self.columns)))
        return standardized[:, self.columns] @ axes.T


@dataclass(frozen=True)
class Embedding:
    """A fitted PCA model: pivot layout, scaling parameters and components per column block."""

    pivot: Pivot
    means: list[float]
    deviations: list[float]
    blocks: Mapping[str, Components]

    @property
    def features(self) -> FeatureSet:
        """The score array columns added by :meth:`project`."""
        return score_features(
            {name: len(block.loadings) for name, block in self.blocks.items()}
        )

    def standardize(self, batch: pa.RecordBatch) -> np.ndarray:
        """Convert a batch of pivoted rows to z-scores using the fitted scaling parameters."""
        scale = inverse_std(np.array(self.deviations))
        return (_zero_filled_features(self.pivot).matrix(batch) - self.means) * scale

    def project(self, wide_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` from the pivoted rows, plus one score array column per block."""

        def score_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            standardized = self.standardize(batch)
            return [
                to_array_column(block.project(standardized))
                for block in self.blocks.values()
            ]

        schema = ", ".join(
            f"{column} array<double>" for column in self.features.columns
        )
        return Batches.of(wide_df, [*keep_cols, *self.pivot.features.columns]).derive(
            keep_cols, score_batch, schema
        )

    def scores(self, wide_df: DataFrame) -> DataFrame:
        """Return the scores in long format: key, ``block``, ``component`` and ``score``."""
        key = self.pivot.key
        stack_args = ", ".join(f"'{name}', {name}_pc" for name in self.blocks)
        return (
            self.project(wide_df, [key])
            .selectExpr(
                key, f"stack({len(self.blocks)}, {stack_args}) AS (block, scores)"
            )
            .selectExpr(key, "block", "posexplode(scores) AS (component, score)")
        )

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return the loading and explained variance ratio per block, component and column."""
        cells = self.pivot.cells
        return create_small_df(
            spark,
            (
                (
                    name,
                    component,
                    *cells[column],
                    loading,
                    block.variance_shares[component],
                )
                for name, block in self.blocks.items()
                for component, axis in enumerate(block.loadings)
                for column, loading in zip(block.columns, axis)
            ),
            f"block string, component int, measure string, {self.pivot.period} int,"
            " loading double, variance_share double",
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to ``embedding.json`` in ``folder``."""
        storage.write_json(spark, f"{folder}/embedding.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Embedding:
        """Load a model written by :meth:`save`."""
        saved = storage.read_json(spark, f"{folder}/embedding.json")
        blocks = {name: Components(**block) for name, block in saved["blocks"].items()}
        return cls(Pivot(**saved["pivot"]), saved["means"], saved["deviations"], blocks)


def _zero_filled_features(pivot: Pivot) -> FeatureSet:
    features = pivot.features
    return features.filled(dict.fromkeys(features.names, 0.0))


def _block_columns(pivot: Pivot, block: str) -> list[int]:
    return [
        i
        for i, (measure, _) in enumerate(pivot.cells)
        if block in (ALL_MEASURES, measure)
    ]


def _empty_embedding(pivot: Pivot, n_components: Mapping[str, int]) -> Embedding:
    zeros = [0.0] * len(pivot.cells)
    return Embedding(
        pivot, zeros, zeros, {name: Components([], [], []) for name in n_components}
    )


def fit_embedding(
    wide_df: DataFrame, pivot: Pivot, n_components: Mapping[str, int]
) -> Embedding:
    """Fit exact PCA for all blocks in a single pass over the pivoted rows.

    ``n_components`` is the requested number of components per block. It is capped at the block's
    column count and at the number of keys minus one.
    """
    features = _zero_filled_features(pivot)
    moments = Batches.of(wide_df, features.columns).summarize(
        lambda batch: Moments.of(features.matrix(batch)), Moments.merge
    )
    if moments is None:
        return _empty_embedding(pivot, n_components)
    scale = inverse_std(moments.deviation)
    correlations = moments.scaled(scale) / moments.count
    blocks = {}
    for name, k in n_components.items():
        columns = _block_columns(pivot, name)
        variances, axes = np.linalg.eigh(correlations[np.ix_(columns, columns)])
        total_var = float(np.count_nonzero(scale[columns]))
        n = min(k, moments.count - 1)
        blocks[name] = Components.leading(columns, variances, axes, n, total_var)
    return Embedding(pivot, moments.mean.tolist(), moments.deviation.tolist(), blocks)


def _multiply_correlations(
    wide_df: DataFrame,
    scaler: Embedding,
    columns: list[list[int]],
    bases: list[np.ndarray],
) -> tuple[int, list[np.ndarray]]:
    """Compute the key count and each block's correlation matrix times its basis in one pass."""

    def summarize(batch: pa.RecordBatch) -> list:
        standardized = scaler.standardize(batch)
        submatrices = (standardized[:, block] for block in columns)
        return [
            batch.num_rows,
            *(z.T @ (z @ basis) for z, basis in zip(submatrices, bases)),
        ]

    n_keys, *products = Batches.of(wide_df, scaler.pivot.features.columns).summarize(
        summarize, lambda partials: [sum(terms) for terms in zip(*partials)]
    )
    return n_keys, [product / n_keys for product in products]


def fit_randomized_embedding(
    wide_df: DataFrame, pivot: Pivot, n_components: Mapping[str, int], seed: int
) -> Embedding:
    """Approximate the leading components by subspace iteration (Halko, Martinsson, Tropp, 2011).

    Memory and network I/O scale with columns times components, because the full correlation matrix
    is never materialized.
    """
    scaling = pivot.scaling(wide_df)
    if not scaling:
        return _empty_embedding(pivot, n_components)
    means, deviations = map(list, zip(*scaling))
    scaler = Embedding(pivot, means, deviations, {})
    columns = [_block_columns(pivot, name) for name in n_components]
    rng = np.random.default_rng(seed)
    iterates = [
        rng.standard_normal((len(block), min(k + OVERSAMPLING, len(block))))
        for block, k in zip(columns, n_components.values())
    ]
    explained_var = 0.0
    for _ in range(MAX_POWER_PASSES):
        bases = [np.linalg.qr(iterate).Q for iterate in iterates]
        n_keys, iterates = _multiply_correlations(wide_df, scaler, columns, bases)
        eigs = [
            np.linalg.eigh(basis.T @ iterate) for basis, iterate in zip(bases, iterates)
        ]
        prev_var = explained_var
        explained_var = np.concatenate(
            [
                np.cumsum(eig.eigenvalues[::-1][:n])
                for eig, n in zip(eigs, n_components.values())
            ]
        )
        is_exact = all(basis.shape[0] == basis.shape[1] for basis in bases)
        if is_exact or np.all(
            explained_var - prev_var <= CONVERGENCE_TOLERANCE * explained_var
        ):
            break
    else:
        raise RuntimeError(
            f"The components did not converge in {MAX_POWER_PASSES} passes."
        )

    blocks = {}
    for (name, k), block, basis, eig in zip(n_components.items(), columns, bases, eigs):
        total_var = float(sum(deviations[column] > 0 for column in block))
        axes = basis @ eig.eigenvectors
        n = min(k, n_keys - 1)
        blocks[name] = Components.leading(block, eig.eigenvalues, axes, n, total_var)
    return Embedding(pivot, means, deviations, blocks)
