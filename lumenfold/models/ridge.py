"""Ridge regression for all folds and all penalties from a single pass over the data.

The pass aggregates the moments of the features and label per fold. Each fold's model is solved
from the other folds' moments, and its held-out error is computed from the fold's own moments.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lumenfold.functions import sql
from lumenfold.models.base import (
    PREDICTION_PASSTHROUGH_COLUMNS,
    Examples,
    Learner,
    MatrixModels,
    get_fold_ids,
)
from lumenfold.operators.batches import group_indices, merge_by_key
from lumenfold.operators.feature_set import FeatureSet
from lumenfold.operators.moments import Moments, inverse_std
from lumenfold.sources import storage
from lumenfold.sources.reports import write_small_csv

N_TRIALS = 50
# With at most this many flat input columns, predictions run as SQL and avoid Python workers.
MAX_SQL_INPUTS = 16


def log_spaced(
    min_exponent: int, max_exponent: int, n: int = N_TRIALS
) -> tuple[float, ...]:
    """Return ``n`` log-spaced penalties from ``10**min_exponent`` to ``10**max_exponent``."""
    span = max_exponent - min_exponent
    return tuple(10.0 ** (min_exponent + span * trial / (n - 1)) for trial in range(n))


@dataclass(frozen=True)
class LinearModel:
    """One fold's coefficients, on the original scale of the features."""

    fold: int
    intercept: float
    weights: list[float]


@dataclass(frozen=True)
class RidgeModels(MatrixModels):
    """The best trial's fold models, and each trial's RMSE over the ``n_scored`` held-out rows."""

    inputs: FeatureSet
    lines: list[LinearModel]
    alphas: list[float]
    scores: list[float | None]
    best_trial: int
    n_scored: int

    @property
    def alpha(self) -> float:
        """The L2 penalty that the models were fitted with."""
        return self.alphas[self.best_trial]

    @property
    def folds(self) -> list[int]:
        return [model.fold for model in self.lines]

    def predict_fold(self, fold: int, matrix: np.ndarray) -> np.ndarray:
        model = self.lines[self.folds.index(fold)]
        return model.intercept + matrix @ model.weights

    def predict(
        self, examples: Examples, keep: Sequence[str] = PREDICTION_PASSTHROUGH_COLUMNS
    ) -> DataFrame:
        if (
            not self.lines
            or not self.inputs.is_flat
            or len(self.inputs.names) > MAX_SQL_INPUTS
        ):
            return super().predict(examples, keep)
        terms = ["1", *self.inputs.expressions().values()]
        fold_coefs = [[model.intercept, *model.weights] for model in self.lines]
        *fold_exprs, mean_expr = (
            " + ".join(
                f"{sql.double_literal(c)} * {term}" for c, term in zip(coefs, terms)
            )
            for coefs in [*fold_coefs, np.mean(fold_coefs, axis=0)]
        )
        fold_cases = " ".join(
            f"WHEN fold = {fold} THEN {expr}"
            for fold, expr in zip(self.folds, fold_exprs)
        )
        prediction_expr = (
            f"CASE {fold_cases} WHEN fold >= 0 THEN NULL ELSE {mean_expr} END"
        )
        df = examples.with_inputs(self.inputs).wanted
        return df.selectExpr(*keep, f"{prediction_expr} AS prediction")

    def save(self, spark: SparkSession, folder: str) -> None:
        storage.write_json(spark, f"{folder}/ridge.json", asdict(self))
        trials = zip(range(len(self.alphas)), self.alphas, self.scores)
        write_small_csv(
            spark, f"{folder}/trials.csv", ("trial", "alpha", "score"), trials
        )


def _compute_fold_moments(examples: Examples) -> dict[int, Moments]:
    """Compute the feature moments per fold, with the label appended as the last column."""
    inputs = examples.inputs

    def compute_batch_moments(batch: pa.RecordBatch) -> dict[int, Moments]:
        matrix = (inputs + FeatureSet.of("label")).matrix(batch)
        return {
            fold: Moments.of(matrix[rows])
            for fold, rows in group_indices(get_fold_ids(batch)).items()
        }

    return (
        examples.training_batches().summarize(
            compute_batch_moments, merge_by_key(Moments.merge)
        )
        or {}
    )


def _solve_ridge(moments: Moments, alphas: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an intercept and a row of weights for each penalty."""
    scale = inverse_std(moments.deviation[:-1])
    scatter = moments.scaled(np.append(scale, 1.0))
    eigenvalues, eigenvectors = np.linalg.eigh(scatter[:-1, :-1])
    projected_xty = scatter[-1, :-1] @ eigenvectors
    weights = (
        projected_xty / (np.maximum(eigenvalues, 0) + alphas[:, None])
    ) @ eigenvectors.T * scale + 0.0
    return moments.mean[-1] - weights @ moments.mean[:-1], weights


def _squared_errors(
    held_out: Moments, intercepts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    residual_coefs = np.column_stack([weights, -np.ones(len(weights))])
    scaled_coefs = residual_coefs * held_out.unit
    centered_sse = ((scaled_coefs @ held_out.scatter) * scaled_coefs).sum(axis=1)
    return (
        np.maximum(centered_sse, 0)
        + held_out.count * (residual_coefs @ held_out.mean + intercepts) ** 2
    )


@dataclass(frozen=True)
class Ridge(Learner):
    """Least squares with an L2 penalty of strength ``alpha`` and an unpenalized intercept.

    Nullable features need fill values. Features are standardized using each model's own training
    rows. Given several ``alphas``, the one with the lowest out-of-fold error is selected.
    """

    alphas: tuple[float, ...]

    def __post_init__(self):
        if not self.alphas or min(self.alphas) <= 0:
            raise ValueError(
                "Ridge needs at least one penalty, and all must be positive."
            )

    def fit(self, examples: Examples) -> RidgeModels:
        moments_by_fold = _compute_fold_moments(examples)
        for moments in moments_by_fold.values():
            moments.require_finite([*examples.inputs.names, "label"])
        alphas = np.array(self.alphas, dtype=float)
        solutions = {}
        sse = np.zeros(len(alphas))
        n_scored = 0
        for fold in range(examples.n_folds):
            train_moments = [
                moments
                for other_fold, moments in moments_by_fold.items()
                if other_fold != fold
            ]
            if not train_moments:
                continue
            solutions[fold] = _solve_ridge(Moments.merge(train_moments), alphas)
            if fold in moments_by_fold:
                sse += _squared_errors(moments_by_fold[fold], *solutions[fold])
                n_scored += moments_by_fold[fold].count

        best_trial = int(sse.argmin())
        models = [
            LinearModel(
                fold, float(intercepts[best_trial]), weights[best_trial].tolist()
            )
            for fold, (intercepts, weights) in solutions.items()
        ]
        scores = np.sqrt(sse / n_scored).tolist() if n_scored else [None] * len(alphas)
        return RidgeModels(
            examples.inputs, models, alphas.tolist(), scores, best_trial, n_scored
        )

    def load(self, spark: SparkSession, folder: str) -> RidgeModels:
        payload = storage.read_json(spark, f"{folder}/ridge.json")
        payload["inputs"] = FeatureSet(**payload["inputs"])
        payload["lines"] = [LinearModel(**fields) for fields in payload["lines"]]
        return RidgeModels(**payload)
