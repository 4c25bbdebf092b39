"""Stacking that starts from the median of the base predictions and learns only the residual.

Trees are piecewise constant. When boosted from a constant, they waste splits approximating the
linear relationship between prediction and label, and cannot extrapolate beyond the training labels.
Starting from the median provides that relationship up front, so tuning may even select zero trees.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.functions import sql
from lumenfold.models.base import (
    PREDICTION_PASSTHROUGH_COLUMNS,
    Examples,
    FoldModels,
    Learner,
)
from lumenfold.operators.feature_set import FeatureSet
from lumenfold.schema import TRAIN_ONLY_FOLD
from lumenfold.sources import storage
from lumenfold.sources.journal import CheckpointLog

CONSENSUS = "_consensus"
DEVIATIONS = "_deviations"


def _with_consensus_features(
    examples: Examples, base_predictions: FeatureSet
) -> Examples:
    """Replace the inputs with the median of the finite base predictions and deviations from it."""
    exprs = {
        name: sql.finite_or_null(f"double({expr})")
        for name, expr in base_predictions.expressions().items()
    }
    sorted_predictions = F.sort_array(
        F.array_compact(F.array(*map(F.expr, exprs.values())))
    )
    low, high = (
        F.get(CONSENSUS, F.shiftright(F.size(CONSENSUS) - offset, 1))
        for offset in (1, 0)
    )
    df = (
        examples.rows.withColumn(CONSENSUS, sorted_predictions)
        .withColumn(CONSENSUS, low / 2 + high / 2)
        .withColumn(
            DEVIATIONS, F.array(*(F.expr(e) - F.col(CONSENSUS) for e in exprs.values()))
        )
    )
    inputs = FeatureSet(
        {CONSENSUS: None, DEVIATIONS: [f"{name}_deviation" for name in exprs]}
    )
    return examples.with_rows(df).with_inputs(inputs)


def _mean_label_by_fold(examples: Examples) -> dict[int, float]:
    """Return the mean label of each fold's training rows, skipping folds that have none."""
    fold_stats = (
        examples.labels.groupBy("fold").agg(F.sum("label"), F.count("*")).collect()
    )
    means = {}
    for fold in range(examples.n_folds):
        if train_stats := [
            (total, n) for other_fold, total, n in fold_stats if other_fold != fold
        ]:
            total, n_rows = map(sum, zip(*train_stats))
            means[fold] = total / n_rows
    return means


@dataclass(frozen=True)
class ConsensusModels(FoldModels):
    """Residual models (``corrections``) on top of the median of the base predictions (``voters``).

    Rows without a finite base prediction fall back to ``mean_labels``.
    """

    voters: FeatureSet
    corrections: FoldModels
    mean_labels: dict[int, float]

    def predict(
        self, examples: Examples, keep: Sequence[str] = PREDICTION_PASSTHROUGH_COLUMNS
    ) -> DataFrame:
        required_cols = list(dict.fromkeys([*keep, "fold", CONSENSUS]))
        df = self.corrections.predict(
            _with_consensus_features(examples, self.voters), required_cols
        )
        corrected = F.col(CONSENSUS) + F.coalesce("prediction", F.lit(0.0))
        means = dict(self.mean_labels)
        prediction = F.lit(None).cast("double")
        if means:
            means[TRAIN_ONLY_FOLD] = fmean(means.values())
        for fold, mean in means.items():
            in_fold = F.coalesce("fold", F.lit(TRAIN_ONLY_FOLD)) == fold
            prediction = F.when(in_fold, F.coalesce(corrected, F.lit(mean))).otherwise(
                prediction
            )
        return df.select(*keep, prediction.alias("prediction"))

    def save(self, spark: SparkSession, path: str) -> None:
        self.corrections.save(spark, f"{path}/corrections")
        metadata = {"voters": asdict(self.voters), "mean_labels": self.mean_labels}
        storage.write_json(spark, f"{path}/consensus.json", metadata)


@dataclass(frozen=True)
class CorrectedConsensus(Learner):
    """Predicts the median of the inputs plus a residual learned by ``corrector``.

    Every input must be a prediction of the label, as in stacking without passthrough features. The
    corrector is trained on the median and each input's deviation from it. Null, NaN and infinite
    inputs are ignored. Rows with no finite input are excluded from training the corrector and are
    predicted as the mean training label.
    """

    corrector: Learner

    def settings(self) -> dict[str, Any]:
        return super().settings() | {"corrector": self.corrector.settings()}

    def fit(self, examples: Examples) -> ConsensusModels:
        return self.resume(examples, None)

    def resume(
        self, examples: Examples, checkpoint_log: CheckpointLog | None
    ) -> ConsensusModels:
        consensus_examples = _with_consensus_features(examples, examples.inputs)
        residuals_df = consensus_examples.labels.withColumn(
            "label", F.col("label") - F.col(CONSENSUS)
        )
        residual_examples = consensus_examples.with_rows(
            residuals_df.where("label IS NOT NULL")
        )
        corrections = self.corrector.resume(residual_examples, checkpoint_log)
        return ConsensusModels(
            examples.inputs, corrections, _mean_label_by_fold(examples)
        )

    def load(self, spark: SparkSession, path: str) -> ConsensusModels:
        metadata = storage.read_json(spark, f"{path}/consensus.json")
        means = {int(fold): mean for fold, mean in metadata["mean_labels"].items()}
        corrections = self.corrector.load(spark, f"{path}/corrections")
        return ConsensusModels(FeatureSet(**metadata["voters"]), corrections, means)
