"""Adapter that wraps ``pyspark.ml`` transformers and a regressor as a cross-validation learner."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from lumenfold.functions import sql
from lumenfold.models.base import (
    PREDICTION_PASSTHROUGH_COLUMNS,
    Examples,
    FoldModels,
    Learner,
)
from lumenfold.operators.feature_set import FeatureSet
from lumenfold.runtime import run_concurrently
from lumenfold.sources import storage


def _unpack_inputs(df: DataFrame, inputs: FeatureSet, keep: Sequence[str]) -> DataFrame:
    return inputs.unpack(
        df, [name for name in dict.fromkeys(keep) if name not in inputs.names]
    )


@dataclass(frozen=True)
class PipelineFoldModels(FoldModels):
    """One fitted ``PipelineModel`` per fold."""

    inputs: FeatureSet
    by_fold: dict[int, PipelineModel]

    def predict(
        self, examples: Examples, keep: Sequence[str] = PREDICTION_PASSTHROUGH_COLUMNS
    ) -> DataFrame:
        df = examples.with_inputs(self.inputs).wanted
        if not self.by_fold:
            return df.selectExpr(*keep, "double(NULL) AS prediction")
        df = _unpack_inputs(df, self.inputs, [*keep, "fold"])
        for fold, model in self.by_fold.items():
            existing_columns = map(sql.quote_identifier, df.columns)
            df = model.transform(df).selectExpr(
                *existing_columns, f"double(prediction) AS _by_{fold}"
            )
        fold_cases = " ".join(
            f"WHEN fold = {fold} THEN _by_{fold}" for fold in self.by_fold
        )
        mean_expr = f"({' + '.join(f'_by_{fold}' for fold in self.by_fold)}) / {len(self.by_fold)}"
        prediction_expr = (
            f"CASE {fold_cases} WHEN fold >= 0 THEN NULL ELSE {mean_expr} END"
        )
        return df.selectExpr(*keep, f"{prediction_expr} AS prediction")

    def save(self, spark: SparkSession, folder: str) -> None:
        save_tasks = (
            partial(model.save, f"{folder}/fold_{f}")
            for f, model in self.by_fold.items()
        )
        run_concurrently(spark, *save_tasks)
        metadata = {"inputs": vars(self.inputs), "folds": list(self.by_fold)}
        storage.write_json(spark, f"{folder}/stages.json", metadata)


@dataclass(frozen=True)
class PipelineLearner(Learner):
    """A pipeline of stages that trains on ``label`` and adds a ``prediction`` column.

    The stages receive one column per input feature, with fill values applied. Every stage is
    refitted for each fold.
    """

    stages: Sequence[Transformer | Estimator]

    def fit(self, examples: Examples) -> PipelineFoldModels:
        labelled_folds = {
            row.fold for row in examples.labels.select("fold").distinct().collect()
        }
        folds = [fold for fold in range(examples.n_folds) if labelled_folds - {fold}]
        train_df = _unpack_inputs(examples.training, examples.inputs, ["fold", "label"])
        pipeline = Pipeline(stages=list(self.stages))
        fit_tasks = (
            partial(pipeline.copy().fit, train_df.where(f"fold != {fold}"))
            for fold in folds
        )
        models = run_concurrently(train_df.sparkSession, *fit_tasks)
        return PipelineFoldModels(examples.inputs, dict(zip(folds, models)))

    def load(self, spark: SparkSession, folder: str) -> PipelineFoldModels:
        metadata = storage.read_json(spark, f"{folder}/stages.json")
        by_fold = {
            fold: PipelineModel.load(f"{folder}/fold_{fold}")
            for fold in metadata["folds"]
        }
        return PipelineFoldModels(FeatureSet(**metadata["inputs"]), by_fold)

    def settings(self) -> dict[str, Any]:
        stage_settings = [
            {
                "stage": type(stage).__name__,
                **{
                    p.name: repr(stage.getOrDefault(p))
                    for p in stage.params
                    if stage.isSet(p)
                },
            }
            for stage in self.stages
        ]
        return {"learner": type(self).__name__, "stages": stage_settings}
