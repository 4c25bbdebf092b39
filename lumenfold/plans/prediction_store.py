"""Average, score and stack the stored predictions of an earlier experiment."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.functions import sql
from lumenfold.functions.scalars import (
    clip_prediction,
    price_to_label,
    prediction_to_price,
)
from lumenfold.schema import PLACE_COL, PRICE_COL, YEAR_COL
from lumenfold.sources.reports import rank_models
from lumenfold.sources.tables import create_small_df

# Default limit on the number of models pivoted into columns of one table.
MAX_MODEL_COLUMNS = 1_000

RMSE_SQL = "sqrt(avg(error * error))"


def deduplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Replace non-finite predictions with null and drop duplicate rows."""
    finite_expr = f"{sql.finite_or_null('prediction')} AS prediction"
    return predictions.selectExpr(
        "model", "row_id", "replica", "fold", finite_expr
    ).distinct()


def average_predictions(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_predictions`` and their mean ``value`` per model, row and ``group_cols``."""
    return (
        deduplicate_predictions(predictions)
        .groupBy("model", "row_id", *group_cols)
        .agg(
            F.expr("count(prediction) AS n_predictions"),
            F.expr("avg(prediction) AS value"),
        )
    )


def sum_squared_errors(errors_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the count ``n`` and squared error sum ``squares`` per model and ``group_cols``."""
    agg_exprs = F.expr("count(*) AS n"), F.expr("sum(error * error) AS squares")
    return errors_df.groupBy("model", *group_cols).agg(*agg_exprs)


@dataclass(frozen=True)
class Leaderboard:
    """The scored row count and RMSE of each model, ordered by model name."""

    n_scored: dict[str, int]
    scores: dict[str, float]

    @classmethod
    def of(cls, error_sums_df: DataFrame) -> Leaderboard:
        """Build a leaderboard from the output of :func:`sum_squared_errors`."""
        agg_exprs = F.expr("sum(n) AS n"), F.expr(
            "sqrt(sum(squares) / sum(n)) AS score"
        )
        rows = (
            error_sums_df.groupBy("model")
            .agg(*agg_exprs)
            .coalesce(1)
            .orderBy("model")
            .collect()
        )
        return cls(
            {row.model: row.n for row in rows}, {row.model: row.score for row in rows}
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the ranking as a DataFrame, best model first."""
        rows = (
            (model, self.n_scored[model], self.scores[model], rank)
            for rank, model in enumerate(rank_models(self.scores), start=1)
        )
        schema = "model string, n_scored long, score double, score_rank int"
        return create_small_df(spark, rows, schema)


def column_names(
    models: Sequence[str], taken: Sequence[str], max_columns: int = MAX_MODEL_COLUMNS
) -> dict[str, str]:
    """Map each model to a unique column name, sanitizing names that are unsafe or in ``taken``."""
    if len(models) > max_columns:
        raise ValueError(f"{len(models)} models are more than {max_columns} columns.")
    safe_names = {
        m for m in models if re.fullmatch(r"[a-z][a-z0-9_]*", m) and m not in taken
    }
    used_names = {*taken, *safe_names}
    column_by_model = {}
    for model in models:
        name = model
        if model not in safe_names:
            name = "model_" + re.sub(r"[^a-z0-9]", "_", model.lower())
            while name in used_names:
                name += "_"
            used_names.add(name)
        column_by_model[model] = name
    return column_by_model


@dataclass(frozen=True)
class PredictionStore:
    """An experiment's input ``rows`` and its ``predictions`` per model, fold and seed.

    A model's ``value`` for a row is the mean of its deduplicated, finite predictions for that row.
    """

    rows: DataFrame
    predictions: DataFrame

    @property
    def scored_rows(self) -> DataFrame:
        """The training rows that have a valid price, with their ``label``."""
        labelled_df = self.rows.where("row_kind = 'train'").withColumn(
            "label", price_to_label(PRICE_COL)
        )
        return labelled_df.where("label IS NOT NULL")

    @property
    def evaluation_rows(self) -> DataFrame:
        """The rows to predict prices for."""
        return self.rows.where("row_kind = 'eval'")

    def models(self) -> list[str]:
        """Return the sorted names of all models in the store."""
        models_df = self.predictions.select("model").distinct()
        return [row.model for row in models_df.orderBy("model").collect()]

    def errors(self, *group_cols: str) -> DataFrame:
        """Compute the ``error`` per scored row, model and ``group_cols``, where a value exists."""
        finite_df = self.predictions.where(
            f"{sql.finite_or_null('prediction')} IS NOT NULL"
        )
        averages_df = average_predictions(finite_df, *group_cols)
        return averages_df.join(self.scored_rows, "row_id").withColumn(
            "error", F.expr("value - label")
        )

    def leaderboard(self) -> Leaderboard:
        """Score the models by out-of-fold RMSE."""
        return Leaderboard.of(sum_squared_errors(self.errors()))

    def prices(self) -> DataFrame:
        """Return the predicted price per model and evaluation row, or null if there is none."""
        model_col = F.explode(F.lit(self.models()).cast("array<string>"))
        model_rows_df = self.evaluation_rows.select(
            model_col.alias("model"), "row_id", PLACE_COL, YEAR_COL
        )
        averages_df = average_predictions(self.predictions)
        return model_rows_df.join(averages_df, ["model", "row_id"], "left").select(
            *model_rows_df.columns,
            F.expr("coalesce(n_predictions, 0) AS n_predictions"),
            prediction_to_price("value").alias("predicted_price"),
        )

    def pseudo_labels(self) -> DataFrame:
        """Return the evaluation rows predicted by the best model, with price and pseudo-label."""
        best_models = rank_models(self.leaderboard().scores)[:1]
        averages_df = average_predictions(
            self.predictions.where(F.col("model").isin(best_models))
        )
        return self.evaluation_rows.join(
            averages_df.where("value IS NOT NULL"), "row_id"
        ).withColumns(
            {
                "predicted_price": prediction_to_price("value"),
                "pseudo_label": clip_prediction("value"),
            }
        )

    def side_by_side(self, column_by_model: Mapping[str, str]) -> DataFrame:
        """Pivot mean predictions to one row per ``row_id``, with a column per given model."""
        model = F.col("model")
        prediction = F.col("prediction")
        agg_exprs = [
            F.avg(F.when(model == name, prediction)) for name in column_by_model
        ]
        grouped = deduplicate_predictions(self.predictions).groupBy("row_id")
        return (
            grouped.agg(F.count("*"), *agg_exprs)
            .toDF("row_id", "_n", *column_by_model.values())
            .drop("_n")
        )

    def stacking_rows(self, column_by_model: Mapping[str, str]) -> DataFrame:
        """Return training and evaluation rows with ``is_train``, ``label`` and model columns."""
        is_train = F.expr("row_kind = 'train'")
        df = self.rows.where("row_kind IN ('train', 'eval')").withColumns(
            {"is_train": is_train, "label": F.when(is_train, price_to_label(PRICE_COL))}
        )
        return df.join(self.side_by_side(column_by_model), "row_id", "left")

    def error_correlations(self) -> DataFrame:
        """Compute the error correlation of each pair of models over the rows both scored.

        Each row's errors are collected into an array and exploded into pairs that feed directly
        into partial aggregation. The query plan is therefore the same for any number of models,
        and the pairs are never shuffled.
        """
        sorted_errors = F.array_sort(F.collect_list(F.struct("model", "error"))).alias(
            "errors"
        )
        return (
            self.errors()
            .groupBy("row_id")
            .agg(sorted_errors)
            .selectExpr("errors", "posexplode(errors) AS (place, a)")
            .selectExpr("a", "explode(slice(errors, place + 2, size(errors))) AS b")
            .groupBy(F.expr("a.model AS model_a"), F.expr("b.model AS model_b"))
            .agg(
                F.expr("count(*) AS n_rows"),
                F.expr(f"{sql.correlation('a.error', 'b.error')} AS correlation"),
            )
        )
