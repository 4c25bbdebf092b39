"""Incremental leaderboard updates from a stream of model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lumenfold.functions import sql
from lumenfold.plans.prediction_store import (
    Leaderboard,
    PredictionStore,
    sum_squared_errors,
)
from lumenfold.runtime import materialize
from lumenfold.sources.keyed_table import SHARE, KeyedTable
from lumenfold.sources.reports import write_score_file
from lumenfold.streaming.micro_batches import start_stream

_ERRORS_KEY = ["row_id", "model"]


def _get_errors_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/errors", _ERRORS_KEY)


def read_leaderboard(spark: SparkSession, output_dir: str) -> Leaderboard:
    """Return the leaderboard as of the last batch processed by :func:`start_leaderboard_stream`."""
    error_sums = _get_errors_table(spark, output_dir).summary("sums")
    return (
        Leaderboard.of(error_sums.read())
        if error_sums.exists()
        else Leaderboard({}, {})
    )


def start_leaderboard_stream(
    store: PredictionStore, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that rewrites ``score.csv`` after each micro-batch of ``store.predictions``.

    The only state is a table of the distinct predictions and the error per model and scored row.
    Each micro-batch upserts the affected rows and recomputes the error sums of their buckets.
    """
    spark = store.rows.sparkSession
    errors_table = _get_errors_table(spark, output_dir)
    mean_expr = (
        "aggregate(fits, 0D, (total, fit) -> total + fit.prediction) / size(fits)"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        fits_agg = F.expr("collect_set(struct(replica, fold, prediction)) AS fits")
        incoming_df = materialize(batch_df.groupBy(*_ERRORS_KEY).agg(fits_agg))
        min_row_id, max_row_id = incoming_df.selectExpr(
            "min(row_id)", "max(row_id)"
        ).first()
        labels_df = store.scored_rows.where(
            F.col("row_id").between(min_row_id, max_row_id)
        )
        updates_df = incoming_df.join(labels_df.select("row_id", "label"), "row_id")
        if errors_table.exists():
            existing_df = errors_table.read(incoming_df.select(_ERRORS_KEY)).selectExpr(
                *_ERRORS_KEY, "fits AS held"
            )
            merged_fits = F.coalesce(F.array_union("held", "fits"), "fits")
            updates_df = updates_df.join(existing_df, _ERRORS_KEY, "left").withColumn(
                "fits", merged_fits
            )
        upserted = errors_table.upsert(
            updates_df.selectExpr(*_ERRORS_KEY, "fits", f"{mean_expr} - label AS error")
        )
        error_sums_df = errors_table.renew_summary(
            "sums", lambda df: sum_squared_errors(df, SHARE), upserted
        )
        write_score_file(spark, output_dir, Leaderboard.of(error_sums_df).scores)

    valid_df = store.predictions.where(
        f"{sql.finite_or_null('prediction')} IS NOT NULL"
    )
    return start_stream(valid_df, process_batch, output_dir, trigger_interval)
