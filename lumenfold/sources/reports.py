"""Writers for experiment outputs: feature tables, the leaderboard and predicted prices."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lumenfold.operators.feature_set import FeatureSet
from lumenfold.schema import CSV_COLUMNS, PRICE_COL
from lumenfold.sources import storage
from lumenfold.sources.tables import with_static_overwrite, write_table

PRICE_HEADER = CSV_COLUMNS[PRICE_COL][0]


def write_small_csv(
    spark: SparkSession, path: str, header: Sequence[str], rows: Iterable[Sequence]
) -> None:
    """Write a small report, such as one row per model or trial, as a single CSV file."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([header, *rows])
    storage.write_bytes(spark, path, buffer.getvalue().encode())


def rank_models(scores: Mapping[str, float | None]) -> list[str]:
    """Return model names sorted by ascending score, then by name, with unscored models last."""
    return sorted(
        scores, key=lambda name: (scores[name] is None, scores[name] or 0.0, name)
    )


def write_score_file(
    spark: SparkSession, output_dir: str, scores: Mapping[str, float | None]
) -> None:
    """Write ``score.csv``, best model first; ``index`` is a model's position in ``scores``."""
    index_by_name = {name: i for i, name in enumerate(scores)}
    rows = ((index_by_name[name], name, scores[name]) for name in rank_models(scores))
    write_small_csv(spark, f"{output_dir}/score.csv", ("index", "name", "score"), rows)


def write_price_files(prices_df: DataFrame, output_dir: str, key_col: str) -> None:
    """Write ``key_col`` and ``predicted_price`` as CSV to ``prices``, overwriting existing output.

    The output is partitioned by ``model`` if that column exists. Rows are range-partitioned, so
    reading the files in name order returns the rows in key order.
    """
    partition_cols = ["model"] if "model" in prices_df.columns else []
    output_df = prices_df.selectExpr(
        *partition_cols, key_col, f"predicted_price AS {PRICE_HEADER}"
    )
    writer = with_static_overwrite(output_df.orderBy(*partition_cols, key_col).write)
    writer.partitionBy(partition_cols).csv(f"{output_dir}/prices", header=True)


def write_feature_tables(
    df: DataFrame,
    features: FeatureSet,
    passthrough_cols: Sequence[str],
    output_dir: str,
) -> DataFrame:
    """Save a column per feature as ``features/data_set=train`` and ``data_set=evaluation``.

    One pass writes both tables, unsorted. They are returned as read back, pooled again.
    """
    data_set_expr = "if(is_train, 'train', 'evaluation') AS data_set"
    unpacked_df = features.unpack(df, [data_set_expr, *passthrough_cols])
    return write_table(
        unpacked_df, output_dir, "features", ["data_set"], n_partitions=2
    ).drop("data_set")
