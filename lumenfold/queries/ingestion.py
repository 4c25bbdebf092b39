"""Jobs that ingest, validate and store the raw readings."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.functions import sql
from lumenfold.functions.scalars import (
    AREA_SMOOTHING,
    price_to_label,
    prediction_to_price,
    invalid_price_reason,
)
from lumenfold.operators.narrowing import ColumnRange, downcast_columns, profile_ranges
from lumenfold.operators.skew import KeySlices
from lumenfold.operators.validation import count_key_violations
from lumenfold.runtime import run_concurrently, new_run_path
from lumenfold.schema import (
    EVALUATION_FOLDER,
    FILE_ORDER,
    PLACE_COL,
    PRICE_COL,
    TRAIN_FOLDER,
    YEAR_COL,
)
from lumenfold.sources import storage
from lumenfold.sources.csv_parsing import infer_column_types
from lumenfold.sources.ingest import (
    DataSetCatalog,
    ParsedDelivery,
    read_csv_folder,
    write_csv_folder,
)
from lumenfold.sources.reports import write_small_csv
from lumenfold.sources.tables import (
    union_train_eval,
    read_train_eval,
    read_table,
    create_small_df,
    get_table_path,
    write_table,
)


def csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV delivery into one typed table, parsing each file with its own header.

    Malformed lines are quarantined and never fail the job.
    """
    output = output or new_run_path(spark, "csv_ingest")
    delivery = ParsedDelivery(read_table(spark, data_dir, "light_csv_lines"))
    return delivery.write(output)


def csv_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return rejected lines with their location and reason, for the provider to fix."""
    output = output or new_run_path(spark, "csv_quarantine")
    delivery = ParsedDelivery(read_table(spark, data_dir, "light_csv_lines"))
    return write_table(delivery.rejected, output, "quarantine")


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all its values, for deliveries without a schema."""
    return infer_column_types(read_table(spark, data_dir, "light_csv_lines"))


def csv_source_union(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export both datasets as CSV folders, read them back and union them by column name."""
    output = output or new_run_path(spark, "csv_source_union")

    def round_trip_csv(table: str, folder: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        write_csv_folder(df, output, folder)
        return read_csv_folder(spark, output, folder, df.schema)

    train_df, eval_df = run_concurrently(
        spark,
        partial(round_trip_csv, "light_train", TRAIN_FOLDER),
        partial(round_trip_csv, "light_eval", EVALUATION_FOLDER),
    )
    return union_train_eval(train_df, eval_df)


def named_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and summarize datasets by name; aliases of the same dataset share a single load."""
    catalog = DataSetCatalog(spark, get_table_path(data_dir, "light_csv_lines"))

    def summarize_dataset(name: str) -> DataFrame:
        return catalog.load(name).selectExpr(
            f"'{name}' AS requested_name",
            f"'{catalog.resolve(name)}' AS folder",
            "count(*) AS n_rows",
            f"count(DISTINCT {PLACE_COL}) AS n_places",
            f"min({YEAR_COL}) AS first_year",
            f"max({YEAR_COL}) AS last_year",
        )

    return reduce(
        DataFrame.union, map(summarize_dataset, ("train", "train.csv", "evaluation"))
    )


def panel_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per dataset, the rows that violate the constraints features and folds rely on.

    The constraints are non-null keys and measures, a nonzero area divisor, one row per place and
    year, ascending years in file order, no place shared between datasets, and valid prices.
    """
    readings_df = read_train_eval(spark, data_dir)
    row_violations_df = readings_df.groupBy("is_train").agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"count_if({PLACE_COL} IS NULL OR {YEAR_COL} IS NULL) AS n_null_key"),
        F.expr(
            "count_if(mean_light IS NULL OR sum_light IS NULL) AS n_missing_measure"
        ),
        F.expr(
            f"count_if(mean_light + {sql.double_literal(AREA_SMOOTHING)} = 0) AS n_zero_divisor"
        ),
        F.count_if(price_to_label(PRICE_COL).isNull()).alias("n_bad_price"),
    )
    slices = KeySlices.plan(readings_df, PLACE_COL, FILE_ORDER)
    key_violations_df = count_key_violations(readings_df, slices, YEAR_COL, "row_id")
    count_cols = [*row_violations_df.columns[1:-1], *key_violations_df.columns[1:]]
    return (
        create_small_df(spark, [[True], [False]], "is_train boolean")
        .join(row_violations_df, "is_train", "left")
        .join(key_violations_df, "is_train", "left")
        .fillna(0)
        .selectExpr(
            "is_train", *count_cols, "if(is_train, n_bad_price, NULL) AS n_bad_price"
        )
    )


def narrow_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both datasets downcast to the narrowest types that fit, and return those types.

    Table sizes before and after downcasting are written to ``sizes.csv``.
    """
    output = output or new_run_path(spark, "narrow_types")
    tables = ("light_train", "light_eval")

    def downcast_table(table: str) -> list[ColumnRange]:
        df = read_table(spark, data_dir, table)
        ranges = profile_ranges(df)
        write_table(downcast_columns(df, ranges), output, table)
        return ranges

    def as_double(value: float | None) -> float | None:
        return None if value is None else float(value)

    profiles = run_concurrently(
        spark, *(partial(downcast_table, table) for table in tables)
    )
    get_size = partial(storage.get_size_in_bytes, spark)
    sizes = [
        (t, get_size(get_table_path(data_dir, t)), get_size(f"{output}/{t}"))
        for t in tables
    ]
    write_small_csv(
        spark, f"{output}/sizes.csv", ("table", "bytes_before", "bytes_after"), sizes
    )
    return create_small_df(
        spark,
        (
            (table, c.name, as_double(c.low), as_double(c.high), c.old_type, c.new_type)
            for table, ranges in zip(tables, profiles)
            for c in ranges
        ),
        "table_name string, column_name string, min_value double, max_value double,"
        " old_type string, new_type string",
    )


def log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each price to a log-scale label and back, with a reject reason if it is invalid."""
    labelled_df = read_table(spark, data_dir, "light_train").withColumn(
        "label", price_to_label(PRICE_COL)
    )
    return labelled_df.select(
        "row_id",
        "label",
        prediction_to_price("label").alias("restored_price"),
        invalid_price_reason(PRICE_COL).alias("reject_reason"),
    )
