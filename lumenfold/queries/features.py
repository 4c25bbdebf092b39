"""Feature engineering jobs over the union of the training and evaluation data."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.functions import sql
from lumenfold.functions.scalars import with_area
from lumenfold.operators.aggregates import (
    Aggregate,
    GroupValues,
    compute_group_statistics,
)
from lumenfold.operators.batches import Batches
from lumenfold.operators.feature_set import FeatureSet
from lumenfold.operators.history import (
    DEFAULT_LAG_DEPTH,
    diff_feature_set,
    history_feature_set,
    lag_feature_set,
    prior_mean_feature_set,
    with_history,
)
from lumenfold.operators.imputation import Medians, approx_medians, exact_medians
from lumenfold.operators.joins import join_lookup
from lumenfold.operators.profile import profile_features
from lumenfold.operators.skew import KeySlices
from lumenfold.operators.steps import FeatureStep, apply_steps_checked
from lumenfold.plans.examples import IS_TRAIN, RAW_INPUTS
from lumenfold.operators.stored_batches import StoredBatches
from lumenfold.plans.experiment import export_features, load_delivery
from lumenfold.plans.features import (
    SATURATION,
    STANDARD_FEATURES,
    TREND,
    TREND_FEATURES,
    derive_features,
    compute_statistics,
    statistics_feature_set,
)
from lumenfold.runtime import run_concurrently, new_run_path, cleanup_shuffle_files
from lumenfold.schema import (
    FILE_ORDER,
    LIGHT_COLS,
    MEASURE_COLS,
    PLACE_COL,
    ROW_KEY,
    SENSOR_SATURATION_VALUE,
    YEAR_COL,
)
from lumenfold.sources.reports import write_feature_tables
from lumenfold.sources.tables import (
    read_train_eval,
    create_small_df,
    split_train_eval,
    get_table_path,
)


def area_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's readings with the area derived from its total and mean light."""
    return with_area(read_train_eval(spark, data_dir)).select(
        *ROW_KEY, PLACE_COL, YEAR_COL, *MEASURE_COLS
    )


def _load_with_place_slices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, KeySlices]:
    readings_df = read_train_eval(spark, data_dir)
    return readings_df, KeySlices.plan(readings_df, PLACE_COL, FILE_ORDER)


def place_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eleven statistics of light and area per place and join them to each row."""
    readings_df, slices = _load_with_place_slices(spark, data_dir)
    feature_names = statistics_feature_set("place").names
    stats_df = compute_statistics(readings_df, slices).toDF(PLACE_COL, *feature_names)
    return slices.attach(readings_df, stats_df).selectExpr(
        *ROW_KEY, PLACE_COL, *feature_names
    )


def year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eleven statistics of light and area per year and join them to each row."""
    readings_df = read_train_eval(spark, data_dir)
    feature_names = statistics_feature_set("year").names
    stats_df = compute_statistics(
        readings_df, KeySlices.plan(readings_df, YEAR_COL, FILE_ORDER)
    ).toDF(YEAR_COL, *feature_names)
    return join_lookup(readings_df, stats_df, YEAR_COL, FILE_ORDER).selectExpr(
        *ROW_KEY, YEAR_COL, *feature_names
    )


def _history_in_file_order(
    spark: SparkSession,
    data_dir: str,
    features: FeatureSet,
    depth: int = DEFAULT_LAG_DEPTH,
) -> DataFrame:
    """Return one column per history feature, ordered by offset and then by measure."""
    readings_df, slices = _load_with_place_slices(spark, data_dir)
    feature_names = [
        name for offset in range(depth) for name in features.names[offset::depth]
    ]
    history_df = with_history(
        readings_df, slices, LIGHT_COLS, depth, FeatureSet.of(*feature_names)
    )
    return history_df.selectExpr(*ROW_KEY, PLACE_COL, YEAR_COL, *feature_names)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags 1 to 21 of the light columns, partitioned by place and in file order."""
    return _history_in_file_order(spark, data_dir, lag_feature_set(LIGHT_COLS))


def diff_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between each light column and its lags 1 to 21 within a place."""
    return _history_in_file_order(spark, data_dir, diff_feature_set(LIGHT_COLS))


def prior_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean of the light columns over the preceding rows of each place."""
    return _history_in_file_order(
        spark, data_dir, prior_mean_feature_set(LIGHT_COLS), depth=1
    )


def history_features_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags, differences and running means in order of years, for files that are out of order.

    A row without a year has no position, so it neither has a history nor is part of one.
    """
    readings_df = read_train_eval(spark, data_dir).selectExpr(
        "*", f"if({YEAR_COL} IS NULL, NULL, {PLACE_COL}) AS series"
    )
    slices = KeySlices.plan(readings_df, "series", (YEAR_COL, *FILE_ORDER))
    history_df = with_history(readings_df, slices, LIGHT_COLS)
    return history_df.select(
        *ROW_KEY, PLACE_COL, YEAR_COL, *history_feature_set(LIGHT_COLS).columns
    )


def trend_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate light and area with the year per place and join the results to each row."""
    readings_df, slices = _load_with_place_slices(spark, data_dir)
    trends_df = compute_group_statistics(
        with_area(readings_df), slices, dict.fromkeys(MEASURE_COLS, [TREND])
    )
    return slices.attach(readings_df, trends_df).select(
        *ROW_KEY, PLACE_COL, *TREND_FEATURES.columns
    )


def saturation_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the saturated sensor readings per place and join the count to each row."""
    readings_df, slices = _load_with_place_slices(spark, data_dir)
    saturated_df = readings_df.where(f"mean_light = {SENSOR_SATURATION_VALUE}")
    counts_df = compute_group_statistics(
        saturated_df, slices, {"mean_light": [SATURATION]}
    )
    return slices.attach(readings_df, counts_df).selectExpr(
        *ROW_KEY, PLACE_COL, "coalesce(mean_light_saturated, 0) AS saturated_count"
    )


def _median_absolute_deviation(values: GroupValues) -> Column:
    return values.map(lambda value: F.abs(value - values.median())).median()


def custom_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two built-in and three user-defined aggregates per place and measure."""
    aggregates = {
        "n_values": "count",
        "mean_value": "mean",
        "value_range": Aggregate("span", lambda values: values.max() - values.min()),
        "iqr": Aggregate(
            "middle", lambda values: values.quantile(0.75) - values.quantile(0.25)
        ),
        "median_deviation": Aggregate("deviation", _median_absolute_deviation),
    }
    readings_df, slices = _load_with_place_slices(spark, data_dir)
    aggregates_by_measure = dict.fromkeys(MEASURE_COLS, list(aggregates.values()))
    stats_df = compute_group_statistics(
        with_area(readings_df), slices, aggregates_by_measure
    )
    aggregate_names = [
        getattr(aggregate, "name", aggregate) for aggregate in aggregates.values()
    ]
    stack_args = ", ".join(
        f"'{m}', " + ", ".join(f"{m}_{name}" for name in aggregate_names)
        for m in MEASURE_COLS
    )
    return stats_df.selectExpr(
        PLACE_COL,
        f"stack({len(MEASURE_COLS)}, {stack_args}) AS (measure, {', '.join(aggregates)})",
    ).where("n_values > 0")


def _with_year_light_share(rows: DataFrame) -> DataFrame:
    year_totals_df = rows.groupBy(YEAR_COL).agg(F.expr("sum(sum_light) AS _year_total"))
    share = F.try_divide("sum_light", "_year_total")
    joined_df = join_lookup(rows, year_totals_df, YEAR_COL, FILE_ORDER)
    return joined_df.withColumn("year_light_share", share).drop("_year_total")


def custom_feature_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the built-in area step and a custom step for each row's share of its year's light.

    If a step drops or duplicates rows, the job fails with an error naming that step.
    """
    steps = [
        FeatureStep("area", with_area),
        FeatureStep("light share", _with_year_light_share),
    ]
    features_df = apply_steps_checked(read_train_eval(spark, data_dir), steps)
    return features_df.select(*ROW_KEY, "area", "year_light_share")


def feature_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Derive all ten feature families and write the training and evaluation feature tables.

    The tables have a column per feature; the result packs each family into a fixed-length array.
    """
    output = output or new_run_path(spark, "feature_matrix")
    features = derive_features(read_train_eval(spark, data_dir))
    exported_df = export_features(features, output)
    feature_exprs = FeatureSet.of(*features.found.names).expressions()
    n_rows = features.places.n_rows
    # The result reads only the exported tables, so upstream shuffle files can be freed.
    del features
    cleanup_shuffle_files(spark, n_rows)
    return exported_df.selectExpr(
        *ROW_KEY, PLACE_COL, *STANDARD_FEATURES.built_from(feature_exprs)
    )


def feature_tables_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export feature tables from the CSV delivery and return summary statistics per feature."""
    output = output or new_run_path(spark, "feature_tables_export")
    readings_df = load_delivery(
        spark, get_table_path(data_dir, "light_csv_lines"), output
    )
    features = derive_features(readings_df)
    exported_df = export_features(features, output)
    feature_names = features.found.names
    values = F.expr(
        f"CAST(array({', '.join(map(sql.quote_identifier, feature_names))}) AS array<double>)"
    )
    stats_df = (
        exported_df.select("is_train", F.posexplode(values).alias("position", "value"))
        .groupBy("is_train", "position")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(value) AS n_filled"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
        )
    )
    names_df = F.broadcast(
        create_small_df(spark, enumerate(feature_names), "position int, feature string")
    )
    return stats_df.join(names_df, "position").select(
        "is_train", "feature", *stats_df.columns[2:]
    )


def median_impute(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing and infinite readings in both datasets with saved training medians."""
    output = output or new_run_path(spark, "median_impute")
    readings_df = read_train_eval(spark, data_dir, as_delivered=True)
    train_df, _ = split_train_eval(readings_df)
    exact_medians(Batches.of(train_df, RAW_INPUTS.columns), RAW_INPUTS).save(
        spark, output
    )
    imputed_features = RAW_INPUTS.filled(Medians.load(spark, output).fill_values)
    n_replaced_expr = " + ".join(
        f"int({sql.finite_or_null(f'double({name})')} IS NULL)"
        for name in imputed_features.names
    )
    imputed_df = imputed_features.unpack(
        readings_df, [*ROW_KEY, f"{n_replaced_expr} AS n_replaced"]
    )
    return imputed_df.select(*ROW_KEY, *imputed_features.names, "n_replaced")


def _standard_features(spark: SparkSession, data_dir: str) -> DataFrame:
    readings_df = read_train_eval(spark, data_dir)
    return (
        derive_features(readings_df).arranged_as(STANDARD_FEATURES).add_to(readings_df)
    )


def feature_fill_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feature tables imputed with exact training medians, and return those medians.

    Random forest, ridge and kernel models do not support missing values.
    """
    output = output or new_run_path(spark, "feature_fill_values")
    features_df = _standard_features(spark, data_dir)
    source_batches = Batches.of(
        features_df, [*ROW_KEY, PLACE_COL, *STANDARD_FEATURES.columns]
    )
    with closing(StoredBatches(source_batches, ROW_KEY)) as stored:
        batches = stored.batches
        medians, profiles = run_concurrently(
            spark,
            lambda: exact_medians(batches.where(IS_TRAIN), STANDARD_FEATURES),
            lambda: profile_features(batches, STANDARD_FEATURES, "is_train"),
        )
        medians.save(spark, output)
        imputed_features = STANDARD_FEATURES.filled(medians.fill_values)
        # The batches are materialized, so free upstream shuffle files before writing the tables.
        del features_df, source_batches
        cleanup_shuffle_files(
            spark, sum(profile.n_rows for profile in profiles.values())
        )
        write_feature_tables(
            batches.rows(), imputed_features, [*ROW_KEY, PLACE_COL], output
        )

    def count_missing(is_train: bool) -> Sequence[int]:
        if is_train not in profiles:
            return [0] * len(imputed_features.names)
        return (profiles[is_train].n_rows - profiles[is_train].n_filled).tolist()

    return create_small_df(
        spark,
        zip(
            imputed_features.names,
            medians.fill_values.values(),
            count_missing(True),
            count_missing(False),
        ),
        "feature string, fill_value double, n_train_missing long, n_eval_missing long",
    )


def approx_fill_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate and save all features' training medians in one pass, within 0.1% rank error."""
    output = output or new_run_path(spark, "approx_fill_values")
    readings_df = read_train_eval(spark, data_dir)
    batches = (
        derive_features(readings_df)
        .arranged_as(STANDARD_FEATURES)
        .batches(readings_df, "is_train")
    )
    medians = approx_medians(batches, STANDARD_FEATURES, rank_error=0.001)
    medians.save(spark, output)
    records = (
        (name, n, medians.fill_values[name]) for name, n in medians.n_values.items()
    )
    return create_small_df(
        spark, records, "feature string, n_values long, fill_value double"
    )


def approx_year_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly quartiles of light and area in one pass, well within 0.1% rank error."""
    return (
        with_area(read_train_eval(spark, data_dir))
        .unpivot(YEAR_COL, list(MEASURE_COLS), "measure", "value")
        .dropna()
        .groupBy(YEAR_COL, "measure")
        .agg(
            F.expr("count(*) AS n_values"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("percentile_approx(value, array(0.25D, 0.5D, 0.75D), 4000) AS q"),
        )
        .selectExpr("* EXCEPT (q)", "q[0] AS q25", "q[1] AS q50", "q[2] AS q75")
        .withColumn("iqr", F.expr("q75 - q25"))
    )
