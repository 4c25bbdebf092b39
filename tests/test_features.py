"""Test the full feature matrix and its imputation values against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumenfold.operators.history import HistoryFeatures
from lumenfold.operators.steps import FeatureStep, RowCountError, apply_steps_checked
from lumenfold.plans.features import STANDARD_FEATURES, FeatureState, derive_features
from lumenfold.queries import features, ingestion_sql
from lumenfold.sources.tables import read_train_eval
from tests import brute_force
from tests.helpers import (
    assert_close,
    to_pandas_in_file_order,
    get_physical_plan,
    run_sql,
    to_sorted_pandas,
)


@pytest.fixture(scope="module")
def rows(awkward_dir):
    return brute_force.load_raw_rows(awkward_dir)


@pytest.fixture(scope="module")
def expected(rows):
    return brute_force.build_feature_table(rows)


@pytest.fixture(scope="module")
def standard(expected):
    return expected.reindex(columns=STANDARD_FEATURES.names)


def test_matrix_has_338_features_matching_reference(
    spark, awkward_dir, tiny_slices, standard
):
    packed_df = features.feature_matrix(spark, awkward_dir)
    actual = to_pandas_in_file_order(packed_df)
    unpacked = np.column_stack(
        [
            np.array(actual[column].tolist(), float)
            for column in STANDARD_FEATURES.columns
        ]
    )
    assert unpacked.shape[1] == 338
    assert_close(unpacked, standard)


def test_export_reports_summary_statistics_of_saved_features(spark, awkward_dir):
    csv_rows = to_sorted_pandas(run_sql(ingestion_sql.TYPED_CSV_ROWS, awkward_dir))
    csv_rows = csv_rows.sort_values(
        ["is_train", "line_id"], ascending=[False, True], ignore_index=True
    )
    feature_table = brute_force.build_feature_table(csv_rows)
    report = to_sorted_pandas(features.feature_tables_export(spark, awkward_dir))
    for is_train, split_report in report.groupby("is_train"):
        assert sorted(split_report.feature) == sorted(feature_table)
        # With so few places, trailing principal components have zero variance and arbitrary directions.
        split_report = split_report[
            ~split_report.feature.str.contains("_pc_0(?:1|2|3|4)")
        ]
        values = feature_table.loc[csv_rows.is_train == is_train, split_report.feature]
        assert set(split_report.n_rows) == {len(values)}
        expected_stats = values.agg(["count", "min", "max"]).T
        assert_close(
            split_report[["n_filled", "min_value", "max_value"]], expected_stats
        )


def test_fill_values_are_exact_training_medians(spark, awkward_dir, rows, standard):
    actual = to_sorted_pandas(
        features.feature_fill_values(spark, awkward_dir)
    ).set_index("feature")
    actual = actual.loc[standard.columns]
    assert_close(
        actual.fill_value, brute_force.compute_medians(standard[rows.is_train])
    )
    assert_close(actual.n_train_missing, standard[rows.is_train].isna().sum())
    assert_close(actual.n_eval_missing, standard[~rows.is_train].isna().sum())


def assert_approx_quantile(estimate, values, quantile):
    sorted_values, n = np.sort(values), len(values)
    ranks = math.floor((quantile - 0.001) * n), math.ceil((quantile + 0.001) * n) + 1
    low, high = (sorted_values[min(max(rank, 1), n) - 1] for rank in ranks)
    tolerance = 1e-9 + 1e-9 * abs(estimate)
    assert low - tolerance <= estimate <= high + tolerance


def test_approx_fill_values_are_close_to_training_medians(
    spark, awkward_dir, rows, standard
):
    actual = features.approx_fill_values(spark, awkward_dir).collect()
    assert [row.feature for row in actual] == list(standard)
    for row in actual:
        values = standard.loc[rows.is_train, row.feature].dropna()
        assert row.n_values == len(values)
        assert_approx_quantile(row.fill_value, values, 0.5)


def test_approx_year_quartiles_are_within_rank_tolerance(spark, awkward_dir, rows):
    melted = (
        brute_force.add_area(rows).melt("obs_year", brute_force.MEASURE_COLS).dropna()
    )
    groups = dict(list(melted.groupby(["obs_year", "variable"]).value))
    actual = features.approx_year_quartiles(spark, awkward_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        values = groups[row.obs_year, row.measure]
        assert row[2:5] == (len(values), values.min(), values.max())
        assert row.iqr == row.q75 - row.q25
        for percentile in (25, 50, 75):
            assert_approx_quantile(row[f"q{percentile}"], values, percentile / 100)


def test_wide_rows_are_never_shuffled(spark, awkward_dir, tiny_slices):
    readings = read_train_eval(spark, awkward_dir)
    plan = get_physical_plan(derive_features(readings).add_to(readings))
    post_window_plan = plan[: plan.index("Window")]
    assert "Exchange" not in post_window_plan
    assert (
        post_window_plan.count("BroadcastHashJoin") == 1
    ), "only the years are broadcast"
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_custom_step_adds_feature(spark, sample_dir):
    readings = read_train_eval(spark, sample_dir)
    is_dark = F.expr("int(mean_light = 0)")
    step = FeatureStep("darkness", lambda rows: rows.withColumn("is_dark", is_dark))
    derived = derive_features(readings, own_steps=[step])
    assert derived.found.names[-1] == "is_dark"
    assert "is_dark" in derived.add_to(readings).columns


def test_row_count_error_names_step_even_if_next_step_restores_count(spark):
    steps = [
        FeatureStep(
            "harmless", lambda rows: rows.withColumn("twice", F.expr("2 * id"))
        ),
        FeatureStep("halving", lambda rows: rows.where("id < 5")),
        FeatureStep("doubling", lambda rows: rows.union(rows)),
    ]
    with pytest.raises(RowCountError, match="'halving' turned 10 rows into 5"):
        apply_steps_checked(spark.range(10), steps)


def test_row_count_error_names_feature_group_that_duplicates_rows(spark, sample_dir):
    readings = read_train_eval(spark, sample_dir)
    state = derive_features(readings).state
    duplicated_state = FeatureState(
        state.year_statistics.union(state.year_statistics), state.embedding
    )
    with pytest.raises(RowCountError, match="year statistics"):
        derive_features(readings, state=duplicated_state)


def test_row_count_error_names_feature_group_that_drops_rows(
    spark, sample_dir, monkeypatch
):
    add_to = HistoryFeatures.add_to
    monkeypatch.setattr(
        HistoryFeatures, "add_to", lambda *args: add_to(*args).where("is_train")
    )
    with pytest.raises(RowCountError, match="lags, differences and running means"):
        features.feature_matrix(spark, sample_dir)


def test_empty_input_returns_empty_matrix_and_zero_fill_values(spark, empty_dir):
    assert features.feature_matrix(spark, empty_dir).count() == 0
    fill_values = features.feature_fill_values(spark, empty_dir).collect()
    assert len(fill_values) == 338 and {row[1:] for row in fill_values} == {(0.0, 0, 0)}
