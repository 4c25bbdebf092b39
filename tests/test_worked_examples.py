"""Test job results and output files on small synthetic datasets with hand-computed expectations."""

import json
import math

import pandas as pd
import pyarrow as pa
import pytest

from lumenfold.plans.prediction_store import PredictionStore, column_names
from lumenfold.queries import embeddings, ensembles, features, ingestion
from tests import awkward_tables
from tests.helpers import (
    assert_close,
    assert_same_rows,
    get_physical_plan,
    to_sorted_pandas,
)

SCHEMAS = {name: table.schema for name, table in awkward_tables.build_tables().items()}


def create_data_dir(data_dir, **table_data):
    """Write tables from ``(columns, rows)`` pairs; omitted columns are null and tables empty."""
    tables = {}
    for name, schema in SCHEMAS.items():
        columns, rows = table_data.get(name, ("", []))
        tables[name] = pa.Table.from_pylist(
            [dict(zip(columns.split(), r)) for r in rows], schema
        )
    return awkward_tables.write(data_dir, tables)


def assert_result(actual, columns, rows):
    expected = pa.Table.from_pylist([dict(zip(columns.split(), row)) for row in rows])
    assert_same_rows(actual.select(columns.split()), expected)


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    """Create a store with labels 1, 2, 3 and seed-averaged errors 1, -1, 0 (a) and -2, 2, 0 (b)."""
    rows = [(i, "train", i % 2, 2020, math.expm1(i)) for i in (1, 2, 3)]
    rows += [(4, "eval", None, 2020, None), (5, "pseudo", -1, 2020, 9.0)]
    predictions = [(1, "a", 0, 1, 1.0), (1, "a", 1, 1, 3.0), (1, "a", 1, 1, 3.0)]
    predictions += [(2, "a", 0, 0, 1.0), (2, "a", 1, 0, math.nan), (3, "a", 0, 1, 3.0)]
    predictions += [(1, "b", 0, 1, -1.0), (2, "b", 0, 0, 4.0), (3, "b", 0, 1, 3.0)]
    predictions += [(4, "a", 0, 0, 1.0), (4, "a", 0, 1, 2.0)]
    return create_data_dir(
        tmp_path_factory.mktemp("store"),
        stored_rows=("row_id row_kind fold obs_year land_price", rows),
        stored_predictions=("row_id model replica fold prediction", predictions),
    )


def test_seed_average_deduplicates_and_skips_nan(spark, store):
    actual = ensembles.seed_average(spark, store).where("model = 'a' AND row_id < 3")
    assert_result(actual, "row_id n_replicas prediction", [(1, 2, 2.0), (2, 1, 1.0)])


def test_leaderboards(spark, store, tmp_path):
    a, b = math.sqrt(2 / 3), math.sqrt(8 / 3)
    leaderboard = ensembles.leaderboard(spark, store, str(tmp_path))
    assert_result(
        leaderboard, "model n_scored score score_rank", [("a", 3, a, 1), ("b", 3, b, 2)]
    )
    assert_close(
        pd.read_csv(tmp_path / "score.csv")[["index", "score"]], [[0, a], [1, b]]
    )
    assert_result(
        ensembles.seed_leaderboard(spark, store),
        "model replica n_scored replica_score model_score",
        [("a", 0, 3, math.sqrt(1 / 3), a), ("a", 1, 1, 2.0, a), ("b", 0, 3, b, b)],
    )


def test_error_breakdown_by_fold_and_model_error_correlation(spark, store):
    odd_fold = ensembles.error_breakdown(spark, store).where("slice_value = 1")
    expected = [("a", math.sqrt(0.5), 0.5, 1), ("b", math.sqrt(2), -1.0, 2)]
    assert_result(odd_fold, "model score bias score_rank", expected)
    correlations = ensembles.model_error_correlation(spark, store)
    assert_result(
        correlations, "model_a model_b n_rows correlation", [("a", "b", 3, -1.0)]
    )


def test_best_model_pseudo_labels_replace_existing_pseudo_labels(spark, store):
    labels = ensembles.winner_pseudo_labels(spark, store)
    assert_result(labels, "row_id model predicted_price", [(4, "a", math.expm1(1.5))])
    expected = [(1, 1, 1.0), (2, 0, 2.0), (3, 1, 3.0), (4, -1, 1.5)]
    assert_result(
        ensembles.pseudo_label_merge(spark, store), "row_id fold label", expected
    )


def test_many_models_are_ranked_and_correlation_plan_size_is_constant(spark, store):
    def build_store(n_models):
        columns = "1L AS row_id", "string(id) AS model", "0 AS replica", "1 AS fold"
        predictions = spark.range(n_models).selectExpr(
            *columns, "1D + id AS prediction"
        )
        return PredictionStore(ensembles.read_store(spark, store).rows, predictions)

    leaderboard = to_sorted_pandas(
        build_store(1001).leaderboard().table(spark), "score_rank"
    )
    assert list(leaderboard.model) == list(map(str, range(1001)))
    with pytest.raises(ValueError, match="more than 1000 columns"):
        column_names(list(leaderboard.model), taken=[])
    small, large = (build_store(n).error_correlations() for n in (6, 60))
    for token in ("\n", "covar_pop"):
        assert (
            get_physical_plan(small).count(token)
            == get_physical_plan(large).count(token)
            > 0
        )
    assert large.count() == 60 * 59 / 2


@pytest.fixture(scope="module")
def panel(tmp_path_factory):
    train = [(1, 7, 2002, 1.0, 5.0, 0.0), (2, 7, 2001, 2.0, 5.0, math.e - 1)]
    train += [(3, 7, 2001, 9.0, None, -1.0), (4, None, 2001, -0.001, 5.0, None)]
    day = pd.Timestamp("2024-01-01")
    updates = [(1, day + pd.Timedelta(days=1), 7, 2002, 3.0), (2, day, 7, 2002, 4.0)]
    updates += [
        (3, day, 8, 2002, 5.0),
        (4, day, 8, 2002, math.inf),
        (5, day, 8, None, 6.0),
    ]
    return create_data_dir(
        tmp_path_factory.mktemp("panel"),
        light_train=("row_id place_id obs_year mean_light sum_light land_price", train),
        light_updates=("update_id issued_at place_id obs_year mean_light", updates),
    )


def test_log_target_panel_validation_and_custom_aggregate(spark, panel):
    labels = ingestion.log_target(spark, panel).selectExpr(
        "*", "reject_reason IS NULL AS usable"
    )
    expected = [(1, 0.0, True), (2, 1.0, True), (3, None, False), (4, None, False)]
    assert_result(labels, "row_id label usable", expected)
    assert_result(
        ingestion.panel_validation(spark, panel),
        "is_train n_rows n_null_key n_missing_measure n_zero_divisor n_bad_price",
        [(True, 4, 1, 1, 1, 2), (False, 0, 0, 0, 0, None)],
    )
    assert_result(
        features.custom_aggregate(spark, panel).where("measure = 'mean_light'"),
        "place_id n_values mean_value value_range iqr median_deviation",
        [(7, 3, 4.0, 8.0, 4.0, 1.0)],
    )


def test_csv_quarantine_and_schema_inference(spark, tmp_path):
    raw_lines = ["PlaceID,MeanLight,Note", "1,2,x", "2,2.5,NA", "", "three,1,y"]
    rows = [(i, "train.csv", 1, i, text) for i, text in enumerate(raw_lines, start=1)]
    data_dir = create_data_dir(
        tmp_path, light_csv_lines=("line_id folder file_id line_no line_text", rows)
    )
    assert_result(
        ingestion.csv_quarantine(spark, data_dir),
        "line_no line_text",
        [(5, "three,1,y")],
    )
    types = [("PlaceID", "string"), ("MeanLight", "double"), ("Note", "string")]
    assert_result(
        ingestion.csv_schema_inference(spark, data_dir),
        "column_name inferred_type",
        types,
    )


def test_extreme_value_is_standardized_without_overflow(spark, tmp_path):
    rows = [
        (i, i, 2001, 1.0, light) for i, light in enumerate([1e200, 1.0, 2.0, 3.0, 4.0])
    ]
    data_dir = create_data_dir(
        tmp_path, light_train=("row_id place_id obs_year mean_light sum_light", rows)
    )
    z = to_sorted_pandas(embeddings.standardize_pivot(spark, data_dir), "place_id")
    scores = to_sorted_pandas(embeddings.pca_scores(spark, data_dir), "place_id")
    for actual in (
        z.z_score[z.measure == "area"],
        scores.score[scores.block == "sum_light"],
    ):
        assert_close(actual, [2, -0.5, -0.5, -0.5, -0.5])


def test_sizes_trials_and_settings_are_written(spark, awkward_dir, tmp_path):
    ingestion.narrow_types(spark, awkward_dir, str(tmp_path))
    sizes = pd.read_csv(tmp_path / "sizes.csv", index_col="table")
    for name in ("light_train", "light_eval"):
        bytes_written = sum(
            file.stat().st_size for file in (tmp_path / name).glob("*.parquet")
        )
        assert sizes.bytes_after[name] == bytes_written and sizes.bytes_before[name] > 0

    alpha = ensembles.stacked_ridge(spark, awkward_dir, str(tmp_path)).first().alpha
    trials = pd.read_csv(tmp_path / "trials.csv", float_precision="round_trip")
    assert (
        list(trials.trial) == list(range(50))
        and trials.alpha[trials.score.idxmin()] == alpha
    )
    settings = json.loads((tmp_path / "settings.json").read_text())
    assert settings == {"learner": "Ridge", "alphas": list(trials.alpha)}
