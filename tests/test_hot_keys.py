"""Hot keys are split into bounded slices, and results do not depend on the slicing."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lumenfold.operators.aggregates import Aggregate, compute_group_statistics
from lumenfold.operators.history import with_history
from lumenfold.operators.joins import join_lookup
from lumenfold.operators.quantiles import Quantile, find_hot_key_brackets
from lumenfold.operators.skew import SLICE, KeySlices
from lumenfold.sources.tables import create_small_df
from tests.helpers import assert_close, assert_same_rows, to_sorted_pandas

N_ROWS = 30_000


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data with hot keys 0 (continuous), 1 (ties), 2 (half zeros), 3 (all null) and null."""
    rng = np.random.default_rng(0)
    key = np.where(rng.random(N_ROWS) < 0.4, 0, rng.integers(-1, 5, N_ROWS))
    key = np.where(key == 4, rng.integers(4, 900, N_ROWS), key)
    value = rng.lognormal(0, 3, N_ROWS) * rng.choice([-1, 1], N_ROWS)
    value = np.select(
        [key == 1, key == 2], [np.sign(value), np.maximum(value, 0)], value
    )
    data = {
        "key": pa.array(key, mask=key == -1),
        "id": rng.permutation(N_ROWS) ** 4,
        "value": pa.array(value, mask=(key == 3) | (rng.random(N_ROWS) < 0.1)),
    }
    return spark.createDataFrame(pa.table(data))


@pytest.fixture
def slices(rows, tiny_slices):
    return KeySlices.plan(rows, "key", ["id"])


def test_slices_are_small_and_contiguous(rows, slices):
    stats_df = (
        slices.assign(rows)
        .groupBy("key", SLICE)
        .agg(F.count("*"), F.min("id"), F.max("id"))
    )
    stats = to_sorted_pandas(
        stats_df.toDF("key", "slice", "n", "low", "high"), "key", "slice"
    )
    assert stats.n.sum() == N_ROWS and stats.n.max() < 64
    for _, group in stats.groupby("key", dropna=False):
        assert list(group.slice) == list(range(len(group)))
        assert all(group.high.to_numpy()[:-1] < group.low.to_numpy()[1:])
        assert len(group) == 1 or group.n.min() >= slices.shortest_slice


def test_small_tables_are_not_sliced(rows):
    assert not KeySlices.plan(rows, "key", ["id"]).any_hot


def test_history_is_the_same_with_and_without_slices(rows, slices):
    unsliced_df = with_history(rows, KeySlices("key", ("id",)), ["value"])
    assert_same_rows(with_history(rows, slices, ["value"]), unsliced_df)


def test_history_depth_must_not_exceed_min_slice_size(rows, slices):
    with pytest.raises(ValueError, match="shortest_slice=40"):
        with_history(rows, slices, ["value"], depth=40)
    longer_slices = KeySlices.plan(rows, "key", ["id"], shortest_slice=40)
    sliced_df, unsliced_df = (
        with_history(rows, plan, ["value"], depth=40).selectExpr("id", "value_lag[39]")
        for plan in (longer_slices, KeySlices("key", ("id",)))
    )
    assert_same_rows(sliced_df, unsliced_df)


def test_running_mean_counts_null_rows_in_denominator(spark):
    series = [(1, i, value) for i, value in enumerate([10.0, None, 30.0, 60.0])]
    df = create_small_df(spark, series, "key int, id int, value double")
    history_df = with_history(df, KeySlices("key", ("id",)), ["value"], depth=2)
    actual = history_df.orderBy("id").collect()
    assert [row.value_prior_mean for row in actual] == [None, 10, None, 40 / 3]
    assert [row.value_diff for row in actual[2:]] == [[None, 20], [30, None]]


QUANTILES = (0.0, 0.001, 0.25, 0.5, 0.51, 0.999, 1.0)


def test_hot_key_quantiles_are_exact(rows, slices):
    aggregates = [
        Aggregate(f"q{i}", lambda v, p=p: v.quantile(p))
        for i, p in enumerate(QUANTILES)
    ]
    actual = to_sorted_pandas(
        compute_group_statistics(rows, slices, {"value": aggregates}), "key"
    ).set_index("key")
    assert_close(
        actual,
        to_sorted_pandas(rows).groupby("key").value.quantile(QUANTILES).unstack(),
        rtol=1e-12,
    )


def test_quantile_brackets_do_not_exceed_slice_size(rows, slices):
    quantiles = [Quantile(f"q{i}", "value", p) for i, p in enumerate(QUANTILES)]
    count_exprs = (
        F.expr("count_if(value > {} AND value < {})".format(*q.bracket))
        for q in quantiles
    )
    counts_df = (
        rows.join(find_hot_key_brackets(rows, slices, quantiles), "key")
        .groupBy("key")
        .agg(*count_exprs)
    )
    assert max(max(row[1:]) for row in counts_df.collect()) <= slices.slice_rows


def test_accepts_custom_sql_aggregates_and_rejects_unknown_names(rows, slices):
    count_positive = Aggregate(
        "positive", lambda values: values.aggregate("count_if({} > 0)".format)
    )
    actual = compute_group_statistics(rows, slices, {"value": [count_positive]})
    expected = (
        rows.dropna(subset="key").groupBy("key").agg(F.expr("count_if(value > 0)"))
    )
    assert_same_rows(actual, expected.toDF("key", "value_positive"))
    with pytest.raises(ValueError, match="Unknown aggregate 'mode'"):
        compute_group_statistics(rows, slices, {"value": ["mode"]})


def test_lookup_too_large_to_broadcast_is_joined_in_slices(rows, tiny_slices):
    lookup_df = rows.where("key != 5").groupBy("key").count()
    shuffle_joined_df = join_lookup(
        rows, lookup_df, "key", ["id"], max_broadcast_rows=10
    )
    assert_same_rows(shuffle_joined_df, join_lookup(rows, lookup_df, "key", ["id"]))
    assert_same_rows(shuffle_joined_df, rows.join(lookup_df, "key", "left"))
