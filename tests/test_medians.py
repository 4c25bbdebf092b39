"""The rank sketch stays within its error bound, and the medians built on it are exact."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lumenfold.operators.batches import Batches
from lumenfold.operators.feature_set import FeatureSet
from lumenfold.operators.imputation import Medians, approx_medians, exact_medians
from lumenfold.operators.moments import Moments
from lumenfold.operators.sketch import RankSketch
from lumenfold.sources.tables import create_small_df
from tests.helpers import assert_close

INF, NAN = float("inf"), float("nan")

chunks = st.lists(
    st.lists(
        st.sampled_from([0.0, 1.0, NAN]) | st.floats(-9, 9), min_size=1, max_size=60
    ),
    min_size=1,
    max_size=6,
)


@given(chunks, st.integers(1, 16))
@settings(deadline=None, database=None)
def test_merged_sketches_stay_within_error_bound(parts, size):
    sketch = RankSketch.merge(
        [RankSketch.of(np.array(part)[:, None], size) for part in parts]
    )
    values = np.concatenate(parts)
    assert sketch.count[0] == np.count_nonzero(~np.isnan(values))
    for bound in values:
        for compare in (np.less, np.less_equal):
            estimate = compare(sketch.points[0], bound).sum() * sketch.spacing[0]
            assert (
                abs(estimate - compare(values, bound).sum()) <= sketch.error[0] + 1e-9
            )


def test_merged_moments_are_numerically_stable_for_large_means():
    matrix = np.random.default_rng(0).normal([1e9, 0, 0.1], [1, 1, 0], (1000, 3))
    merged = Moments.merge([Moments.of(part) for part in np.array_split(matrix, 7)])
    assert_close(merged.scatter / merged.count, np.cov(matrix.T, ddof=0), atol=1e-6)
    assert merged.deviation[2] == 0


@pytest.mark.parametrize(
    ("values", "fill"),
    [
        ([1.0, 3.0, INF, None, NAN], 3.0),
        ([1.0, 2.0], 1.5),
        ([1.0, INF], 0.0),
        ([-INF, INF], 0.0),
        ([-INF, -INF, 5.0], 0.0),
        ([-INF, 4.0, INF], 4.0),
        ([None, NAN], 0.0),
        ([], 0.0),
    ],
)
def test_median_counts_infinities_but_fill_value_is_finite(spark, values, fill):
    batches = Batches.of(
        create_small_df(spark, [[value] for value in values], "x double"), ["x"]
    )
    assert exact_medians(batches, FeatureSet.of("x")).fill_values == {"x": fill}


@pytest.fixture(scope="module")
def columns():
    rng, n = np.random.default_rng(0), 60_001
    return {
        "skewed": rng.lognormal(0, 4, n),
        "sorted": np.arange(n, dtype=float),
        "two_values": np.where(np.arange(n) == 0, NAN, np.arange(n) % 2),
        "half_zero": np.maximum(rng.normal(size=n), 0),
        "sparse": np.where(rng.random(n) < 0.001, rng.normal(size=n), NAN),
    }


@pytest.mark.parametrize("max_fetched", [1, 1_000_000])
def test_medians_are_exact_regardless_of_fetch_limit(
    spark, columns, max_fetched, tmp_path
):
    batches = Batches.of(spark.createDataFrame(pa.table(columns)), columns)
    exact_medians(batches, FeatureSet.of(*columns), max_fetched).save(
        spark, str(tmp_path)
    )
    expected = {name: np.nanmedian(values) for name, values in columns.items()}
    assert Medians.load(spark, str(tmp_path)).fill_values == expected


@pytest.mark.parametrize("rank_error", [1e-3, 1e-5])
def test_approx_medians_stay_within_requested_rank_error(spark, columns, rank_error):
    batches = Batches.of(spark.createDataFrame(pa.table(columns)), columns)
    medians = approx_medians(batches, FeatureSet.of(*columns), rank_error)
    for name, values in columns.items():
        n = medians.n_values[name]
        estimate = medians.fill_values[name]
        assert (values < estimate).sum() <= (0.5 + rank_error) * n + 1
        assert (values <= estimate).sum() >= (0.5 - rank_error) * n - 1


def test_summaries_of_many_tasks_and_batches_are_merged_in_stages(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    df = session.range(6_000, numPartitions=50)
    total = Batches.of(df, ["id"]).summarize(
        lambda batch: sum(batch["id"].to_pylist()), sum
    )
    assert total == sum(range(6_000))


def test_approx_medians_take_one_pass_across_many_tasks(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    df = session.range(0, 200_000, 1, 8).selectExpr("double(id * 7919 % 200000) AS x")
    summarize, passes = Batches.summarize, []
    monkeypatch.setattr(
        Batches, "summarize", lambda *args: passes.append(1) or summarize(*args)
    )
    # Disable batch coalescing so the merge tree is as deep as it would be for a large table.
    monkeypatch.setattr(Batches, "gathered", lambda batches: batches)
    medians = approx_medians(Batches.of(df, ["x"]), FeatureSet.of("x"))
    assert abs(medians.fill_values["x"] - 100_000) <= 200 and len(passes) == 1
