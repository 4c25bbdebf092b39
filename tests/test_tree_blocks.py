"""Histograms from blocks with deduplicated bins match a naive per-row, per-feature computation."""

import pickle
from contextlib import closing

import numpy as np
import pytest
from pyspark import RDD

from lumenfold.models.base import Examples
from lumenfold.models.trees import by_rows, training
from lumenfold.models.trees.blocks import PER_CLASS, PER_ROW, PER_RUN, Block
from lumenfold.models.trees.ensemble import members_to_table
from lumenfold.models.trees.growth import (
    TreeBuilder,
    SplitCondition,
    Split,
    TreeConstraints,
)
from lumenfold.models.trees.learners import BoostedTrees, RandomForest
from lumenfold.models.trees.losses import FixedPointGrid
from lumenfold.models.trees.recipes import HistogramBuilder, MemberConfig, MemberState
from lumenfold.operators.feature_set import FeatureSet

N_BINS, N_YEARS = 32, 12


def make_panel_bins(n_rows):
    """Build binned features: four per-place, three per-year, one almost per-year, and four lags."""
    rng, (place, year) = np.random.default_rng(1), np.divmod(np.arange(n_rows), N_YEARS)
    per_place = [rng.integers(N_BINS, size=n_rows)[place] for _ in range(4)]
    almost_per_year = np.where(np.arange(n_rows) == n_rows // 3, 31, year % 4)
    lags = [
        np.where(year >= k, rng.integers(N_BINS, size=n_rows), 0) for k in (1, 4, 6, 9)
    ]
    return np.array(
        [*per_place, year, year % 5, 20 - year, almost_per_year, *lags], np.uint8
    )


def make_block(bins):
    row_ids = np.arange(bins.shape[1])
    return Block.pack(
        bins.__getitem__, len(bins), np.sin(row_ids), row_ids // N_YEARS % 3, row_ids
    )


def test_bins_are_stored_once_per_place_or_year_and_missing_lags_are_trimmed():
    block = make_block(make_panel_bins(24_000))
    assert list(block.kind) == [PER_RUN] * 4 + [PER_CLASS] * 3 + [PER_ROW] * 5
    assert block.shelves[PER_CLASS].bins.shape == (3, N_YEARS)
    assert block.shelves[PER_ROW].ends[-1] <= 24_000 * 3 / N_YEARS


@pytest.mark.parametrize("n_rows", [1, 50, 1_000, 60_000])
def test_node_histograms_are_exact(n_rows):
    bins = make_panel_bins(n_rows)
    grid = FixedPointGrid.up_to(n_rows)
    constraints = TreeConstraints(max_depth=3)
    config_kwargs = {
        "shape": constraints,
        "feature_share": 1.0,
        "grid": grid,
        "error_grid": grid,
    }
    config = MemberConfig(fold=1, seed=0, start=0.0, loss="squared", **config_kwargs)
    block = make_block(bins)
    tree = TreeBuilder(constraints)
    features = np.delete(np.arange(12), [1, 4, 9])
    tree.splits = {
        1: Split(0j, question=SplitCondition(10, 9, True)),
        3: Split(0j, question=SplitCondition(5)),
    }
    actual = np.zeros((3, len(features), N_BINS), complex)
    HistogramBuilder(block, config, MemberState(), features, tree).add(
        [2, 6, 7], actual
    )

    node_indices = np.where((bins[10] > 9) | (bins[10] == 0), 1 + (bins[5] > 0), 0)
    grad_hess = (grid.round(-block.labels) + 1j) * (block.folds != 1)
    expected = np.zeros_like(actual)
    for position, feature in enumerate(features):
        np.add.at(expected, (node_indices, position, bins[feature]), grad_hess)
    assert np.array_equal(actual, expected)


def test_forest_trees_share_passes_for_upper_levels(spark, monkeypatch):
    session = spark.newSession()
    df = session.range(0, 4_000, 1, 2).selectExpr(
        "true AS is_train",
        "id AS row_id",
        "int(id % 2) AS fold",
        "id / 9 AS x",
        "id / 7 AS label",
    )
    examples = Examples(df, FeatureSet.of("x"), n_folds=2)
    forest = RandomForest(n_trees=2, shape=TreeConstraints(max_depth=4))
    expected = members_to_table(forest.fit(examples).members)

    by_family = by_rows.DataParallelTrainer._by_family
    nodes_per_pass = []

    def spy(trainer, trees, requested_nodes, parents):
        nodes_per_pass.append(sum(map(len, requested_nodes)))
        return by_family(trainer, trees, requested_nodes, parents)

    monkeypatch.setattr(by_rows.DataParallelTrainer, "_by_family", spy)
    monkeypatch.setattr(by_rows, "MAX_HISTOGRAM_CELLS", 4 * forest.n_bins)
    session.conf.set(training.MAX_REPLICATED_BYTES_CONF, "0")
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert members_to_table(forest.fit(examples).members).equals(expected)
    assert nodes_per_pass == [4] * 8
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_level_histograms_are_built_without_partitioning_ancestor_rows(monkeypatch):
    bins = make_panel_bins(6_000)
    grid = FixedPointGrid.up_to(6_000)
    constraints = TreeConstraints(max_depth=6)
    config_kwargs = {
        "shape": constraints,
        "feature_share": 1.0,
        "grid": grid,
        "error_grid": grid,
    }
    config = MemberConfig(
        fold=1, seed=0, start=0.0, loss="squared", bootstrap=True, **config_kwargs
    )
    block = make_block(bins)
    tree = TreeBuilder(constraints)
    features = np.arange(12)
    tree.splits = {
        n: Split(0j, question=SplitCondition(n % 12, n % 19, n % 2))
        for n in range(1, 32)
    }
    monkeypatch.delattr(Block, "divide")

    grad_hess = (grid.round(-block.labels) + 1j) * config.weights(block)
    row_ids = np.arange(6_000)
    node_ids = np.ones(6_000, int)
    for first_node in (1, 2, 4, 8, 16, 32):
        actual, expected = np.zeros((2, first_node, len(features), N_BINS), complex)
        HistogramBuilder(block, config, MemberState(), features, tree).add(
            range(first_node, 2 * first_node), actual
        )
        for feature in features:
            np.add.at(
                expected, (node_ids - first_node, feature, bins[feature]), grad_hess
            )
        assert np.array_equal(actual, expected)
        row_bins = bins[node_ids % 12, row_ids]
        node_ids = 2 * node_ids + (
            (row_bins > node_ids % 19) | (row_bins == 0) & (node_ids % 2 == 1)
        )


@pytest.mark.parametrize("weight", [0, 3, 0.25, 70_000])
def test_sparse_histogram_serializes_only_nonzero_cells(weight):
    histogram, actual = np.zeros((2, 111, 63), complex)
    histogram[:, 5], histogram[7, 62] = -1 / 3 + weight * 1j, 2j
    serialized = pickle.dumps(by_rows._SparseHistogram.of(histogram))
    pickle.loads(serialized).add_to(actual)
    assert np.array_equal(actual, histogram) and len(serialized) < histogram.nbytes / 20


@pytest.mark.parametrize(("place_rows", "is_copied"), [(20, True), (1, False)])
def test_replication_depends_on_binned_size_in_bytes(spark, place_rows, is_copied):
    session = spark.newSession()
    feature_names = [f"x{n}" for n in range(300)]
    session.conf.set(
        training.MAX_REPLICATED_BYTES_CONF, str(4_000 * (training.ROW_BYTES + 100))
    )
    features_expr = (
        f"transform(sequence(1, 300), n -> double(hash(id DIV {place_rows}, n))) AS x"
    )
    df = session.range(0, 4_000, 1, 2).selectExpr(
        "true AS is_train",
        "id AS row_id",
        "int(id % 2) AS fold",
        "id / 7 AS label",
        features_expr,
    )
    examples = Examples(df, FeatureSet({"x": feature_names}), n_folds=2)
    with closing(training.BinnedRows(examples, N_BINS, 4_000)) as binned:
        assert binned.is_copied == is_copied
        assert len(binned.blocks.first().labels) == (4_000 if is_copied else 2_000)


def is_cached(rdd):
    statuses = rdd.context._jsc.sc().env().blockManager().master().getStorageStatus()
    return any(
        f"rdd_{rdd.id()}_" in status.rddBlocks().keySet().toString()
        for status in statuses
    )


def make_increasing_examples(session):
    df = session.range(0, 400, 1, 2).selectExpr(
        "true AS is_train",
        "id AS row_id",
        "int(id % 2) AS fold",
        "id / 9 AS x",
        "id / 7 AS label",
    )
    return Examples(df, FeatureSet.of("x"), n_folds=2)


def test_histogram_tasks_use_cached_scores_to_avoid_second_worker(spark, monkeypatch):
    session = spark.newSession()
    by_family = by_rows.DataParallelTrainer._by_family
    cache_checks = []
    session.conf.set(training.MAX_REPLICATED_BYTES_CONF, "0")

    def spy(trainer, *args):
        result = by_family(trainer, *args)
        cache_checks.append(trainer._standings is None or is_cached(trainer._standings))
        return result

    monkeypatch.setattr(by_rows.DataParallelTrainer, "_by_family", spy)
    monkeypatch.setattr(training, "SETTLE_FROM_ROWS", 400)
    booster = BoostedTrees(
        n_trees=3, rate=0.5, shape=TreeConstraints(max_depth=1), loss="poisson"
    )
    booster.fit(make_increasing_examples(session))
    assert cache_checks == [True] * 3


def test_replicated_training_collects_cached_trees_to_avoid_second_worker(
    spark, monkeypatch
):
    flat_map, cache_checks = RDD.flatMap, []

    def spy(rdd, *args):
        if rdd.is_cached:
            cache_checks.append(is_cached(rdd))
        return flat_map(rdd, *args)

    monkeypatch.setattr(RDD, "flatMap", spy)
    monkeypatch.setattr(training, "SETTLE_FROM_ROWS", 400)
    booster = BoostedTrees(
        n_trees=2, rate=0.5, shape=TreeConstraints(max_depth=1), save_every=1
    )
    booster.fit(make_increasing_examples(spark))
    assert cache_checks == [True] * 2
