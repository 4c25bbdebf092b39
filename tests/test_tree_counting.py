"""Check the cost of building histograms and applying trees, and verify the results row by row."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pytest

from lumenfold.models.trees.blocks import PER_ROW, Block
from lumenfold.models.trees.growth import (
    ROOT,
    TreeBuilder,
    SplitCondition,
    Split,
    TreeConstraints,
)
from lumenfold.models.trees.losses import FixedPointGrid
from lumenfold.models.trees.recipes import HistogramBuilder, MemberConfig, MemberState
from lumenfold.models.trees.tree import LEAF, Tree
from tests.test_tree_arrays import reference_predict
from tests.test_tree_blocks import N_BINS, make_block, make_panel_bins

GRID = FixedPointGrid.up_to(1e6)
SHAPE = TreeConstraints(max_depth=7)
RECIPE_KWARGS = {"shape": SHAPE, "feature_share": 1.0, "grid": GRID, "error_grid": GRID}
RECIPE = MemberConfig(fold=1, seed=0, start=0.0, loss="squared", **RECIPE_KWARGS)


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def compute_histograms(block, conditions, nodes):
    tree = TreeBuilder(SHAPE)
    features = np.arange(len(block.kind))
    tree.splits = {
        node: Split(0j, question=condition) for node, condition in conditions.items()
    }
    histograms = np.zeros((len(nodes), len(features), N_BINS), complex)
    HistogramBuilder(block, RECIPE, MemberState(), features, tree).add(
        nodes, histograms
    )
    return histograms


def reference_histograms(block, bins, node_mask):
    grad_hess = (GRID.round(-block.labels) + 1j) * (block.folds != 1) * node_mask
    expected = np.zeros((len(bins), N_BINS), complex)
    for histogram, feature_bins in zip(expected, bins):
        np.add.at(histogram, feature_bins, grad_hess)
    return expected


def test_histogram_builder_does_not_copy_per_row_bins():
    bins = np.random.default_rng(0).integers(N_BINS, size=(300, 40_000), dtype=np.uint8)
    block = make_block(bins)
    conditions = {ROOT: SplitCondition(7, 3)}
    (actual,) = compute_histograms(block, conditions, [2])
    assert np.array_equal(actual, reference_histograms(block, bins, bins[7] <= 3))
    peak_bytes = measure_peak_memory(lambda: compute_histograms(block, conditions, [2]))
    assert peak_bytes < block.shelves[PER_ROW].bins.nbytes / 4


@pytest.mark.parametrize("n_leaves", [1, 2, 8, 9, 36, 64, 65])
def test_small_trees_assign_leaves_without_partitioning_rows(monkeypatch, n_leaves):
    bins = make_panel_bins(2_000)
    nodes = np.arange(2 * n_leaves - 1)
    left = np.where(nodes < n_leaves - 1, 2 * nodes + 1, LEAF)
    tree = Tree(
        nodes * 5 % 12, 8.0 + nodes % 9, nodes % 2 == 0, left, nodes / 4, nodes * 0.0
    )
    if n_leaves <= 64:
        monkeypatch.delattr(Block, "divide")
    expected = [
        reference_predict(tree, row) for row in np.where(bins == 0, np.nan, bins).T
    ]
    assert make_block(bins).leaf_values(tree).tolist() == expected


@pytest.mark.parametrize(
    "nodes", [[70], range(64, 80, 2), range(65, 128, 2), range(64, 128)]
)
def test_rows_are_assigned_to_nodes_in_one_scan_per_level(monkeypatch, nodes):
    bins, row_ids, node_ids = (
        make_panel_bins(6_001),
        np.arange(6_001),
        np.ones(6_001, int),
    )
    block = make_block(bins)
    conditions = {n: SplitCondition(n % 12, n % 19, n % 2) for n in range(1, 64)}
    for _ in range(6):
        row_bins = bins[node_ids % 12, row_ids]
        node_ids = 2 * node_ids + (
            (row_bins > node_ids % 19) | (row_bins == 0) & (node_ids % 2 == 1)
        )
    flatnonzero, scan_sizes = np.flatnonzero, []
    monkeypatch.setattr(
        np,
        "flatnonzero",
        lambda mask: scan_sizes.append(len(mask)) or flatnonzero(mask),
    )
    actual = compute_histograms(block, conditions, nodes)
    assert np.array_equal(
        actual, [reference_histograms(block, bins, node_ids == node) for node in nodes]
    )
    assert scan_sizes.count(len(row_ids)) == 1


def test_root_histogram_accumulates_dense_features_in_pairs(monkeypatch):
    bins = np.random.default_rng(0).integers(N_BINS, size=(40, 40_000), dtype=np.uint8)
    bins[np.arange(40_000) % 41 < np.arange(40)[:, None]] = 0
    block = make_block(bins)
    add = np.add
    update_counts = []
    expected = reference_histograms(block, bins, True)

    def add_at_spy(totals, indices, values):
        update_counts.append(len(indices))
        add.at(totals, indices, values)

    monkeypatch.setattr(
        np, "add", SimpleNamespace(at=add_at_spy, reduceat=add.reduceat)
    )
    (actual,) = compute_histograms(block, {}, [ROOT])
    assert np.array_equal(actual, expected) and sum(
        update_counts
    ) < 0.7 * np.count_nonzero(bins)
