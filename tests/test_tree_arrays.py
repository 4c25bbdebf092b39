"""Compare packed trees with row-by-row traversal, and bins with exact quantiles."""

import sys
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lumenfold.models.trees.binning import MISSING_BIN, FeatureBins, HistogramSketch
from lumenfold.models.trees.ensemble import (
    Member,
    TreeModels,
    members_from_table,
    members_to_table,
)
from lumenfold.models.trees.tree import (
    FLOAT32_MAX,
    LEAF,
    PackedTrees,
    Tree,
    to_clipped_float32,
)
from lumenfold.operators.feature_set import FeatureSet
from tests.helpers import assert_close

N_FEATURES = 6


def make_random_tree(rng):
    left, leaves = [LEAF], [0]
    for _ in range(rng.integers(12)):
        left[leaves.pop(rng.integers(len(leaves)))] = len(left)
        leaves += [len(left), len(left) + 1]
        left += [LEAF, LEAF]
    left, n_nodes = np.array(left), len(left)
    return Tree(
        feature=np.where(left == LEAF, LEAF, rng.integers(N_FEATURES, size=n_nodes)),
        threshold=rng.choice([-np.inf, -1, 0, 0.5, 2, FLOAT32_MAX], n_nodes),
        missing_right=rng.random(n_nodes) < 0.5,
        left=left,
        value=rng.normal(size=n_nodes),
        gain=np.zeros(n_nodes),
    )


def get_decision_path(tree, row):
    path = [0]
    while tree.left[node := path[-1]] != LEAF:
        value = row[tree.feature[node]]
        go_right = (
            tree.missing_right[node]
            if np.isnan(value)
            else value > tree.threshold[node]
        )
        path.append(tree.left[node] + go_right)
    return path


def reference_predict(tree, row):
    return tree.value[get_decision_path(tree, row)[-1]]


def make_ensemble(sizes):
    rng = np.random.default_rng(0)
    members = [
        Member(
            0,
            seed,
            seed / 4,
            PackedTrees.of([make_random_tree(rng) for _ in range(n_trees)]),
        )
        for seed, n_trees in enumerate(sizes)
    ]
    return TreeModels(
        FeatureSet(), "squared", members_from_table(members_to_table(members))
    )


@pytest.fixture(scope="module")
def matrix():
    values = [np.nan, -np.inf, np.inf, -1e300, 1e300, -1, -0.0, 0, 0.5, 0.75, 2, 3]
    return np.random.default_rng(1).choice(values, (70, N_FEATURES))


@pytest.mark.parametrize("sizes", [[1000], [0], [0, 3, 0, 1, 0], [1] * 20])
def test_level_wise_predictions_match_per_row_traversal(matrix, sizes):
    models = make_ensemble(sizes)
    rows = to_clipped_float32(matrix)
    scores = [
        sum(
            ([reference_predict(tree, row) for row in rows] for tree in m.trees),
            np.full(len(rows), m.start),
        )
        for m in models.members
    ]
    assert_close(models.predict_fold(0, matrix), np.mean(scores, axis=0))


@pytest.mark.parametrize("sizes", [[1000], [0], [0, 3, 0, 1, 0], [1] * 20])
def test_level_wise_feature_contributions_match_per_row_traversal(matrix, sizes):
    models = make_ensemble(sizes)
    expected = np.zeros(matrix.shape)
    for tree in (tree for member in models.members for tree in member.trees):
        for row, expected_row in zip(to_clipped_float32(matrix), expected):
            for node, child in pairwise(get_decision_path(tree, row)):
                expected_row[tree.feature[node]] += (
                    tree.value[child] - tree.value[node]
                ) / len(sizes)
    baseline, contributions = models.explain_fold(0, matrix)
    assert_close(contributions, expected)
    assert_close(baseline + contributions.sum(axis=1), models.predict_fold(0, matrix))


def test_prediction_is_vectorized_across_trees(matrix):
    models, events = make_ensemble([1000]), []
    sys.setprofile(lambda frame, event, _: events.append(event))
    try:
        models.predict_fold(0, matrix)
    finally:
        sys.setprofile(None)
    assert events.count("call") + events.count("c_call") < 500


def build_cell_counts(values, max_cells):
    return HistogramSketch.of(to_clipped_float32(np.array(values, float)), max_cells)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.floats(), max_size=30), min_size=1, max_size=5),
    st.integers(2, 40),
)
def test_merged_sketches_match_sketch_of_all_values(parts, max_cells):
    merged = HistogramSketch.merge(
        [build_cell_counts(part, max_cells) for part in parts], max_cells
    )
    expected = build_cell_counts(sum(parts, []), max_cells)
    assert merged.shift == expected.shift and len(merged.cells) <= max_cells
    assert list(merged.cells) == list(expected.cells) and list(merged.counts) == list(
        expected.counts
    )
    assert np.isfinite(merged.inner_edges(4)).all() and len(merged.inner_edges(4)) < 4


def bin_values(values):
    edges = np.array(
        [[-np.inf, *build_cell_counts(values, 1024).inner_edges(63), FLOAT32_MAX]],
        np.float32,
    )
    return FeatureBins(edges).of(np.array(values, float)[:, None])[0]


@pytest.mark.parametrize("shape", [np.exp, np.negative, lambda values: 2000 + values])
def test_bins_are_monotonic_and_roughly_equal_frequency(shape):
    values = np.sort(shape(np.random.default_rng(2).normal(size=63_000)))
    bins = bin_values(values).astype(int)
    assert (np.diff(bins) >= 0).all() and len(set(bins)) >= 55
    assert np.bincount(bins).max() < 2_000


def test_low_cardinality_feature_gets_one_bin_per_value_despite_skew():
    values = [np.nan, -np.inf, -3, -0.0, 0.0, 2001, 2002, np.inf] + [2002] * 10_000
    assert list(bin_values(values)[:8]) == [MISSING_BIN, 1, 2, 3, 3, 4, 5, 6]
