"""Test PCA against a singular value decomposition of the same matrix."""

import numpy as np
import pandas as pd
import pytest

from lumenfold.operators.embedding import fit_embedding, fit_randomized_embedding
from lumenfold.operators.pivot import Pivot
from lumenfold.plans.features import STANDARD_TRAJECTORIES
from lumenfold.queries import embeddings
from lumenfold.sources.tables import create_small_df
from tests import brute_force
from tests.helpers import assert_close, to_pandas_in_file_order, to_sorted_pandas


@pytest.fixture(scope="module")
def rows(awkward_dir):
    return brute_force.add_area(brute_force.load_raw_rows(awkward_dir))


@pytest.fixture(scope="module")
def z(rows):
    return brute_force.standardize(brute_force.build_history_matrix(rows))


def pivot_scores(scores):
    return scores.pivot(
        index="place_id", columns="component", values="score"
    ).sort_index()


def test_loadings_and_explained_variance_ratios_match_svd(spark, awkward_dir, z):
    loadings = embeddings.pca_components(spark, awkward_dir)
    actual = to_sorted_pandas(loadings, "component", "measure", "obs_year")
    for block, n_components in brute_force.COMPONENTS_PER_BLOCK.items():
        axes, variance_ratios = brute_force.compute_principal_axes(
            brute_force.select_block(z, block), n_components
        )
        block_rows = actual[actual.block == block]
        assert_close(block_rows.loading, axes.ravel())
        assert_close(block_rows.variance_share, variance_ratios.repeat(axes.shape[1]))


def test_scores_match_svd(spark, awkward_dir, z):
    actual = to_sorted_pandas(embeddings.pca_scores(spark, awkward_dir))
    for block, n_components in brute_force.COMPONENTS_PER_BLOCK.items():
        block_matrix = brute_force.select_block(z, block)
        axes, _ = brute_force.compute_principal_axes(block_matrix, n_components)
        assert_close(pivot_scores(actual[actual.block == block]), block_matrix @ axes.T)


def test_adds_place_history_and_scores_to_every_row(
    spark, awkward_dir, tiny_slices, rows
):
    actual = to_pandas_in_file_order(
        embeddings.trajectory_embedding(spark, awkward_dir)
    )
    unpacked = np.hstack(
        [np.stack(actual[column]) for column in STANDARD_TRAJECTORIES.columns]
    )
    expected = brute_force.build_feature_table(rows).reindex(
        columns=STANDARD_TRAJECTORIES.names
    )
    assert_close(unpacked, expected)


def test_unseen_places_are_projected_with_training_fit(spark, awkward_dir, rows):
    train, unseen = (
        brute_force.build_history_matrix(rows[rows.is_train == is_train])
        for is_train in (True, False)
    )
    axes, _ = brute_force.compute_principal_axes(brute_force.standardize(train), 64)
    actual = pivot_scores(
        to_sorted_pandas(embeddings.embed_new_places(spark, awkward_dir))
    )
    assert len(axes) == len(train) - 1
    assert_close(
        actual, brute_force.standardize(unseen, fitted_on=train) @ axes.T, atol=1e-7
    )


def assert_captures_nearly_all_variance(scores, z, n_components):
    exact = z.to_numpy() @ brute_force.compute_principal_axes(z, n_components)[0].T
    assert scores.shape == exact.shape
    variances = scores.var().to_numpy()
    assert np.all(np.diff(variances) <= 1e-9)
    ratios = variances.cumsum() / exact.var(axis=0, ddof=1).cumsum()
    assert np.all((0.99 <= ratios) & (ratios <= 1 + 1e-9))


def test_approximate_scores(spark, awkward_dir, z):
    actual = to_sorted_pandas(embeddings.approx_pca(spark, awkward_dir))
    for block in brute_force.MEASURE_COLS:
        scores = pivot_scores(actual[actual.block == block])
        assert_captures_nearly_all_variance(scores, z[[block]], 16)


def test_randomized_fit_converges_on_wide_noise_matrix(spark):
    matrix = np.random.default_rng(1).normal(size=(150, 80))
    pivot = Pivot("key", "period", {"v": list(range(80))})
    wide_df = create_small_df(spark, enumerate(matrix), "key long, v_at array<double>")
    fits = [
        fit_randomized_embedding(wide_df, pivot, {"v": 4}, seed=3) for _ in range(2)
    ]
    assert_close(*(fit.blocks["v"].loadings for fit in fits))
    scores = to_sorted_pandas(fits[0].scores(wide_df)).rename(
        columns={"key": "place_id"}
    )
    z = brute_force.standardize(pd.DataFrame(matrix))
    assert_captures_nearly_all_variance(pivot_scores(scores), z, 4)


def test_fit_handles_constant_matrix_and_measure_without_columns(spark):
    pivot = Pivot("key", "period", {"v": [1, 2], "w": []})
    schema = "key long, v_at array<double>, w_at array<double>"
    wide_df = create_small_df(
        spark, [(key, [0.1, 7.0], []) for key in range(3)], schema
    )
    embedding = fit_embedding(wide_df, pivot, {"v": 5, "w": 5})
    assert embedding.blocks["v"].variance_shares == [None, None]
    assert [row.score for row in embedding.scores(wide_df).collect()] == [0.0] * 6


def test_large_values_are_scaled_to_avoid_overflow(spark):
    wide_df = create_small_df(
        spark, [(1, [1.0, 1e200]), (2, [2.0, 0.0])], "key long, v_at array<double>"
    )
    embedding = fit_embedding(wide_df, Pivot("key", "period", {"v": [1, 2]}), {"v": 1})
    assert_close(embedding.deviations, [0.5, 5e199])
    assert_close(embedding.blocks["v"].variance_shares, [1])


def test_randomized_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr("lumenfold.operators.embedding.MAX_POWER_PASSES", 2)
    matrix = np.random.default_rng(1).normal(size=(50, 40))
    wide_df = create_small_df(spark, enumerate(matrix), "key long, v_at array<double>")
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_randomized_embedding(
            wide_df, Pivot("key", "period", {"v": range(40)}), {"v": 4}, seed=3
        )


@pytest.mark.parametrize(
    "job",
    [
        embeddings.pca_components,
        embeddings.pca_scores,
        embeddings.approx_pca,
        embeddings.trajectory_embedding,
        embeddings.embed_new_places,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
