"""Test stacking on the median base model prediction, using a NumPy reference and held-out RMSE."""

import numpy as np
import pandas as pd
import pyarrow as pa

from lumenfold.models.base import Examples, InferenceExamples
from lumenfold.models.consensus import CorrectedConsensus
from lumenfold.models.ridge import Ridge
from lumenfold.models.runner import fit_and_save
from lumenfold.models.trees.growth import TreeConstraints
from lumenfold.models.trees.learners import BoostedTrees
from lumenfold.operators.feature_set import FeatureSet
from lumenfold.plans.stack import ModelSpec, Stack
from lumenfold.queries import ensembles
from tests import brute_force
from tests.helpers import assert_close, to_sorted_pandas

N_ROWS = 300
VOTERS = ["a", "b", "c", "d"]
# min_leaf_weight prevents any split, so the correction is the mean training residual.
MEAN_ERROR_BOOSTER = BoostedTrees(
    n_trees=1, rate=1.0, shape=TreeConstraints(1, min_leaf_weight=N_ROWS)
)


def test_reloaded_models_add_per_fold_correction_to_median_of_finite_predictions(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    labels = rng.normal(5, 2, N_ROWS)
    folds = np.arange(N_ROWS, dtype="int32") % 3
    base_preds = (labels + folds)[:, None] + rng.normal(size=(N_ROWS, len(VOTERS)))
    base_preds[rng.random(base_preds.shape) < 0.4] = np.nan
    base_preds[:3] = np.inf, np.nan, -np.inf, np.nan
    columns = {
        "is_train": [True] * N_ROWS,
        "row_id": range(N_ROWS),
        "fold": folds,
        "label": labels,
    }
    columns |= {
        name: pa.array(v, from_pandas=name < "c")
        for name, v in zip(VOTERS, base_preds.T)
    }
    df = spark.createDataFrame(pa.table(columns)).coalesce(1)
    examples = Examples(df, FeatureSet.of(*VOTERS), n_folds=3)
    learner = CorrectedConsensus(MEAN_ERROR_BOOSTER)
    fit_and_save(learner, examples, str(tmp_path))
    models = learner.load(spark, str(tmp_path))

    median = pd.DataFrame(base_preds).where(np.isfinite(base_preds)).median(axis=1)
    expected_by_fold = [
        (median + (labels - median)[folds != fold].mean()).fillna(
            labels[folds != fold].mean()
        )
        for fold in range(3)
    ]
    out_of_fold, inference = (
        to_sorted_pandas(models.predict(e), "row_id")
        for e in (examples, InferenceExamples(df))
    )
    assert_close(out_of_fold.label, labels)
    assert_close(out_of_fold.prediction, np.choose(folds, expected_by_fold), rtol=1e-6)
    assert_close(inference.prediction, np.mean(expected_by_fold, axis=0), rtol=1e-6)


def test_stacked_consensus_over_stored_features_matches_exact_base_model(
    spark, tmp_path
):
    columns = (
        "true AS is_train",
        "id AS row_id",
        "int(id % 3) AS fold",
        "double(id) AS label",
    )
    df = spark.range(N_ROWS, numPartitions=1).selectExpr(*columns, "id / 2 AS x")
    examples = Examples(
        df,
        FeatureSet.of("y"),
        lambda input_df: input_df.selectExpr("*", "x + 1 AS y"),
        3,
    )
    stacker = ModelSpec(
        "consensus", CorrectedConsensus(MEAN_ERROR_BOOSTER), columns=(), is_stacker=True
    )
    fitted = Stack([ModelSpec("line", Ridge((1e-6,))), stacker], examples).fit(
        str(tmp_path)
    )
    assert (
        fitted.runs["consensus"].n_scored == N_ROWS
        and fitted.scores["consensus"] < 1e-3
    )


def test_corrected_consensus_rmse_is_comparable_to_best_base_model(spark, medium_dir):
    actual = to_sorted_pandas(ensembles.stacked_trees_on_consensus(spark, medium_dir))
    best_rmse = min(
        ensembles.read_store(spark, medium_dir).leaderboard().scores.values()
    )
    assert actual.row_id.is_unique and np.isfinite(actual.prediction).all()
    assert brute_force.rmse(actual.prediction, actual.label) < 1.02 * best_rmse


def test_empty_input_returns_no_predictions(spark, empty_dir):
    assert ensembles.stacked_trees_on_consensus(spark, empty_dir).collect() == []
