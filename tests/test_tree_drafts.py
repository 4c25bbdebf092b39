"""Speculative training on a sample produces the same trees as regular training in fewer passes."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from lumenfold.models.base import Examples
from lumenfold.models.trees import by_drafts, by_rows, training
from lumenfold.models.trees.ensemble import members_to_table
from lumenfold.models.trees.growth import TreeConstraints
from lumenfold.models.trees.learners import BoostedTrees
from lumenfold.operators.feature_set import FeatureSet
from lumenfold.sources.journal import CheckpointLog

N_ROWS = 60_000
BOOSTER = BoostedTrees(
    n_trees=2, rate=0.1, shape=TreeConstraints(max_depth=5, max_leaves=24, l2=1.0)
)


@pytest.fixture
def examples(spark):
    """Six features with power-of-two step effects, two noise features, and some missing values."""
    rng = np.random.default_rng(0)
    x = rng.integers(0, 4, (N_ROWS, 8)).astype(float)
    x[rng.random(x.shape) < 0.1] = np.nan
    data = {
        "is_train": np.ones(N_ROWS, bool),
        "row_id": np.arange(N_ROWS),
        "fold": np.arange(N_ROWS, dtype="int32") % 2,
        "label": (x[:, :6] > 1) @ 2.0 ** np.arange(6) + 4 * rng.random(N_ROWS),
        **{f"x{i}": pa.array(column, from_pandas=True) for i, column in enumerate(x.T)},
    }
    df = spark.newSession().createDataFrame(pa.table(data)).coalesce(2)
    return Examples(df, FeatureSet.of(*(f"x{i}" for i in range(8))), n_folds=2)


def record_draft_fit_passes(learner, examples, monkeypatch, checkpoint_log=None):
    """Assert that speculation yields an identical model and return each pass's trainer class."""
    baseline = learner.fit(examples)
    by_family = by_rows.DataParallelTrainer._by_family
    passes = []

    def spy(trainer, *args):
        passes.append(type(trainer))
        return by_family(trainer, *args)

    monkeypatch.setattr(by_rows.DataParallelTrainer, "_by_family", spy)
    session = examples.rows.sparkSession
    session.conf.set(training.MAX_REPLICATED_BYTES_CONF, "0")
    session.conf.set(by_drafts.SPECULATION_ROWS_CONF, "0")
    cached_before = set(session.sparkContext._jsc.getPersistentRDDs())
    speculative = learner.resume(examples, checkpoint_log)
    assert members_to_table(speculative.members).equals(
        members_to_table(baseline.members)
    )
    assert set(session.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    return passes


def test_unambiguous_splits_take_one_pass_per_tree_after_resume(
    examples, monkeypatch, tmp_path
):
    session = examples.rows.sparkSession
    checkpoint_dir = str(tmp_path)
    replace(BOOSTER, n_trees=1).resume(examples, CheckpointLog(session, checkpoint_dir))
    learner = replace(BOOSTER, n_trees=3)
    passes = record_draft_fit_passes(
        learner, examples, monkeypatch, CheckpointLog(session, checkpoint_dir)
    )
    assert passes.count(by_drafts.SpeculativeTrainer) == 2


@pytest.mark.parametrize("one_in", [1_500, 2**40], ids=["misleading", "empty"])
def test_unrepresentative_sample_adds_passes_without_changing_trees(
    examples, monkeypatch, one_in
):
    monkeypatch.setattr(by_drafts, "SAMPLE_ONE_IN", one_in)
    constraints = TreeConstraints(max_depth=4, max_leaves=11)
    learner = replace(BOOSTER, shape=constraints, feature_share=0.6, loss="poisson")
    passes = record_draft_fit_passes(learner, examples, monkeypatch)
    assert (
        learner.n_trees
        < passes.count(by_drafts.SpeculativeTrainer)
        <= 4 * learner.n_trees
    )
    if one_in > N_ROWS:
        assert by_rows.DataParallelTrainer not in passes[-constraints.max_depth :]
