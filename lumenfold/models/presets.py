"""Preset learners with their full hyperparameters, and helpers to derive faster variants."""

from __future__ import annotations

from dataclasses import replace

from lumenfold.models.base import Learner
from lumenfold.models.consensus import CorrectedConsensus
from lumenfold.models.ridge import Ridge, log_spaced
from lumenfold.models.svr import BaggedSvr
from lumenfold.models.trees.growth import TreeConstraints
from lumenfold.models.trees.learners import BoostedTrees, RandomForest
from lumenfold.models.trees.stopping import EarlyStopping

NEXT_FOLD_EARLY_STOPPING = EarlyStopping(patience=50)

MAIN_BOOSTER = BoostedTrees(
    n_trees=20_000,
    rate=0.01,
    shape=TreeConstraints(max_depth=7, max_leaves=36, l2=5.0),
    feature_share=0.5,
    n_seeds=3,
)
SECOND_BOOSTER = BoostedTrees(
    n_trees=10_000,
    rate=0.01,
    shape=TreeConstraints(max_depth=5, l2=1.0),
    feature_share=0.5,
    n_seeds=3,
    seed=171,
)
POISSON_BOOSTER = BoostedTrees(
    n_trees=10_000,
    rate=0.01,
    shape=TreeConstraints(max_depth=5, max_leaves=31),
    feature_share=0.2,
    loss="poisson",
    n_seeds=3,
    seed=271,
)
STACKING_BOOSTER = BoostedTrees(
    n_trees=10_000, rate=0.05, shape=TreeConstraints(max_depth=4), n_bins=128
)
CONSENSUS_BOOSTER = CorrectedConsensus(
    replace(STACKING_BOOSTER, stopping=NEXT_FOLD_EARLY_STOPPING)
)
FOREST = RandomForest(
    n_trees=100,
    shape=TreeConstraints(max_depth=10, min_leaf_weight=5),
    feature_share=1 / 3,
)
TUNED_RIDGE = Ridge(log_spaced(-2, 6))
BAGGED_SVR = BaggedSvr(bag_size=2, n_bags=10)

QUICK_TREES = 5
# A tree-limited booster's learning rate is raised to TOTAL_RATE / n_trees, capped at MAX_RATE.
TOTAL_RATE, MAX_RATE = 3.0, 0.6


def with_tree_limit(learner: Learner, n_trees: int = QUICK_TREES) -> Learner:
    """Cap a booster at ``n_trees`` and raise its learning rate, or cap a forest at ``2 * n_trees``.

    All other settings are preserved, and other learners are returned unchanged.
    """
    if isinstance(learner, BoostedTrees) and n_trees < learner.n_trees:
        learning_rate = max(learner.rate, min(MAX_RATE, TOTAL_RATE / n_trees))
        return replace(learner, n_trees=n_trees, rate=learning_rate)
    if isinstance(learner, RandomForest):
        return replace(learner, n_trees=min(learner.n_trees, 2 * n_trees))
    return learner


def with_early_stopping(
    learner: Learner, stopping: EarlyStopping = NEXT_FOLD_EARLY_STOPPING
) -> Learner:
    """Enable early stopping on a booster. Other learners are returned unchanged."""
    return (
        replace(learner, stopping=stopping)
        if isinstance(learner, BoostedTrees)
        else learner
    )
