"""Gradient boosting and random forests.

MLlib's trees reject missing values, have no leaf limit, leaf penalty or Poisson loss, and fit one
model per series of passes. These learners support all four, and fit every fold and seed together.
The method is that of Friedman (2001) and Chen and Guestrin (2016), on binned features. All sums
are exact, so the same rows produce the same trees regardless of partitioning.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lumenfold.functions import sql
from lumenfold.models.base import Examples, Learner
from lumenfold.models.trees.by_drafts import SpeculativeTrainer, should_speculate
from lumenfold.models.trees.by_members import MemberParallelTrainer
from lumenfold.models.trees.by_rows import DataParallelTrainer
from lumenfold.models.trees.ensemble import (
    Member,
    TreeModels,
    members_from_table,
    members_to_table,
)
from lumenfold.models.trees.growth import TreeConstraints
from lumenfold.models.trees.losses import LOSSES, FixedPointGrid
from lumenfold.models.trees.recipes import MemberConfig
from lumenfold.models.trees.stopping import EarlyStopping, best_tree_count
from lumenfold.models.trees.training import BinnedRows, Trainer
from lumenfold.models.trees.tree import PackedTrees, Tree
from lumenfold.sources.journal import CheckpointLog

BASE_SEED = 71
# Boosting stops once each feature has been sampled about this many times with no tree splitting.
MAX_NO_SPLIT_STREAK = 5
# Section names in a booster's checkpoint log.
SEARCH, TREES = "search", "trees"


class _LabelStats:
    """Per-fold label counts, means and ranges, plus the fixed-point grids for exact summation."""

    def __init__(self, examples: Examples, loss: str):
        agg_exprs = "count(*)", "coalesce(min(label), 0D)", "coalesce(max(label), 0D)"
        digest_expr = f"bit_xor(xxhash64({', '.join(examples.key)}))"
        self.n_rows, low, high, self.keys_digest = examples.labels.selectExpr(
            *agg_exprs, digest_expr
        ).first()
        scale = LOSSES[loss].scale(low, high) or 1.0
        self.grid, self.error_grid = (
            FixedPointGrid.up_to(self.n_rows * scale**power) for power in (1, 2)
        )
        self._origin = max(low, LOSSES[loss].lowest_label)
        origin = sql.double_literal(self._origin)
        step = sql.double_literal(self.grid.step)
        fold_agg_exprs = (
            "count(*) AS n_rows",
            "count(usable) AS n",
            f"sum(rint((usable - {origin}) / {step})) * {step} AS total",
            "min(usable) AS low",
            "max(usable) AS high",
        )
        labels_df = examples.labels.selectExpr(
            "fold", f"if(label < {origin}, NULL, label) AS usable"
        )
        self._folds = (
            labels_df.groupBy("fold").agg(*map(F.expr, fold_agg_exprs)).collect()
        )

    def count(self, fold: int) -> int:
        return sum(row.n_rows for row in self._folds if row.fold == fold)

    def outside(self, *folds: int | None) -> tuple[float, float, float] | None:
        """Return the mean, min and max training label excluding ``folds``, or None if none remain."""
        if not (
            train_stats := [
                row for row in self._folds if row.n and row.fold not in folds
            ]
        ):
            return None
        mean = self._origin + sum(row.total for row in train_stats) / sum(
            row.n for row in train_stats
        )
        return (
            mean,
            min(row.low for row in train_stats),
            max(row.high for row in train_stats),
        )


def _create_trainer(
    rows: BinnedRows, configs: Sequence[MemberConfig], speculative: bool = False
) -> Trainer:
    if rows.is_copied:
        return MemberParallelTrainer(rows, configs)
    return SpeculativeTrainer(rows) if speculative else DataParallelTrainer(rows)


def _build_member(recipe: MemberConfig, trees: PackedTrees) -> Member:
    return Member(recipe.fold, recipe.seed, recipe.start, trees)


@dataclass(frozen=True, kw_only=True)
class _TreeLearner(Learner):
    n_trees: int
    shape: TreeConstraints
    feature_share: float = 1.0
    n_bins: int = 64
    seed: int = BASE_SEED

    def load(self, spark: SparkSession, folder: str) -> TreeModels:
        return TreeModels.load(spark, folder)

    @contextmanager
    def _binned(
        self, examples: Examples, label_stats: _LabelStats
    ) -> Iterator[BinnedRows]:
        """Yield the binned rows, cached across learners with the same features and bin count.

        Stored features are binned once and reused for all labels and fold assignments that have
        the same training rows.
        """
        features = examples.inputs
        cache_key = (
            BinnedRows,
            self.n_bins,
            *features.names,
            *features.fill_values.items(),
        )
        build_rows = partial(BinnedRows, examples, self.n_bins, label_stats.n_rows)
        with examples.lasting_cache as long_lived_cache, examples.cache as cache:
            target_cache = long_lived_cache if examples.has_stored_inputs else cache
            rows = target_cache.get(
                (*cache_key, label_stats.n_rows, label_stats.keys_digest), build_rows
            )
            if rows.labelled is not examples.rows:
                rows = cache.get(cache_key, partial(rows.relabelled, examples))
            yield rows

    def _recipe(
        self, label_stats: _LabelStats, loss: str, fold: int, **kwargs: Any
    ) -> MemberConfig:
        mean, _, _ = label_stats.outside(fold, kwargs.get("watched"))
        return MemberConfig(
            fold=fold,
            start=LOSSES[loss].start(mean),
            shape=self.shape,
            feature_share=self.feature_share,
            loss=loss,
            grid=label_stats.grid,
            error_grid=label_stats.error_grid,
            **kwargs,
        )


@dataclass(frozen=True)
class _BoostingResult:
    """Trained members, per-fold validation RMSE, and the number of trees restored from checkpoints."""

    members: list[Member]
    watch_rmse: dict[int, list[float]]
    n_reused: int


def _count_trees_until_stalled(trees: Sequence[Tree], streak: int) -> int | None:
    """Count trees through the first ``streak`` consecutive ones with no split, or return None."""
    streak_start = bytes(len(tree.left) > 1 for tree in trees).find(bytes(streak))
    return None if streak_start < 0 else streak_start + streak


@dataclass(frozen=True, kw_only=True)
class BoostedTrees(_TreeLearner):
    """The mean of ``n_seeds`` boosters, each with up to ``n_trees`` trees and learning rate ``rate``.

    Missing values need no imputation: every split learns a default direction. Each tree samples a
    random ``feature_share`` of the features, which is what differs between seeds. With
    ``stopping``, an early stopping search first selects each fold's tree count, and every seed is
    then fitted with exactly that many trees on all training rows. Without it, a booster stops
    early only once its trees find no more splits.

    Trees are trained and checkpointed in batches of ``save_every``, which does not affect results.
    """

    rate: float
    loss: str = "squared"
    n_seeds: int = 1
    stopping: EarlyStopping | None = None
    save_every: int = 50

    def __post_init__(self):
        if min(self.n_trees, self.n_seeds, self.save_every) < 1:
            raise ValueError(
                "A booster needs at least one tree, one seed and one tree per save."
            )

    def settings(self) -> dict[str, Any]:
        return {
            name: value
            for name, value in super().settings().items()
            if name != "save_every"
        }

    def fit(self, examples: Examples) -> TreeModels:
        return self.resume(examples, None)

    def resume(
        self, examples: Examples, checkpoint_log: CheckpointLog | None
    ) -> TreeModels:
        label_stats = _LabelStats(examples, self.loss)
        if not (configs := self._recipes(label_stats, examples.n_folds)):
            return TreeModels(examples.inputs, self.loss, [])
        with self._binned(examples, label_stats) as rows:
            search, counts = _BoostingResult([], {}, 0), None
            if self.stopping:
                trials = self._trials(label_stats, examples.n_folds)
                patience = self.stopping.patience
                search = self._boost(
                    rows, label_stats, trials, checkpoint_log, SEARCH, patience=patience
                )
                counts = {
                    c.fold: best_tree_count(search.watch_rmse.get(c.fold, []))
                    for c in configs
                }
            final = self._boost(
                rows, label_stats, configs, checkpoint_log, TREES, counts=counts
            )
        n_reused = search.n_reused + final.n_reused
        return TreeModels(
            examples.inputs, self.loss, final.members, search.watch_rmse, n_reused
        )

    def saved_so_far(
        self, examples: Examples, checkpoint_log: CheckpointLog
    ) -> TreeModels:
        """Build partial models from the checkpointed trees of an unfinished fit."""
        tree_batches = defaultdict(list)
        for table in checkpoint_log.entries(TREES):
            for member in members_from_table(table):
                tree_batches[member.fold, member.seed, member.start].append(
                    member.trees
                )
        members = [
            Member(*key, PackedTrees.joined(trees))
            for key, trees in tree_batches.items()
        ]
        return TreeModels(examples.inputs, self.loss, members)

    def fit_past_best(self, examples: Examples, patience: int) -> TreeModels:
        """Boost each fold until its held-out error has not improved for ``patience`` trees.

        For learning curves only: stopping on the held-out fold leaks its labels, so these models
        must not be scored.
        """
        label_stats = _LabelStats(examples, self.loss)
        configs = [
            replace(c, watched=c.fold)
            for c in self._recipes(label_stats, examples.n_folds)
        ]
        if not configs:
            return TreeModels(examples.inputs, self.loss, [])
        with self._binned(examples, label_stats) as rows:
            members = self._boost(rows, label_stats, configs, patience=patience).members
        return TreeModels(examples.inputs, self.loss, members)

    def _recipes(self, label_stats: _LabelStats, n_folds: int) -> list[MemberConfig]:
        return [
            self._recipe(
                label_stats,
                self.loss,
                fold,
                seed=self.seed + seed_offset,
                rate=self.rate,
            )
            for fold in range(n_folds)
            for seed_offset in range(self.n_seeds)
            if label_stats.outside(fold)
        ]

    def _trials(self, label_stats: _LabelStats, n_folds: int) -> list[MemberConfig]:
        return [
            self._recipe(
                label_stats,
                self.loss,
                fold,
                seed=self.seed,
                rate=self.rate,
                watched=eval_fold,
            )
            for fold in range(n_folds)
            for eval_fold in self.stopping.watched(fold, n_folds)
            if label_stats.count(eval_fold) and label_stats.outside(fold, eval_fold)
        ]

    def _boost(
        self,
        rows: BinnedRows,
        label_stats: _LabelStats,
        configs: Sequence[MemberConfig],
        checkpoint_log: CheckpointLog | None = None,
        section: str = TREES,
        counts: Mapping[int, int] | None = None,
        patience: int | None = None,
    ) -> _BoostingResult:
        """Train members to their folds' tree ``counts``, or ``patience`` trees past the best round.

        Trees already in the checkpoint log are restored from it, and new trees are appended to it.
        """
        member_trees = {config: [] for config in configs}
        target_counts = {
            c: counts[c.fold] if counts else patience or self.n_trees for c in configs
        }
        checkpoints, validation_rmse, n_reused = (
            checkpoint_log.entries(section) if checkpoint_log else iter(()),
            {},
            0,
        )

        def next_tree_range(recipe: MemberConfig) -> range:
            return range(
                len(member_trees[recipe]), min(target_counts[recipe], self.n_trees)
            )[: self.save_every]

        with _create_trainer(
            rows, configs, should_speculate(rows.spark, label_stats.n_rows)
        ) as trainer:
            while tree_ranges := {
                c: tree_ids for c in configs if (tree_ids := next_tree_range(c))
            }:
                if (entry := next(checkpoints, None)) is not None:
                    new_trees = {
                        c: m.trees
                        for c, m in zip(configs, members_from_table(entry), strict=True)
                    }
                    trainer.replay(
                        {
                            config: rows.bins.for_bins(new_trees[config])
                            for config in tree_ranges
                        }
                    )
                    n_reused += sum(map(len, new_trees.values()))
                else:
                    new_trees = dict.fromkeys(configs, PackedTrees.of([]))
                    new_trees |= {
                        c: rows.bins.for_values(t)
                        for c, t in trainer.grow(tree_ranges).items()
                    }
                    if checkpoint_log:
                        checkpoint_log.append(
                            section,
                            members_to_table(
                                map(_build_member, new_trees, new_trees.values())
                            ),
                        )
                for config in tree_ranges:
                    member_trees[config] += new_trees[config]

                if patience:
                    validation_rmse |= _pooled_rmse(trainer.errors(), label_stats)
                    target_counts = {
                        c: best_tree_count(validation_rmse[c.fold]) + patience
                        for c in configs
                    }
                elif not counts:
                    streak = math.ceil(MAX_NO_SPLIT_STREAK / self.feature_share)
                    target_counts = {
                        c: _count_trees_until_stalled(member_trees[c], streak)
                        or self.n_trees
                        for c in configs
                    }
        members = [
            _build_member(c, PackedTrees.of(trees[: target_counts[c]]))
            for c, trees in member_trees.items()
        ]
        return _BoostingResult(members, validation_rmse, n_reused)


def _pooled_rmse(
    errors: Mapping[MemberConfig, np.ndarray], label_stats: _LabelStats
) -> dict[int, list[float]]:
    """Return each fold's RMSE by tree count, pooled over its members' validation rows."""
    totals = defaultdict(float)
    n_rows = defaultdict(int)
    for config, squared_errors in errors.items():
        totals[config.fold] += squared_errors
        n_rows[config.fold] += label_stats.count(config.watched)
    return {
        fold: np.sqrt(totals[fold] / max(n, 1)).tolist() for fold, n in n_rows.items()
    }


@dataclass(frozen=True, kw_only=True)
class RandomForest(_TreeLearner):
    """The mean of ``n_trees`` trees, each trained on its own bootstrap sample.

    A row's bootstrap weight is derived from a hash of its key, so samples are never materialized
    and are deterministic across task retries.
    """

    def fit(self, examples: Examples) -> TreeModels:
        label_stats = _LabelStats(examples, "squared")
        members = []
        configs = [
            self._recipe(
                label_stats,
                "squared",
                fold,
                seed=seed + fold * self.n_trees,
                bootstrap=True,
            )
            for fold in range(examples.n_folds)
            for seed in range(self.seed, self.seed + self.n_trees)
            if label_stats.outside(fold)
        ]
        if configs:
            with self._binned(examples, label_stats) as rows, _create_trainer(
                rows, configs
            ) as trainer:
                member_trees = trainer.grow(dict.fromkeys(configs, range(1)))
        for config in configs:
            # Trees are trained on centred labels to keep the histograms precise; add the mean back.
            (tree,) = rows.bins.for_values(member_trees[config])
            mean, low, high = label_stats.outside(config.fold)
            tree = replace(tree, value=(mean + tree.value).clip(low, high))
            members.append(
                Member(config.fold, config.seed, 0.0, PackedTrees.of([tree]))
            )
        return TreeModels(examples.inputs, "squared", members)
