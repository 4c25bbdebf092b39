"""Member-parallel tree training for tables measured to be small, with many trees per Spark job.

With few rows, a level's histograms are larger than the data and job overhead dominates. So, as in
a broadcast join, the rows are replicated and the ensemble members are partitioned instead.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from lumenfold.models.trees.blocks import Block
from lumenfold.models.trees.growth import ROOT, TreeBuilder, find_best_split
from lumenfold.models.trees.recipes import HistogramBuilder, MemberConfig, MemberState
from lumenfold.models.trees.training import BinnedRows, Trainer, MemberStates
from lumenfold.models.trees.tree import PackedTrees, Tree


@dataclass(frozen=True, kw_only=True)
class _GrowthResult(MemberState):
    """A member's state, together with the trees grown since its previous state."""

    trees: PackedTrees


def _grow_tree(
    block: Block,
    recipe: MemberConfig,
    standing: MemberState,
    tree_index: int,
    n_bins: int,
) -> Tree:
    features = recipe.features(tree_index, len(block.kind))
    tree = TreeBuilder(recipe.shape)
    histogram_builder = HistogramBuilder(block, recipe, standing, features, tree)
    leaf_histograms = {}
    for node in tree.to_count():
        new_histograms = {node: np.zeros((len(features), n_bins), complex)}
        histogram_builder.add([node], new_histograms[node][None])
        if node != ROOT:
            new_histograms[node ^ 1] = leaf_histograms.pop(node // 2)
            new_histograms[node ^ 1] -= new_histograms[node]
        for leaf, histogram in new_histograms.items():
            tree.splits[leaf] = find_best_split(histogram, features, recipe.shape)
            if tree.splits[leaf].gain and leaf.bit_length() < recipe.shape.max_depth:
                leaf_histograms[leaf] = histogram
    return recipe.finished(tree)


def _grow_member(
    n_bins: int,
    numbers: range,
    block: Block,
    recipe: MemberConfig,
    standing: MemberState,
) -> _GrowthResult:
    trees = []
    for tree_index in numbers:
        trees.append(_grow_tree(block, recipe, standing, tree_index, n_bins))
        if not recipe.bootstrap:
            standing = standing.after(trees[-1:], block, recipe)
    return _GrowthResult(standing.scores, standing.errors, trees=PackedTrees.of(trees))


def _replay_member(
    trees: PackedTrees, block: Block, recipe: MemberConfig, standing: MemberState
) -> MemberState:
    return standing.after(trees, block, recipe)


class MemberParallelTrainer(Trainer):
    """A trainer in which each task trains a subset of the ``members`` on its own copy of the rows."""

    def __init__(self, rows: BinnedRows, members: Sequence[MemberConfig]):
        super().__init__(rows)
        n_partitions = rows.blocks.getNumPartitions()
        self._shares = [
            members[partition_id::n_partitions] for partition_id in range(n_partitions)
        ]

    def grow(
        self, tree_ranges: Mapping[MemberConfig, range]
    ) -> dict[MemberConfig, PackedTrees]:
        self._change(self._shared_out(partial(_grow_member, self._n_bins), tree_ranges))
        self._settle()
        new_trees = (
            self._standings.flatMap(dict.items)
            .mapValues(lambda result: result.trees)
            .collect()
        )
        self._free_superseded()
        return dict(new_trees)

    def _adding(
        self, trees: Mapping[MemberConfig, PackedTrees]
    ) -> Callable[..., MemberStates]:
        return self._shared_out(_replay_member, trees)

    def _shared_out(
        self, func: Callable, arg_by_member: Mapping
    ) -> Callable[..., MemberStates]:
        """Return a state update that applies ``func`` to a partition's members in ``arg_by_member``."""
        members_by_partition = self._shares

        def update_states(
            partition_id: int, block: Block, states: MemberStates
        ) -> MemberStates:
            members = (
                member
                for member in members_by_partition[partition_id]
                if member in arg_by_member
            )
            return {
                m: func(arg_by_member[m], block, m, states.get(m, MemberState()))
                for m in members
            }

        return update_states
