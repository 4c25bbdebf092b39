"""Speculative tree training for very large datasets, growing several levels per pass.

Based on Gehrke, Ganti, Ramakrishnan and Loh, "BOAT: Optimistic Decision Tree Construction" (1999).
A draft tree is first grown on a sample. One full pass then builds histograms for the draft's
deepest nodes, which sum to the histograms of their ancestors. From the root down, each exact split
that matches the draft's validates the level below it. Subtrees under a mismatch are redrafted.

The sample therefore affects only the number of passes, never the resulting tree.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from lumenfold.models.trees.by_rows import (
    MAX_HISTOGRAM_CELLS,
    DataParallelTrainer,
    MemberTree,
)
from lumenfold.models.trees.growth import ROOT, TreeBuilder, Split
from lumenfold.models.trees.recipes import MemberConfig
from lumenfold.models.trees.training import BinnedRows
from lumenfold.models.trees.tree import PackedTrees

# Session config for the rows per core at which a full pass costs more than a draft's small jobs.
SPECULATION_ROWS_CONF = "spark.lumenfold.draftFromRowsPerCore"
SPECULATION_MIN_ROWS_PER_CORE = 2_000_000
SAMPLE_ONE_IN = 32
# When speculation saves less than half of the passes, it is paused for this many trees.
SPECULATION_PAUSE_TREES = 20


def should_speculate(spark: SparkSession, n_rows: int) -> bool:
    """Return whether a pass over ``n_rows`` rows is expensive enough to justify speculation."""
    min_rows_per_core = int(
        spark.conf.get(SPECULATION_ROWS_CONF, str(SPECULATION_MIN_ROWS_PER_CORE))
    )
    return n_rows >= min_rows_per_core * spark.sparkContext.defaultParallelism


def _next_draft_nodes(draft: MemberTree) -> dict[int, int]:
    """Return the draft's next nodes, skipping the last level as no histograms are built below it."""
    max_depth = draft.recipe.shape.max_depth
    return {
        node: node for node in draft.tree.frontier() if node.bit_length() < max_depth
    }


def _draft_frontier(tree: TreeBuilder, draft: TreeBuilder) -> dict[int, int]:
    """Map each draft leaf at or below the tree's frontier to the frontier node it falls under."""
    parents = set(draft.parents())

    def iter_leaves(node: int) -> Iterator[int]:
        if node in parents:
            yield from iter_leaves(2 * node)
            yield from iter_leaves(2 * node + 1)
        else:
            yield node

    return {
        leaf: frontier_node
        for frontier_node in tree.frontier()
        for leaf in iter_leaves(frontier_node)
    }


def _accept_splits(
    tree: TreeBuilder, draft: TreeBuilder, splits: Mapping[int, Split]
) -> None:
    """Add to ``tree`` the ``splits`` of the nodes to which the draft routed the correct rows."""
    for node in sorted(splits):
        parent_split = tree.splits.get(node // 2)
        if node == ROOT or (
            parent_split and parent_split.question == draft.splits[node // 2].question
        ):
            tree.splits[node] = splits[node]


class SpeculativeTrainer(DataParallelTrainer):
    """A :class:`DataParallelTrainer` that drafts trees with a second trainer kept in sync on a sample."""

    def __init__(self, rows: BinnedRows):
        super().__init__(rows)
        self._sample = rows.thinned(SAMPLE_ONE_IN)
        self._on_sample = DataParallelTrainer(self._sample)
        self._paused_until = 0

    def __exit__(self, *error) -> None:
        self._on_sample.__exit__(*error)
        self._sample.close()
        super().__exit__(*error)

    def _add(self, trees: Mapping[MemberConfig, PackedTrees]) -> None:
        super()._add(trees)
        self._on_sample.replay(trees)

    def _drafted(self, member_trees: Sequence[MemberTree]) -> list[MemberTree]:
        """Copy the trees' exact splits so far, and extend them with splits found on the sample."""
        drafts = [replace(m, tree=copy.deepcopy(m.tree)) for m in member_trees]
        while any(pending_nodes := list(map(_next_draft_nodes, drafts))):
            for draft, splits in zip(
                drafts, self._on_sample.search(drafts, pending_nodes, SAMPLE_ONE_IN)
            ):
                draft.tree.splits |= splits
        return drafts

    def _finish(self, member_trees: Sequence[MemberTree]) -> None:
        constraints = member_trees[0].recipe.shape
        cells_per_node = len(member_trees[0].features) * self._n_bins
        max_histograms = 2 * max(
            1, min(2**constraints.max_depth // 4, constraints.most_splits)
        )
        batch_size = max(1, MAX_HISTOGRAM_CELLS // (max_histograms * cells_per_node))
        for start in range(0, len(member_trees), batch_size):
            if self._n_changes < self._paused_until:
                super()._finish(member_trees[start:])
                return
            self._finish_from_drafts(member_trees[start : start + batch_size])

    def _finish_from_drafts(self, member_trees: Sequence[MemberTree]) -> None:
        n_passes = 0
        while any(m.tree.frontier() for m in member_trees):
            drafts = self._drafted(member_trees)
            pairs = [(m.tree, draft.tree) for m, draft in zip(member_trees, drafts)]
            exact_splits = self.search(
                drafts, [_draft_frontier(*pair) for pair in pairs]
            )
            for pair, splits in zip(pairs, exact_splits):
                _accept_splits(*pair, splits)
            n_passes += 1
        if 2 * n_passes > member_trees[0].recipe.shape.max_depth + 1:
            self._paused_until = self._n_changes + 1 + SPECULATION_PAUSE_TREES
