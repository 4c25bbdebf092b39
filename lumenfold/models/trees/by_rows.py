"""Data-parallel tree training over partitioned rows, with one shuffle per tree level.

Each task builds partial histograms from its own rows for all members. The histograms are shuffled
by node, and the reducers sum them and find the best splits. Only the splits are collected to the
driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from lumenfold.models.trees.blocks import Block
from lumenfold.models.trees.growth import TreeBuilder, Split, find_best_split
from lumenfold.models.trees.recipes import HistogramBuilder, MemberConfig, MemberState
from lumenfold.models.trees.training import Trainer, MemberStates
from lumenfold.models.trees.tree import PackedTrees, Tree

# Each pass batches as many trees as possible without exceeding this many histogram cells.
MAX_HISTOGRAM_CELLS = 8_000_000
# Maximum partial histograms a reducer sums per node; extra shuffle stages aggregate the rest.
HISTOGRAM_FAN_IN = 256


@dataclass(frozen=True)
class MemberTree:
    """A member's in-progress tree and the features it may split on."""

    recipe: MemberConfig
    features: np.ndarray
    tree: TreeBuilder


class _HistogramKey(NamedTuple):
    """Shuffle key of a histogram.

    ``sapling`` is the tree index and ``tasks`` is the task group. ``family`` is the root of a
    subtree whose nodes are partitioned to the same reducer.
    """

    sapling: int
    family: int
    tasks: int
    node: int

    def reducer(self) -> int:
        return hash((self.sapling, self.family, self.tasks))


class _SparseHistogram(NamedTuple):
    """Shuffle encoding of a histogram: only its non-zero cells, which are few in deep levels."""

    shape: tuple[int, ...]
    filled: np.ndarray
    gradients: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, histogram: np.ndarray) -> _SparseHistogram:
        """Encode ``histogram`` losslessly. Small integer weights are stored as ``uint16``."""
        cells = histogram.ravel()
        nonzero_mask = (cells.view(float) != 0).view(np.uint16) != 0
        sums = cells.take(np.flatnonzero(nonzero_mask))
        counts = sums.imag.clip(0, 2**16 - 1).astype(np.uint16)
        weights = counts if np.array_equal(counts, sums.imag) else sums.imag.copy()
        return cls(
            histogram.shape, np.packbits(nonzero_mask), sums.real.copy(), weights
        )

    def add_to(self, histogram: np.ndarray) -> None:
        sums = self.gradients.astype(complex)
        sums.imag = self.weights
        np.add.at(
            histogram.ravel(),
            np.flatnonzero(np.unpackbits(self.filled).view(bool)),
            sums,
        )


_Histograms = Iterable[tuple[_HistogramKey, np.ndarray]]
_SparseHistograms = Iterable[tuple[_HistogramKey, _SparseHistogram]]
# For each tree, maps every node that needs a histogram to its subtree root (its ``family``).
NodeRequests = Sequence[Mapping[int, int]]


def _build_histograms(
    saplings: Sequence[MemberTree],
    wanted: NodeRequests,
    n_bins: int,
    task: int,
    pairs: Iterable[tuple[Block, MemberStates]],
) -> _Histograms:
    """Build one partition's partial histograms for the requested nodes."""
    totals = [
        np.zeros((len(nodes), len(member.features), n_bins), complex)
        for member, nodes in zip(saplings, wanted)
    ]
    for block, states in pairs:
        for member, nodes, histograms in zip(saplings, wanted, totals):
            if nodes:
                state = states.get(member.recipe, MemberState())
                builder = HistogramBuilder(
                    block, member.recipe, state, member.features, member.tree
                )
                builder.add(list(nodes), histograms)
    for tree_index, (nodes, histograms) in enumerate(zip(wanted, totals)):
        for (node, subtree_root), histogram in zip(nodes.items(), histograms):
            yield _HistogramKey(tree_index, subtree_root, task, node), histogram


def _shuffle_histograms(histograms: RDD, n_reducers: int) -> RDD:
    return histograms.mapValues(_SparseHistogram.of).partitionBy(
        n_reducers, _HistogramKey.reducer
    )


def _sum_histograms(shares: _SparseHistograms) -> dict[_HistogramKey, np.ndarray]:
    totals = {}
    for key, partial_histogram in shares:
        if key not in totals:
            totals[key] = np.zeros(partial_histogram.shape, complex)
        partial_histogram.add_to(totals[key])
    return totals


def _rekey_for_next_shuffle(fan_in: int, histograms: _Histograms) -> _Histograms:
    for key, histogram in histograms:
        yield key._replace(tasks=key.tasks // fan_in), histogram


def _with_siblings(shares: _SparseHistograms) -> _Histograms:
    """Yield each node's histogram and its sibling's, derived by subtraction from the parent.

    Both are rekeyed as subtree roots so they can serve as parents for the next level.
    """
    totals = _sum_histograms(shares)
    for key, histogram in totals.items():
        if key.node != key.family:
            yield key._replace(family=key.node), histogram
            if (parent := totals.get(key._replace(node=key.family))) is not None:
                yield key._replace(
                    family=key.node ^ 1, node=key.node ^ 1
                ), parent - histogram


def _with_ancestors(shares: _SparseHistograms) -> _Histograms:
    """Return each node's histogram and, by summation, its ancestors' up to the subtree root."""
    totals = defaultdict(complex)
    for key, histogram in _sum_histograms(shares).items():
        for height in range(1 + key.node.bit_length() - key.family.bit_length()):
            totals[key._replace(node=key.node >> height)] += histogram
    return totals.items()


def _find_best_splits(
    saplings: Sequence[MemberTree], histograms: RDD
) -> list[dict[int, Split]]:
    """Find each node's best split on the executors and collect the results by tree."""
    search_args = [(m.features, m.recipe.shape) for m in saplings]
    splits = [{} for _ in saplings]
    splits_rdd = histograms.map(
        lambda kv: (kv[0], find_best_split(kv[1], *search_args[kv[0].sapling]))
    )
    for key, split in splits_rdd.collect():
        splits[key.sapling][key.node] = split
    return splits


def _next_level_requests(
    saplings: Sequence[MemberTree], tree_indices: range
) -> NodeRequests:
    return [
        (
            {node: node // 2 for node in member.tree.to_count()}
            if tree_index in tree_indices
            else {}
        )
        for tree_index, member in enumerate(saplings)
    ]


class DataParallelTrainer(Trainer):
    """Trainer in which each task processes its partition of the rows for all members."""

    def grow(
        self, tree_ranges: Mapping[MemberConfig, range]
    ) -> dict[MemberConfig, PackedTrees]:
        member_trees = {config: [] for config in tree_ranges}
        for step in range(max(map(len, tree_ranges.values()))):
            tree_ids = {
                config: ids[step]
                for config, ids in tree_ranges.items()
                if step < len(ids)
            }
            for config, tree in self._one_tree_each(tree_ids):
                member_trees[config].append(tree)
            self._add(
                {c: PackedTrees.of(trees[step:]) for c, trees in member_trees.items()}
            )
        return {config: PackedTrees.of(trees) for config, trees in member_trees.items()}

    def search(
        self, saplings: Sequence[MemberTree], wanted: NodeRequests, weight: int = 1
    ) -> list[dict[int, Split]]:
        """Find splits for all nodes from each subtree root down to the requested ones, in one pass.

        The requested nodes must partition their subtree root's rows. Each row counts ``weight``
        times.
        """
        histograms = self._by_family(saplings, wanted).mapPartitions(_with_ancestors)
        splits = _find_best_splits(
            saplings, histograms.mapValues(lambda sums: weight * sums)
        )
        self._free_superseded()
        return splits

    def _one_tree_each(
        self, tree_ids: Mapping[MemberConfig, int]
    ) -> Iterator[tuple[MemberConfig, Tree]]:
        members = [
            MemberTree(
                config,
                config.features(tree_id, self._n_features),
                TreeBuilder(config.shape),
            )
            for config, tree_id in tree_ids.items()
        ]
        self._finish(members)
        return (
            (member.recipe, member.recipe.finished(member.tree)) for member in members
        )

    def _finish(self, saplings: Sequence[MemberTree]) -> None:
        self._descend(saplings, range(len(saplings)))

    def _descend(
        self,
        saplings: Sequence[MemberTree],
        group: range,
        parent_rdd: RDD | None = None,
    ) -> None:
        """Grow the trees in ``group`` to completion, starting from the ``parent_rdd`` histograms.

        The trees share each pass until their histograms exceed ``MAX_HISTOGRAM_CELLS``. The group
        is then halved and each half is grown recursively.
        """
        level_rdd = parent_rdd
        cells_per_node = len(saplings[0].features) * self._n_bins
        while any(requests := _next_level_requests(saplings, group)):
            if (
                len(group) > 1
                and sum(map(len, requests)) * cells_per_node > MAX_HISTOGRAM_CELLS
            ):
                if level_rdd is not parent_rdd:
                    # Both halves read this level from the cache, so its shuffle files can be removed.
                    level_rdd.persist(StorageLevel.MEMORY_AND_DISK)._jrdd.count()
                    level_rdd.cleanShuffleDependencies()
                for half in (group[: len(group) // 2], group[len(group) // 2 :]):
                    self._descend(saplings, half, level_rdd)
                break
            level_rdd = self._by_family(saplings, requests, level_rdd).mapPartitions(
                _with_siblings
            )
            for member, splits in zip(saplings, _find_best_splits(saplings, level_rdd)):
                member.tree.splits |= splits
            self._free_superseded()
        if level_rdd is not parent_rdd:
            level_rdd.cleanShuffleDependencies()
            if level_rdd.is_cached:
                level_rdd.unpersist()

    def _by_family(
        self,
        saplings: Sequence[MemberTree],
        wanted: NodeRequests,
        parent_rdd: RDD | None = None,
    ) -> RDD:
        """Return partial histograms of the requested nodes, partitioned by subtree.

        If ``parent_rdd`` is given, the subtree roots' histograms are included from it.
        """
        subtrees = {
            (i, root) for i, nodes in enumerate(wanted) for root in nodes.values()
        }
        n_cores = self._blocks.context.defaultParallelism
        n_tasks = self._blocks.getNumPartitions()
        n_reducers = min(n_cores, len(subtrees))
        rekey = partial(_rekey_for_next_shuffle, HISTOGRAM_FAN_IN)
        # Avoid serializing the splits of trees with no requested nodes; tasks don't need them.
        task_members = [
            member if nodes else replace(member, tree=TreeBuilder(member.recipe.shape))
            for member, nodes in zip(saplings, wanted)
        ]
        build_partials = partial(_build_histograms, task_members, wanted, self._n_bins)
        partials = (
            self._with_standings()
            .mapPartitionsWithIndex(build_partials)
            .mapPartitions(rekey)
        )
        while (n_tasks := math.ceil(n_tasks / HISTOGRAM_FAN_IN)) > 1:
            shuffled = _shuffle_histograms(partials, n_tasks * n_reducers)
            partials = shuffled.mapPartitions(
                lambda records: rekey(_sum_histograms(records).items())
            )
        partitioned = _shuffle_histograms(partials, n_reducers)
        if parent_rdd is None:
            return partitioned
        # Both RDDs are co-partitioned, so the union merges matching partitions. A union before
        # the shuffle would send every histogram through a second Python worker.
        root_histograms = parent_rdd.filter(
            lambda kv: (kv[0].sapling, kv[0].node) in subtrees
        )
        return partitioned.union(_shuffle_histograms(root_histograms, n_reducers))
