"""Per-block training logic for one ensemble member: configuration, state and histograms."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cache
from typing import NamedTuple

import numpy as np

from lumenfold.models.trees.binning import MISSING_BIN
from lumenfold.models.trees.blocks import (
    PER_ROW,
    RUN_COST,
    WORD_BITS,
    Block,
    BinnedFeatureGroup,
)
from lumenfold.models.trees.growth import ROOT, TreeBuilder, TreeConstraints
from lumenfold.models.trees.losses import LOSSES, FixedPointGrid
from lumenfold.models.trees.tree import Tree

# Histograms are filled in chunks of about this many entries, so each chunk fits in the CPU cache.
SCATTER_CHUNK_SIZE = 2**15
# Minimum number of entries at which it pays to run separate array operations per feature.
MANY_ENTRIES_THRESHOLD = 1_500
# Evaluating up to this many split conditions on all rows is faster than partitioning node by node.
FEW_CONDITIONS_THRESHOLD = 64
# Minimum number of entries per pair of bins at which a joint histogram of two features is faster.
ENTRIES_PER_PAIR = 4


@cache
def _bootstrap_count_table() -> np.ndarray:
    """Return a lookup table from 16-bit hash to bootstrap sample count, Poisson with mean 1."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
    return cdf.searchsorted((np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


@dataclass(frozen=True, kw_only=True)
class MemberConfig:
    """Training configuration of one ensemble member: one seed's booster, or one tree of a forest.

    Training excludes the held-out ``fold`` and the validation fold ``watched``, on which the error
    is measured. With ``bootstrap``, each row is weighted by its sample count. Derivatives are
    summed on the fixed-point ``grid``, and squared errors on ``error_grid``.
    """

    fold: int
    seed: int
    start: float
    shape: TreeConstraints
    feature_share: float
    loss: str
    grid: FixedPointGrid
    error_grid: FixedPointGrid
    rate: float = 1.0
    watched: int | None = None
    bootstrap: bool = False

    def features(self, tree_index: int, n_features: int) -> np.ndarray:
        """Return the sorted indices of the random feature subset that a tree may use."""
        n_selected = min(n_features, max(1, round(self.feature_share * n_features)))
        rng = np.random.default_rng([self.seed, self.fold, tree_index])
        return np.sort(rng.choice(n_features, n_selected, replace=False))

    def weights(self, block: Block) -> np.ndarray:
        """Return each row's sample weight, which is zero for rows excluded from training."""
        train_mask = (block.folds != self.fold) & (
            block.labels >= LOSSES[self.loss].lowest_label
        )
        if self.watched is not None:
            train_mask &= block.folds != self.watched
        if not self.bootstrap:
            return train_mask
        multiplier, offset = np.random.default_rng(self.seed).integers(2**62, size=2)
        seeded_hashes = block.hashes * (2 * multiplier + 1) + 2 * offset
        return train_mask * _bootstrap_count_table().take(
            seeded_hashes >> 48 & 2**16 - 1
        )

    def finished(self, builder: TreeBuilder) -> Tree:
        """Return the built tree with its values clipped and scaled by the learning rate."""
        tree = builder.tree()
        max_step = LOSSES[self.loss].largest_step
        tree.value[:] = self.rate * tree.value.clip(-max_step, max_step)
        return tree


@dataclass(frozen=True)
class MemberState:
    """Training state of one member on one block.

    ``scores`` are relative to the member's initial score. ``errors`` holds the sum of squared
    errors on the validation rows for each tree count, starting at 0.
    """

    scores: np.ndarray = field(default_factory=lambda: np.zeros(1, np.float32))
    errors: np.ndarray = field(default_factory=lambda: np.empty(0))

    def after(
        self, trees: Iterable[Tree], block: Block, config: MemberConfig
    ) -> MemberState:
        """Return the state after adding ``trees``, whose thresholds are bin indices."""
        scores = np.broadcast_to(self.scores, block.labels.shape)
        if config.watched is None:
            return MemberState(sum(map(block.leaf_values, trees), scores))
        val_rows = np.flatnonzero(block.folds == config.watched)

        def compute_error() -> float:
            predictions = LOSSES[config.loss].output(
                scores[val_rows] + np.float64(config.start)
            )
            return config.error_grid.round(
                (predictions - block.labels[val_rows]) ** 2
            ).sum()

        errors = [] if len(self.errors) else [compute_error()]
        for tree in trees:
            scores = scores + block.leaf_values(tree)
            errors.append(compute_error())
        return MemberState(scores, np.append(self.errors, errors))


class HistogramBuilder:
    """Sums a block's derivatives by feature and bin for the nodes of a tree being built.

    Rows are ordered densest first, so within any node the rows that have a value for a feature
    precede those where it is missing.
    """

    def __init__(
        self,
        block: Block,
        config: MemberConfig,
        state: MemberState,
        features: np.ndarray,
        tree: TreeBuilder,
    ):
        self._block, order = block.fullest_first
        self._tree, self._recipe, self._weights = (
            tree,
            config,
            config.weights(self._block),
        )
        self._scores = np.broadcast_to(state.scores, order.shape).take(order)
        self._rows_at: dict[int, np.ndarray] = {}
        self._of_all_rows: np.ndarray | None = None
        self._chosen = {}
        for kind, group in enumerate(self._block.shelves):
            if len(positions := np.flatnonzero(block.kind[features] == kind)):
                indices = block.line[features[positions]]
                if kind != PER_ROW:
                    # Shared bin arrays are small, and are read several features at a time.
                    group = replace(
                        group, bins=group.bins[indices], ends=group.ends[indices]
                    )
                    indices = np.arange(len(indices))
                self._chosen[kind] = _SelectedFeatures(group, indices, positions)

    def _derivatives(self, rows: np.ndarray | slice) -> np.ndarray:
        if self._of_all_rows is not None:
            return self._of_all_rows.take(rows)
        config, labels = self._recipe, self._block.labels
        scores = self._scores[rows] + np.float64(config.start)
        derivatives = LOSSES[config.loss].derivatives(labels[rows], scores, config.grid)
        if config.bootstrap:
            derivatives *= self._weights[rows]
        return derivatives

    def _rows(self, node: int) -> np.ndarray:
        if node == ROOT and node not in self._rows_at:
            self._rows_at[ROOT] = np.flatnonzero(self._weights.astype(bool, copy=False))
        elif node not in self._rows_at:
            parent = node // 2
            child_rows = self._block.divide(
                self._rows(parent), self._tree.splits[parent].question
            )
            self._rows_at[2 * parent], self._rows_at[2 * parent + 1] = child_rows
        return self._rows_at[node]

    def _rows_of_level(self, nodes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`_in_order`, but avoid materializing the ancestors' rows where possible."""
        ancestors = {
            node >> shift for node in nodes for shift in range(1, node.bit_length())
        }
        if (
            self._of_all_rows is not None
            or len(ancestors) > FEW_CONDITIONS_THRESHOLD
            or len(nodes) > WORD_BITS
        ):
            return self._in_order(list(map(self._rows, nodes)))
        subtree_masks = defaultdict(int)
        for bit, node in enumerate(nodes):
            for shift in range(node.bit_length()):
                subtree_masks[node >> shift] |= 1 << bit
        splits = (
            (
                self._tree.splits[n].question,
                subtree_masks[2 * n],
                subtree_masks[2 * n + 1],
            )
            for n in ancestors
        )
        node_indices = self._block.reached(splits, len(nodes))
        rows = np.flatnonzero(
            (node_indices < len(nodes)) & self._weights.astype(bool, copy=False)
        )
        return rows, node_indices.take(rows).astype(int)

    def _in_order(
        self, rows_by_node: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes' combined rows in ascending order, and each row's node index."""
        if len(rows_by_node) == 1:
            return rows_by_node[0], np.zeros(len(rows_by_node[0]), int)
        node_indices = np.full(len(self._weights), -1, np.int32)
        for node_index, rows in enumerate(rows_by_node):
            node_indices[rows] = node_index
        rows = np.flatnonzero(node_indices >= 0)
        return rows, node_indices.take(rows).astype(int)

    def _add_root(self, histogram: np.ndarray) -> None:
        """Fill the root histogram. Most rows are training rows, so scan all and zero the rest."""
        if self._of_all_rows is None:
            self._of_all_rows = self._derivatives(slice(None))
            np.putmask(self._of_all_rows, np.logical_not(self._weights), 0)
        for kind, (group, indices, positions) in self._chosen.items():
            values, ends = self._of_all_rows, group.ends[indices]
            if kind != PER_ROW:
                values = np.zeros(group.bins.shape[1], complex)
                np.add.at(values, group.entry_of_row, self._of_all_rows)
            unpaired_ends = ends.copy()
            longest_first = ends.argsort()[::-1].tolist()
            for pair in map(list, zip(longest_first[::2], longest_first[1::2])):
                if ends[pair[1]] >= ENTRIES_PER_PAIR * histogram.shape[1] ** 2:
                    ends[pair], unpaired_ends[pair] = ends[pair[0]], 0
                    pair_bins = [
                        group.bins[index, : ends[pair[0]]] for index in indices[pair]
                    ]
                    histogram[positions[pair]] += _paired_histograms(
                        *pair_bins, values, histogram.shape[1]
                    )
            for feature, chunk in _iter_feature_chunks(unpaired_ends.tolist()):
                bins = group.bins[indices[feature], chunk].astype(int)
                np.add.at(histogram[positions[feature]], bins, values[chunk])
            histogram[positions, MISSING_BIN] += _suffix_sums(ends, values)

    def add(self, nodes: Sequence[int], histograms: np.ndarray) -> None:
        """Accumulate the rows of disjoint ``nodes`` into a (nodes, features, bins) array."""
        if ROOT in nodes:
            self._add_root(histograms[0])
            return
        rows, node_indices = self._rows_of_level(nodes)
        if not len(rows):
            return
        terms = _HistogramUpdates(node_indices, rows, self._derivatives(rows))
        for kind, chosen in self._chosen.items():
            (_add_rows if kind == PER_ROW else _add_shared_entries)(
                histograms, chosen, terms
            )


def _suffix_sums(starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the sum of ``values[start:]`` for each of ``starts``."""
    boundaries = np.unique(starts[starts < len(values)])
    segment_sums = np.append(np.add.reduceat(values, boundaries), 0)
    return segment_sums[::-1].cumsum()[::-1][boundaries.searchsorted(starts)]


def _paired_histograms(
    first_bins: np.ndarray, second_bins: np.ndarray, values: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute two features' histograms as marginals of a joint one, with one addition per entry."""
    joint = np.zeros((n_bins, n_bins), complex)
    for _, chunk in _iter_feature_chunks([len(first_bins)]):
        flat_indices = first_bins[chunk] * np.uint16(n_bins) + second_bins[chunk]
        np.add.at(joint.ravel(), flat_indices.astype(int), values[chunk])
    return np.array([joint.sum(axis=1), joint.sum(axis=0)])


def _iter_feature_chunks(lengths: Sequence[int]) -> Iterator[tuple[int, slice]]:
    """Yield (feature, slice) chunks over each feature's first ``lengths`` entries, round-robin."""
    for start in range(0, max(lengths), SCATTER_CHUNK_SIZE):
        for feature, length in enumerate(lengths):
            if length > start:
                yield feature, slice(start, min(length, start + SCATTER_CHUNK_SIZE))


class _SelectedFeatures(NamedTuple):
    """A tree's features in one group: ``lines`` index the group, ``positions`` the histogram."""

    shelf: BinnedFeatureGroup
    lines: np.ndarray
    positions: np.ndarray

    def bins(self, feature_slice: slice, entries: np.ndarray) -> np.ndarray:
        """Return the bins of a slice of the features, with shape (features, entries)."""
        bins = self.shelf.bins
        if len(self.lines) == len(bins):
            return bins[feature_slice].take(entries, axis=1, mode="wrap")
        return bins.take(
            self.lines[feature_slice, None] * bins.shape[1] + entries, mode="wrap"
        )


class _HistogramUpdates(NamedTuple):
    """Histogram increments, each for one node and at the bins of one feature group entry."""

    nodes: np.ndarray
    entries: np.ndarray
    amounts: np.ndarray

    def totals(self, n_nodes: int, n_entries: int) -> np.ndarray:
        totals = np.zeros((n_nodes, n_entries), complex)
        np.add.at(totals.ravel(), self.nodes * n_entries + self.entries, self.amounts)
        return totals

    def summed(self, n_nodes: int, n_entries: int) -> _HistogramUpdates:
        """Aggregate the updates into one per distinct (node, entry) pair."""
        keys = self.nodes * n_entries + self.entries
        is_present = np.zeros(n_nodes * n_entries, bool)
        is_present[keys] = True
        unique_keys = np.flatnonzero(is_present)
        index_by_key = np.empty(len(is_present), np.int32)
        index_by_key[unique_keys] = np.arange(len(unique_keys), dtype=np.int32)
        sums = np.zeros(len(unique_keys), complex)
        np.add.at(sums, index_by_key.take(keys).astype(int), self.amounts)
        nodes = unique_keys // n_entries
        return _HistogramUpdates(nodes, unique_keys - nodes * n_entries, sums)


def _add_shared_entries(
    histograms: np.ndarray, chosen: _SelectedFeatures, of_rows: _HistogramUpdates
) -> None:
    """Accumulate shared features, pre-aggregating by node and entry unless few rows share one."""
    entry_of_row = chosen.shelf.entry_of_row
    n_entries = chosen.shelf.bins.shape[1]
    terms = of_rows._replace(entries=entry_of_row.take(of_rows.entries))
    if RUN_COST * n_entries <= len(entry_of_row):
        terms = terms.summed(len(histograms), n_entries)
    _scatter_add(histograms, chosen, terms)


def _add_rows(
    histograms: np.ndarray, chosen: _SelectedFeatures, terms: _HistogramUpdates
) -> None:
    """Accumulate each feature up to its end offset, and bulk-add later rows to the missing bin."""
    if (n_terms := len(terms.entries)) < MANY_ENTRIES_THRESHOLD:
        _scatter_add(histograms, chosen, terms)
        return
    lengths = terms.entries.searchsorted(chosen.shelf.ends[chosen.lines])
    _scatter_add(histograms, chosen, terms, lengths.tolist())

    boundaries, segment_by_feature = np.unique(lengths, return_inverse=True)
    segment_ids = np.arange(len(boundaries)).repeat(np.diff(boundaries, append=n_terms))
    tail = _HistogramUpdates(
        terms.nodes[boundaries[0] :], segment_ids, terms.amounts[boundaries[0] :]
    )
    suffix_sums = tail.totals(len(histograms), len(boundaries))[:, ::-1].cumsum(axis=1)[
        :, ::-1
    ]
    histograms[:, chosen.positions, MISSING_BIN] += suffix_sums[:, segment_by_feature]


def _scatter_add(
    histograms: np.ndarray,
    chosen: _SelectedFeatures,
    terms: _HistogramUpdates,
    lengths: Sequence[int] = (),
) -> None:
    """Scatter-add ``terms`` for the ``chosen`` features, optionally only the first ``lengths``.

    ``np.add.at`` is fastest with native-width indices, and ``take`` with ``mode="wrap"``.
    """
    (nodes, entries, values), (group, indices, positions) = terms, chosen
    flat = histograms.ravel()
    node_offsets = nodes * histograms[0].size
    feature_offsets = positions * histograms.shape[2]
    if lengths or len(entries) >= MANY_ENTRIES_THRESHOLD:
        node_offsets = node_offsets.astype(np.min_scalar_type(histograms.size))
        indices = indices.tolist()
        feature_offsets = feature_offsets.tolist()
        for feature, chunk in _iter_feature_chunks(
            lengths or [len(entries)] * len(indices)
        ):
            flat_indices = group.bins[indices[feature]].take(
                entries[chunk], mode="wrap"
            )
            if len(histograms) > 1:
                flat_indices = node_offsets[chunk] + flat_indices
            np.add.at(
                flat[feature_offsets[feature] :],
                flat_indices.astype(int),
                values[chunk],
            )
        return
    step = SCATTER_CHUNK_SIZE // max(1, len(entries))
    tiled_values = values[None].repeat(min(step, len(indices)), axis=0).ravel()
    for start in range(0, len(indices), step):
        chunk = slice(start, start + step)
        flat_indices = chosen.bins(chunk, entries) + feature_offsets[chunk, None]
        if len(histograms) > 1:
            flat_indices += node_offsets
        np.add.at(flat, flat_indices.ravel(), tiled_values[: flat_indices.size])
