"""Compressed columnar blocks of binned training rows, cached on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pandas.util import hash_array

from lumenfold.models.base import get_fold_ids
from lumenfold.models.trees.binning import MISSING_BIN, FeatureBins
from lumenfold.models.trees.growth import SplitCondition
from lumenfold.models.trees.tree import LEAF, Tree
from lumenfold.operators.feature_set import FeatureSet

BLOCK_ROWS = 60_000
# A run tends to span a few leaves, so it costs about as much as this many individual rows.
RUN_COST = 3
# Rows sampled to find the feature that determines the most others. The dependencies are then
# verified against all rows.
PROBED_ROWS = 256
# Maximum number of nodes that fit in a single-word bitmask.
WORD_BITS = 64
# Feature encodings: one bin per row, per run of rows, or per equivalence class of rows.
PER_ROW, PER_RUN, PER_CLASS = range(3)

ColumnGetter = Callable[[int], np.ndarray]
Part = TypeVar("Part")


def _select_run_length_features(
    get_column: ColumnGetter, n_features: int, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features to run-length encode, and each row's run index.

    Selects as many of the least frequently changing features as minimizes the histogram cost.
    """
    columns = map(get_column, range(n_features))
    changes = np.array([np.packbits(bins[1:] != bins[:-1]) for bins in columns])
    feature_order = np.bitwise_count(changes).sum(axis=1).argsort(kind="stable")
    any_changes = np.bitwise_or.accumulate(changes[feature_order])
    n_runs = 1 + np.bitwise_count(any_changes).sum(axis=1, dtype=int)
    cutoff = (np.arange(1, n_features + 1) * (n_rows - RUN_COST * n_runs)).argmax()
    is_run_start = np.append(1, np.unpackbits(any_changes[cutoff], count=n_rows - 1))
    return feature_order[: cutoff + 1], is_run_start.cumsum(dtype=np.int32) - 1


def _find_dependent_features(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that functionally depend on one key feature, and that key's bins.

    ``bins`` has shape (features, rows).
    """
    n_features, n_rows = bins.shape
    sample_indices = np.random.default_rng(0).choice(
        n_rows, min(n_rows, PROBED_ROWS), replace=False
    )
    sample = bins.T[sample_indices]

    def find_dependents(key: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            (sample == sample[_representative_rows(key)[key]]).all(axis=0)
        )

    candidates = list(map(find_dependents, sample.T))
    key_feature = max(range(n_features), key=lambda i: len(candidates[i]), default=None)
    if key_feature is None or len(candidates[key_feature]) < 2:
        return np.empty(0, int), np.zeros(n_rows, np.uint8)
    representatives = _representative_rows(bins[key_feature]).take(bins[key_feature])
    dependents = [
        i
        for i in candidates[key_feature]
        if (bins[i].take(representatives) == bins[i]).all()
    ]
    return np.array(dependents), bins[key_feature].copy()


def _representative_rows(entry_of_row: np.ndarray) -> np.ndarray:
    rows = np.zeros(int(entry_of_row.max()) + 1, int)
    rows[entry_of_row] = np.arange(len(entry_of_row))
    return rows


def _rank_rows_by_rarest_feature(bins: np.ndarray) -> np.ndarray:
    """Rank the rows of a (features, rows) array by their rarest non-missing feature, rarest first."""
    rarest_rank = np.full(bins.shape[1], len(bins), np.min_scalar_type(len(bins)))
    for rank, is_present in reversed(
        list(enumerate(sorted(bins != MISSING_BIN, key=np.count_nonzero)))
    ):
        np.putmask(rarest_rank, is_present, rank)
    ranks = np.empty(len(rarest_rank), np.int32)
    ranks[rarest_rank.argsort(kind="stable")] = np.arange(len(ranks))
    return ranks


def _goes_right(bins: np.ndarray, condition: SplitCondition) -> np.ndarray:
    is_right = bins > condition.last_left_bin
    if condition.missing_right:
        is_right |= bins == MISSING_BIN
    return is_right


@dataclass(frozen=True)
class BinnedFeatureGroup:
    """The ``bins`` of a group of features, with shape (features, entries). Rows may share an entry.

    ``ends`` holds, for each feature, the offset from which all remaining entries are missing.
    """

    bins: np.ndarray
    ends: np.ndarray
    entry_of_row: np.ndarray

    @classmethod
    def of(
        cls, get_column: ColumnGetter, features: np.ndarray, entry_of_row: np.ndarray
    ) -> BinnedFeatureGroup:
        """Encode ``features``, each of which must be constant across the rows of an entry."""
        rows = _representative_rows(entry_of_row)
        bins = np.empty((len(features), len(rows)), np.uint8)
        ends = np.empty(len(features), int)
        for i, feature in enumerate(features):
            bins[i] = get_column(feature).take(rows)
            ends[i] = len(bins[i].tobytes().rstrip(bytes([MISSING_BIN])))
        return cls(bins, ends, entry_of_row)


@dataclass(frozen=True)
class Block:
    """Binned rows with one byte per feature, plus their labels, folds and key hashes.

    Most features describe a location, and a location's rows are contiguous. Those features are
    run-length encoded: stored and aggregated once per run of rows that agree on all of them.
    Features that functionally depend on a single key, as yearly statistics do on the year, are
    dictionary encoded: stored once per equivalence class of rows. The rest are stored per row,
    densest rows first, so that histogram building can skip most missing values.

    For each feature, ``kind`` is the index of its group in ``shelves``, and ``line`` is its
    position within that group.
    """

    shelves: Sequence[BinnedFeatureGroup]
    kind: np.ndarray
    line: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    hashes: np.ndarray

    @classmethod
    def pack(
        cls, get_column: ColumnGetter, n_features: int, *row_arrays: np.ndarray
    ) -> Block:
        """Build a block, choosing each feature's encoding to minimize the histogram cost."""
        n_rows = len(row_arrays[0])
        encodings = np.full(n_features, PER_ROW)
        run_features, run_ids = _select_run_length_features(
            get_column, n_features, n_rows
        )
        encodings[run_features] = PER_RUN
        remaining_features = np.flatnonzero(encodings == PER_ROW)
        bins = np.empty((len(remaining_features), n_rows), np.uint8)
        for feature_bins, feature in zip(bins, remaining_features):
            feature_bins[:] = get_column(feature)
        dependents, class_ids = _find_dependent_features(bins)
        encodings[remaining_features[dependents]] = PER_CLASS
        bins[dependents] = MISSING_BIN

        groups, positions = [], np.empty(n_features, int)
        for encoding, entry_of_row in enumerate(
            [_rank_rows_by_rarest_feature(bins), run_ids, class_ids]
        ):
            features = np.flatnonzero(encodings == encoding)
            positions[features] = np.arange(len(features))
            groups.append(BinnedFeatureGroup.of(get_column, features, entry_of_row))
        return cls(groups, encodings, positions, *row_arrays)

    @classmethod
    def joined(cls, blocks: Sequence[Block]) -> Block:
        """Concatenate one or more blocks, re-encoding one feature at a time."""

        def get_column(feature: int) -> np.ndarray:
            return np.concatenate([block._column(feature) for block in blocks])

        row_arrays = map(
            np.concatenate, zip(*((b.labels, b.folds, b.hashes) for b in blocks))
        )
        return (
            cls.pack(get_column, len(blocks[0].kind), *row_arrays)
            if blocks[1:]
            else blocks[0]
        )

    def taken(self, rows: np.ndarray) -> Block:
        """Return a block containing only ``rows``, which must not be empty."""
        row_arrays = self.labels[rows], self.folds[rows], self.hashes[rows]
        return self.pack(
            lambda feature: self._column(feature, rows), len(self.kind), *row_arrays
        )

    def labelled_like(self, other: Block) -> Block:
        """Return a copy with the labels and folds of ``other``, which has the same rows in any order."""
        self_order = self.hashes.argsort()
        other_order = other.hashes.argsort()
        if not np.array_equal(self.hashes[self_order], other.hashes[other_order]):
            raise ValueError(
                "The new labels are not those of the rows that were binned."
            )
        rows = np.empty_like(self_order)
        rows[self_order] = other_order
        return replace(self, labels=other.labels[rows], folds=other.folds[rows])

    @cached_property
    def fullest_first(self) -> tuple[Block, np.ndarray]:
        """This block with its rows in the ``PER_ROW`` group's order, and the permutation applied."""
        rows = _representative_rows(self.shelves[PER_ROW].entry_of_row)
        groups = [
            replace(g, entry_of_row=g.entry_of_row[rows].astype(int))
            for g in self.shelves
        ]
        row_arrays = self.labels[rows], self.folds[rows], self.hashes[rows]
        return Block(groups, self.kind, self.line, *row_arrays), rows

    def _column(
        self, feature: int, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        group = self.shelves[self.kind[feature]]
        return group.bins[self.line[feature]].take(group.entry_of_row[rows])

    def divide(
        self, rows: np.ndarray, condition: SplitCondition
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split ``rows`` by ``condition`` into those of the left and right child."""
        is_right = _goes_right(self._column(condition.feature, rows), condition)
        return rows.compress(~is_right), rows.compress(is_right)

    def reached(
        self, split_masks: Iterable[tuple[SplitCondition, int, int]], n_nodes: int
    ) -> np.ndarray:
        """Return which of up to ``WORD_BITS`` nodes each row reaches, or ``>= n_nodes`` for none.

        ``split_masks`` holds each ancestor's split condition, with bitmasks of the nodes in its
        left and right subtrees. Evaluating a condition on an entry excludes one subtree for all of
        the entry's rows, as in QuickScorer (Lucchese et al., 2015).
        """
        mask_type = np.min_scalar_type(2**n_nodes - 1).type
        excluded_by_encoding = {}
        for condition, left_mask, right_mask in split_masks:
            encoding = self.kind[condition.feature]
            is_right = _goes_right(
                self.shelves[encoding].bins[self.line[condition.feature]], condition
            )
            excluded = is_right.view(np.uint8) * mask_type(left_mask ^ right_mask)
            excluded ^= mask_type(right_mask)
            excluded |= excluded_by_encoding.get(encoding, 0)
            excluded_by_encoding[encoding] = excluded
        reachable = np.full(len(self.labels), 2**n_nodes - 1, mask_type)
        for encoding, excluded in excluded_by_encoding.items():
            reachable &= (~excluded).take(
                self.shelves[encoding].entry_of_row, mode="wrap"
            )
        return np.bitwise_count(reachable - 1)

    def leaf_values(self, tree: Tree) -> np.ndarray:
        """Return each row's leaf value in a tree whose thresholds are bin indices."""
        fields = tree.left, tree.feature, tree.threshold.astype(int), tree.missing_right
        nodes = enumerate(zip(*(field.tolist() for field in fields)))
        splits = [
            (node, left, SplitCondition(*args))
            for node, (left, *args) in nodes
            if left != LEAF
        ]
        leaves = np.flatnonzero(tree.left == LEAF).tolist()
        if len(leaves) <= WORD_BITS:
            leaf_masks = {leaf: 1 << bit for bit, leaf in enumerate(leaves)}
            for node, left, _ in reversed(splits):
                leaf_masks[node] = leaf_masks[left] | leaf_masks[left + 1]
            split_masks = (
                (condition, leaf_masks[left], leaf_masks[left + 1])
                for _, left, condition in splits
            )
            return (
                tree.value[leaves]
                .astype(np.float32)
                .take(self.reached(split_masks, len(leaves)))
            )
        values = np.empty(len(self.labels), np.float32)
        rows_by_node = {0: np.arange(len(self.labels))}
        for node, left, condition in splits:
            rows_by_node[left], rows_by_node[left + 1] = self.divide(
                rows_by_node.pop(node), condition
            )
        for leaf, rows in rows_by_node.items():
            values[rows] = tree.value[leaf]
        return values


def _hash_row_keys(batch: pa.RecordBatch) -> np.ndarray:
    """Return a well-mixed 64-bit hash of each row's key."""
    is_train = batch["is_train"].to_numpy(zero_copy_only=False)
    return hash_array(2 * batch["row_id"].to_numpy() + is_train).view(np.int64)


def _group_into_blocks(
    parts: Iterable[Part], count_rows: Callable[[Part], int]
) -> Iterator[list[Part]]:
    buffer = []
    for part in parts:
        buffer.append(part)
        if sum(map(count_rows, buffer)) >= BLOCK_ROWS:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def gathered(blocks: Iterable[Block]) -> Iterator[Block]:
    """Coalesce small blocks until they reach ``BLOCK_ROWS`` rows."""
    return map(
        Block.joined, _group_into_blocks(blocks, lambda block: len(block.labels))
    )


def _packed(
    batches: Iterable[pa.RecordBatch], bin_batch: Callable[[pa.RecordBatch], np.ndarray]
) -> Iterator[Block]:
    def to_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        labels = batch["label"].to_numpy().copy()
        folds = get_fold_ids(batch).astype(np.int16)
        return bin_batch(batch), labels, folds, _hash_row_keys(batch)

    for parts in _group_into_blocks(
        map(to_arrays, batches), lambda part: len(part[-1])
    ):
        bins, *row_arrays = map(np.hstack, zip(*parts))
        yield Block.pack(bins.__getitem__, len(bins), *row_arrays)


def build_binned_blocks(
    batches: Iterable[pa.RecordBatch], inputs: FeatureSet, bins: FeatureBins
) -> Iterator[Block]:
    """Bin a partition's labelled rows and pack them into blocks of about ``BLOCK_ROWS`` rows."""
    return _packed(batches, lambda batch: bins.of_batch(batch, inputs))


def build_label_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Build the same blocks as :func:`build_binned_blocks`, with only a placeholder feature."""
    return _packed(batches, lambda batch: np.zeros((1, len(batch)), np.uint8))


def sample_rows(one_in: int, blocks: Iterable[Block]) -> Iterator[Block]:
    """Sample about ``1 / one_in`` of a partition's rows by key hash, and coalesce the blocks."""
    samples = ((block, np.flatnonzero(block.hashes % one_in == 0)) for block in blocks)
    return gathered(block.taken(rows) for block, rows in samples if len(rows))
