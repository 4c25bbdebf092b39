"""Regression trees as parallel arrays, with one entry per node."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from lumenfold.operators.feature_set import SharedMatrix

LEAF = -1
FLOAT32_MAX = np.finfo(np.float32).max
# About this many (tree, row) pairs are traversed together, so their state fits in the CPU cache.
TILE_PAIRS, MIN_TILE_ROWS = 2**15, 32


def to_clipped_float32(values: np.ndarray) -> np.ndarray:
    """Return a float32 copy of ``values`` for split comparisons, with each value finite or NaN.

    Derived features vary in their last bits from run to run, which must not change a model.
    """
    with np.errstate(over="ignore"):
        downcast = values.astype(np.float32)
    return downcast.clip(-FLOAT32_MAX, FLOAT32_MAX, out=downcast)


def _extract_columns(
    matrix: np.ndarray | SharedMatrix, features: np.ndarray, fill_values: np.ndarray
) -> np.ndarray:
    """Extract sorted ``features`` as (features, rows) float32, with ``fill_values`` for NaN."""

    def fill_missing(values: np.ndarray, replacements: np.ndarray) -> np.ndarray:
        values = to_clipped_float32(values)
        np.copyto(values, replacements[:, None], where=np.isnan(values))
        return values

    if isinstance(matrix, np.ndarray):
        return fill_missing(matrix.T[features], fill_values)
    columns = np.empty((len(features), len(matrix)), np.float32)
    for part in matrix.parts(features):
        part.spread(fill_missing(part.values, fill_values[part.features]), columns)
    return columns


@dataclass(frozen=True)
class Tree:
    """Node 0 is the root; a node's children are ``left`` and ``left + 1``, and come after it.

    A row goes right if its value of ``feature`` exceeds ``threshold``, or if it is missing and
    ``missing_right`` is set. ``gain`` is the reduction in training loss from the node's split.
    """

    feature: np.ndarray
    threshold: np.ndarray
    missing_right: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray


def _concat_trees(trees: Sequence[Tree]) -> Tree:
    dtypes = np.int32, float, bool, np.int32, float, float
    fields = zip(dtypes, *(vars(tree).values() for tree in trees))
    return Tree(
        *(
            np.hstack([np.empty(0, dtype), *arrays], dtype=dtype)
            for dtype, *arrays in fields
        )
    )


@dataclass(frozen=True)
class PackedTrees:
    """Many trees in one set of flat arrays, far cheaper to store and send than one set per tree."""

    nodes: Tree
    ends: np.ndarray

    @classmethod
    def of(cls, trees: Sequence[Tree]) -> PackedTrees:
        """Pack any number of trees."""
        return cls(
            _concat_trees(trees),
            np.cumsum([len(tree.left) for tree in trees], dtype=int),
        )

    @classmethod
    def joined(cls, parts: Sequence[PackedTrees]) -> PackedTrees:
        """Concatenate the trees of one or more parts, in order."""
        sizes = np.concatenate([part.sizes for part in parts])
        return cls(_concat_trees([part.nodes for part in parts]), sizes.cumsum())

    @property
    def sizes(self) -> np.ndarray:
        """The number of nodes in each tree."""
        return np.diff(self.ends, prepend=0)

    @property
    def root_values(self) -> np.ndarray:
        """Each tree's root value, which is its prediction before any split."""
        return self.nodes.value[self.ends - self.sizes]

    def __len__(self) -> int:
        return len(self.ends)

    def __iter__(self) -> Iterator[Tree]:
        for start, end in pairwise([0, *self.ends.tolist()]):
            yield Tree(*(array[start:end] for array in vars(self.nodes).values()))

    def leaf_values(
        self, matrix: np.ndarray | SharedMatrix
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each tile's row slice and its leaf values, with shape (trees, rows)."""
        for rows, levels in self._paths(matrix):
            yield rows, self.nodes.value.take(levels[-1])

    def effects(self, matrix: np.ndarray) -> np.ndarray:
        """Return each feature's contribution to each row's score, with shape (rows, features).

        The change in value from a node to its child is attributed to the node's split feature. A
        row's contributions plus :attr:`root_values` add up to the sum of its leaf values.
        """
        contributions = np.zeros(matrix.shape)
        split_features = self.nodes.feature.clip(0)
        for rows, levels in self._paths(matrix):
            tile = contributions[rows]
            paths = np.array(levels)
            flat_indices = split_features.take(paths[:-1]) + tile.shape[1] * np.arange(
                len(tile)
            )
            deltas = np.diff(self.nodes.value.take(paths), axis=0)
            tile += np.bincount(
                flat_indices.ravel(), deltas.ravel(), tile.size
            ).reshape(tile.shape)
        return contributions

    def _paths(
        self, matrix: np.ndarray | SharedMatrix
    ) -> Iterator[tuple[slice, list[np.ndarray]]]:
        """Yield each tile's row slice and its node indices per level, with shape (trees, rows).

        All trees are traversed one level at a time, so the number of array operations scales with
        their depth rather than their count. A leaf points to itself.
        """
        nodes, n_rows = self.nodes, len(matrix)
        roots = self.ends - self.sizes
        is_split = nodes.left != LEAF
        left = np.where(
            is_split, nodes.left + roots.repeat(self.sizes), np.arange(len(is_split))
        )
        threshold = np.where(is_split, nodes.threshold, np.inf).astype(np.float32)
        depth, level = 0, roots
        while len(level := left[level[is_split[level]]]):
            depth = depth + 1
            level = np.append(level, level + 1)

        # Copy each feature once per missing-value direction, filling NaN with a matching infinity.
        split_keys = (2 * nodes.feature + nodes.missing_right)[is_split]
        unique_keys, column_by_split = np.unique(split_keys, return_inverse=True)
        fill_values = np.where(unique_keys % 2, np.inf, -np.inf).astype(np.float32)
        values = _extract_columns(matrix, unique_keys // 2, fill_values)
        offsets = np.zeros(len(is_split), int)
        offsets[is_split] = column_by_split * n_rows

        step = max(MIN_TILE_ROWS, TILE_PAIRS // max(len(self), 1))
        for start in range(0, n_rows, step):
            rows = np.arange(start, min(start + step, n_rows))
            current = roots[:, None].repeat(len(rows), axis=1)
            levels = [current]
            for _ in range(depth):
                current = left.take(current) + (
                    values.take(offsets.take(current) + rows) > threshold.take(current)
                )
                levels.append(current)
            yield slice(start, start + step), levels
