"""Histogram-based split finding and best-first (leaf-wise) tree growth."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lumenfold.models.trees.binning import MISSING_BIN
from lumenfold.models.trees.tree import LEAF, Tree

# Nodes use binary heap indexing during training: the children of node n are 2n and 2n + 1.
ROOT = 1
# Minimum gain per unit of weight; anything smaller is treated as rounding noise.
MIN_GAIN = 1e-10
# Splits within this relative tolerance of the best are tied, and the first one is chosen.
TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TreeConstraints:
    """Tree size limits and regularization. A row's weight is its hessian (1 for squared error)."""

    max_depth: int
    max_leaves: int | None = None
    l2: float = 0.0
    min_leaf_weight: float = 20.0

    def __post_init__(self):
        if self.min_leaf_weight <= 0 or self.l2 < 0:
            raise ValueError(
                "A leaf needs a positive weight, and its penalty cannot be negative."
            )

    @property
    def most_splits(self) -> int:
        """Maximum number of splits allowed in a tree."""
        return min(self.max_leaves or 2**self.max_depth, 2**self.max_depth) - 1


class SplitCondition(NamedTuple):
    """The condition that routes a row to a node's right child."""

    feature: int = LEAF
    last_left_bin: int = 0
    missing_right: bool = False


class Split(NamedTuple):
    """The best split of a node. ``gain`` is 0 if the node should remain a leaf.

    ``total`` and ``left`` are the gradient and hessian sums of the node and its left child.
    """

    total: complex
    gain: float = 0.0
    left: complex = 0j
    question: SplitCondition = SplitCondition()


def find_best_split(
    histogram: np.ndarray, features: np.ndarray, shape: TreeConstraints
) -> Split:
    """Find a node's best split from its gradient and hessian histogram (``features`` by bins)."""
    (n_features, n_bins), missing = histogram.shape, histogram[:, MISSING_BIN]
    # Evaluate features with missing values twice: with those rows on the left, then on the right.
    with_missing = np.flatnonzero(missing.imag)
    left = np.empty((n_features + len(with_missing), n_bins), complex)
    histogram.cumsum(axis=1, out=left[:n_features])
    np.subtract(left[with_missing], missing[with_missing, None], out=left[n_features:])
    total = complex(left[0, -1])

    # With L2-regularized child weights a and b, a split scores (G_left - G a / (a + b))^2 / (a b).
    total_weight = total.imag + 2 * shape.l2
    min_weight = shape.min_leaf_weight + shape.l2
    if total_weight < 2 * min_weight:
        return Split(total)
    weight = left.imag + shape.l2
    scores = weight * (total.real / total_weight)
    scores -= left.real
    scores *= scores
    weight *= total_weight - weight
    np.putmask(
        weight,
        weight < min_weight * (total_weight - min_weight) * (1 - TIE_TOLERANCE),
        np.inf,
    )
    scores /= weight
    if (best_score := scores.max()) == 0:
        return Split(total)
    row, split_bin = divmod(
        int((scores >= best_score * (1 - TIE_TOLERANCE)).argmax()), n_bins
    )
    gain = float(
        best_score * total_weight
        + total.real**2 * (1 / total_weight - 1 / (total_weight - shape.l2))
    )
    if gain <= MIN_GAIN * total.imag:
        return Split(total)

    left_sum = complex(left[row, split_bin])
    is_right_variant = row >= n_features
    feature_index = with_missing[row - n_features] if is_right_variant else row
    # If the node had no missing values in training, they default to the child with more weight.
    missing_right = (
        is_right_variant
        if missing[feature_index].imag
        else 2 * left_sum.imag < total.imag
    )
    return Split(
        total,
        gain,
        left_sum,
        SplitCondition(int(features[feature_index]), split_bin, missing_right),
    )


class TreeBuilder:
    """Builds a tree best-first, always splitting the highest-gain leaf among the known ``splits``.

    Splits can be supplied node by node or level by level; the resulting tree is the same.
    """

    def __init__(self, shape: TreeConstraints):
        self._shape = shape
        self.splits: dict[int, Split] = {}

    def _best_first(self, limit: int) -> Iterator[int]:
        """Yield nodes in split order. A node's children are looked up only after it is yielded."""
        candidates, new_nodes = [], [ROOT]
        for _ in range(limit):
            for node in new_nodes:
                if node in self.splits and self.splits[node].gain:
                    heapq.heappush(candidates, (-self.splits[node].gain, node))
            if not candidates:
                return
            _, node = heapq.heappop(candidates)
            yield node
            new_nodes = [2 * node, 2 * node + 1]

    def _total(self, node: int) -> complex:
        if node == ROOT:
            return self.splits[ROOT].total
        parent = self.splits[node // 2]
        return parent.total - parent.left if node % 2 else parent.left

    def parents(self) -> Iterator[int]:
        """Yield split nodes whose children can still be split within the depth and leaf limits."""
        for node in self._best_first(self._shape.most_splits - 1):
            if node.bit_length() < self._shape.max_depth:
                yield node

    def to_count(self) -> Iterator[int]:
        """Yield the nodes whose histograms are needed next.

        Only the sibling with less weight is yielded, as the other is derived by histogram
        subtraction. If the caller adds both splits while iterating, their descendants are yielded
        too.
        """
        if ROOT not in self.splits:
            yield ROOT
        for node in self.parents():
            if 2 * node not in self.splits:
                smaller_child = min(
                    2 * node, 2 * node + 1, key=lambda child: self._total(child).imag
                )
                if (
                    self._total(smaller_child ^ 1).imag
                    >= 2 * self._shape.min_leaf_weight
                ):
                    yield smaller_child

    def frontier(self) -> list[int]:
        """Return the nodes that need splits next: those from :meth:`to_count` and their siblings."""
        return [
            node
            for requested in self.to_count()
            for node in (requested, requested ^ 1)
            if node
        ]

    def tree(self) -> Tree:
        """Build the tree, with bin indices as thresholds and Newton steps as node values."""
        nodes, left_child_index = [ROOT], {}
        for node in self._best_first(self._shape.most_splits):
            left_child_index[node] = len(nodes)
            nodes += [2 * node, 2 * node + 1]
        splits = [
            self.splits[n] if n in left_child_index else Split(self._total(n))
            for n in nodes
        ]
        totals = np.array([split.total for split in splits])
        weights = totals.imag + self._shape.l2
        if len(nodes) == 1 and totals.real**2 <= MIN_GAIN * totals.imag * weights:
            # Zero out rounding noise, which would look like progress and prevent early stopping.
            totals[:] = 0
        return Tree(
            *map(np.array, zip(*(split.question for split in splits))),
            left=np.array([left_child_index.get(node, LEAF) for node in nodes]),
            value=np.divide(
                -totals.real, weights, out=np.zeros(len(nodes)), where=weights > 0
            ),
            gain=np.array([split.gain for split in splits]),
        )
