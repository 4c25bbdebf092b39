"""Exact nearest-centroid search for integer points, stored in blocks along a Hilbert curve.

Consecutive points on the curve are spatially close, so each block has a small bounding box. A
centroid is pruned if its minimum distance to the box exceeds another centroid's maximum distance,
since it cannot be nearest to any point inside. Only the remaining candidates are compared with the
block's points.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_POINTS = 64
# Approximate bit width of a Hilbert index. Each dimension gets at least two bits.
CURVE_BITS = 64
# Box distances are computed in tiles of about this many coordinates, to fit in the CPU cache.
TILE_COORDINATES = 2**15


def hilbert_order(cells: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the indices that sort ``cells``, shaped (dimensions, points), in Hilbert order.

    Based on Skilling, "Programming the Hilbert Curve" (2004). Coordinates have up to eight bits.
    """
    axes = cells.astype(np.uint8)
    for level in range(n_bits - 1, 0, -1):
        low_bits_mask = np.uint8(2**level - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    levels = np.arange(n_bits, dtype=np.uint8)[::-1, None, None]
    gray_code = (axes >> levels & 1).reshape(n_bits * len(axes), -1)
    return np.lexsort(np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0)[::-1])


def _quantile_hilbert_order(points: np.ndarray) -> np.ndarray:
    """Return the Hilbert order on a quantile grid, which is robust to outliers and duplicates."""
    n_points, n_dimensions = points.shape
    n_bits = min(max(CURVE_BITS // n_dimensions, 2), 8)
    axes = points.T.copy()
    bin_edges = np.sort(axes)[:, np.arange(1, 2**n_bits) * n_points >> n_bits]
    return hilbert_order(np.array(list(map(np.searchsorted, bin_edges, axes))), n_bits)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norms along axis 1."""
    return np.einsum("ij...,ij...->i...", vectors, vectors)


@dataclass(frozen=True)
class HilbertBlocks:
    """Points in Hilbert order, with the bounding box and vector sum of each block.

    ``order`` holds each point's index in the input.
    """

    order: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> HilbertBlocks:
        """Sort a non-empty array of points into blocks, using the narrowest dtype that fits."""
        points = points.astype(np.min_scalar_type(-int(np.abs(points).max()) - 1))
        order = _quantile_hilbert_order(points).astype(
            np.min_scalar_type(len(points) - 1)
        )
        points, block_starts = points[order], np.arange(0, len(points), BLOCK_POINTS)
        low = np.minimum.reduceat(points, block_starts)
        high = np.maximum.reduceat(points, block_starts)
        return cls(
            order,
            points,
            low,
            high,
            np.add.reduceat(points, block_starts, dtype=np.int64),
        )

    def _exact_type(self, centroids: np.ndarray) -> type:
        """Return int32 if no squared distance can overflow it, otherwise int64."""
        max_abs = max(
            -int(self.low.min()), int(self.high.max()), int(np.abs(centroids).max())
        )
        return np.int32 if 4 * max_abs**2 * centroids.shape[1] < 2**31 else np.int64

    def shortlists(self, centroids: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per block, the sorted indices of centroids that may be nearest to a point in it."""
        centroids_t = np.ascontiguousarray(centroids.T, self._exact_type(centroids))
        tile_size = max(1, TILE_COORDINATES // centroids.size)
        for start in range(0, len(self.low), tile_size):
            low_gap = self.low[start : start + tile_size, :, None] - centroids_t
            high_gap = centroids_t - self.high[start : start + tile_size, :, None]
            min_sq_dist = _squared_norms(np.maximum(np.maximum(low_gap, high_gap), 0))
            max_sq_dist = _squared_norms(np.minimum(low_gap, high_gap))
            yield from map(
                np.flatnonzero, min_sq_dist <= max_sq_dist.min(axis=1, keepdims=True)
            )

    def _winners(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid, and whether it was its block's only candidate."""
        centroids = centroids.astype(self._exact_type(centroids))
        sq_norms = _squared_norms(centroids)
        doubled_centroids = np.ascontiguousarray(2 * centroids.T)
        assignments = np.empty(len(self.points), np.intp)
        has_one_candidate = np.zeros(len(self.points), bool)
        for block, candidates in enumerate(self.shortlists(centroids)):
            block_slice = slice(block * BLOCK_POINTS, (block + 1) * BLOCK_POINTS)
            if len(candidates) == 1:
                assignments[block_slice], has_one_candidate[block_slice] = (
                    candidates,
                    True,
                )
            else:
                points = self.points[block_slice].astype(centroids.dtype)
                products = np.einsum(
                    "pd,de->pe", points, doubled_centroids.take(candidates, axis=1)
                )
                assignments[block_slice] = candidates[
                    (sq_norms[candidates] - products).argmin(axis=1)
                ]
        return assignments, has_one_candidate

    def nearest(self, centroids: np.ndarray) -> np.ndarray:
        """Return each point's nearest centroid, in input order. Ties go to the lowest index."""
        assignments = np.empty(len(self.points), np.intp)
        assignments[self.order] = self._winners(centroids)[0]
        return assignments

    def totals(self, centroids: np.ndarray) -> np.ndarray:
        """Return the sum of the points assigned to each centroid, with their count as a last column.

        Blocks with a single candidate use their precomputed sum, so their points are not read.
        """
        assignments, has_one_candidate = self._winners(centroids)
        is_uniform_block = has_one_candidate[::BLOCK_POINTS]
        centroid_ids = np.append(
            assignments[::BLOCK_POINTS][is_uniform_block],
            assignments[~has_one_candidate],
        )
        partial_sums = np.vstack(
            [self.sums[is_uniform_block], self.points[~has_one_candidate]]
        )
        sums = np.zeros(centroids.T.shape, np.int64)
        for dimension_sums, coordinates in zip(sums, partial_sums.T):
            np.add.at(dimension_sums, centroid_ids, coordinates)
        return np.column_stack(
            [sums.T, np.bincount(assignments, minlength=len(centroids))]
        )
