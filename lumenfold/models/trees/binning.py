"""Approximate quantile binning of features, independent of how the rows are partitioned."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from lumenfold.models.trees.tree import (
    FLOAT32_MAX,
    LEAF,
    PackedTrees,
    to_clipped_float32,
)
from lumenfold.operators.batches import Batches
from lumenfold.operators.feature_set import FeatureSet

MISSING_BIN = 0
CELLS_PER_BIN = 16
# Merging sketches is lossless, so each task buffers only this many to limit memory use.
MERGE_FAN_IN = 4
_SIGN_BIT = np.uint32(2**31)


@dataclass(frozen=True)
class HistogramSketch:
    """Counts of a feature's values, grouped into cells by dropping the lowest ``shift`` bits.

    The shift is the smallest that keeps the number of cells within a limit, as in UDDSketch
    (Epicoco et al., 2020). The counts are exact, so the result does not depend on merge order.
    """

    shift: int
    cells: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, values: np.ndarray, max_cells: int, weights: np.ndarray | None = None
    ) -> HistogramSketch:
        """Build a sketch of float32 ``values`` with optional frequency ``weights``, skipping NaN."""
        is_valid = (
            ~np.isnan(values) if weights is None else ~np.isnan(values) & (weights > 0)
        )
        bits = (values[is_valid] + np.float32(0)).view(np.uint32)
        cells = bits ^ (-(bits >> 31) | _SIGN_BIT)
        if weights is None:
            return cls(0, np.sort(cells), np.ones(len(cells), int))._within(max_cells)
        order = cells.argsort()
        return cls(0, cells[order], weights[is_valid][order])._within(max_cells)

    @classmethod
    def merge(
        cls, sketches: Sequence[HistogramSketch], max_cells: int
    ) -> HistogramSketch:
        """Merge ``sketches`` into one with at most ``max_cells`` cells."""
        shift = max(sketch.shift for sketch in sketches)
        cells = np.concatenate(
            [sketch.cells >> (shift - sketch.shift) for sketch in sketches]
        )
        counts = np.concatenate([sketch.counts for sketch in sketches])
        order = cells.argsort()
        return cls(shift, cells[order], counts[order])._within(max_cells)

    def _within(self, max_cells: int) -> HistogramSketch:
        bit_diffs = self.cells[1:] ^ self.cells[:-1]
        extra_shift = 0
        if np.count_nonzero(bit_diffs) >= max_cells:
            extra_shift = int(
                np.partition(bit_diffs, -max_cells)[-max_cells]
            ).bit_length()
        cell_starts = np.flatnonzero(
            np.append(len(self.cells) > 0, bit_diffs >> extra_shift > 0)
        )
        counts = np.add.reduceat(self.counts, cell_starts)
        return HistogramSketch(
            self.shift + extra_shift, self.cells[cell_starts] >> extra_shift, counts
        )

    def inner_edges(self, n_bins: int) -> np.ndarray:
        """Return ascending edges that split the values into at most ``n_bins`` quantile bins."""
        last_cells = np.arange(len(self.cells))
        if len(last_cells) > n_bins:
            cum_counts = self.counts.cumsum()
            last_cells = np.unique(
                cum_counts.searchsorted(np.arange(1, n_bins) * cum_counts[-1] / n_bins)
            )
        edge_bits = self.cells[
            last_cells[last_cells < len(self.cells) - 1]
        ] << self.shift | (2**self.shift - 1)
        return np.where(edge_bits >= _SIGN_BIT, edge_bits ^ _SIGN_BIT, ~edge_bits).view(
            np.float32
        )


@dataclass(frozen=True)
class FeatureBins:
    """The inclusive upper ``edges`` of the bins, with shape (features, bins).

    A value falls in the first bin whose edge it does not exceed. The edge of ``MISSING_BIN`` is
    below every value, and unused bins are padded with the feature's last edge.
    """

    edges: np.ndarray

    @classmethod
    def fit(cls, batches: Batches, inputs: FeatureSet, n_bins: int) -> FeatureBins:
        """Compute the bin edges in a single pass over ``batches``."""
        if not 3 <= n_bins <= 255:
            raise ValueError(
                "Trees take 3 to 255 bins, one of them for missing values."
            )
        max_cells = CELLS_PER_BIN * n_bins

        def build_sketches(table: pa.Table) -> list[HistogramSketch]:
            sketches = []
            for family in inputs.families(table):
                columns, weights = to_clipped_float32(family.values), family.weights
                sketches += [
                    HistogramSketch.of(column, max_cells, weights) for column in columns
                ]
            return sketches

        def merge_sketches(
            partials: list[list[HistogramSketch]],
        ) -> list[HistogramSketch]:
            return [
                HistogramSketch.merge(sketches, max_cells)
                for sketches in zip(*partials)
            ]

        edges = np.full((len(inputs.names), n_bins), FLOAT32_MAX)
        edges[:, MISSING_BIN] = -np.inf
        merged_sketches = batches.gathered().summarize(
            build_sketches, merge_sketches, MERGE_FAN_IN
        )
        for value_edges, sketch in zip(edges[:, 1:], merged_sketches or []):
            inner_edges = sketch.inner_edges(n_bins - 1)
            value_edges[: len(inner_edges)] = inner_edges
        return cls(edges)

    def of(self, matrix: np.ndarray) -> np.ndarray:
        """Bin a (rows, features) matrix, returning bin indices with shape (features, rows)."""
        bins = np.empty(matrix.T.shape, np.uint8)
        for values, edges, feature_bins in zip(
            to_clipped_float32(matrix.T), self.edges, bins
        ):
            exceeds_edge = values > edges[edges < FLOAT32_MAX, None]
            exceeds_edge.view(np.uint8).sum(axis=0, dtype=np.uint8, out=feature_bins)
        return bins

    def of_batch(self, batch: pa.RecordBatch, inputs: FeatureSet) -> np.ndarray:
        """Like :meth:`of`, but per feature family, so values shared across rows are binned once."""
        bins = np.empty((len(self.edges), batch.num_rows), np.uint8)
        for family in inputs.families(batch):
            family.spread(
                FeatureBins(self.edges[family.features]).of(family.values.T), bins
            )
        return bins

    def for_values(self, trees: PackedTrees) -> PackedTrees:
        """Convert the trees' thresholds from bin indices to raw feature values."""
        nodes = trees.nodes
        edges = self.edges[nodes.feature, nodes.threshold.astype(int)]
        thresholds = np.where(nodes.feature == LEAF, 0, edges.astype(float))
        return replace(trees, nodes=replace(nodes, threshold=thresholds))

    def for_bins(self, trees: PackedTrees) -> PackedTrees:
        """Convert the trees' thresholds back to bin indices; the inverse of :meth:`for_values`."""
        nodes = trees.nodes
        bin_indices = (self.edges[nodes.feature] < nodes.threshold[:, None]).sum(axis=1)
        return replace(trees, nodes=replace(nodes, threshold=bin_indices))
