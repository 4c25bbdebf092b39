"""Split texts into short overlapping substrings so that identical windows get identical keys.

A window is any substring of a fixed number of bytes. Its anchor (minimizer) is the shorter
substring within it that has the smallest hash, so it depends only on the window's content (Roberts
et al., 2004). Adjacent windows usually share an anchor and form a run. Grouping runs by anchor
co-locates all occurrences of a window without emitting one row per window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lumenfold.llm.batches import TextBuffer, run_start_mask, concat_ranges, mix64

ANCHOR_BYTES = 32
MIN_WINDOW_BYTES, MAX_WINDOW_BYTES = 16, 2**14
# Offsets within a block, including the tail of its last window, must fit in 16 bits.
BLOCK_WINDOWS = 2**15


class WindowRuns(NamedTuple):
    """Runs of consecutive windows, each with a key, a start offset and a window count."""

    key: np.ndarray
    start: np.ndarray
    count: np.ndarray


def _anchor_hash(leading_bytes: np.ndarray) -> np.ndarray:
    """Compute the 16-bit hash used to select anchors. Ties go to the leftmost position."""
    return leading_bytes * 0x9E3779B97F4A7C15 >> 48


class ByteWindows:
    """Sliding windows of ``width`` bytes over ``texts`` that do not cross text boundaries.

    ``eight_bytes`` is a view that reads the eight bytes at any offset as one unsigned integer.
    """

    def __init__(self, texts: TextBuffer, width: int) -> None:
        self._texts = texts
        self._width = width
        self._anchor = min(ANCHOR_BYTES, width)
        padded = np.append(texts.data, np.zeros(width, np.uint8))
        self.eight_bytes = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def _hash(self, starts: np.ndarray, n_bytes: int) -> np.ndarray:
        hashes = np.full(len(starts), n_bytes, np.uint64)
        for offset in [*range(0, n_bytes - 8, 8), n_bytes - 8]:
            hashes = mix64(hashes + self.eight_bytes[starts + offset])
        return hashes.view(np.int64)

    def _anchor_changes(self, block_start: int) -> np.ndarray:
        """Return the window offsets in a block where the anchor changes, and the new anchor offsets."""
        n_candidates = self._width - self._anchor + 1
        covered = 1
        leading_bytes = self.eight_bytes[
            block_start : block_start + BLOCK_WINDOWS + n_candidates - 1
        ]
        minima = _anchor_hash(leading_bytes).astype(np.uint32) << 16
        minima |= np.arange(len(minima), dtype=np.uint32)
        while step := min(covered, n_candidates - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        changes = np.flatnonzero(run_start_mask(minima))
        return block_start + np.stack([changes, minima[changes] & 0xFFFF])

    def anchors(self, starts: np.ndarray) -> np.ndarray:
        """Return the anchor offset of the window at each of ``starts``."""
        candidates = sliding_window_view(
            self.eight_bytes, self._width - self._anchor + 1
        )[starts]
        return starts + _anchor_hash(candidates).argmin(axis=1)

    def runs(self, hot_keys: np.ndarray | None = None) -> WindowRuns:
        """Group the windows into runs, with each window in exactly one run.

        A window whose anchor key is in the sorted array ``hot_keys`` becomes its own run, keyed by
        its full content. This reduces skew from phrases that occur in many different contexts.
        """
        texts = self._texts
        blocks = map(self._anchor_changes, range(0, len(texts.data) + 1, BLOCK_WINDOWS))
        changes, anchors = np.hstack(list(blocks))
        changes = changes[run_start_mask(anchors)]
        anchors = anchors[run_start_mask(anchors)]
        limits = np.maximum(texts.offsets[1:] - self._width + 1, texts.offsets[:-1])
        boundaries = np.sort(
            np.concatenate([changes, texts.offsets, limits]), kind="stable"
        )
        starts = boundaries[:-1]
        counts = np.diff(boundaries)
        starts = starts[counts > 0]
        counts = counts[counts > 0]
        in_bounds = starts < np.append(limits, 0)[texts.owners(starts)]
        starts = starts[in_bounds]
        counts = counts[in_bounds]
        keys = self._hash(
            anchors[np.searchsorted(changes, starts, "right") - 1], self._anchor
        )
        if hot_keys is None or not len(hot_keys):
            return WindowRuns(keys, starts, counts)
        is_hot = hot_keys.take(np.searchsorted(hot_keys, keys), mode="clip") == keys
        hot_starts = concat_ranges(starts[is_hot], counts[is_hot])
        return WindowRuns(
            np.append(keys[~is_hot], self._hash(hot_starts, self._width)),
            np.append(starts[~is_hot], hot_starts),
            np.append(counts[~is_hot], np.ones_like(hot_starts)),
        )

    def sampled_runs(self, modulus: int) -> tuple[np.ndarray, np.ndarray]:
        """Sample about 1 in ``modulus`` runs by content hash, and return their keys and hashes."""
        keys, starts, counts = self.runs()
        first = self._hash(starts, self._width)
        last = self._hash(starts + counts - 1, self._width)
        content_hashes = first + 2 * last
        return (
            keys[content_hashes % modulus == 0],
            content_hashes[content_hashes % modulus == 0],
        )
