"""SetSketch: a compact, mergeable sketch for estimating set cardinality and similarity.

Based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021). Each element
generates an exponentially distributed value for each register. The register stores the minimum,
quantized on a logarithmic scale to fit in one byte.
"""

from __future__ import annotations

import math

import numpy as np

from lumenfold.llm.batches import mix64

N_REGISTERS = 256
BASE = 1.1
RATE = 20.0
MAX_LEVEL = 255
# Seed increment between an element's random draws: 2 ** 64 divided by the golden ratio.
SEED_STEP = 0x9E3779B97F4A7C15


def sketch(elements: np.ndarray, set_ids: np.ndarray, n_sets: int) -> np.ndarray:
    """Compute the registers of ``n_sets`` sets from hashed elements and their set ids.

    Each element draws increasing values, each assigned to a random register, and stops once it
    exceeds the largest register minimum in its set. Most elements of a large set draw only once.
    """
    minima = np.full((n_sets, N_REGISTERS), np.inf)
    last_values, n_drawn = np.zeros(len(elements)), 0
    while len(elements):
        draw_indices = np.arange(
            n_drawn, n_drawn := n_drawn + 1 + n_drawn // 4, dtype=np.uint64
        )
        hashes = mix64(elements + (draw_indices * SEED_STEP)[:, None])
        values = np.log(((hashes >> 12) + 0.5) / 2**52) / (-RATE * N_REGISTERS)
        values[0] += last_values
        for previous_row, row in zip(values, values[1:]):
            row += previous_row
        register_indices = set_ids * N_REGISTERS + (hashes & N_REGISTERS - 1).view(
            np.int64
        )
        np.minimum.at(minima.ravel(), register_indices.ravel(), values.ravel())
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_values = values[-1, active]
    return np.clip(np.floor(1 - np.log(minima) / math.log(BASE)), 0, MAX_LEVEL).astype(
        np.uint8
    )


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their union."""
    return np.maximum(a, b)


def estimate_cardinality(registers: np.ndarray) -> np.ndarray:
    """Estimate the number of distinct elements in each set."""
    total = (BASE ** -registers.astype(float)).sum(axis=-1)
    return N_REGISTERS * (1 - 1 / BASE) / (RATE * math.log(BASE) * total)


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band width whose false negative rate is at most ``miss_rate``.

    The rate is evaluated at the given ``similarity``. Falls back to 1 if no width qualifies.
    """
    widths = range(1, N_REGISTERS + 1)
    valid_widths = (
        w for w in widths if (1 - similarity**w) ** (N_REGISTERS // w) <= miss_rate
    )
    return max(valid_widths, default=1)


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash the registers of each (set, band) pair into an LSH key."""
    keys = np.zeros((len(registers), N_REGISTERS // width), np.uint64)
    for offset in range(width):
        keys = mix64(keys + registers[:, offset::width][:, : keys.shape[1]])
    return keys


def estimate_jaccard(
    a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray
) -> np.ndarray:
    """Return the maximum likelihood Jaccard similarity of each sketch pair, given the set sizes.

    A register can be greater in one sketch only because of an element missing from the other set.
    The counts of greater, smaller and equal registers are multinomial, and their log-likelihood is
    concave in the similarity, so a ternary search finds the maximum.
    """
    n_greater = np.count_nonzero(a > b, axis=1)
    n_smaller = np.count_nonzero(a < b, axis=1)
    counts = np.stack([n_greater, n_smaller, N_REGISTERS - n_greater - n_smaller])
    relative_sizes = np.stack([n_a, n_b]) / (n_a + n_b)

    def log_likelihood(similarity: np.ndarray) -> np.ndarray:
        exclusive_fractions = relative_sizes - relative_sizes[::-1] * similarity
        p_unequal = -np.log1p(-exclusive_fractions * (1 - 1 / BASE)) / math.log(BASE)
        probabilities = np.vstack([p_unequal, 1 - p_unequal.sum(axis=0)])
        return (counts * np.log(np.maximum(probabilities, 1e-300))).sum(axis=0)

    low = np.zeros(len(a))
    high = relative_sizes.min(axis=0) / relative_sizes.max(axis=0)
    for _ in range(12):
        left = 0.51 * low + 0.49 * high
        right = 0.49 * low + 0.51 * high
        is_increasing = log_likelihood(left) < log_likelihood(right)
        low = np.where(is_increasing, left, low)
        high = np.where(is_increasing, high, right)
    return high


def may_reach_similarity(
    a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, threshold: float
) -> np.ndarray:
    """Return whether each pair's estimate is at most six standard errors below ``threshold``."""
    standard_error = math.sqrt(threshold * (1 - threshold) / N_REGISTERS)
    return (
        estimate_jaccard(a, b, n_a, n_b)
        >= threshold - 6 * standard_error - 1 / N_REGISTERS
    )
