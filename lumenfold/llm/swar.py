"""SWAR (SIMD within a register) helpers to count and locate UTF-8 bytes, eight per 64-bit word.

A byte is marked by setting its high bit. All comparisons are additions on the low seven bits, which
never carry into the next byte. Select within a word follows Vigna, "Broadword Implementation of
Rank/Select Queries" (2008).
"""

from __future__ import annotations

import numpy as np

WORD_DTYPE = np.dtype("<u8")
ONES = np.uint64(0x0101010101010101)
HIGH, LOW = 0x80 * ONES, 0x7F * ONES
TAB, CARRIAGE_RETURN, SPACE = 0x09, 0x0D, 0x20


def bytes_to_words(data: np.ndarray) -> np.ndarray:
    """Pack bytes into little-endian words, padded with at least one zero byte."""
    words = np.zeros(len(data) // WORD_DTYPE.itemsize + 1, WORD_DTYPE)
    words.view(np.uint8)[: len(data)] = data
    return words


def mark_whitespace(words: np.ndarray) -> np.ndarray:
    """Mark spaces and the five control characters from tab to carriage return."""
    low_bits = words & LOW
    is_control = (low_bits + (0x80 - TAB) * ONES) & ~(
        low_bits + (0x7F - CARRIAGE_RETURN) * ONES
    )
    is_space = ~((low_bits ^ SPACE * ONES) + LOW)
    return (is_control | is_space) & ~words & HIGH


def mark_character_starts(words: np.ndarray) -> np.ndarray:
    """Mark all bytes except UTF-8 continuation bytes (``10xxxxxx``)."""
    return (~words | words << 1) & HIGH


def mark_preceding_bytes(marks: np.ndarray) -> np.ndarray:
    """Mark each byte that immediately precedes a marked byte."""
    shifted = marks >> 8
    shifted[:-1] |= marks[1:] << 56
    return shifted


class RankSelectIndex:
    """Rank/select index over marked bytes, backed by one cumulative popcount per word."""

    def __init__(self, marks: np.ndarray) -> None:
        self._marks = marks
        self._before = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(np.bitwise_count(marks), dtype=np.int64, out=self._before[1:])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of marked bytes before each byte position."""
        word_index, byte_offset = np.divmod(positions, WORD_DTYPE.itemsize)
        prefix_mask = (np.uint64(1) << (8 * byte_offset).astype(np.uint64)) - 1
        return self._before[word_index] + np.bitwise_count(
            self._marks[word_index] & prefix_mask
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the marked byte with each zero-based rank."""
        word_index = np.searchsorted(self._before, ranks, "right") - 1
        target_ranks = (ranks - self._before[word_index]).astype(np.uint64) * ONES
        # Each byte holds an inclusive mark count. Bytes with count <= target rank precede the mark.
        prefix_sums = (self._marks[word_index] >> 7) * ONES
        return word_index * WORD_DTYPE.itemsize + np.bitwise_count(
            ((target_ranks | HIGH) - prefix_sums) & HIGH
        )
