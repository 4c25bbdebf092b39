"""An FM-index over a sequence of word ids, with vectorized phrase search.

Based on Ferragina and Manzini (2000). The wavelet tree is stored level by level, in the wavelet
matrix layout of Claude and Navarro (2012), which suits vocabulary-sized alphabets.
"""

from __future__ import annotations

import numpy as np

from lumenfold.llm.batches import run_start_mask, lengths_to_offsets

SUFFIX_SAMPLE_INTERVAL = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. The last symbol must be the only zero.

    Uses prefix doubling; each round sorts only the suffixes that are still tied.
    """
    order = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int64)
    tied = order.copy()
    keys = symbols.astype(np.int64) << 32 | np.roll(symbols, -1)
    prefix_length = 2
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        is_group_start = run_start_mask(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        keys = ranks[order[tied]] << 32 | ranks[order[tied] + prefix_length]
        prefix_length *= 2
    return order


class RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._before[-1]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        word_indices = positions >> 6
        words = self._words[word_indices]
        mask = np.uint64(1) << (positions & 63).view(np.uint64)
        return words & mask != 0, self._before[word_indices] + np.bitwise_count(
            words & mask - 1
        )


class WaveletTree:
    """A symbol sequence that supports access and rank queries."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self._levels = {}
        for level in reversed(range((n_symbols - 1).bit_length())):
            bits = symbols & 1 << level != 0
            self._levels[level] = RankBitVector(bits)
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        run_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_starts = np.zeros(n_symbols, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for level, bits in self._levels.items():
            _, n_ones = bits.read(positions)
            positions = np.where(
                symbols & 1 << level, bits.n_zeros + n_ones, positions - n_ones
            )
        return positions - self._leaf_starts[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank at that position."""
        symbols = np.zeros(len(positions), np.int64)
        for bits in self._levels.values():
            is_one, n_ones = bits.read(positions)
            symbols = 2 * symbols + is_one
            positions = np.where(is_one, bits.n_zeros + n_ones, positions - n_ones)
        return symbols, positions - self._leaf_starts[symbols]


class FmIndex:
    """A phrase index over a sequence of positive symbols, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        counts = np.bincount(text)
        self._first_rows = lengths_to_offsets(counts)
        self._transform = WaveletTree(text[suffixes - 1], len(counts))
        is_sampled = suffixes % SUFFIX_SAMPLE_INTERVAL == 0
        self._sampled_rows = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for the phrases ``symbols[start:start + length]``.

        Returns each phrase's first row in the suffix array and its number of rows.
        Out-of-vocabulary (OOV) words must be encoded as 0.
        """
        ends = starts + lengths
        n_oov_before = lengths_to_offsets(symbols == 0)
        is_in_vocab = n_oov_before[ends] == n_oov_before[starts]
        last_symbols = symbols[ends - 1]
        # The row range of a single word needs no rank query.
        bounds = self._first_rows[[last_symbols, last_symbols + 1]] * is_in_vocab
        active_phrases = np.flatnonzero(is_in_vocab & (lengths > 1))
        for suffix_length in range(2, lengths.max(initial=0) + 1):
            symbol = symbols[ends[active_phrases] - suffix_length]
            ranks = self._transform.rank(symbol, bounds[:, active_phrases])
            bounds[:, active_phrases] = low, high = self._first_rows[symbol] + ranks
            active_phrases = active_phrases[
                (low < high) & (lengths[active_phrases] > suffix_length)
            ]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by LF-mapping back to the nearest sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for n_steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled, sample_indices = self._sampled_rows.read(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + n_steps
            )
            symbols, ranks = self._transform.read(rows[~is_sampled])
            rows = self._first_rows[symbols] + ranks
            pending = pending[~is_sampled]
        return positions
