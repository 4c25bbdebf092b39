"""Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Based on Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation
Sequencing Datasets" (2012). Columns are processed from right to left, one per round, and each round
inserts one symbol for every string that is long enough. A round scans the previous round's file
sequentially and writes a new one. The same pass computes the insertion positions of the next
column's suffixes and their LCPs with the adjacent rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from lumenfold.llm.batches import lengths_to_offsets

# Sentinel that precedes the first symbol of each string. All real symbols are greater.
START = 0
SYMBOL, LENGTH = np.dtype("<u4"), np.dtype("<u2")
ROW_DTYPE = np.dtype([("symbol", SYMBOL), ("shared", LENGTH)])
# Approximate number of rows read per block. Blocks end where the suffixes' first symbol changes.
BLOCK_ROWS = 2**18


class _Insertions(NamedTuple):
    """Suffixes to insert: string index, target row, and LCPs with the rows above and below."""

    string: np.ndarray
    row: np.ndarray
    above: np.ndarray
    below: np.ndarray

    def at(self, indices: np.ndarray | slice) -> _Insertions:
        return _Insertions(*(values[indices] for values in self))


@dataclass(frozen=True)
class CollectionIndex:
    """BWT and LCP arrays over all suffixes of a collection, sorted with ties broken by string index.

    Each row holds the symbol preceding its suffix and the length of its common prefix with the
    previous row. The first rows are the empty suffixes of the strings.
    """

    symbols: np.ndarray
    common_prefixes: np.ndarray
    lengths: np.ndarray

    def suffix_rows(self, min_length: int) -> np.ndarray:
        """Return the row of each suffix of at least ``min_length`` symbols, by string then offset."""
        symbol_order = np.argsort(self.symbols, kind="stable")
        lf_mapping = np.empty(len(symbol_order), np.int32)
        lf_mapping[symbol_order] = np.arange(len(symbol_order), dtype=np.int32)
        offsets = lengths_to_offsets(np.maximum(self.lengths - min_length + 1, 0))
        result = np.empty(offsets[-1], np.int32)
        rows = np.arange(len(self.lengths))
        for length in range(1, self.lengths.max(initial=0) + 1):
            rows = lf_mapping[rows]
            if length >= min_length:
                has_suffix = self.lengths >= length
                result[(offsets[:-1] + self.lengths)[has_suffix] - length] = rows[
                    has_suffix
                ]
        return result


def _merge_block(
    symbols: np.ndarray, lcp: np.ndarray, insertions: _Insertions, column: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``insertions`` into a block and return its symbols and LCPs, plus a final padding row."""
    is_old = np.ones(len(symbols) + len(column) + 1, bool)
    is_old[insertions.row] = is_old[-1] = False
    merged_symbols, merged_lcp = (
        np.zeros(len(is_old), old.dtype) for old in (symbols, lcp)
    )
    merged_symbols[is_old], merged_lcp[is_old] = symbols, lcp
    merged_symbols[insertions.row] = column
    merged_lcp[insertions.row + 1] = insertions.below
    merged_lcp[insertions.row] = insertions.above
    return merged_symbols, merged_lcp


def _extend_suffixes(
    symbols: np.ndarray, lcp: np.ndarray, rows: np.ndarray, symbol_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend the suffix at each of ``rows`` by its BWT symbol and return ``(rank, above, below)``.

    The extended suffix keeps its rank among the rows with that symbol. ``symbol_counts`` holds the
    counts from earlier blocks and is updated in place. The LCP with the nearest such row on either
    side is 1 for the symbol plus the minimum LCP over the rows between them.
    """
    # Pack the symbol and row into one integer, since plain integers are much faster to sort.
    packed = np.left_shift(symbols, 32, dtype=np.int64) | np.arange(len(symbols))
    row_keys = packed[rows]
    key_order = np.argsort(row_keys)
    packed.sort()
    positions, symbol_starts = np.empty((2, len(rows)), np.int64)
    positions[key_order] = np.searchsorted(packed, row_keys[key_order])
    symbol_starts[key_order] = np.searchsorted(packed, (row_keys - rows)[key_order])
    ranks = symbol_counts[symbols[rows]] + positions - symbol_starts
    symbol_counts += np.bincount(symbols, minlength=len(symbol_counts))
    # The minimum LCP is 0 outside the bucket of rows with the same first symbol, so stop there.
    bucket_starts = np.flatnonzero(lcp == 0)
    bucket = np.searchsorted(bucket_starts, rows, "right")
    neighbours = (
        np.r_[-(2**62), packed, 2**62][positions[:, None] + (0, 1, 2)]
        - (row_keys - rows)[:, None]
    )
    bounds = (neighbours + 1).clip(
        bucket_starts[bucket - 1, None], bucket_starts[bucket, None] + 1
    )
    # Descending order keeps the unused third range, between consecutive triples of bounds, empty.
    min_lcp = np.minimum.reduceat(np.pad(lcp, (0, 1)), bounds[::-1].ravel())[::-1]
    return ranks, min_lcp[2::3] + 1, min_lcp[1::3] + 1


def _run_insertion_round(
    reader: pa.NativeFile,
    writer: pa.NativeFile,
    insertions: _Insertions,
    column: np.ndarray,
    bucket_sizes: np.ndarray,
) -> _Insertions:
    """Apply ``insertions`` with the symbols in ``column``, and return the next round's insertions.

    ``bucket_sizes`` counts suffixes by first symbol, including the new ones, and is updated in place.
    """
    edges = lengths_to_offsets(bucket_sizes)
    bounds = np.union1d(
        edges[np.searchsorted(edges, range(0, edges[-1], BLOCK_ROWS))], edges[-1]
    )
    symbol_counts = np.zeros_like(bucket_sizes)
    extended = []
    for low, high in itertools.pairwise(bounds.tolist()):
        block_slice = slice(*np.searchsorted(insertions.row, (low, high)))
        block_insertions = insertions.at(block_slice)._replace(
            row=insertions.row[block_slice] - low
        )
        old_block = _read(reader, high - low - len(block_insertions.row))
        symbols, lcp = _merge_block(*old_block, block_insertions, column[block_slice])
        writer.write(np.rec.fromarrays([symbols[:-1], lcp[:-1]], ROW_DTYPE).tobytes())
        extended.append(
            _extend_suffixes(symbols[:-1], lcp, block_insertions.row, symbol_counts)
        )
    ranks, above, below = map(np.concatenate, zip(*extended))
    bucket_sizes[START + 1 :] = symbol_counts[START + 1 :]
    rows = lengths_to_offsets(bucket_sizes)[column] + ranks
    next_insertions = _Insertions(
        insertions.string,
        rows,
        above * (ranks > 0),
        below * (ranks + 1 < symbol_counts[column]),
    )
    active = np.flatnonzero(column != START)
    return next_insertions.at(active[np.argsort(rows[active])])


def _read(reader: pa.NativeFile, n_rows: int) -> list[np.ndarray]:
    rows = np.frombuffer(reader.read(n_rows * ROW_DTYPE.itemsize), ROW_DTYPE)
    return [np.ascontiguousarray(rows[name]) for name in ROW_DTYPE.names]


def _add_empty_suffixes(
    insertions: _Insertions, lengths: np.ndarray, start: int
) -> _Insertions:
    """Add the empty suffixes of strings that end at column ``start``, before all longer suffixes."""
    string_ids = np.flatnonzero(lengths == start)
    zero_lcp = np.zeros(len(string_ids), LENGTH)
    empty_suffixes = _Insertions(
        string_ids, np.cumsum(lengths >= start)[string_ids] - 1, zero_lcp, zero_lcp
    )
    return _Insertions(
        *map(
            np.append,
            empty_suffixes,
            insertions._replace(row=insertions.row + len(string_ids)),
        )
    )


def build_index(
    symbols: np.ndarray, lengths: np.ndarray, filesystem: FileSystem, temp_dir: str
) -> CollectionIndex:
    """Build the BWT and LCP arrays for concatenated strings of positive ``symbols``.

    Each round writes one file to ``temp_dir``, which the next round reads and deletes.
    """
    symbols = np.append(symbols, START).astype(SYMBOL)
    offsets = lengths_to_offsets(lengths)
    bucket_sizes = np.zeros(symbols.max() + 1, np.int64)
    insertions = _Insertions(*np.zeros((2, 0), np.int64), *np.zeros((2, 0), LENGTH))

    @contextmanager
    def read_and_delete(start: int) -> Iterator[pa.NativeFile]:
        with filesystem.open_input_stream(f"{temp_dir}/{start}") as reader:
            yield reader
        filesystem.delete_file(f"{temp_dir}/{start}")

    for start in range(max_length := lengths.max(), -1, -1):
        insertions = _add_empty_suffixes(insertions, lengths, start)
        bucket_sizes[START] = len(insertions.row)
        column = symbols[offsets[insertions.string] + start - 1] * bool(start)
        previous_round = (
            read_and_delete(start + 1) if start < max_length else pa.BufferReader(b"")
        )
        with previous_round as reader, filesystem.open_output_stream(
            f"{temp_dir}/{start}"
        ) as writer:
            insertions = _run_insertion_round(
                reader, writer, insertions, column, bucket_sizes
            )
    with read_and_delete(0) as reader:
        return CollectionIndex(*_read(reader, bucket_sizes.sum()), lengths)
