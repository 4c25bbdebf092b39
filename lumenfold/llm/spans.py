"""Utilities for spans: byte ranges to remove from a text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Zero-based, half-open UTF-8 byte ranges that are sorted and neither overlap nor touch.
SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def build_span_lists(
    text_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Split sorted global spans at ``text_offsets`` into one ``SPANS_TYPE`` list per text."""
    base_offsets = text_offsets[np.searchsorted(text_offsets, starts, "right") - 1]
    bounds = [(bound - base_offsets).astype(np.int32) for bound in (starts, ends)]
    list_offsets = np.searchsorted(starts, text_offsets).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
    )


def count_span_bytes(spans: str) -> Column:
    """Return the total number of bytes covered by the spans."""
    total = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + (span["end"] - span["start"])
    )
    return total.cast("long")


def remove_spans(text: str, spans: str, whole_characters: bool = True) -> Column:
    """Return ``text`` with ``spans`` removed, or null if the text is null.

    Partially covered characters are removed entirely so that the result is valid UTF-8. If
    ``whole_characters`` is false, the result is binary and holds exactly the uncovered bytes.
    """

    def align_to_character(content: Column, position: Column, step: int) -> Column:
        """Move ``position`` in direction ``step`` until it is on a character boundary."""
        aligned = position + 3 * step
        for candidate in (position + 2 * step, position + step, position):
            is_continuation = F.substring(content, candidate + 1, 1).between(
                b"\x80", b"\xbf"
            )
            aligned = F.when(is_continuation, aligned).otherwise(candidate)
        return aligned if whole_characters else position

    def concat_remaining_segments(content: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            start = align_to_character(content, start, 1)
            end = align_to_character(content, end, -1)
            return F.substring(
                content, start + 1, F.greatest(end - start, F.lit(0))
            ).cast("string")

        starts = F.array_prepend(F.col(spans)["end"], 0)
        ends = F.array_append(F.col(spans)["start"], F.length(content))
        return F.when(
            content.isNotNull(),
            F.array_join(F.zip_with(starts, ends, extract_segment), ""),
        )

    # Bind the text as a lambda argument so it is copied out of the row once rather than per span.
    remaining_text = F.transform(
        F.array(F.col(text).cast("binary")), concat_remaining_segments
    )[0]
    return remaining_text if whole_characters else remaining_text.cast("binary")
