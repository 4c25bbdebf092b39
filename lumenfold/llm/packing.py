"""Pack documents into training sequences using first-fit decreasing bin packing."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenfold.llm.batches import Columns, map_batches, rebatch_by_key
from lumenfold.llm.tokenization import TOKEN_ID_DTYPE

GROUP_BYTES = 2**23
# Per-document overhead added to the text size, so that tiny documents do not create huge groups.
ROW_BYTES = 256
SEQUENCE_BITS = 32


class BinTournamentTree:
    """Tournament tree over equal-capacity bins; each node holds its subtree's maximum free space."""

    def __init__(self, n_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << (n_bins - 1).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it; return the bin index and the item's offset."""
        free_space, node = self._room, 1
        if not 0 < size <= free_space[node]:
            raise ValueError(f"A piece of {size} tokens fits no sequence.")
        while node < self._first_leaf:
            node = 2 * node + (free_space[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement


def first_fit_decreasing(
    sizes: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset. Items of equal size are placed in input order."""
    bins = BinTournamentTree(len(sizes), capacity)
    placements = np.zeros((2, len(sizes)), np.int64)
    for index, size in sorted(enumerate(sizes), key=itemgetter(1), reverse=True):
        placements[:, index] = bins.place(size)
    return placements[0], placements[1]


def estimate_group_count(
    docs: DataFrame, text: str = "text", group_bytes: int = GROUP_BYTES
) -> int:
    """Estimate the number of groups needed for about ``group_bytes`` of text per group."""
    doc_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES
    return math.ceil((docs.agg(F.sum(doc_bytes)).first()[0] or 1) / group_bytes)


def _dealt(pieces: DataFrame, n_groups: int, seed: int) -> DataFrame:
    """Hash-partition pieces, storing the group in ``sequence_id`` and the sort key in ``offset``.

    Duplicate rows are counted first. Their copies are assigned to groups round-robin and shuffled
    as a single row per group.
    """
    piece_counts = pieces.select(F.struct("*").alias("piece")).groupBy("piece").count()
    assignments = piece_counts.select(
        "*",
        F.xxhash64(F.lit(seed), "piece").alias("draw"),
        F.explode(F.sequence(F.lit(0), F.least("count", F.lit(n_groups)) - 1)).alias(
            "turn"
        ),
    ).withColumn("group", F.expr(f"(pmod(draw, {n_groups}) + turn) % {n_groups}"))
    copy_index = F.expr(f"explode(sequence(turn, count - 1, {n_groups}))")
    ordered = assignments.repartition("group").sortWithinPartitions("group", "draw")
    return ordered.withColumn("copy", copy_index).selectExpr(
        "piece.*", "group AS sequence_id", "draw AS offset"
    )


def pack_pieces(
    pieces: DataFrame, max_tokens: int, n_groups: int, seed: int = 0
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``max_tokens``.

    A seeded hash of the whole row assigns each piece to one of ``n_groups`` groups and breaks ties.
    Each group is then packed independently as a whole. As a result, adjacent pieces in a sequence
    are unrelated, and the output does not depend on input partitioning. Sequence ids are unique but
    not consecutive. Duplicate rows are all packed and are distributed evenly across groups. A null
    length raises an error, and empty input produces empty output. Other columns pass through unless
    their names collide with the output columns.
    """
    grouped_pieces = _dealt(pieces.drop("sequence_id", "offset"), n_groups, seed)

    def pack_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for group in rebatch_by_key(batches, "sequence_id", n_bytes=1):
            base_sequence_id = group["sequence_id"][0].as_py() << SEQUENCE_BITS
            lengths = group["length"].fill_null(0).to_pylist()
            bins, offsets = first_fit_decreasing(lengths, max_tokens)
            yield *group.columns[:-2], base_sequence_id + bins, offsets

    return map_batches(
        grouped_pieces, pack_groups, grouped_pieces.schema.toNullable().toDDL()
    )


def assemble_sequences(packed: DataFrame, max_tokens: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``max_tokens`` and the piece positions."""
    parts = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            F.rpad(
                concatenated_ids, max_tokens * TOKEN_ID_DTYPE.itemsize, padding
            ).alias("ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )
