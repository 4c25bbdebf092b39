"""Detect benchmark contamination in training text, using one FM-index per document shard."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenfold.llm import task_files
from lumenfold.llm.batches import (
    Columns,
    TextBuffer,
    EncodedWords,
    run_start_mask,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    iter_text_slices,
    with_text_columns,
)
from lumenfold.llm.fm_index import FmIndex
from lumenfold.llm.spans import SPANS_TYPE, merge_spans, build_span_lists
from lumenfold.runtime import new_run_path
from lumenfold.sources.tables import write_table

# A word is a run of ASCII alphanumeric or non-ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
SHARD_BYTES = 2**21
ITEM_BLOCK_BYTES = 2**21
# Broadcast threshold for the benchmark. Its size estimate adds ITEM_BYTES of overhead per item.
MAX_BROADCAST_BYTES = 2**25
ITEM_BYTES = 64
# Seeds are long enough to rarely match by chance, and short enough to be shared by several windows.
SEED_WORDS = 4
ABSENT, DOCUMENT_END, FIRST_WORD = range(3)


def _select_seeds(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the seed index of each window, and the start and length of each seed."""
    seed_lengths = np.minimum(lengths, SEED_WORDS)
    seed_starts = starts + -starts % (lengths - seed_lengths + 1)
    is_new_seed = run_start_mask(seed_starts)
    return (
        np.cumsum(is_new_seed) - 1,
        seed_starts[is_new_seed],
        seed_lengths[is_new_seed],
    )


@dataclass(frozen=True)
class _BenchmarkPhrases:
    """Sliding windows over a block of items, with their offsets in ``words`` and source items.

    Adjacent windows share a seed, a short n-gram contained in all of them. A window can match only
    if its seed does, so one failed seed lookup prunes all of those windows.
    """

    vocabulary: pa.LargeBinaryArray
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    sources: np.ndarray
    seeds: np.ndarray
    seed_starts: np.ndarray
    seed_lengths: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def in_blocks(
        cls, item_batches: Iterable[pa.RecordBatch], window: int
    ) -> Iterator[_BenchmarkPhrases]:
        for block, texts in iter_text_slices(item_batches, "text", ITEM_BLOCK_BYTES):
            words = EncodedWords.of(texts, SEPARATORS)
            n_windows = np.maximum(words.counts - window + 1, words.counts > 0)
            item_indices = lengths_to_run_ids(n_windows)
            lengths = np.minimum(words.counts, window)[item_indices]
            starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], n_windows)
            arrays = starts, lengths, item_indices, *_select_seeds(starts, lengths)
            window_arrays = (array.astype(np.int32) for array in arrays)
            yield cls(
                words.vocabulary, words.ids, *window_arrays, block["id"].to_pylist()
            )


class _ShardIndex:
    """An FM-index over one shard of documents, with the matches accumulated so far."""

    def __init__(self, texts: TextBuffer) -> None:
        self._texts = texts
        self._words = EncodedWords.of(texts, SEPARATORS)
        doc_ends = np.cumsum(self._words.counts)
        self._index = FmIndex(
            np.insert(self._words.ids + FIRST_WORD, doc_ends, DOCUMENT_END)
        )
        self._document_at = lengths_to_run_ids(self._words.counts + 1)
        self._starts = self._ends = np.empty(0, np.int64)
        self._items = [set() for _ in range(len(texts))]

    def search(self, phrases: _BenchmarkPhrases) -> None:
        """Record every occurrence of every window in ``phrases``."""
        shard_word_ids = pc.index_in(phrases.vocabulary, self._words.vocabulary)
        symbols = (
            pc.add(shard_word_ids, FIRST_WORD)
            .fill_null(ABSENT)
            .to_numpy()[phrases.words]
        )
        _, n_seed_rows = self._index.search(
            symbols, phrases.seed_starts, phrases.seed_lengths
        )
        candidates = np.flatnonzero((n_seed_rows > 0)[phrases.seeds])
        lengths = phrases.lengths[candidates]
        item_indices = phrases.sources[candidates]
        item_ids = phrases.item_ids
        first_rows, n_rows = self._index.search(
            symbols, phrases.starts[candidates], lengths
        )
        # Distinct phrases of equal length have disjoint row ranges, bounding matches per iteration.
        for length in np.unique(lengths[n_rows > 0]):
            is_match = (n_rows > 0) & (lengths == length)
            ids_by_range = defaultdict(set)
            for *row_range, item_index in np.column_stack(
                [first_rows, n_rows, item_indices]
            )[is_match].tolist():
                ids_by_range[tuple(row_range)].add(item_ids[item_index])
            self._record(
                *np.array(list(ids_by_range)).T, list(ids_by_range.values()), length
            )

    def _record(
        self,
        first_rows: np.ndarray,
        n_rows: np.ndarray,
        item_ids: list[set[str]],
        length: int,
    ) -> None:
        positions = self._index.locate(concat_ranges(first_rows, n_rows))
        doc_indices = self._document_at[positions]
        self._starts, self._ends = merge_spans(
            np.append(self._starts, positions),
            np.append(self._ends, positions + length),
        )
        for pair_key in np.unique(
            doc_indices * len(item_ids) + lengths_to_run_ids(n_rows)
        ).tolist():
            doc_index, phrase_index = divmod(pair_key, len(item_ids))
            self._items[doc_index] |= item_ids[phrase_index]

    def findings(self) -> Columns:
        """Return each document's word count, matched word count, item ids and byte spans."""
        words = self._words
        doc_indices = self._document_at[self._starts]
        n_hit = np.bincount(
            doc_indices, self._ends - self._starts, len(self._texts)
        ).astype(np.int64)
        # Each preceding document's end marker shifts the index positions by one.
        starts = words.starts[self._starts - doc_indices]
        ends = words.ends[self._ends - doc_indices - 1]
        item_ids = [sorted(ids - {None}) for ids in self._items]
        return (
            words.counts,
            n_hit,
            item_ids,
            build_span_lists(self._texts.offsets, starts, ends),
        )


def _read_item_batches(files: list[str]) -> Iterator[pa.RecordBatch]:
    for file in files:
        filesystem, path = task_files.locate(file)
        with pq.ParquetFile(path, filesystem=filesystem) as parquet_file:
            yield from parquet_file.iter_batches(batch_size=4096, use_threads=False)


def _make_phrase_loader(
    items_df: DataFrame, window: int
) -> Callable[[], Iterable[_BenchmarkPhrases]]:
    spark = items_df.sparkSession
    size_expr = f"sum(nvl(length(text), 0L) + nvl(octet_length(id), 0) + {ITEM_BYTES})"
    if (items_df.selectExpr(size_expr).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        batches = items_df.distinct().toArrow().combine_chunks().to_batches()
        broadcast_phrases = spark.sparkContext.broadcast(
            list(_BenchmarkPhrases.in_blocks(batches, window))
        )
        return lambda: broadcast_phrases.value
    staging_dir = new_run_path(spark, "benchmark")
    task_files.resolve_task_uri(spark, staging_dir)
    files = write_table(items_df.distinct(), staging_dir, "items").inputFiles()
    return lambda: _BenchmarkPhrases.in_blocks(_read_item_batches(files), window)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Add columns describing each document's n-gram overlap with the items in ``benchmark``.

    Word matching is ASCII case-insensitive. A phrase is ``window`` consecutive words of an item,
    or the whole item if it is shorter. Every word inside a phrase match counts as a hit. The new
    columns are ``n_words``, ``n_hit``, ``item_ids`` (as sorted strings) and ``spans``: the merged
    byte ranges to pass to :func:`lumenfold.llm.spans.remove_spans`.

    Documents are not shuffled and are held in memory one shard at a time. A very long document
    gets its own shard, whose index takes several times its size. Items are split into phrases once
    and broadcast. If they exceed the broadcast threshold, they are written to shared storage
    instead and streamed against each shard's index.

    Null document or item text has no words. An item with a null id produces hits but is omitted
    from ``item_ids``, and duplicate items count once. Duplicate documents get identical results;
    either input may be empty. Other columns pass through unless their names collide with the new
    columns.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    items_df = benchmark.select(
        F.col(item_id).cast("string"), F.col(item_text).cast("binary")
    )
    load_phrases = _make_phrase_loader(items_df.toDF("id", "text"), window)

    def search_shard(texts: TextBuffer) -> Columns:
        shard_index = _ShardIndex(texts)
        for block in load_phrases():
            shard_index.search(block)
        return shard_index.findings()

    schema = f"n_words long, n_hit long, item_ids array<string>, spans {SPANS_TYPE}"
    return with_text_columns(docs, text, search_shard, schema, SHARD_BYTES)
