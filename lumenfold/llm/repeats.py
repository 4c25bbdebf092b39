"""Exact substring deduplication by suffix sorting over many small string collections.

Column-wise BWT construction takes one round per byte of the longest string, so inputs are kept
short:

1. Split texts into runs of windows, keyed so that equal windows have equal keys (``anchors``).
   Only the keys are shuffled at first, since a run with a unique key cannot contain a duplicate.
2. Shuffle the remaining runs as strings, keeping the earliest of any identical ones. Group them by
   key into collections of bounded size, and build each collection's BWT and LCP array using
   sequential files in shared storage (``collection_bwt``).
3. Suffixes that share a window are adjacent in the index, which identifies the first occurrence.
4. Every other window in those runs duplicates an earlier one, so its bytes are marked for removal.

Hashes are used only for partitioning. Window equality is always decided on the actual bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenfold.llm import task_files
from lumenfold.llm.anchors import MAX_WINDOW_BYTES, MIN_WINDOW_BYTES, ByteWindows
from lumenfold.llm.batches import (
    Columns,
    TextBuffer,
    run_start_mask,
    first_occurrence_mask,
    map_batches,
    factorize,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    iter_text_slices,
    rebatch_by_key,
)
from lumenfold.llm.collection_bwt import build_index
from lumenfold.llm.scratch import ScratchSpace
from lumenfold.llm.spans import SPANS_TYPE, merge_spans, build_span_lists
from lumenfold.runtime import get_max_tasks

SLICE_BYTES = 2**21
# Strings are indexed together up to this size, using one file per round regardless of their count.
COLLECTION_BYTES = 2**24
SYMBOL_BYTES = 8
# Runs are shuffled as packed blocks into buckets that each cover at most roughly this much text.
BUCKET_TEXT_BYTES = 2**24
MIN_BUCKETS_PER_TASK = 4
# The runs of a long document are grouped into sections of this many windows.
SECTION_WINDOWS = 2**17
# An anchor with more distinct runs than this is a hot key and is split. Only the top MAX_HOT_KEYS
# are broadcast; the rest produce larger collections but do not change the result.
HOT_KEY_RUN_THRESHOLD = 1024
MAX_HOT_KEYS = 2**20
# Expected number of sampled runs for an anchor right at the hot key threshold.
HOT_KEY_SAMPLES = 16
# Upper bound on the number of buckets per task.
MAX_BUCKETS_PER_TASK = 16

# Composite key that identifies documents and defines their sort order.
DOCUMENT_KEY_COLUMNS = ["doc", "variant"]
RUN_DTYPE = np.dtype(
    [(n, "<i8") for n in ("key", *DOCUMENT_KEY_COLUMNS)]
    + [("start", "<i4"), ("count", "<i4")]
)
BLOCK_SCHEMA = "bucket long, runs binary"


class _EncodedRuns:
    """Runs encoded as zero-based ``symbols``, with the symbol count of each run in ``lengths``.

    Symbols are eight bytes wide and aligned to the anchor, so equal windows have the same
    ``n_full_symbols`` symbols and the same few leading and trailing bytes.
    """

    def __init__(self, strings: TextBuffer, width: int, n_full_symbols: int) -> None:
        windows = ByteWindows(strings, width)
        self._eight_bytes = windows.eight_bytes
        self._width = width
        _, self._starts, self._counts = windows.runs()
        self._skipped = (windows.anchors(self._starts) - self._starts) % SYMBOL_BYTES
        self.lengths = (self._counts + width - 1 - self._skipped) // SYMBOL_BYTES
        self.suffix_offsets = lengths_to_offsets(self.lengths - n_full_symbols + 1)
        symbol_offsets = SYMBOL_BYTES * concat_ranges(
            np.zeros_like(self.lengths), self.lengths
        )
        positions = (
            np.repeat(self._starts + self._skipped, self.lengths) + symbol_offsets
        )
        self.symbols = factorize(self._eight_bytes[positions])

    def first_windows(
        self, interval_ids: np.ndarray, is_singleton: np.ndarray
    ) -> np.ndarray:
        """Return a first-occurrence mask over the windows, given each suffix's LCP interval."""
        base_offsets = (
            SYMBOL_BYTES * self.suffix_offsets[:-1] - self._skipped + SYMBOL_BYTES - 1
        )
        suffixes, alignments = np.divmod(
            concat_ranges(base_offsets, self._counts), SYMBOL_BYTES
        )
        is_first = is_singleton[interval_ids][suffixes]
        candidates = np.flatnonzero(~is_first)
        edge_offsets = 0, self._width - 2 * SYMBOL_BYTES, self._width - SYMBOL_BYTES
        edge_words = self._eight_bytes[
            concat_ranges(self._starts, self._counts)[candidates, None] + edge_offsets
        ]
        interior_ids = (
            interval_ids[suffixes[candidates]] * SYMBOL_BYTES + alignments[candidates]
        )
        window_keys = np.column_stack([interior_ids, edge_words.view(np.int64)])
        is_first[candidates] = first_occurrence_mask(
            factorize(TextBuffer.of_rows(window_keys).to_arrow())
        )
        return is_first


def _compute_lcp_interval_ids(
    parts: Sequence[_EncodedRuns],
    n_full_symbols: int,
    filesystem: FileSystem,
    directory: str,
) -> np.ndarray:
    """Return an LCP interval id for each suffix of at least ``n_full_symbols`` symbols.

    Suffixes in a part share an id when their first ``n_full_symbols`` symbols are equal.
    """
    # Give each part a disjoint alphabet, since there are no matches to find across parts.
    alphabet_offsets = 1 + lengths_to_offsets(
        np.array([part.symbols.max() + 1 for part in parts])
    )
    symbols = np.concatenate(
        [part.symbols + int(offset) for part, offset in zip(parts, alphabet_offsets)]
    )
    index = build_index(
        symbols, np.concatenate([part.lengths for part in parts]), filesystem, directory
    )
    return np.cumsum(index.common_prefixes < n_full_symbols)[
        index.suffix_rows(n_full_symbols)
    ]


def first_windows(
    slices: Sequence[TextBuffer], width: int, filesystem: FileSystem, directory: str
) -> Iterator[np.ndarray]:
    """Yield one mask per slice, in window order, marking first occurrences within that slice.

    All slices share one index and its files. The much larger per-window arrays are built for one
    slice at a time.
    """
    n_full_symbols = (width + 1) // SYMBOL_BYTES - 1
    parts = [_EncodedRuns(strings, width, n_full_symbols) for strings in slices]
    interval_ids = _compute_lcp_interval_ids(
        parts, n_full_symbols, filesystem, directory
    )
    is_singleton = np.bincount(interval_ids) == 1
    ends = np.cumsum([p.suffix_offsets[-1] for p in parts])
    for part, part_interval_ids in zip(parts, np.split(interval_ids, ends)):
        yield part.first_windows(part_interval_ids, is_singleton)


def _build_run_records(
    documents: pa.RecordBatch | pa.Table, row_indices: np.ndarray, **fields
) -> np.ndarray:
    runs = np.zeros(len(row_indices), RUN_DTYPE)
    for name, values in (
        fields
        | {name: documents[name].take(row_indices) for name in DOCUMENT_KEY_COLUMNS}
    ).items():
        runs[name] = values
    return runs


def _packed(runs: np.ndarray, block_starts: np.ndarray) -> pa.Array:
    """Serialize runs into one binary value per block, splitting at ``block_starts``."""
    return TextBuffer(
        runs.view(np.uint8), RUN_DTYPE.itemsize * np.append(block_starts, len(runs))
    ).to_arrow()


def _unpack_runs(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a binary column into runs and the source row index of each run."""
    blocks = TextBuffer.of(column)
    return blocks.data.view(RUN_DTYPE), lengths_to_run_ids(
        blocks.lengths // RUN_DTYPE.itemsize
    )


def _compute_global_positions(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one run per document, and every run's global start at 2 ** 32 bytes per document."""
    doc_indices = factorize(
        TextBuffer.of_rows(
            np.column_stack([runs[n] for n in DOCUMENT_KEY_COLUMNS])
        ).to_arrow()
    )
    return (
        runs[first_occurrence_mask(doc_indices)],
        (doc_indices.astype(np.int64) << 32) + runs["start"],
    )


def _deduplicate_strings(strings: pa.Table) -> pa.Table:
    """Keep the earliest occurrence of each distinct string, sorted by document and offset."""
    order = np.lexsort(
        [strings[name] for name in ("start", *reversed(DOCUMENT_KEY_COLUMNS))]
    )
    return strings.take(
        order[
            first_occurrence_mask(
                factorize(strings["text"].take(order).combine_chunks())
            )
        ]
    )


def _find_hot_anchor_keys(docs_df: DataFrame, width: int) -> np.ndarray:
    """Find keys with many distinct runs across the corpus. These affect only partitioning."""
    sampling_interval = max(1, HOT_KEY_RUN_THRESHOLD // HOT_KEY_SAMPLES)

    def sample_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, texts in iter_text_slices(batches, "text", SLICE_BYTES):
            yield ByteWindows(texts, width).sampled_runs(sampling_interval)

    runs_df = map_batches(docs_df.select("text"), sample_runs, "key long, content long")
    counts_df = runs_df.groupBy("key").agg(
        (F.count_distinct("content") * sampling_interval).alias("n")
    )
    hot_keys_df = counts_df.where(F.col("n") > HOT_KEY_RUN_THRESHOLD)
    return np.sort(
        hot_keys_df.orderBy(F.desc("n"), "key").limit(MAX_HOT_KEYS).toArrow()["key"]
    )


def _deduplicate_hot_key_batch(strings: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate a single-key batch, since a very common string arrives once from every slice."""
    if len(strings) < 2 or strings["key"][0] != strings["key"][-1]:
        return strings
    return _deduplicate_strings(pa.table(strings)).to_batches()[0]


@dataclass(frozen=True)
class _RepeatFinder:
    """Implements the four deduplication stages for windows of ``width`` bytes."""

    width: int
    n_buckets: int

    def _by(self, df: DataFrame, column: str) -> DataFrame:
        """Repartition by ``column`` and sort within partitions.

        The partition count is high because these rows cost far more than their size suggests.
        """
        n_tasks = max(
            get_max_tasks(df.sparkSession), self.n_buckets // MAX_BUCKETS_PER_TASK
        )
        return df.repartition(n_tasks, column).sortWithinPartitions(column)

    def _dealt(self, runs: np.ndarray, hashes: np.ndarray) -> Columns:
        buckets = hashes % self.n_buckets
        order = np.argsort(buckets)
        block_starts = np.flatnonzero(run_start_mask(buckets[order]))
        return buckets[order[block_starts]], _packed(runs.take(order), block_starts)

    def shared_runs(self, docs_df: DataFrame) -> DataFrame:
        """Return the runs whose key occurs more than once, grouped by document section."""
        hot_keys = docs_df.sparkSession.sparkContext.broadcast(
            _find_hot_anchor_keys(docs_df, self.width)
        )

        def bucket_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch, texts in iter_text_slices(batches, "text", SLICE_BYTES):
                keys, starts, counts = ByteWindows(texts, self.width).runs(
                    hot_keys.value
                )
                row_indices = texts.owners(starts)
                starts -= texts.offsets[row_indices]
                runs = _build_run_records(
                    batch, row_indices, key=keys, start=starts, count=counts
                )
                runs = runs[
                    run_start_mask(
                        *map(np.asarray, batch.select(DOCUMENT_KEY_COLUMNS))
                    )[row_indices]
                ]
                # A key repeated within this slice is already known to be shared and may be hot.
                # Salt its runs, and send only an empty marker run to match against other slices.
                key_ids = factorize(runs["key"])
                is_repeated = np.bincount(key_ids)[key_ids] > 1
                markers = runs[is_repeated & first_occurrence_mask(key_ids)]
                markers["count"] = 0
                salted_keys = runs["key"] ^ is_repeated * batch["variant"][0].as_py()
                yield self._dealt(
                    np.append(runs, markers), np.append(salted_keys, markers["key"])
                )

        def filter_shared_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            # Buffer one run per key for the current bucket, zeroing its count once it is emitted.
            buffered_runs = np.empty(0, RUN_DTYPE)
            buffered_buckets = np.empty(0, np.int64)
            for blocks, _ in iter_text_slices(batches, "runs", BUCKET_TEXT_BYTES // 2):
                new_runs, row_indices = _unpack_runs(blocks["runs"])
                runs = np.append(buffered_runs, new_runs)
                buckets = np.append(
                    buffered_buckets, blocks["bucket"].take(row_indices)
                )
                key_ids = factorize(runs["key"])
                is_shared = np.bincount(key_ids)[key_ids] > 1
                shared = runs[is_shared & (runs["count"] > 0)]
                yield self._dealt(shared, shared["variant"])
                runs["count"][is_shared] = 0
                tail_indices = np.flatnonzero(buckets == buckets[-1])
                tail_indices = tail_indices[
                    first_occurrence_mask(factorize(key_ids[tail_indices]))
                ]
                buffered_runs = runs[tail_indices]
                buffered_buckets = buckets[tail_indices]

        def group_by_section(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for blocks in rebatch_by_key(batches, "bucket", SLICE_BYTES):
                runs, _ = _unpack_runs(blocks["runs"])
                runs = runs.take(
                    np.unique(_compute_global_positions(runs)[1], return_index=True)[1]
                )
                sections = runs["start"] - runs["start"] % SECTION_WINDOWS
                block_starts = np.flatnonzero(
                    run_start_mask(
                        sections, *(runs[name] for name in DOCUMENT_KEY_COLUMNS)
                    )
                )
                yield *(runs[n][block_starts] for n in DOCUMENT_KEY_COLUMNS), sections[
                    block_starts
                ], _packed(runs, block_starts)

        # Sort so that the slices, and therefore the salts, are deterministic across task retries.
        by_key_df = map_batches(
            docs_df.sortWithinPartitions(DOCUMENT_KEY_COLUMNS),
            bucket_by_key,
            BLOCK_SCHEMA,
        )
        by_document_df = map_batches(
            self._by(by_key_df, "bucket"), filter_shared_runs, BLOCK_SCHEMA
        )
        schema = "doc long, variant long, section int, runs binary"
        return map_batches(self._by(by_document_df, "bucket"), group_by_section, schema)

    def strings(self, docs_df: DataFrame, shared_runs_df: DataFrame) -> DataFrame:
        """Extract the bytes of the shared runs, deduplicating map-side before the shuffle."""

        def extract_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for sections, _ in iter_text_slices(batches, "runs", SLICE_BYTES):
                (runs, row_indices), texts = _unpack_runs(
                    sections["runs"]
                ), TextBuffer.of(sections["text"])
                base_offsets = (texts.offsets[:-1] - sections["section"].to_numpy())[
                    row_indices
                ]
                strings = texts.substrings(
                    base_offsets + runs["start"], runs["count"] + self.width - 1
                )
                columns = {
                    name: runs[name] for name in ("key", *DOCUMENT_KEY_COLUMNS, "start")
                }
                yield _deduplicate_strings(
                    pa.table(columns | {"text": strings.to_arrow()})
                ).columns

        section_text = F.substring(
            "text", F.col("section") + 1, SECTION_WINDOWS + 2 * self.width
        )
        schema = "key long, doc long, variant long, start int, text binary"
        return map_batches(
            docs_df.join(shared_runs_df, DOCUMENT_KEY_COLUMNS).withColumn(
                "text", section_text
            ),
            extract_strings,
            schema,
        )

    def _runs_of(self, strings: pa.Table, window_indices: np.ndarray) -> Columns:
        """Convert window indices, counted across all ``strings``, to runs bucketed by document."""
        n_windows = TextBuffer.of(strings["text"]).lengths - self.width + 1
        row_indices = lengths_to_run_ids(n_windows)[window_indices]
        run_starts = np.flatnonzero(
            run_start_mask(row_indices, window_indices - np.arange(len(window_indices)))
        )
        starts = concat_ranges(strings["start"].to_numpy(), n_windows)[
            window_indices[run_starts]
        ]
        counts = np.diff(run_starts, append=len(window_indices))
        runs = _build_run_records(
            strings, row_indices[run_starts], start=starts, count=counts
        )
        return self._dealt(runs, runs["variant"])

    def first_occurrences(self, strings: DataFrame, scratch_uri: str) -> DataFrame:
        """Return the runs of windows that do not duplicate any earlier window."""

        def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            filesystem, directory = task_files.locate(
                f"{scratch_uri}/{uuid.uuid4().hex}"
            )
            filesystem.create_dir(directory)
            slices = map(
                _deduplicate_strings,
                rebatch_by_key(
                    map(_deduplicate_hot_key_batch, batches), "key", SLICE_BYTES
                ),
            )
            while collection := list(islice(slices, COLLECTION_BYTES // SLICE_BYTES)):
                texts = [TextBuffer.of(part["text"]) for part in collection]
                first_indices = map(
                    np.flatnonzero,
                    first_windows(texts, self.width, filesystem, directory),
                )
                yield from map(self._runs_of, collection, first_indices)

        return map_batches(self._by(strings, "key"), sort_suffixes, BLOCK_SCHEMA)

    def removal_spans(
        self, shared_runs_df: DataFrame, first_runs_df: DataFrame
    ) -> DataFrame:
        """Return each document's byte spans for shared windows that are not first occurrences."""

        def subtract_first_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for blocks in rebatch_by_key(batches, "bucket", SLICE_BYTES):
                runs, row_indices = _unpack_runs(blocks["runs"])
                (documents, starts), is_first = (
                    _compute_global_positions(runs),
                    blocks["stays"].to_numpy()[row_indices],
                )
                # First occurrences lie within shared runs, so swapping their bounds subtracts them.
                lows, highs = np.sort(
                    starts + runs["count"] * np.stack([is_first, ~is_first])
                )
                spans = merge_spans(
                    lows[lows < highs], highs[lows < highs] + self.width - 1
                )
                doc_offsets = np.arange(len(documents) + 1) << 32
                yield *(
                    documents[name] for name in DOCUMENT_KEY_COLUMNS
                ), build_span_lists(doc_offsets, *spans)

        combined_df = first_runs_df.withColumn("stays", F.lit(True)).union(
            shared_runs_df.select(
                F.pmod("variant", F.lit(self.n_buckets)), "runs", F.lit(False)
            )
        )
        schema = f"doc long, variant long, spans {SPANS_TYPE}"
        return map_batches(self._by(combined_df, "bucket"), subtract_first_runs, schema)


def _document_key(doc_id: str, text: str) -> list[Column]:
    numeric_id = F.coalesce(F.col(doc_id).cast("long"), F.lit(2**63 - 1))
    return [numeric_id.alias("doc"), F.xxhash64(doc_id, text).alias("variant")]


def find_repeats(
    docs: DataFrame, min_bytes: int = 100, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add a ``spans`` column covering every ``min_bytes``-byte substring that also occurs earlier.

    An earlier occurrence is one in a document with a smaller id, or at a smaller offset in the same
    document. Matches may overlap but never cross documents, and are evaluated against the original
    input. Pass the spans to :func:`lumenfold.llm.spans.remove_spans` to get the deduplicated text.

    Null or short texts have no spans. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    Empty input gives empty output. Other columns are preserved, but an existing ``spans`` column is
    replaced. A worker must fit a whole text in memory, plus arrays several times its size.
    """
    if not MIN_WINDOW_BYTES <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(
            f"min_bytes must lie between {MIN_WINDOW_BYTES} and {MAX_WINDOW_BYTES}."
        )
    texts_df = docs.select(
        *_document_key(doc_id, text), F.col(text).cast("binary").alias("text")
    )
    spark = docs.sparkSession
    with ScratchSpace(spark, "repeats") as scratch:
        scratch_uri = task_files.resolve_task_uri(spark, scratch.new_path())
        n_bytes = texts_df.agg(F.sum(F.length("text"))).first()[0] or 0
        n_buckets = max(
            MIN_BUCKETS_PER_TASK * get_max_tasks(spark), n_bytes // BUCKET_TEXT_BYTES
        )
        finder = _RepeatFinder(min_bytes, n_buckets)
        shared_runs_df = scratch.table(finder.shared_runs(texts_df))
        first_runs_df = scratch.table(
            finder.first_occurrences(
                finder.strings(texts_df, shared_runs_df), scratch_uri
            )
        )
        spans_df = scratch.result(
            finder.removal_spans(shared_runs_df, first_runs_df).where("size(spans) > 0")
        )
    keyed_df = docs.select(F.struct("*").alias("row"), *_document_key(doc_id, text))
    return keyed_df.join(spans_df, DOCUMENT_KEY_COLUMNS, "left").select(
        *(F.col("row")[name].alias(name) for name in docs.drop("spans").columns),
        F.coalesce("spans", F.array().cast(SPANS_TYPE)).alias("spans"),
    )
