"""Near-duplicate detection: SetSketch LSH finds candidate pairs, and exact Jaccard verifies them.

Documents with identical shingle sets collapse into one node. Nodes that match on a band of
registers share a bucket, and each bucket is resolved in two passes without materializing all its
pairs. The first compares every member with one hub node, which connects a cluster of duplicates in
linear time. The second compares members outside the bucket's largest component with all other
members. Any two nodes in a bucket are therefore either compared or already connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenfold.llm import setsketch
from lumenfold.llm.batches import (
    WHITESPACE,
    Columns,
    TextBuffer,
    EncodedWords,
    run_start_mask,
    map_batches,
    lengths_to_offsets,
    lengths_to_run_ids,
    slice_by_size,
    concat_ranges,
    mix64,
    iter_text_slices,
    rebatch_by_key,
)
from lumenfold.llm.components import (
    DIGEST_TYPE,
    connected_components,
    hash128,
    relabel,
    with_component_ids,
)
from lumenfold.llm.scratch import ScratchSpace
from lumenfold.llm.tiles import (
    LEFT,
    RIGHT,
    TILE_BATCH_BYTES,
    assign_block,
    repartition_by_tile,
    replicate_to_tiles,
)

SLICE_BYTES = 2**20
# Block size in short documents. A document's weight grows by 1 per SHINGLES_PER_DOCUMENT shingles.
# Each row is replicated once per block it is compared with, so blocks must not be small.
BLOCK_DOCUMENTS = 512
SHINGLES_PER_DOCUMENT = 256
# The hub pass replicates only the hub, so it uses smaller blocks for better load balancing.
SPOKE_DOCUMENTS = 96
# Buckets that each contain at least this fraction of the same large component are merged.
POOLING_FRACTION = 0.1
PAIR_BATCH_SIZE = 2**13
SKETCH_SCHEMA = "n_shingles long, set_digest binary, registers binary"


def compute_shingle_sets(texts: TextBuffer, n_words: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes."""
    words = EncodedWords.of(texts, WHITESPACE)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.ids
    ]
    # Zero-pad each text so that one with fewer than n_words words still yields a single shingle.
    padded = np.insert(hashes, np.repeat(np.cumsum(words.counts), n_words), 0)
    shingles = padded
    for shift in range(1, n_words):
        shingles = mix64(shingles[:-1]) + padded[shift:]
    starts = lengths_to_offsets(words.counts + n_words).tolist()
    counts = np.maximum(words.counts - n_words + 1, words.counts > 0).tolist()
    sorted_shingles = (
        np.sort(shingles[start : start + count]) for start, count in zip(starts, counts)
    )
    return [values[run_start_mask(values)] for values in sorted_shingles]


@dataclass(frozen=True)
class _SketchMatcher:
    """Executor-side logic for sketching documents, filtering candidate pairs and verifying them."""

    shingle_words: int
    similarity: Fraction
    band_width: int

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in iter_text_slices(batches, "text", SLICE_BYTES):
            shingle_sets = compute_shingle_sets(texts, self.shingle_words)
            sizes = np.array(list(map(len, shingle_sets)))
            registers = setsketch.sketch(
                np.concatenate(shingle_sets),
                lengths_to_run_ids(sizes),
                len(shingle_sets),
            )
            digests = list(map(xxhash.xxh3_128_digest, shingle_sets))
            sketches = TextBuffer.of_rows(registers).to_arrow()
            yield batch["doc_id"], batch["row_digest"], sizes, digests, sketches

    def _plausible_pairs(self, tiles: pa.Table) -> Iterator[np.ndarray]:
        tile, side, label, band, sizes = (
            tiles[name].to_numpy()
            for name in ("tile", "side", "label", "band", "n_shingles")
        )
        registers = TextBuffer.of(tiles["registers"]).data.reshape(len(tiles), -1)
        band_keys = setsketch.compute_band_keys(registers, self.band_width)
        tile_side_key = 2 * np.cumsum(run_start_mask(tile)) + (side != LEFT)
        partner_starts = np.maximum(
            np.arange(len(tiles)) + 1, np.searchsorted(tile_side_key, tile_side_key | 1)
        )
        n_partners = (
            np.searchsorted(tile_side_key, tile_side_key | 1, "right") - partner_starts
        ) * (side != RIGHT)
        for chunk in slice_by_size(n_partners, PAIR_BATCH_SIZE):
            a = chunk.start + lengths_to_run_ids(n_partners[chunk])
            b = concat_ranges(partner_starts[chunk], n_partners[chunk])
            smaller = np.minimum(sizes[a], sizes[b])
            larger = np.maximum(sizes[a], sizes[b])
            is_candidate = (label[a] != label[b]) & self._suffices(smaller, larger)
            a, b = a[is_candidate], b[is_candidate]
            # Skip pairs that match on an earlier band; that band's bucket handles them.
            band_matches = band_keys[a] == band_keys[b]
            should_compare = band_matches.any(axis=1) & (
                band_matches.argmax(axis=1) >= band[a]
            )
            a, b = a[should_compare], b[should_compare]
            sketches = registers[a], registers[b], sizes[a], sizes[b]
            yield np.stack([a, b])[
                :, setsketch.may_reach_similarity(*sketches, float(self.similarity))
            ]

    def estimate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield each tile's nodes whose text is needed, along with their candidate partners."""
        for tiles in rebatch_by_key(batches, "tile", TILE_BATCH_BYTES):
            a, b = pairs = np.hstack(list(self._plausible_pairs(tiles)))
            candidate_rows = np.flatnonzero(np.bincount(pairs.ravel()))
            offsets = np.append(np.searchsorted(a, candidate_rows), len(a)).astype(
                np.int32
            )
            partners = pa.ListArray.from_arrays(offsets, tiles["node"].to_numpy()[b])
            yield *tiles.select(["tile", "side", "node", "label"]).take(
                candidate_rows
            ).columns, partners

    def _suffices(
        self, n_shared: np.ndarray | int, n_union: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            n_shared * self.similarity.denominator
            >= n_union * self.similarity.numerator
        )

    def _is_link(self, a: np.ndarray, b: np.ndarray) -> bool:
        merged = np.sort(np.concatenate([a, b]), kind="stable")
        n_shared = np.count_nonzero(merged[1:] == merged[:-1])
        return self._suffices(n_shared, len(merged) - n_shared)

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield edges verified on the full shingle sets, skipping pairs already connected."""
        for tiles in rebatch_by_key(batches, "tile", TILE_BATCH_BYTES):
            nodes = tiles["node"].to_numpy()
            unique_nodes, first_rows, node_indices = np.unique(
                nodes, return_index=True, return_inverse=True
            )
            shingle_sets = compute_shingle_sets(
                TextBuffer.of(tiles["text"].take(first_rows)), self.shingle_words
            )
            labels = tiles["label"].to_numpy()[first_rows]
            edges = []
            for a, partners in zip(node_indices, tiles["partners"].to_numpy()):
                partners = np.searchsorted(unique_nodes, partners)
                for b in partners[labels[partners] != labels[a]].tolist():
                    if labels[a] != labels[b] and self._is_link(
                        shingle_sets[a], shingle_sets[b]
                    ):
                        labels[labels == labels[b]] = labels[a]
                        edges.append((a, b))
            yield unique_nodes[np.array(edges, np.intp).reshape(-1, 2).T]


def _build_hub_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each bucket's hub with its members, deduplicated across buckets."""
    n_blocks = F.ceil(F.max("bucket_weight") / SPOKE_DOCUMENTS)
    tile = F.xxhash64("hub", n_blocks, assign_block(n_blocks))
    spokes = members.where("node != hub").groupBy("hub", "node").agg(tile.alias("tile"))
    endpoints = spokes.selectExpr(
        "tile", f"stack(2, hub, {LEFT}, node, {RIGHT}) AS (node, side)"
    )
    return endpoints.distinct().withColumns({"label": F.col("node"), "band": F.lit(0)})


def _find_multi_component_buckets(labelled: DataFrame) -> DataFrame:
    """Return multi-component buckets with the heaviest component, its weight and the remainder."""
    component_weights = labelled.groupBy("bucket", "label").agg(
        F.sum("weight").alias("weight")
    )
    summary = component_weights.groupBy("bucket").agg(
        F.max_by("label", "weight").alias("main_label"),
        F.max("weight").alias("main_weight"),
        (F.sum("weight") - F.max("weight")).alias("other_weight"),
    )
    return summary.where("other_weight > 0")


def _find_unresolved_members(
    members: DataFrame, labels: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the members of multi-component buckets, excluding the already compared hubs.

    A large cluster of duplicates fills a bucket in every band. These buckets are merged so that
    each duplicate is compared with nodes outside the cluster once rather than once per band.
    """
    spokes = members.where("node != hub").withColumn("label", F.col("node"))
    labelled = relabel(spokes, "label", labels)
    unresolved = scratch.table(
        labelled.join(scratch.table(_find_multi_component_buckets(labelled)), "bucket")
    )
    is_large = F.col("main_weight") > SPOKE_DOCUMENTS
    main_members = (
        unresolved.where(is_large)
        .where("label = main_label")
        .select("label", "node", "weight")
    )
    totals = (
        main_members.distinct()
        .groupBy("label")
        .agg(F.sum("weight"))
        .toDF("main_label", "total")
    )
    is_pooled = is_large & (F.col("main_weight") >= POOLING_FRACTION * F.col("total"))
    pooled = unresolved.join(scratch.table(totals), "main_label", "left").select(
        F.when(is_pooled, F.xxhash64("main_label"))
        .otherwise(F.col("bucket"))
        .alias("bucket"),
        F.when(is_pooled, 0).otherwise(F.col("band")).alias("band"),
        "node",
        "label",
        "weight",
    )
    return scratch.table(pooled.distinct())


def _build_remaining_tiles(
    members: DataFrame, labels: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Build tiles for each bucket's remaining pairs, except those within its heaviest component."""
    unresolved = _find_unresolved_members(members, labels, scratch)
    unresolved = unresolved.join(
        scratch.table(_find_multi_component_buckets(unresolved)), "bucket"
    )
    is_main = F.col("label") == F.col("main_label")
    n_main, n_other = (
        F.ceil(F.col(c) / BLOCK_DOCUMENTS) for c in ("main_weight", "other_weight")
    )
    block = F.when(is_main, n_other + assign_block(n_main)).otherwise(
        assign_block(n_other)
    )
    tiles = replicate_to_tiles(
        unresolved, block, F.when(is_main, n_other).otherwise(n_other + n_main)
    )
    return tiles.select("tile", "node", "side", "label", "band")


def _assign_lsh_buckets(
    nodes: DataFrame, band_width: int, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per node and LSH bucket, dropping singleton buckets."""
    band_starts = range(1, setsketch.N_REGISTERS - band_width + 2, band_width)
    bucket_keys = (
        F.xxhash64(F.lit(i), F.substring("registers", i, band_width))
        for i in band_starts
    )
    members = nodes.select(
        "node",
        F.expr(f"1 + n_shingles DIV {SHINGLES_PER_DOCUMENT} AS weight"),
        F.posexplode(F.array(*bucket_keys)).alias("band", "bucket"),
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("n"),
        F.min("node").alias("hub"),
        F.sum("weight").alias("bucket_weight"),
    )
    return scratch.table(
        members.join(scratch.table(buckets.where("n > 1").drop("n")), "bucket")
    )


def _compute_component_labels(
    rows: DataFrame, nodes: DataFrame, matcher: _SketchMatcher, scratch: ScratchSpace
) -> DataFrame:
    members = _assign_lsh_buckets(nodes, matcher.band_width, scratch)
    candidates = scratch.table(nodes.join(members.select("node").distinct(), "node"))
    sketches = candidates.select("node", "n_shingles", "registers")
    # Candidates grow with the corpus, so never broadcast them. A hash join avoids sorting the texts.
    candidate_keys = candidates.select("first_id.row_digest", "node").hint(
        "shuffle_hash"
    )
    texts = rows.join(candidate_keys, "row_digest").select("node", "text")
    texts = scratch.table(texts.dropDuplicates(["node"]))

    def find_edges(tiles: DataFrame) -> DataFrame:
        schema = "tile long, side int, node long, label long, partners array<long>"
        candidate_pairs = map_batches(
            repartition_by_tile(tiles.join(sketches, "node")), matcher.estimate, schema
        )
        with_texts = repartition_by_tile(candidate_pairs.join(texts, "node"))
        return map_batches(with_texts, matcher.confirm, "a long, b long")

    labels = connected_components(find_edges(_build_hub_tiles(members)), scratch)
    remaining_edges = find_edges(_build_remaining_tiles(members, labels, scratch))
    return connected_components(remaining_edges.union(labels), scratch)


def _with_group_representatives(
    docs: DataFrame,
    shingle_words: int,
    similarity: float,
    doc_id: str,
    text: str,
    miss_rate: float,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``row_digest``, with its group representative as ``first``."""
    if not (shingle_words > 0 and 0 < similarity <= 1):
        raise ValueError(
            "shingle_words must be positive, and similarity must lie in (0, 1]."
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    matcher = _SketchMatcher(
        shingle_words, threshold, setsketch.band_width(similarity, miss_rate)
    )
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.col(text).cast("binary").alias("text"),
        hash128(doc_id, text).alias("row_digest"),
    )
    schema = f"doc_id long, row_digest {DIGEST_TYPE}, {SKETCH_SCHEMA}"
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "row_digest")
    with ScratchSpace(docs.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.table(map_batches(rows, matcher.sketch, schema))
        sketch_aggs = (F.first(c).alias(c) for c in ("n_shingles", "registers"))
        nodes = scratch.table(
            sketches.where("n_shingles > 0")
            .groupBy("set_digest")
            .agg(F.min(sort_key).alias("first_id"), *sketch_aggs)
            .withColumn("node", F.monotonically_increasing_id())
        )
        labelled_nodes = with_component_ids(
            nodes, _compute_component_labels(rows, nodes, matcher, scratch), scratch
        )
        joined = sketches.join(
            labelled_nodes.select("set_digest", "component_id"), "set_digest", "left"
        )
        representative = F.coalesce("component_id", sort_key).alias("first")
        return scratch.result(
            joined.select("doc_id", "row_digest", "n_shingles", representative)
        )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``kept`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. Two documents are connected if the Jaccard similarity of their
    shingle sets is at least ``similarity``. The LSH false negative rate is at most ``miss_rate``
    for pairs exactly at that threshold, and much lower for more similar pairs.

    A text that is null or has no words matches nothing. Duplicate rows get identical results, and
    rows that share only an id are treated as separate documents. A row with a null id is matched
    normally, but is only kept and used as ``component_id`` if its component has no other id. Empty
    input produces empty output, and other columns are ignored.
    """
    return _with_group_representatives(
        docs, shingle_words, similarity, doc_id, text, miss_rate
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Keep one row, with all its columns, from each :func:`group_near_duplicates` group.

    The row with the smallest id is kept. A hash of the text breaks ties, including when all ids are
    null. Rows with identical id and text are deduplicated to one.
    """
    groups = _with_group_representatives(
        docs, shingle_words, similarity, doc_id, text, miss_rate
    )
    rows = docs.select(
        F.struct("*").alias("row"), hash128(doc_id, text).alias("row_digest")
    )
    duplicate_digests = (
        groups.where("row_digest != first.row_digest").select("row_digest").distinct()
    )
    return (
        rows.dropDuplicates(["row_digest"])
        .join(duplicate_digests, "row_digest", "anti")
        .select("row.*")
    )
