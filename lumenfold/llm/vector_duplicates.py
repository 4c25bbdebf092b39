"""Find near-duplicate embeddings with hyperplane LSH, exact cosines and connected components."""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenfold.llm.batches import Columns, run_start_mask, map_batches, rebatch_by_key
from lumenfold.llm.components import (
    connected_components,
    hash128,
    merge_roots,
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

# Target bucket size for uniformly distributed vectors; determines the number of signature bits.
BUCKET_ROWS = 128
MIN_BITS = 4
BLOCK_ROWS = 512
# Number of hash tables shuffled per pass, which bounds disk usage.
TABLES_PER_PASS = 8


@functools.lru_cache(maxsize=4)
def _random_normals(seed: int, dimension: int, count: int) -> np.ndarray:
    return np.random.default_rng([seed, dimension]).standard_normal((dimension, count))


@dataclass(frozen=True)
class HyperplaneLsh:
    """LSH tables keyed by which side of each of ``n_bits`` random hyperplanes a vector lies on."""

    n_bits: int
    n_tables: int
    seed: int

    @classmethod
    def plan(
        cls, n_vectors: int, min_cosine: float, miss_rate: float, seed: int
    ) -> HyperplaneLsh:
        """Choose enough bits for small buckets and enough tables for ``miss_rate`` at any scale."""
        n_bits = max(MIN_BITS, (n_vectors // BUCKET_ROWS).bit_length())
        table_miss_rate = 1 - (1 - math.acos(min_cosine) / math.pi) ** n_bits
        return cls(
            n_bits,
            math.ceil(math.log(miss_rate, table_miss_rate)) if table_miss_rate else 1,
            seed,
        )

    def signatures(self, vectors: np.ndarray, tables: range) -> np.ndarray:
        """Return the LSH signature for each (vector, table) pair."""
        normals = _random_normals(
            self.seed, vectors.shape[1], self.n_tables * self.n_bits
        )
        bits = (
            vectors @ normals[:, tables.start * self.n_bits : tables.stop * self.n_bits]
            > 0
        )
        return bits.reshape(len(vectors), len(tables), self.n_bits) @ (
            1 << np.arange(self.n_bits)
        )


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a float64 matrix, each row scaled by a power of two so squaring cannot overflow."""
    rows = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _assign_lsh_buckets(
    distinct_df: DataFrame, lsh: HyperplaneLsh, tables: range
) -> DataFrame:
    def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            dimensions = pc.list_value_length(batch["vector"]).to_numpy()
            for dimension in np.unique(dimensions):
                rows = batch.filter(dimensions == dimension)
                yield *rows.columns, list(
                    lsh.signatures(_matrix(rows["vector"]), tables)
                )

    df = distinct_df.select("node", "weight", "vector")
    signatures_df = map_batches(
        df, compute_signatures, f"{df.schema.toDDL()}, signatures array<long>"
    )
    exploded = signatures_df.select(
        *df.columns, F.posexplode("signatures").alias("table", "signature")
    )
    return exploded.withColumn("table", F.col("table") + tables.start).select(
        *df.columns,
        "table",
        F.xxhash64("table", F.size("vector"), "signature").alias("bucket"),
    )


def _compare_tile(
    tile: pa.Table, lsh: HyperplaneLsh, min_cosine: float
) -> Iterator[Columns]:
    """Yield each linked node, its component root and its weighted link count within the tile."""
    vectors = _matrix(tile["vector"])
    sides = tile["side"].to_numpy()
    left = np.flatnonzero(sides != RIGHT)
    right = np.flatnonzero(sides != LEFT)
    sq_norms = np.square(vectors).sum(axis=1)
    cosines = (
        vectors[left]
        @ vectors[right].T
        / np.sqrt(np.outer(sq_norms[left], sq_norms[right]))
    )
    is_link = (cosines >= min_cosine) & (left[:, None] < right)
    if not is_link.any():
        return
    # Deduplicate across hash tables: count a pair only in the first table where it collides.
    for keys in lsh.signatures(vectors, range(tile["table"][0].as_py())).T:
        is_link &= keys[left, None] != keys[right]
    a, b = np.nonzero(is_link)
    a = left[a]
    b = right[b]
    nodes = tile["node"].to_numpy()
    weights = tile["weight"].to_numpy()
    n_links = np.bincount(np.append(a, b), weights[np.append(b, a)], len(tile)).astype(
        np.int64
    )
    linked = np.flatnonzero(n_links)
    yield nodes[linked], nodes[
        merge_roots(np.arange(len(tile)), a, b)[linked]
    ], n_links[linked]


def _find_similarity_edges(
    bucketed_df: DataFrame, lsh: HyperplaneLsh, min_cosine: float, scratch: ScratchSpace
) -> DataFrame:
    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tiles in rebatch_by_key(batches, "tile", TILE_BATCH_BYTES):
            bounds = [
                *np.flatnonzero(run_start_mask(tiles["tile"].to_numpy())),
                len(tiles),
            ]
            for start, stop in itertools.pairwise(bounds):
                if stop - start > 1:
                    yield from _compare_tile(tiles[start:stop], lsh, min_cosine)

    block_counts = bucketed_df.groupBy("bucket").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).alias("n_blocks")
    )
    members = bucketed_df.join(
        scratch.table(block_counts.where("n_blocks > 1")), "bucket", "left"
    )
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    tiles = replicate_to_tiles(members, assign_block(n_blocks), n_blocks).drop(
        "bucket", "n_blocks"
    )
    return scratch.table(
        map_batches(
            repartition_by_tile(tiles), compare_tiles, "a long, b long, n_links long"
        )
    )


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    miss_rate: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (smallest reachable id), ``kept`` per row.

    Two rows are linked if they share a bucket in any hash table and their double-precision cosine
    similarity is at least ``min_cosine``. A pair exactly at the threshold is missed with
    probability ``miss_rate``, and more similar pairs far less often. Identical vectors are
    deduplicated before LSH and weighted by their count. Large buckets are compared in tiles, which
    emit link counts and a spanning forest instead of all pairs.

    Vectors that are null, empty or zero, or contain a null or non-finite component, have no links.
    Vectors of different lengths are never linked. Duplicate rows count as separate vectors. A row
    with a null id can be linked, but provides the component id and is kept only if its component
    has no other id. Empty input gives empty output, and other columns are ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < miss_rate < 1):
        raise ValueError("min_cosine must lie in (0, 1] and miss_rate in (0, 1).")
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & F.exists("vector", lambda x: x != 0)
    df = vectors.select(vec_id, embedding, hash128(embedding))
    df = df.toDF("vec_id", "vector", "digest")
    with ScratchSpace(vectors.sparkSession, "vector-links") as scratch:
        distinct_df = scratch.table(
            df.where(is_valid)
            .groupBy("digest")
            .agg(F.min("vec_id"), F.count("*"), F.first("vector"))
            .toDF("digest", "first_id", "weight", "vector")
            .withColumn("node", F.monotonically_increasing_id())
        )
        lsh = HyperplaneLsh.plan(distinct_df.count(), min_cosine, miss_rate, seed)
        tables = range(lsh.n_tables)
        passes = (
            tables[start : start + TABLES_PER_PASS]
            for start in tables[::TABLES_PER_PASS]
        )
        edges_by_pass = (
            _find_similarity_edges(
                _assign_lsh_buckets(distinct_df, lsh, p), lsh, min_cosine, scratch
            )
            for p in passes
        )
        edges = functools.reduce(DataFrame.union, edges_by_pass)
        labels = connected_components(edges, scratch)
        link_counts = edges.groupBy(F.col("a").alias("node")).agg(
            F.sum("n_links").alias("n_others")
        )
        linked_df = scratch.result(
            with_component_ids(distinct_df.drop("vector"), labels, scratch)
            .join(link_counts, "node", "left")
            .selectExpr(
                "digest",
                "component_id",
                "weight - 1 + coalesce(n_others, 0) AS n_links",
            )
            .where("n_links > 0")
        )
    # Null out the join key for invalid vectors: hashing skips nulls, so a vector containing one
    # could otherwise match a shorter vector.
    keyed_df = df.select("vec_id", F.when(is_valid, F.col("digest")).alias("digest"))
    return keyed_df.join(linked_df, "digest", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
    )
