"""Product quantization: encode a vector as one byte per subvector (Jegou et al., 2011).

Codebooks are trained on all vectors with k-means (Lloyd's algorithm) in integer arithmetic, so the
result is exact and independent of partitioning. Each task sorts batches of its vectors into blocks
(``hilbert_blocks``), which are materialized once and reused in every iteration. Vectors are never
shuffled; tasks return only per-centroid sums.
"""

from __future__ import annotations

import hashlib
import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.llm.batches import (
    Columns,
    TextBuffer,
    map_batches,
    map_batches_with_passthrough,
)
from lumenfold.llm.hilbert_blocks import HilbertBlocks
from lumenfold.operators.batches import Batches
from lumenfold.runtime import materialize
from lumenfold.sources import storage

MAX_ENTRIES = 256
# Together with MAX_ENTRIES, this limits the broadcast codebooks to 128 MiB.
MAX_DIMENSIONS = 2**16
# Approximate number of vector components that a task sorts per batch.
SLAB_COMPONENTS = 2**21
NON_FINITE_VALUES = (math.nan, -math.inf, math.inf)


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids in units of ``1 / scale``.

    ``entries`` has shape (subvectors, centroids, subvector dimensions).
    """

    entries: np.ndarray
    scale: float

    @property
    def n_dimensions(self) -> int:
        """The length to which vectors are padded."""
        return self.entries.shape[0] * self.entries.shape[2]

    def parts_of(self, vectors: pa.ChunkedArray) -> np.ndarray:
        """Quantize to integers and split into shape (subvectors, vectors, subvector dimensions)."""
        lengths = pc.list_value_length(vectors).to_numpy()
        components = np.floor(
            pc.list_flatten(vectors).to_numpy() * np.float64(self.scale)
        )
        if lengths.max() > self.n_dimensions:
            raise ValueError(
                f"The codebooks are for up to {self.n_dimensions} components."
            )
        if np.abs(components).max(initial=0) >= math.isqrt(2**61 // self.n_dimensions):
            raise ValueError(
                "Squared distances would exceed 64 bits; choose a smaller scale."
            )
        points = np.zeros((len(lengths), self.n_dimensions), np.int32)
        points[np.arange(self.n_dimensions) < lengths[:, None]] = components
        return points.reshape(len(points), len(self.entries), -1).swapaxes(0, 1)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct approximate vectors from ``codes`` of shape (vectors, subvectors)."""
        subvectors = self.entries[np.arange(len(self.entries)), codes]
        return subvectors.reshape(len(codes), self.n_dimensions) / self.scale

    def sha256(self) -> str:
        """Return the SHA-256 digest of all centroid components as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.flat)).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks as one JSON file."""
        payload = {
            "shape": self.entries.shape,
            "entries": self.entries.tolist(),
            "scale": self.scale,
        }
        storage.write_json(spark, path, payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebooks:
        """Load codebooks written by :meth:`save`."""
        payload = storage.read_json(spark, path)
        return cls(
            np.array(payload["entries"], np.int64).reshape(payload["shape"]),
            payload["scale"],
        )


def _is_valid_vector(vector: str) -> Column:
    """Check that all components are finite. Null, not true, for a null vector or component."""
    has_nan, has_neg_inf, has_pos_inf = (
        F.array_contains(vector, F.lit(x).cast("float")) for x in NON_FINITE_VALUES
    )
    return ~(has_nan | has_neg_inf | has_pos_inf)


def _rebatch_vectors(
    batches: Iterable[pa.RecordBatch], n_dimensions: int
) -> Iterator[pa.Table]:
    buffered = []
    batch_size = max(1, SLAB_COMPONENTS // n_dimensions)
    for batch in batches:
        buffered.append(batch)
        while sum(map(len, buffered)) >= batch_size:
            table = pa.Table.from_batches(buffered)
            yield table[:batch_size]
            buffered = table[batch_size:].to_batches()
    if sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def _init_codebooks(
    df: DataFrame, n_parts: int, n_entries: int, scale: float
) -> Codebooks:
    max_length = df.agg(F.max(F.size("vector"))).first()[0] or 1
    if max_length > MAX_DIMENSIONS:
        raise ValueError(f"Vectors may have up to {MAX_DIMENSIONS} components.")
    empty = Codebooks(
        np.zeros((n_parts, 0, math.ceil(max_length / n_parts)), np.int64), scale
    )
    seeds = (
        df.orderBy(F.asc_nulls_last("id"), "vector")
        .limit(n_entries)
        .toArrow()["vector"]
    )
    return (
        replace(empty, entries=empty.parts_of(seeds).astype(np.int64))
        if len(seeds)
        else empty
    )


def _build_hilbert_blocks(df: DataFrame, codebooks: Codebooks) -> DataFrame:
    quantizer = replace(codebooks, entries=codebooks.entries[:, :0])

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for table in _rebatch_vectors(batches, quantizer.n_dimensions):
            yield [
                [
                    pickle.dumps(
                        list(map(HilbertBlocks.of, quantizer.parts_of(table["vector"])))
                    )
                ]
            ]

    return map_batches(df.select("vector"), build_blocks, "blocks binary")


def _run_kmeans_iteration(codebooks: Codebooks, blocks_df: DataFrame) -> Codebooks:
    """Update each centroid to the mean of its assigned subvectors, rounded down."""
    broadcast_centroids = blocks_df.sparkSession.sparkContext.broadcast(
        codebooks.entries
    )

    def sum_by_centroid(batch: pa.RecordBatch) -> np.ndarray:
        block_lists = (pickle.loads(cell.as_buffer()) for cell in batch["blocks"])
        return sum(
            np.array(list(map(HilbertBlocks.totals, blocks, broadcast_centroids.value)))
            for blocks in block_lists
        )

    sums, counts = np.split(
        Batches.of(blocks_df, ["blocks"]).summarize(sum_by_centroid, sum), [-1], axis=2
    )
    broadcast_centroids.unpersist()
    means = np.floor_divide(
        sums, counts, out=codebooks.entries.copy(), where=counts > 0
    )
    return replace(codebooks, entries=means)


def fit_codebooks(
    vectors: DataFrame,
    n_parts: int = 4,
    n_entries: int = MAX_ENTRIES,
    n_rounds: int = 4,
    scale: float = 1024,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> Codebooks:
    """Train a codebook for each of ``n_parts`` contiguous, equal-length subvectors on all vectors.

    Each component ``x`` is quantized to ``floor(scale * x)``. Centroids are initialized from the
    vectors with the smallest ids, with null ids last and ties broken by vector. Each iteration
    assigns every subvector to its nearest centroid, taking the lowest index on ties. Centroids of
    empty clusters are left unchanged.

    Vectors that are null or contain a null or non-finite component are skipped. Shorter vectors are
    zero-padded, and duplicate rows are counted separately. With fewer than ``n_entries`` vectors
    there is one centroid per vector, so empty input gives none. The job fails if a component is
    large enough for a squared distance to overflow 64 bits.
    """
    if n_parts < 1 or not 1 <= n_entries <= MAX_ENTRIES:
        raise ValueError(
            f"A code has at least one part, with 1 to {MAX_ENTRIES} entries."
        )
    valid_df = (
        vectors.select(vec_id, vector)
        .toDF("id", "vector")
        .where(_is_valid_vector("vector"))
    )
    codebooks = _init_codebooks(valid_df, n_parts, n_entries, scale)
    if codebooks.entries.size and n_rounds:
        blocks_df = materialize(_build_hilbert_blocks(valid_df, codebooks))
        for _ in range(n_rounds):
            codebooks = _run_kmeans_iteration(codebooks, blocks_df)
    return codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, vector: str = "embedding"
) -> DataFrame:
    """Replace each vector with its ``code`` (one byte per subvector) and ``error``. No shuffle.

    The error is the squared distance to the assigned centroids, in quantized units. Rows whose
    vector is null or contains a null or non-finite component are dropped. Shorter vectors are
    zero-padded, while longer ones fail the job. Duplicate rows get identical results, and empty
    input gives empty output. Other columns pass through unless their names collide with the output
    columns.
    """
    broadcast_codebooks = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Table, Columns]]:
        for table in _rebatch_vectors(batches, broadcast_codebooks.value.n_dimensions):
            codes, errors = [], 0
            for points, centroids in zip(
                broadcast_codebooks.value.parts_of(table["vector"]),
                broadcast_codebooks.value.entries,
            ):
                codes.append(
                    HilbertBlocks.of(points).nearest(centroids).astype(np.uint8)
                )
                errors += np.square(points - centroids[codes[-1]]).sum(axis=1)
            yield table, [TextBuffer.of_rows(np.column_stack(codes)).to_arrow(), errors]

    valid_df = vectors.where(_is_valid_vector(vector))
    inputs = {"vector": F.col(vector)}
    return map_batches_with_passthrough(
        valid_df, inputs, encode_batches, "code binary, error long", replaced=vector
    )
