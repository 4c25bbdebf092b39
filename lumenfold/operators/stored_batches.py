"""Checkpointed batches of wide rows that support adding columns without reshuffling the rows."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lumenfold.operators.batches import Batches, group_indices
from lumenfold.runtime import materialize, memoize
from lumenfold.sources import storage

# Spark sends thousands of rows to Python at once, so store each batch as small chunks, one per row.
CHUNK_BYTES = 1024

_ADDRESS_SCHEMA = {"_task": "int", "_batch": "int", "_n_pieces": "int", "_row": "int"}


def _packed(batch: pa.RecordBatch) -> bytes:
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(
    packed: bytes, fields: list[int] | None = None
) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False, included_fields=fields)
    return pa.ipc.open_stream(packed, options=options).read_next_batch()


def _split_into_chunks(packed: bytes, n_chunks: int, chunk_size: int) -> pa.Array:
    """Split ``packed`` into ``n_chunks`` of ``chunk_size`` bytes; trailing chunks may be shorter."""
    offsets = np.minimum(np.arange(n_chunks + 1) * chunk_size, len(packed)).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
    return pa.Array.from_buffers(pa.binary(), n_chunks, buffers)


def _reassemble_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """Yield the concatenated bytes of each column, one stored batch at a time.

    A ``packed`` chunk shorter than ``CHUNK_BYTES`` marks the end of a stored batch.
    """
    pending = []
    for batch in batches:
        start = 0
        lengths = pc.binary_length(batch["packed"]).to_numpy()
        for end in (np.flatnonzero(lengths < CHUNK_BYTES) + 1).tolist():
            chunks = pa.Table.from_batches([*pending, batch[start:end]])
            start, pending = end, []
            yield [b"".join(column.to_numpy()) for column in chunks.columns]
        pending.append(batch[start:])


def _n_pieces(packed: bytes) -> int:
    return len(packed) // CHUNK_BYTES + 1


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            packed = _packed(batch)
            n_rows = np.zeros(_n_pieces(packed), np.int64)
            n_rows[0] = batch.num_rows
            chunks = _split_into_chunks(packed, len(n_rows), CHUNK_BYTES)
            yield pa.record_batch({"packed": chunks, "n_rows": n_rows})


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (_deserialize_batch(packed) for (packed,) in _reassemble_chunks(batches))


def _pack_by_address(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize rows sorted by address, matching the stored batches and their chunk counts."""
    fragments = (
        (batch_id, batch[indices])
        for batch in batches
        for batch_id, indices in group_indices(batch["_batch"].to_numpy()).items()
    )
    for _, group in itertools.groupby(fragments, key=lambda item: item[0]):
        combined = pa.concat_batches([fragment for _, fragment in group])
        packed = _packed(combined.drop_columns([*_ADDRESS_SCHEMA]))
        n_chunks = combined["_n_pieces"][0].as_py()
        yield pa.record_batch(
            {"added": _split_into_chunks(packed, n_chunks, len(packed) // n_chunks + 1)}
        )


def _zip_columns(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Zip two identically partitioned DataFrames, each with a single binary column.

    Only the JVM API can do this without moving the data.
    """
    spark = left_df.sparkSession
    encoders = getattr(spark._jvm, "org.apache.spark.sql.Encoders")
    binary_encoder = encoders.BINARY()
    left_rdd, right_rdd = (
        getattr(df._jdf, "as")(binary_encoder).javaRDD() for df in (left_df, right_df)
    )
    pair_rdd = left_rdd.zip(right_rdd).rdd()
    pair_encoder = encoders.tuple(binary_encoder, binary_encoder)
    zipped_df = DataFrame(
        spark._jsparkSession.createDataset(pair_rdd, pair_encoder).toDF(), spark
    )
    return zipped_df.toDF(*left_df.columns, *right_df.columns)


class StoredBatches:
    """Arrow batches checkpointed in compressed form, with rows identified by the ``key`` columns.

    Scans skip the conversion from Spark rows to Arrow, which is the main cost for wide tables.
    """

    def __init__(self, source: Batches, key: Sequence[str]):
        self._stored = materialize(source.map(_pack, "packed binary, n_rows long"))
        self._key = list(key)
        self._addresses = memoize(self._locate)
        self.count = memoize(
            lambda: self._stored.selectExpr("sum(n_rows)").first()[0] or 0
        )
        self.batches = Batches(self._stored.select("packed"), source.schema, _unpack)

    def close(self) -> None:
        """Delete this object's checkpoint. The batches must not be read afterwards."""
        checkpoint = self._stored._jdf.logicalPlan().rdd().getCheckpointFile()
        storage.delete_scratch_dir(self._stored.sparkSession, checkpoint.get())

    def _locate(self) -> DataFrame:
        """Map each row's key to its address: partition, batch, chunk count and offset in the batch."""
        key, schema = self._key, self.batches.schema
        fields = [schema.names.index(name) for name in key]

        def compute_addresses(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            for batch_id, (packed,) in enumerate(_reassemble_chunks(batches)):
                keys = _deserialize_batch(packed, fields).select(key)
                address_parts = (
                    partition_id,
                    batch_id,
                    _n_pieces(packed),
                    np.arange(keys.num_rows),
                )
                address_columns = np.array(
                    np.broadcast_arrays(*address_parts), np.int32
                )
                yield pa.record_batch(
                    [*keys.columns, *address_columns], [*key, *_ADDRESS_SCHEMA]
                )

        address_schema = StructType.fromDDL(
            ", ".join(map(" ".join, _ADDRESS_SCHEMA.items()))
        )
        output_schema = StructType(
            [schema[name] for name in key] + address_schema.fields
        )
        return materialize(
            self.batches.frame.mapInArrow(compute_addresses, output_schema)
        )

    def with_columns(self, narrow_df: DataFrame) -> Batches:
        """Left-join the columns of ``narrow_df``, which must have at most one row per key.

        The new columns replace existing columns of the same name and are null for unmatched keys.
        Only the new columns are shuffled, to match the partitioning and order of the stored rows.
        """
        added_schema = narrow_df.drop(*self._key).schema.toNullable()
        retained_fields = [
            field
            for field in self.batches.schema
            if field.name not in added_schema.names
        ]
        schema = StructType(retained_fields + added_schema.fields)
        stored_df = self.batches.frame
        if not self.count():
            return Batches(stored_df, schema, _unpack)
        aligned_df = (
            self._addresses()
            .join(narrow_df, self._key, "left")
            .drop(*self._key)
            .repartitionById(stored_df.rdd.getNumPartitions(), "_task")
            .sortWithinPartitions("_batch", "_row")
            .mapInArrow(_pack_by_address, "added binary")
        )
        column_names = schema.names

        def unpack_and_merge(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for payloads in _reassemble_chunks(batches):
                stored_batch, added_batch = map(_deserialize_batch, payloads)
                if added_batch.num_rows != stored_batch.num_rows:
                    raise ValueError("The added columns have several rows for one key.")
                columns = (
                    stored_batch.select(column_names[: len(retained_fields)]).columns
                    + added_batch.columns
                )
                yield pa.record_batch(columns, column_names)

        return Batches(
            _zip_columns(stored_df, materialize(aligned_df)), schema, unpack_and_merge
        )
