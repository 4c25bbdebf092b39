"""Dictionary encoding for arrays shared by many rows, so each is stored once per Arrow batch."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def decode_dictionaries(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Decode the dictionary columns of ``batch`` for Spark, copying the values into every row."""
    for i, column in enumerate(batch.columns):
        if pa.types.is_dictionary(column.type):
            name = batch.schema.names[i]
            batch = batch.set_column(i, name, column.dictionary_decode())
    return batch


def get_dictionary_entries(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[list[pa.Array], np.ndarray | None]:
    """Return each chunk's dictionary and each row's index into the concatenated dictionaries.

    If the column is not dictionary-encoded, return its chunks and ``None``.
    """
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    if not pa.types.is_dictionary(column.type):
        return chunks, None
    dictionaries = [chunk.dictionary for chunk in chunks]
    offsets = np.cumsum([0, *map(len, dictionaries)])
    return dictionaries, np.concatenate(
        [c.indices.to_numpy() + n for c, n in zip(chunks, offsets)]
    )


def _with_dictionary_columns(
    batch: pa.RecordBatch, entries: pa.RecordBatch, entry_indices: np.ndarray
) -> pa.RecordBatch:
    indices = pa.array(entry_indices, pa.int32())
    for name, values in zip(entries.schema.names, entries.columns):
        batch = batch.append_column(
            name, pa.DictionaryArray.from_arrays(indices, values)
        )
    return batch


def forward_fill(
    batches: Iterable[pa.RecordBatch],
    key: str,
    is_first_col: str,
    columns: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Forward-fill ``columns`` within each ``key`` from the row flagged by ``is_first_col``."""
    carryover = []
    for batch in filter(len, batches):
        is_first = batch[is_first_col].to_numpy(zero_copy_only=False)
        entries = pa.concat_batches(
            [*carryover, batch.select([key, *columns]).filter(batch[is_first_col])]
        )
        entry_indices = is_first.cumsum() + len(carryover) - 1
        if entry_indices[0] < 0 or not entries[key].take(entry_indices).equals(
            batch[key]
        ):
            raise ValueError(f"Some rows do not follow the first row of their {key}.")
        carryover = [entries[-1:]]
        yield _with_dictionary_columns(
            batch.drop_columns(columns), entries.select(columns), entry_indices
        )


def join_batch_lookup(
    batch: pa.RecordBatch, key: str, lookup: pa.RecordBatch
) -> pa.RecordBatch:
    """Join ``lookup`` on ``key``, using its last row as the default for null and unmatched keys."""
    lookup_indices = pc.index_in(batch[key], lookup[key], skip_nulls=True).fill_null(
        len(lookup) - 1
    )
    unique_indices, entry_indices = np.unique(
        lookup_indices.to_numpy(), return_inverse=True
    )
    return _with_dictionary_columns(
        batch, lookup.take(unique_indices).drop_columns(key), entry_indices
    )
