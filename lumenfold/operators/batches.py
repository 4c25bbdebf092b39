"""Running NumPy over the Arrow batches of a DataFrame: row-wise maps and mergeable summaries."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lumenfold.functions import sql
from lumenfold.operators.shared_values import decode_dictionaries
from lumenfold.runtime import return_free_memory, ship_package, get_max_tasks

Summary = TypeVar("Summary")

# Maximum number of summaries that a task or the driver holds per level of the merge tree.
FAN_IN = 32
# Batches are coalesced until they reach this size in memory.
COALESCE_TARGET_BYTES = 24 * 2**20


def _tree_merge(
    summaries: Iterable[Summary],
    merge: Callable[[list[Summary]], Summary],
    fan_in: int = FAN_IN,
) -> list[Summary]:
    """Merge a stream of summaries in a shallow tree; the result has at most one element."""
    levels: list[list[Summary]] = []
    for summary in summaries:
        for pending in levels:
            pending.append(summary)
            if len(pending) < fan_in:
                break
            summary = merge(pending)
            pending.clear()
        else:
            levels.append([summary])
    remaining = [summary for pending in levels for summary in pending]
    return [merge(remaining)] if len(remaining) > 1 else remaining


def merge_by_key(
    merge: Callable[[list[Summary]], Summary],
) -> Callable[[list[dict]], dict]:
    """Extend ``merge`` to small dictionaries of summaries, merging them key by key."""

    def merge_dicts(parts: list[dict]) -> dict:
        keys = sorted(set().union(*parts))
        return {
            key: merge([part[key] for part in parts if key in part]) for key in keys
        }

    return merge_dicts


def _serialize_summaries(summaries: Iterable[Summary]) -> Iterator[pa.RecordBatch]:
    for summary in summaries:
        yield pa.record_batch(
            {"summary": [pickle.dumps(summary, pickle.HIGHEST_PROTOCOL)]}
        )


def _deserialize_summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[Summary]:
    for batch in batches:
        yield from (pickle.loads(value.as_buffer()) for value in batch["summary"])


def as_slice(indices: np.ndarray) -> slice | np.ndarray:
    """Return ``indices`` as a slice if they are consecutive, so that indexing is zero-copy."""
    if len(indices) and np.all(np.diff(indices) == 1):
        return slice(int(indices[0]), int(indices[-1]) + 1)
    return indices


def group_indices(keys: np.ndarray) -> dict[int, slice | np.ndarray]:
    """Return the indices of each distinct key. Intended for low-cardinality keys."""
    return {
        key: as_slice(np.flatnonzero(keys == key)) for key in np.unique(keys).tolist()
    }


@dataclass(frozen=True)
class Batches:
    """A DataFrame viewed as the Arrow batches that its tasks process.

    An array column may be dictionary-encoded in the batches if rows share its values.
    """

    frame: DataFrame
    schema: StructType
    decode: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter

    @classmethod
    def of(cls, df: DataFrame, columns: Iterable[str]) -> Batches:
        """Create batches from the given columns of ``df``."""
        ship_package(df.sparkSession)
        selected_df = df.selectExpr(*map(sql.quote_identifier, dict.fromkeys(columns)))
        return cls(selected_df, selected_df.schema)

    def map(self, transform: Callable, schema: StructType | str) -> DataFrame:
        """Apply ``transform`` to each partition's batches, like ``DataFrame.mapInArrow``."""
        decode = self.decode

        def transform_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from transform(decode(batches))
            return_free_memory()

        return self.frame.mapInArrow(transform_batches, schema)

    def rows(self) -> DataFrame:
        """Convert the batches back to a DataFrame."""
        return self.map(lambda batches: map(decode_dictionaries, batches), self.schema)

    def pick(self, get_indices: Callable[[pa.RecordBatch], np.ndarray]) -> Batches:
        """Take the rows of each batch at the indices ``get_indices`` returns, in that order."""
        decode = self.decode

        def take_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in decode(batches):
                if len(indices := get_indices(batch)):
                    rows = as_slice(indices)
                    yield batch[rows] if isinstance(rows, slice) else batch.take(rows)

        return replace(self, decode=take_rows)

    def where(self, predicate: Callable[[pa.RecordBatch], pa.Array]) -> Batches:
        """Filter to the rows for which ``predicate`` is true."""
        return self.pick(lambda batch: pc.indices_nonzero(predicate(batch)).to_numpy())

    def gathered(self) -> Batches:
        """Coalesce adjacent batches into Arrow tables, for work dominated by per-batch overhead."""
        decode = self.decode

        def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
            pending, n_bytes = [], 0
            for batch in decode(batches):
                pending.append(batch)
                if (
                    n_bytes := n_bytes + batch.get_total_buffer_size()
                ) >= COALESCE_TARGET_BYTES:
                    yield pa.Table.from_batches(pending)
                    pending, n_bytes = [], 0
            if pending:
                yield pa.Table.from_batches(pending)

        return replace(self, decode=coalesce_batches)

    @property
    def summary_levels(self) -> int:
        """The number of levels in the merge tree, assuming under ``FAN_IN**2`` batches per task."""
        n_tasks = get_max_tasks(self.frame.sparkSession)
        n_levels = 4
        while n_tasks > FAN_IN:
            n_tasks = math.ceil(n_tasks / FAN_IN)
            n_levels = n_levels + 1
        return n_levels

    def summarize(
        self,
        summarize_batch: Callable[[pa.RecordBatch], Summary],
        merge: Callable[[list[Summary]], Summary],
        fan_in: int = FAN_IN,
    ) -> Summary | None:
        """Reduce all batches to one summary of bounded size, or ``None`` if there are no rows.

        Each task merges the summaries of its batches, ``fan_in`` at a time. Shuffles then merge the
        tasks' summaries, ``FAN_IN`` at a time, until few enough remain to collect on the driver.
        """
        n_tasks = get_max_tasks(self.frame.sparkSession)
        partial_df = replace(self, frame=self.frame.coalesce(n_tasks)).map(
            lambda batches: _serialize_summaries(
                _tree_merge(map(summarize_batch, batches), merge, fan_in)
            ),
            "summary binary",
        )
        while n_tasks > FAN_IN:
            n_tasks = math.ceil(n_tasks / FAN_IN)
            partial_df = partial_df.repartition(n_tasks).mapInArrow(
                lambda batches: _serialize_summaries(
                    _tree_merge(_deserialize_summaries(batches), merge)
                ),
                "summary binary",
            )
        return next(
            iter(
                _tree_merge(
                    _deserialize_summaries(partial_df.toArrow().to_batches()), merge
                )
            ),
            None,
        )

    def derive(
        self,
        keep_cols: Sequence[str],
        compute: Callable[[pa.RecordBatch], Sequence[pa.Array]],
        added_ddl: str,
    ) -> DataFrame:
        """Return ``keep_cols`` followed by the ``compute`` outputs, declared in ``added_ddl``."""
        schema = StructType(
            [self.schema[name] for name in keep_cols]
            + StructType.fromDDL(added_ddl).fields
        )
        names = schema.names

        def append_columns(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    [
                        *decode_dictionaries(batch.select(keep_cols)).columns,
                        *compute(batch),
                    ],
                    names,
                )

        return self.map(append_columns, schema)


def to_array_column(matrix: np.ndarray) -> pa.Array:
    """Convert ``matrix`` to an Arrow list column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
