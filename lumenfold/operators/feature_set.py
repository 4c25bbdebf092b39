"""Mapping between features and the DataFrame columns that store them.

Each feature family is packed into one array column. This keeps query plans small and lets Spark
copy a family in a single operation. Features are unpacked into separate columns only on write.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenfold.functions import sql
from lumenfold.operators.shared_values import get_dictionary_entries

# Transpose arrays in tiles of this many rows so that each tile fits in the CPU cache.
TILE_ROWS = 512


def _to_feature_major(
    chunks: Sequence[pa.Array], packed: Sequence[str] | None
) -> np.ndarray:
    """Convert the chunks of a scalar or ``packed`` array column to a (features, entries) array."""
    n_features = 1 if packed is None else len(packed)
    result = remaining = np.empty((n_features, sum(map(len, chunks))))
    for chunk in chunks:
        values = chunk if packed is None else chunk.flatten()
        array = values.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
        array = array.reshape(len(chunk), n_features)
        target = remaining[:, : len(chunk)]
        remaining = remaining[:, len(chunk) :]
        for row in range(0, len(chunk), TILE_ROWS):
            tile = slice(row, row + TILE_ROWS)
            target[:, tile] = array[tile].T
    return result


@dataclass(frozen=True)
class ColumnValues:
    """One column's ``values`` as a (features, entries) array, optionally dictionary-encoded.

    ``features`` gives the column's positions in its feature set. ``entry_of_row`` maps each row to
    its dictionary entry; if it is ``None``, there is one entry per row.
    """

    features: slice
    values: np.ndarray
    entry_of_row: np.ndarray | None

    @property
    def weights(self) -> np.ndarray | None:
        """The row count per entry (possibly zero), or ``None`` if not dictionary-encoded."""
        if self.entry_of_row is None:
            return None
        return np.bincount(self.entry_of_row, minlength=self.values.shape[1])

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the matching rows per feature, given a boolean ``mask`` over ``values``."""
        weights = self.weights
        return np.count_nonzero(mask, axis=1) if weights is None else mask @ weights

    def spread(self, entry_values: np.ndarray, out: np.ndarray) -> None:
        """Decode an array shaped like ``values`` into its slice of ``out`` (features, rows)."""
        if self.entry_of_row is None:
            out[self.features] = entry_values
        else:
            entry_values.take(
                self.entry_of_row, axis=1, out=out[self.features], mode="clip"
            )


@dataclass(frozen=True)
class SharedMatrix:
    """A (rows, features) view of selected ``rows`` of a batch that keeps dictionary encoding."""

    families: Sequence[ColumnValues]
    rows: np.ndarray

    def __len__(self) -> int:
        return len(self.rows)

    def __getitem__(self, rows: np.ndarray | slice) -> SharedMatrix:
        return SharedMatrix(self.families, self.rows[rows])

    def parts(self, features: np.ndarray) -> Iterator[ColumnValues]:
        """Yield the values of ``features`` by column, with positions relative to that selection.

        The feature indices must be sorted in ascending order and may contain duplicates.
        """
        for family in self.families:
            span = slice(
                *features.searchsorted([family.features.start, family.features.stop])
            )
            if len(offsets := features[span] - family.features.start) and len(self):
                entry_of_row = family.entry_of_row
                entries = self.rows if entry_of_row is None else entry_of_row[self.rows]
                first, last = entries.min(), entries.max()
                entries = (
                    None if np.all(entries[1:] - entries[:-1] == 1) else entries - first
                )
                yield ColumnValues(
                    span, family.values[offsets, first : last + 1], entries
                )


@dataclass(frozen=True)
class FeatureSet:
    """An ordered list of numeric features.

    ``columns`` maps each array column to the features packed in it, and each scalar feature column
    to ``None``. ``fill_values`` maps a feature to the value imputed wherever it is null, NaN or
    infinite.
    """

    columns: Mapping[str, Sequence[str] | None] = field(default_factory=dict)
    fill_values: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def of(cls, *names: str) -> FeatureSet:
        """Create a feature set from scalar column names."""
        return cls(dict.fromkeys(names))

    def __add__(self, other: FeatureSet) -> FeatureSet:
        return FeatureSet(
            {**self.columns, **other.columns}, {**self.fill_values, **other.fill_values}
        )

    @property
    def names(self) -> list[str]:
        """All feature names, in order."""
        return list(self._sources())

    @property
    def is_flat(self) -> bool:
        """Whether every feature is stored as a scalar column."""
        return all(packed is None for packed in self.columns.values())

    def only(self, columns: Sequence[str]) -> FeatureSet:
        """Return the subset of features stored in ``columns``."""
        return FeatureSet({name: self.columns[name] for name in columns}).filled(
            self.fill_values
        )

    def filled(self, values: Mapping[str, float]) -> FeatureSet:
        """Return a copy that uses ``values`` as its fill values."""
        return FeatureSet(
            self.columns, {n: values[n] for n in self.names if n in values}
        )

    def _sources(self) -> dict[str, str]:
        sources = {}
        for column, packed in self.columns.items():
            source = sql.quote_identifier(column)
            if packed is None:
                sources[column] = source
            else:
                sources |= {
                    name: f"get({source}, {i})" for i, name in enumerate(packed)
                }
        return sources

    def expressions(self) -> dict[str, str]:
        """Return a SQL expression for each feature, with its fill value applied."""
        expressions = self._sources()
        for name, fill in self.fill_values.items():
            value = sql.finite_or_null(f"double({expressions[name]})")
            expressions[name] = f"coalesce({value}, {sql.double_literal(fill)})"
        return expressions

    def unpack(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Select ``keep_cols``, followed by one column per feature."""
        feature_exprs = (
            f"{expr} AS {sql.quote_identifier(name)}"
            for name, expr in self.expressions().items()
        )
        return df.selectExpr(*keep_cols, *feature_exprs)

    def built_from(self, feature_exprs: Mapping[str, str]) -> list[str]:
        """Build column SQL expressions from per-feature ones; missing features are null."""
        column_exprs = []
        for column, packed in self.columns.items():
            names = [column] if packed is None else packed
            expr = ", ".join(feature_exprs.get(name, "double(NULL)") for name in names)
            if packed is not None:
                expr = f"CAST(array({expr}) AS array<double>)"
            column_exprs.append(f"{expr} AS {sql.quote_identifier(column)}")
        return column_exprs

    def arrange(self, df: DataFrame, source: FeatureSet) -> DataFrame:
        """Convert ``df`` from the ``source`` layout to this one; missing features are null."""
        mismatched = dict(
            item for item in self.columns.items() if item not in source.columns.items()
        )
        if not mismatched:
            return df
        other_cols = (
            sql.quote_identifier(column)
            for column in df.columns
            if column not in mismatched
        )
        return df.selectExpr(
            *other_cols, *FeatureSet(mismatched).built_from(source._sources())
        )

    def pad(self, df: DataFrame) -> DataFrame:
        """Replace null arrays, such as those from a left join, with full-length arrays of nulls."""
        return df.withColumns(
            {
                column: F.expr(
                    f"coalesce({column}, array_repeat(double(NULL), {len(packed)}))"
                )
                for column, packed in self.columns.items()
                if packed is not None
            }
        )

    def families(self, batch: pa.RecordBatch | pa.Table) -> Iterator[ColumnValues]:
        """Yield the values of :meth:`matrix` one column at a time, keeping dictionary encoding."""
        start = 0
        for column, packed in self.columns.items():
            chunks, entry_of_row = get_dictionary_entries(batch[column])
            values = _to_feature_major(chunks, packed)
            if self.fill_values:
                names = [column] if packed is None else packed
                fills = np.array([self.fill_values.get(name, np.nan) for name in names])
                np.copyto(values, fills[:, None], where=~np.isfinite(values))
            yield ColumnValues(slice(start, start + len(values)), values, entry_of_row)
            start += len(values)

    def matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        """Convert an Arrow batch to a (rows, features) matrix; unfilled nulls become NaN.

        The matrix is column-major, so each feature's values are contiguous in memory.
        """
        matrix = np.empty((batch.num_rows, len(self.names)), order="F")
        for family in self.families(batch):
            family.spread(family.values, matrix.T)
        return matrix
