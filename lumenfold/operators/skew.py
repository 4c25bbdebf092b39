"""Handle data skew in windows, joins and exact quantiles by splitting hot keys into task-sized slices.

As in range partitioning, slice boundaries come from a sample. They only affect where a row is
processed: every row belongs to exactly one slice, and results do not depend on the boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.runtime import MAX_TASK_ROWS, estimate_num_tasks

SLICE = "_slice"

# Session config that overrides the rows per slice, which is otherwise derived from the table size.
SLICE_ROWS_CONF = "spark.lumenfold.sliceRows"
MIN_SLICE_ROWS = 25_000
SLICES_PER_TASK = 16
# Slice size grows to keep a table within this limit, which caps the size of the boundary broadcast.
MAX_SLICES = 131_072
SAMPLES_PER_SLICE = 32


def _rows_per_slice(spark: SparkSession, n_rows: int) -> int:
    target_rows = n_rows // (SLICES_PER_TASK * estimate_num_tasks(spark, n_rows))
    default_rows = min(max(target_rows, MIN_SLICE_ROWS), MAX_TASK_ROWS)
    configured_rows = int(spark.conf.get(SLICE_ROWS_CONF, str(default_rows)))
    return max(configured_rows, math.ceil(n_rows / MAX_SLICES))


@dataclass(frozen=True)
class KeySlices:
    """A plan for splitting a table's groups into slices of consecutive rows.

    ``order`` holds ascending SQL sort expressions that uniquely order the rows in a group. Most
    groups fit in a single slice, numbered 0. The rest are hot keys: ``cuts`` has one row of slice
    boundaries for each, or is ``None`` if there are none. Use ``KeySlices(key, order)`` directly
    when all groups are known to be small.
    """

    key: str
    order: tuple[str, ...] = ()
    n_rows: int | None = None
    slice_rows: int = MAX_TASK_ROWS
    cuts: DataFrame | None = None
    most_slices: int = 1
    shortest_slice: int = SAMPLES_PER_SLICE

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        key: str,
        order_by: Sequence[str],
        shortest_slice: int = 0,
        n_rows: int | None = None,
    ) -> KeySlices:
        """Detect the hot keys in ``df``, including the null key, and compute their slice boundaries.

        Every slice of a hot key has at least ``shortest_slice`` rows. Pass ``n_rows`` to avoid
        counting ``df``.
        """
        spark = df.sparkSession
        n_rows = df.count() if n_rows is None else n_rows
        slice_rows = _rows_per_slice(spark, n_rows)
        unsplit_plan = cls(key, tuple(order_by), n_rows, slice_rows)
        if n_rows < 2 * slice_rows:
            return unsplit_plan

        stride = max(SAMPLES_PER_SLICE, shortest_slice)
        boundaries = (
            df.selectExpr(key, f"{unsplit_plan._position} AS _position")
            .sample(min(1.0, stride / slice_rows), seed=0)
            .groupBy(key)
            .agg(F.expr("sort_array(collect_list(_position)) AS _probes"))
            .where(f"size(_probes) >= {2 * stride}")
            .selectExpr(
                key,
                f"transform(sequence(1, int(size(_probes) / {stride}) - 1),"
                f" i -> _probes[i * {stride}]) AS _cuts",
            )
            .toArrow()
        )
        if boundaries.num_rows == 0:
            return unsplit_plan
        max_slices_per_key = (
            pc.max(pc.list_value_length(boundaries["_cuts"])).as_py() + 1
        )
        boundaries_df = spark.createDataFrame(boundaries).withColumnRenamed(
            key, "_hot_key"
        )
        return cls(
            key,
            tuple(order_by),
            n_rows,
            slice_rows,
            boundaries_df,
            max_slices_per_key,
            stride,
        )

    @property
    def any_hot(self) -> bool:
        """Whether any key is split into multiple slices."""
        return self.cuts is not None

    @property
    def columns(self) -> list[str]:
        """The columns that identify a slice, after :meth:`assign` or :meth:`replicate`."""
        return [self.key, SLICE] if self.any_hot else [self.key]

    @property
    def _position(self) -> str:
        fields = (
            f"{sort_expr} AS _order_{i}" for i, sort_expr in enumerate(self.order)
        )
        return f"struct({', '.join(fields)})"

    def _with_cuts(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(F.broadcast(self.cuts), F.expr(f"{self.key} <=> _hot_key"), how)

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key. Requires at least one hot key."""
        return self._with_cuts(df, "left_semi")

    def other_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows excluded by :meth:`hot_rows`."""
        return self._with_cuts(df, "left_anti")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice number, found by binary search over its key's boundaries."""
        if not self.any_hot:
            return df
        df = self._with_cuts(df, "left").withColumn(SLICE, F.lit(0))
        for bit in reversed(range((self.most_slices - 1).bit_length())):
            at_or_after_boundary = (
                f"get(_cuts, {SLICE} + {2**bit - 1}) <= {self._position}"
            )
            df = df.withColumn(
                SLICE, F.expr(f"{SLICE} + if({at_or_after_boundary}, {2**bit}, 0)")
            )
        return df.drop("_hot_key", "_cuts")

    def replicate(self, per_key_df: DataFrame) -> DataFrame:
        """Replicate each row of a per-key table once for every slice of its key."""
        if not self.any_hot:
            return per_key_df
        slice_ids = F.expr("explode(sequence(0, coalesce(array_size(_cuts), 0)))")
        joined_df = self._with_cuts(per_key_df, "left")
        return joined_df.withColumn(SLICE, slice_ids).drop("_hot_key", "_cuts")

    def attach(self, df: DataFrame, per_key_df: DataFrame) -> DataFrame:
        """Left-join a per-key table to ``df``, salting by slice to spread hot keys across tasks."""
        joined_df = self.assign(df).join(
            self.replicate(per_key_df), self.columns, "left"
        )
        return joined_df.drop(SLICE)
