"""Pivot a long-format panel to one row per key, with a value for each measure and period."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenfold.functions import sql
from lumenfold.operators.feature_set import FeatureSet
from lumenfold.operators.moments import HUGE, HUGE_UNIT, ROUNDING_TOLERANCE
from lumenfold.sources.tables import create_small_df

# Each period adds columns to the output, so cap the number of distinct periods.
MAX_PERIODS = 2_000


@dataclass(frozen=True)
class Pivot:
    """Column layout of a key-by-period matrix, mapping each measure to its integer periods."""

    key: str
    period: str
    periods: Mapping[str, Sequence[int]]

    @classmethod
    def discover(
        cls,
        df: DataFrame,
        key: str,
        period: str,
        measures: Sequence[str],
        max_periods: int = MAX_PERIODS,
    ) -> Pivot:
        """Infer the layout, with a column for each measure and period that has a non-null value."""
        period_counts = (
            df.dropna(subset=[key, period])
            .groupBy(period)
            .agg(*(F.expr(f"count({measure}) AS {measure}") for measure in measures))
            .orderBy(period)
            .take(max_periods + 1)
        )
        if len(period_counts) > max_periods:
            raise ValueError(
                f"{period} has over {max_periods} values, too many to pivot on."
            )
        return cls(
            key,
            period,
            {m: [row[period] for row in period_counts if row[m]] for m in measures},
        )

    @property
    def cells(self) -> list[tuple[str, int]]:
        """The ``(measure, period)`` pair of each matrix column, in order."""
        return [
            (measure, p) for measure, periods in self.periods.items() for p in periods
        ]

    @property
    def features(self) -> FeatureSet:
        """The feature set describing the ``{measure}_at`` array columns returned by :meth:`apply`."""
        return FeatureSet(
            {
                f"{m}_at": [f"{m}_at_{p}" for p in periods]
                for m, periods in self.periods.items()
            }
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Pivot to one row per key that has at least one non-null value.

        Each cell is the mean of its values, or null if there are none. Rows are pre-aggregated by
        key and period to reduce the data shuffled for hot keys.
        """
        measures = list(self.periods)
        cells_df = (
            df.dropna(subset=[self.key, self.period])
            .where(f"coalesce({', '.join(measures)}) IS NOT NULL")
            .groupBy(self.key, self.period)
            .agg(
                F.expr(
                    f"struct({', '.join(f'avg({m}) AS {m}' for m in measures)}) AS _cell"
                )
            )
        )
        period_map_expr = (
            f"map_from_entries(collect_list(struct({self.period}, _cell))) AS _cells"
        )
        array_exprs = (
            f"CAST(array({', '.join(f'_cells[{p}].{m}' for p in periods)}) AS array<double>)"
            f" AS {m}_at"
            for m, periods in self.periods.items()
        )
        return (
            cells_df.groupBy(self.key)
            .agg(F.expr(period_map_expr))
            .selectExpr(self.key, *array_exprs)
        )

    def entries(self, wide_df: DataFrame) -> DataFrame:
        """Unpivot the matrix to key, zero-based ``column_no`` and ``cell`` (null if missing)."""
        array_cols = ", ".join(self.features.columns)
        return wide_df.selectExpr(
            self.key, f"posexplode(concat({array_cols})) AS (column_no, cell)"
        )

    def scaling(self, wide_df: DataFrame) -> list[tuple[float, float]]:
        """Return each column's mean and population standard deviation, treating nulls as 0."""
        value = "coalesce(cell, 0D)"
        has_variance = f"max({value}) - min({value}) > {sql.double_literal(ROUNDING_TOLERANCE)} * abs(max({value}))"
        needs_rescaling = f"max(abs({value})) > {sql.double_literal(HUGE)}"
        scale = sql.double_literal(HUGE_UNIT)
        mean, stddev = (
            f"if({needs_rescaling}, {agg_func}({value} / {scale}) * {scale}, {agg_func}({value}))"
            for agg_func in ("avg", "stddev_pop")
        )
        by_column = self.entries(wide_df).groupBy("column_no")
        stats_df = by_column.agg(
            F.expr(mean), F.expr(f"if({has_variance}, {stddev}, 0D)")
        )
        return [(mean, stddev) for _, mean, stddev in sorted(stats_df.collect())]

    def standardize(self, wide_df: DataFrame) -> DataFrame:
        """Return one row per key and matrix column with its ``z_score`` (0 for constant columns)."""
        column_stats = zip(self.cells, self.scaling(wide_df))
        stats_df = create_small_df(
            wide_df.sparkSession,
            [
                (column_no, *cell, *stats)
                for column_no, (cell, stats) in enumerate(column_stats)
            ],
            f"column_no int, measure string, {self.period} int, mean double, deviation double",
        )
        return (
            self.entries(wide_df)
            .join(F.broadcast(stats_df), "column_no")
            .selectExpr(
                self.key,
                "measure",
                self.period,
                "cell IS NULL AS was_missing",
                "if(deviation > 0, (coalesce(cell, 0D) - mean) / deviation, 0D) AS z_score",
            )
        )
