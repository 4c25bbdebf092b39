"""Downcast numeric columns to the narrowest type that fits their value range."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenfold.functions import sql

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
FLOAT32_MAX = float(np.finfo(np.float32).max)


@dataclass(frozen=True)
class ColumnRange:
    """A column's minimum and maximum finite values, both ``None`` if it has none."""

    name: str
    old_type: str
    low: int | float | None
    high: int | float | None
    has_infinity: bool

    @property
    def new_type(self) -> str:
        """The narrowest type whose limits lie strictly outside the range.

        Doubles are downcast based on range alone, so they can lose precision.
        """
        if self.low is None:
            return self.old_type
        if self.old_type in INTEGER_BITS:
            candidate_types = (
                name
                for name, bits in INTEGER_BITS.items()
                if -(2 ** (bits - 1)) < self.low and self.high < 2 ** (bits - 1) - 1
            )
            return next(candidate_types, "bigint")
        fits_float32 = (
            not self.has_infinity
            and -FLOAT32_MAX < self.low
            and self.high < FLOAT32_MAX
        )
        return "float" if fits_float32 else self.old_type


def profile_ranges(df: DataFrame) -> list[ColumnRange]:
    """Compute the range of every integer and floating-point column in a single pass."""
    numeric_types = {
        n: dtype
        for n, dtype in df.dtypes
        if dtype in (*INTEGER_BITS, "float", "double")
    }
    if not numeric_types:
        return []
    agg_exprs = []
    for name, dtype in numeric_types.items():
        column = sql.quote_identifier(name)
        value = column if dtype in INTEGER_BITS else sql.finite_or_null(column)
        has_inf = f"count_if(abs(double({column})) = double('inf')) > 0"
        agg_exprs.append(
            f"struct(min({value}) AS low, max({value}) AS high, {has_inf} AS inf)"
        )
    stats_row = df.selectExpr(*agg_exprs).first()
    return [
        ColumnRange(*column, *stats)
        for column, stats in zip(numeric_types.items(), stats_row)
    ]


def downcast_columns(df: DataFrame, ranges: Sequence[ColumnRange]) -> DataFrame:
    """Cast the profiled columns to their new types, leaving other columns unchanged."""
    return df.withColumns(
        {c.name: F.col(sql.quote_identifier(c.name)).cast(c.new_type) for c in ranges}
    )
