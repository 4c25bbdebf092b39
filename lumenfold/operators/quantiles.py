"""Exact per-group quantiles, including for groups too large to sort in one task.

Small groups are collected and sorted. For hot keys, sketches first narrow each quantile down to a
bracket: a lower and an upper bound taken from the group's values. Only values strictly inside a
bracket are collected. The rest are counted, so ties add no overhead and ranks remain exact.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenfold.functions import sql
from lumenfold.operators.skew import KeySlices
from lumenfold.runtime import MAX_TASK_ROWS

# Each pass queries a sketch on a grid of this many equal steps, with a rank error of at most a
# quarter step. The refined bracket spans at most five steps.
GRID_STEPS = 512
SKETCH_ACCURACY = 4 * GRID_STEPS
NARROWING_PER_PASS = GRID_STEPS / 5

# A single string literal keeps the query plan much smaller than hundreds of numeric literals.
_GRID_PROBABILITIES = ",".join(
    repr(step / GRID_STEPS) for step in range(GRID_STEPS + 1)
)
_GRID_SQL = f"CAST(split('{_GRID_PROBABILITIES}', ',') AS array<double>)"
# SQL functions that round a quantile's position to the ranks of its lower and upper neighbours.
_SIDES = ("floor", "ceil")


@dataclass(frozen=True)
class Quantile:
    """A quantile of the double column ``value`` at probability ``share``, aliased as ``name``."""

    name: str
    value: str
    share: float

    @property
    def bracket(self) -> tuple[str, str]:
        """The names of the columns holding the quantile's lower and upper bounds."""
        return f"{self.name}_low", f"{self.name}_high"

    @property
    def position(self) -> str:
        """SQL aggregate for the quantile's zero-based position in the group's sorted values."""
        count = f"count({self.value})"
        return (
            f"if({count} = 0, NULL, {sql.double_literal(self.share)} * ({count} - 1))"
        )


def _grid_point(name: str, step: str, default: str) -> str:
    """Build SQL for the sketch value at a grid step, or ``default`` if the step is out of range."""
    return f"coalesce(get({name}_grid, int({step})), {default})"


def _refine_brackets(
    hot_df: DataFrame, key: str, quantiles: Sequence[Quantile], bracketed: bool
) -> DataFrame:
    """Narrow the hot keys' brackets in one pass, or initialize them if ``bracketed`` is false."""
    agg_exprs, bound_exprs = [], []
    for quantile in quantiles:
        name, value = quantile.name, quantile.value
        low, high = (
            quantile.bracket if bracketed else ("double('-inf')", "double('inf')")
        )
        value_in_bracket = f"if({value} > {low} AND {value} < {high}, {value}, NULL)"
        agg_exprs += [
            f"min({low}) AS {name}_old_low",
            f"max({high}) AS {name}_old_high",
            f"{quantile.position} - count_if({value} <= {low}) AS {name}_rank",
            f"{GRID_STEPS}D / greatest(count({value_in_bracket}), 1) AS {name}_scale",
            f"percentile_approx({value_in_bracket}, {_GRID_SQL}, {SKETCH_ACCURACY}) AS {name}_grid",
        ]
        # Pad the quantile's neighbouring ranks by one grid step to allow for sketch error.
        lower_step = f"floor(floor({name}_rank) * {name}_scale) - 1"
        upper_step = f"ceil((ceil({name}_rank) + 1) * {name}_scale) + 1"
        bound_exprs += [
            _grid_point(name, sql.clamp(lower_step, -1, GRID_STEPS), f"{name}_old_low"),
            _grid_point(
                name, sql.clamp(upper_step, 0, GRID_STEPS + 1), f"{name}_old_high"
            ),
        ]
    refined_df = (
        hot_df.groupBy(key).agg(*map(F.expr, agg_exprs)).selectExpr(key, *bound_exprs)
    )
    return refined_df.toDF(
        key, *(bound for quantile in quantiles for bound in quantile.bracket)
    )


def find_hot_key_brackets(
    df: DataFrame, slices: KeySlices, quantiles: Sequence[Quantile]
) -> DataFrame:
    """Return one row per hot key, with brackets that each cover a small fraction of a task's rows."""
    max_group_rows = 2 * slices.most_slices * slices.slice_rows
    max_collected_rows = min(slices.slice_rows, MAX_TASK_ROWS)
    bracketed_df = hot_df = slices.hot_rows(df)
    for iteration in range(
        math.ceil(math.log(max_group_rows / max_collected_rows, NARROWING_PER_PASS))
    ):
        refined_df = _refine_brackets(
            bracketed_df, slices.key, quantiles, bracketed=iteration > 0
        )
        brackets_df = df.sparkSession.createDataFrame(
            refined_df.toArrow(), refined_df.schema
        )
        bracketed_df = hot_df.join(F.broadcast(brackets_df), slices.key)
    return brackets_df


def _collect_sorted_sql(value_col: str, source_col: str) -> str:
    return f"sort_array(collect_list({source_col})) AS _sorted_{value_col}"


def _aggregate_all_values(
    df: DataFrame, key: str, agg_exprs: list[str], quantiles: Sequence[Quantile]
) -> DataFrame:
    """Aggregate by key, collecting all of a group's values to find each quantile's neighbours."""
    collect_exprs = {
        _collect_sorted_sql(quantile.value, quantile.value): None
        for quantile in quantiles
    }
    neighbour_exprs = (
        f"get(_sorted_{q.value}, int({side}({q.name}_position))) AS {q.name}_{side}"
        for q in quantiles
        for side in _SIDES
    )
    # Quantiles shuffle every value anyway, so map-side aggregation would only enlarge the shuffle.
    grouped = (df.repartition(key) if quantiles else df).groupBy(key)
    return grouped.agg(*map(F.expr, [*agg_exprs, *collect_exprs])).selectExpr(
        "*", *neighbour_exprs
    )


def _aggregate_in_brackets(
    df: DataFrame,
    slices: KeySlices,
    agg_exprs: list[str],
    quantiles: Sequence[Quantile],
) -> DataFrame:
    """Aggregate hot keys like :func:`_aggregate_all_values`, collecting only values in brackets.

    A neighbour's index in the collected list is its rank minus the number of skipped values before
    it. A neighbour that was not collected equals one of the bracket's bounds.
    """
    brackets_df = F.broadcast(find_hot_key_brackets(df, slices, quantiles))
    candidate_exprs = []
    skip_exprs = []
    neighbour_exprs = []
    for value in dict.fromkeys(quantile.value for quantile in quantiles):
        column_brackets = (
            quantile.bracket for quantile in quantiles if quantile.value == value
        )
        in_bracket = " OR ".join(
            f"{value} > {low} AND {value} < {high}" for low, high in column_brackets
        )
        candidate_exprs.append(f"if({in_bracket}, {value}, NULL) AS _listed_{value}")
        agg_exprs = [*agg_exprs, _collect_sorted_sql(value, f"_listed_{value}")]
    for quantile in quantiles:
        name, value, (low, high) = quantile.name, quantile.value, quantile.bracket
        skip_exprs.append(
            f"if({value} <= {low} AND _listed_{value} IS NULL, 1, NULL) AS {name}_skip"
        )
        agg_exprs.append(f"count({name}_skip) AS {name}_skipped")
        for side in _SIDES:
            index = f"{side}({name}_position) - {name}_skipped"
            clamped_value = sql.clamp(f"get(_sorted_{value}, int({index}))", low, high)
            neighbour_exprs.append(
                f"CASE WHEN {index} < 0 THEN {low} WHEN {index} >= size(_sorted_{value})"
                f" THEN {high} ELSE {clamped_value} END AS {name}_{side}"
            )
    return (
        slices.hot_rows(df)
        .join(brackets_df, slices.key)
        .selectExpr("*", *candidate_exprs)
        .selectExpr("*", *skip_exprs)
        .groupBy(slices.key)
        .agg(*map(F.expr, agg_exprs))
        .join(brackets_df, slices.key)
        .selectExpr("*", *neighbour_exprs)
    )


def _interpolation_sql(name: str) -> str:
    weight = f"({name}_position - floor({name}_position))"
    return (
        f"CASE WHEN {name}_position IS NULL THEN NULL WHEN {name}_floor = {name}_ceil"
        f" THEN {name}_floor ELSE (1 - {weight}) * {name}_floor + {weight} * {name}_ceil END"
    )


def summarize_groups(
    df: DataFrame,
    slices: KeySlices,
    aggregates: Mapping[str, str],
    quantiles: Sequence[Quantile] = (),
) -> DataFrame:
    """Return one row per non-null key with the named SQL ``aggregates`` and exact ``quantiles``.

    Quantiles ignore nulls and interpolate linearly between the two neighbouring values.
    """
    key = slices.key
    df = df.where(f"{key} IS NOT NULL")
    agg_exprs = [f"{aggregate} AS {name}" for name, aggregate in aggregates.items()]
    agg_exprs += [
        f"{quantile.position} AS {quantile.name}_position" for quantile in quantiles
    ]
    output_exprs = [
        key,
        *aggregates,
        *(f"{_interpolation_sql(q.name)} AS {q.name}" for q in quantiles),
    ]
    if not (slices.any_hot and quantiles):
        return _aggregate_all_values(df, key, agg_exprs, quantiles).selectExpr(
            *output_exprs
        )
    small_groups_df = _aggregate_all_values(
        slices.other_rows(df), key, agg_exprs, quantiles
    )
    hot_groups_df = _aggregate_in_brackets(df, slices, agg_exprs, quantiles)
    return small_groups_df.selectExpr(*output_exprs).union(
        hot_groups_df.selectExpr(*output_exprs)
    )
