"""Per-group statistics, specified by name or as custom aggregation rules.

A rule reduces a group's values to one number without collecting them into a list. It requests
counts, extremes, moments and exact quantiles from a :class:`GroupValues`, all of which Spark
computes with partial aggregation. A rule therefore works unchanged for a skewed group that holds a
third of the table::

    Aggregate("spread", lambda values: values.quantile(0.9) - values.quantile(0.1))
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenfold.functions import sql
from lumenfold.operators.quantiles import Quantile, summarize_groups
from lumenfold.operators.skew import KeySlices
from lumenfold.runtime import materialize


@dataclass
class _AggregationPass:
    """The derived columns, aggregates and quantiles to compute in one pass over the rows."""

    number: int = 0
    derived: dict[str, Column] = field(default_factory=dict)
    aggregates: dict[str, str] = field(default_factory=dict)
    quantiles: dict[tuple[str, float], str] = field(default_factory=dict)
    following: _AggregationPass | None = None

    def summarize(self, df: DataFrame, slices: KeySlices) -> DataFrame:
        df = df.withColumns(self.derived) if self.derived else df
        summary_df = summarize_groups(
            df,
            slices,
            {name: expr for expr, name in self.aggregates.items()},
            [Quantile(name, *request) for request, name in self.quantiles.items()],
        )
        if self.following is None:
            return summary_df
        summary_df = materialize(summary_df)
        next_summary_df = self.following.summarize(
            slices.attach(df, summary_df), slices
        )
        return summary_df.join(next_summary_df, slices.key)


class GroupValues:
    """The non-null values of one measure in a group, as passed to an aggregation rule."""

    def __init__(self, column: str, agg_pass: _AggregationPass):
        self._column = column
        self._needs = agg_pass

    def aggregate(self, build_expr: Callable[[str], str]) -> Column:
        """Register any Spark SQL aggregate; ``build_expr`` maps the column name to its SQL."""
        aliases = self._needs.aggregates
        name = f"_aggregate_{self._needs.number}_{len(aliases)}"
        return F.expr(aliases.setdefault(build_expr(self._column), name))

    def count(self) -> Column:
        """Return the number of values."""
        return self.aggregate("count({})".format)

    def min(self) -> Column:
        """Return the smallest value."""
        return self.aggregate("min({})".format)

    def max(self) -> Column:
        """Return the largest value."""
        return self.aggregate("max({})".format)

    def mean(self) -> Column:
        """Return the arithmetic mean."""
        return self.aggregate("avg({})".format)

    def variance(self) -> Column:
        """Return the sample variance: null for a single value, 0 if all values are equal."""
        return self.aggregate(sql.sample_variance)

    def quantile(self, q: float) -> Column:
        """Return the exact quantile, interpolated at position ``q * (n - 1)``."""
        if not 0 <= q <= 1:
            raise ValueError(f"A quantile lies between 0 and 1, not at {q}.")
        aliases = self._needs.quantiles
        name = f"_quantile_{self._needs.number}_{len(aliases)}"
        return F.expr(aliases.setdefault((self._column, q), name))

    def median(self) -> Column:
        """Return the exact median."""
        return self.quantile(0.5)

    def map(self, transform: Callable[[Column], Column]) -> GroupValues:
        """Apply ``transform``, which may use the group's statistics. Requires an extra pass."""
        self.count()
        if self._needs.following is None:
            self._needs.following = _AggregationPass(self._needs.number + 1)
        next_pass = self._needs.following
        transformed = transform(F.col(self._column)).cast("double")
        name = f"_derived_{next_pass.number}_{len(next_pass.derived)}"
        next_pass.derived[name] = F.when(F.isnotnull(self._column), transformed)
        return GroupValues(name, next_pass)


@dataclass(frozen=True)
class Aggregate:
    """A named rule that reduces a group's values to one number."""

    name: str
    rule: Callable[[GroupValues], Column]


BUILTIN_AGGREGATES: dict[str, Callable[[GroupValues], Column]] = {
    "count": GroupValues.count,
    "min": GroupValues.min,
    "max": GroupValues.max,
    "median": GroupValues.median,
    "mean": GroupValues.mean,
    "std": lambda values: F.sqrt(values.variance()),
    "var": GroupValues.variance,
    "range": lambda values: values.max() - values.min(),
    "iqr": lambda values: values.quantile(0.75) - values.quantile(0.25),
    "q25": lambda values: values.quantile(0.25),
    "q50": GroupValues.median,
    "q75": lambda values: values.quantile(0.75),
}


def trend_aggregate(name: str, period_col: str) -> Aggregate:
    """Return an aggregate for the correlation of the values with ``period_col``."""
    return Aggregate(
        name, lambda values: values.aggregate(lambda v: sql.correlation(period_col, v))
    )


def count_equal(name: str, target: float) -> Aggregate:
    """Return an aggregate that counts the values exactly equal to ``target``."""
    return Aggregate(
        name,
        lambda values: values.aggregate(
            lambda v: f"count_if({v} = {sql.double_literal(target)})"
        ),
    )


def _resolve_aggregate(aggregate: str | Aggregate) -> Aggregate:
    if isinstance(aggregate, Aggregate):
        return aggregate
    if aggregate not in BUILTIN_AGGREGATES:
        raise ValueError(
            f"Unknown aggregate {aggregate!r}; known are {', '.join(BUILTIN_AGGREGATES)}."
        )
    return Aggregate(aggregate, BUILTIN_AGGREGATES[aggregate])


def compute_group_statistics(
    df: DataFrame,
    slices: KeySlices,
    aggregates_by_measure: Mapping[str, Sequence[str | Aggregate]],
) -> DataFrame:
    """Return one row per non-null key, with a ``{measure}_{aggregate}`` column per requested pair.

    The measures must be double columns without NaN. All rules share one aggregation pass, unless
    some use :meth:`GroupValues.map`.
    """
    agg_pass = _AggregationPass()
    output_columns = {
        f"{measure}_{aggregate.name}": aggregate.rule(GroupValues(measure, agg_pass))
        for measure, aggregates in aggregates_by_measure.items()
        for aggregate in map(_resolve_aggregate, aggregates)
    }
    summary_df = agg_pass.summarize(df, slices)
    return summary_df.select(slices.key, *output_columns.values()).toDF(
        slices.key, *output_columns
    )
