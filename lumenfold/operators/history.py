"""Lags, differences and running means along each key's rows, in a single window.

The window runs over slices, so a hot key is spread over many tasks. A slice that does not start
its key is preceded by lead-in rows: one with the totals of all earlier slices, then the last rows
of the slice before. They are dropped once the window has seen them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenfold.functions import sql
from lumenfold.operators.feature_set import FeatureSet
from lumenfold.operators.skew import SLICE, KeySlices
from lumenfold.runtime import materialize, estimate_num_tasks

# Default number of lags, enough to cover every earlier row of a 22-year series.
DEFAULT_LAG_DEPTH = 21

# Row types within a slice's window partition, in sort order.
_TOTALS, _TAIL, _OWN = range(3)


def lag_feature_set(
    measures: Sequence[str], depth: int = DEFAULT_LAG_DEPTH
) -> FeatureSet:
    """Return the ``{measure}_lag`` array features: lags 1 to ``depth`` of each measure."""
    return _offset_feature_set(measures, "lag", depth)


def diff_feature_set(
    measures: Sequence[str], depth: int = DEFAULT_LAG_DEPTH
) -> FeatureSet:
    """Return the ``{measure}_diff`` array features: the measure minus each of its lags."""
    return _offset_feature_set(measures, "diff", depth)


def prior_mean_feature_set(measures: Sequence[str]) -> FeatureSet:
    """Return the ``{measure}_prior_mean`` features.

    Each is the sum of the preceding values divided by the number of preceding rows, including rows
    with a null value. It is null if the previous row's value is null.
    """
    return FeatureSet.of(*(f"{measure}_prior_mean" for measure in measures))


def history_feature_set(
    measures: Sequence[str], depth: int = DEFAULT_LAG_DEPTH
) -> FeatureSet:
    """Return all features added by :class:`HistoryFeatures`."""
    return (
        lag_feature_set(measures, depth)
        + diff_feature_set(measures, depth)
        + prior_mean_feature_set(measures)
    )


def _offset_feature_set(measures: Sequence[str], kind: str, depth: int) -> FeatureSet:
    offsets = range(1, depth + 1)
    return FeatureSet(
        {f"{m}_{kind}": [f"{m}_{kind}_{k}" for k in offsets] for m in measures}
    )


def _order_columns(slices: KeySlices) -> list[str]:
    return [f"_order_{i}" for i in range(len(slices.order))]


def _lookback_rows(
    df: DataFrame, slices: KeySlices, measures: Sequence[str], depth: int
) -> DataFrame:
    """Build the running totals and trailing rows each hot-key slice needs from earlier slices."""
    key = slices.key
    order_cols = _order_columns(slices)
    desc_window = f"PARTITION BY {key}, {SLICE} ORDER BY {', '.join(f'{c} DESC' for c in order_cols)}"
    slice_window = (
        f"{desc_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    tails_df = materialize(
        _prepare_window_input(slices.assign(slices.hot_rows(df)), slices, measures)
        .selectExpr(
            key,
            f"{SLICE} + 1 AS _next_slice",
            *order_cols,
            *(f"_value_{m}" for m in measures),
            f"row_number() OVER ({desc_window}) AS _age",
            f"count(*) OVER ({slice_window}) AS _rows",
            *(f"sum(_value_{m}) OVER ({slice_window}) AS _sum_{m}" for m in measures),
        )
        .where(f"_age <= {depth}")
        .withColumnRenamed("_next_slice", SLICE)
    )
    total_cols = ["_rows", *(f"_sum_{m}" for m in measures)]
    totals_df = tails_df.where("_age = 1").selectExpr(
        key,
        SLICE,
        f"{_TOTALS} AS _kind",
        *(
            f"sum({c}) OVER (PARTITION BY {key} ORDER BY {SLICE}) AS {c}"
            for c in total_cols
        ),
    )
    last_rows_df = tails_df.drop("_age", *total_cols).withColumn("_kind", F.lit(_TAIL))
    return totals_df.unionByName(last_rows_df, allowMissingColumns=True)


def _prepare_window_input(
    df: DataFrame, slices: KeySlices, measures: Sequence[str]
) -> DataFrame:
    """Alias the sort expressions and add measure values that are null where the key is null."""
    return df.selectExpr(
        "*",
        *(
            f"{expr} AS {name}"
            for expr, name in zip(slices.order, _order_columns(slices))
        ),
        *(f"if({slices.key} IS NULL, NULL, {m}) AS _value_{m}" for m in measures),
    )


@dataclass(frozen=True)
class HistoryFeatures:
    """History features prepared for one table, reusable across calls to :meth:`add_to`.

    If ``first_row`` is set, a boolean column with that name flags the first row of each slice.
    """

    slices: KeySlices
    measures: tuple[str, ...]
    depth: int
    lead_in: DataFrame | None
    first_row: str | None = None

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        slices: KeySlices,
        measures: Sequence[str],
        depth: int = DEFAULT_LAG_DEPTH,
    ) -> HistoryFeatures:
        """Validate ``depth`` and precompute the lookback rows for the hot keys in ``df``."""
        if depth < 1:
            raise ValueError("The depth of a history is at least 1.")
        if slices.any_hot and depth > slices.shortest_slice:
            raise ValueError(
                f"Plan the slices with shortest_slice={depth} for this depth."
            )
        lookback_df = (
            _lookback_rows(df, slices, measures, depth) if slices.any_hot else None
        )
        return cls(slices, tuple(measures), depth, lookback_df)

    def _windowed(self, sliced_df: DataFrame) -> DataFrame:
        """Add each measure's lags, and the count and sums of all preceding rows."""
        slices = self.slices
        df = _prepare_window_input(sliced_df, slices, self.measures)
        # Prefer the original columns: Spark tracks their sort order and can skip a later sort.
        aliases = zip(slices.order, _order_columns(slices))
        order_cols = [
            expr if expr in sliced_df.columns else name for expr, name in aliases
        ]
        weight = "1"
        sum_exprs = {m: f"_value_{m}" for m in self.measures}
        if self.lead_in is not None:
            df = df.withColumn("_kind", F.lit(_OWN))
            df = df.unionByName(self.lead_in, allowMissingColumns=True)
            order_cols = ["_kind", *_order_columns(slices)]
            weight = f"if(_kind = {_OWN}, 1, _rows)"
            sum_exprs = {
                m: f"if(_kind = {_OWN}, _value_{m}, _sum_{m})" for m in self.measures
            }
        if slices.n_rows is not None:
            # Use at least two partitions: Spark does not treat one as partitioned by these columns.
            n_partitions = max(
                2, estimate_num_tasks(sliced_df.sparkSession, slices.n_rows)
            )
            df = df.repartition(n_partitions, *slices.columns)

        window = (
            f"PARTITION BY {', '.join(slices.columns)} ORDER BY {', '.join(order_cols)}"
        )
        prior_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        kind = _OWN if self.lead_in is None else "_kind"
        df = df.selectExpr(
            "*",
            f"lag({kind}, 1) OVER ({window}) IS DISTINCT FROM {_OWN} AS _starts_slice",
            f"sum({weight}) OVER ({prior_window}) AS _earlier_rows",
            *(
                f"sum({expr}) OVER ({prior_window}) AS _earlier_{m}"
                for m, expr in sum_exprs.items()
            ),
            *(
                f"lag(_value_{m}, {k}) OVER ({window}) AS _{m}_{k}"
                for m in self.measures
                for k in range(1, self.depth + 1)
            ),
        )
        if self.lead_in is None:
            return df
        return df.where(f"{sql.without_whole_stage_codegen('_kind')} = {_OWN}")

    def add_to(self, df: DataFrame, features: FeatureSet | None = None) -> DataFrame:
        """Add the requested ``features``, or all of :func:`history_feature_set` by default.

        Features are null for rows with a null key. The result keeps its slice column and is
        partitioned by ``slices.columns``, so per-key tables can be joined to it without shuffling
        the wide rows.
        """
        feature_exprs = {}
        for m in self.measures:
            feature_exprs[f"{m}_prior_mean"] = (
                f"nvl2(_{m}_1, _earlier_{m} / _earlier_rows, NULL)"
            )
            for k in range(1, self.depth + 1):
                lag = (
                    f"_{m}_{k}" if k > 1 else sql.without_whole_stage_codegen(f"_{m}_1")
                )
                feature_exprs |= {f"{m}_lag_{k}": lag, f"{m}_diff_{k}": f"{m} - {lag}"}
        new_cols = (
            features or history_feature_set(self.measures, self.depth)
        ).built_from(feature_exprs)
        if self.first_row:
            new_cols.append(f"_starts_slice AS {self.first_row}")
        sliced_df = self.slices.assign(df)
        return self._windowed(sliced_df).selectExpr(
            *map(sql.quote_identifier, sliced_df.columns), *new_cols
        )


def with_history(
    df: DataFrame,
    slices: KeySlices,
    measures: Sequence[str],
    depth: int = DEFAULT_LAG_DEPTH,
    features: FeatureSet | None = None,
) -> DataFrame:
    """Add the lags, differences and running means of ``measures`` along ``slices.order``."""
    return (
        HistoryFeatures.prepare(df, slices, measures, depth)
        .add_to(df, features)
        .drop(SLICE)
    )
