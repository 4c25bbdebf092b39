"""Count rows in the combined train and test panel that violate feature and fold assumptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenfold.operators.skew import KeySlices
from lumenfold.runtime import materialize


def count_key_violations(
    df: DataFrame, slices: KeySlices, period: str, position: str
) -> DataFrame:
    """Count duplicate-period rows, out-of-order rows and train/test key overlap by ``is_train``.

    ``position`` defines the row order within a dataset. Rows are pre-aggregated by key and period,
    so window size is bounded by the number of periods regardless of how many rows a key has.
    """
    key = slices.key
    keyed_df = df.dropna(subset=[key])
    later_periods_window = (
        f"PARTITION BY {key}, is_train ORDER BY {period} DESC NULLS LAST"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    period_stats_df = materialize(
        keyed_df.groupBy(key, "is_train", period)
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"min({position}) AS first"),
            F.expr(f"max({position}) AS last"),
        )
        .repartition(key)
        .selectExpr(
            "*",
            f"min(first) OVER ({later_periods_window}) AS overtaken_at",
            f"min(is_train) OVER (PARTITION BY {key}) != max(is_train) OVER (PARTITION BY {key})"
            " AS is_shared",
        )
    )
    # A period only needs a row-level check if a later period appears before its last row.
    map_key = f"named_struct('is_train', is_train, 'period', {period})"
    unordered_periods_df = (
        period_stats_df.where(f"{period} IS NOT NULL AND overtaken_at < last")
        .groupBy(key)
        .agg(
            F.expr(
                f"map_from_entries(collect_list(struct({map_key}, overtaken_at))) AS _overtaken"
            )
        )
    )
    out_of_order_df = slices.attach(keyed_df, unordered_periods_df).selectExpr(
        "is_train", f"if({position} > _overtaken[{map_key}], 1L, 0L) AS n_out_of_order"
    )
    duplicate_or_overlap_df = period_stats_df.selectExpr(
        "is_train",
        f"if({period} IS NULL, 0, n - 1) AS n_repeated_key",
        "if(is_shared, n, 0) AS n_shared_place",
    )
    violation_cols = ("n_repeated_key", "n_out_of_order", "n_shared_place")
    return (
        out_of_order_df.unionByName(duplicate_or_overlap_df, allowMissingColumns=True)
        .groupBy("is_train")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in violation_cols))
    )
