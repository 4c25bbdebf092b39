"""Row numbering in sorted or seeded random order, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenfold.runtime import materialize, get_max_tasks
from lumenfold.sources.tables import create_small_df

POSITION = "_position"
MAX_BUCKET_BITS = 17


@dataclass(frozen=True)
class NumberedRows:
    """A DataFrame with a zero-based ``POSITION`` column, and each section's position range."""

    rows: DataFrame
    sections: dict[int, range]

    @property
    def n_rows(self) -> int:
        """The total row count."""
        return sum(map(len, self.sections.values()))


def assign_shuffled_positions(
    df: DataFrame, id_cols: Sequence[str], seed: int, section_expr: str = "0"
) -> NumberedRows:
    """Number the rows by a seeded hash of ``id_cols``, which must uniquely identify each row.

    ``section_expr`` is a low-cardinality integer expression, such as a fold; each section's rows
    get consecutive numbers. Rows are bucketed by their leading hash bits and ranked within each
    bucket, so only bucket counts are collected to the driver. The numbering does not depend on
    storage order or partitioning.
    """
    spark = df.sparkSession
    bucket_bits = min((4 * get_max_tasks(spark)).bit_length(), MAX_BUCKET_BITS)
    id_sql = ", ".join(id_cols)
    hashed_df = df.selectExpr("*", f"xxhash64({seed}L, {id_sql}) AS _hash").selectExpr(
        "*",
        f"int({section_expr}) AS _section",
        f"shiftright(_hash, {64 - bucket_bits}) AS _bucket",
    )
    offsets, sections, offset = [], {}, 0
    for section, bucket, size in sorted(
        hashed_df.groupBy("_section", "_bucket").count().collect()
    ):
        offsets.append((section, bucket, offset))
        sections[section] = range(
            sections[section].start if section in sections else offset, offset + size
        )
        offset += size
    offsets_df = create_small_df(
        spark, offsets, "_section int, _bucket bigint, _start bigint"
    )
    rank_expr = (
        f"row_number() OVER (PARTITION BY _section, _bucket ORDER BY _hash, {id_sql})"
    )
    numbered_df = hashed_df.join(
        F.broadcast(offsets_df), ["_section", "_bucket"]
    ).selectExpr(*df.columns, f"_start + {rank_expr} - 1 AS {POSITION}")
    return NumberedRows(numbered_df, sections)


def with_prefix_sums(
    df: DataFrame, key: str, sum_exprs: Mapping[str, str]
) -> DataFrame:
    """Add an exclusive prefix sum, ordered by ``key``, for each entry of ``sum_exprs``.

    ``sum_exprs`` maps output column names to integer SQL expressions, and ``key`` must be unique.
    Sums are computed within range partitions, so only partition totals are collected to the driver.
    """
    spark = df.sparkSession
    partitioned_df = materialize(
        df.repartitionByRange(key).withColumn("_range", F.spark_partition_id())
    )
    totals_df = partitioned_df.groupBy("_range").agg(
        *(F.expr(f"sum({expr})") for expr in sum_exprs.values())
    )
    offsets, running_totals = [], [0] * len(sum_exprs)
    for partition_id, *sums in sorted(totals_df.collect()):
        offsets.append((partition_id, running_totals))
        running_totals = [
            total + subtotal for total, subtotal in zip(running_totals, sums)
        ]
    offsets_df = create_small_df(spark, offsets, "_range int, _starts array<bigint>")
    prefix_exprs = (
        f"_starts[{i}] + sum({expr}) OVER (PARTITION BY _range ORDER BY {key}) - ({expr}) AS {name}"
        for i, (name, expr) in enumerate(sum_exprs.items())
    )
    return partitioned_df.join(F.broadcast(offsets_df), "_range").selectExpr(
        *df.columns, *prefix_exprs
    )
