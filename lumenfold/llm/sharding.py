"""Weighted rendezvous hashing, which minimizes data movement when shards are added or removed."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenfold.runtime import get_max_tasks

# Caps the size of the row count table that is broadcast to assign slots.
MAX_RUNS = 2**18


def equal_weights(n_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``n_shards - 1``."""
    return dict.fromkeys(range(n_shards), 1.0)


def rendezvous_shard(
    key: Column | str, weights: Mapping[int, float], seed: int = 0
) -> Column:
    """Return the shard id for ``key``. Each shard receives keys in proportion to its weight.

    Each shard gets an exponentially distributed score from a hash of its id and the key, with its
    weight as the rate, and the lowest score wins. Scores are independent of the other shards, so
    adding a shard or raising its weight only moves keys to that shard, and removing one only moves
    its own keys. Equal keys map to the same shard, as do null keys. Keys are hashed as strings, so
    widening their type does not change the assignment.
    """
    if not 0 < len(weights) <= MAX_RUNS or not all(
        0 < w < math.inf for w in weights.values()
    ):
        raise ValueError(
            f"Give 1 to {MAX_RUNS} shards, each with a positive, finite weight."
        )
    key_hash = F.xxhash64(
        F.lit(seed), (F.col(key) if isinstance(key, str) else key).cast("string")
    )

    def score_shard(shard: int, weight: float) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_hash, F.lit(shard)), 12) + 0.5
        ) / 2.0**52
        return F.struct(
            (-F.log(uniform) / weight).alias("wait"), F.lit(shard).alias("shard")
        )

    return F.array_min(F.array(*(score_shard(*entry) for entry in weights.items())))[
        "shard"
    ]


def assign_shards(
    records: DataFrame,
    key: str,
    weights: Mapping[int, float],
    tie_break: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's zero-based, contiguous position within its shard.

    Slots are ordered by a hash of the key and the ``tie_break`` columns, giving each shard a
    deterministic pseudorandom order. Each shard is numbered in many hash buckets (runs), so no task
    processes a whole shard, and ``tie_break`` spreads the rows of a hot key. Duplicate rows each
    get their own slot. Empty input gives empty output. Other columns are preserved, but existing
    ``shard`` and ``slot`` columns are replaced.
    """
    n_runs = min(
        4 * get_max_tasks(records.sparkSession), MAX_RUNS // max(1, len(weights))
    )
    sharded_df = records.select(
        F.struct("*").alias("record"),
        rendezvous_shard(key, weights, seed).alias("shard"),
        F.xxhash64(key, *tie_break, F.lit(seed)).alias("order"),
    ).withColumn("run", F.pmod("order", F.lit(n_runs)))
    run_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("run")
    ) - F.col("count")
    offsets_df = (
        sharded_df.groupBy("shard", "run").count().withColumn("start", run_offset)
    )
    rank = F.row_number().over(Window.partitionBy("shard", "run").orderBy("order"))
    passthrough_columns = [
        F.col("record")[name].alias(name)
        for name in records.drop("shard", "slot").columns
    ]
    return sharded_df.join(F.broadcast(offsets_df), ["shard", "run"]).select(
        *passthrough_columns, "shard", (F.col("start") + rank - 1).alias("slot")
    )


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write the output of :func:`assign_shards` to ``shard=N`` partitions, sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_path)
