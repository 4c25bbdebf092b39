"""Split the pairwise comparisons within a hash bucket into tiles of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenfold.runtime import get_max_tasks

# Within a tile, every LEFT row is compared with every RIGHT row, and BOTH rows with each other.
LEFT, BOTH, RIGHT = range(3)
# Tasks process small tiles together in batches of roughly this size.
TILE_BATCH_BYTES = 2**20


def assign_block(n_blocks: Column) -> Column:
    """Distribute rows evenly across blocks by hashing ``node``."""
    return F.pmod(F.xxhash64("node"), n_blocks)


def replicate_to_tiles(
    members_df: DataFrame, block: Column, n_partner_blocks: Column
) -> DataFrame:
    """Replicate each row to every tile it belongs to, adding ``tile`` and ``side`` columns.

    A row's ``block`` forms one tile with each of the first ``n_partner_blocks`` blocks in its
    ``bucket``, so any two rows in a bucket are compared at most once.
    """
    partner_block = F.explode(F.sequence(F.lit(0), n_partner_blocks - 1))
    block_pairs_df = members_df.withColumn("own", block).withColumn(
        "other", partner_block
    )
    tile = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    side = (BOTH + F.sign(F.col("own") - F.col("other"))).cast("int")
    return block_pairs_df.withColumns({"tile": tile, "side": side}).drop("own", "other")


def repartition_by_tile(df: DataFrame) -> DataFrame:
    """Repartition by tile across all tasks, sorting each tile's left rows first.

    The partition count is fixed because a tile costs far more to process than its size suggests.
    """
    partitioned_df = df.repartition(get_max_tasks(df.sparkSession), "tile")
    return partitioned_df.sortWithinPartitions("tile", "side", "node")
