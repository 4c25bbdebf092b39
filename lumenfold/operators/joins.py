"""Many-to-one joins that check the lookup table's size before broadcasting it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenfold.operators.skew import KeySlices

MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Collect ``lookup_df`` once and add a broadcast hint, or return ``None`` if it is too large.

    Rows must be fixed-width so that ``max_rows`` also bounds the size in bytes.
    """
    arrow_table = lookup_df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return None
    return F.broadcast(
        lookup_df.sparkSession.createDataFrame(arrow_table, lookup_df.schema)
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    order_by: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which must have one row per ``join_key``.

    A small lookup table is broadcast. A large one uses a shuffle join, with hot keys split into
    slices along ``order_by`` to mitigate skew.
    """
    broadcast_df = broadcast_if_small(lookup_df, max_broadcast_rows)
    if broadcast_df is not None:
        return df.join(broadcast_df, join_key, "left")
    return KeySlices.plan(df, join_key, order_by).attach(df, lookup_df)
