"""Group k-fold cross-validation: all rows with the same key share a fold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenfold.operators.numbering import (
    POSITION,
    assign_shuffled_positions,
    with_prefix_sums,
)
from lumenfold.runtime import materialize
from lumenfold.schema import TRAIN_ONLY_FOLD, N_FOLDS

FOLD_SEED = 2020


def _count_rows_per_key(
    df: DataFrame, key: str, n_folds: int, *extra_aggs: Column
) -> DataFrame:
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    grouped = df.dropna(subset=[key]).groupBy(key)
    return materialize(grouped.agg(F.expr("count(*) AS n_rows"), *extra_aggs))


def assign_shuffled_folds(
    df: DataFrame, key: str, n_folds: int = N_FOLDS, seed: int = FOLD_SEED
) -> DataFrame:
    """Shuffle the non-null keys and assign them to folds round-robin.

    Returns the key, ``n_rows`` and ``fold``. Fold sizes differ by at most one key, with the larger
    folds first. The assignment is deterministic for the same keys and seed.
    """
    numbered_df = assign_shuffled_positions(
        _count_rows_per_key(df, key, n_folds), [key], seed
    ).rows
    return numbered_df.selectExpr(key, "n_rows", f"int({POSITION} % {n_folds}) AS fold")


def assign_ordered_folds(
    df: DataFrame, key: str, order_col: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign keys to contiguous folds, ordered by each key's minimum ``order_col``.

    The output columns and fold sizes match :func:`assign_shuffled_folds`.
    """
    keys_df = _count_rows_per_key(
        df, key, n_folds, F.expr(f"struct(min({order_col}), {key}) AS _first")
    )
    fold_size, n_large_folds = divmod(keys_df.count(), n_folds)
    large_fold_expr = f"{POSITION} DIV {fold_size + 1}"
    small_fold_expr = f"({POSITION} - {n_large_folds}) DIV {max(fold_size, 1)}"
    fold_expr = f"int(greatest({large_fold_expr}, {small_fold_expr})) AS fold"
    return with_prefix_sums(keys_df, "_first", {POSITION: "1"}).selectExpr(
        key, "n_rows", fold_expr
    )


def modulo_fold(key: str, n_folds: int = N_FOLDS) -> Column:
    """Return an unshuffled fold index: the integer key's non-negative remainder mod ``n_folds``."""
    return F.expr(f"int(pmod({key}, {n_folds}))")


def expand_splits(
    df: DataFrame, fold_col: str, split_col: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Explode each row into one row per split, with a train or validation ``role``.

    A row is validation data in the split matching its fold and training data in the others. Rows
    in ``TRAIN_ONLY_FOLD`` are training data in every split. Rows without a valid fold are dropped.
    """
    return (
        df.where(f"{fold_col} BETWEEN {TRAIN_ONLY_FOLD} AND {n_folds - 1}")
        .withColumn(split_col, F.expr(f"explode(sequence(0, {n_folds - 1}))"))
        .withColumn(
            "role", F.expr(f"if({fold_col} = {split_col}, 'validation', 'train')")
        )
    )
