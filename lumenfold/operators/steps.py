"""Pipelines of feature steps, with row count checks to catch dropped or duplicated rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lumenfold.runtime import run_concurrently


class RowCountError(ValueError):
    """Raised when a step that should only add columns changes the row count."""


@dataclass(frozen=True)
class FeatureStep:
    """A named transformation that adds columns to its input DataFrame."""

    name: str
    add_to: Callable[[DataFrame], DataFrame]


def apply_steps(rows: DataFrame, steps: Sequence[FeatureStep]) -> DataFrame:
    """Apply the steps in order, without triggering a Spark action."""
    for step in steps:
        rows = step.add_to(rows)
    return rows


def require_row_count(step_name: str, actual: int, expected: int) -> None:
    """Raise :class:`RowCountError` for ``step_name`` if the row counts differ."""
    if actual != expected:
        raise RowCountError(f"Step '{step_name}' turned {expected} rows into {actual}.")


def apply_steps_checked(rows: DataFrame, steps: Sequence[FeatureStep]) -> DataFrame:
    """Apply the steps in order, raising an error for the first one that changes the row count.

    The counts do not use the added columns, so Spark prunes them from the check.
    """
    dfs = [rows]
    for step in steps:
        dfs.append(step.add_to(dfs[-1]))
    expected, *counts = run_concurrently(rows.sparkSession, *(df.count for df in dfs))
    for step, actual in zip(steps, counts):
        require_row_count(step.name, actual, expected)
    return dfs[-1]
