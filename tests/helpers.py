"""Test helpers for comparing tables and reading them without Spark."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq


def run_sql(query, data_dir):
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(query))


def read_pandas(data_dir, table_name):
    """Read a Parquet table into pandas, using nullable Int64 to preserve integer precision."""
    return to_sorted_pandas(pq.read_table(Path(data_dir) / f"{table_name}.parquet"))


def to_sorted_pandas(data, *sort_cols):
    """Convert a Spark DataFrame or Arrow table to pandas, sorted by ``sort_cols`` if given."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    pdf = table.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def _values_match(found, expected):
    if isinstance(expected, list) and isinstance(found, list):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    if isinstance(expected, float) and isinstance(found, float):
        return math.isclose(found, expected, rel_tol=1e-8, abs_tol=1e-9)
    return found == expected


def _sort_rows(table):
    sort_cols = [f.name for f in table.schema if "double" not in str(f.type)]
    return sorted(
        table.to_pylist(), key=lambda row: [repr(row[name]) for name in sort_cols]
    )


def assert_same_rows(found, expected):
    """Assert that two tables have the same columns and rows, ignoring row order and float rounding."""
    found, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (found, expected)
    )
    assert found.column_names == expected.column_names
    assert found.num_rows == expected.num_rows
    for row, expected_row in zip(_sort_rows(found), _sort_rows(expected)):
        mismatches = {
            c: (row[c], expected_row[c])
            for c in row
            if not _values_match(row[c], expected_row[c])
        }
        assert (
            not mismatches
        ), f"(found, expected) {mismatches} in {list(row.items())[:4]}"


def get_physical_plan(df):
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def to_pandas_in_file_order(df):
    """Convert combined train/eval data to pandas, with training rows first and then by ``row_id``."""
    pdf = to_sorted_pandas(df)
    return pdf.sort_values(
        ["is_train", "row_id"], ascending=[False, True], ignore_index=True
    )


def assert_close(found, expected, rtol=1e-7, atol=1e-9):
    """Assert that two arrays are equal within tolerance, with NaNs in the same positions."""
    found = np.asarray(found, float)
    expected = np.asarray(expected, float)
    assert found.shape == expected.shape
    np.testing.assert_allclose(found, expected, rtol=rtol, atol=atol)


def read_csv_parts(csv_dir):
    """Read the CSV part files in ``csv_dir``, in name order, into one pandas DataFrame."""
    part_files = sorted(Path(csv_dir).glob("*.csv"))
    pdfs = [
        pd.read_csv(part_file, float_precision="round_trip") for part_file in part_files
    ]
    return pd.concat(pdfs, ignore_index=True)
