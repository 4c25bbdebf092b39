"""Parquet table I/O and helpers to union and split the training and evaluation data."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext, suppress

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lumenfold.functions import sql
from lumenfold.functions.scalars import nullify_non_finite
from lumenfold.sources import storage

MAX_DICTIONARY_COLUMNS = 32
MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
NARROW_TABLE_OPTIONS = {"parquet.enable.dictionary": True}
# Dictionary-encoding hundreds of columns doubles the write time, and zstd saves more space.
WIDE_TABLE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    # Each open file buffers a row group in memory.
    "parquet.block.size": 32 * 2**20,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, **options: str
) -> DataFrame:
    """Read a Parquet table as a stream, passing ``options`` to Spark's file source."""
    schema = read_table(spark, data_dir, table_name).schema
    # The file source accepts a single file only if the path is a glob pattern.
    glob_path = get_table_path(data_dir, f"{{{table_name}}}")
    return spark.readStream.schema(schema).options(**options).parquet(glob_path)


def with_static_overwrite(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure ``writer`` to overwrite the entire existing output, including all partitions."""
    return writer.mode("overwrite").option("partitionOverwriteMode", "static")


@contextmanager
def _with_concurrent_writers(rows: DataFrame, n_files: int) -> Iterator[DataFrame]:
    """Yield ``rows`` in a cloned session whose tasks can write ``n_files`` files without sorting.

    Concurrent jobs in the original session are not affected.
    """
    spark = rows.sparkSession
    view_name = f"lumenfold_{uuid.uuid4().hex}"
    write_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - write_session.conf.getAll.items():
        # Spark rejects application-level configs, which both sessions already share.
        with suppress(AnalysisException):
            write_session.conf.set(key, value)
    # Add one because Spark falls back to sorting as soon as it reaches the limit.
    write_session.conf.set(MAX_CONCURRENT_WRITERS_KEY, n_files + 1)
    rows.createGlobalTempView(view_name)
    try:
        yield write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def write_table(
    rows: DataFrame,
    output_dir: str,
    table_name: str,
    partition_by: Sequence[str] = (),
    n_partitions: int | None = None,
) -> DataFrame:
    """Write ``rows`` as a Parquet table in ``output_dir`` and return a DataFrame that reads it.

    By default, each task sorts its rows by ``partition_by``. If each task sees only a few partition
    values, pass their count as ``n_partitions`` to keep one file open per value and skip the sort.
    """
    path = f"{output_dir}/{table_name}"
    options = (
        WIDE_TABLE_OPTIONS
        if len(rows.columns) > MAX_DICTIONARY_COLUMNS
        else NARROW_TABLE_OPTIONS
    )
    with (
        _with_concurrent_writers(rows, n_partitions)
        if n_partitions
        else nullcontext(rows)
    ) as output_df:
        with_static_overwrite(output_df.write.options(**options)).partitionBy(
            list(partition_by)
        ).parquet(path)
    saved_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return (
        saved_df.selectExpr(*map(sql.quote_identifier, rows.columns))
        if partition_by
        else saved_df
    )


def read_batches(
    spark: SparkSession, path: str, schema: str, before: int | None = None
) -> DataFrame:
    """Read streaming output partitioned by ``batch=N``, optionally only batch IDs below ``before``."""
    if before == 0 or not storage.exists(spark, path):
        return create_small_df(spark, [], schema)
    df = spark.read.schema(f"{schema}, batch long").parquet(path)
    return (df if before is None else df.where(f"batch < {before}")).drop("batch")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from fitted parameters or report rows, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_train_eval(
    train_df: DataFrame, eval_df: DataFrame, as_delivered: bool = False
) -> DataFrame:
    """Union the training and evaluation data by column name, adding an ``is_train`` flag.

    NaN and infinite values are replaced with null unless ``as_delivered`` is true.
    """
    tagged_dfs = [
        df.select(F.lit(is_train).alias("is_train"), "*")
        for is_train, df in ((True, train_df), (False, eval_df))
    ]
    combined_df = tagged_dfs[0].unionByName(tagged_dfs[1], allowMissingColumns=True)
    return combined_df if as_delivered else nullify_non_finite(combined_df)


def split_train_eval(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a combined DataFrame into training and evaluation rows."""
    return rows.where("is_train"), rows.where("NOT is_train")


def read_train_eval(
    spark: SparkSession, data_dir: str, as_delivered: bool = False
) -> DataFrame:
    """Read and union the ``light_train`` and ``light_eval`` tables in ``data_dir``."""
    train_df, eval_df = (
        read_table(spark, data_dir, t) for t in ("light_train", "light_eval")
    )
    return union_train_eval(train_df, eval_df, as_delivered)
