"""Exactly-once streaming ingestion of CSV files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lumenfold.runtime import run_concurrently
from lumenfold.sources.delivery import number_lines, with_origin
from lumenfold.sources.ingest import ParsedDelivery
from lumenfold.sources.tables import read_batches, write_table
from lumenfold.streaming.micro_batches import start_stream

_LOAD_REPORT_SCHEMA = (
    "file_id long, folder string, n_lines long, n_loaded long, n_rejected long, n_blank long,"
    " n_priced long"
)


def read_load_report(
    spark: SparkSession, output_dir: str, before: int | None = None
) -> DataFrame:
    """Return one row per ingested file, optionally only for batch IDs below ``before``."""
    return read_batches(spark, f"{output_dir}/load_report", _LOAD_REPORT_SCHEMA, before)


def _start_ingest_stream(
    source_df: DataFrame,
    to_numbered_lines: Callable[[DataFrame, int], DataFrame],
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = ParsedDelivery(to_numbered_lines(batch_df, batch_id))
        run_concurrently(
            batch_df.sparkSession,
            lambda: parsed.write(output_dir, f"batch={batch_id}"),
            lambda: write_table(
                parsed.load_report, f"{output_dir}/load_report", f"batch={batch_id}"
            ),
        )

    return start_stream(source_df, process_batch, output_dir, trigger_interval)


def ingest_lines(
    lines_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Ingest a stream of numbered CSV lines. Each file must arrive within a single micro-batch.

    Each micro-batch writes its own partition of ``readings``, ``quarantine`` and ``load_report``.
    """
    return _start_ingest_stream(
        lines_df, lambda batch_df, _: batch_df, output_dir, trigger_interval
    )


def ingest_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    trigger_interval: str | None = None,
    **options: str,
) -> StreamingQuery:
    """Like :func:`ingest_lines`, for CSV files moved into the dataset directories of ``input_dir``.

    Files and lines are numbered in arrival order. ``options`` are passed to Spark's file source.
    """

    def to_numbered_lines(batch_df: DataFrame, batch_id: int) -> DataFrame:
        prior_loads_df = read_load_report(spark, output_dir, before=batch_id)
        n_files, n_lines = prior_loads_df.selectExpr(
            "count(*)", "coalesce(sum(n_lines + 1), 0)"
        ).first()
        return number_lines(batch_df, input_dir, n_files, n_lines)

    text_df = spark.readStream.options(**options).text(
        input_dir, recursiveFileLookup=True
    )
    return _start_ingest_stream(
        with_origin(text_df), to_numbered_lines, output_dir, trigger_interval
    )
