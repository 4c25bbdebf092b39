"""Intermediate tables written to shared storage so that they survive executor loss."""

from __future__ import annotations

import itertools
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lumenfold.runtime import materialize, new_run_path
from lumenfold.sources import storage

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
# Maps each session with running jobs to (job count, config value before the first job started).
_active_jobs: dict[SparkSession, tuple[int, str | None]] = {}


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a job ends instead of waiting for garbage collection.

    The config is session-wide, so with concurrent jobs the last to finish restores its value.
    """
    with _lock:
        n_jobs, original_value = _active_jobs.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP_KEY, None),
        )
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
        _active_jobs[spark] = n_jobs + 1, original_value
    try:
        yield
    finally:
        with _lock:
            if n_remaining := _active_jobs.pop(spark)[0] - 1:
                _active_jobs[spark] = n_remaining, original_value
            elif original_value is None:
                spark.conf.unset(SHUFFLE_CLEANUP_KEY)
            else:
                spark.conf.set(SHUFFLE_CLEANUP_KEY, original_value)


class ScratchSpace:
    """Context manager that stores one operator run's intermediate tables and deletes them on exit.

    Spark knows the size of a materialized table, so it broadcasts one only when it is small.
    Otherwise both sides of the join are shuffled, which lets adaptive query execution (AQE) split a
    skewed key across tasks. AQE cannot do this for a join with an unmaterialized aggregate.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._folder = new_run_path(spark, name)
        self._numbers = itertools.count()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *error: object) -> None:
        storage.delete_scratch_dir(self._spark, self._folder)

    def new_path(self) -> str:
        """Return an unused path that is accessible to all executors."""
        return f"{self._folder}/{next(self._numbers)}"

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet. The result is valid only inside the ``with`` block."""
        path = self.new_path()
        with _shuffle_cleanup_enabled(self._spark):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` so that it remains readable after the ``with`` block exits."""
        with _shuffle_cleanup_enabled(self._spark):
            return materialize(df)
