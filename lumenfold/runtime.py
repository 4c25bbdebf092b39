"""Spark session utilities: shared temp storage, checkpointing, task sizing and concurrent jobs."""

from __future__ import annotations

import ctypes
import functools
import gc
import io
import math
import platform
import tempfile
import threading
import time
import uuid
import zipfile
from collections.abc import Callable, Hashable
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing
from pathlib import Path
from typing import Any, TypeVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lumenfold.sources import storage

# Target rows per task: smaller tasks are not worth the overhead, and larger ones are too expensive.
MIN_TASK_ROWS = 4_000
MAX_TASK_ROWS = 500_000
# Spark's minimum input split size.
MIN_SPLIT_BYTES = 4 * 2**20
# Maximum delay before the JVM is notified that Python has released an object.
RELEASE_SECONDS = 1.2

Result = TypeVar("Result")

_lock = threading.RLock()
_temp_dirs: dict[str, str] = {}
_shipped_app_ids: set[str] = set()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or _temp_dirs.get(sc.applicationId)
            or sc.getCheckpointDir()
        )
        if shared_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            shared_dir = _temp_dirs[sc.applicationId] = tempfile.mkdtemp(
                prefix="lumenfold-"
            )
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/lumenfold/{name}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


class CheckpointManager:
    """Checkpoints intermediate results and deletes their files on close."""

    def __init__(self) -> None:
        self._removals = ExitStack()

    def materialize(self, frame: DataFrame) -> DataFrame:
        """Checkpoint ``frame`` with :func:`materialize`. The result is invalid after :meth:`close`."""
        checkpointed_df = materialize(frame)
        checkpoint_path = (
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        self._removals.callback(
            storage.delete_scratch_dir, frame.sparkSession, checkpoint_path
        )
        return checkpointed_df

    def close(self) -> None:
        """Delete all checkpoints this manager has created so far."""
        self._removals.close()


def cleanup_shuffle_files(spark: SparkSession, n_rows: int) -> None:
    """Trigger cleanup of unreferenced shuffle files after processing ``n_rows`` rows.

    Spark's ContextCleaner only runs after a driver garbage collection, which may take up to half an
    hour to occur. Small inputs are skipped because their files do not justify forcing one.
    """
    if n_rows > MAX_TASK_ROWS:
        gc.collect()
        time.sleep(RELEASE_SECONDS)
        spark._jvm.System.gc()


def return_free_memory() -> None:
    """Release unused memory to the OS to reduce this Python worker's idle footprint."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def get_max_tasks(spark: SparkSession) -> int:
    """Return the maximum number of tasks per stage that the session is configured for."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Estimate the task count for a stage whose cost scales with row count, not shuffle size."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / MIN_TASK_ROWS)
    )
    return min(
        get_max_tasks(spark), max(1, parallelism, math.ceil(n_rows / MAX_TASK_ROWS))
    )


def spread(frame: DataFrame, column: str) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work.

    Larger inputs get enough partitions from the scan and are not shuffled.
    """
    spark = frame.sparkSession
    files = frame.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < n_cores:
        return frame
    n_bytes = sum(storage.get_size_in_bytes(spark, unquote(file)) for file in files)
    return (
        frame.repartition(n_cores, column)
        if n_bytes < n_cores * MIN_SPLIT_BYTES
        else frame
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def memoize(func: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that calls ``func`` once and caches its result."""
    lock = threading.Lock()
    cached_func = functools.cache(func)

    def wrapper() -> Result:
        with lock:
            return cached_func()

    return wrapper


class SharedCache:
    """Thread-safe cache of expensive, closeable resources, each created once per key.

    The cache is reference-counted: resources are closed when the last ``with`` block exits.
    """

    def __init__(self) -> None:
        self._lock = threading.Lock()
        self._built = ExitStack()
        self._entries: dict[Hashable, Callable[[], Any]] = {}
        self._n_users = 0

    def __enter__(self) -> SharedCache:
        with self._lock:
            self._n_users += 1
        return self

    def __exit__(self, *_) -> None:
        with self._lock:
            self._n_users -= 1
            if not self._n_users:
                self._entries.clear()
                self._built.close()

    def get(self, key: Hashable, factory: Callable[[], Result]) -> Result:
        """Return the resource for ``key``, creating it with ``factory`` on a cache miss."""
        entry = memoize(lambda: self._built.enter_context(closing(factory())))
        with self._lock:
            entry = self._entries.setdefault(key, entry)
        return entry()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parent
        # If the package is an archive, --py-files has already distributed it to the executors.
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as zip_file:
                for module in sorted(package_dir.rglob("*.py")):
                    zip_file.writestr(
                        str(module.relative_to(package_dir.parent)), module.read_bytes()
                    )
            path = new_run_path(spark, "code") + ".zip"
            storage.write_bytes(spark, path, buffer.getvalue())
            sc.addPyFile(storage.qualified(spark, path))
        _shipped_app_ids.add(sc.applicationId)
