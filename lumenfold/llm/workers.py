"""Limit the memory use of Python workers, which run outside the JVM heap and are reused by jobs."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from lumenfold.runtime import return_free_memory, ship_package

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 * 2**20

Value = TypeVar("Value")

_worker_cache: dict[tuple[Callable, str], Any] = {}
_cache_keys_used_by_task: set[tuple[Callable, str]] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size unless already configured."""
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, BATCH_BYTES)


def get_or_build_cached(factory: Callable[[str], Value], definition: str) -> Value:
    """Return ``factory(definition)``, cached in this worker as long as consecutive tasks use it."""
    key = factory, definition
    if key not in _worker_cache:
        _worker_cache[key] = factory(definition)
    _cache_keys_used_by_task.add(key)
    return _worker_cache[key]


def as_task(results: Iterable[Value]) -> Iterator[Value]:
    """Yield a task's results, evicting cache entries it has not used before its first result."""
    _cache_keys_used_by_task.clear()
    for result in results:
        if unused_keys := _worker_cache.keys() - _cache_keys_used_by_task:
            for key in unused_keys:
                del _worker_cache[key]
            gc.collect()
            return_free_memory()
        yield result
    return_free_memory()
