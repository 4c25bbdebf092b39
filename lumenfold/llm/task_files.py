"""Direct file access from Python tasks, using PyArrow rather than Spark's file systems."""

from __future__ import annotations

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from lumenfold.sources import storage

# Maps Hadoop URI schemes to their PyArrow equivalents.
SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def to_arrow_uri(uri: str) -> str:
    """Convert the scheme of ``uri`` to the one PyArrow expects."""
    scheme, separator, rest = uri.partition("://")
    return SCHEME_ALIASES.get(scheme, scheme) + separator + rest


def locate(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system for ``uri`` and the path within it."""
    return FileSystem.from_uri(to_arrow_uri(uri))


def resolve_task_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to a URI for :func:`locate`. Fail fast if PyArrow cannot open its store."""
    uri = storage.qualified(spark, path)
    try:
        locate(uri)
    except (pa.ArrowException, OSError) as error:
        raise ValueError(
            f"Tasks have to open {uri} with PyArrow, which says: {error}"
        ) from error
    return uri
