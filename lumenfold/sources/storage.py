"""Small-file I/O on any Hadoop-compatible file system configured for the session."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _get_hadoop_fs_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def _locate(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_fs_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, matching how Spark reports input files."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a new file atomically, so that readers never see a partial write."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write_bytes(spark, temp_path, content)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_hadoop_fs_class(spark, "Path")(temp_path), hadoop_path
    ):
        raise FileExistsError(f"Another writer has published {path}.")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value written by :func:`write_json`."""
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write settings or fitted parameters as JSON. Doubles round-trip exactly."""
    write_bytes(spark, path, json.dumps(value).encode())


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def delete_scratch_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch directory. Use only on one the caller created in this run."""
    fs, hadoop_path = _locate(spark, path)
    fs.delete(hadoop_path, True)
