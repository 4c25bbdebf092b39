"""Progress checkpoints that let long-running jobs resume after a restart."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from lumenfold.sources import storage
from lumenfold.sources.versions import VersionedDirectory


class CheckpointLog:
    """Append-only log of small tables, with a ``header`` that describes the job.

    Each entry is a uniquely named Parquet file that is committed only once a manifest lists it, so
    an interrupted write leaves the log unchanged. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, log_dir: str):
        self._spark = spark
        self._folder = log_dir
        self._versions = VersionedDirectory(spark, log_dir)
        manifest = self._versions.latest() or {"header": None, "sections": {}}
        self.header: dict[str, Any] | None = manifest["header"]
        self._sections: dict[str, list[str]] = manifest["sections"]

    def start_over(self, header: dict[str, Any]) -> None:
        """Reset the log with a new ``header``. The reset is persisted by the next append."""
        self.header, self._sections = header, {}

    def entries(self, section: str) -> Iterator[pa.Table]:
        """Return a lazy iterator over the tables currently in ``section``."""
        paths = [
            f"{self._folder}/{file_name}"
            for file_name in self._sections.get(section, [])
        ]
        contents = (storage.read_bytes(self._spark, path) for path in paths)
        return (pq.read_table(pa.BufferReader(content)) for content in contents)

    def append(self, section: str, table: pa.Table) -> None:
        """Append ``table`` to ``section`` and commit it."""
        file_name = f"{VersionedDirectory.new_name()}.parquet"
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer)
        self._write(f"{self._folder}/{file_name}", buffer.getvalue().to_pybytes())
        sections = self._sections | {
            section: [*self._sections.get(section, []), file_name]
        }
        self._versions.publish({"header": self.header, "sections": sections})
        self._sections = sections

    def _write(self, path: str, content: bytes) -> None:
        storage.write_bytes(self._spark, path, content)
