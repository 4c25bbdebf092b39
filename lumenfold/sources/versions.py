"""Atomic, versioned publishing so that an interrupted job never exposes partial output."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from lumenfold.sources import storage


@dataclass(frozen=True)
class VersionedDirectory:
    """A directory whose contents are committed through sequentially numbered manifests.

    A writer writes to a uniquely named subdirectory and then publishes a manifest. Nothing is
    modified in place, so readers see the previous version until the commit. Concurrent writers are
    not supported.
    """

    spark: SparkSession
    folder: str

    @staticmethod
    def new_name() -> str:
        """Return a unique subdirectory name that will not collide with earlier attempts."""
        return f"v-{uuid.uuid4().hex[:12]}"

    def _last_number(self) -> int:
        """Binary-search for the latest version; long-running streams have too many manifests to list."""

        def is_missing(version: int) -> bool:
            return not storage.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder}/_manifests/{version:010}"

    def newest_first(self) -> Iterator[dict[str, Any]]:
        """Lazily yield all manifests from newest to oldest."""
        for version in range(self._last_number(), 0, -1):
            yield storage.read_json(self.spark, self._manifest_path(version))

    def latest(self) -> dict[str, Any] | None:
        """Return the latest manifest, or ``None`` if none has been published."""
        return next(self.newest_first(), None)

    def publish(self, manifest: dict[str, Any]) -> None:
        """Atomically commit ``manifest`` as the latest version."""
        path = self._manifest_path(self._last_number() + 1)
        storage.write_bytes_atomic(self.spark, path, json.dumps(manifest).encode())
