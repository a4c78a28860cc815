"""A table's version log. Each version is a small JSON manifest that lists the table's Parquet files."""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass, field, replace
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from hourmill.sources import folders

_VERSION_FILE = "version.json"


class CommitMarker(NamedTuple):
    """Idempotency key for a commit: a writer ID and an increasing step number, such as a micro-batch ID."""

    writer: str
    step: int


def partition_of(file: str) -> str:
    """Return the partition value from a data file's path, or an empty string if it is unpartitioned."""
    return unquote(file.split("/")[-2].partition("=")[2])


@dataclass(frozen=True)
class Version:
    """A table snapshot: its files, any external seed path (``adopted``), and each writer's last committed step.

    ``generation`` counts the writes so far. Keys in the ``changes`` files supersede rows from earlier generations.
    """

    number: int
    schema: StructType
    files: tuple[str, ...] = ()
    adopted: str | None = None
    marks: dict[str, int] = field(default_factory=dict)
    changes: tuple[str, ...] = ()
    generation: int = 0

    def includes(self, marker: CommitMarker) -> bool:
        """Return whether the step identified by ``marker`` has already been committed."""
        return self.marks.get(marker.writer, -1) >= marker.step

    def within(self, partitions: Collection[str]) -> Version:
        """Return a copy of this version with files known to be outside ``partitions`` pruned."""
        partition_values = set(partitions)
        return replace(
            self,
            files=tuple(
                file for file in self.files if partition_of(file) in partition_values
            ),
        )


class VersionLog:
    """The version manifests stored in ``folder``, numbered consecutively from 0."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def has(self, number: int) -> bool:
        """Return whether a version with this number has been published."""
        return folders.exists(self._spark, self._folder_of(number))

    def latest_number(self) -> int:
        """Find the latest version by exponential search, as long-lived tables have too many to list each time."""
        low, high = 0, 1
        while self.has(high):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self.has(mid) else (low, mid)
        return low

    def read(self, number: int) -> Version:
        """Load a published version from its manifest."""
        manifest = json.loads(
            folders.read_text(self._spark, f"{self._folder_of(number)}/{_VERSION_FILE}")
        )
        file_lists = {
            name: tuple(manifest.get(name, ())) for name in ("files", "changes")
        }
        return Version(
            **manifest
            | file_lists
            | {"schema": StructType.fromJson(manifest["schema"])}
        )

    def publish(self, version: Version) -> bool:
        """Publish a version atomically. Return False if another writer has already published that number."""
        manifest_json = json.dumps(
            vars(version) | {"schema": version.schema.jsonValue()}
        )
        return folders.try_create_folder_atomically(
            self._spark, self._folder_of(version.number), _VERSION_FILE, manifest_json
        )

    def _folder_of(self, number: int) -> str:
        return f"{self._folder}/{number:010d}"
