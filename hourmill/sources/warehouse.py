"""The warehouse: a root folder containing tables, staging areas and streaming checkpoints."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hourmill.errors import require_arguments
from hourmill.schemas import TableSpec
from hourmill.sources import folders
from hourmill.sources.inputs import get_input_path
from hourmill.sources.table import Table


class Warehouse:
    """The tables under ``root``. New tables are seeded from the dataset of the same name in ``seed_dir``, if any."""

    def __init__(
        self, spark: SparkSession, root: str, seed_dir: str | None = None
    ) -> None:
        require_arguments(warehouse=root)
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_dir = seed_dir
        self._opened: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, seed_dir: str | None = None) -> Warehouse:
        """Create a scratch warehouse in the session's shared folder."""
        return cls(spark, folders.reserve_work_folder(spark, "warehouse"), seed_dir)

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join((self.root, *parts))

    def table(self, spec: TableSpec) -> Table:
        """Open a table, creating it if it does not exist. Existing data is left unchanged."""
        if spec.name not in self._opened:
            input_path = self.seed_dir and get_input_path(self.seed_dir, spec)
            seed_path = (
                folders.to_absolute_path(self.spark, input_path)
                if input_path and folders.exists(self.spark, input_path)
                else None
            )
            self._opened[spec.name] = Table(
                self.spark, self.path(spec.name), spec
            ).create(seed_path)
        return self._opened[spec.name]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current version of a table."""
        return self.table(spec).read()

    @contextmanager
    def staged(self, name: str, run_id: str, df: DataFrame) -> Iterator[DataFrame]:
        """Write ``df`` to the staging area ``<name>_<run_id>`` and yield the DataFrame read back from it.

        The staged data contains passwords, so it is deleted on exit, even after an exception. Each
        attempt writes to its own folder, so files left behind by a killed process are never read again.
        """
        staging_path = folders.reserve_folder(self.path("staging", f"{name}_{run_id}"))
        try:
            yield folders.materialize(df, staging_path, folders.TEXT_COMPRESSION)
        finally:
            folders.remove_created_folders(self.spark, staging_path)
