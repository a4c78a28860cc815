"""Staging for multiple hourly runs: one partition per run, all written by a single job."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourmill.functions.times import run_key
from hourmill.schemas import Partitioning, TableSpec
from hourmill.sources.table import Table
from hourmill.sources.versions import partition_of
from hourmill.sources.warehouse import Warehouse


class RunStagingAreas:
    """Staging areas named ``<table_name>_<run key>``, where the run key is derived from the hour of ``ts_col``."""

    def __init__(
        self, warehouse: Warehouse, table_name: str, schema: StructType, ts_col: str
    ) -> None:
        def to_stage_name(column: str) -> Column:
            return F.concat(F.lit(f"{table_name}_"), run_key(column))

        spec = TableSpec(
            f"{table_name}_runs",
            schema,
            partitioning=Partitioning("stage_name", ts_col, to_stage_name),
        )
        self._table = Table(
            warehouse.spark, warehouse.path("staging", spec.name), spec
        ).create()
        self._ts = ts_col

    def stage(self, df: DataFrame) -> None:
        """Overwrite the staging areas of the runs present in ``df``. Rows with a null timestamp are skipped."""
        valid_df = df.filter(F.isnotnull(self._ts))
        self._table.commit(lambda txn: txn.replace_partitions(valid_df))

    def names(self) -> set[str]:
        """Return the names of the existing staging areas."""
        return {partition_of(file) for file in self._table.version().files}

    def read(self) -> DataFrame:
        """Read all staged rows, including the ``stage_name`` partition column."""
        return self._table.scan_with_files(self._table.version()).drop("data_file")

    def drop(self, names: Collection[str]) -> None:
        """Drop the named staging areas if they exist, and delete files that are no longer referenced."""
        self._table.commit(lambda txn: txn.drop_partitions(names))
        self._table.remove_superseded()
