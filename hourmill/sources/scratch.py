"""Temporary tables in the shared folder for a single operator's intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourmill.sources.folders import (
    materialize,
    remove_created_folders,
    reserve_work_folder,
)


class ScratchSpace:
    """Context manager for temporary tables that survive executor loss and are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = reserve_work_folder(spark, "scratch")
        self._tables = 0

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        remove_created_folders(self._spark, self._folder)

    def write(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize a DataFrame, truncating its lineage and giving the optimizer its actual size."""
        self._tables += 1
        return materialize(df, f"{self._folder}/{self._tables}-{label}")
