"""Readers for input tables that always apply the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourmill.schemas import TableSpec


def get_input_path(data_dir: str, spec: TableSpec) -> str:
    """Return the path of an input table: the file or folder ``<name>.parquet`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{spec.name}.parquet"


def read_input(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read an input table, including files in subfolders."""
    return spark.read.schema(spec.schema).parquet(
        get_input_path(data_dir, spec), recursiveFileLookup=True
    )
