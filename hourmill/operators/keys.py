"""Validate primary key constraints, which neither Spark nor Parquet enforces."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.errors import KeyViolationError
from hourmill.schemas import TableSpec


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find keys that contain a null or are duplicated, with their row counts as ``occurrences``."""
    has_null = " OR ".join(f"`{name}` IS NULL" for name in key)
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("occurrences"))
        .filter(f"occurrences > 1 OR {has_null}")
    )


def validate_primary_key(df: DataFrame, spec: TableSpec) -> None:
    """Raise :class:`KeyViolationError` if ``df`` contains null or duplicate primary keys."""
    if violation_count := find_key_violations(df, spec.key).count():
        raise KeyViolationError(
            f"{spec.name}: {violation_count} values of ({', '.join(spec.key)}) are null or repeated"
        )
