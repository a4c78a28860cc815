"""The landing zone: raw responses stored as Parquet and partitioned by logical date."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.schemas import RESPONSE_SCHEMA
from hourmill.sources import folders


def write_landing(responses_df: DataFrame, folder: str) -> None:
    """Append responses to their date partitions, writing one file per task and date.

    Avoids a shuffle, which would copy every response body and repeat requests if its output were lost.
    """
    output_df = responses_df.select(
        *RESPONSE_SCHEMA.names, F.to_date("logical_ts").alias("logical_date")
    )
    output_df.write.parquet(folder, "append", "logical_date", folders.TEXT_COMPRESSION)


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Read landed responses, deriving ``logical_date`` from the partition path (null for unpartitioned files)."""
    logical_date = F.regexp_extract(
        "_metadata.file_path", "/logical_date=([^/]+)/[^/]+$", 1
    ).try_cast("date")
    landing_df = folders.read_parquet(
        spark, RESPONSE_SCHEMA, folder, recursiveFileLookup="true"
    )
    return landing_df.withColumn("logical_date", logical_date)


def prune_to_days(responses_df: DataFrame, days: Collection[date]) -> DataFrame:
    """Prune the scan to files whose ``logical_date`` is null or in ``days``."""
    return responses_df.filter(
        F.col("logical_date").isNull() | F.col("logical_date").isin(list(days))
    )


def read_landing_for_days(
    spark: SparkSession, folder: str, days: Collection[date]
) -> DataFrame:
    """Read the partitions for ``days`` and any unpartitioned files. A missing folder yields an empty DataFrame."""
    if not folders.exists(spark, folder):
        return folders.create_empty_df(spark, RESPONSE_SCHEMA)
    return prune_to_days(read_landing(spark, folder), days).drop("logical_date")
