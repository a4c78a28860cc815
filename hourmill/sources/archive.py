"""An append-only archive of raw responses, stored as JSON Lines and partitioned by logical date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourmill.operators.marts import collect_distinct_days
from hourmill.operators.merge import delete_matching
from hourmill.schemas import DATE, RESPONSE_SCHEMA, columns
from hourmill.sources import folders

ARCHIVE_SCHEMA = StructType([*RESPONSE_SCHEMA, *columns(logical_date=DATE)])

# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "lineSep": "\n"}


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived responses. A malformed record fails the read instead of being parsed as nulls."""
    if not folders.exists(spark, folder):
        return folders.create_empty_df(spark, ARCHIVE_SCHEMA)
    with folders.prefer_driver_listing(spark, folder):
        return (
            spark.read.schema(ARCHIVE_SCHEMA)
            .options(**_JSON_OPTIONS, mode="FAILFAST")
            .json(folder)
        )


def archive_responses(responses_df: DataFrame, folder: str) -> None:
    """Append responses that are not yet archived, scanning only the date partitions in this batch.

    Not safe for concurrent writers: two batches containing the same response would both append it.
    """
    days = collect_distinct_days(responses_df, "logical_ts")
    archived_df = read_archive(responses_df.sparkSession, folder).filter(
        F.col("logical_date").isin(days)
    )
    deduplicated_df = responses_df.select(*RESPONSE_SCHEMA.names).dropDuplicates(
        ["response_id"]
    )
    new_df = delete_matching(deduplicated_df, archived_df, ["response_id"])
    output_df = folders.rebalance_for_write(
        new_df.withColumn("logical_date", F.to_date("logical_ts")), "logical_date"
    )
    output_df.write.mode("append").partitionBy("logical_date").options(
        **_JSON_OPTIONS
    ).json(folder)
