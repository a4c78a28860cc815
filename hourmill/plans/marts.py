"""Plans that refresh, rebuild and repair the detail and count marts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.jobs import marts
from hourmill.jobs.loads import load_users
from hourmill.jobs.recount import reload_late_days
from hourmill.jobs.upkeep import archive_and_delete
from hourmill.operators.intervals import COUNT_USERS, FILL_MART
from hourmill.operators.marts import count_rows_by_day
from hourmill.plans.defaults import OVERLAPPING_DAYS, REFRESH_DAY
from hourmill.schemas import (
    RELOAD_REQUESTS,
    USER_BATCHES,
    USER_RESPONSES,
    USERS_COUNT,
    USERS_MART,
)
from hourmill.sources.inputs import read_input
from hourmill.sources.warehouse import Warehouse


def users_mart_refresh(
    spark: SparkSession, data_dir: str, day: date = REFRESH_DAY
) -> DataFrame:
    """Return the detail mart after deleting and reinserting the users registered on ``day``."""
    warehouse = Warehouse.scratch(spark, data_dir)
    marts.refresh_detail(warehouse, [day], f"{day:%Y%m%d}")
    return warehouse.read(USERS_MART)


def users_mart_on_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail mart after refreshing each day with hours that are loaded but not yet in the mart."""
    warehouse = Warehouse.scratch(spark, data_dir)
    marts.refresh_ready_intervals(warehouse, FILL_MART, after_reloads=False)
    return warehouse.read(USERS_MART)


def users_count_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count mart after refreshing each day with hours that are loaded but not yet counted."""
    warehouse = Warehouse.scratch(spark, data_dir)
    marts.refresh_ready_intervals(warehouse, COUNT_USERS, after_reloads=False)
    return warehouse.read(USERS_COUNT)


def marts_follow_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load users, refresh both marts based on the run log, and return the hours due and mart counts per day."""
    warehouse = Warehouse.scratch(spark, data_dir)
    load_users(warehouse, read_input(spark, data_dir, USER_RESPONSES))
    date_col = F.to_date("logical_ts").alias("registration_date")
    mart_due_df, count_due_df = (
        marts.refresh_ready_intervals(warehouse, job).select(date_col)
        for job in (FILL_MART, COUNT_USERS)
    )
    counts_df = warehouse.read(USERS_COUNT)
    mart_df = warehouse.read(USERS_MART)
    return count_rows_by_day(
        counts_df, mart_due=mart_due_df, count_due=count_due_df, mart_rows=mart_df
    )


def users_count_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount the days in the reload requests and return the count mart with those days flagged ``reloaded``."""
    warehouse = Warehouse.scratch(spark, data_dir)
    reloaded_days = marts.reload_counts(
        warehouse, read_input(spark, data_dir, RELOAD_REQUESTS)
    )
    return warehouse.read(USERS_COUNT).withColumn(
        "reloaded", F.col("registration_date").isin(reloaded_days)
    )


def users_count_late_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load responses fetched after their day's last count and return the count mart, flagging those days ``late``."""
    warehouse = Warehouse.scratch(spark, data_dir)
    late_days = reload_late_days(warehouse, read_input(spark, data_dir, USER_RESPONSES))
    return warehouse.read(USERS_COUNT).withColumn(
        "late", F.col("registration_date").isin(late_days)
    )


def users_mart_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail mart after a full rebuild from the registration table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    marts.rebuild_detail(warehouse)
    return warehouse.read(USERS_MART)


def users_count_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count mart after a full rebuild from the registration table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    marts.rebuild_counts(warehouse)
    return warehouse.read(USERS_COUNT)


def marts_concurrent_refresh(
    spark: SparkSession, data_dir: str, days: Sequence[date] = OVERLAPPING_DAYS
) -> DataFrame:
    """Refresh both marts with one concurrent run for each of ``days`` and return their daily counts."""
    warehouse = Warehouse.scratch(spark, data_dir)
    marts.refresh_concurrently(warehouse, days)
    return count_rows_by_day(
        warehouse.read(USERS_COUNT), mart_rows=warehouse.read(USERS_MART)
    )


def mart_delete_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete users found in any batch from the detail mart and return all original rows with a ``deleted`` flag."""
    warehouse = Warehouse.scratch(spark, data_dir)
    archive_table = archive_and_delete(
        warehouse, USERS_MART, read_input(spark, data_dir, USER_BATCHES)
    )
    retained_df = warehouse.read(USERS_MART).withColumn("deleted", F.lit(False))
    return retained_df.unionByName(
        archive_table.read().withColumn("deleted", F.lit(True))
    )
