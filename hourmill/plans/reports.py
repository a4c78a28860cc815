"""Plans that build reports on registered users."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.functions import times
from hourmill.operators import marts
from hourmill.operators.forecast import forecast_registrations
from hourmill.operators.linking import group_linked_accounts
from hourmill.operators.regions import cluster_locations
from hourmill.plans.defaults import HISTORY_START, LAST_TRAINING_DAY
from hourmill.schemas import REGISTRATIONS
from hourmill.sources.inputs import read_input


def registration_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each registration's run key, interval label, calendar fields and adjacent dates."""
    ts_col = "login_registration_ts"
    return read_input(spark, data_dir, REGISTRATIONS).select(
        "login_uuid",
        times.run_key(ts_col).alias("run_key"),
        times.interval_label(ts_col).alias("interval_label"),
        *times.date_parts(ts_col, "run"),
        F.to_date(ts_col).alias("run_date"),
        *times.adjacent_days(ts_col),
    )


def users_count_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily registration counts with lag and lead, a 7-day moving average and a running total."""
    return marts.compute_count_trend(read_input(spark, data_dir, REGISTRATIONS))


def users_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up registrations into daily, monthly and all-time counts, by country and in total."""
    return marts.compute_count_rollup(read_input(spark, data_dir, REGISTRATIONS))


def registrations_forecast(
    spark: SparkSession,
    data_dir: str,
    first: date = HISTORY_START.date(),
    last: date = LAST_TRAINING_DAY,
    horizon_days: int = 14,
) -> DataFrame:
    """Return forecast and actual registrations per country for the ``horizon_days`` days after ``last``."""
    return forecast_registrations(
        read_input(spark, data_dir, REGISTRATIONS), first, last, horizon_days
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a group of accounts linked by shared emails and phone numbers."""
    return group_linked_accounts(read_input(spark, data_dir, REGISTRATIONS))


def user_location_clusters(
    spark: SparkSession, data_dir: str, regions: int = 12
) -> DataFrame:
    """Group user coordinates into ``regions`` clusters and return each user's region."""
    return cluster_locations(read_input(spark, data_dir, REGISTRATIONS), regions)
