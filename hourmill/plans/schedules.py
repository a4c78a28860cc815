"""Plans that identify the intervals, hours and days that need processing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hourmill.operators import audits, intervals
from hourmill.plans.defaults import HISTORY_END, HISTORY_START
from hourmill.schemas import JOB_RUNS, JOB_SCHEDULES, USER_RESPONSES
from hourmill.sources.inputs import read_input


def _read_schedules_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, JOB_SCHEDULES), read_input(
        spark, data_dir, JOB_RUNS
    )


def missing_intervals(
    spark: SparkSession, data_dir: str, now: datetime = HISTORY_END
) -> DataFrame:
    """Find scheduled intervals that are due as of ``now`` and have no successful run."""
    return intervals.find_overdue_intervals(
        *_read_schedules_and_runs(spark, data_dir), now
    )


def ready_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals that a downstream job can run because its upstream job has completed them."""
    return intervals.find_ready_intervals(*_read_schedules_and_runs(spark, data_dir))


def downstream_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed runs that are stale because an upstream job was rerun after them."""
    return intervals.find_stale_runs(*_read_schedules_and_runs(spark, data_dir))


def ingest_gaps(
    spark: SparkSession,
    data_dir: str,
    start: datetime = HISTORY_START,
    end: datetime = HISTORY_END,
) -> DataFrame:
    """Find ranges of consecutive hours that have no successful user response and should be refetched."""
    return audits.find_response_gaps(
        read_input(spark, data_dir, USER_RESPONSES), start, end
    )


def late_arrival_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with responses that arrived after the day was last counted."""
    responses_df = read_input(spark, data_dir, USER_RESPONSES)
    return audits.find_days_with_late_data(
        responses_df, read_input(spark, data_dir, JOB_RUNS)
    )
