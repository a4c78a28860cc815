"""Plans that replay stored tables through the streaming jobs.

Rows are delivered in multiple batches. The stream stops after each batch and resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.schemas import (
    JOB_RUNS,
    JOKE_RESPONSES,
    JOKES,
    REGISTRATIONS,
    USER_COLUMNS,
    USER_RESPONSES,
    USERS_COUNT,
    USERS_MART,
    TableSpec,
)
from hourmill.sources.inputs import read_input
from hourmill.sources.warehouse import Warehouse
from hourmill.streaming import loads, monitors
from hourmill.streaming.deliveries import deliver_batches, in_landing_order, scattered
from hourmill.streaming.runner import Follower


def _run_stream(
    spark: SparkSession,
    data_dir: str,
    stream: Callable[[Follower], None],
    *inputs: TableSpec,
    cut: Callable[[DataFrame, str], list[DataFrame]] = scattered,
) -> Warehouse:
    """Run ``stream`` over all of ``inputs`` in a new warehouse and return the warehouse.

    ``cut`` splits each input into batches by its first column.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    batches_by_table = {
        spec.name: cut(read_input(spark, data_dir, spec), spec.schema.names[0])
        for spec in inputs
    }
    deliver_batches(
        Follower(warehouse, warehouse.path("landing")), stream, batches_by_table
    )
    return warehouse


def stream_users_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream user responses into the registration table and return it. The result matches the batch load."""
    return (
        _run_stream(spark, data_dir, loads.follow_users, USER_RESPONSES)
        .read(REGISTRATIONS)
        .select(*USER_COLUMNS)
    )


def stream_users_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the user load, refreshing the days in each micro-batch, and return the detail mart."""
    stream = partial(loads.follow_users, refresh_mart=True)
    return _run_stream(spark, data_dir, stream, USER_RESPONSES).read(USERS_MART)


def stream_users_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact daily user counts from the stream, even when a user's registration date changes."""
    return _run_stream(spark, data_dir, loads.follow_counts, USER_RESPONSES).read(
        USERS_COUNT
    )


def stream_jokes_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream joke responses into the joke table and return it with the number of times each joke was served."""
    jokes_df = _run_stream(spark, data_dir, loads.follow_jokes, JOKE_RESPONSES).read(
        JOKES
    )
    return jokes_df.selectExpr(*JOKES.schema.names, "coalesce(served, 0) AS served")


def stream_count_on_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the count mart on each successful load in the run log and return it with loaded hours per day."""
    warehouse = _run_stream(spark, data_dir, loads.follow_run_log, JOB_RUNS)
    loaded_hours_df = (
        warehouse.read(loads.LOADED_HOURS)
        .groupBy(F.to_date("logical_ts").alias("registration_date"))
        .agg(F.count("*").alias("loaded_hours"))
    )
    return (
        warehouse.read(USERS_COUNT)
        .join(loaded_hours_df, "registration_date", "left")
        .fillna({"loaded_hours": 0})
    )


def stream_hourly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate response, failure and retry counts and maximum latency per service and fetch hour."""
    warehouse = _run_stream(
        spark, data_dir, monitors.follow_status, USER_RESPONSES, JOKE_RESPONSES
    )
    return warehouse.read(monitors.HOURLY_STATUS)


def stream_late_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repair queue of successful user responses fetched after the marts' lateness cutoff."""
    return _run_stream(
        spark, data_dir, monitors.follow_late_answers, USER_RESPONSES
    ).read(monitors.REPAIR_QUEUE)


def stream_hourly_close(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Replay responses in landing order and report each logical hour's count at close and its late arrivals."""
    cut = partial(in_landing_order, count=deliveries)
    warehouse = _run_stream(
        spark, data_dir, monitors.follow_hour_closing, USER_RESPONSES, cut=cut
    )
    return monitors.build_hourly_close_report(warehouse)
