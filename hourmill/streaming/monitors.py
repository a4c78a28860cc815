"""Streaming jobs that monitor the services: hourly status, late responses and hourly window finalization."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmill.functions.times import hour_start, timestamp_literal
from hourmill.operators.audits import (
    DEADLINE_HOURS,
    union_responses,
    hourly_status,
    filter_late_responses,
)
from hourmill.schemas import (
    DATE,
    INT,
    JOKE_RESPONSES,
    LONG,
    TEXT,
    TIME,
    USER_RESPONSES,
    TableSpec,
    partition_by_day,
    columns,
)
from hourmill.sources.versions import CommitMarker
from hourmill.sources.warehouse import Warehouse
from hourmill.streaming.runner import (
    Follower,
    first_arrivals,
    build_seen_responses_spec,
)

HOURLY_STATUS = TableSpec(
    "hourly_status",
    columns(
        source=TEXT,
        hour_start=TIME,
        responses=LONG,
        ok=LONG,
        no_answer=LONG,
        bad_status=LONG,
        retries=LONG,
        max_elapsed_ms=INT,
    ),
    ("source", "hour_start"),
    single_file=True,
)
WATCHED_RESPONSES = build_seen_responses_spec("watched_responses", source=TEXT)
REPAIR_QUEUE = TableSpec(
    "repair_queue",
    columns(response_id=LONG, reload_date=DATE, fetched_ts=TIME, seconds_late=LONG),
    ("response_id", "reload_date"),
    partition_by_day("reload_date"),
)

TAKEN_ANSWERS = build_seen_responses_spec("taken_answers")
OPEN_ANSWERS = TableSpec(
    "open_answers",
    columns(response_id=LONG, hour_start=TIME, reached=TIME),
    ("response_id",),
)
ANSWERS_AFTER_CLOSE = TableSpec(
    "answers_after_close", columns(response_id=LONG, hour_start=TIME), ("response_id",)
)
CLOSED_HOURS = TableSpec(
    "closed_hours",
    columns(hour_start=TIME, answers=LONG),
    ("hour_start",),
    single_file=True,
)


def _merge_hourly_metrics(
    stored: DataFrame, added: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Sum the counts and keep the maximum latency for each hour."""
    *count_cols, latency_col = (name for name in stored.columns if name not in key)
    aggregations = [
        *(F.sum(name).alias(name) for name in count_cols),
        F.max(latency_col).alias(latency_col),
    ]
    return stored.unionByName(added).groupBy(*key).agg(*aggregations)


def follow_status(follower: Follower) -> None:
    """Maintain a table of exact hourly metrics for both services, however late responses arrive."""
    warehouse = follower.warehouse

    def process_batch(responses: DataFrame, marker: CommitMarker) -> None:
        with first_arrivals(
            warehouse, WATCHED_RESPONSES, responses, marker
        ) as new_responses:
            warehouse.table(HOURLY_STATUS).merge(
                hourly_status(new_responses), _merge_hourly_metrics, marker
            )

    responses = union_responses(
        follower.read(USER_RESPONSES), follower.read(JOKE_RESPONSES)
    )
    follower.run(
        HOURLY_STATUS.name,
        responses.drop("request_id", "logical_ts", "body"),
        process_batch,
    )


def follow_late_answers(
    follower: Follower, deadline_hours: int = DEADLINE_HOURS
) -> None:
    """Append each response that missed its deadline to the repair queue exactly once."""

    def enqueue(late_responses: DataFrame, marker: CommitMarker) -> None:
        follower.warehouse.table(REPAIR_QUEUE).insert_missing(
            late_responses.distinct(), marker
        )

    follower.run(
        REPAIR_QUEUE.name,
        filter_late_responses(follower.read(USER_RESPONSES), deadline_hours),
        enqueue,
    )


def follow_hour_closing(follower: Follower, wait_hours: int = DEADLINE_HOURS) -> None:
    """Finalize each logical hour's successful response count once event time is more than ``wait_hours`` ahead.

    Spark's built-in watermark would silently drop late rows. This job applies the same threshold per
    micro-batch and writes late rows to a table. A response cannot advance event time past its fetch
    time, so one future-dated row cannot close windows early. Each micro-batch reads only the responses
    in open windows and, for deduplication, the response IDs for the days it covers.
    """
    warehouse = follower.warehouse
    state_table = warehouse.table(OPEN_ANSWERS)

    def build_closed_condition(responses: DataFrame) -> Column:
        max_event_time: datetime | None = responses.agg(F.max("reached")).first()[0]
        if max_event_time is None:
            return F.lit(False)
        return F.col("hour_start") < timestamp_literal(
            max_event_time - timedelta(hours=wait_hours)
        )

    def update_windows(batch: DataFrame, marker: CommitMarker) -> None:
        state_df = state_table.read()
        was_closed = build_closed_condition(state_df)
        on_time_df = state_df.unionByName(batch.filter(~was_closed))
        is_closed = build_closed_condition(on_time_df)
        counts = (
            on_time_df.filter(is_closed)
            .groupBy("hour_start")
            .agg(F.count("*").alias("answers"))
        )
        warehouse.table(ANSWERS_AFTER_CLOSE).append(batch.filter(was_closed), marker)
        warehouse.table(CLOSED_HOURS).append(counts, marker)
        # Update the state last, so a retried micro-batch sees the same open windows.
        state_table.overwrite(on_time_df.filter(~is_closed), marker)
        state_table.remove_superseded(keep_versions=2)

    def process_batch(responses: DataFrame, marker: CommitMarker) -> None:
        with first_arrivals(
            warehouse, TAKEN_ANSWERS, responses, marker
        ) as new_responses:
            hour_cols = hour_start("logical_ts"), hour_start(
                F.least("logical_ts", "fetched_ts")
            )
            update_windows(
                new_responses.select("response_id", *hour_cols).toDF(
                    *OPEN_ANSWERS.schema.names
                ),
                marker,
            )

    successful_df = follower.read(USER_RESPONSES).filter("status_code = 200")
    follower.run(
        CLOSED_HOURS.name,
        successful_df.select("response_id", "logical_ts", "fetched_ts"),
        process_batch,
    )


def build_hourly_close_report(warehouse: Warehouse) -> DataFrame:
    """Return each logical hour's closed flag and its on-time and late response counts."""
    return (
        warehouse.read(CLOSED_HOURS)
        .selectExpr("hour_start", "true AS closed", "answers", "0 AS late")
        .union(warehouse.read(OPEN_ANSWERS).selectExpr("hour_start", "false", "1", "0"))
        .union(
            warehouse.read(ANSWERS_AFTER_CLOSE).selectExpr(
                "hour_start", "true", "0", "1"
            )
        )
        .groupBy("hour_start")
        .agg(
            F.bool_and("closed").alias("closed"),
            F.sum("answers").alias("answers"),
            F.sum("late").alias("late_answers"),
        )
    )
