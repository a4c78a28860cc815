"""Ingestion audits: gaps, late-arriving responses, volume anomalies and row count reconciliation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourmill.functions.compare import array_median
from hourmill.functions.times import hour_start, hours
from hourmill.operators.intervals import COUNT_USERS, Span, get_successful_runs
from hourmill.operators.merge import get_latest_per_key
from hourmill.operators.payloads import FETCH_ORDER
from hourmill.sources.folders import checkpoint_to_shared_folder

DEADLINE_HOURS = 2
"""Hours until a response is late: its own hourly interval plus the hour that downstream jobs wait."""


def union_responses(users: DataFrame, jokes: DataFrame) -> DataFrame:
    """Union the responses from both services, adding a ``source`` column."""
    return users.withColumn("source", F.lit("users")).unionByName(
        jokes.withColumn("source", F.lit("jokes"))
    )


def _hourly_volume(responses: DataFrame) -> DataFrame:
    """Count distinct ``responses`` and successful responses (``answers``) per logical hour."""
    deduplicated = responses.select(
        "response_id", hour_start("logical_ts").alias("hour_start"), "status_code"
    ).distinct()
    return deduplicated.groupBy("hour_start").agg(
        F.count("*").alias("responses"),
        F.expr("count_if(status_code = 200)").alias("answers"),
    )


def find_response_gaps(
    responses: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return each maximal run of hours between ``start`` and ``end`` with no successful response."""
    calendar = Span(start, end).starts(responses.sparkSession).toDF("hour_start")
    return (
        calendar.join(_hourly_volume(responses), "hour_start", "left")
        .fillna(0)
        .filter("answers = 0")
        .groupBy(F.session_window("hour_start", "1 hour").alias("gap"))
        .agg(
            F.count("*").cast("int").alias("gap_hours"),
            F.sum("responses").alias("failed_responses"),
        )
        .selectExpr(
            "gap.start AS gap_start",
            "gap.end AS gap_end",
            "gap_hours",
            "failed_responses",
        )
    )


def find_volume_anomalies(
    responses: DataFrame,
    lookback_days: int = 14,
    min_samples: int = 3,
    tolerance: float = 5,
) -> DataFrame:
    """Flag anomalous success counts using the median and median absolute deviation of the same hour on prior days."""
    lookback_window = (
        Window.partitionBy(F.hour("hour_start"))
        .orderBy(F.unix_date(F.to_date("hour_start")))
        .rangeBetween(-lookback_days, -1)
    )
    prior_counts = F.col("peers")
    median = F.col("usual")
    return (
        _hourly_volume(responses)
        .withColumn("peers", F.collect_list("answers").over(lookback_window))
        .withColumn(
            "usual",
            F.when(F.size(prior_counts) >= min_samples, array_median(prior_counts)),
        )
        .withColumn(
            "spread",
            array_median(
                F.transform(prior_counts, lambda count: F.abs(count - median))
            ),
        )
        .withColumn(
            "anomalous",
            F.expr("abs(answers - usual)") > F.expr("greatest(spread, 1)") * tolerance,
        )
        .select("hour_start", "answers", "usual", "spread", "anomalous")
    )


def find_days_with_late_data(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the days that need a reload because successful responses arrived after their last count run."""
    day = F.to_date("logical_ts").alias("registration_date")
    # One row per calendar day, so always small enough to broadcast.
    latest_runs = (
        get_successful_runs(runs, COUNT_USERS)
        .groupBy(day)
        .agg(F.max("ended_ts").alias("counted_ts"))
    )
    return (
        responses.filter("status_code = 200")
        .select(day, "response_id", "fetched_ts")
        .join(F.broadcast(latest_runs), "registration_date")
        .filter("fetched_ts > counted_ts")
        .groupBy("registration_date", "counted_ts")
        .agg(
            F.count_distinct("response_id").alias("late_responses"),
            F.max("fetched_ts").alias("last_fetched_ts"),
        )
    )


def filter_late_responses(
    responses: DataFrame, deadline_hours: int = DEADLINE_HOURS
) -> DataFrame:
    """Return successful responses fetched after the data mart deadline. Also supports streaming DataFrames."""
    deadline = F.col("logical_ts") + hours(deadline_hours)
    return responses.filter(
        F.expr("status_code = 200") & (F.col("fetched_ts") > deadline)
    ).select(
        "response_id",
        F.to_date("logical_ts").alias("reload_date"),
        "fetched_ts",
        (F.col("fetched_ts") - deadline).cast("bigint").alias("seconds_late"),
    )


def hourly_status(responses: DataFrame) -> DataFrame:
    """Aggregate response outcomes by ``source`` and fetch hour. Expects deduplicated input."""
    return responses.groupBy(
        "source", hour_start("fetched_ts").alias("hour_start")
    ).agg(
        F.count("*").alias("responses"),
        F.expr("count_if(status_code = 200)").alias("ok"),
        F.expr("count_if(status_code IS NULL)").alias("no_answer"),
        F.expr("count_if(status_code != 200)").alias("bad_status"),
        F.expr("count_if(try_number > 1)").alias("retries"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )


def hourly_reconciliation(
    parsed: DataFrame,
    target: DataFrame,
    key: str,
    order_by: tuple[str, ...] = FETCH_ORDER,
) -> DataFrame:
    """Count landed rows per logical timestamp by load outcome: duplicate, rejected, superseded, updated or inserted."""
    responses = (
        parsed.selectExpr(
            "logical_ts", *FETCH_ORDER, f"IF(reason IS NULL, {key}, NULL) AS {key}"
        )
        .groupBy("logical_ts", *FETCH_ORDER, key)
        .agg(F.count("*").alias("landed"))
    )
    responses = checkpoint_to_shared_folder(responses, "response-keys")
    totals = responses.groupBy("logical_ts").agg(
        F.sum("landed").alias("landed"),
        F.count("*").alias("responses"),
        F.count(key).alias("sound"),
    )
    upsert_counts = (
        get_latest_per_key(
            responses.filter(f"{key} IS NOT NULL").drop("landed"), [key], order_by
        )
        .join(target.selectExpr(key, "true AS known"), key, "left")
        .groupBy("logical_ts")
        .agg(
            F.count("known").alias("updated"),
            F.expr("count_if(known IS NULL)").alias("inserted"),
        )
    )
    return (
        totals.join(upsert_counts, "logical_ts", "left")
        .fillna(0)
        .selectExpr(
            "logical_ts",
            "landed",
            "landed - responses AS copies",
            "responses - sound AS rejected",
            "sound - updated - inserted AS superseded",
            "updated",
            "inserted",
        )
    )


def count_registration_date_changes(users: DataFrame, target: DataFrame) -> DataFrame:
    """Count existing users whose registration date would change by loading ``users``, per old and new date."""
    incoming = users.selectExpr(
        "login_uuid", *FETCH_ORDER, "to_date(logical_ts) AS to_date"
    )
    return (
        get_latest_per_key(incoming, ["login_uuid"], FETCH_ORDER)
        .join(
            target.selectExpr(
                "login_uuid", "to_date(login_registration_ts) AS from_date"
            ),
            "login_uuid",
        )
        .filter("from_date != to_date")
        .groupBy("from_date", "to_date")
        .agg(F.count("*").alias("moved"))
    )
