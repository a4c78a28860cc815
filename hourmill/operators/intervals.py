"""Query the run log for missing, ready and stale intervals.

These queries are joins over the log. Scheduling and launching jobs is left to the orchestrator.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.functions.times import hours, timestamp_literal
from hourmill.schemas import JOB_RUNS

# Job names as recorded in the run log.
LOAD_USERS = "load_users"
LOAD_JOKES = "load_jokes"
COUNT_USERS = "count_users"
FILL_MART = "fill_mart"

_INTERVAL_KEY = ["job_name", "logical_ts"]

_ANCESTORS_SQL = """
WITH RECURSIVE walk(job_name, cause_job, depth, visited) MAX RECURSION LEVEL 100000 AS (
    SELECT job_name, upstream_job, 1, array(job_name, upstream_job)
    FROM {schedules}
    WHERE upstream_job != job_name
    UNION ALL
    SELECT walk.job_name, above.upstream_job, depth + 1, array_append(visited, above.upstream_job)
    FROM walk JOIN {schedules} AS above ON above.job_name = walk.cause_job
    WHERE NOT array_contains(visited, above.upstream_job)
)
SELECT job_name, cause_job, depth FROM walk
"""


@dataclass(frozen=True)
class Span:
    """Consecutive intervals of ``step_hours`` hours whose start times fall in ``[start, end)``."""

    start: datetime
    end: datetime
    step_hours: int = 1

    def __post_init__(self) -> None:
        if self.step_hours < 1 or self.end < self.start:
            raise ValueError(
                "a span needs a positive step and must not end before it starts"
            )

    def __len__(self) -> int:
        return math.ceil((self.end - self.start) / timedelta(hours=self.step_hours))

    def starts(self, spark: SparkSession) -> DataFrame:
        """Return one row per interval, with its start time as ``logical_ts``."""
        offset = hours(F.col("id") * self.step_hours)
        return spark.range(len(self)).select(
            (timestamp_literal(self.start) + offset).alias("logical_ts")
        )


def get_successful_runs(runs: DataFrame, job: str | None = None) -> DataFrame:
    """Return successful attempts, optionally for one job. A success completes an interval even if later runs fail."""
    succeeded = runs.filter("run_state = 'success'")
    return succeeded.filter(F.col("job_name") == job) if job else succeeded


def find_unfinished_intervals(
    intervals: DataFrame, runs: DataFrame, job: str
) -> DataFrame:
    """Find the ``intervals`` for which ``job`` has no successful run."""
    return intervals.join(
        get_successful_runs(runs, job).select("logical_ts"), "logical_ts", "left_anti"
    )


def find_unblocked_intervals(
    runs: DataFrame, job: str, upstream_job: str, include_stale: bool
) -> DataFrame:
    """Find intervals that ``upstream_job`` has completed but ``job`` has not.

    With ``include_stale``, also return those where ``upstream_job`` succeeded more recently than ``job``.
    """
    job_end, upstream_end = (
        F.max(F.when(F.col("job_name") == name, F.struct("ended_ts")))
        for name in (job, upstream_job)
    )
    is_due = upstream_end.isNotNull() & (
        job_end.isNull() | (F.lit(include_stale) & (job_end < upstream_end))
    )
    return (
        get_successful_runs(runs)
        .groupBy("logical_ts")
        .agg(is_due.alias("due"))
        .filter("due")
        .drop("due")
    )


def find_overdue_intervals(
    schedules: DataFrame, runs: DataFrame, now: datetime
) -> DataFrame:
    """Find scheduled intervals that ended by ``now`` and have no successful run, with their attempt counts.

    For jobs with catchup disabled, only the latest interval is considered.
    """
    due_intervals = (
        schedules.filter("step_hours > 0")
        .withColumn(
            "elapsed_seconds",
            (timestamp_literal(now) - F.col("start_ts")).cast("bigint"),
        )
        .selectExpr("*", "elapsed_seconds div nullif(step_hours * 3600L, 0) AS ended")
        .filter("ended > 0")
        .selectExpr(
            "*", "explode(sequence(IF(catchup, 0, ended - 1), ended - 1)) AS number"
        )
        .select(
            "job_name",
            (F.col("start_ts") + hours(F.expr("number * step_hours"))).alias(
                "logical_ts"
            ),
            (F.col("start_ts") + hours(F.expr("(number + 1) * step_hours"))).alias(
                "interval_end"
            ),
        )
    )
    attempts = runs.groupBy(*_INTERVAL_KEY).agg(
        F.count("*").alias("tries"),
        F.expr("bool_or(run_state = 'success')").alias("settled"),
    )
    return (
        due_intervals.join(attempts, _INTERVAL_KEY, "left")
        .filter("settled IS NOT TRUE")
        .drop("settled")
        .fillna({"tries": 0})
    )


def find_ready_intervals(schedules: DataFrame, runs: DataFrame) -> DataFrame:
    """Find the intervals each downstream job is ready to run, with the time they became ready."""
    completed = (
        get_successful_runs(runs)
        .groupBy(*_INTERVAL_KEY)
        .agg(F.min("ended_ts").alias("ready_ts"))
    )
    return (
        schedules.select("job_name", "upstream_job")
        .join(completed.withColumnRenamed("job_name", "upstream_job"), "upstream_job")
        .join(completed.select(*_INTERVAL_KEY), _INTERVAL_KEY, "left_anti")
        .select(*_INTERVAL_KEY, "upstream_job", "ready_ts")
    )


def find_stale_runs(schedules: DataFrame, runs: DataFrame) -> DataFrame:
    """Find runs that finished before one of their upstream jobs did, reporting the nearest such job as the cause."""
    ancestors = schedules.sparkSession.sql(_ANCESTORS_SQL, schedules=schedules)
    completed = (
        get_successful_runs(runs)
        .groupBy(*_INTERVAL_KEY)
        .agg(F.max("ended_ts").alias("finished_ts"))
    )
    return (
        completed.join(ancestors, "job_name")
        .join(
            completed.toDF("cause_job", "logical_ts", "cause_ts"),
            ["cause_job", "logical_ts"],
        )
        .filter("finished_ts < cause_ts")
        .groupBy(*_INTERVAL_KEY, "finished_ts")
        .agg(
            F.min_by("cause_job", "depth").alias("cause_job"),
            F.min("depth").alias("depth"),
        )
    )


def build_success_entries(
    intervals: DataFrame,
    runs: DataFrame,
    job: str,
    started_ts: datetime,
    ended_ts: datetime,
) -> DataFrame:
    """Build run log entries that mark ``job`` as successful for the given ``intervals``.

    Their end time is later than that of every logged run, which preserves run order despite clock skew.
    """
    min_ended_ts = runs.selectExpr("max(ended_ts) + INTERVAL 1 MICROSECOND").scalar()
    attempts = (
        runs.filter(F.col("job_name") == job)
        .groupBy("logical_ts")
        .agg(F.max("try_number").alias("tries"))
    )
    entries = intervals.join(attempts, "logical_ts", "left").withColumns(
        {
            "job_name": F.lit(job),
            "try_number": F.expr("coalesce(tries, 0) + 1"),
            "run_state": F.lit("success"),
            "started_ts": timestamp_literal(started_ts),
            "ended_ts": F.greatest(timestamp_literal(ended_ts), min_ended_ts),
        }
    )
    return entries.withColumn(
        "run_id", F.xxhash64(*_INTERVAL_KEY, "try_number")
    ).select(*JOB_RUNS.schema.names)
