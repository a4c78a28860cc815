"""Fetch data from web services. Every attempt is landed raw before it is parsed or validated."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmill.functions import strict_json
from hourmill.functions.times import timestamp_literal
from hourmill.operators.intervals import LOAD_JOKES, LOAD_USERS, find_overdue_intervals
from hourmill.operators.marts import collect_distinct_days
from hourmill.operators.payloads import parse_jokes, parse_users, sound
from hourmill.schemas import (
    JOB_RUNS,
    JOB_SCHEDULES,
    JOKE_RESPONSES,
    USER_RESPONSES,
    TableSpec,
)
from hourmill.sources.inputs import get_input_path
from hourmill.sources.landing import write_landing, read_landing_for_days
from hourmill.sources.transport import Transport
from hourmill.sources.warehouse import Warehouse

MAX_REQUESTS_PER_INTERVAL = 1_000_000

_ID_STRIDE = 65_536


@dataclass(frozen=True)
class FetchPolicy:
    """Timeout and retry settings. Success means status 200 if ``check_status`` is set, otherwise any valid JSON."""

    check_status: bool
    timeout_ms: int | None = None
    retries: int = 1
    retry_delay_seconds: float = 0

    def __post_init__(self) -> None:
        if self.retries < 0 or (self.timeout_ms is not None and self.timeout_ms <= 0):
            raise ValueError(
                "retries must not be negative, and a time limit must be positive"
            )

    def judge(self, attempts: DataFrame) -> DataFrame:
        """Add an ``outcome`` column that classifies each landed attempt."""
        if self.check_status:
            outcome_expr = "IF(status_code = 200, 'ok', 'bad_status')"
        else:
            strict_json.allow_duplicate_json_keys(attempts.sparkSession)
            outcome_expr = f"IF({strict_json.is_json('body')}, 'ok', 'bad_json')"
        return strict_json.evaluate_once(
            attempts, "outcome", f"IF(status_code IS NULL, 'no_answer', {outcome_expr})"
        )


@dataclass(frozen=True)
class Service:
    """Configuration of a web service: its load job, response table, fetch policy and parser."""

    load_job: str
    responses: TableSpec
    policy: FetchPolicy
    parse: Callable[[DataFrame], DataFrame]


USER_POLICY = FetchPolicy(check_status=True, timeout_ms=5000)
JOKE_POLICY = FetchPolicy(check_status=False)
SERVICES = {
    "users": Service(LOAD_USERS, USER_RESPONSES, USER_POLICY, parse_users),
    "jokes": Service(LOAD_JOKES, JOKE_RESPONSES, JOKE_POLICY, parse_jokes),
}


def _with_response_ids(attempts: DataFrame) -> DataFrame:
    """Add ids that increase across batches: the current time in nanoseconds plus a nearly gapless offset per attempt."""
    bucket = F.pmod(F.xxhash64("request_id"), F.lit(_ID_STRIDE))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy("request_id"))
        .cast("long")
    )
    return attempts.withColumn(
        "response_id", time.time_ns() + row_number * _ID_STRIDE + bucket
    )


def fetch(
    requests: DataFrame, transport: Transport, policy: FetchPolicy, landing_path: str
) -> DataFrame:
    """Send ``requests`` (``request_id``, ``logical_ts``), append all attempts to ``landing_path`` and read them back.

    All first attempts are landed before any retry. Pending requests are derived from the landing folder,
    so a rerun resumes where the last run stopped and never repeats a landed attempt. To refetch, add a
    ``tries_before`` column to the requests: attempt numbers continue from it, and earlier attempts are ignored.
    """
    if "tries_before" not in requests.columns:
        requests = requests.withColumn("tries_before", F.lit(0))
    spark = requests.sparkSession
    days = collect_distinct_days(requests, "logical_ts")
    skip_condition = "request_id = asked AND (landed_try >= try_number OR (outcome = 'ok' AND landed_try > tries_before))"
    for attempt in range(1, policy.retries + 2):
        landed = policy.judge(read_landing_for_days(spark, landing_path, days))
        previous_attempts = landed.selectExpr(
            "request_id AS asked", "try_number AS landed_try", "outcome"
        )
        next_attempts = requests.withColumn(
            "try_number", F.col("tries_before") + attempt
        )
        pending = next_attempts.join(
            previous_attempts, F.expr(skip_condition), "left_anti"
        )
        if attempt > 1 and policy.retry_delay_seconds and not pending.isEmpty():
            time.sleep(policy.retry_delay_seconds)
        write_landing(
            transport(_with_response_ids(pending), policy.timeout_ms), landing_path
        )
    return read_landing_for_days(spark, landing_path, days)


def get_final_attempts(attempts: DataFrame, policy: FetchPolicy) -> DataFrame:
    """Return each request's successful attempt, or else its last allowed one. Assumes a completed initial fetch."""
    max_attempts = policy.retries + 1
    return (
        policy.judge(attempts)
        .filter(
            f"try_number = {max_attempts} OR (outcome = 'ok' AND try_number < {max_attempts})"
        )
        .selectExpr(
            "request_id",
            "logical_ts",
            "try_number AS tries",
            "outcome",
            "status_code",
            "IF(outcome = 'ok', body, NULL) AS body",
        )
    )


def first_request_id(logical_ts: str) -> Column:
    """Derive an interval's first request id from its timestamp, so that ids are stable across reruns."""
    epoch_seconds = (F.col(logical_ts) - timestamp_literal(datetime(1970, 1, 1))).cast(
        "bigint"
    )
    return epoch_seconds * MAX_REQUESTS_PER_INTERVAL


def build_due_requests(
    warehouse: Warehouse, service: Service, now: datetime, per_interval: int = 1
) -> DataFrame:
    """Build requests for every interval of the service's load job that is due at ``now``."""
    if not 1 <= per_interval <= MAX_REQUESTS_PER_INTERVAL:
        raise ValueError(
            f"an interval takes between 1 and {MAX_REQUESTS_PER_INTERVAL} requests"
        )
    schedule = warehouse.read(JOB_SCHEDULES).filter(
        F.col("job_name") == service.load_job
    )
    first_id = first_request_id("logical_ts")
    return find_overdue_intervals(schedule, warehouse.read(JOB_RUNS), now).select(
        F.explode(F.sequence(first_id, first_id + (per_interval - 1))).alias(
            "request_id"
        ),
        "logical_ts",
    )


def _find_unfulfilled_requests(
    requests: DataFrame, service: Service, landing_path: str
) -> DataFrame:
    """Return requests that have no valid landed response, with their previous attempt count as ``tries_before``."""
    landed = read_landing_for_days(
        requests.sparkSession,
        landing_path,
        collect_distinct_days(requests, "logical_ts"),
    )
    valid_responses = sound(service.parse(landed)).selectExpr(
        "response_id", "true AS usable"
    )
    attempts_by_request = landed.join(valid_responses, "response_id", "left").groupBy(
        "request_id"
    )
    history = attempts_by_request.agg(
        F.max("try_number").alias("tries_before"), F.bool_or("usable").alias("usable")
    )
    return (
        requests.join(history, "request_id", "left")
        .filter("usable IS NULL")
        .drop("usable")
        .fillna(0, "tries_before")
    )


def fetch_due(
    warehouse: Warehouse,
    service: Service,
    transport: Transport,
    landing_dir: str,
    now: datetime,
    per_interval: int = 1,
    again: bool = False,
) -> None:
    """Fetch responses for every interval of the service's load job that is due at ``now``.

    If ``again`` is set, resend requests that exhausted their retries or returned an invalid body.
    """
    requests = build_due_requests(warehouse, service, now, per_interval)
    landing_path = get_input_path(landing_dir, service.responses)
    fetch(
        (
            _find_unfulfilled_requests(requests, service, landing_path)
            if again
            else requests
        ),
        transport,
        service.policy,
        landing_path,
    )
