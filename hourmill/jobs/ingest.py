"""Fetch and load users, tracking runs per request so that failures can be retried on demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.jobs.fetch import USER_POLICY, FetchPolicy, fetch
from hourmill.jobs.loads import screened_users, upsert_users
from hourmill.operators.payloads import sound
from hourmill.schemas import INT, LONG, TEXT, TIME, TableSpec, partition_by_day, columns
from hourmill.sources.transport import Transport
from hourmill.sources.warehouse import Warehouse

LOADED = "loaded"

REQUEST_RUNS = TableSpec(
    "request_runs",
    columns(
        request_id=LONG,
        logical_ts=TIME,
        runs=INT,
        tries=INT,
        outcome=TEXT,
        login_uuid=TEXT,
    ),
    ("request_id", "logical_ts"),
    partition_by_day("logical_ts"),
)
"""Per-request state: run and attempt counts, the outcome of the last attempt, and the user it loaded."""


def _get_last_attempts(
    landed: DataFrame, requests: DataFrame, policy: FetchPolicy
) -> DataFrame:
    """Return each request's final attempt in this run: the successful one, or else the last allowed one.

    An id-only scan finds the highest response id from other runs. Successful responses above it belong to this
    run, so their bodies bypass the join. Since ids increase across batches, that usually covers all of them.
    """
    run_requests = requests.selectExpr(
        "request_id AS asked_id", "logical_ts AS asked_ts", "tries_before"
    )
    in_current_run = F.expr(
        "request_id = asked_id AND logical_ts = asked_ts AND try_number > tries_before"
    )
    id_bounds = (
        "min(response_id) FILTER (WHERE asked_id IS NOT NULL)",
        "max(response_id) FILTER (WHERE asked_id IS NULL)",
    )
    (min_tries_before,) = requests.agg(F.min("tries_before")).first()
    candidates = landed.filter(F.col("try_number") > min_tries_before)
    min_current_id, max_other_id = (
        candidates.join(run_requests, in_current_run, "left")
        .selectExpr(*id_bounds)
        .first()
    )

    attempts = policy.judge(candidates.filter(F.col("response_id") >= min_current_id))
    is_success = F.col("outcome") == "ok"
    can_skip_join = (
        is_success
        if max_other_id is None
        else is_success & (F.col("response_id") > max_other_id)
    )
    is_final = is_success | (
        F.col("try_number") - F.col("tries_before") == policy.retries + 1
    )
    return attempts.filter(can_skip_join).union(
        attempts.filter(~can_skip_join).join(
            run_requests, in_current_run & is_final, "left_semi"
        )
    )


def _run_requests(
    warehouse: Warehouse,
    pending: DataFrame,
    transport: Transport,
    landing_path: str,
    policy: FetchPolicy,
) -> None:
    """Fetch and load pending requests. If interrupted before their state is saved, a rerun reuses the landed attempts."""
    with warehouse.staged(REQUEST_RUNS.name, "ingest", pending) as requests:
        if requests.isEmpty():
            return
        last_attempts = _get_last_attempts(
            fetch(requests, transport, policy, landing_path), requests, policy
        )
        with screened_users(
            warehouse, last_attempts, "ingest", carried=("request_id", "try_number")
        ) as parsed:
            upsert_users(
                warehouse,
                sound(parsed).drop("try_number"),
                "ingest",
                ("logical_ts", "request_id"),
            )
            run_counts = requests.selectExpr(*REQUEST_RUNS.key, "runs + 1 AS runs")
            results = parsed.withColumnRenamed("try_number", "tries").join(
                run_counts, list(REQUEST_RUNS.key)
            )
            outcome_expr = f"""CASE WHEN reason IS NULL THEN '{LOADED}'
                WHEN reason IN ('no_answer', 'bad_status') THEN reason ELSE 'bad_body' END"""
            outcome_columns = {
                "outcome": F.expr(outcome_expr),
                "login_uuid": F.expr("IF(reason IS NULL, login_uuid, NULL)"),
            }
            warehouse.table(REQUEST_RUNS).upsert(results.withColumns(outcome_columns))


def ingest_users(
    warehouse: Warehouse,
    requests: DataFrame,
    transport: Transport,
    landing_path: str,
    policy: FetchPolicy = USER_POLICY,
) -> None:
    """Fetch and load the ``requests`` that have never run. For duplicate users, the latest hour takes precedence."""
    new_requests = warehouse.table(REQUEST_RUNS).draft().lacking(requests)
    _run_requests(
        warehouse,
        new_requests.selectExpr(*REQUEST_RUNS.key, "0 AS runs", "0 AS tries_before"),
        transport,
        landing_path,
        policy,
    )


def rerun_failed(
    warehouse: Warehouse,
    transport: Transport,
    landing_path: str,
    policy: FetchPolicy = USER_POLICY,
) -> None:
    """Retry all failed requests, including those that returned an invalid body, and load the new responses."""
    failed_requests = warehouse.read(REQUEST_RUNS).filter(F.col("outcome") != LOADED)
    _run_requests(
        warehouse,
        failed_requests.selectExpr(*REQUEST_RUNS.key, "runs", "tries AS tries_before"),
        transport,
        landing_path,
        policy,
    )
