"""Backfill all intervals without a successful run in a single job, instead of one run per interval.

An interval is marked complete once data has been loaded for it. Intervals with no valid responses
remain unfinished, so that late-arriving responses can still be loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.functions.times import timestamp_literal
from hourmill.jobs.loads import (
    get_latest_jokes,
    screened_jokes,
    screened_users,
    upsert_users,
)
from hourmill.jobs.run_log import recorded_on_success
from hourmill.operators.audits import hourly_reconciliation
from hourmill.operators.intervals import (
    LOAD_JOKES,
    LOAD_USERS,
    Span,
    find_unfinished_intervals,
)
from hourmill.operators.marts import collect_distinct_days
from hourmill.operators.merge import select_matching
from hourmill.operators.payloads import FETCH_ORDER, sound
from hourmill.schemas import JOB_RUNS, JOKES
from hourmill.sources.landing import prune_to_days
from hourmill.sources.warehouse import Warehouse

BACKFILL_ORDER = ("logical_ts", *FETCH_ORDER)
"""Intervals are backfilled oldest first, so the latest interval takes precedence."""

MAX_BROADCAST_INTERVALS = 1_000_000


def _find_missing_intervals(
    warehouse: Warehouse, job_name: str, span: Span
) -> DataFrame:
    return find_unfinished_intervals(
        span.starts(warehouse.spark), warehouse.read(JOB_RUNS), job_name
    )


def _filter_responses_by_interval(
    responses: DataFrame, intervals: DataFrame, span: Span
) -> DataFrame:
    """Filter responses to ``intervals``, which are broadcast to avoid shuffling bodies unless the span is too large.

    Sources partitioned by ``logical_date``, such as the landing folder and the archive, are pruned to the matching days.
    """
    if "logical_date" in responses.columns:
        responses = prune_to_days(
            responses, collect_distinct_days(intervals, "logical_ts")
        )
    in_span = F.col("logical_ts").between(
        timestamp_literal(span.start), timestamp_literal(span.end)
    )
    interval_keys = (
        F.broadcast(intervals) if len(span) <= MAX_BROADCAST_INTERVALS else intervals
    )
    return select_matching(responses.filter(in_span), interval_keys, ["logical_ts"])


def backfill_users(
    warehouse: Warehouse, responses: DataFrame, span: Span, run: str = "backfill"
) -> None:
    """Load user responses for every unfinished interval in ``span``."""
    pending_responses = _filter_responses_by_interval(
        responses, _find_missing_intervals(warehouse, LOAD_USERS, span), span
    )
    with screened_users(warehouse, pending_responses, run) as parsed:
        upsert_users(warehouse, sound(parsed), run, BACKFILL_ORDER)


def backfill_jokes(
    warehouse: Warehouse, responses: DataFrame, span: Span, run: str = "backfill"
) -> DataFrame:
    """Load joke responses for every unfinished interval in ``span`` and return row counts per interval."""
    table = warehouse.table(JOKES)
    missing_intervals = _find_missing_intervals(warehouse, LOAD_JOKES, span)
    with screened_jokes(
        warehouse,
        _filter_responses_by_interval(responses, missing_intervals, span),
        run,
    ) as parsed:
        reconciliation = hourly_reconciliation(
            parsed, table.read(), "id", BACKFILL_ORDER
        )
        with recorded_on_success(warehouse, LOAD_JOKES, sound(parsed)):
            table.upsert(get_latest_jokes(parsed, BACKFILL_ORDER))
    metrics = reconciliation.selectExpr(
        "logical_ts",
        "landed - copies AS responses",
        "landed - copies - rejected AS sound",
        "inserted",
        "updated AS replaced",
    )
    return missing_intervals.join(metrics, "logical_ts", "left").fillna(0)
