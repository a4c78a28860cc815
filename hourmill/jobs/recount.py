"""Update the registration table while keeping the count mart accurate, including for days that lose users."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.functions.times import is_on_dates
from hourmill.jobs.loads import screened_users
from hourmill.jobs.marts import read_registrations
from hourmill.jobs.run_log import recorded_on_success
from hourmill.operators.audits import find_days_with_late_data
from hourmill.operators.intervals import COUNT_USERS, LOAD_USERS, get_successful_runs
from hourmill.operators.marts import (
    compute_daily_counts,
    with_registration_date,
    collect_distinct_days,
)
from hourmill.operators.merge import get_latest_per_key, select_matching
from hourmill.operators.payloads import FETCH_ORDER, sound
from hourmill.schemas import (
    DATE,
    JOB_RUNS,
    REGISTRATIONS,
    USERS_COUNT,
    TableSpec,
    columns,
)
from hourmill.sources.warehouse import Warehouse

DAYS_TO_RECOUNT = TableSpec(
    "days_to_recount",
    columns(registration_date=DATE),
    ("registration_date",),
    single_file=True,
)


def upsert_and_recount(warehouse: Warehouse, users: DataFrame, run: str) -> list[date]:
    """Upsert users with unique keys, then recount and return the affected days. A day left empty is set to zero.

    The merge overwrites users' previous registration dates, so the affected days are queued first and
    dequeued last. If a run fails in between, the next one picks them up.
    """
    registrations = warehouse.table(REGISTRATIONS)
    recount_queue = warehouse.table(DAYS_TO_RECOUNT)
    with warehouse.staged(REGISTRATIONS.name, run, users) as batch:
        replaced = select_matching(registrations.read(), batch, REGISTRATIONS.key)
        timestamps = batch.select("login_registration_ts").union(
            replaced.select("login_registration_ts")
        )
        queue_version = recount_queue.append(
            with_registration_date(timestamps).select("registration_date").distinct()
        )
        registrations.upsert(batch)

    affected_days = recount_queue.scan(queue_version)
    days = collect_distinct_days(affected_days, "registration_date")
    counts = (
        compute_daily_counts(read_registrations(warehouse, days))
        .union(affected_days.withColumn("cnt", F.lit(0)))
        .groupBy("registration_date")
        .agg(F.max("cnt").alias("cnt"))
    )
    with warehouse.staged(USERS_COUNT.name, run, counts) as batch:
        warehouse.table(USERS_COUNT).upsert(batch)
    recount_queue.commit(lambda txn: txn.unlist(queue_version.files))
    return days


def reload_late_days(
    warehouse: Warehouse, responses: DataFrame, run: str = "late"
) -> list[date]:
    """Load responses that arrived after their day was last counted, and recount without a reload request.

    Returns those days. Each is logged as a rerun of its last counted hour, but only at the end, so that it
    is not flagged as late again.
    """
    runs = warehouse.read(JOB_RUNS)
    with warehouse.staged(
        "late_days", run, find_days_with_late_data(responses, runs)
    ) as late_days:
        if not (days := collect_distinct_days(late_days, "registration_date")):
            return []
        is_late = F.expr(
            "to_date(logical_ts) = registration_date AND fetched_ts > counted_ts"
        )
        # One row per calendar day, so always small enough to broadcast.
        late_responses = responses.join(F.broadcast(late_days), is_late, "left_semi")
        count_runs = get_successful_runs(runs, COUNT_USERS).filter(
            is_on_dates("logical_ts", days)
        )
        last_hours = count_runs.groupBy(F.to_date("logical_ts")).agg(
            F.max("logical_ts").alias("logical_ts")
        )
        with (
            recorded_on_success(warehouse, COUNT_USERS, last_hours),
            screened_users(warehouse, late_responses, run) as parsed,
            recorded_on_success(warehouse, LOAD_USERS, sound(parsed)),
        ):
            warehouse.table(DAYS_TO_RECOUNT).append(late_days)
            upsert_and_recount(
                warehouse,
                get_latest_per_key(sound(parsed), REGISTRATIONS.key, FETCH_ORDER),
                run,
            )
    return days
