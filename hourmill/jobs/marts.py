"""Keep the detail and count marts in sync with the registration table."""

from __future__ import annotations

import logging
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from hourmill.functions.times import is_on_dates
from hourmill.jobs.loads import screened_users, upsert_users
from hourmill.jobs.run_log import recorded_on_success
from hourmill.operators.intervals import (
    COUNT_USERS,
    FILL_MART,
    LOAD_USERS,
    find_unblocked_intervals,
)
from hourmill.operators.keys import validate_primary_key
from hourmill.operators.marts import (
    compute_daily_counts,
    build_detail_rows,
    collect_distinct_days,
    with_requested_day,
)
from hourmill.operators.merge import differing
from hourmill.operators.payloads import sound
from hourmill.schemas import (
    JOB_RUNS,
    REFUSED_RELOADS,
    REGISTRATIONS,
    USERS_COUNT,
    USERS_MART,
)
from hourmill.sources.table import Transaction
from hourmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def read_registrations(
    warehouse: Warehouse, days: Collection[date] | None
) -> DataFrame:
    """Read the registrations for ``days``, scanning only those partitions. ``None`` reads all days."""
    table = warehouse.table(REGISTRATIONS)
    if days is None:
        return table.read()
    return table.read([day.isoformat() for day in days]).filter(
        is_on_dates("login_registration_ts", days)
    )


def refresh_detail(
    warehouse: Warehouse, days: Collection[date] | None, run: str = "refresh"
) -> None:
    """Upsert the detail mart rows for users registered on ``days``, leaving other rows unchanged.

    Rows that are already up to date are skipped, so an hourly refresh writes only that hour's rows.
    """
    mart = warehouse.table(USERS_MART)
    current = mart.read(None if days is None else [day.isoformat() for day in days])
    changed = differing(
        current, build_detail_rows(read_registrations(warehouse, days)), USERS_MART.key
    )
    with warehouse.staged(USERS_MART.name, run, changed) as batch:
        mart.delete_insert(batch)


def refresh_counts(
    warehouse: Warehouse, days: Collection[date] | None, run: str = "refresh"
) -> None:
    """Recompute the counts for ``days``. A day with no users produces no row, so it keeps its previous count."""
    with warehouse.staged(
        USERS_COUNT.name, run, compute_daily_counts(read_registrations(warehouse, days))
    ) as batch:
        warehouse.table(USERS_COUNT).upsert(batch)


def refresh_marts(
    warehouse: Warehouse, days: Collection[date] | None, run: str = "refresh"
) -> None:
    """Refresh ``days`` in both marts."""
    refresh_detail(warehouse, days, run)
    refresh_counts(warehouse, days, run)


def refresh_ready_intervals(
    warehouse: Warehouse, job: str, after_reloads: bool = True
) -> DataFrame:
    """Run a mart's ``job`` for every pending hour that the user load has completed, and return those hours.

    With ``after_reloads``, hours that were reloaded since the job last completed them are reprocessed.
    """
    refresh = {FILL_MART: refresh_detail, COUNT_USERS: refresh_counts}[job]
    ready_intervals = find_unblocked_intervals(
        warehouse.read(JOB_RUNS), job, LOAD_USERS, after_reloads
    )
    if days := collect_distinct_days(ready_intervals, "logical_ts"):
        with recorded_on_success(warehouse, job, ready_intervals, LOAD_USERS):
            refresh(warehouse, days, job)
    return ready_intervals


def refresh_concurrently(
    warehouse: Warehouse, days: Collection[date], max_runs: int = 3
) -> None:
    """Refresh both marts with one run per day, up to ``max_runs`` at a time, each with its own staging."""

    def refresh_day(day: date) -> None:
        refresh_marts(warehouse, [day], f"{day:%Y%m%d}")

    with ThreadPoolExecutor(max_runs) as pool:
        futures = [
            pool.submit(inheritable_thread_target(warehouse.spark)(refresh_day), day)
            for day in set(days)
        ]
    for future in futures:
        future.result()


def reload_counts(warehouse: Warehouse, requests: DataFrame) -> list[date]:
    """Recount the days requested by operators and return those for which a count was written.

    Requests without a valid date are written to the refused reloads table.
    """
    parsed_requests = with_requested_day(requests)
    requests_per_day = dict(parsed_requests.groupBy("day").count().collect())
    if invalid_count := requests_per_day.pop(None, 0):
        warehouse.table(REFUSED_RELOADS).insert_missing(
            parsed_requests.filter("day IS NULL")
        )
        log.warning(
            "%d reload requests name no real date; see the table %s",
            invalid_count,
            REFUSED_RELOADS.name,
        )
    counts = compute_daily_counts(read_registrations(warehouse, list(requests_per_day)))
    with warehouse.staged(USERS_COUNT.name, "reload", counts) as batch:
        warehouse.table(USERS_COUNT).upsert(batch)
        return collect_distinct_days(batch, "registration_date")


def rebuild_detail(warehouse: Warehouse) -> None:
    """Overwrite the entire detail mart, validating the primary key before the new files are visible to readers."""

    def rebuild(txn: Transaction) -> None:
        txn.clear().insert(build_detail_rows(warehouse.read(REGISTRATIONS)))
        validate_primary_key(txn.rows(), USERS_MART)

    warehouse.table(USERS_MART).commit(rebuild)


def rebuild_counts(warehouse: Warehouse) -> None:
    """Overwrite the entire count mart."""
    warehouse.table(USERS_COUNT).overwrite(
        compute_daily_counts(warehouse.read(REGISTRATIONS))
    )


def load_and_refresh(
    warehouse: Warehouse, responses: DataFrame, run: str = "load"
) -> None:
    """Load user responses and, only if the load succeeds, refresh their days in both marts."""
    with screened_users(warehouse, responses, run) as parsed:
        users = sound(parsed)
        upsert_users(warehouse, users, run)
        days = collect_distinct_days(users, "logical_ts")
    refresh_marts(warehouse, days, run)
