"""Record completed intervals in the warehouse's run log."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from hourmill.operators.intervals import (
    build_success_entries,
    find_unfinished_intervals,
)
from hourmill.operators.merge import delete_matching
from hourmill.schemas import JOB_RUNS
from hourmill.sources.table import Transaction
from hourmill.sources.warehouse import Warehouse


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


@contextmanager
def recorded_on_success(
    warehouse: Warehouse,
    job: str,
    intervals: DataFrame,
    upstream_job: str | None = None,
) -> Iterator[None]:
    """Log the ``logical_ts`` values of ``intervals`` as completed by ``job`` if the block exits without error.

    Intervals that ``upstream_job`` completed again while the block ran are not logged, so they remain pending.
    """
    table = warehouse.table(JOB_RUNS)
    started_at = utc_now()
    start_version = table.version()
    yield

    def record_success(txn: Transaction) -> None:
        completed = intervals.select("logical_ts").distinct()
        runs = txn.rows()
        if upstream_job and txn.state.number != start_version.number:
            completed = find_unfinished_intervals(
                completed,
                delete_matching(runs, table.scan(start_version), JOB_RUNS.key),
                upstream_job,
            )
        txn.insert(build_success_entries(completed, runs, job, started_at, utc_now()))

    table.commit(record_success)
