"""Merge multiple pending batches of typed rows into the registration table in a single job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from hourmill.jobs.recount import upsert_and_recount
from hourmill.operators.batches import EXECUTION_ORDER, validate_batches
from hourmill.operators.merge import get_latest_per_key
from hourmill.schemas import BATCH_QUARANTINE, REGISTRATIONS
from hourmill.sources.versions import Version
from hourmill.sources.warehouse import Warehouse


def validate_and_quarantine_batches(
    warehouse: Warehouse, batches: DataFrame
) -> DataFrame:
    """Validate each batch's key, quarantine all rows of the batches that fail, and return the accepted rows."""
    accepted, rejected = validate_batches(batches)
    warehouse.table(BATCH_QUARANTINE).insert_missing(rejected)
    return accepted


def get_last_executed_rows(accepted: DataFrame) -> DataFrame:
    """Return the row that a serial merge would apply last for each user."""
    return get_latest_per_key(accepted, REGISTRATIONS.key, EXECUTION_ORDER)


def replay(warehouse: Warehouse, accepted: DataFrame, run: str = "replay") -> Version:
    """Commit a single upsert equivalent to applying the batches in execution order."""
    with warehouse.staged(
        REGISTRATIONS.name, run, get_last_executed_rows(accepted)
    ) as batch:
        return warehouse.table(REGISTRATIONS).upsert(batch)


def merge_newest(
    warehouse: Warehouse, accepted: DataFrame, run: str = "replay"
) -> Version:
    """Keep each user's latest registration, so that a late run for an old hour cannot overwrite it."""
    latest_users = get_latest_per_key(
        accepted, REGISTRATIONS.key, ["login_registration_ts", *EXECUTION_ORDER]
    )
    with warehouse.staged(REGISTRATIONS.name, run, latest_users) as batch:
        return warehouse.table(REGISTRATIONS).upsert_newer(
            batch, ["login_registration_ts"]
        )


def replay_and_recount(
    warehouse: Warehouse, accepted: DataFrame, run: str = "replay"
) -> list[date]:
    """Replay batches, then recount and return the affected days. A day left empty is set to zero."""
    return upsert_and_recount(warehouse, get_last_executed_rows(accepted), run)
