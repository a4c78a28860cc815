"""Load users in chunks, in any order, so that an interrupted load can be resumed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hourmill.jobs.loads import screened_users
from hourmill.jobs.run_log import recorded_on_success
from hourmill.operators.intervals import LOAD_USERS
from hourmill.operators.merge import get_latest_per_key, drop_stale_updates
from hourmill.operators.payloads import FETCH_ORDER, sound
from hourmill.schemas import (
    LONG,
    REGISTRATIONS,
    TEXT,
    TIME,
    TableSpec,
    partition_by_day,
    columns,
)
from hourmill.sources.table import Transaction
from hourmill.sources.versions import CommitMarker
from hourmill.sources.warehouse import Warehouse

PROVENANCE_COLUMNS = columns(fetched_ts=TIME, response_id=LONG)
"""The source response of a stored row. Null for rows of unknown origin, which any response overwrites."""

MERGED_RESPONSES = TableSpec(
    "merged_responses",
    columns(response_id=LONG, fetched_ts=TIME, login_uuid=TEXT),
    ("response_id", "fetched_ts"),
    partition_by_day("fetched_ts"),
)


def upsert_if_newer(
    warehouse: Warehouse, users: DataFrame, run: str, marker: CommitMarker
) -> None:
    """Upsert users unless the stored row came from a later response, so that load order doesn't matter."""
    table = warehouse.table(REGISTRATIONS).add_columns(PROVENANCE_COLUMNS)
    latest_users = get_latest_per_key(users, REGISTRATIONS.key, FETCH_ORDER)

    def upsert(txn: Transaction) -> None:
        # Before staging, latest_users is still partitioned by key, so it joins the stored rows without another shuffle.
        updates = drop_stale_updates(
            txn.rows(), latest_users, REGISTRATIONS.key, FETCH_ORDER
        )
        with warehouse.staged(REGISTRATIONS.name, run, updates) as batch:
            txn.upsert(batch)

    with recorded_on_success(warehouse, LOAD_USERS, users):
        table.commit(upsert, marker)


def load_chunks(
    warehouse: Warehouse, chunks: Sequence[DataFrame], load_name: str
) -> None:
    """Load the chunks not yet completed by an earlier run with the same ``load_name``.

    A chunk is recorded only after it is merged, and the table tracks the last chunk it committed. Each
    response is therefore applied exactly once, wherever a run is interrupted.
    """
    merge_log = warehouse.table(MERGED_RESPONSES)
    for chunk_index, responses in enumerate(chunks):
        marker = CommitMarker(load_name, chunk_index)
        if merge_log.version().includes(marker):
            continue
        with screened_users(warehouse, responses, load_name) as parsed:
            users = sound(parsed)
            upsert_if_newer(warehouse, users, load_name, marker)
            merge_log.insert_missing(
                users.select(*MERGED_RESPONSES.schema.names).distinct(), marker
            )
