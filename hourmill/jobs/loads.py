"""Load landed responses into the registration and joke tables.

A successful load records its hours in the run log, which unblocks mart refreshes and determines what is left to fetch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from hourmill.jobs.run_log import recorded_on_success
from hourmill.operators.intervals import LOAD_JOKES, LOAD_USERS
from hourmill.operators.keys import validate_primary_key
from hourmill.operators.merge import get_latest_per_key
from hourmill.operators.payloads import (
    FETCH_ORDER,
    parse_jokes,
    parse_users,
    sound,
    unsound,
)
from hourmill.schemas import (
    JOKE_QUARANTINE,
    JOKES,
    REGISTRATIONS,
    TEXT,
    USER_QUARANTINE,
    columns,
)
from hourmill.sources.folders import checkpoint_to_shared_folder
from hourmill.sources.warehouse import Warehouse


@contextmanager
def screened_users(
    warehouse: Warehouse,
    responses: DataFrame,
    run: str,
    optional_members: Sequence[str] = (),
    carried: Sequence[str] = (),
) -> Iterator[DataFrame]:
    """Parse user responses, stage them to avoid reparsing, and quarantine invalid records."""
    with warehouse.staged(
        "parsed_users", run, parse_users(responses, optional_members, carried)
    ) as parsed:
        warehouse.table(USER_QUARANTINE).insert_missing(unsound(parsed))
        yield parsed


@contextmanager
def screened_jokes(
    warehouse: Warehouse, responses: DataFrame, run: str
) -> Iterator[DataFrame]:
    """Parse and stage joke responses, and quarantine invalid records."""
    with warehouse.staged("parsed_jokes", run, parse_jokes(responses)) as parsed:
        warehouse.table(JOKE_QUARANTINE).insert_missing(unsound(parsed))
        yield parsed


def upsert_users(
    warehouse: Warehouse,
    users: DataFrame,
    run: str,
    order_by: Sequence[str] = FETCH_ORDER,
) -> None:
    """Stage each user's latest row by ``order_by``, validate the primary key, upsert, then mark the hours as loaded."""
    with (
        recorded_on_success(warehouse, LOAD_USERS, users),
        warehouse.staged(
            REGISTRATIONS.name,
            run,
            get_latest_per_key(users, REGISTRATIONS.key, order_by),
        ) as batch,
    ):
        validate_primary_key(batch, REGISTRATIONS)
        warehouse.table(REGISTRATIONS).upsert(batch)


def load_users(
    warehouse: Warehouse,
    responses: DataFrame,
    run: str = "load",
    optional_members: Sequence[str] = (),
) -> None:
    """Upsert the most recently fetched valid response for each user, regardless of its logical hour.

    ``optional_members`` lists new JSON fields sent by the service. Each is added to the table as a
    nullable string column, without rewriting existing rows.
    """
    with screened_users(warehouse, responses, run, optional_members) as parsed:
        warehouse.table(REGISTRATIONS).add_columns(
            columns(**dict.fromkeys(optional_members, TEXT))
        )
        upsert_users(warehouse, sound(parsed), run)


def get_latest_jokes(
    parsed: DataFrame, order_by: Sequence[str] = FETCH_ORDER
) -> DataFrame:
    """Return the latest valid response for each joke, according to ``order_by``."""
    return get_latest_per_key(sound(parsed), JOKES.key, order_by)


def load_jokes(warehouse: Warehouse, responses: DataFrame, run: str = "load") -> None:
    """Upsert joke responses directly into the joke table."""
    with (
        screened_jokes(warehouse, responses, run) as parsed,
        recorded_on_success(warehouse, LOAD_JOKES, sound(parsed)),
    ):
        warehouse.table(JOKES).upsert(get_latest_jokes(parsed))


def load_jokes_staged(
    warehouse: Warehouse, responses: DataFrame, run: str = "load"
) -> DataFrame:
    """Load jokes through staging using delete and insert. Return each staged ``id`` with its ``action``."""
    table = warehouse.table(JOKES)
    with (
        screened_jokes(warehouse, responses, run) as parsed,
        recorded_on_success(warehouse, LOAD_JOKES, sound(parsed)),
        warehouse.staged(JOKES.name, run, get_latest_jokes(parsed)) as batch,
    ):
        committed_version = table.delete_insert(batch)
        existing_ids = table.read(version=committed_version.number - 1).selectExpr(
            "id", "'replaced' AS action"
        )
        actions = (
            batch.select("id")
            .join(existing_ids, "id", "left")
            .fillna({"action": "inserted"})
        )
        return checkpoint_to_shared_folder(actions, "joke-actions")
