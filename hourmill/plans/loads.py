"""Plans that load landed responses into the keyed tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hourmill.errors import require_arguments
from hourmill.jobs.backfill import backfill_jokes, backfill_users
from hourmill.jobs.loads import load_jokes, load_jokes_staged, load_users
from hourmill.jobs.marts import load_and_refresh
from hourmill.operators.intervals import Span
from hourmill.operators.marts import with_registration_date, count_rows_by_day
from hourmill.plans.defaults import HISTORY_END, HISTORY_START
from hourmill.schemas import (
    JOKE_RESPONSES,
    JOKES,
    REGISTRATIONS,
    USER_RESPONSES,
    USERS_COUNT,
    USERS_MART,
)
from hourmill.sources.archive import archive_responses, read_archive
from hourmill.sources.inputs import get_input_path, read_input
from hourmill.sources.landing import read_landing
from hourmill.sources.warehouse import Warehouse


def users_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all valid user responses into the registration table and return it."""
    warehouse = Warehouse.scratch(spark, data_dir)
    load_users(warehouse, read_input(spark, data_dir, USER_RESPONSES))
    return warehouse.read(REGISTRATIONS)


def users_schema_evolution(
    spark: SparkSession, data_dir: str, members: Sequence[str] = ("nat",)
) -> DataFrame:
    """Load users and return the registration table, with columns added for the new JSON fields in ``members``."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(REGISTRATIONS).append(read_input(spark, data_dir, REGISTRATIONS))
    load_users(
        warehouse, read_input(spark, data_dir, USER_RESPONSES), optional_members=members
    )
    return warehouse.read(REGISTRATIONS)


def jokes_load_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all valid joke responses directly into the joke table and return it."""
    warehouse = Warehouse.scratch(spark, data_dir)
    load_jokes(warehouse, read_input(spark, data_dir, JOKE_RESPONSES))
    return warehouse.read(JOKES)


def jokes_load_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load jokes through staging and return the joke table, with each row marked as replaced, inserted or kept."""
    warehouse = Warehouse.scratch(spark, data_dir)
    actions_df = load_jokes_staged(
        warehouse, read_input(spark, data_dir, JOKE_RESPONSES)
    )
    return (
        warehouse.read(JOKES).join(actions_df, "id", "left").fillna({"action": "kept"})
    )


def users_backfill(
    spark: SparkSession,
    data_dir: str,
    start: datetime = HISTORY_START,
    end: datetime = HISTORY_END,
    step_hours: int = 1,
) -> DataFrame:
    """Backfill every interval without a successful user load and return the registration table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    backfill_users(
        warehouse,
        read_landing(spark, get_input_path(data_dir, USER_RESPONSES)),
        Span(start, end, step_hours),
    )
    return warehouse.read(REGISTRATIONS)


def users_backfill_from_archive(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    start: datetime = HISTORY_START,
    end: datetime = HISTORY_END,
    step_hours: int = 1,
) -> DataFrame:
    """Archive all landed user responses as JSON Lines, backfill from the archive and return the registration table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    archive_dir = archive_dir or warehouse.path("archive")
    archive_responses(read_input(spark, data_dir, USER_RESPONSES), archive_dir)
    backfill_users(
        warehouse, read_archive(spark, archive_dir), Span(start, end, step_hours)
    )
    return warehouse.read(REGISTRATIONS)


def jokes_backfill(
    spark: SparkSession,
    data_dir: str,
    start: datetime = HISTORY_START,
    end: datetime = HISTORY_END,
    step_hours: int = 1,
) -> DataFrame:
    """Backfill jokes and return the number of landed responses and changed rows for each missing interval."""
    responses_df = read_landing(spark, get_input_path(data_dir, JOKE_RESPONSES))
    return backfill_jokes(
        Warehouse.scratch(spark, data_dir), responses_df, Span(start, end, step_hours)
    )


def users_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load users and refresh both marts in the warehouse at ``output_dir``, then return each table's daily counts."""
    require_arguments(data_dir=data_dir)
    warehouse = (
        Warehouse.scratch(spark, data_dir)
        if output_dir is None
        else Warehouse(spark, output_dir, data_dir)
    )
    load_and_refresh(warehouse, read_input(spark, data_dir, USER_RESPONSES))
    return count_rows_by_day(
        warehouse.read(USERS_COUNT),
        registered=with_registration_date(warehouse.read(REGISTRATIONS)),
        mart_rows=warehouse.read(USERS_MART),
    )
