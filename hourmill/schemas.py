"""Schemas, keys and partitioning of the tables that jobs read and write."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from hourmill.functions.times import day_label

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
DEGREES = DecimalType(18, 3)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class Partitioning:
    """A table's partitioning scheme, with partition folders named ``<name>=<label(source)>``."""

    name: str
    source: str
    label: Callable[[str], Column]

    def column(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return self.label(self.source)


def partition_by_day(ts_col: str) -> Partitioning:
    """Partition by the date of ``ts_col``, with a separate partition for nulls."""
    return Partitioning("day_label", ts_col, day_label)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, key columns and storage layout.

    ``single_file`` suits tables that stay small because they have one row per day or hour.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    single_file: bool = False


RESPONSE_SCHEMA = columns(
    response_id=LONG,
    request_id=LONG,
    try_number=INT,
    logical_ts=TIME,
    fetched_ts=TIME,
    status_code=INT,
    elapsed_ms=INT,
    body=TEXT,
)
USER_RESPONSES = TableSpec("user_responses", RESPONSE_SCHEMA)
JOKE_RESPONSES = TableSpec("joke_responses", RESPONSE_SCHEMA)

QUARANTINE_SCHEMA = columns(
    response_id=LONG, logical_ts=TIME, reason=TEXT, bad_column=TEXT, body=TEXT
)
# Duplicates of a response share its logical hour, so deduplication only needs to scan that day's partition.
_QUARANTINE_LAYOUT = ("response_id", "logical_ts"), partition_by_day("logical_ts")
USER_QUARANTINE = TableSpec("user_quarantine", QUARANTINE_SCHEMA, *_QUARANTINE_LAYOUT)
JOKE_QUARANTINE = TableSpec("joke_quarantine", QUARANTINE_SCHEMA, *_QUARANTINE_LAYOUT)

REGISTRATIONS = TableSpec(
    "users_registration",
    columns(
        login_uuid=TEXT,
        login_registration_ts=TIME,
        login_username=TEXT,
        login_password=TEXT,
        name_title=TEXT,
        name_first=TEXT,
        name_last=TEXT,
        location_street_number=INT,
        location_street_name=TEXT,
        location_city=TEXT,
        location_state=TEXT,
        location_country=TEXT,
        location_postcode=TEXT,
        location_coordinates_latitude=DEGREES,
        location_coordinates_longitude=DEGREES,
        email=TEXT,
        age=INT,
        phone=TEXT,
        cell=TEXT,
    ),
    ("login_uuid",),
    partition_by_day("login_registration_ts"),
)
USER_COLUMNS = tuple(REGISTRATIONS.schema.names)
USER_VALUE_COLUMNS = USER_COLUMNS[1:]

BATCH_SCHEMA = StructType(
    [*columns(batch_id=LONG, executed_ts=TIME), *REGISTRATIONS.schema]
)
USER_BATCHES = TableSpec("user_batches", BATCH_SCHEMA)
BATCH_QUARANTINE = TableSpec("batch_quarantine", BATCH_SCHEMA, ("batch_id",))

USERS_MART = TableSpec(
    "users_mart",
    columns(
        login_uuid=TEXT,
        registration_date=DATE,
        login_username=TEXT,
        login_password=TEXT,
        age=INT,
        email=TEXT,
    ),
    ("login_uuid",),
    partition_by_day("registration_date"),
)
USERS_COUNT = TableSpec(
    "users_count",
    columns(registration_date=DATE, cnt=INT),
    ("registration_date",),
    single_file=True,
)
JOKES = TableSpec(
    "jokes_every_day",
    columns(id=LONG, load_ts=TIME, type=TEXT, setup=TEXT, punchline=TEXT),
    ("id",),
)
CORE_TABLES = (JOKES, REGISTRATIONS, USERS_MART, USERS_COUNT)

JOB_SCHEDULES = TableSpec(
    "job_schedules",
    columns(
        job_name=TEXT, start_ts=TIME, step_hours=INT, catchup=BOOLEAN, upstream_job=TEXT
    ),
    ("job_name",),
)
JOB_RUNS = TableSpec(
    "job_runs",
    columns(
        run_id=LONG,
        job_name=TEXT,
        logical_ts=TIME,
        try_number=INT,
        run_state=TEXT,
        started_ts=TIME,
        ended_ts=TIME,
    ),
    ("run_id",),
)
RELOAD_REQUESTS = TableSpec(
    "reload_requests",
    columns(reload_id=LONG, requested_ts=TIME, reload_date=TEXT),
    ("reload_id",),
)
REFUSED_RELOADS = TableSpec(
    "refused_reloads", RELOAD_REQUESTS.schema, RELOAD_REQUESTS.key
)
