"""Command-line interface with one subcommand per job, for use with cron, an orchestrator or spark-submit."""

from __future__ import annotations

import argparse
import logging
import signal
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import SparkSession

from hourmill import schemas
from hourmill.jobs import backfill, fetch, ingest, loads, marts, recount, replay, upkeep
from hourmill.jobs.publish import load_users_into_database
from hourmill.jobs.run_log import utc_now
from hourmill.operators.intervals import COUNT_USERS, FILL_MART, Span
from hourmill.plans.catalog import discover_plans
from hourmill.session import build_session
from hourmill.sources.archive import archive_responses, read_archive
from hourmill.sources.database import get_configured_database
from hourmill.sources.inputs import get_input_path, read_input
from hourmill.sources.landing import read_landing
from hourmill.sources.sql_export import export_inserts
from hourmill.sources.transport import make_http_transport
from hourmill.sources.warehouse import Warehouse
from hourmill.streaming import loads as streamed
from hourmill.streaming import monitors
from hourmill.streaming.runner import Follower

Command = Callable[[SparkSession, Namespace], None]
Option = tuple[str, dict]

_LOGS = (
    schemas.JOB_RUNS,
    schemas.USER_QUARANTINE,
    schemas.JOKE_QUARANTINE,
    schemas.BATCH_QUARANTINE,
)
TABLES = {spec.name: spec for spec in (*schemas.CORE_TABLES, *_LOGS)}
STREAMS = {
    "users": streamed.follow_users,
    "users-and-mart": partial(streamed.follow_users, refresh_mart=True),
    "jokes": streamed.follow_jokes,
    "counts": streamed.follow_counts,
    "run-log": streamed.follow_run_log,
    "status": monitors.follow_status,
    "late-answers": monitors.follow_late_answers,
    "hour-closing": monitors.follow_hour_closing,
}

_COMMAND_OPTIONS: dict[Command, Sequence[Option]] = {}


def option(name: str, **kwargs: object) -> Option:
    """Define a command argument as a name and keyword arguments for ``ArgumentParser.add_argument``."""
    return name, kwargs


def command(*options: Option) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, using its docstring as the help text."""

    def register(func: Command) -> Command:
        _COMMAND_OPTIONS[func] = options
        return func

    return register


WAREHOUSE_OPTIONS = (
    option("--warehouse", required=True, help="folder of the tables"),
    option(
        "--seed", help="folder of <table>.parquet files that absent tables start from"
    ),
)
INPUT_OPTION = option(
    "--input", required=True, help="folder of landed <table>.parquet files or folders"
)
OUTPUT_OPTION = option("--output", required=True, help="folder to write to")
RUN_OPTION = option(
    "--run",
    default="{0:%Y%m%d}{0.hour}".format(utc_now()),
    help="names the run's staging",
)
SERVICE_OPTION = option("service", choices=fetch.SERVICES)
TABLE_OPTION = option("table", choices=TABLES)
DATABASE_TABLE_OPTION = option("--database-table", required=True)
FETCH_OPTIONS = (
    option("--url", required=True),
    option("--now", type=datetime.fromisoformat, help="in UTC; the clock by default"),
    option(
        "--per-interval", type=int, default=1, help="requests for each due interval"
    ),
    option("--retries", type=int, default=1),
    option("--retry-delay-seconds", type=float, default=180),
    option(
        "--again",
        action="store_true",
        help="ask anew where all tries failed or the body was unusable",
    ),
)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.seed)


def _get_service(name: str, args: Namespace) -> fetch.Service:
    service = fetch.SERVICES[name]
    policy = replace(
        service.policy,
        retries=args.retries,
        retry_delay_seconds=args.retry_delay_seconds,
    )
    return replace(service, policy=policy)


@command(*WAREHOUSE_OPTIONS)
def create_tables(spark: SparkSession, args: Namespace) -> None:
    """Create the keyed tables, the schedule table and the run log if they do not exist."""
    upkeep.create_tables(
        _get_warehouse(spark, args),
        (*schemas.CORE_TABLES, schemas.JOB_SCHEDULES, schemas.JOB_RUNS),
    )


@command(SERVICE_OPTION, *WAREHOUSE_OPTIONS, OUTPUT_OPTION, *FETCH_OPTIONS)
def fetch_due(spark: SparkSession, args: Namespace) -> None:
    """Call a web service for every interval due for loading, and land the raw responses."""
    service = _get_service(args.service, args)
    transport = make_http_transport(args.url)
    now = args.now or utc_now()
    fetch.fetch_due(
        _get_warehouse(spark, args),
        service,
        transport,
        args.output,
        now,
        args.per_interval,
        args.again,
    )


@command(*WAREHOUSE_OPTIONS, OUTPUT_OPTION, *FETCH_OPTIONS)
def ingest_users(spark: SparkSession, args: Namespace) -> None:
    """Fetch and load users for all due requests in one job, and record each request's outcome."""
    warehouse = _get_warehouse(spark, args)
    service = _get_service("users", args)
    transport = make_http_transport(args.url)
    landing_path = get_input_path(args.output, service.responses)
    if args.again:
        ingest.rerun_failed(warehouse, transport, landing_path, service.policy)
    requests = fetch.build_due_requests(
        warehouse, service, args.now or utc_now(), args.per_interval
    )
    ingest.ingest_users(warehouse, requests, transport, landing_path, service.policy)


@command(
    *WAREHOUSE_OPTIONS,
    INPUT_OPTION,
    RUN_OPTION,
    option("--add-member", action="append", default=[], help="keep as a column"),
)
def load_users(spark: SparkSession, args: Namespace) -> None:
    """Upsert landed user responses into the registration table."""
    responses = read_input(spark, args.input, schemas.USER_RESPONSES)
    loads.load_users(_get_warehouse(spark, args), responses, args.run, args.add_member)


@command(*WAREHOUSE_OPTIONS, INPUT_OPTION, RUN_OPTION)
def load_and_refresh(spark: SparkSession, args: Namespace) -> None:
    """Load users, then refresh the loaded days in both marts."""
    responses = read_input(spark, args.input, schemas.USER_RESPONSES)
    marts.load_and_refresh(_get_warehouse(spark, args), responses, args.run)


@command(
    *WAREHOUSE_OPTIONS,
    INPUT_OPTION,
    RUN_OPTION,
    option("--staged", action="store_true", help="delete and insert via staging"),
)
def load_jokes(spark: SparkSession, args: Namespace) -> None:
    """Merge landed joke responses into the joke table."""
    load = loads.load_jokes_staged if args.staged else loads.load_jokes
    load(
        _get_warehouse(spark, args),
        read_input(spark, args.input, schemas.JOKE_RESPONSES),
        args.run,
    )


@command(
    SERVICE_OPTION,
    *WAREHOUSE_OPTIONS,
    INPUT_OPTION,
    RUN_OPTION,
    option("--start", required=True, type=datetime.fromisoformat),
    option("--end", required=True, type=datetime.fromisoformat, help="excluded"),
    option("--step-hours", type=int, default=1),
    option(
        "--archived", action="store_true", help="the input is an archive of JSON lines"
    ),
)
def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Backfill every interval in a range that has no successful run, and record it in the run log."""
    job = {"users": backfill.backfill_users, "jokes": backfill.backfill_jokes}[
        args.service
    ]
    landing_path = get_input_path(args.input, fetch.SERVICES[args.service].responses)
    responses = (
        read_archive(spark, args.input)
        if args.archived
        else read_landing(spark, landing_path)
    )
    job(
        _get_warehouse(spark, args),
        responses,
        Span(args.start, args.end, args.step_hours),
        args.run,
    )


@command(
    *WAREHOUSE_OPTIONS,
    RUN_OPTION,
    option("--day", action="append", type=date.fromisoformat, help="may be repeated"),
)
def refresh_marts(spark: SparkSession, args: Namespace) -> None:
    """Refresh both marts for the given days, defaulting to all hours loaded since their last run."""
    warehouse = _get_warehouse(spark, args)
    if args.day:
        marts.refresh_marts(warehouse, args.day, args.run)
    else:
        marts.refresh_ready_intervals(warehouse, FILL_MART)
        marts.refresh_ready_intervals(warehouse, COUNT_USERS)


@command(*WAREHOUSE_OPTIONS)
def rebuild_marts(spark: SparkSession, args: Namespace) -> None:
    """Fully rebuild both marts from the registration table."""
    marts.rebuild_detail(_get_warehouse(spark, args))
    marts.rebuild_counts(_get_warehouse(spark, args))


@command(
    *WAREHOUSE_OPTIONS,
    INPUT_OPTION,
    option("--late", action="store_true", help="take the days that got late answers"),
)
def reload_counts(spark: SparkSession, args: Namespace) -> None:
    """Recompute counts for the days in the reload requests, or load late-arriving responses and recount their days."""
    if args.late:
        recount.reload_late_days(
            _get_warehouse(spark, args),
            read_input(spark, args.input, schemas.USER_RESPONSES),
        )
    else:
        marts.reload_counts(
            _get_warehouse(spark, args),
            read_input(spark, args.input, schemas.RELOAD_REQUESTS),
        )


@command(
    *WAREHOUSE_OPTIONS,
    INPUT_OPTION,
    RUN_OPTION,
    option("--mode", choices=("last", "newest", "recount"), default="last"),
)
def merge_batches(spark: SparkSession, args: Namespace) -> None:
    """Merge pending batches, keeping the last executed or the newest row per key; recount is last plus count repair."""
    warehouse = _get_warehouse(spark, args)
    job = {
        "last": replay.replay,
        "newest": replay.merge_newest,
        "recount": replay.replay_and_recount,
    }[args.mode]
    job(
        warehouse,
        replay.validate_and_quarantine_batches(
            warehouse, read_input(spark, args.input, schemas.USER_BATCHES)
        ),
        args.run,
    )


@command(
    option("name", choices=STREAMS),
    *WAREHOUSE_OPTIONS,
    INPUT_OPTION,
    option(
        "--poll-seconds", type=int, help="keep running instead of ending once caught up"
    ),
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query over the landing folder, resuming from its checkpoint."""
    STREAMS[args.name](
        Follower(
            _get_warehouse(spark, args), args.input, poll_seconds=args.poll_seconds
        )
    )


@command(TABLE_OPTION, *WAREHOUSE_OPTIONS)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge a table's changes into its base data and compact its small files."""
    upkeep.compact(_get_warehouse(spark, args).table(TABLES[args.table]))


@command(TABLE_OPTION, option("version", type=int), *WAREHOUSE_OPTIONS)
def restore(spark: SparkSession, args: Namespace) -> None:
    """Restore a table to an earlier version."""
    _get_warehouse(spark, args).table(TABLES[args.table]).restore(args.version)


@command(
    TABLE_OPTION, *WAREHOUSE_OPTIONS, option("--keep-versions", type=int, default=24)
)
def unlisted_files(spark: SparkSession, args: Namespace) -> None:
    """Print the data files not referenced by any recent version of a table."""
    for path in (
        _get_warehouse(spark, args)
        .table(TABLES[args.table])
        .unlisted_files(args.keep_versions)
    ):
        print(path)


@command(SERVICE_OPTION, INPUT_OPTION, OUTPUT_OPTION)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Append landed responses to a JSON Lines archive, skipping duplicates."""
    archive_responses(
        read_input(spark, args.input, fetch.SERVICES[args.service].responses),
        args.output,
    )


@command(TABLE_OPTION, *WAREHOUSE_OPTIONS, DATABASE_TABLE_OPTION, OUTPUT_OPTION)
def export_sql(spark: SparkSession, args: Namespace) -> None:
    """Export a table's declared columns as INSERT statements."""
    spec = TABLES[args.table]
    export_inserts(
        _get_warehouse(spark, args).read(spec).select(*spec.schema.names),
        args.database_table,
        args.output,
    )


@command(TABLE_OPTION, *WAREHOUSE_OPTIONS, DATABASE_TABLE_OPTION, RUN_OPTION)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Upsert a table into the database configured by the spark.hourmill.database.* settings."""
    spec = TABLES[args.table]
    get_configured_database(spark).upsert(
        args.database_table, spec, _get_warehouse(spark, args).read(spec), args.run
    )


@command(*WAREHOUSE_OPTIONS, INPUT_OPTION, DATABASE_TABLE_OPTION, RUN_OPTION)
def load_database(spark: SparkSession, args: Namespace) -> None:
    """Upsert landed user responses into the database configured by the spark.hourmill.database.* settings."""
    warehouse = _get_warehouse(spark, args)
    responses = read_input(spark, args.input, schemas.USER_RESPONSES)
    load_users_into_database(
        warehouse,
        get_configured_database(spark),
        args.database_table,
        responses,
        args.run,
    )


@command(TABLE_OPTION, DATABASE_TABLE_OPTION, OUTPUT_OPTION)
def extract(spark: SparkSession, args: Namespace) -> None:
    """Extract a table to Parquet from the database configured by the spark.hourmill.database.* settings."""
    get_configured_database(spark).extract(
        args.database_table, TABLES[args.table], args.output
    )


@command(
    option(
        "name", choices=discover_plans(), metavar="name", help="one of: %(choices)s"
    ),
    INPUT_OPTION,
    OUTPUT_OPTION,
)
def plan(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined plan over a folder of tables and write its result as Parquet."""
    discover_plans()[args.name](spark, args.input).write.parquet(args.output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered subcommands."""
    parser = argparse.ArgumentParser(
        prog="hourmill", description="Incremental ELT on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for func, options in _COMMAND_OPTIONS.items():
        name = func.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(command=func)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments before starting Spark, then run the command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hourmill").setLevel(logging.INFO)
    # Treat SIGTERM as SIGINT so that a terminated job still cleans up its staging and uncommitted files.
    previous_handler = signal.signal(
        signal.SIGTERM, lambda *_: signal.raise_signal(signal.SIGINT)
    )
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    finally:
        signal.signal(signal.SIGTERM, previous_handler)
