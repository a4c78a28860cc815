"""Tests for HTTP fetching, archiving and database I/O. No test opens a port; URLs and credentials are fake."""

from __future__ import annotations

import io
import os
import tempfile
import time
import traceback
import urllib.error
from datetime import datetime
from decimal import Decimal

import pytest

from hourmill import schemas
from hourmill.errors import DatabaseError, MissingArguments
from hourmill.jobs import backfill, fetch, ingest, loads, marts
from hourmill.operators.intervals import COUNT_USERS, FILL_MART, Span
from hourmill.schemas import JOKES, REGISTRATIONS, USER_RESPONSES, USERS_MART
from hourmill.session import java_class, scoped_settings
from hourmill.sources.archive import archive_responses, read_archive
from hourmill.sources.database import Database, embedded_database
from hourmill.sources.inputs import get_input_path, read_input
from hourmill.sources.landing import write_landing, read_landing
from hourmill.sources.transport import (
    http_get,
    make_http_transport,
    make_replay_transport,
)
from tests.support import (
    NO_BROADCASTS,
    make_timestamp,
    failing_commits,
    make_dataframe,
    make_response,
    count_shuffles_with_column,
    append_rows,
    user,
    make_user_body,
    uuid,
    values,
    written_plans,
)

URL = "https://service.invalid/api"


def outcomes(spark, transport, policy, landing_dir, count=1):
    requests_df = make_dataframe(
        spark, USER_RESPONSES, (make_response(n, None) for n in range(count))
    )
    landing_df = fetch.fetch(
        requests_df.select("request_id", "logical_ts"),
        transport,
        policy,
        str(landing_dir),
    )
    return values(
        fetch.get_final_attempts(landing_df, policy), "request_id", "tries", "outcome"
    )


def test_due_intervals_are_fetched_once_and_can_be_loaded(spark, warehouse, tmp_path):
    calls_dir = tempfile.mkdtemp(dir=tmp_path)
    body = make_user_body(user())

    def stub_get(url, timeout_seconds):
        tempfile.mkdtemp(dir=calls_dir)
        return 200 if timeout_seconds == 5 else 400, body

    schedule = {
        "job_name": "load_users",
        "start_ts": make_timestamp(1),
        "step_hours": 1,
        "catchup": True,
    }
    append_rows(warehouse, schemas.JOB_SCHEDULES, [schedule])
    for now in (make_timestamp(1, 2.5), make_timestamp(1, 3)):
        fetch.fetch_due(
            warehouse,
            fetch.SERVICES["users"],
            make_http_transport(URL, get=stub_get),
            str(tmp_path),
            now,
            2,
        )
    landing_df = read_input(spark, str(tmp_path), USER_RESPONSES)
    assert (
        len(os.listdir(calls_dir))
        == landing_df.select("response_id").distinct().count()
        == 6
    )
    loads.load_users(warehouse, landing_df)
    assert values(
        warehouse.read(REGISTRATIONS), "login_uuid", "login_registration_ts"
    ) == [(uuid(1), make_timestamp(1, 2))]


def make_stub_transport(calls_path, *responses):
    """Build a transport that returns the responses in order and records each call as a subdirectory."""
    calls_path.mkdir()
    calls_dir = str(calls_path)

    def stub_get(url, timeout_seconds):
        tempfile.mkdtemp(dir=calls_dir)
        return responses[len(os.listdir(calls_dir)) - 1]

    return make_http_transport(URL, tasks=1, get=stub_get)


def test_failed_interval_is_refetched_on_demand_and_loaded_into_both_marts(
    spark, warehouse, tmp_path
):
    transport = make_stub_transport(
        tmp_path / "calls",
        (503, ""),
        (503, ""),
        (200, "<html>"),
        (200, make_user_body(user())),
    )
    append_rows(
        warehouse,
        schemas.JOB_SCHEDULES,
        [{"job_name": "load_users", "start_ts": make_timestamp(1), "step_hours": 1}],
    )
    call_counts = []
    for refetch in (False, False, True, False, True, True):
        fetch.fetch_due(
            warehouse,
            fetch.SERVICES["users"],
            transport,
            str(tmp_path),
            make_timestamp(1, 1),
            again=refetch,
        )
        call_counts.append(len(os.listdir(tmp_path / "calls")))
    assert call_counts == [2, 2, 3, 3, 4, 4]

    landing_df = read_landing(spark, get_input_path(str(tmp_path), USER_RESPONSES))
    assert [
        attempt for _, attempt in values(landing_df, "response_id", "try_number")
    ] == [1, 2, 3, 4]
    backfill.backfill_users(
        warehouse, landing_df, Span(make_timestamp(1), make_timestamp(2))
    )
    for job, mart in ((FILL_MART, USERS_MART), (COUNT_USERS, schemas.USERS_COUNT)):
        marts.refresh_ready_intervals(warehouse, job)
        assert values(warehouse.read(mart), "registration_date") == [
            (make_timestamp(1).date(),)
        ]


def test_run_is_retried_only_on_demand_and_succeeds_only_after_merge(
    spark, warehouse, tmp_path
):
    ingest_args = make_stub_transport(
        tmp_path / "calls", (200, "{}"), (200, make_user_body(user()))
    ), str(tmp_path / "landing")
    requests_df = make_dataframe(
        spark, USER_RESPONSES, [make_response(1, None)]
    ).select("request_id", "logical_ts")
    for _ in range(2):
        ingest.ingest_users(warehouse, requests_df, *ingest_args)
    with failing_commits(REGISTRATIONS):
        ingest.rerun_failed(warehouse, *ingest_args)
    assert values(warehouse.read(ingest.REQUEST_RUNS)) == [
        (1, make_timestamp(10), 1, 1, "bad_body", None)
    ]
    for _ in range(2):
        ingest.rerun_failed(warehouse, *ingest_args)
    assert values(warehouse.read(ingest.REQUEST_RUNS)) == [
        (1, make_timestamp(10), 2, 2, "loaded", uuid(1))
    ]
    assert values(warehouse.read(schemas.USER_QUARANTINE), "reason") == [
        ("no_results",)
    ]
    assert len(os.listdir(tmp_path / "calls")) == 2


def test_responses_are_written_once_and_parsed_rows_are_not_joined_back(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("hourmill.operators.payloads._SMALLEST_SPLIT_BYTES", 0)
    recorded_df = make_dataframe(
        spark,
        USER_RESPONSES,
        (make_response(n, make_user_body(user(n))) for n in range(3)),
    )
    requests_df = recorded_df.select("request_id", "logical_ts")
    landing_dir = str(tmp_path / "landing")
    with scoped_settings(spark, NO_BROADCASTS), written_plans() as plans:
        ingest.ingest_users(
            warehouse, requests_df, make_replay_transport(recorded_df), landing_dir
        )
    assert {path for path, plan in plans if "min_by" in plan} == {landing_dir}
    assert (
        count_shuffles_with_column(
            "body", [(path, plan) for path, plan in plans if path == landing_dir]
        )
        == 0
    )
    assert count_shuffles_with_column("email", plans) == 1
    assert values(warehouse.read(REGISTRATIONS), "login_uuid") == [
        (uuid(n),) for n in range(3)
    ]


def test_run_reads_only_its_own_final_attempts_from_shared_landing_dir(
    spark, warehouse, tmp_path
):
    def make_attempt(response_id, request_id, **overrides):
        return make_response(
            response_id,
            make_user_body(user(response_id)),
            request_id=request_id,
            **overrides,
        )

    current_run_attempts = [
        make_attempt(2, 1),
        make_attempt(4, 2, status_code=503),
        make_attempt(6, 2, try_number=2),
        make_attempt(7, 3, status_code=None),
    ]
    failed_final_attempt = make_attempt(8, 3, try_number=2, status_code=503)
    other_run_attempts = [
        make_attempt(1, 8),
        make_attempt(3, 9),
        make_attempt(5, 1, logical_ts=make_timestamp(10, 1)),
    ]
    landing_df = make_dataframe(
        spark,
        USER_RESPONSES,
        [*current_run_attempts, failed_final_attempt, *other_run_attempts],
    )
    landing_dir = str(tmp_path / "landing")
    write_landing(landing_df, landing_dir)
    requests_df = (
        make_dataframe(spark, USER_RESPONSES, current_run_attempts)
        .select("request_id", "logical_ts")
        .distinct()
    )
    ingest.ingest_users(
        warehouse, requests_df, make_replay_transport(landing_df.limit(0)), landing_dir
    )
    assert values(
        warehouse.read(ingest.REQUEST_RUNS),
        "request_id",
        "tries",
        "outcome",
        "login_uuid",
    ) == [
        (1, 1, "loaded", uuid(2)),
        (2, 2, "loaded", uuid(6)),
        (3, 2, "bad_status", None),
    ]
    assert values(warehouse.read(REGISTRATIONS), "login_uuid") == [
        (uuid(2),),
        (uuid(6),),
    ]
    assert values(warehouse.read(schemas.USER_QUARANTINE), "response_id") == [(8,)]


def test_connection_errors_and_timeouts_are_recorded_as_no_answer(spark, tmp_path):
    def unreachable(url, timeout_seconds):
        raise ConnectionRefusedError

    def slow(url, timeout_seconds):
        time.sleep(2 * timeout_seconds)
        return 200, "{}"

    policy = fetch.FetchPolicy(check_status=True, timeout_ms=20, retries=2)
    for stub_get in (unreachable, slow):
        actual = outcomes(
            spark,
            make_http_transport(URL, get=stub_get),
            policy,
            tmp_path / stub_get.__name__,
            count=2,
        )
        assert actual == [(0, 3, "no_answer"), (1, 3, "no_answer")]


def test_failed_request_does_not_abort_other_requests_in_task(spark, tmp_path):
    marker_dir = str(tmp_path / "has-failed")

    def fail_once(url, timeout_seconds):
        try:
            os.mkdir(marker_dir)
        except FileExistsError:
            return 200, "{}"
        raise TimeoutError

    transport = make_http_transport(URL, tasks=1, get=fail_once)
    actual = outcomes(
        spark, transport, fetch.USER_POLICY, tmp_path / "landing", count=3
    )
    assert sorted(row[1:] for row in actual) == [(1, "ok"), (1, "ok"), (2, "ok")]


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 503, "busy", None, io.BytesIO("später".encode())
        )

    monkeypatch.setattr("urllib.request.urlopen", raise_http_error)
    assert http_get(URL, 1) == (503, "später")


def test_joke_policy_accepts_only_strict_json(spark, tmp_path):
    valid_bodies = ["null", " 1 ", '"x"', '{"a":1,"a":2}']
    invalid_bodies = ["", None, "NaN", "1 2", "1,2", "[1,]", "1]"]
    responses = [
        make_response(n, body, try_number=2)
        for n, body in enumerate(valid_bodies + invalid_bodies)
    ]
    transport = make_replay_transport(make_dataframe(spark, USER_RESPONSES, responses))
    actual = outcomes(
        spark, transport, fetch.JOKE_POLICY, tmp_path / "landing", len(responses)
    )
    assert [outcome for _, _, outcome in actual] == ["ok"] * len(valid_bodies) + [
        "bad_json"
    ] * len(invalid_bodies)


def test_archive_round_trips_and_is_append_only(spark, tmp_path):
    rows = [
        make_response(1, "", fetched_ts=datetime(2026, 1, 10, 1, 2, 3, 4)),
        make_response(2, None, status_code=None, logical_ts=make_timestamp(11)),
        make_response(3, ' {"a":\r\n"\\u00e9"}\u2028😀\x00 '),
    ]
    archive_dir = tmp_path / "archive"
    archive_responses(
        make_dataframe(spark, USER_RESPONSES, rows[:2] * 2), str(archive_dir)
    )
    mtimes_before = {
        file: file.stat().st_mtime_ns for file in archive_dir.rglob("*.json")
    }
    archive_responses(make_dataframe(spark, USER_RESPONSES, rows), str(archive_dir))
    assert values(read_archive(spark, str(archive_dir))) == [
        (*row.values(), row["logical_ts"].date()) for row in rows
    ]
    assert {file: file.stat().st_mtime_ns for file in mtimes_before} == mtimes_before


@pytest.fixture(scope="module")
def database(spark):
    with embedded_database(spark) as db:
        yield db


def test_error_lists_missing_connection_settings(spark):
    with pytest.raises(MissingArguments, match="host, port$"):
        Database.postgres(spark, "warehouse", "", None, "loader", "made-up-secret")


def test_errors_do_not_leak_credentials(spark):
    secret = "made-up-secret"
    unreachable_db = Database(
        spark, f"jdbc:unknown://host/db?password={secret}", "loader", secret
    )
    with pytest.raises(DatabaseError) as exc_info:
        unreachable_db.ensure_table("jokes", JOKES)
    assert secret not in "".join(traceback.format_exception(exc_info.value)) + repr(
        unreachable_db
    )


@pytest.fixture
def jvm_in_new_york(spark):
    timezone_class = java_class(spark, "java.util.TimeZone")
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/New_York"))
    yield
    timezone_class.setDefault(original_timezone)


@pytest.mark.usefixtures("jvm_in_new_york")
def test_edge_case_values_round_trip_through_database(spark, database, tmp_path):
    rows = [
        {
            "login_uuid": uuid(0x20000000),
            "login_registration_ts": datetime(2026, 3, 8, 2, 30, 0, 1),
            "email": "",
        },
        {
            "login_uuid": "Z'; --",
            "email": "trailing  ",
            "location_coordinates_latitude": Decimal("-0.001"),
        },
        {"login_uuid": " "},
        {"login_uuid": "", "email": "😀\\" * 40_000, "age": -1},
    ]
    input_df = make_dataframe(spark, REGISTRATIONS, rows)
    database.upsert("stg.users", REGISTRATIONS, input_df, "1")
    assert (
        database.read("stg.users", REGISTRATIONS).rdd.getNumPartitions()
        == database.connections
    )
    assert values(
        database.extract("stg.users", REGISTRATIONS, str(tmp_path / "extract"))
    ) == values(input_df)


def test_upsert_deduplicates_rows_staged_twice_by_task_retry(spark, database):
    existing_df = make_dataframe(
        spark, JOKES, ({"id": joke_id, "setup": "old"} for joke_id in (-5, 1, 2**62))
    )
    batch_df = make_dataframe(spark, JOKES, [{"id": 1}, {"id": 2, "setup": "new"}])
    database.upsert("jokes", JOKES, existing_df, "1")
    database.upsert("jokes", JOKES, batch_df.union(batch_df), "1")
    assert values(database.read("jokes", JOKES), "id", "setup") == [
        (-5, "old"),
        (1, None),
        (2, "new"),
        (2**62, "old"),
    ]
    assert not database.has_table("jokes_stage_1")


def test_failed_merge_is_rolled_back_and_staging_table_is_replaced(spark, database):
    def upsert_keys(*keys):
        database.upsert(
            "mart",
            USERS_MART,
            make_dataframe(spark, USERS_MART, ({"login_uuid": key} for key in keys)),
            "1",
        )

    upsert_keys("a")
    with pytest.raises(DatabaseError):
        upsert_keys("a", "b", None)
    upsert_keys("c")
    assert values(database.read("mart", USERS_MART), "login_uuid") == [("a",), ("c",)]


def test_has_table_returns_false_if_missing_and_raises_on_other_errors(database):
    assert not database.has_table("absent") and not database.has_table("absent.too")
    with pytest.raises(DatabaseError):
        database.has_table("select")
