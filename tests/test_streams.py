"""Tests for streaming restarts, micro-batch replays, out-of-order records and cross-batch duplicates."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from hourmill import schemas
from hourmill.plans.streams import stream_hourly_close
from hourmill.schemas import (
    JOKE_RESPONSES,
    JOKES,
    REGISTRATIONS,
    USER_RESPONSES,
    USERS_COUNT,
    USERS_MART,
)
from hourmill.session import scoped_settings
from hourmill.sources.inputs import get_input_path
from hourmill.sources.warehouse import Warehouse
from hourmill.streaming import loads, monitors
from hourmill.streaming.runner import Follower
from tests.support import (
    NO_BROADCASTS,
    make_timestamp,
    failing_commits,
    make_dataframe,
    make_joke_body,
    list_parquet_files,
    make_response,
    run_sql,
    count_shuffles_with_column,
    append_rows,
    user,
    make_user_body,
    uuid,
    values,
    written_plans,
)


@pytest.fixture
def follower(warehouse, tmp_path):
    return Follower(warehouse, str(tmp_path / "landing"))


def write_to_landing(runner, spec, *rows):
    landing_df = make_dataframe(runner.warehouse.spark, spec, rows).coalesce(1)
    landing_df.write.mode("append").parquet(get_input_path(runner.landing_dir, spec))


def make_user_response(response_id: int, user_number: int, day: int) -> dict:
    return make_response(
        response_id, make_user_body(user(user_number)), logical_ts=make_timestamp(day)
    )


def run_with_commit_failure(runner, run_stream, spec, after_commit=False):
    with failing_commits(spec, StreamingQueryException, after_commit):
        run_stream(runner)


def test_late_stale_record_does_not_overwrite_newer_record(follower, warehouse):
    run_stream = partial(loads.follow_users, refresh_mart=True)
    append_rows(
        warehouse,
        REGISTRATIONS,
        [{"login_uuid": uuid(1), "login_registration_ts": make_timestamp(25)}],
    )
    write_to_landing(
        follower, USER_RESPONSES, make_user_response(5, 1, 10), make_response(6, "cut")
    )
    run_with_commit_failure(follower, run_stream, USERS_MART)
    write_to_landing(
        follower, USER_RESPONSES, make_user_response(4, 1, 11), make_response(6, "cut")
    )
    run_stream(follower)
    assert values(
        warehouse.read(REGISTRATIONS), "login_registration_ts", "response_id"
    ) == [(make_timestamp(10), 5)]
    assert values(warehouse.read(USERS_MART), "registration_date") == [
        (make_timestamp(10).date(),)
    ]
    assert warehouse.read(schemas.USER_QUARANTINE).count() == 1


def test_small_micro_batch_writes_only_updated_rows(spark, follower, warehouse):
    existing_rows = (
        {"login_uuid": uuid(n), "login_registration_ts": make_timestamp(1 + n % 7)}
        for n in range(2000)
    )
    append_rows(warehouse, REGISTRATIONS, existing_rows)
    location = warehouse.table(REGISTRATIONS).location
    files_before = list_parquet_files(location)
    write_to_landing(
        follower,
        USER_RESPONSES,
        *(make_user_response(n, n, 10) for n in range(0, 2000, 100)),
    )
    loads.follow_users(follower)
    assert (
        spark.read.parquet(
            *map(str, list_parquet_files(location) - files_before)
        ).count()
        == 20
    )
    assert warehouse.read(REGISTRATIONS).count() == 2000
    assert warehouse.table(REGISTRATIONS).read(["2026-01-10"]).count() == 20


def test_micro_batch_comparison_avoids_redundant_shuffles(spark, follower, warehouse):
    run_stream = partial(loads.follow_users, refresh_mart=True)
    write_to_landing(
        follower,
        USER_RESPONSES,
        make_user_response(5, 1, 10),
        make_user_response(6, 2, 10),
    )
    run_stream(follower)
    write_to_landing(
        follower,
        USER_RESPONSES,
        make_user_response(4, 1, 10),
        make_user_response(7, 2, 11),
    )
    with scoped_settings(spark, NO_BROADCASTS), written_plans() as plans:
        run_stream(follower)

    def get_staging_plans(spec):
        """Return a table's staging write plans, excluding the last branch, which reads only null keys."""
        staging_dir = warehouse.path("staging", spec.name)
        return [
            (path, plan.split("IsNull(login_uuid)")[0])
            for path, plan in plans
            if path.startswith(staging_dir)
        ]

    assert (
        len(get_staging_plans(REGISTRATIONS)) == len(get_staging_plans(USERS_MART)) == 1
    )
    assert [
        count_shuffles_with_column("_?email", get_staging_plans(spec))
        for spec in (REGISTRATIONS, USERS_MART)
    ] == [0, 2]
    registration_dates = values(
        warehouse.read(USERS_MART), "login_uuid", "registration_date"
    )
    assert registration_dates == [
        (uuid(1), make_timestamp(10).date()),
        (uuid(2), make_timestamp(11).date()),
    ]


def test_micro_batch_replay_does_not_inflate_served_count(follower, warehouse):
    write_to_landing(
        follower,
        JOKE_RESPONSES,
        make_response(2, make_joke_body(1, "old")),
        make_response(3, make_joke_body(1, "new")),
    )
    run_with_commit_failure(follower, loads.follow_jokes, JOKES, after_commit=True)
    assert values(warehouse.read(JOKES), "setup", "served") == [("new", 2)]
    write_to_landing(
        follower,
        JOKE_RESPONSES,
        make_response(2, make_joke_body(1, "old")),
        make_response(1, make_joke_body(1, "oldest")),
    )
    loads.follow_jokes(follower)
    assert values(warehouse.read(JOKES), "setup", "served") == [("new", 3)]


@pytest.mark.parametrize("stopped_after", [USERS_COUNT, loads.USER_DAYS])
def test_daily_counts_apply_user_updates_exactly_once(
    follower, warehouse, stopped_after
):
    append_rows(
        warehouse,
        REGISTRATIONS,
        (
            {"login_uuid": uuid(n), "login_registration_ts": make_timestamp(1)}
            for n in (1, 2)
        ),
    )
    write_to_landing(follower, USER_RESPONSES, make_user_response(5, 1, 2))
    loads.follow_counts(follower)
    write_to_landing(
        follower,
        USER_RESPONSES,
        make_user_response(5, 1, 2),
        make_user_response(6, 1, 3),
        make_user_response(4, 1, 4),
        make_user_response(7, 3, 3),
    )
    run_with_commit_failure(
        follower, loads.follow_counts, stopped_after, after_commit=True
    )
    assert values(warehouse.read(USERS_COUNT)) == [
        (make_timestamp(1).date(), 1),
        (make_timestamp(3).date(), 2),
    ]
    write_to_landing(follower, USER_RESPONSES, make_user_response(8, 3, 1))
    loads.follow_counts(follower)
    assert values(warehouse.read(USERS_COUNT)) == [
        (make_timestamp(1).date(), 2),
        (make_timestamp(3).date(), 1),
    ]


def test_duplicates_are_queued_and_counted_once_across_restarts(follower, warehouse):
    late = make_response(1, "", fetched_ts=make_timestamp(10, 2.0005))
    at_deadline = make_response(2, "", fetched_ts=make_timestamp(10, 2))
    for _ in range(2):
        write_to_landing(follower, USER_RESPONSES, late, at_deadline)
        write_to_landing(
            follower, JOKE_RESPONSES, late | {"status_code": None, "try_number": 2}
        )
        monitors.follow_late_answers(follower)
        monitors.follow_status(follower)
    assert values(
        warehouse.read(monitors.REPAIR_QUEUE), "response_id", "seconds_late"
    ) == [(1, 1)]
    assert values(warehouse.read(monitors.HOURLY_STATUS)) == [
        ("jokes", make_timestamp(10, 2), 1, 0, 1, 0, 1, 100),
        ("users", make_timestamp(10, 2), 2, 2, 0, 0, 0, 100),
    ]


def test_hourly_windows_close_once_and_are_evicted_from_state(follower, warehouse):
    def make_responses(*id_hour_pairs):
        return (
            make_response(response_id, "", logical_ts=make_timestamp(1, hour))
            for response_id, hour in id_hour_pairs
        )

    write_to_landing(follower, USER_RESPONSES, *make_responses((1, 1), (1, 1), (2, 3)))
    monitors.follow_hour_closing(follower)
    assert warehouse.read(monitors.CLOSED_HOURS).isEmpty()

    write_to_landing(
        follower, USER_RESPONSES, *make_responses((1, 1), (3, 1.5), (4, 5))
    )
    run_with_commit_failure(
        follower, monitors.follow_hour_closing, monitors.OPEN_ANSWERS
    )
    write_to_landing(follower, USER_RESPONSES, *make_responses((5, 1), (6, 2), (7, 3)))
    monitors.follow_hour_closing(follower)
    assert values(monitors.build_hourly_close_report(warehouse)) == [
        (make_timestamp(1, 1), True, 2, 1),
        (make_timestamp(1, 2), True, 0, 1),
        (make_timestamp(1, 3), False, 2, 0),
        (make_timestamp(1, 5), False, 1, 0),
    ]
    assert values(warehouse.read(monitors.OPEN_ANSWERS), "response_id") == [
        (2,),
        (4,),
        (7,),
    ]


def test_duplicate_after_close_is_not_late_and_future_dated_row_closes_no_window(
    follower, warehouse
):
    duplicated = make_response(1, "", logical_ts=make_timestamp(9))
    future_dated = make_response(
        3, "", logical_ts=make_timestamp(10).replace(year=2034)
    )
    for batch in (
        [duplicated, make_response(2, "")],
        [future_dated],
        [duplicated, make_response(4, "")],
    ):
        write_to_landing(follower, USER_RESPONSES, *batch)
        monitors.follow_hour_closing(follower)
    assert values(monitors.build_hourly_close_report(warehouse)) == [
        (make_timestamp(9), True, 1, 0),
        (make_timestamp(10), False, 2, 0),
        (future_dated["logical_ts"], False, 1, 0),
    ]


def test_hourly_close_counts_reconcile_with_shared_dataset(spark, data_dir):
    expected_counts = run_sql(
        "SELECT date_trunc('hour', logical_ts) AS hour_start, count(DISTINCT response_id) AS answers"
        " FROM user_responses WHERE status_code = 200 GROUP BY 1 ORDER BY 1",
        data_dir,
    )
    report_df = stream_hourly_close(spark, data_dir, deliveries=3)
    totals_df = report_df.selectExpr("hour_start", "answers + late_answers")
    assert values(totals_df) == [
        tuple(row.values()) for row in expected_counts.to_pylist()
    ]
    assert (
        1
        <= report_df.filter("NOT closed").count()
        <= 3
        < report_df.filter("late_answers > 0").count()
    )


def test_new_checkpoint_is_not_treated_as_replay(follower, tmp_path):
    write_to_landing(follower, USER_RESPONSES, make_response(1, ""))
    other_runner = replace(
        follower,
        warehouse=Warehouse(follower.warehouse.spark, str(tmp_path / "elsewhere")),
    )
    markers = []
    for runner in (follower, other_runner):
        runner.run(
            "probe",
            runner.read(USER_RESPONSES),
            lambda _, marker: markers.append(marker),
        )
    assert [marker.step for marker in markers] == [0, 0] and markers[
        0
    ].writer != markers[1].writer
