"""Tests for batch job output after a successful run, a rerun, and a partial failure."""

from __future__ import annotations

import logging
import threading
from datetime import date
from unittest import mock

import pytest

from hourmill import schemas
from hourmill.errors import KeyViolationError, MissingArguments
from hourmill.jobs import backfill, loads, marts, portions, recount, replay
from hourmill.operators.intervals import (
    COUNT_USERS,
    FILL_MART,
    LOAD_JOKES,
    LOAD_USERS,
    Span,
    get_successful_runs,
)
from hourmill.plans.loads import users_end_to_end
from hourmill.schemas import JOB_RUNS, JOKES, REGISTRATIONS, USERS_COUNT, USERS_MART
from hourmill.sources.archive import archive_responses, read_archive
from hourmill.sources.landing import write_landing, read_landing
from hourmill.sources.table import Transaction, Table
from hourmill.sources.warehouse import Warehouse
from tests.support import (
    make_timestamp,
    failing_commits,
    make_dataframe,
    make_joke_body,
    list_parquet_files,
    make_response,
    append_rows,
    user,
    make_user_body,
    uuid,
    values,
)


def day(day_of_month: int) -> date:
    return make_timestamp(day_of_month).date()


def make_registration(user_id: int, day_of_month: int | None) -> dict:
    return {
        "login_uuid": uuid(user_id),
        "login_registration_ts": day_of_month and make_timestamp(day_of_month, 23),
    }


def run(run_id: int, job: str, logical_ts, state: str = "success") -> dict:
    return {
        "run_id": run_id,
        "job_name": job,
        "logical_ts": logical_ts,
        "try_number": 1,
        "run_state": state,
    }


def counts(warehouse) -> dict[int, int]:
    return {
        registration_date.day: cnt
        for registration_date, cnt in values(warehouse.read(USERS_COUNT))
    }


def finished(warehouse, job: str) -> list[tuple]:
    return values(
        get_successful_runs(warehouse.read(JOB_RUNS), job), "logical_ts", "try_number"
    )


@pytest.fixture
def responses(spark):
    rows = [
        make_response(
            1,
            make_user_body(user(1, email="newer hour")),
            logical_ts=make_timestamp(12),
        ),
        make_response(
            2,
            make_user_body(user(1, email="fetched last", login__uuid=uuid(1).upper())),
            logical_ts=make_timestamp(10),
        ),
        make_response(
            3, make_user_body(user(2, email="only")), logical_ts=make_timestamp(11)
        ),
        make_response(4, "<html>", logical_ts=make_timestamp(13)),
    ]
    return make_dataframe(spark, schemas.USER_RESPONSES, rows * 2)


def test_load_users_is_idempotent_and_does_not_log_sensitive_values(
    warehouse, responses, caplog
):
    append_rows(
        warehouse, REGISTRATIONS, [make_registration(1, 20), make_registration(3, None)]
    )
    with caplog.at_level(logging.DEBUG, "hourmill"):
        for _ in range(2):
            loads.load_users(warehouse, responses)
    assert values(
        warehouse.read(REGISTRATIONS), "login_uuid", "login_registration_ts", "email"
    ) == [
        (uuid(1), make_timestamp(10), "fetched last"),
        (uuid(2), make_timestamp(11), "only"),
        (uuid(3), None, None),
    ]
    assert values(warehouse.read(schemas.USER_QUARANTINE), "response_id", "reason") == [
        (4, "bad_json")
    ]
    assert not list_parquet_files(warehouse.path("staging"))
    assert "published" in caplog.text and "made-up-secret" not in caplog.text


def test_failed_load_rolls_back_and_skips_mart_refresh(warehouse, responses):
    with failing_commits(REGISTRATIONS):
        marts.load_and_refresh(warehouse, responses)
    assert not list_parquet_files(warehouse.path("staging")) and not list_parquet_files(
        warehouse.table(REGISTRATIONS).location
    )
    assert warehouse.read(USERS_MART).isEmpty() and not counts(warehouse)

    marts.load_and_refresh(warehouse, responses.filter("response_id = 3"))
    assert values(warehouse.read(USERS_MART), "login_uuid") == [(uuid(2),)] and counts(
        warehouse
    ) == {11: 1}
    assert not list_parquet_files(warehouse.path("staging"))


def test_missing_paths_are_rejected_before_any_write(spark, tmp_path):
    with pytest.raises(MissingArguments, match="data_dir"):
        users_end_to_end(spark, "", str(tmp_path))
    with pytest.raises(MissingArguments, match="warehouse"):
        users_end_to_end(spark, str(tmp_path), " ")
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("load", [loads.load_jokes, loads.load_jokes_staged])
def test_direct_and_staged_joke_loads_preserve_text(spark, warehouse, load):
    append_rows(
        warehouse,
        JOKES,
        [{"id": 1, "load_ts": make_timestamp(30), "setup": "stored later"}, {"id": 2}],
    )
    rows = [
        make_response(1, make_joke_body("1", " it's ")),
        make_response(2, make_joke_body(2**40, ""), status_code=500),
        make_response(3, ""),
    ]
    for _ in range(2):
        load(warehouse, make_dataframe(spark, schemas.JOKE_RESPONSES, rows))
    assert values(warehouse.read(JOKES), "id", "setup") == [
        (1, " it's "),
        (2, None),
        (2**40, ""),
    ]
    assert warehouse.read(schemas.JOKE_QUARANTINE).count() == 1
    assert not list_parquet_files(warehouse.path("staging"))


def test_backfill_records_intervals_after_merge_and_skips_them_on_rerun(
    warehouse, responses
):
    append_rows(
        warehouse,
        JOB_RUNS,
        [
            run(1, LOAD_USERS, make_timestamp(11)),
            run(2, LOAD_USERS, make_timestamp(12), "failed"),
        ],
    )
    interval_range = Span(make_timestamp(1), make_timestamp(20))
    with failing_commits(REGISTRATIONS):
        backfill.backfill_users(warehouse, responses, interval_range)
    assert finished(warehouse, LOAD_USERS) == [(make_timestamp(11), 1)]

    backfill.backfill_users(warehouse, responses, interval_range)
    assert values(warehouse.read(REGISTRATIONS), "email") == [("newer hour",)]
    assert finished(warehouse, LOAD_USERS) == [
        (make_timestamp(10), 1),
        (make_timestamp(11), 1),
        (make_timestamp(12), 2),
    ]

    warehouse.table(REGISTRATIONS).commit(lambda txn: txn.clear())
    backfill.backfill_users(warehouse, responses, interval_range)
    assert warehouse.read(REGISTRATIONS).isEmpty()


def test_backfill_from_archive_reads_only_pending_partitions(
    spark, warehouse, responses, tmp_path
):
    archive_dir = tmp_path / "archive"
    archive_responses(responses, str(archive_dir))
    # Add a malformed record to a partition that does not need backfilling.
    (archive_dir / "logical_date=2026-01-11" / "damaged.json").write_text("{")
    append_rows(warehouse, JOB_RUNS, [run(1, LOAD_USERS, make_timestamp(11))])
    backfill.backfill_users(
        warehouse,
        read_archive(spark, str(archive_dir)),
        Span(make_timestamp(10), make_timestamp(13), step_hours=24),
    )
    assert values(warehouse.read(REGISTRATIONS), "email") == [("newer hour",)]


def test_single_day_backfill_prunes_other_landing_partitions(
    spark, warehouse, responses, tmp_path
):
    landing_dir = tmp_path / "landing"
    write_landing(responses, str(landing_dir))
    for file in list_parquet_files(landing_dir) - list_parquet_files(
        landing_dir / "logical_date=2026-01-11"
    ):
        file.write_text("made-up damage that fails any read")
    unpartitioned_df = make_dataframe(
        spark,
        schemas.USER_RESPONSES,
        [
            make_response(
                9, make_user_body(user(9, email="flat")), logical_ts=make_timestamp(11)
            )
        ],
    )
    unpartitioned_df.write.mode("append").parquet(str(landing_dir))
    backfill.backfill_users(
        warehouse,
        read_landing(spark, str(landing_dir)),
        Span(make_timestamp(11), make_timestamp(12)),
    )
    assert values(warehouse.read(REGISTRATIONS), "email") == [("flat",), ("only",)]


def test_backfill_respects_step_and_excludes_range_end(spark, warehouse):
    hours = (0, 1, 6, 12)
    responses_df = make_dataframe(
        spark,
        schemas.JOKE_RESPONSES,
        (
            make_response(n, make_joke_body(n), logical_ts=make_timestamp(1, n))
            for n in hours
        ),
    )
    summary_df = backfill.backfill_jokes(
        warehouse,
        responses_df,
        Span(make_timestamp(1), make_timestamp(1, 12), step_hours=6),
    )
    assert values(summary_df) == [
        (make_timestamp(1), 1, 1, 1, 0),
        (make_timestamp(1, 6), 1, 1, 1, 0),
    ]
    assert values(warehouse.read(JOKES), "id") == [(0,), (6,)]
    assert finished(warehouse, LOAD_JOKES) == [
        (make_timestamp(1), 1),
        (make_timestamp(1, 6), 1),
    ]


@pytest.mark.parametrize(
    ("job", "mart"), [(COUNT_USERS, USERS_COUNT), (FILL_MART, USERS_MART)]
)
def test_ready_intervals_are_recorded_only_after_merge(warehouse, job, mart):
    append_rows(
        warehouse, REGISTRATIONS, [make_registration(1, 1), make_registration(2, 2)]
    )
    append_rows(
        warehouse,
        JOB_RUNS,
        [
            run(1, LOAD_USERS, make_timestamp(1, 5)),
            run(2, LOAD_USERS, make_timestamp(2), "running"),
        ],
    )
    with failing_commits(mart):
        marts.refresh_ready_intervals(warehouse, job)
    assert finished(warehouse, job) == []
    for _ in range(2):
        marts.refresh_ready_intervals(warehouse, job)
    assert finished(warehouse, job) == [(make_timestamp(1, 5), 1)]
    assert values(warehouse.read(mart), "registration_date") == [(day(1),)]
    assert warehouse.table(mart).version().number == 1


def test_load_marks_interval_ready_even_if_previously_loaded(spark, warehouse):
    # A future timestamp caused by clock skew must not make later runs appear older.
    append_rows(
        warehouse,
        JOB_RUNS,
        [
            run(1, COUNT_USERS, make_timestamp(10))
            | {"ended_ts": make_timestamp(10).replace(year=2999)}
        ],
    )
    for load_number in (1, 2):
        loads.load_users(
            warehouse,
            make_dataframe(
                spark,
                schemas.USER_RESPONSES,
                [make_response(load_number, make_user_body(user(load_number)))],
            ),
        )
        assert [
            values(marts.refresh_ready_intervals(warehouse, COUNT_USERS))
            for _ in range(2)
        ] == [[(make_timestamp(10),)], []]
        assert counts(warehouse) == {10: load_number}


def test_interval_reloaded_during_refresh_remains_pending(warehouse, responses):
    loads.load_users(warehouse, responses)
    reload_df = responses.filter("response_id = 1")
    with mock.patch.object(
        marts, "refresh_counts", lambda *_: loads.load_users(warehouse, reload_df)
    ):
        marts.refresh_ready_intervals(warehouse, COUNT_USERS)
    assert values(marts.refresh_ready_intervals(warehouse, COUNT_USERS)) == [
        (make_timestamp(12),)
    ]


def test_mart_refresh_writes_only_changed_rows(warehouse):
    append_rows(
        warehouse,
        REGISTRATIONS,
        (make_registration(user_id, 1 + user_id % 3) for user_id in range(30)),
    )
    marts.rebuild_detail(warehouse)
    mart = warehouse.table(USERS_MART)
    previous_version = mart.version()
    warehouse.table(REGISTRATIONS).upsert(
        make_dataframe(warehouse.spark, REGISTRATIONS, [make_registration(0, 2)])
    )
    marts.refresh_detail(warehouse, [day(2)])
    [added_file] = set(mart.version().files) - set(previous_version.files)
    assert set(previous_version.files) < set(mart.version().files)
    assert values(
        warehouse.spark.read.parquet(*mart.paths([added_file])), "login_uuid"
    ) == [(uuid(0),)]
    assert [
        mart.read([day(day_of_month).isoformat()]).count() for day_of_month in (1, 2, 3)
    ] == [9, 11, 10]


def test_refresh_interrupted_after_delete_leaves_no_partial_state_on_restart(
    spark, warehouse, monkeypatch
):
    append_rows(warehouse, REGISTRATIONS, [make_registration(1, 1)])
    append_rows(warehouse, USERS_MART, [{"login_uuid": uuid(1)}])
    original_files = list_parquet_files(warehouse.root)
    with mock.patch.object(
        Transaction, "insert", side_effect=SystemExit
    ), pytest.raises(SystemExit):
        marts.refresh_detail(warehouse, None)
    monkeypatch.setattr("hourmill.sources.folders._made", set())
    restarted_warehouse = Warehouse(spark, warehouse.root)
    assert list_parquet_files(warehouse.root) == original_files
    assert values(restarted_warehouse.read(USERS_MART), "registration_date") == [
        (None,)
    ]
    marts.refresh_detail(restarted_warehouse, None)
    assert values(restarted_warehouse.read(USERS_MART), "registration_date") == [
        (day(1),)
    ]
    assert (
        not list_parquet_files(restarted_warehouse.path("staging"))
        and not restarted_warehouse.table(USERS_MART).unlisted_files()
    )


def test_reload_rejects_invalid_dates_and_preserves_counts_for_empty_days(
    spark, warehouse
):
    append_rows(
        warehouse, REGISTRATIONS, [make_registration(1, 1), make_registration(2, 3)]
    )
    append_rows(
        warehouse,
        USERS_COUNT,
        (
            {"registration_date": day(day_of_month), "cnt": 9}
            for day_of_month in (1, 2, 3)
        ),
    )
    invalid_dates = [
        "2026-1-3",
        "2026-01-03\n",
        "\t2026-01-03",
        "2026-01-03 00:00",
        "2026-02-30",
        "0000-01-01",
        "",
        None,
    ]
    requested_dates = [
        *invalid_dates,
        " 2026-01-01 ",
        "2026-01-01",
        "2026-01-02",
        "9999-12-31",
        "0001-01-01",
    ]
    requests_df = make_dataframe(
        spark,
        schemas.RELOAD_REQUESTS,
        (
            {"reload_id": reload_id, "reload_date": date_str}
            for reload_id, date_str in enumerate(requested_dates)
        ),
    )
    assert marts.reload_counts(warehouse, requests_df) == [day(1)]
    assert counts(warehouse) == {1: 1, 2: 9, 3: 9}
    assert values(
        warehouse.read(schemas.REFUSED_RELOADS), "reload_id", "reload_date"
    ) == list(enumerate(invalid_dates))


def test_day_with_late_responses_is_recounted_once(warehouse, responses, monkeypatch):
    monkeypatch.setattr("hourmill.jobs.run_log.utc_now", lambda: make_timestamp(30))
    append_rows(
        warehouse, REGISTRATIONS, [make_registration(1, 10), make_registration(2, 11)]
    )
    stale_run = run(1, COUNT_USERS, make_timestamp(10))
    up_to_date_run = run(2, COUNT_USERS, make_timestamp(11))
    append_rows(
        warehouse,
        JOB_RUNS,
        [
            stale_run | {"ended_ts": make_timestamp(10, 1)},
            up_to_date_run | {"ended_ts": make_timestamp(12)},
        ],
    )
    assert [recount.reload_late_days(warehouse, responses) for _ in range(2)] == [
        [day(10)],
        [],
    ]
    assert counts(warehouse) == {10: 1}


def test_late_responses_are_loaded_before_recounting_old_and_new_dates(
    spark, warehouse
):
    append_rows(
        warehouse, REGISTRATIONS, [make_registration(1, 10), make_registration(2, 5)]
    )
    append_rows(
        warehouse,
        USERS_COUNT,
        (
            {"registration_date": day(day_of_month), "cnt": 1}
            for day_of_month in (5, 10)
        ),
    )
    append_rows(
        warehouse,
        JOB_RUNS,
        [run(1, COUNT_USERS, make_timestamp(10)) | {"ended_ts": make_timestamp(10, 1)}],
    )
    late_responses_df = make_dataframe(
        spark,
        schemas.USER_RESPONSES,
        (make_response(user_id, make_user_body(user(user_id))) for user_id in (2, 3)),
    )
    with failing_commits(USERS_COUNT):
        recount.reload_late_days(warehouse, late_responses_df)
    assert recount.reload_late_days(warehouse, late_responses_df) == [day(10)]
    assert counts(warehouse) == {5: 0, 10: 3}


def test_rebuild_with_duplicate_key_leaves_mart_unchanged(warehouse):
    append_rows(
        warehouse, REGISTRATIONS, [make_registration(1, 1), make_registration(1, 2)]
    )
    append_rows(warehouse, USERS_MART, [{"login_uuid": "kept"}])
    with pytest.raises(KeyViolationError):
        marts.rebuild_detail(warehouse)
    assert values(warehouse.read(USERS_MART), "login_uuid") == [("kept",)]


def test_concurrent_refreshes_do_not_lose_updates(warehouse, monkeypatch):
    append_rows(
        warehouse,
        REGISTRATIONS,
        (make_registration(user_id, 1 + user_id % 3) for user_id in range(7)),
    )
    commit_barrier = threading.Barrier(3, timeout=60)
    original_commit = Table.commit

    def commit_after_barrier(table, *args):
        commit_barrier.wait()
        return original_commit(table, *args)

    monkeypatch.setattr(Table, "commit", commit_after_barrier)
    marts.refresh_concurrently(warehouse, [day(1), day(2), day(3)])
    assert warehouse.read(USERS_MART).count() == 7 and counts(warehouse) == {
        1: 3,
        2: 2,
        3: 2,
    }
    assert not list_parquet_files(warehouse.path("staging"))


def test_replay_recounts_previous_registration_dates_after_failure(spark, warehouse):
    append_rows(warehouse, REGISTRATIONS, [make_registration(1, 1)])
    append_rows(warehouse, USERS_COUNT, [{"registration_date": day(1), "cnt": 1}])
    updates_df = make_dataframe(
        spark,
        schemas.USER_BATCHES,
        [{"batch_id": 1, "executed_ts": make_timestamp(9)} | make_registration(1, 2)],
    )
    with failing_commits(USERS_COUNT):
        replay.replay_and_recount(warehouse, updates_df)
    assert replay.replay_and_recount(warehouse, updates_df) == [day(1), day(2)]
    assert counts(warehouse) == {1: 0, 2: 1}
    assert warehouse.read(recount.DAYS_TO_RECOUNT).isEmpty()


def test_invalid_batches_are_fully_quarantined_exactly_once(spark, warehouse):
    keys_by_batch = {1: ["a", "b"], 2: ["a", "c", "c"], 3: ["d", None]}
    rows = [
        {"batch_id": batch_id, "login_uuid": key}
        for batch_id, batch_keys in keys_by_batch.items()
        for key in batch_keys
    ]
    for _ in range(2):
        valid_df = replay.validate_and_quarantine_batches(
            warehouse, make_dataframe(spark, schemas.USER_BATCHES, rows)
        )
    assert values(valid_df, "batch_id", "login_uuid") == [(1, "a"), (1, "b")]
    assert values(warehouse.read(schemas.BATCH_QUARANTINE), "batch_id") == [
        (2,),
        (2,),
        (2,),
        (3,),
        (3,),
    ]


@pytest.mark.parametrize("stopped_at", [REGISTRATIONS, portions.MERGED_RESPONSES])
def test_restarted_load_skips_completed_chunks_and_applies_each_once(
    warehouse, responses, stopped_at
):
    first_chunk = responses.filter("response_id = 2")
    second_chunk = responses
    portions.load_chunks(warehouse, [first_chunk], "nightly")
    with failing_commits(stopped_at):
        portions.load_chunks(warehouse, [first_chunk, second_chunk], "nightly")
    assert ("fetched last",) in values(warehouse.read(REGISTRATIONS), "email")

    unreadable_chunk = first_chunk.filter("raise_error('read again') IS NULL")
    portions.load_chunks(warehouse, [unreadable_chunk, second_chunk], "nightly")
    assert values(warehouse.read(REGISTRATIONS), "response_id") == [(2,), (3,)]
    assert values(warehouse.read(portions.MERGED_RESPONSES), "response_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert not list_parquet_files(warehouse.path("staging"))
