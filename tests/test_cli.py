"""End-to-end CLI tests that run commands in sequence against one warehouse, as an operator would."""

from __future__ import annotations

import shlex

import pytest

from hourmill import cli, schemas
from hourmill.session import scoped_settings
from hourmill.sources.database import SETTING_PREFIX, embedded_database
from tests.support import (
    make_timestamp,
    make_joke_body,
    make_response,
    user,
    make_user_body,
    uuid,
    values,
    write_inputs,
)


@pytest.fixture
def hourmill(warehouse, tmp_path):
    input_dir = write_inputs(
        tmp_path / "inputs",
        user_responses=[make_response(1, make_user_body(user(1, nat="XY")))],
        joke_responses=[make_response(1, make_joke_body(1))],
        users_registration=[
            {"login_uuid": uuid(2), "login_registration_ts": make_timestamp(2)}
        ],
        user_batches=[
            {
                "batch_id": 1,
                "executed_ts": make_timestamp(9),
                "login_uuid": uuid(2),
                "login_registration_ts": make_timestamp(3),
            }
        ],
        reload_requests=[{"reload_id": 1, "reload_date": "2026-01-02"}],
    )
    placeholders = {
        "at": f"--warehouse {warehouse.root} --seed {input_dir}",
        "input": f"--input {input_dir}",
        "out": tmp_path,
    }
    return lambda command: cli.main(shlex.split(command.format(**placeholders)))


def test_exits_on_missing_required_arguments(capsys):
    with pytest.raises(SystemExit):
        cli.main(["load-users"])
    assert "--warehouse, --input" in capsys.readouterr().err


def test_load_and_repair_commands_update_daily_counts(hourmill, warehouse):
    def read_daily_counts():
        return {
            day.day: cnt for day, cnt in values(warehouse.read(schemas.USERS_COUNT))
        }

    hourmill("create-tables {at}")
    hourmill("catch-up users {at} {input} --start 2026-01-01 --end 2026-02-01")
    hourmill("refresh-marts {at}")
    assert read_daily_counts() == {10: 1}
    hourmill("reload-counts {at} {input}")
    assert read_daily_counts() == {2: 1, 10: 1}
    hourmill("merge-batches {at} {input} --mode recount")
    assert read_daily_counts() == {2: 0, 3: 1, 10: 1}
    hourmill("rebuild-marts {at}")
    assert read_daily_counts() == {3: 1, 10: 1}
    hourmill("restore users_count 1 {at}")
    assert read_daily_counts() == {10: 1}


def test_batch_and_stream_share_a_table(spark, hourmill, warehouse, capsys, tmp_path):
    hourmill("stream users {at} {input}")
    hourmill(
        "export-sql users_registration {at} --database-table stg.users --output {out}/sql"
    )
    assert [
        line.count(", ") + 1
        for (line,) in values(spark.read.text(str(tmp_path / "sql")))
    ] == [19, 19]
    hourmill("load-and-refresh {at} {input}")
    hourmill("load-users {at} {input} --add-member nat")
    hourmill("refresh-marts {at} --day 2026-01-02")
    assert values(warehouse.read(schemas.REGISTRATIONS), "response_id", "nat") == [
        (1, "XY"),
        (None, None),
    ]
    hourmill("compact users_mart {at}")
    hourmill("unlisted-files users_mart {at} --keep-versions 1")
    assert (
        warehouse.read(schemas.USERS_MART).count() == 2
        and ".parquet" in capsys.readouterr().out
    )


def test_export_commands_write_rows(spark, hourmill, tmp_path):
    hourmill("load-jokes {at} {input} --staged")
    hourmill(
        "export-sql jokes_every_day {at} --database-table public.jokes --output {out}/sql"
    )
    hourmill("archive jokes {input} --output {out}/archive")
    hourmill("plan joke_lines {input} --output {out}/lines")
    with embedded_database(spark) as database:
        settings = {
            SETTING_PREFIX + name: getattr(database, name)
            for name in ("url", "user", "password")
        }
        with scoped_settings(spark, settings):
            hourmill("publish jokes_every_day {at} --database-table jokes")
            hourmill(
                "extract jokes_every_day --database-table jokes --output {out}/extract"
            )
    for name, file_format in {
        "sql": "text",
        "archive": "json",
        "lines": "parquet",
        "extract": "parquet",
    }.items():
        assert spark.read.load(str(tmp_path / name), file_format).count() == 1
