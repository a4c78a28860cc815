"""Tests for date/time expressions and SQL export."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from hourmill.functions import times
from hourmill.schemas import REGISTRATIONS
from hourmill.session import scoped_settings
from hourmill.sources.sql_export import export_inserts
from tests.support import make_arrow_table, make_timestamp, make_dataframe, values

TS = "login_registration_ts"


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_formatting_ignores_session_time_zone(spark, zone):
    new_york_dst_gap_ts = datetime(2026, 3, 8, 2, 30, 5, 120)
    timestamps = [
        datetime(2025, 12, 31, 23, 59, 59, 999999),
        make_timestamp(1),
        new_york_dst_gap_ts,
        None,
    ]
    df = make_dataframe(
        spark, REGISTRATIONS, ({TS: timestamp} for timestamp in timestamps)
    )
    functions = (
        times.hour_start,
        times.run_key,
        times.interval_label,
        times.microsecond_text,
        times.day_label,
    )
    with scoped_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert values(df.select(*(function(TS) for function in functions))) == [
            (
                datetime(2025, 12, 31, 23),
                "2025123123",
                "20251231235959",
                "2025-12-31 23:59:59.999999",
                "2025-12-31",
            ),
            (
                make_timestamp(1),
                "202601010",
                "20260101000000",
                "2026-01-01 00:00:00.000000",
                "2026-01-01",
            ),
            (
                datetime(2026, 3, 8, 2),
                "202603082",
                "20260308023005",
                "2026-03-08 02:30:05.000120",
                "2026-03-08",
            ),
            (None, None, None, None, "none"),
        ]


def test_date_filter_uses_half_open_day_intervals(spark):
    timestamps = [
        make_timestamp(1, 23.999),
        make_timestamp(2),
        make_timestamp(2, 23.999),
        make_timestamp(3),
        make_timestamp(4, 5),
        make_timestamp(5),
        None,
    ]
    df = make_dataframe(
        spark, REGISTRATIONS, ({TS: timestamp} for timestamp in timestamps)
    )
    filtered_df = df.filter(times.is_on_dates(TS, [date(2026, 1, 4), date(2026, 1, 2)]))
    assert values(filtered_df, TS) == [
        (make_timestamp(2),),
        (make_timestamp(2, 23.999),),
        (make_timestamp(4, 5),),
    ]
    assert df.filter(times.is_on_dates(TS, [])).isEmpty()


def test_exported_insert_statements_round_trip(spark, tmp_path):
    # The SQL injection strings are synthetic test data.
    rows = [
        {
            "login_uuid": "a",
            TS: datetime(2026, 1, 2, 3, 4, 5, 60),
            "login_password": "'); DROP TABLE t; --",
        },
        {
            "login_uuid": "b",
            "name_first": "line\nbreak\\",
            "name_last": "",
            "phone": "''",
            "email": "NULL",
        },
        {
            "login_uuid": "c",
            "age": -3,
            "location_coordinates_latitude": Decimal("-0.005"),
            "cell": "Åß😀 ",
        },
    ]
    export_inserts(
        make_dataframe(spark, REGISTRATIONS, rows), "main.users", str(tmp_path / "sql")
    )
    source_table = make_arrow_table(REGISTRATIONS, rows)
    with duckdb.connect() as connection:
        connection.register("given", source_table)
        connection.execute("CREATE TABLE users AS SELECT * FROM given LIMIT 0")
        connection.execute(
            "".join(
                file.read_text("utf-8") for file in (tmp_path / "sql").glob("part-*")
            )
        )
        loaded_rows = connection.execute("SELECT * FROM users ORDER BY 1").fetchall()
    assert loaded_rows == [tuple(row.values()) for row in source_table.to_pylist()]


def test_export_rejects_sql_injection_in_table_name(spark, tmp_path):
    with pytest.raises(ValueError):
        export_inserts(
            make_dataframe(spark, REGISTRATIONS, []),
            "t; DROP TABLE t",
            str(tmp_path / "sql"),
        )
