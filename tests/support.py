"""Helpers for building small tables and comparing results. All personal data and passwords are synthetic."""

from __future__ import annotations

import io
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hourmill import schemas
from hourmill.schemas import TableSpec
from hourmill.sources.table import Table
from hourmill.sources.versions import Version
from hourmill.sources.warehouse import Warehouse

INPUT_TABLES = (
    *schemas.CORE_TABLES,
    schemas.USER_RESPONSES,
    schemas.JOKE_RESPONSES,
    schemas.USER_BATCHES,
    schemas.JOB_SCHEDULES,
    schemas.JOB_RUNS,
    schemas.RELOAD_REQUESTS,
)
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_timestamp(day: int, hour: float = 0) -> datetime:
    """Return a timestamp ``hour`` hours after the start of the given day in January 2026."""
    return datetime(2026, 1, day) + timedelta(hours=hour)


def uuid(number: int) -> str:
    return f"{number:08x}-aaaa-4bbb-8ccc-dddddddddddd"


def user(number: int = 1, **changes: object) -> dict:
    """Build a valid API user payload. Keyword ``a__b`` sets nested field ``a.b``; a value of ``...`` removes it."""
    payload = {
        "login": {
            "uuid": uuid(number),
            "username": f"user{number}",
            "password": "made-up-secret",
        },
        "name": {"title": "Mx", "first": "Ada", "last": "O'Test"},
        "location": {
            "street": {"number": 7, "name": "Mill Lane"},
            "city": "Testham",
            "state": "Testshire",
            "country": "Testland",
            "postcode": "00123",
            "coordinates": {"latitude": "1.2345", "longitude": "-1.2345"},
        },
        "email": f"user{number}@mail.example",
        "dob": {"age": 50},
        "registered": {"age": 3, "date": "2020-02-03"},
        "phone": "+999 1",
        "cell": "+999 2",
    }
    for path, value in changes.items():
        *parents, name = path.split("__")
        node = payload
        for parent in parents:
            node = node[parent]
        if value is ...:
            del node[name]
        else:
            node[name] = value
    return payload


def make_user_body(*users: object) -> str:
    return json.dumps({"results": list(users)})


def make_joke_body(
    joke_id: object, setup: object = "Why?", punchline: object = "Because."
) -> str:
    return json.dumps(
        {"id": joke_id, "type": "general", "setup": setup, "punchline": punchline}
    )


def make_response(response_id: int, body: str | None, **changes: object) -> dict:
    """Build a raw response row for one request attempt. By default, ``fetched_ts`` increases with ``response_id``."""
    return {
        "response_id": response_id,
        "request_id": response_id,
        "try_number": 1,
        "logical_ts": make_timestamp(10),
        "fetched_ts": make_timestamp(10, 1) + timedelta(seconds=response_id),
        "status_code": 200,
        "elapsed_ms": 100,
        "body": body,
    } | changes


def make_arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema))


def make_dataframe(
    spark: SparkSession, spec: TableSpec, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def append_rows(warehouse: Warehouse, spec: TableSpec, rows: Iterable[dict]) -> None:
    warehouse.table(spec).append(make_dataframe(warehouse.spark, spec, rows))


@contextmanager
def failing_commits(
    spec: TableSpec,
    surfaces_as: type[Exception] = InterruptedError,
    after_commit: bool = False,
) -> Iterator[None]:
    """Inject a failure just before or after the table's first data-changing commit and assert that the block raises."""
    original_publish = Table._publish

    def publish_with_failure(table: Table, version: Version) -> bool:
        if (
            table.spec.name != spec.name
            or version.number == 0
            or version.files == table.version().files
        ):
            return original_publish(table, version)
        if after_commit:
            original_publish(table, version)
        raise InterruptedError("stopped by the test")

    with mock.patch.object(Table, "_publish", publish_with_failure), pytest.raises(
        surfaces_as, match="stopped by the test"
    ):
        yield


def write_inputs(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet under ``data_dir`` and return its path. Omitted tables are written empty."""
    for spec in INPUT_TABLES:
        table_dir = data_dir / f"{spec.name}.parquet"
        table_dir.mkdir(parents=True)
        pq.write_table(
            make_arrow_table(spec, tables.get(spec.name, [])),
            table_dir / "part-0.parquet",
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls last."""
    collected = (tuple(row) for row in df.select(*(columns or ["*"])).collect())
    return sorted(collected, key=lambda row: [(value is None, value) for value in row])


def list_parquet_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("part-*.parquet"))


@contextmanager
def written_plans() -> Iterator[list[tuple[str, str]]]:
    """Capture the output path and formatted query plan of every Parquet write in the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(
        writer: DataFrameWriter, path: str, *args: object, **kwargs: object
    ) -> None:
        with redirect_stdout(io.StringIO()) as stdout:
            writer._df.explain("formatted")
        plans.append((path, stdout.getvalue()))
        original_write(writer, path, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def count_shuffles_with_column(pattern: str, plans: Iterable[tuple[str, str]]) -> int:
    """Count the shuffles with an input column matching ``pattern``, excluding aggregation buffers."""
    exchange_regex = re.compile(rf"\) Exchange\nInput .*\b{pattern}#")
    return sum(len(exchange_regex.findall(plan)) for _, plan in plans)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the tables of ``data_dir`` as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def _to_row_multiset(table: pa.Table) -> Counter:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame and the DuckDB query have the same column names, types and rows, ignoring row order."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus rows such as {extra[:2]}; {len(missing)} lacking rows such as {missing[:2]}"
