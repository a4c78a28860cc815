"""Tests for physical plan properties that determine whether jobs scale to large tables."""

from __future__ import annotations

import re
from datetime import date

import pytest

from hourmill.jobs.marts import read_registrations
from hourmill.jobs.replay import get_last_executed_rows
from hourmill.operators import drift, payloads
from hourmill.operators.marts import compute_daily_counts
from hourmill.schemas import REGISTRATIONS, USER_BATCHES, USER_RESPONSES
from hourmill.session import scoped_settings
from hourmill.sources.inputs import read_input
from hourmill.streaming.runner import build_seen_responses_spec
from tests.support import make_timestamp, make_dataframe, append_rows, values

MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def explained(capsys):
    def explain(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("selection", [payloads.sound, payloads.unsound])
def test_filters_do_not_reparse_json_and_codegen_stays_within_jit_limit(
    spark, data_dir, explained, selection
):
    df = selection(payloads.parse_users(read_input(spark, data_dir, USER_RESPONSES)))
    initial_parses = 1
    number_format_reparses = 1
    long_body_fallback_parses = 2
    assert (
        explained(df).count("parseJson")
        == initial_parses + number_format_reparses + long_body_fallback_parses
    )
    assert "Python" not in explained(df)
    df.collect()
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explained(df, "codegen"))
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_drift_report_does_not_shuffle_bodies_by_key(spark, data_dir, explained):
    plan = explained(
        drift.profile_json_paths(read_input(spark, data_dir, USER_RESPONSES)), "simple"
    )
    downstream_plan, upstream_plan = plan.split("MapInPandas")
    assert "body" not in downstream_plan and "hashpartitioning" not in upstream_plan


def test_last_executed_rows_use_partial_aggregation_and_one_shuffle(
    spark, data_dir, explained
):
    plan = explained(
        get_last_executed_rows(read_input(spark, data_dir, USER_BATCHES)), "simple"
    )
    assert plan.count("Exchange") == 1 and "partial_max_by" in plan.split("Exchange")[1]


def test_daily_count_prunes_partitions_and_columns(warehouse, explained):
    append_rows(
        warehouse,
        REGISTRATIONS,
        (
            {"login_uuid": str(day), "login_registration_ts": make_timestamp(day)}
            for day in (1, 2, 3)
        ),
    )
    counts_df = compute_daily_counts(read_registrations(warehouse, [date(2026, 1, 2)]))
    assert ["day_label=2026-01-02" in file for file in counts_df.inputFiles()] == [True]
    assert "ReadSchema: struct<login_registration_ts:timestamp_ntz>" in explained(
        counts_df
    )


def test_deduplication_scans_only_matching_date_partitions(spark, warehouse):
    seen_spec = build_seen_responses_spec("seen")
    append_rows(
        warehouse,
        seen_spec,
        ({"response_id": day, "fetched_ts": make_timestamp(day)} for day in (1, 2, 3)),
    )
    incoming_df = make_dataframe(
        spark,
        seen_spec,
        (
            {"response_id": response_id, "fetched_ts": make_timestamp(2)}
            for response_id in (2, 9)
        ),
    )
    new_df = warehouse.table(seen_spec).draft().lacking(incoming_df)
    assert len(new_df.inputFiles()) == 1 and values(new_df, "response_id") == [(9,)]


def test_large_write_splits_skewed_partition_across_tasks(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("hourmill.sources.folders.SMALL_WRITE_BYTES", 0)
    day_offset_expr = "IF(id % 3 = 0, 0, 1 + id % 20)"
    df = spark.range(0, 300_000, numPartitions=16).selectExpr(
        "xxhash64(id) AS response_id",
        f"TIMESTAMP_NTZ'2026-01-01' + INTERVAL 1 DAY * {day_offset_expr} AS fetched_ts",
    )
    table = warehouse.table(build_seen_responses_spec("seen"))
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "300k"}
    ):
        written_files = table.append(df)
    rows_per_file = [
        row_count
        for (row_count,) in values(
            table.scan_with_files(written_files).groupBy("data_file").count(), "count"
        )
    ]
    assert (
        sum(rows_per_file) == 300_000
        and max(rows_per_file) < 35_000
        and len(rows_per_file) < 40
    )
