"""Tests for versioned tables: atomic commits, concurrent writers, file immutability and safe cleanup."""

from __future__ import annotations

import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from hourmill.errors import CommitConflictError, KeyViolationError, MissingArguments
from hourmill.jobs import upkeep
from hourmill.operators.merge import upsert
from hourmill.plans.upkeep import table_compaction
from hourmill.schemas import JOKES, REGISTRATIONS, TEXT, USER_BATCHES, columns
from hourmill.sources import folders
from hourmill.sources.run_areas import RunStagingAreas
from hourmill.sources.table import Transaction
from hourmill.sources.versions import CommitMarker, partition_of
from hourmill.sources.warehouse import Warehouse
from tests.support import (
    make_timestamp,
    make_dataframe,
    list_parquet_files,
    run_sql,
    values,
    write_inputs,
)


def make_jokes_df(spark, **setups):
    return make_dataframe(
        spark,
        JOKES,
        ({"id": ord(key), "setup": setup} for key, setup in setups.items()),
    )


def read_setups(table, **options) -> dict[str, str]:
    return {
        chr(joke_id): setup
        for joke_id, setup in values(table.read(**options), "id", "setup")
    }


def make_users_df(spark, **days):
    rows = (
        {"login_uuid": key, "login_registration_ts": day and make_timestamp(day)}
        for key, day in days.items()
    )
    return make_dataframe(spark, REGISTRATIONS, rows)


def test_new_table_is_empty_and_reopening_preserves_rows(spark, warehouse):
    table = warehouse.table(JOKES)
    assert table.read().schema == JOKES.schema and table.read().isEmpty()
    table.append(make_jokes_df(spark, a="kept"))
    assert read_setups(Warehouse(spark, warehouse.root).table(JOKES)) == {"a": "kept"}


def test_seed_files_are_never_modified(spark, tmp_path):
    seed_dir = write_inputs(
        tmp_path / "seed",
        jokes_every_day=[{"id": ord("a"), "setup": "old"}, {"id": ord("b")}],
    )
    contents_before = {file: file.read_bytes() for file in list_parquet_files(seed_dir)}
    table = Warehouse(spark, str(tmp_path / "with space%20"), seed_dir).table(JOKES)
    table.upsert(make_jokes_df(spark, a="new"))
    table.delete_insert(make_jokes_df(spark, b="newer", c="added"))
    assert read_setups(table) == {"a": "new", "b": "newer", "c": "added"}
    assert upkeep.compact(table).adopted is None
    table.remove_superseded()
    assert read_setups(table) == {"a": "new", "b": "newer", "c": "added"}
    assert {
        file: file.read_bytes() for file in list_parquet_files(seed_dir)
    } == contents_before


def test_uncommitted_changes_are_not_visible_to_readers(spark, warehouse):
    table = warehouse.table(JOKES)
    table.append(make_jokes_df(spark, a="old", b="old").coalesce(1))
    files_before = list_parquet_files(table.location)

    def delete_then_fail(txn):
        txn.delete(make_jokes_df(spark, a="new"))
        assert txn.rows().count() == 1 and read_setups(table) == {
            "a": "old",
            "b": "old",
        }
        raise InterruptedError

    with pytest.raises(InterruptedError):
        table.commit(delete_then_fail)
    assert read_setups(table) == {"a": "old", "b": "old"}
    assert list_parquet_files(table.location) == files_before


def test_conflicting_commit_retries_on_latest_version(spark, warehouse):
    table = warehouse.table(JOKES)
    concurrent_batches = [make_jokes_df(spark, a="rival", b="rival")]

    def merge_with_one_conflict(txn):
        txn.merge(make_jokes_df(spark, a="mine"), upsert)
        if concurrent_batches:
            table.upsert(concurrent_batches.pop())

    assert table.commit(merge_with_one_conflict).number == 2
    assert values(table.read(), "setup") == [("mine",), ("rival",)]
    assert table.unlisted_files(keep_versions=2) == []


def test_commit_raises_conflict_when_retries_are_exhausted(warehouse):
    table = warehouse.table(JOKES)
    with pytest.raises(CommitConflictError):
        table.commit(
            lambda _: table.commit(lambda concurrent_txn: concurrent_txn.clear())
        )


def test_only_one_concurrent_folder_creation_succeeds(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        results = list(
            pool.map(
                lambda n: folders.try_create_folder_atomically(
                    spark, f"{tmp_path}/one", "owner", str(n)
                ),
                range(16),
            )
        )
    assert results.count(True) == 1
    assert [file.read_text() for file in tmp_path.rglob("owner")] == [
        str(results.index(True))
    ]


def test_commit_marker_makes_append_idempotent(spark, warehouse):
    table = warehouse.table(JOKES)
    for marker in (
        CommitMarker("stream", 0),
        CommitMarker("stream", 0),
        CommitMarker("other", 0),
        CommitMarker("stream", 1),
        CommitMarker("stream", 0),
    ):
        table.append(make_jokes_df(spark, a="again"), marker)
    assert table.read().count() == 3


def test_upsert_moves_rows_without_rewriting_unaffected_partitions(spark, warehouse):
    table = warehouse.table(REGISTRATIONS)
    initial_version = table.append(
        make_users_df(spark, alone=1, leaves=2, stays=2, bystander=3, timeless=None)
    )
    upserted_version = table.upsert(
        make_users_df(spark, alone=4, leaves=None, newcomer=3)
    )
    assert set(initial_version.files) < set(upserted_version.files)
    assert values(table.read(["2026-01-01", "2026-01-02"]), "login_uuid") == [
        ("stays",)
    ]
    compacted_version = table.commit(Transaction.fold)
    assert values(table.read(version=upserted_version.number)) == values(table.read())
    assert values(table.read(), "login_uuid", "login_registration_ts") == [
        ("alone", make_timestamp(4)),
        ("bystander", make_timestamp(3)),
        ("leaves", None),
        ("newcomer", make_timestamp(3)),
        ("stays", make_timestamp(2)),
        ("timeless", None),
    ]
    assert {
        partition_of(file)
        for file in set(initial_version.files) & set(compacted_version.files)
    } == {"2026-01-03", "none"}
    assert "2026-01-01" not in map(partition_of, compacted_version.files)
    assert len(table.read(["2026-01-02"]).inputFiles()) == 1


def test_random_writes_and_compactions_match_dict_model(spark, warehouse):
    table, expected, rng = warehouse.table(REGISTRATIONS), {}, random.Random(3)
    for step in range(12):
        batch = {key: rng.choice([None, 1, 2]) for key in rng.sample("abcdefgh", 3)}
        if step % 3 == 2:
            table.commit(lambda txn: txn.delete(make_users_df(spark, **batch)))
            expected = {key: day for key, day in expected.items() if key not in batch}
        else:
            (table.upsert, table.delete_insert)[step % 3](make_users_df(spark, **batch))
            expected |= batch
        if step % 5 == 4:
            assert upkeep.compact(table).changes == ()
        table.remove_superseded()
        actual = values(table.read(), "login_uuid", "login_registration_ts")
        assert actual == sorted(
            (key, day and make_timestamp(day)) for key, day in expected.items()
        )


def test_restore_reverts_to_earlier_version_without_writing_data(spark, warehouse):
    table = warehouse.table(JOKES)
    good_version = table.append(make_jokes_df(spark, a="good"))
    bad_version = table.upsert(make_jokes_df(spark, a="bad", b="bad"))
    files_before = list_parquet_files(table.location)
    table.restore(good_version.number)
    assert (
        read_setups(table) == {"a": "good"}
        and list_parquet_files(table.location) == files_before
    )
    assert read_setups(table, version=bad_version.number) == {"a": "bad", "b": "bad"}

    table.remove_superseded()
    with pytest.raises(AnalysisException):
        table.restore(bad_version.number)
    assert read_setups(table) == {"a": "good"}


def test_added_columns_are_null_for_existing_rows_and_old_schema_writes(
    spark, warehouse
):
    table = warehouse.table(JOKES)
    initial_version = table.append(make_jokes_df(spark, a="early"))
    assert (
        table.add_columns(columns(language=TEXT)).version().files
        == initial_version.files
    )
    table.upsert(make_jokes_df(spark, b="wide").selectExpr("*", "'en' AS language"))
    table.upsert(make_jokes_df(spark, c="narrow"))
    assert values(table.read(), "setup", "language") == [
        ("early", None),
        ("narrow", None),
        ("wide", "en"),
    ]
    with pytest.raises(AnalysisException):
        table.append(
            make_jokes_df(spark, d="lacks a declared column").drop("punchline")
        )


def test_orphan_files_from_other_runs_are_reported_but_not_deleted(spark, warehouse):
    table = warehouse.table(JOKES)
    table.append(make_jokes_df(spark, a="first"))
    current_run_dir = next(Path(table.data_folder).iterdir())
    other_run_dir = shutil.copytree(
        current_run_dir, current_run_dir.with_name("write-of-another-run")
    )
    table.overwrite(make_jokes_df(spark, b="second"))
    table.remove_superseded()
    for path in (other_run_dir, warehouse.root):
        folders.remove_created_folders(spark, str(path))
    assert not current_run_dir.exists()
    assert (
        set(map(Path, table.unlisted_files()))
        == list_parquet_files(other_run_dir)
        != set()
    )


def test_compaction_preserves_rows_and_open_snapshots(spark, warehouse):
    table = warehouse.table(REGISTRATIONS)
    for batch_id in range(3):
        table.append(
            make_users_df(
                spark, **{f"user{batch_id}-{day}": day for day in (1, 2, None)}
            )
        )
    already_compact_files = set(table.append(make_users_df(spark, lone=9)).files) - set(
        table.version(3).files
    )
    snapshot_df = table.read()
    compacted_version = upkeep.compact(table)
    assert values(upkeep.get_partition_stats(table, compacted_version)) == [
        ("2026-01-01", 3, 1),
        ("2026-01-02", 3, 1),
        ("2026-01-09", 1, 1),
        ("none", 3, 1),
    ]
    assert already_compact_files < set(compacted_version.files)
    assert values(snapshot_df) == values(table.read())
    table.remove_superseded()
    assert len(list_parquet_files(table.location)) == 4


def test_compaction_leaves_one_file_per_partition_of_shared_dataset(spark, data_dir):
    daily_counts = run_sql(
        "SELECT coalesce(login_registration_ts::DATE::VARCHAR, 'none') AS label, count(*) AS users"
        " FROM users_registration GROUP BY 1 ORDER BY 1",
        data_dir,
    )
    report_df = table_compaction(spark, data_dir)
    assert values(
        report_df, "day_label", "rows_before", "rows_after", "files_after"
    ) == [
        (row["label"], row["users"], row["users"], 1)
        for row in daily_counts.to_pylist()
    ]
    assert report_df.filter("files_before > 1").count() > daily_counts.num_rows / 2


def test_compaction_splits_output_exceeding_target_file_size(spark, warehouse):
    table = warehouse.table(REGISTRATIONS)
    for batch_id in range(6):
        table.append(
            make_users_df(spark, **{f"user{batch_id}-{n}": 1 for n in range(50)})
        )
    max_file_bytes = max(
        file.stat().st_size for file in list_parquet_files(table.location)
    )
    assert (
        1 < len(upkeep.compact(table, target_bytes=2 * max_file_bytes + 2).files) <= 3
    )
    assert table.read().distinct().count() == table.read().count() == 300


def test_compaction_merges_files_of_unpartitioned_table(spark, warehouse):
    table = warehouse.table(JOKES)
    table.append(make_jokes_df(spark, a="1"))
    table.append(make_jokes_df(spark, b="2"))
    assert len(upkeep.compact(table).files) == 1 and read_setups(table) == {
        "a": "1",
        "b": "2",
    }


def test_import_rejects_duplicate_keys(spark, warehouse):
    with pytest.raises(KeyViolationError):
        upkeep.import_rows(
            warehouse, JOKES, make_dataframe(spark, JOKES, [{"id": 1}, {"id": 1}])
        )
    assert warehouse.read(JOKES).isEmpty()


def test_archive_and_delete_is_idempotent(spark, warehouse):
    warehouse.table(JOKES).append(make_jokes_df(spark, a="goes", b="stays"))
    for _ in range(2):
        archive_table = upkeep.archive_and_delete(
            warehouse, JOKES, make_jokes_df(spark, a="", z="")
        )
    assert (read_setups(warehouse.table(JOKES)), read_setups(archive_table)) == (
        {"b": "stays"},
        {"a": "goes"},
    )


def test_rerun_overwrites_only_its_own_staging_areas(spark, warehouse):
    def make_batch_df(*hours):
        return make_dataframe(
            spark,
            USER_BATCHES,
            (
                {"login_registration_ts": hour and make_timestamp(5, hour)}
                for hour in hours
            ),
        )

    staging_areas = RunStagingAreas(
        warehouse, "users", USER_BATCHES.schema, "login_registration_ts"
    )
    staging_areas.stage(make_batch_df(7, 7.5, 23, None))
    staging_areas.stage(make_batch_df(7.25))
    assert values(staging_areas.read(), "stage_name", "login_registration_ts") == [
        ("users_2026010523", make_timestamp(5, 23)),
        ("users_202601057", make_timestamp(5, 7.25)),
    ]
    staging_areas.drop(["users_202601057", "users_absent"])
    assert (
        staging_areas.names() == {"users_2026010523"}
        and len(list_parquet_files(warehouse.root)) == 1
    )
    staging_areas.drop(staging_areas.names())
    assert staging_areas.read().isEmpty() and not list_parquet_files(warehouse.root)


def test_work_folder_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert folders.reserve_work_folder(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(MissingArguments, match="spark.checkpoint.dir"):
        folders.reserve_work_folder(cluster_spark, "job")
