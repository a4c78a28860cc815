"""Plans that validate and merge pending batches and report the resulting changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmill.functions.times import timestamp_literal
from hourmill.jobs.replay import (
    validate_and_quarantine_batches,
    get_last_executed_rows,
    merge_newest,
    replay,
    replay_and_recount,
)
from hourmill.operators import batches, history
from hourmill.plans.defaults import ROLLBACK_CUTOFF
from hourmill.schemas import REGISTRATIONS, USER_BATCHES, USERS_COUNT
from hourmill.sources.folders import checkpoint_to_shared_folder
from hourmill.sources.inputs import read_input
from hourmill.sources.table import Transaction
from hourmill.sources.warehouse import Warehouse


def _admit_input_batches(warehouse: Warehouse, data_dir: str) -> DataFrame:
    return validate_and_quarantine_batches(
        warehouse, read_input(warehouse.spark, data_dir, USER_BATCHES)
    )


def _read_accepted_and_stored(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    validated = batches.validate_batches(read_input(spark, data_dir, USER_BATCHES))
    return validated.accepted, read_input(spark, data_dir, REGISTRATIONS)


def batch_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key violations and pass/fail status per batch, and quarantine the rows of failed batches."""
    pending = read_input(spark, data_dir, USER_BATCHES)
    validate_and_quarantine_batches(Warehouse.scratch(spark), pending)
    return batches.key_validation_report(pending)


def batches_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registration table as if every accepted batch had been upserted in execution order."""
    warehouse = Warehouse.scratch(spark, data_dir)
    replay(warehouse, _admit_input_batches(warehouse, data_dir))
    return warehouse.read(REGISTRATIONS)


def batches_merge_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registration table after a merge that keeps each user's latest row by registration time."""
    warehouse = Warehouse.scratch(spark, data_dir)
    merge_newest(warehouse, _admit_input_batches(warehouse, data_dir))
    return warehouse.read(REGISTRATIONS)


def partitioned_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the batches, rewrite the affected date partitions, and report daily inserts, updates and moves."""
    warehouse = Warehouse.scratch(spark)
    existing = read_input(spark, data_dir, REGISTRATIONS)
    warehouse.table(REGISTRATIONS).append(existing)
    accepted = _admit_input_batches(warehouse, data_dir)
    replay(warehouse, accepted)
    warehouse.table(REGISTRATIONS).commit(Transaction.fold)
    latest_rows = get_last_executed_rows(
        accepted.select("login_uuid", "login_registration_ts", *batches.EXECUTION_ORDER)
    )
    return batches.daily_merge_reconciliation(
        existing, latest_rows, warehouse.read(REGISTRATIONS)
    )


def users_rollback(
    spark: SparkSession, data_dir: str, cut: datetime = ROLLBACK_CUTOFF
) -> DataFrame:
    """Merge the batches executed before ``cut``, merge the rest, then roll back the second merge."""
    warehouse = Warehouse.scratch(spark, data_dir)
    accepted = _admit_input_batches(warehouse, data_dir)
    before_cutoff = F.col("executed_ts") < timestamp_literal(cut)
    restore_version = replay(warehouse, accepted.filter(before_cutoff))
    replay(warehouse, accepted.filter(~before_cutoff))
    warehouse.table(REGISTRATIONS).restore(restore_version.number)
    return warehouse.read(REGISTRATIONS)


def users_count_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the batches and return the count mart with the affected dates recounted and flagged ``repaired``."""
    warehouse = Warehouse.scratch(spark, data_dir)
    affected_dates = replay_and_recount(
        warehouse, _admit_input_batches(warehouse, data_dir)
    )
    return warehouse.read(USERS_COUNT).withColumn(
        "repaired", F.col("registration_date").isin(affected_dates)
    )


def users_count_serial_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the counts that merging and recounting one batch at a time would produce with the actual counts."""
    mart = Warehouse.scratch(spark, data_dir).table(USERS_COUNT)
    counts = history.replay_serial_counts(
        *_read_accepted_and_stored(spark, data_dir), mart.read()
    )
    report = checkpoint_to_shared_folder(counts, "serial-counts")
    mart.overwrite(report)
    return report


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a change data feed with one record per accepted row for downstream consumers."""
    feed = history.build_change_feed(*_read_accepted_and_stored(spark, data_dir))
    return checkpoint_to_shared_folder(feed, "change-feed")


def users_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of every user, with a validity period for each version."""
    versions = history.build_user_history(*_read_accepted_and_stored(spark, data_dir))
    return checkpoint_to_shared_folder(versions, "users-history")


def merge_batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each batch is accepted, its insert and update counts, and how many rows survive the merge."""
    return batches.compute_merge_stats(
        read_input(spark, data_dir, USER_BATCHES),
        read_input(spark, data_dir, REGISTRATIONS),
    )


def late_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose newer registration is overwritten because a run for an earlier hour executed last."""
    return batches.find_stale_overwrites(*_read_accepted_and_stored(spark, data_dir))
