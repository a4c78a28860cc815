"""Key validation and merge statistics for batches of typed user records.

The result of upserting the batches sequentially is computed per key in a single pass, without looping over them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.functions.times import day_label
from hourmill.operators.merge import get_latest_per_key
from hourmill.operators.skew import join_lookup
from hourmill.schemas import USER_COLUMNS
from hourmill.sources.folders import checkpoint_to_shared_folder

EXECUTION_ORDER = ("executed_ts", "batch_id")

_BATCH_ROW_KEY = ["batch_id", "login_uuid"]


class BatchValidationResult(NamedTuple):
    """Batch rows, split by whether their batch passed key validation."""

    accepted: DataFrame
    rejected: DataFrame


def _key_counts(batches: DataFrame) -> DataFrame:
    return batches.groupBy(*_BATCH_ROW_KEY).agg(F.count("*").alias("occurrences"))


def validate_batches(batches: DataFrame) -> BatchValidationResult:
    """Validate keys, rejecting the entire batch if it contains a null or duplicate key."""
    invalid_keys = _key_counts(batches).filter("login_uuid IS NULL OR occurrences > 1")
    failed = checkpoint_to_shared_folder(
        invalid_keys.selectExpr("batch_id", "true AS failed").distinct(),
        "failed-batches",
    )
    flagged = join_lookup(batches, failed, "batch_id", "left")
    return BatchValidationResult(
        flagged.filter("failed IS NULL").drop("failed"),
        flagged.filter("failed").drop("failed"),
    )


def key_validation_report(batches: DataFrame) -> DataFrame:
    """Count the null keys, duplicate keys and duplicate keys with conflicting values in each batch."""
    return (
        batches.groupBy("batch_id", *USER_COLUMNS)
        .count()
        .groupBy(*_BATCH_ROW_KEY)
        .agg(F.sum("count").alias("occurrences"), F.count("*").alias("variants"))
        .groupBy("batch_id")
        .agg(
            F.sum("occurrences").alias("row_count"),
            F.expr("sum(IF(login_uuid IS NULL, occurrences, 0))").alias("null_keys"),
            F.expr("count_if(login_uuid IS NOT NULL AND occurrences > 1)").alias(
                "repeated_keys"
            ),
            F.expr("count_if(login_uuid IS NOT NULL AND variants > 1)").alias(
                "conflicting_keys"
            ),
        )
        .selectExpr("*", "null_keys = 0 AND repeated_keys = 0 AS passed")
    )


def compute_merge_stats(batches: DataFrame, target: DataFrame) -> DataFrame:
    """Report whether each batch was accepted, with its inserted, updated and surviving row counts."""
    execution_order = F.struct(*EXECUTION_ORDER)
    batch_bounds = (
        validate_batches(batches)
        .accepted.groupBy("login_uuid")
        .agg(
            F.min_by("batch_id", execution_order).alias("first_batch"),
            F.max_by("batch_id", execution_order).alias("last_batch"),
        )
        .join(target.selectExpr("login_uuid", "true AS known"), "login_uuid", "left")
    )
    merge_flags = batch_bounds.selectExpr(
        "stack(2, first_batch, known IS NULL, false, last_batch, false, true) AS (batch_id, inserts, survives)"
    )
    totals = (
        _key_counts(batches)
        .selectExpr(
            "batch_id",
            "occurrences",
            "login_uuid IS NOT NULL AND occurrences = 1 AS good_key",
        )
        .unionByName(merge_flags, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            F.sum("occurrences").alias("row_count"),
            F.bool_and("good_key").alias("accepted"),
            F.count_if("inserts").alias("inserted"),
            F.count_if("survives").alias("surviving"),
        )
    )
    updated_expr = "IF(accepted, row_count - inserted, 0) AS updated"
    return totals.selectExpr(
        "batch_id", "row_count", "accepted", "inserted", updated_expr, "surviving"
    )


def find_stale_overwrites(accepted: DataFrame, target: DataFrame) -> DataFrame:
    """Find users whose last upserted row has an older registration time than one of their previous rows."""
    updates = accepted.selectExpr(
        "login_uuid", *EXECUTION_ORDER, "login_registration_ts AS kept_ts"
    )
    latest_updates = get_latest_per_key(
        updates, ["login_uuid"], EXECUTION_ORDER, F.max("kept_ts").alias("newest_sent")
    )
    return (
        latest_updates.join(
            target.select("login_uuid", "login_registration_ts"), "login_uuid", "left"
        )
        .selectExpr(
            "login_uuid",
            "batch_id",
            "kept_ts",
            "greatest(newest_sent, login_registration_ts) AS newest_ts",
        )
        .filter("NOT kept_ts <=> newest_ts")
    )


def daily_merge_reconciliation(
    before: DataFrame, upserted: DataFrame, after: DataFrame
) -> DataFrame:
    """Reconcile daily row counts before and after a merge with the rows inserted, updated or moved between days."""
    day = day_label("login_registration_ts")
    transitions = upserted.select("login_uuid", day.alias("new_day")).join(
        before.select("login_uuid", day.alias("old_day")), "login_uuid", "left"
    )
    change_type = "CASE WHEN old_day IS NULL THEN 'inserted' WHEN old_day = new_day THEN 'updated' ELSE 'moved_in' END"
    events = (
        transitions.selectExpr(
            f"stack(2, new_day, {change_type}, nullif(old_day, new_day), 'moved_out') AS (day_label, kind)"
        )
        .filter("day_label IS NOT NULL")
        .union(before.select(day, F.lit("rows_before")))
        .union(after.select(day, F.lit("rows_after")))
    )
    kinds = (
        "rows_before",
        "inserted",
        "updated",
        "moved_in",
        "moved_out",
        "rows_after",
    )
    return events.groupBy("day_label").agg(
        *(F.expr(f"count_if(kind = '{kind}')").alias(kind) for kind in kinds)
    )
