"""Read-only plans that audit the loads and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourmill.operators import audits, marts, payloads
from hourmill.operators.history import build_joke_history
from hourmill.operators.profile import profile_columns
from hourmill.schemas import (
    JOKE_RESPONSES,
    JOKES,
    REGISTRATIONS,
    USER_RESPONSES,
    USERS_COUNT,
    USERS_MART,
)
from hourmill.sources.inputs import read_input


def registration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every registration column: null, blank and distinct counts, and max length."""
    return profile_columns(read_input(spark, data_dir, REGISTRATIONS))


def load_audit_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed user rows per logical hour as duplicate, rejected, superseded, updated or inserted."""
    parsed = payloads.parse_users(read_input(spark, data_dir, USER_RESPONSES))
    return audits.hourly_reconciliation(
        parsed, read_input(spark, data_dir, REGISTRATIONS), "login_uuid"
    )


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful user responses per hour and flag outliers against the baseline for that hour of day."""
    return audits.find_volume_anomalies(read_input(spark, data_dir, USER_RESPONSES))


def users_moved_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count existing users the load moves between each pair of registration dates, leaving the old count stale."""
    users = payloads.sound(
        payloads.parse_users(read_input(spark, data_dir, USER_RESPONSES))
    )
    return audits.count_registration_date_changes(
        users, read_input(spark, data_dir, REGISTRATIONS)
    )


def users_mart_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose rows differ between the detail mart and the registration table."""
    registrations = read_input(spark, data_dir, REGISTRATIONS)
    return marts.find_mart_mismatches(
        registrations, read_input(spark, data_dir, USERS_MART)
    )


def users_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the count mart's daily totals with the registration table and the detail mart."""
    return marts.compute_count_drift(
        *(
            read_input(spark, data_dir, spec)
            for spec in (USERS_COUNT, REGISTRATIONS, USERS_MART)
        )
    )


def jokes_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision of every joke, including those that the upsert overwrites."""
    valid_jokes = payloads.sound(
        payloads.parse_jokes(read_input(spark, data_dir, JOKE_RESPONSES))
    )
    return build_joke_history(valid_jokes, read_input(spark, data_dir, JOKES))
