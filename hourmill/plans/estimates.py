"""Plans that compute approximate results from sketches, within stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourmill.jobs.fetch import USER_POLICY
from hourmill.operators import sketches
from hourmill.operators.audits import union_responses
from hourmill.operators.key_filter import build_bloom_filter, probe_bloom_filter
from hourmill.operators.payloads import extract_first_uuids
from hourmill.schemas import JOKE_RESPONSES, REGISTRATIONS, USER_BATCHES, USER_RESPONSES
from hourmill.sources.folders import checkpoint_to_shared_folder
from hourmill.sources.inputs import read_input


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users received per day, per month and overall from checkpointed daily sketches."""
    daily_sketches_df = sketches.build_daily_user_sketches(
        extract_first_uuids(read_input(spark, data_dir, USER_RESPONSES))
    )
    return sketches.estimate_distinct_users_by_period(
        checkpoint_to_shared_folder(daily_sketches_df, "user-sketches")
    )


def approx_fetch_latency(
    spark: SparkSession, data_dir: str, limit_ms: int = USER_POLICY.timeout_ms
) -> DataFrame:
    """Estimate daily latency percentiles and the number of attempts exceeding ``limit_ms`` for both services."""
    users_df, jokes_df = (
        read_input(spark, data_dir, spec) for spec in (USER_RESPONSES, JOKE_RESPONSES)
    )
    return sketches.estimate_latency_percentiles(
        union_responses(users_df, jokes_df), limit_ms
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find UUIDs that account for more than ``share`` of all responses and therefore cause skew in merges."""
    uuids_df = extract_first_uuids(read_input(spark, data_dir, USER_RESPONSES))
    return sketches.find_frequent_keys(uuids_df, "login_uuid", share).withColumnRenamed(
        "occurrences", "responses"
    )


def approx_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each key in the pending batches may already be stored, using a checkpointed Bloom filter."""
    bloom_filter_df = build_bloom_filter(
        read_input(spark, data_dir, REGISTRATIONS), "login_uuid"
    )
    checkpointed_filter_df = checkpoint_to_shared_folder(bloom_filter_df, "key-filter")
    return probe_bloom_filter(
        checkpointed_filter_df, read_input(spark, data_dir, USER_BATCHES), "login_uuid"
    )
