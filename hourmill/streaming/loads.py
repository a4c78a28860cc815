"""Streaming jobs that incrementally update the keyed tables and marts as responses arrive.

Each stored row records its source response, so responses can arrive out of order and late data
is never dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourmill.jobs.loads import screened_jokes, screened_users
from hourmill.jobs.marts import refresh_counts, refresh_detail
from hourmill.jobs.portions import PROVENANCE_COLUMNS, upsert_if_newer
from hourmill.operators.intervals import LOAD_USERS, get_successful_runs
from hourmill.operators.marts import (
    compute_daily_counts,
    with_registration_date,
    collect_distinct_days,
)
from hourmill.operators.merge import get_latest_per_key, select_matching
from hourmill.operators.payloads import FETCH_ORDER, parse_users, sound
from hourmill.schemas import (
    DATE,
    JOB_RUNS,
    JOKE_RESPONSES,
    JOKES,
    LONG,
    REGISTRATIONS,
    TEXT,
    TIME,
    USER_RESPONSES,
    USERS_COUNT,
    TableSpec,
    columns,
)
from hourmill.sources.versions import CommitMarker
from hourmill.streaming.runner import (
    Follower,
    first_arrivals,
    build_seen_responses_spec,
)

SERVED_JOKES = build_seen_responses_spec("served_jokes")
USER_DAYS = TableSpec(
    "user_days", columns(login_uuid=TEXT, registration_date=DATE), ("login_uuid",)
)
LOADED_HOURS = TableSpec(
    "loaded_hours", columns(logical_ts=TIME), ("logical_ts",), single_file=True
)


def follow_users(follower: Follower, refresh_mart: bool = False) -> None:
    """Upsert each micro-batch of user responses, then optionally refresh the affected days in the detail mart."""
    warehouse = follower.warehouse
    stream_name = "users_and_mart" if refresh_mart else "users"

    def process_batch(responses: DataFrame, marker: CommitMarker) -> None:
        with screened_users(warehouse, responses, stream_name) as parsed_df:
            valid_users = sound(parsed_df)
            upsert_if_newer(warehouse, valid_users, stream_name, marker)
            if refresh_mart:
                refresh_detail(
                    warehouse,
                    collect_distinct_days(valid_users, "logical_ts"),
                    stream_name,
                )

    follower.run(stream_name, follower.read(USER_RESPONSES), process_batch)


def _merge_served_counts(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep the most recently fetched row for each joke and sum its ``served`` counts."""
    combined_df = stored.unionByName(batch.select(*stored.columns))
    merged_df = get_latest_per_key(
        combined_df, key, FETCH_ORDER, F.sum("served").alias("total")
    )
    return merged_df.withColumn("served", F.col("total"))


def follow_jokes(follower: Follower) -> None:
    """Upsert each micro-batch of joke responses, tracking the number of responses per joke in ``served``."""
    warehouse = follower.warehouse
    stream_name = "jokes"
    table = warehouse.table(JOKES).add_columns(
        StructType([*PROVENANCE_COLUMNS, *columns(served=LONG)])
    )

    def process_batch(responses: DataFrame, marker: CommitMarker) -> None:
        with (
            screened_jokes(warehouse, responses, stream_name) as parsed_df,
            first_arrivals(warehouse, SERVED_JOKES, sound(parsed_df), marker) as jokes,
        ):
            batch = get_latest_per_key(
                jokes, JOKES.key, FETCH_ORDER, F.count("*").alias("served")
            )
            table.merge(batch, _merge_served_counts, marker)

    follower.run(stream_name, follower.read(JOKE_RESPONSES), process_batch)


def _merge_count_deltas(
    stored: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply signed deltas to the stored counts, dropping days with no remaining users."""
    return (
        stored.unionByName(changes)
        .groupBy(*key)
        .agg(F.sum("cnt").alias("cnt"))
        .filter("cnt > 0")
    )


def _get_latest_user_days(responses: DataFrame) -> DataFrame:
    """Return the logical date of each user's latest valid response."""
    valid_users = sound(parse_users(responses))
    user_days = valid_users.selectExpr(
        "login_uuid", "to_date(logical_ts) AS registration_date", *FETCH_ORDER
    )
    return get_latest_per_key(user_days, USER_DAYS.key, FETCH_ORDER)


def _compute_count_deltas(updates_df: DataFrame, user_days: DataFrame) -> DataFrame:
    """Emit +1 for the new date and -1 for any previous date, for each user who is new or has a newer response."""
    order_expr = f"struct({', '.join(FETCH_ORDER)})"
    matched_df = select_matching(user_days, updates_df, USER_DAYS.key)
    previous_df = matched_df.selectExpr(
        "login_uuid", "registration_date AS left_date", f"{order_expr} AS held"
    )
    return (
        updates_df.join(previous_df, "login_uuid", "left")
        .filter(f"held IS NULL OR held < {order_expr}")
        .selectExpr("stack(2, registration_date, 1, left_date, -1)")
        .toDF("registration_date", "cnt")
        .dropna()
    )


def follow_counts(follower: Follower) -> None:
    """Keep the count mart exact by incrementing each user's new date and decrementing the previous one.

    The first run seeds the user dates and the counts from the registration table. After that,
    the stream must be the count mart's only writer.
    """
    warehouse = follower.warehouse
    stream_name = "counts"
    user_days = warehouse.table(USER_DAYS).add_columns(PROVENANCE_COLUMNS)
    counts = warehouse.table(USERS_COUNT)
    registrations = warehouse.read(REGISTRATIONS)
    seed_marker = CommitMarker(f"{stream_name}:seed", 0)
    counts.overwrite(compute_daily_counts(registrations), seed_marker)
    user_days.overwrite(with_registration_date(registrations), seed_marker)

    def process_batch(responses: DataFrame, marker: CommitMarker) -> None:
        with warehouse.staged(
            USER_DAYS.name, stream_name, _get_latest_user_days(responses)
        ) as updates_df:
            # Commit the counts first: a retry can only recompute the deltas while the previous dates are stored.
            counts.merge(
                _compute_count_deltas(updates_df, user_days.read()),
                _merge_count_deltas,
                marker,
            )
            user_days.upsert_newer(updates_df, FETCH_ORDER, marker)

    follower.run(stream_name, follower.read(USER_RESPONSES), process_batch)


def follow_run_log(follower: Follower) -> None:
    """Refresh a day's count when the run log shows a successful user load for it, and record the loaded hours."""
    warehouse = follower.warehouse
    stream_name = "run_log"

    def process_batch(successful_runs: DataFrame, marker: CommitMarker) -> None:
        if days := collect_distinct_days(successful_runs, "logical_ts"):
            refresh_counts(warehouse, days, stream_name)
            warehouse.table(LOADED_HOURS).insert_missing(
                successful_runs.distinct(), marker
            )

    follower.run(
        stream_name,
        get_successful_runs(follower.read(JOB_RUNS), LOAD_USERS).select("logical_ts"),
        process_batch,
    )
