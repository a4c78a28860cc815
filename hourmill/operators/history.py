"""Reconstruct the history that upserts overwrite: change feeds, row versions and joke revisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.functions.compare import differing_columns
from hourmill.operators.batches import EXECUTION_ORDER
from hourmill.operators.merge import select_matching
from hourmill.operators.payloads import FETCH_ORDER
from hourmill.operators.timeline import SLICE_ROWS, Timeline
from hourmill.schemas import USER_VALUE_COLUMNS
from hourmill.sources.folders import checkpoint_to_shared_folder


def _user_states(
    accepted: DataFrame, target: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Union batch and target rows, packing ``value_columns`` into a ``state`` struct.

    Target rows have null batch columns, so they sort first.
    """
    state_expr = f"struct({', '.join(value_columns)}) AS state"
    incoming = accepted.selectExpr("login_uuid", *EXECUTION_ORDER, state_expr)
    return incoming.unionByName(
        target.selectExpr("login_uuid", state_expr), allowMissingColumns=True
    )


def build_change_feed(
    accepted: DataFrame, target: DataFrame, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Classify each batch row as insert, update or unchanged, and list the columns it changed."""
    timeline = Timeline(accepted, "login_uuid", EXECUTION_ORDER, slice_rows)
    matched = select_matching(
        target, accepted.select("login_uuid").distinct(), ["login_uuid"]
    )
    states = _user_states(accepted, matched, USER_VALUE_COLUMNS)
    transitions = timeline.annotate(states, previous="state").filter(
        "batch_id IS NOT NULL"
    )
    changed_columns = F.when(
        F.isnotnull("previous"),
        differing_columns("previous", "state", USER_VALUE_COLUMNS),
    )
    return transitions.withColumn("changed_columns", changed_columns).selectExpr(
        "batch_id",
        "login_uuid",
        "executed_ts",
        "CASE WHEN previous IS NULL THEN 'insert' WHEN changed_columns = '' THEN 'unchanged' ELSE 'update' END"
        " AS change_type",
        "changed_columns",
        "previous.login_registration_ts AS old_registration_ts",
        "state.login_registration_ts AS new_registration_ts",
    )


def build_user_history(
    accepted: DataFrame, target: DataFrame, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history with every version of each user and its validity period."""
    timeline = Timeline(accepted, "login_uuid", EXECUTION_ORDER, slice_rows)
    versions = (
        timeline.annotate(
            _user_states(accepted, target, USER_VALUE_COLUMNS), previous="state"
        )
        .filter("NOT state <=> previous")
        .withColumn("one", F.lit(1))
    )
    return timeline.annotate(
        versions, following="executed_ts", running="one"
    ).selectExpr(
        "login_uuid",
        "CAST(running AS INT) AS version_number",
        "executed_ts AS valid_from",
        "following AS valid_to",
        "state.*",
    )


def build_joke_history(
    fetched_jokes: DataFrame, target: DataFrame, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return every revision of each joke, with its start time and the number of responses that contained it."""
    content_expr = "struct(type, setup, punchline) AS wording"
    incoming = fetched_jokes.selectExpr(
        "id", *FETCH_ORDER, "type", "setup", "punchline"
    ).distinct()
    incoming = checkpoint_to_shared_folder(incoming, "served-jokes").selectExpr(
        "id", *FETCH_ORDER, "fetched_ts AS load_ts", content_expr
    )
    timeline = Timeline(incoming, "id", FETCH_ORDER, slice_rows)
    states = incoming.unionByName(
        target.selectExpr("id", "load_ts", content_expr), allowMissingColumns=True
    )
    flagged = timeline.annotate(states, previous="wording").selectExpr(
        "*", "IF(wording <=> previous, 0, 1) AS starts"
    )
    return (
        timeline.annotate(flagged, running="starts")
        .groupBy("id", F.col("running").cast("int").alias("revision"))
        .agg(
            F.expr(
                "any_value(IF(starts = 1, struct(wording, load_ts), NULL), true)"
            ).alias("opening"),
            F.count("response_id").alias("served"),
        )
        .selectExpr(
            "id",
            "revision",
            "opening.wording.*",
            "opening.load_ts AS since_ts",
            "served",
        )
    )


def replay_serial_counts(
    accepted: DataFrame,
    target: DataFrame,
    counts: DataFrame,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Compute the count mart as if batches were merged sequentially, each recounting only the days it contains.

    Each row contributes +1 to its day and -1 to the user's previous day. A day's count is the sum of
    these deltas up to the last run with a row for that day; ``actual`` is the sum of all its deltas.
    """
    timeline = Timeline(accepted, "login_uuid", EXECUTION_ORDER, slice_rows)
    states = _user_states(accepted, target, ["to_date(login_registration_ts) AS day"])
    deltas = (
        timeline.annotate(states, previous="state")
        .selectExpr(
            *EXECUTION_ORDER,
            "stack(2, state.day, 1, previous.day, -1) AS (registration_date, change)",
        )
        .filter("registration_date IS NOT NULL")
        .groupBy("registration_date", *EXECUTION_ORDER)
        .agg(
            F.sum("change").alias("change"),
            F.expr("bool_or(change = 1)").alias("arrived"),
        )
    )
    deltas = checkpoint_to_shared_folder(deltas, "day-movements").withColumn(
        "run", F.struct(*EXECUTION_ORDER)
    )
    # One row per calendar day, so always small enough to broadcast.
    last_runs = (
        deltas.filter("arrived AND batch_id IS NOT NULL")
        .groupBy("registration_date")
        .agg(F.max("run").alias("last_run"))
    )
    daily_counts = (
        deltas.join(F.broadcast(last_runs), "registration_date", "left")
        .groupBy("registration_date", F.col("last_run.batch_id").alias("last_batch_id"))
        .agg(
            F.expr("sum(IF(run <= last_run, change, NULL))").alias("recounted"),
            F.sum("change").alias("actual"),
        )
    )
    return (
        daily_counts.join(
            counts.withColumn("in_mart", F.lit(True)), "registration_date", "full"
        )
        .filter("in_mart OR last_batch_id IS NOT NULL")
        .selectExpr(
            "registration_date",
            "CAST(coalesce(recounted, cnt) AS INT) AS cnt",
            "last_batch_id",
            "coalesce(actual, 0) AS actual",
        )
    )
