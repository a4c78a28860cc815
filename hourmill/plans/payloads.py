"""Plans that parse, validate and profile landed payloads without merging them into the target tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourmill.operators import drift, payloads
from hourmill.schemas import (
    JOKE_QUARANTINE,
    JOKE_RESPONSES,
    JOKES,
    USER_COLUMNS,
    USER_QUARANTINE,
    USER_RESPONSES,
)
from hourmill.sources.folders import checkpoint_to_shared_folder
from hourmill.sources.inputs import read_input
from hourmill.sources.warehouse import Warehouse


def users_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the first user of each valid response into the typed registration columns."""
    parsed_df = payloads.parse_users(read_input(spark, data_dir, USER_RESPONSES))
    return payloads.sound(parsed_df).select("response_id", *USER_COLUMNS).distinct()


def users_flatten_all_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all valid users in each response, including responses with multiple results."""
    return payloads.extract_all_users(read_input(spark, data_dir, USER_RESPONSES))


def users_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid user responses and return each with its reason, first invalid column and raw body."""
    quarantine_table = Warehouse.scratch(spark).table(USER_QUARANTINE)
    parsed_df = payloads.parse_users(read_input(spark, data_dir, USER_RESPONSES))
    quarantine_table.insert_missing(payloads.unsound(parsed_df))
    return quarantine_table.read()


def jokes_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid joke responses and return them with the same schema as the user quarantine."""
    quarantine_table = Warehouse.scratch(spark).table(JOKE_QUARANTINE)
    parsed_df = payloads.parse_jokes(read_input(spark, data_dir, JOKE_RESPONSES))
    quarantine_table.insert_missing(payloads.unsound(parsed_df))
    return quarantine_table.read()


def jokes_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each joke response into a ``verdict`` and typed columns, which are null unless the verdict is ``ok``."""
    parsed_df = payloads.parse_jokes(read_input(spark, data_dir, JOKE_RESPONSES))
    value_exprs = (
        f"IF(reason IS NULL, {name}, NULL) AS {name}" for name in JOKES.schema.names
    )
    return parsed_df.selectExpr(
        "response_id", "coalesce(reason, 'ok') AS verdict", *value_exprs
    ).distinct()


def joke_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each fetched joke as a line of text with its interval label and checkpoint the result to a folder."""
    lines_df = payloads.format_jokes(read_input(spark, data_dir, JOKE_RESPONSES))
    return checkpoint_to_shared_folder(lines_df, "joke-lines")


def payload_field_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and malformed values per day for each required user field."""
    return drift.count_field_errors(read_input(spark, data_dir, USER_RESPONSES))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path and type in the user responses, with first-seen and last-seen timestamps."""
    return drift.profile_json_paths(read_input(spark, data_dir, USER_RESPONSES))
