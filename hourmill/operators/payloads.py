"""Parse user and joke API responses into typed rows, with a rejection reason for invalid ones."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from hourmill.functions import strict_json
from hourmill.functions.text import joke_line
from hourmill.functions.times import interval_label
from hourmill.operators import records
from hourmill.operators.records import Field, read_records
from hourmill.schemas import DEGREES, JOKES, QUARANTINE_SCHEMA, USER_COLUMNS
from hourmill.session import estimate_size_bytes

_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024
_COORDINATE = records.decimal(DEGREES.precision, DEGREES.scale)

# Maps each target column to its JSON path in the API payload, in table column order.
USER_FIELDS = (
    Field("login_uuid", "login.uuid", records.UUID),
    Field("login_username", "login.username"),
    Field("login_password", "login.password"),
    Field("name_title", "name.title"),
    Field("name_first", "name.first"),
    Field("name_last", "name.last"),
    Field("location_street_number", "location.street.number", records.INT),
    Field("location_street_name", "location.street.name"),
    Field("location_city", "location.city"),
    Field("location_state", "location.state"),
    Field("location_country", "location.country"),
    Field("location_postcode", "location.postcode"),
    Field(
        "location_coordinates_latitude", "location.coordinates.latitude", _COORDINATE
    ),
    Field(
        "location_coordinates_longitude", "location.coordinates.longitude", _COORDINATE
    ),
    Field("email", "email"),
    Field("age", "registered.age", records.INT),
    Field("phone", "phone"),
    Field("cell", "cell"),
)
JOKE_TEXT_FIELDS = (Field("setup", "setup"), Field("punchline", "punchline"))
JOKE_FIELDS = (
    Field("id", "id", records.LONG),
    Field("type", "type"),
    *JOKE_TEXT_FIELDS,
)

FIRST_RESULT = "$.results[0]"
HAS_RESULTS = f"{strict_json.value_at('document', FIRST_RESULT)} IS NOT NULL"

FETCH_ORDER = ("fetched_ts", "response_id")
"""Sort order for deduplication: the last response per key is kept."""


def repartition_for_parsing(responses: DataFrame) -> DataFrame:
    """Repartition a small input across all cores, as compressed JSON is tiny on disk but costly to parse.

    Larger inputs already have enough splits and are parsed without a shuffle.
    """
    cores = responses.sparkSession.sparkContext.defaultParallelism
    return (
        responses.repartition(cores)
        if estimate_size_bytes(responses) < cores * _SMALLEST_SPLIT_BYTES
        else responses
    )


def _parse_documents(responses: DataFrame, json_expr: str = "body") -> DataFrame:
    return strict_json.with_parsed_json(repartition_for_parsing(responses), json_expr)


def parse_successful_responses(responses: DataFrame) -> DataFrame:
    """Filter to HTTP 200 responses and parse each body into a ``document`` column."""
    return _parse_documents(responses.filter("status_code = 200"))


def _with_rejection_reason(df: DataFrame, envelope_checks: dict[str, str]) -> DataFrame:
    """Add ``reason``, the first validation check that fails, and ``bad_column``, the column that failed it."""
    checks = {
        **envelope_checks,
        "missing_field": "missing != ''",
        "bad_value": "malformed != ''",
    }
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in checks.items()
    )
    bad_columns = "CASE reason WHEN 'missing_field' THEN missing WHEN 'bad_value' THEN malformed END"
    reason = f"CASE WHEN missing = '' AND malformed = '' THEN NULL {cases} END"
    validated = strict_json.evaluate_once(df, "reason", reason)
    return validated.selectExpr(
        "*", f"substring_index({bad_columns}, ',', 1) AS bad_column"
    )


def _select_parsed_columns(validated: DataFrame, *columns: str) -> DataFrame:
    rejected_body = "IF(reason IS NULL, NULL, body) AS body"
    return validated.selectExpr(
        "response_id",
        "logical_ts",
        "fetched_ts",
        "reason",
        "bad_column",
        rejected_body,
        *columns,
    )


def parse_users(
    responses: DataFrame,
    optional_members: Sequence[str] = (),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Parse the first user of each input row into the registration columns, or set a rejection ``reason``.

    The registration time is the run's logical time, never a date from the payload. Each name in
    ``optional_members`` adds a column with the user's JSON field of that name, if it is a string.
    Only rejected rows keep their ``body``. Input columns listed in ``carried`` are passed through unchanged.
    """
    reserved_names = {*USER_COLUMNS, *FETCH_ORDER, *QUARANTINE_SCHEMA.names}
    for member in optional_members:
        if member.lower() in reserved_names or not re.fullmatch(
            r"[A-Za-z]\w*", member, re.ASCII
        ):
            raise ValueError(f"{member!r} cannot be the name of a new column")
    documents = _parse_documents(responses, "IF(status_code = 200, body, NULL)")
    validated = _with_rejection_reason(
        read_records(documents, USER_FIELDS, FIRST_RESULT),
        {
            "no_answer": "status_code IS NULL",
            "bad_status": "status_code != 200",
            "bad_json": f"NOT {strict_json.is_object('document')}",
            "no_results": f"NOT {HAS_RESULTS}",
        },
    )
    optional_exprs = [
        f"{strict_json.string_at('document', f'{FIRST_RESULT}.{member}')} AS `{member}`"
        for member in optional_members
    ]
    return _select_parsed_columns(
        validated.selectExpr("*", "logical_ts AS login_registration_ts"),
        *USER_COLUMNS,
        *optional_exprs,
        *carried,
    )


def parse_jokes(responses: DataFrame) -> DataFrame:
    """Parse each input row into the joke columns, or set a rejection ``reason``.

    The status code is ignored. The load time is the fetch time, so reruns are deterministic.
    """
    jokes = read_records(_parse_documents(responses), JOKE_FIELDS, "$")
    validated = _with_rejection_reason(
        jokes, {"bad_json": f"NOT {strict_json.is_object('document')}"}
    )
    return _select_parsed_columns(
        validated.selectExpr("*", "fetched_ts AS load_ts"), *JOKES.schema.names
    )


def sound(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows that passed validation. Duplicate responses are not removed."""
    return parsed.filter("reason IS NULL").drop("reason", "bad_column", "body")


def unsound(parsed: DataFrame) -> DataFrame:
    """Return the rejected responses, deduplicated, in the quarantine schema."""
    return (
        parsed.filter("reason IS NOT NULL").select(*QUARANTINE_SCHEMA.names).distinct()
    )


def extract_all_users(responses: DataFrame) -> DataFrame:
    """Extract all valid users from each response with their ``results`` index, validating each independently."""
    users = read_records(
        parse_successful_responses(responses), USER_FIELDS, "$.results", each=True
    )
    return (
        _with_rejection_reason(users, {})
        .filter("reason IS NULL")
        .withColumnRenamed("logical_ts", "login_registration_ts")
        .selectExpr("response_id", "record_index AS result_index", *USER_COLUMNS)
        .distinct()
    )


def extract_first_uuids(responses: DataFrame) -> DataFrame:
    """Extract the first user's lowercased UUID from each successful response, without validating the record."""
    uuid = strict_json.string_at("document", f"{FIRST_RESULT}.login.uuid")
    with_uuid = strict_json.evaluate_once(
        parse_successful_responses(responses), "login_uuid", f"lower({uuid})"
    )
    return (
        with_uuid.filter("login_uuid IS NOT NULL")
        .select("response_id", "logical_ts", "login_uuid")
        .distinct()
    )


def format_jokes(responses: DataFrame) -> DataFrame:
    """Return the formatted ``line`` and ``interval_label`` for each response with a setup and a punchline."""
    jokes = read_records(_parse_documents(responses), JOKE_TEXT_FIELDS, "$")
    lines = jokes.select(
        "response_id",
        interval_label("logical_ts").alias("interval_label"),
        joke_line("setup", "punchline").alias("line"),
    )
    return lines.filter("line IS NOT NULL").distinct()
