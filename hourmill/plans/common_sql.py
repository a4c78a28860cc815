"""DuckDB SQL fragments (CTEs, subqueries and column expressions) shared by multiple plans."""

from __future__ import annotations

from hourmill.schemas import USER_COLUMNS, USER_VALUE_COLUMNS

USER_COLUMN_LIST = ", ".join(USER_COLUMNS)
USER_STATE = f"struct_pack({', '.join(USER_VALUE_COLUMNS)})"


def build_column_diff_sql(left: str, right: str, columns: tuple[str, ...]) -> str:
    """Build an expression for the comma-separated names of the columns that differ between two rows."""
    diff_exprs = (
        f"CASE WHEN {left}.{name} IS DISTINCT FROM {right}.{name} THEN '{name}' END"
        for name in columns
    )
    return f"concat_ws(',', {', '.join(diff_exprs)})"


def build_upsert_sql(table: str, batch: str, key: str) -> str:
    """Build a query for the result of upserting ``batch`` into ``table`` on ``key``."""
    return f"SELECT * FROM {table} WHERE {key} NOT IN (SELECT {key} FROM {batch}) UNION ALL SELECT * FROM {batch}"


def _build_documents_sql(table: str) -> str:
    """Build a query that deduplicates responses and parses JSON object bodies into ``doc``, with numbers as strings."""
    return rf"""
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*[{{]')
        THEN regexp_replace(body, '"((?:[^"\\]|\\.)*)"|(-?[0-9][0-9.eE+-]*)', '"\1\2"', 'g')::JSON END AS doc
    FROM (SELECT DISTINCT * FROM {table})"""


_UUID = (
    "CASE WHEN regexp_full_match(@, '(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')"
    " THEN lower(@) END"
)
_INTEGER = "CASE WHEN regexp_full_match(@, '-?[0-9]+') THEN TRY_CAST(@ AS INTEGER) END"
_DEGREES = r"CASE WHEN regexp_full_match(@, '-?[0-9]{1,14}(\.[0-9]+)?') THEN TRY_CAST(@ AS DECIMAL(18, 3)) END"
_FIELD_FORMATS = {
    "login_uuid": _UUID,
    "location_street_number": _INTEGER,
    "location_coordinates_latitude": _DEGREES,
    "location_coordinates_longitude": _DEGREES,
    "age": _INTEGER,
    "id": _INTEGER.replace("INTEGER", "BIGINT"),
}
PAYLOAD_COLUMNS = tuple(
    name for name in USER_COLUMNS if name != "login_registration_ts"
)


def _typed(columns: tuple[str, ...]) -> str:
    """Build a select list extracting each typed column and its ``<column>_absent`` flag from the JSON ``record``."""
    select_exprs = []
    for name in columns:
        path = (
            "'$.registered.age'" if name == "age" else f"'$.{name.replace('_', '.')}'"
        )
        string_expr = f"(CASE WHEN json_type(record, {path}) = 'VARCHAR' THEN json_extract_string(record, {path}) END)"
        select_exprs.append(
            f'{_FIELD_FORMATS.get(name, "@").replace("@", string_expr)} AS "{name}"'
        )
        select_exprs.append(
            f"coalesce(json_type(record, {path}), 'NULL') = 'NULL' AS {name}_absent"
        )
    return ", ".join(select_exprs)


TYPED_USER = _typed(PAYLOAD_COLUMNS)
_FIRST_ABSENT = " ".join(
    f"WHEN {name}_absent THEN '{name}'" for name in PAYLOAD_COLUMNS
)
FIRST_NULL = " ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in PAYLOAD_COLUMNS)

PARSED_USERS = f"""
user_documents AS ({_build_documents_sql("user_responses")}),
first_results AS (
    SELECT *, logical_ts AS login_registration_ts, {TYPED_USER}
    FROM (SELECT *, json_extract(doc, '$.results[0]') AS record FROM user_documents)
),
parsed_users AS (
    SELECT *, CASE {_FIRST_ABSENT} END AS first_absent, CASE {FIRST_NULL} END AS first_null,
        CASE WHEN status_code IS NULL THEN 'no_answer'
             WHEN status_code <> 200 THEN 'bad_status'
             WHEN doc IS NULL THEN 'bad_json'
             WHEN coalesce(json_array_length(doc, '$.results'), 0) = 0 THEN 'no_results'
             WHEN first_absent IS NOT NULL THEN 'missing_field'
             WHEN first_null IS NOT NULL THEN 'bad_value' END AS reason
    FROM first_results
),
sound_users AS (SELECT * FROM parsed_users WHERE reason IS NULL),
winning_users AS (
    SELECT * FROM sound_users
    QUALIFY row_number() OVER (PARTITION BY login_uuid ORDER BY fetched_ts DESC, response_id DESC) = 1
),
loaded_users AS ({build_upsert_sql("users_registration", f"(SELECT {USER_COLUMN_LIST} FROM winning_users)", "login_uuid")})
"""

PARSED_JOKES = f"""
parsed_jokes AS (
    SELECT *, fetched_ts AS load_ts,
        CASE WHEN doc IS NULL THEN 'bad_json'
             WHEN id_absent OR type_absent OR setup_absent OR punchline_absent THEN 'missing_field'
             WHEN id IS NULL OR "type" IS NULL OR setup IS NULL OR punchline IS NULL THEN 'bad_value'
             ELSE 'ok' END AS verdict
    FROM (
        SELECT *, {_typed(("id", "type", "setup", "punchline"))}
        FROM (SELECT *, doc AS record FROM ({_build_documents_sql("joke_responses")}))
    )
),
sound_jokes AS (SELECT * FROM parsed_jokes WHERE verdict = 'ok'),
winning_jokes AS (
    SELECT id, load_ts, "type", setup, punchline FROM sound_jokes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_ts DESC, response_id DESC) = 1
),
loaded_jokes AS ({build_upsert_sql("jokes_every_day", "winning_jokes", "id")})
"""

ACCEPTED_BATCHES = f"""
accepted AS (
    SELECT * FROM user_batches WHERE batch_id IN (
        SELECT batch_id FROM user_batches GROUP BY batch_id HAVING count(*) = count(DISTINCT login_uuid))
),
last_executed AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY login_uuid ORDER BY executed_ts DESC, batch_id DESC) = 1
),
replayed AS ({build_upsert_sql("users_registration", f"(SELECT {USER_COLUMN_LIST} FROM last_executed)", "login_uuid")}),
all_states AS (SELECT * FROM accepted UNION ALL BY NAME SELECT * FROM users_registration)
"""

ALL_HOURS = """
all_hours AS (
    SELECT unnest(range(TIMESTAMP '2025-12-01', TIMESTAMP '2026-03-01', INTERVAL 1 HOUR)) AS logical_ts
)
"""


def build_successful_intervals_sql(job_name: str) -> str:
    """Build a subquery for the logical timestamps of a job's successful runs."""
    return f"(SELECT logical_ts FROM job_runs WHERE job_name = '{job_name}' AND run_state = 'success')"


def _build_day_filter_sql(intervals: str | None) -> str:
    if intervals is None:
        return "login_registration_ts IS NOT NULL"
    return f"login_registration_ts::DATE IN (SELECT logical_ts::DATE FROM {intervals})"


def build_detail_sql(users: str, intervals: str | None = None) -> str:
    """Build a subquery for detail mart rows, optionally limited to the dates in ``intervals.logical_ts``."""
    return f"""(
        SELECT login_uuid, login_registration_ts::DATE AS registration_date,
            login_username, login_password, age, email
        FROM {users} WHERE {_build_day_filter_sql(intervals)})"""


def build_counts_sql(users: str, intervals: str | None = None) -> str:
    """Build a subquery for daily user counts, optionally limited to the dates in ``intervals.logical_ts``."""
    return f"""(
        SELECT login_registration_ts::DATE AS registration_date, count(*)::INTEGER AS cnt
        FROM {users} WHERE {_build_day_filter_sql(intervals)} GROUP BY 1)"""


def build_detail_refresh_sql(users: str, intervals: str | None = None) -> str:
    """Build a query for the refreshed detail mart."""
    return build_upsert_sql(
        "users_mart", build_detail_sql(users, intervals), "login_uuid"
    )


def build_counts_refresh_sql(users: str, intervals: str | None = None) -> str:
    """Build a query for the refreshed count mart."""
    return build_upsert_sql(
        "users_count", build_counts_sql(users, intervals), "registration_date"
    )


def build_rows_per_day_sql(table: str, count_alias: str) -> str:
    """Build a subquery that counts the rows in ``table`` per registration date."""
    return f"""(
        SELECT registration_date, count(*) AS {count_alias} FROM {table}
        WHERE registration_date IS NOT NULL GROUP BY 1)"""
