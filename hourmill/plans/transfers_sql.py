"""Expected results of the transfer plans, expressed in DuckDB SQL."""

from __future__ import annotations

from pyspark.sql.types import StructField

from hourmill.plans.common_sql import PARSED_USERS, build_detail_refresh_sql
from hourmill.schemas import REGISTRATIONS, TEXT, TIME


def _build_last_attempts_sql(table: str, outcome_sql: str) -> str:
    return f"""(
    WITH tries AS (SELECT request_id, unnest([1, 2]) AS try_number FROM (SELECT DISTINCT request_id FROM {table})),
    answers AS (
        SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY request_id, try_number ORDER BY response_id) = 1
    ),
    judged AS (SELECT *, {outcome_sql} AS outcome FROM tries LEFT JOIN answers USING (request_id, try_number))
    SELECT * FROM judged
    QUALIFY (try_number = 1) = bool_or(try_number = 1 AND outcome = 'ok') OVER (PARTITION BY request_id))"""


_CHECKED_OUTCOME = """CASE WHEN status_code IS NULL OR elapsed_ms > 5000 THEN 'no_answer'
    WHEN status_code = 200 THEN 'ok' ELSE 'bad_status' END"""
_JSON_OUTCOME = "CASE WHEN status_code IS NULL THEN 'no_answer' WHEN json_valid(body) THEN 'ok' ELSE 'bad_json' END"

USER_REQUEST_OUTCOMES = f"""
SELECT request_id, try_number AS tries, outcome,
    CASE WHEN outcome <> 'no_answer' THEN status_code END AS status_code,
    CASE WHEN outcome = 'ok' THEN body END AS body
FROM {_build_last_attempts_sql("user_responses", _CHECKED_OUTCOME)}
"""

JOKE_REQUEST_OUTCOMES = f"""
SELECT request_id, try_number AS tries, outcome, CASE WHEN outcome = 'ok' THEN body END AS body
FROM {_build_last_attempts_sql("joke_responses", _JSON_OUTCOME)}
"""

REQUESTS_AFTER_RERUN = f"""
WITH {PARSED_USERS},
requests AS (SELECT request_id, min(logical_ts) AS request_ts FROM user_responses GROUP BY request_id),
answers AS (
    SELECT * FROM parsed_users QUALIFY row_number() OVER (PARTITION BY request_id, try_number ORDER BY response_id) = 1
),
tries AS (
    SELECT request_id, request_ts, try_number, login_uuid, email,
        replace({_CHECKED_OUTCOME}, 'ok', CASE WHEN reason IS NULL THEN 'loaded' ELSE 'bad_body' END) AS outcome
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS try_number FROM requests) LEFT JOIN answers USING (request_id, try_number)
),
first_runs AS (
    SELECT *, 1 AS runs FROM tries WHERE try_number = 2 OR outcome IN ('loaded', 'bad_body')
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY try_number) = 1
),
second_runs AS (
    SELECT tries.*, 2 AS runs FROM tries JOIN first_runs AS failed USING (request_id)
    WHERE failed.outcome <> 'loaded' AND tries.try_number > failed.try_number
        AND (tries.try_number = failed.try_number + 2 OR tries.outcome IN ('loaded', 'bad_body'))
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY tries.try_number) = 1
),
last_runs AS (SELECT * FROM first_runs WHERE outcome = 'loaded' UNION ALL SELECT * FROM second_runs),
users AS (
    SELECT login_uuid, request_ts AS login_registration_ts, email FROM last_runs WHERE outcome = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY login_uuid ORDER BY runs DESC, request_ts DESC, request_id DESC) = 1
)
SELECT request_id, runs, try_number AS tries, outcome, users.*
FROM last_runs LEFT JOIN users ON users.login_uuid = CASE WHEN outcome = 'loaded' THEN last_runs.login_uuid END
"""

LOADED_USERS_WITH_UUID_KEYS = f"""
WITH {PARSED_USERS}
SELECT * FROM loaded_users WHERE TRY_CAST(login_uuid AS UUID)::VARCHAR = login_uuid
"""

ALL_REGISTRATIONS = "SELECT * FROM users_registration"

MART_AFTER_ALL_DAYS = build_detail_refresh_sql("users_registration")

ARCHIVED_RESPONSES = (
    "SELECT DISTINCT *, logical_ts::DATE AS logical_date FROM user_responses"
)


def _build_literal_sql(column: StructField) -> str:
    if column.dataType == TEXT:
        return (
            f"chr(39) || replace({column.name}, chr(39), chr(39) || chr(39)) || chr(39)"
        )
    if column.dataType == TIME:
        return f"chr(39) || strftime({column.name}, '%Y-%m-%d %H:%M:%S.%f') || chr(39)"
    return f"{column.name}::VARCHAR"


_LITERALS = ", ".join(
    f"coalesce({_build_literal_sql(column)}, 'NULL')" for column in REGISTRATIONS.schema
)

INSERT_STATEMENTS = f"""
SELECT login_uuid, 'INSERT INTO stg.users_registration VALUES (' || concat_ws(', ', {_LITERALS}) || ');' AS insert_sql
FROM users_registration
"""
