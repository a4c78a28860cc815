"""DuckDB SQL equivalents of the mart plans."""

from __future__ import annotations

from hourmill.plans.common_sql import (
    PARSED_USERS,
    USER_COLUMN_LIST,
    build_counts_sql,
    build_detail_sql,
    build_counts_refresh_sql,
    build_detail_refresh_sql,
    build_rows_per_day_sql,
    build_successful_intervals_sql,
    build_upsert_sql,
)
from hourmill.plans.schedules_sql import LATE_ARRIVAL_DAYS

MART_AFTER_ONE_DAY = build_detail_refresh_sql(
    "users_registration", "(SELECT DATE '2026-01-20' AS logical_ts)"
)

MART_AFTER_DUE_HOURS = build_detail_refresh_sql(
    "users_registration",
    f"({build_successful_intervals_sql('load_users')} EXCEPT {build_successful_intervals_sql('fill_mart')})",
)

COUNTS_AFTER_DUE_HOURS = build_counts_refresh_sql(
    "users_registration",
    f"({build_successful_intervals_sql('load_users')} EXCEPT {build_successful_intervals_sql('count_users')})",
)

COUNTS_AFTER_RELOAD = f"""
WITH requested AS (
    SELECT TRY_CAST(trim(reload_date, ' ') AS DATE) AS logical_ts FROM reload_requests
    WHERE regexp_full_match(reload_date, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *')
)
SELECT *, registration_date IN (
    SELECT registration_date FROM {build_counts_sql("users_registration", "requested")}) AS reloaded
FROM ({build_counts_refresh_sql("users_registration", "requested")})
"""

COUNTS_AFTER_LATE_RESPONSES = f"""
WITH {PARSED_USERS},
late_days AS ({LATE_ARRIVAL_DAYS}),
late_users AS (
    SELECT {USER_COLUMN_LIST} FROM sound_users JOIN late_days ON registration_date = logical_ts::DATE
    WHERE fetched_ts > counted_ts
    QUALIFY row_number() OVER (PARTITION BY login_uuid ORDER BY fetched_ts DESC, response_id DESC) = 1
),
users AS ({build_upsert_sql("users_registration", "late_users", "login_uuid")}),
affected AS (
    SELECT registration_date FROM late_days
    UNION SELECT registration_date FROM {build_detail_sql("users_registration")} SEMI JOIN late_users USING (login_uuid)
),
recounted AS (
    SELECT registration_date, coalesce(cnt, 0) AS cnt
    FROM affected LEFT JOIN {build_counts_sql("users")} USING (registration_date)
)
SELECT *, registration_date IN (SELECT registration_date FROM late_days) AS late
FROM ({build_upsert_sql("users_count", "recounted", "registration_date")})
"""


def _build_due_hours_sql(job_name: str) -> str:
    """Build a subquery for newly loaded hours, plus logged hours whose latest load ``job_name`` has not processed."""
    latest_end_sql = (
        "max(coalesce(ended_ts, '-infinity')) FILTER (job_name = '{}')".format
    )
    return f"""(
    SELECT logical_ts, logical_ts::DATE AS registration_date FROM (
        SELECT logical_ts FROM sound_users
        UNION SELECT logical_ts FROM job_runs WHERE run_state = 'success' GROUP BY logical_ts
        HAVING coalesce({latest_end_sql(job_name)} < {latest_end_sql("load_users")}, {latest_end_sql("load_users")} IS NOT NULL)))"""


MARTS_BY_DAY_AFTER_TRIGGER = f"""
WITH {PARSED_USERS},
mart_hours AS {_build_due_hours_sql("fill_mart")},
count_hours AS {_build_due_hours_sql("count_users")},
mart AS ({build_detail_refresh_sql("loaded_users", "mart_hours")}),
counts AS ({build_counts_refresh_sql("loaded_users", "count_hours")})
SELECT registration_date, coalesce(mart_due, 0) AS mart_due, coalesce(count_due, 0) AS count_due,
    coalesce(mart_rows, 0) AS mart_rows, cnt
FROM {build_rows_per_day_sql("mart_hours", "mart_due")}
FULL JOIN {build_rows_per_day_sql("count_hours", "count_due")} USING (registration_date)
FULL JOIN {build_rows_per_day_sql("mart", "mart_rows")} USING (registration_date)
FULL JOIN counts USING (registration_date)
"""

REBUILT_MART = f"SELECT * FROM {build_detail_sql('users_registration')}"

REBUILT_COUNTS = f"SELECT * FROM {build_counts_sql('users_registration')}"

MARTS_BY_DAY_AFTER_THREE_RUNS = f"""
WITH chosen AS (SELECT unnest([DATE '2026-01-19', DATE '2026-01-20', DATE '2026-01-21']) AS logical_ts),
mart AS ({build_detail_refresh_sql("users_registration", "chosen")}),
counts AS ({build_counts_refresh_sql("users_registration", "chosen")})
SELECT registration_date, coalesce(mart_rows, 0) AS mart_rows, cnt
FROM {build_rows_per_day_sql("mart", "mart_rows")} AS mart_days FULL JOIN counts USING (registration_date)
"""

MART_WITH_DELETED_FLAG = """
SELECT *, login_uuid IN (SELECT login_uuid FROM user_batches WHERE login_uuid IS NOT NULL) AS deleted
FROM users_mart
"""
