"""DuckDB SQL equivalents of the load plans."""

from __future__ import annotations

from hourmill.plans.common_sql import (
    ALL_HOURS,
    PARSED_JOKES,
    PARSED_USERS,
    USER_COLUMN_LIST,
    build_detail_sql,
    build_counts_refresh_sql,
    build_detail_refresh_sql,
    build_rows_per_day_sql,
    build_successful_intervals_sql,
    build_upsert_sql,
)

LOADED_USERS = f"WITH {PARSED_USERS} SELECT * FROM loaded_users"

LOADED_USERS_WITH_NAT = f"""
WITH {PARSED_USERS}
SELECT loaded_users.*, CASE WHEN json_type(body, '$.results[0].nat') = 'VARCHAR'
    THEN json_extract_string(body, '$.results[0].nat') END AS nat
FROM loaded_users LEFT JOIN winning_users USING (login_uuid)
"""

LOADED_JOKES = f"WITH {PARSED_JOKES} SELECT * FROM loaded_jokes"

LOADED_JOKES_WITH_ACTION = f"""
WITH {PARSED_JOKES}
SELECT *, CASE WHEN id NOT IN (SELECT id FROM winning_jokes) THEN 'kept'
               WHEN id IN (SELECT id FROM jokes_every_day) THEN 'replaced'
               ELSE 'inserted' END AS action
FROM loaded_jokes
"""

BACKFILLED_USERS = f"""
WITH {PARSED_USERS}, {ALL_HOURS},
caught_up AS (
    SELECT {USER_COLUMN_LIST} FROM sound_users
    WHERE logical_ts IN (SELECT * FROM all_hours EXCEPT {build_successful_intervals_sql("load_users")})
    QUALIFY row_number() OVER (
        PARTITION BY login_uuid ORDER BY logical_ts DESC, fetched_ts DESC, response_id DESC) = 1
)
{build_upsert_sql("users_registration", "caught_up", "login_uuid")}
"""

BACKFILLED_JOKE_HOURS = f"""
WITH {PARSED_JOKES}, {ALL_HOURS},
missing AS (SELECT * FROM all_hours EXCEPT {build_successful_intervals_sql("load_jokes")}),
landed AS (
    SELECT logical_ts, response_id, verdict, id IN (SELECT id FROM jokes_every_day) AS known,
        verdict = 'ok' AND row_number() OVER (
            PARTITION BY verdict, id ORDER BY logical_ts DESC, fetched_ts DESC, response_id DESC) = 1 AS wins
    FROM parsed_jokes JOIN missing USING (logical_ts)
)
SELECT logical_ts, count(response_id) AS responses, count(*) FILTER (verdict = 'ok') AS sound,
    count(*) FILTER (wins AND NOT known) AS inserted, count(*) FILTER (wins AND known) AS replaced
FROM missing LEFT JOIN landed USING (logical_ts)
GROUP BY logical_ts
"""

TABLES_BY_DAY_AFTER_LOAD = f"""
WITH {PARSED_USERS},
mart AS ({build_detail_refresh_sql("loaded_users", "sound_users")}),
counts AS ({build_counts_refresh_sql("loaded_users", "sound_users")})
SELECT registration_date, coalesce(registered, 0) AS registered, coalesce(mart_rows, 0) AS mart_rows, cnt
FROM {build_rows_per_day_sql(build_detail_sql("loaded_users"), "registered")} AS registered_days
FULL JOIN {build_rows_per_day_sql("mart", "mart_rows")} AS mart_days USING (registration_date)
FULL JOIN counts USING (registration_date)
"""
