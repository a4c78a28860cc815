"""Expected results of the maintenance plans and recovery drills that can be expressed in DuckDB SQL."""

from __future__ import annotations

from hourmill.plans.common_sql import (
    PARSED_USERS,
    build_detail_refresh_sql,
    build_rows_per_day_sql,
)

TABLE_DESCRIPTIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, string_agg(name, ',' ORDER BY cid) AS column_names,
        arg_min(name, cid) AS key_column, (SELECT count(*) FROM {table}) AS row_count
    FROM pragma_table_info('{table}')"""
    for table in ("jokes_every_day", "users_registration", "users_mart", "users_count")
)

ROWS_PER_RUN = """
SELECT 'users_registration_' || strftime(login_registration_ts, '%Y%m%d%-H') AS stage_name,
    count(*) AS staged_rows, count(DISTINCT batch_id) AS batches
FROM user_batches WHERE login_registration_ts IS NOT NULL GROUP BY 1
"""

USERS_WITH_APPLIED_RESPONSES = f"""
WITH {PARSED_USERS}
SELECT login_uuid, loaded_users.login_registration_ts, loaded_users.email, response_id, coalesce(sent, 0) AS applied
FROM loaded_users
LEFT JOIN winning_users USING (login_uuid)
LEFT JOIN (SELECT login_uuid, count(*) AS sent FROM sound_users GROUP BY 1) AS totals USING (login_uuid)
"""

MART_ROWS_BEFORE_AND_AFTER = f"""
WITH refreshed AS ({build_detail_refresh_sql("users_registration")})
SELECT registration_date, coalesce(earlier, 0) AS rows_at_stop, coalesce(later, 0) AS rows_after
FROM {build_rows_per_day_sql("users_mart", "earlier")} AS given
FULL JOIN {build_rows_per_day_sql("refreshed", "later")} AS finished USING (registration_date)
"""
