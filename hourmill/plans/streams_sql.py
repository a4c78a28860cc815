"""DuckDB SQL equivalents of the streaming plans whose final results are independent of arrival order."""

from __future__ import annotations

from hourmill.plans.common_sql import (
    PARSED_JOKES,
    PARSED_USERS,
    build_counts_sql,
    build_counts_refresh_sql,
    build_detail_refresh_sql,
    build_successful_intervals_sql,
)

MART_AFTER_LOAD = (
    f"WITH {PARSED_USERS} {build_detail_refresh_sql('loaded_users', 'sound_users')}"
)

EXACT_COUNTS_AFTER_LOAD = (
    f"WITH {PARSED_USERS} SELECT * FROM {build_counts_sql('loaded_users')}"
)

LOADED_JOKES_WITH_SERVED_COUNTS = f"""
WITH {PARSED_JOKES}
SELECT loaded_jokes.*, coalesce(times, 0) AS served
FROM loaded_jokes LEFT JOIN (SELECT id, count(*) AS times FROM sound_jokes GROUP BY id) AS totals USING (id)
"""

COUNTS_AFTER_FINISHED_LOADS = f"""
WITH finished AS {build_successful_intervals_sql("load_users")}
SELECT registration_date, cnt, count(DISTINCT logical_ts) AS loaded_hours
FROM ({build_counts_refresh_sql("users_registration", "finished")}) AS counts
LEFT JOIN finished ON logical_ts::DATE = registration_date
GROUP BY ALL
"""

HOURLY_STATUS = """
SELECT source, date_trunc('hour', fetched_ts) AS hour_start, count(*) AS responses,
    count(*) FILTER (status_code = 200) AS ok, count(*) FILTER (status_code IS NULL) AS no_answer,
    responses - ok - no_answer AS bad_status, count(*) FILTER (try_number > 1) AS retries,
    max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT 'users' AS source, * FROM user_responses UNION SELECT 'jokes', * FROM joke_responses)
GROUP BY 1, 2
"""

LATE_RESPONSES = """
SELECT DISTINCT response_id, logical_ts::DATE AS reload_date, fetched_ts,
    (epoch_us(fetched_ts) - epoch_us(logical_ts)) // 1000000 - 7200 AS seconds_late
FROM user_responses WHERE status_code = 200 AND fetched_ts > logical_ts + INTERVAL 2 HOUR
"""
