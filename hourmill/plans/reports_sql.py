"""DuckDB SQL equivalents of the report plans that can be expressed in SQL."""

from __future__ import annotations

from hourmill.plans.common_sql import build_counts_sql

CALENDAR_FIELDS = """
SELECT login_uuid, strftime(ts, '%Y%m%d%-H') AS run_key, strftime(ts, '%Y%m%d%H%M%S') AS interval_label,
    year(ts)::INTEGER AS run_year, month(ts)::INTEGER AS run_month,
    day(ts)::INTEGER AS run_day, hour(ts)::INTEGER AS run_hour,
    ts::DATE AS run_date, ts::DATE - 1 AS previous_date, ts::DATE + 1 AS next_date
FROM (SELECT login_uuid, login_registration_ts AS ts FROM users_registration)
"""

COUNT_TREND = f"""
WITH counts AS {build_counts_sql("users_registration")},
calendar AS (
    SELECT unnest(generate_series(min(registration_date), max(registration_date), INTERVAL 1 DAY))::DATE
        AS registration_date
    FROM counts
),
days AS (SELECT registration_date, coalesce(cnt, 0) AS cnt FROM calendar LEFT JOIN counts USING (registration_date))
SELECT *, lag(cnt) OVER by_day AS previous_cnt, lead(cnt) OVER by_day AS next_cnt,
    avg(cnt) OVER (by_day ROWS 6 PRECEDING) AS mean_7d, (sum(cnt) OVER by_day)::BIGINT AS running_total
FROM days WINDOW by_day AS (ORDER BY registration_date)
"""

COUNT_ROLLUP = """
WITH counted AS (
    SELECT coalesce(location_country, '') AS place, unnest([
        strftime(login_registration_ts, '%Y-%m-%d'), strftime(login_registration_ts, '%Y-%m'), 'all']) AS period
    FROM users_registration WHERE login_registration_ts IS NOT NULL
)
SELECT period, grouping(place) = 1 AS all_countries, coalesce(place, '') AS country, count(*) AS cnt
FROM counted GROUP BY GROUPING SETS ((period, place), (period))
"""
