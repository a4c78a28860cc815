"""DuckDB reference queries for the audit plans."""

from __future__ import annotations

from hourmill.plans.common_sql import (
    PARSED_JOKES,
    PARSED_USERS,
    build_detail_sql,
    build_column_diff_sql,
    build_rows_per_day_sql,
)
from hourmill.schemas import REGISTRATIONS, TEXT, USERS_MART

_TEXT_METRICS = "count(*) FILTER (trim({0}, ' ') = '') AS blank_count, max(length({0}))::INTEGER AS max_length"

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{column.name}' AS column_name, count(*) AS row_count, count(*) - count({column.name}) AS null_count,
        count(DISTINCT {column.name}) AS distinct_count,
        {_TEXT_METRICS.format(column.name) if column.dataType == TEXT else "NULL, NULL"}
    FROM users_registration""" for column in REGISTRATIONS.schema)

HOURLY_LOAD_AUDIT = f"""
WITH {PARSED_USERS},
fates AS (
    SELECT logical_ts,
        CASE WHEN reason IS NOT NULL THEN 'rejected'
             WHEN response_id NOT IN (SELECT response_id FROM winning_users) THEN 'superseded'
             WHEN login_uuid IN (SELECT login_uuid FROM users_registration) THEN 'updated'
             ELSE 'inserted' END AS fate
    FROM parsed_users
)
SELECT logical_ts, landed, landed - count(*) AS copies,
    count(*) FILTER (fate = 'rejected') AS rejected, count(*) FILTER (fate = 'superseded') AS superseded,
    count(*) FILTER (fate = 'updated') AS updated, count(*) FILTER (fate = 'inserted') AS inserted
FROM fates JOIN (SELECT logical_ts, count(*) AS landed FROM user_responses GROUP BY 1) AS hourly USING (logical_ts)
GROUP BY logical_ts, landed
"""

VOLUME_ANOMALIES = """
WITH hourly AS (
    SELECT date_trunc('hour', logical_ts) AS hour_start,
        count(DISTINCT response_id) FILTER (status_code = 200) AS answers
    FROM user_responses GROUP BY 1
),
peers AS (
    SELECT own.hour_start, peer.answers::DOUBLE AS peer_answers
    FROM hourly AS own JOIN hourly AS peer ON hour(peer.hour_start) = hour(own.hour_start)
        AND own.hour_start::DATE - peer.hour_start::DATE BETWEEN 1 AND 14
),
norms AS (
    SELECT hour_start, median(peer_answers) AS usual, mad(peer_answers) AS spread
    FROM peers GROUP BY 1 HAVING count(*) >= 3
)
SELECT hour_start, answers, usual, spread, abs(answers - usual) > 5 * greatest(spread, 1) AS anomalous
FROM hourly LEFT JOIN norms USING (hour_start)
"""

MOVES_BETWEEN_DAYS = f"""
WITH {PARSED_USERS}
SELECT given.login_registration_ts::DATE AS from_date, logical_ts::DATE AS to_date, count(*) AS moved
FROM winning_users JOIN users_registration AS given USING (login_uuid)
WHERE from_date <> to_date
GROUP BY 1, 2
"""

MART_MISMATCHES = f"""
WITH compared AS (
    SELECT coalesce(expected.login_uuid, found.login_uuid) AS login_uuid,
        CASE WHEN found.login_uuid IS NULL THEN 'missing'
             WHEN expected.login_uuid IS NULL THEN 'orphan' ELSE 'stale' END AS problem,
        {build_column_diff_sql("expected", "found", tuple(USERS_MART.schema.names))} AS differing,
        expected.registration_date AS expected_date, found.registration_date AS mart_date
    FROM {build_detail_sql("users_registration")} AS expected
    FULL JOIN users_mart AS found ON found.login_uuid = expected.login_uuid
)
SELECT login_uuid, problem, CASE WHEN problem = 'stale' THEN differing END AS differing_columns,
    expected_date, mart_date
FROM compared WHERE differing <> ''
"""

COUNT_DRIFT = f"""
WITH days AS (
    SELECT registration_date, cnt AS stored_cnt, coalesce(users, 0) AS registered, coalesce(held, 0) AS mart_rows
    FROM users_count
    FULL JOIN {build_rows_per_day_sql(build_detail_sql("users_registration"), "users")} AS user_days USING (registration_date)
    FULL JOIN {build_rows_per_day_sql("users_mart", "held")} AS mart_days USING (registration_date)
)
SELECT *, stored_cnt - registered AS drift,
    CASE WHEN stored_cnt IS NULL THEN 'uncounted' WHEN drift = 0 THEN 'ok' WHEN registered = 0 THEN 'emptied'
         WHEN drift > 0 THEN 'too_high' ELSE 'too_low' END AS verdict
FROM days
"""

JOKE_REVISIONS = f"""
WITH {PARSED_JOKES},
sightings AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_ts NULLS FIRST, response_id) AS place
    FROM (
        SELECT id, load_ts, "type", setup, punchline, fetched_ts, response_id FROM sound_jokes
        UNION ALL BY NAME SELECT * FROM jokes_every_day)
),
stretches AS (
    SELECT *, place - row_number() OVER (PARTITION BY id, "type", setup, punchline ORDER BY place) AS stretch
    FROM sightings
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY min(place)))::INTEGER AS revision,
    "type", setup, punchline, first(load_ts ORDER BY place) AS since_ts, count(response_id) AS served
FROM stretches GROUP BY id, "type", setup, punchline, stretch
"""
