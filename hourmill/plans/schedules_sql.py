"""DuckDB SQL equivalents of the schedule plans."""

from __future__ import annotations

from hourmill.plans.common_sql import ALL_HOURS

OVERDUE_INTERVALS = """
WITH ends AS (
    SELECT *, unnest(generate_series(
        start_ts + to_hours(step_hours), TIMESTAMP '2026-03-01', to_hours(step_hours))) AS interval_end
    FROM job_schedules WHERE start_ts IS NOT NULL AND step_hours > 0
),
due AS (
    SELECT job_name, interval_end - to_hours(step_hours) AS logical_ts, interval_end FROM ends
    QUALIFY catchup OR interval_end = max(interval_end) OVER (PARTITION BY job_name)
)
SELECT job_name, logical_ts, interval_end, count(run_id) AS tries
FROM due LEFT JOIN job_runs USING (job_name, logical_ts)
GROUP BY ALL HAVING count(*) FILTER (run_state = 'success') = 0
"""

READY_INTERVALS = """
SELECT job.job_name, upstream.logical_ts, job.upstream_job, min(upstream.ended_ts) AS ready_ts
FROM job_schedules AS job
JOIN job_runs AS upstream ON upstream.job_name = job.upstream_job AND upstream.run_state = 'success'
WHERE NOT EXISTS (
    SELECT 1 FROM job_runs AS own
    WHERE own.job_name = job.job_name AND own.logical_ts = upstream.logical_ts AND own.run_state = 'success')
GROUP BY ALL
"""

STALE_RUNS = """
WITH RECURSIVE chains AS (
    SELECT job_name, [job_name] AS names FROM job_schedules
    UNION ALL
    SELECT chains.job_name, list_append(names, upstream_job)
    FROM chains JOIN job_schedules ON job_schedules.job_name = names[-1]
    WHERE upstream_job IS NOT NULL AND NOT list_contains(names, upstream_job)
),
finishes AS (
    SELECT job_name, logical_ts, max(ended_ts) AS finished_ts FROM job_runs WHERE run_state = 'success' GROUP BY ALL
)
SELECT own.job_name, own.logical_ts, own.finished_ts, names[-1] AS cause_job, (len(names) - 1)::INTEGER AS depth
FROM finishes AS own
JOIN chains ON chains.job_name = own.job_name
JOIN finishes AS cause ON cause.job_name = names[-1] AND cause.logical_ts = own.logical_ts
WHERE own.finished_ts < cause.finished_ts
QUALIFY row_number() OVER (PARTITION BY own.job_name, own.logical_ts ORDER BY len(names)) = 1
"""

INGEST_GAPS = f"""
WITH {ALL_HOURS},
uncovered AS (
    SELECT all_hours.logical_ts AS hour_start, count(DISTINCT response_id) AS failures
    FROM all_hours LEFT JOIN user_responses ON date_trunc('hour', user_responses.logical_ts) = all_hours.logical_ts
    GROUP BY 1 HAVING count(*) FILTER (status_code = 200) = 0
)
SELECT min(hour_start) AS gap_start, max(hour_start) + INTERVAL 1 HOUR AS gap_end,
    count(*)::INTEGER AS gap_hours, sum(failures)::BIGINT AS failed_responses
FROM (SELECT *, hour_start - to_hours(row_number() OVER (ORDER BY hour_start)) AS stretch FROM uncovered)
GROUP BY stretch
"""

LATE_ARRIVAL_DAYS = """
WITH counted AS (
    SELECT logical_ts::DATE AS registration_date, max(ended_ts) AS counted_ts
    FROM job_runs WHERE job_name = 'count_users' AND run_state = 'success' GROUP BY 1
)
SELECT registration_date, counted_ts, count(DISTINCT response_id) AS late_responses,
    max(fetched_ts) AS last_fetched_ts
FROM counted JOIN user_responses ON logical_ts::DATE = registration_date
WHERE status_code = 200 AND fetched_ts > counted_ts
GROUP BY ALL
"""
