"""DuckDB reference queries for the batch plans."""

from __future__ import annotations

from hourmill.plans.common_sql import (
    ACCEPTED_BATCHES,
    USER_COLUMN_LIST,
    USER_STATE,
    build_counts_sql,
    build_column_diff_sql,
)
from hourmill.schemas import USER_VALUE_COLUMNS

_EXECUTION_WINDOW = "PARTITION BY login_uuid ORDER BY executed_ts NULLS FIRST, batch_id"
_EXECUTION_ORDER_DESC = "executed_ts DESC NULLS LAST, batch_id DESC"

BATCH_KEY_VIOLATIONS = f"""
WITH per_key AS (
    SELECT batch_id, login_uuid, count(*) AS times, count(DISTINCT {USER_STATE}) AS variants
    FROM user_batches GROUP BY 1, 2
)
SELECT batch_id, sum(times)::BIGINT AS row_count,
    coalesce(sum(times) FILTER (login_uuid IS NULL), 0)::BIGINT AS null_keys,
    count(login_uuid) FILTER (times > 1) AS repeated_keys,
    count(login_uuid) FILTER (variants > 1) AS conflicting_keys,
    null_keys = 0 AND repeated_keys = 0 AS passed
FROM per_key GROUP BY batch_id
"""

REPLAYED_USERS = f"WITH {ACCEPTED_BATCHES} SELECT * FROM replayed"

NEWEST_USERS = f"""
WITH {ACCEPTED_BATCHES}
SELECT {USER_COLUMN_LIST} FROM all_states
QUALIFY row_number() OVER (
    PARTITION BY login_uuid ORDER BY login_registration_ts DESC NULLS LAST, {_EXECUTION_ORDER_DESC}) = 1
"""

USERS_BEFORE_CUTOFF = f"""
WITH {ACCEPTED_BATCHES}
SELECT {USER_COLUMN_LIST} FROM all_states WHERE executed_ts IS NULL OR executed_ts < TIMESTAMP '2026-02-22'
QUALIFY row_number() OVER (PARTITION BY login_uuid ORDER BY {_EXECUTION_ORDER_DESC}) = 1
"""

DAY_MOVEMENTS = f"""
WITH {ACCEPTED_BATCHES},
users AS (
    SELECT coalesce(strftime(replayed.login_registration_ts, '%Y-%m-%d'), 'none') AS new_day,
        CASE WHEN given.login_uuid IS NOT NULL
            THEN coalesce(strftime(given.login_registration_ts, '%Y-%m-%d'), 'none') END AS old_day,
        replayed.login_uuid IN (SELECT login_uuid FROM accepted) AS sent
    FROM replayed LEFT JOIN users_registration AS given ON given.login_uuid = replayed.login_uuid
)
SELECT day_label,
    count(*) FILTER (old_day = day_label) AS rows_before,
    count(*) FILTER (old_day IS NULL) AS inserted,
    count(*) FILTER (sent AND old_day = new_day) AS updated,
    count(*) FILTER (old_day <> day_label) AS moved_in,
    count(*) FILTER (new_day <> day_label) AS moved_out,
    count(*) FILTER (new_day = day_label) AS rows_after
FROM (SELECT *, unnest(list_distinct([old_day, new_day])) AS day_label FROM users)
GROUP BY day_label
"""

REPAIRED_COUNTS = f"""
WITH {ACCEPTED_BATCHES},
affected AS (
    SELECT login_registration_ts::DATE AS registration_date FROM last_executed
    UNION SELECT login_registration_ts::DATE FROM users_registration SEMI JOIN accepted USING (login_uuid)
)
SELECT registration_date, coalesce(cnt, 0) AS cnt, true AS repaired
FROM affected LEFT JOIN {build_counts_sql("replayed")} AS counts USING (registration_date)
WHERE registration_date IS NOT NULL
UNION ALL SELECT *, false FROM users_count ANTI JOIN affected USING (registration_date)
"""

SERIAL_COUNTS = f"""
WITH {ACCEPTED_BATCHES},
numbered AS (
    SELECT login_uuid, batch_id, login_registration_ts::DATE AS registration_date,
        dense_rank() OVER (ORDER BY executed_ts NULLS FIRST, batch_id) AS run
    FROM all_states
),
stays AS (SELECT *, lead(run) OVER (PARTITION BY login_uuid ORDER BY run) AS next_run FROM numbered),
recounts AS (
    SELECT registration_date, max(run) AS last_run, arg_max(batch_id, run) AS last_batch_id
    FROM numbered WHERE batch_id IS NOT NULL GROUP BY 1
),
recounted AS (
    SELECT registration_date, count(*)::INTEGER AS cnt, last_batch_id
    FROM recounts JOIN stays USING (registration_date)
    WHERE run <= last_run AND (next_run IS NULL OR next_run > last_run)
    GROUP BY ALL
)
SELECT registration_date, coalesce(recounted.cnt, users_count.cnt) AS cnt, last_batch_id,
    coalesce(counts.cnt, 0)::BIGINT AS actual
FROM users_count FULL JOIN recounted USING (registration_date)
LEFT JOIN {build_counts_sql("replayed")} AS counts USING (registration_date)
"""

CHANGE_FEED = f"""
WITH {ACCEPTED_BATCHES},
steps AS (SELECT *, lag({USER_STATE}) OVER ({_EXECUTION_WINDOW}) AS earlier FROM all_states),
compared AS (
    SELECT *, CASE WHEN earlier IS NOT NULL THEN {build_column_diff_sql("earlier", "steps", USER_VALUE_COLUMNS)} END AS changed
    FROM steps WHERE batch_id IS NOT NULL
)
SELECT batch_id, login_uuid, executed_ts,
    CASE WHEN changed IS NULL THEN 'insert' WHEN changed = '' THEN 'unchanged' ELSE 'update' END AS change_type,
    changed AS changed_columns,
    earlier.login_registration_ts AS old_registration_ts, login_registration_ts AS new_registration_ts
FROM compared
"""

USER_VERSIONS = f"""
WITH {ACCEPTED_BATCHES},
starts AS (SELECT * FROM all_states QUALIFY {USER_STATE} IS DISTINCT FROM lag({USER_STATE}) OVER ({_EXECUTION_WINDOW}))
SELECT login_uuid, (row_number() OVER ({_EXECUTION_WINDOW}))::INTEGER AS version_number,
    executed_ts AS valid_from, lead(executed_ts) OVER ({_EXECUTION_WINDOW}) AS valid_to, {", ".join(USER_VALUE_COLUMNS)}
FROM starts
"""

BATCH_LEDGER = f"""
WITH {ACCEPTED_BATCHES},
placed AS (
    SELECT batch_id, row_number() OVER ({_EXECUTION_WINDOW}) AS place, count(*) OVER (PARTITION BY login_uuid) AS places
    FROM all_states
)
SELECT batch_id, row_count, count(place) > 0 AS accepted, count(*) FILTER (place = 1) AS inserted,
    count(*) FILTER (place > 1) AS updated, count(*) FILTER (place = places) AS surviving
FROM (SELECT batch_id, count(*) AS row_count FROM user_batches GROUP BY 1) AS sizes
LEFT JOIN placed USING (batch_id)
GROUP BY batch_id, row_count
"""

OVERWRITTEN_BY_OLDER = f"""
WITH {ACCEPTED_BATCHES},
newest AS (SELECT login_uuid, max(login_registration_ts) AS newest_ts FROM all_states GROUP BY 1)
SELECT login_uuid, batch_id, login_registration_ts AS kept_ts, newest_ts
FROM last_executed JOIN newest USING (login_uuid)
WHERE kept_ts < newest_ts OR (kept_ts IS NULL AND newest_ts IS NOT NULL)
"""
