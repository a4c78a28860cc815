"""DuckDB SQL equivalents of the payload plans."""

from __future__ import annotations

from hourmill.plans.common_sql import (
    FIRST_NULL,
    PARSED_JOKES,
    PARSED_USERS,
    PAYLOAD_COLUMNS,
    TYPED_USER,
    USER_COLUMN_LIST,
)

FIRST_USERS = (
    f"WITH {PARSED_USERS} SELECT response_id, {USER_COLUMN_LIST} FROM sound_users"
)

ALL_USERS = f"""
WITH {PARSED_USERS},
results AS (
    SELECT response_id, logical_ts, json_extract(doc, '$.results[*]') AS records
    FROM user_documents WHERE status_code = 200
),
elements AS (
    SELECT response_id, logical_ts AS login_registration_ts,
        unnest(records) AS record, unnest(range(len(records)))::INTEGER AS result_index
    FROM results
)
SELECT response_id, result_index, {USER_COLUMN_LIST}
FROM (SELECT *, {TYPED_USER} FROM elements)
WHERE CASE {FIRST_NULL} END IS NULL
"""

INVALID_USER_RESPONSES = f"""
WITH {PARSED_USERS}
SELECT response_id, logical_ts, reason,
    CASE reason WHEN 'missing_field' THEN first_absent WHEN 'bad_value' THEN first_null END AS bad_column, body
FROM parsed_users WHERE reason IS NOT NULL
"""

INVALID_JOKE_RESPONSES = f"""
WITH {PARSED_JOKES}
SELECT response_id, logical_ts, verdict AS reason,
    ['id', 'type', 'setup', 'punchline'][list_position(CASE verdict
        WHEN 'missing_field' THEN [id_absent, type_absent, setup_absent, punchline_absent]
        WHEN 'bad_value' THEN [id IS NULL, "type" IS NULL, setup IS NULL, punchline IS NULL] END, true)] AS bad_column,
    body
FROM parsed_jokes WHERE verdict <> 'ok'
"""

JOKE_VERDICTS = f"""
WITH {PARSED_JOKES}
SELECT response_id, every.verdict, good.id, good.load_ts, good."type", good.setup, good.punchline
FROM parsed_jokes AS every LEFT JOIN sound_jokes AS good USING (response_id)
"""

FORMATTED_JOKES = f"""
WITH {PARSED_JOKES}
SELECT response_id, strftime(logical_ts, '%Y%m%d%H%M%S') AS interval_label,
    'Here is the joke: ' || setup || '...' || punchline AS line
FROM parsed_jokes WHERE setup IS NOT NULL AND punchline IS NOT NULL
"""

FIELD_ERRORS = f"WITH {PARSED_USERS}" + " UNION ALL ".join(
    f"""
    SELECT logical_ts::DATE AS logical_date, '{name}' AS column_name, count(*) AS examined,
        count(*) FILTER ({name}_absent) AS missing,
        count(*) FILTER ({name} IS NULL AND NOT {name}_absent) AS malformed
    FROM first_results WHERE status_code = 200 AND json_array_length(doc, '$.results') > 0 GROUP BY 1"""
    for name in PAYLOAD_COLUMNS
)

OBSERVED_PATHS = r"""
WITH objects AS (
    SELECT DISTINCT response_id, fetched_ts, body FROM user_responses
    WHERE status_code = 200 AND json_valid(body) AND regexp_matches(body, '^\s*[{]')
)
SELECT regexp_replace(node.fullkey, '\[[0-9]+\]', '[]', 'g') AS path,
    CASE WHEN node.type = 'VARCHAR' THEN 'string'
         WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(node.type) END AS json_type,
    count(DISTINCT response_id) AS responses,
    min(fetched_ts) AS first_fetched_ts, max(fetched_ts) AS last_fetched_ts
FROM objects, json_tree(objects.body) AS node
WHERE node.fullkey <> '$'
GROUP BY 1, 2
"""
