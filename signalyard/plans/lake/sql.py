"""DuckDB reference queries that define the expected output of the lake jobs."""

from signalyard.sources.sql import integer, iso_timestamp, number, string, topic, upper


def _csv_lines(file_kind: str) -> str:
    return rf"""(
    SELECT file_path, line_no, line_text,
           [nullif(CASE WHEN x LIKE '"%' THEN replace(regexp_replace(x[2:], '"$', ''), '""', '"') ELSE x END, '')
            FOR x IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1)] AS f
    FROM file_lines WHERE kind = '{file_kind}' AND line_no > 1)"""


def _integer(expr: str, sql_type: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN try_cast({expr} AS {sql_type}) END"


ROSTER_LINES = f"""
SELECT file_path, line_no, {_integer("f[1]", "BIGINT")} AS staff_id, f[2] AS name, {_integer("f[3]", "INT")} AS age,
       f[4] AS role, f[5] AS email
FROM {_csv_lines("staff")} WHERE line_text <> ''"""

STAFF_CLEANUP_JOB = f"""
SELECT file_path, line_no, staff_id, {upper("name")} AS name, 'Employee: ' || {upper("name")} AS log_message,
       CASE WHEN trim(email, ' ') <> '' THEN email END AS contact_email
FROM ({ROSTER_LINES})"""

BULK_COPY_WITH_REJECTS = rf"""
WITH checked AS (
    SELECT *, {_integer("f[1]", "BIGINT")} AS id,
           CASE WHEN regexp_full_match(f[4], '[+-]?\d+(\.\d{{1,4}}0*)?')
                THEN try_cast(f[4] AS DECIMAL(18, 4)) END AS price,
           CASE WHEN len(f) <> 4 OR NOT regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",][^,]*|))*')
                THEN 'field_count'
                WHEN id IS NULL THEN 'bad_id'
                WHEN f[4] IS NOT NULL AND price IS NULL THEN 'bad_price' END AS reject_reason
    FROM {_csv_lines("products")})
SELECT file_path, line_no, reject_reason, id AS product_id, f[2] AS product_name, f[3] AS category,
       price AS list_price
FROM checked WHERE reject_reason IS NULL
UNION ALL
SELECT file_path, line_no, reject_reason, NULL, NULL, NULL, NULL FROM checked WHERE reject_reason IS NOT NULL"""

MEDALLION_USER_EVENTS = f"""
WITH events AS (
    SELECT ts, partition_id, record_offset, {integer("j", "event_id")} AS event_id,
           {integer("j", "user_id")} AS user_id, {iso_timestamp(string("j", "timestamp"))} AS event_time,
           lower({string("j", "event_type")}) AS event_type, {string("j", "metadata.source")} AS source,
           {number("j", "value")} AS value, coalesce(json_type(j, '$.value'), 'NULL') = 'NULL' AS no_value
    FROM {topic("user-events")}),
silver AS (
    SELECT * FROM events
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
      AND event_type IN ('view', 'click', 'purchase') AND (no_value OR value >= 0)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts, partition_id, record_offset) = 1)
SELECT event_time::DATE AS event_day, event_type, source, count(*) AS events, count(DISTINCT user_id) AS users,
       sum(value) AS total_value
FROM silver GROUP BY ALL"""
