"""DuckDB reference queries that define the expected output of the log reports."""

from signalyard.sources.sql import (
    bin_start,
    array_elements,
    integer,
    json_object,
    json_log_events,
    number,
    string,
)

_APP_CTE = f"""app AS (
    SELECT event_id, log_group, log_stream, ts, {bin_start("ts", 300)} AS bin_start,
           {string("j", "level")} AS level, {string("j", "service")} AS service,
           {string("j", "traceId")} AS trace_id, {string("j", "spanId")} AS span_id,
           {string("j", "parentSpanId")} AS parent_id, {string("j", "userId")} AS user_id,
           {string("j", "endpoint")} AS endpoint, {string("j", "method")} AS method,
           {integer("j", "statusCode")} AS status_code, {number("j", "duration")} AS ms,
           {string("j", "errorType")} AS error_type, {string("j", "message")} AS body,
           {string("j", "kubernetes.pod_name")} AS pod_name,
           {string("j", "kubernetes.namespace_name")} AS namespace
    FROM {json_log_events("/app/%")})"""

_FUNCTION_RUNS_CTE = f"""runs AS (
    SELECT ts, substr(log_group, 11) AS function_name, {string("j", "type")} AS type, {number("j", "duration")} AS ms,
           {number("j", "initDuration")} AS init, {integer("j", "memorySize")} AS memory_mb,
           {integer("j", "maxMemoryUsed")} AS used
    FROM {json_log_events("/function/%")})"""

LATENCY_PERCENTILES_BY_BIN = f"""
WITH {_APP_CTE}
SELECT bin_start, count(*) AS requests, sum(ms) AS total_ms, avg(ms) AS avg_ms, quantile_cont(ms, 0.5) AS p50_ms,
       quantile_cont(ms, 0.95) AS p95_ms, quantile_cont(ms, 0.99) AS p99_ms
FROM app WHERE ms IS NOT NULL GROUP BY bin_start"""

LATENCY_SLA_HISTOGRAM = f"""
WITH {_APP_CTE}
SELECT service, le, count(*) FILTER (ms <= le::DOUBLE) AS requests, requests / count(*) AS share
FROM (SELECT *, unnest(['100', '200', '300', '500', '1000', '2000', '+Inf']) AS le FROM app WHERE ms IS NOT NULL)
GROUP BY service, le"""

LATENCY_ANOMALY_BAND = f"""
WITH {_APP_CTE},
means AS (SELECT service, bin_start, avg(ms) AS mean_ms FROM app
          WHERE ms IS NOT NULL AND service IS NOT NULL GROUP BY ALL),
bands AS (
    SELECT *, CASE WHEN count(*) OVER w = 12 THEN avg(mean_ms) OVER w END AS baseline_ms,
           CASE WHEN count(*) OVER w = 12 THEN stddev_samp(mean_ms) OVER w END AS spread_ms
    FROM means WINDOW w AS (PARTITION BY service ORDER BY bin_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN baseline_ms IS NULL THEN 'warming_up' WHEN mean_ms > baseline_ms + 2 * spread_ms THEN 'high'
               WHEN mean_ms < baseline_ms - 2 * spread_ms THEN 'low' ELSE 'normal' END AS verdict
FROM bands"""

SLOWEST_TRANSACTIONS = f"""
WITH {_APP_CTE}
SELECT row_number() OVER (ORDER BY ms DESC, event_id)::INT AS place, event_id, ts, log_stream, trace_id, user_id,
       endpoint, ms AS duration_ms
FROM app WHERE ms > 1000 QUALIFY place <= 20"""

ERROR_TIMECHART = f"""
WITH {_APP_CTE},
errors AS (SELECT * FROM app WHERE level = 'ERROR'),
grid AS (SELECT unnest(generate_series(min(bin_start), max(bin_start), INTERVAL 5 MINUTE)) AS bin_start FROM errors),
counts AS (SELECT bin_start, count(*) AS n FROM errors GROUP BY ALL),
top AS (SELECT bin_start, error_type FROM errors WHERE error_type IS NOT NULL GROUP BY bin_start, error_type
        QUALIFY row_number() OVER (PARTITION BY bin_start ORDER BY count(*) DESC, error_type) = 1)
SELECT bin_start, coalesce(n, 0) AS errors, coalesce(n, 0) > 100 AS is_spike, error_type AS top_error_type
FROM grid LEFT JOIN counts USING (bin_start) LEFT JOIN top USING (bin_start)"""

RECENT_ERRORS = f"""
WITH {_APP_CTE}
SELECT event_id, ts, log_stream, service, error_type, trace_id, body
FROM app WHERE level = 'ERROR' ORDER BY ts DESC, event_id DESC LIMIT 50"""

HTTP_ERRORS_BY_POD = f"""
WITH {_APP_CTE}
SELECT bin_start, pod_name, status_code::INT AS status_code, count(*) AS error_count, avg(ms) AS avg_ms,
       max(ms) AS max_ms
FROM app
WHERE try_cast(status_code AS INT) >= 400 AND method IN ('GET', 'POST', 'PUT', 'DELETE') AND namespace = 'production'
GROUP BY ALL HAVING count(*) >= 2"""

SERVICE_LEVEL_MIX = f"""
WITH {_APP_CTE},
mix AS (
    SELECT service, level, count(*) AS events,
           count(*) FILTER (ts BETWEEN '2025-03-14 23:00:00Z' AND '2025-03-15 00:00:00Z') AS last_hour,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY service) AS share_pct
    FROM app GROUP BY service, level)
SELECT *, CASE level WHEN 'TRACE' THEN share_pct = 0 WHEN 'DEBUG' THEN share_pct < 1
                     WHEN 'INFO' THEN share_pct BETWEEN 60 AND 80 WHEN 'WARN' THEN share_pct BETWEEN 15 AND 30
                     WHEN 'ERROR' THEN share_pct BETWEEN 5 AND 10 END AS in_band
FROM mix"""

SERVICE_DEGRADED_FROM_LOGS = f"""
WITH {_APP_CTE},
periods AS (
    SELECT service, bin_start, count(*) AS events, count(*) FILTER (level = 'ERROR') AS errors,
           (list(ms ORDER BY ms) FILTER (ms IS NOT NULL))[(95 * count(ms) + 99) // 100] AS p95
    FROM app WHERE service IS NOT NULL GROUP BY ALL),
runs AS (
    SELECT *, epoch(bin_start) - 300 * row_number() OVER (PARTITION BY service ORDER BY bin_start) AS run
    FROM periods WHERE errors * 100 > events * 2 AND p95 > 2000)
SELECT service, min(bin_start) AS started_at, max(bin_start) + INTERVAL 5 MINUTE AS ended_at,
       sum(events)::BIGINT AS events, sum(errors)::BIGINT AS errors, max(p95) AS worst_ms
FROM runs GROUP BY service, run"""

TRACE_TIMELINES = f"""
WITH {_APP_CTE},
marked AS (SELECT *, row_number() OVER (PARTITION BY trace_id, service ORDER BY ts, event_id) = 1 AS is_first
           FROM app WHERE trace_id IS NOT NULL)
SELECT trace_id, count(*) AS events, count(*) FILTER (level = 'ERROR') AS errors, min(ts) AS started_at,
       max(ts) AS ended_at,
       coalesce(list(service ORDER BY ts, event_id) FILTER (is_first AND service IS NOT NULL), []) AS services,
       first(event_id ORDER BY ts, event_id) FILTER (level = 'ERROR') AS first_error_event
FROM marked GROUP BY trace_id"""

TRACE_SPAN_TREE = f"""
WITH RECURSIVE {_APP_CTE},
spans AS (SELECT trace_id, span_id, first(parent_id ORDER BY event_id) AS parent_id FROM app
          WHERE trace_id IS NOT NULL AND span_id IS NOT NULL GROUP BY ALL),
tree AS (
    SELECT s.trace_id, s.span_id, s.span_id AS root_span_id, 0 AS depth, s.parent_id IS NOT NULL AS broken
    FROM spans s ANTI JOIN spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_id
    UNION ALL
    SELECT s.trace_id, s.span_id, root_span_id, depth + 1, broken
    FROM spans s JOIN tree p ON p.trace_id = s.trace_id AND p.span_id = s.parent_id)
SELECT trace_id, span_id, root_span_id, depth, coalesce(broken, true) AS broken_chain
FROM spans LEFT JOIN tree USING (trace_id, span_id)"""

LOG_MESSAGE_COUNTS = rf"""
WITH {_APP_CTE},
split AS (SELECT *, regexp_extract_all(lower(split_part(body, chr(10), 1)), '[^ \t]+') AS words
          FROM app WHERE body IS NOT NULL)
SELECT level,
       coalesce(array_to_string(list_filter(words, lambda w, i: i = 1 OR w <> words[i - 1]), ' '), '') AS headline,
       count(*) AS events, count(DISTINCT log_stream) AS streams, min(ts) AS first_seen, max(ts) AS last_seen
FROM split GROUP BY level, headline"""

GLOB_PARSED_ACTIONS = r"""
WITH found AS (
    SELECT regexp_extract(message, '(?s)(\{"user":"(.*?)","action":"(.*?)","duration":(.*?)\})',
                          ['whole', 'who', 'action', 'ms']) AS m
    FROM (SELECT DISTINCT * FROM log_events WHERE log_group = '/legacy/portal'))
SELECT m.action AS action, count(*) AS events, count(DISTINCT m.who) AS users,
       avg(CASE WHEN regexp_full_match(m.ms, '\d+(\.\d+)?') THEN m.ms::DOUBLE END) AS avg_ms
FROM found WHERE m.whole <> '' GROUP BY ALL"""

_URL_PATTERN = r"'https?://[^\s]+'"
_EMAIL_PATTERN = r"'[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'"
_DATETIME_PATTERN = r"'\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d'"
_PHONE_PATTERN = r"'\d{3}-\d{3}-\d{4}'"

LOG_PII_REDACTION = f"""
WITH {_APP_CTE},
steps AS (
    SELECT event_id, body, regexp_replace(body, {_URL_PATTERN}, '[URL]', 'g') AS a,
           regexp_replace(a, {_EMAIL_PATTERN}, '[EMAIL]', 'g') AS b, regexp_replace(b, {_DATETIME_PATTERN}, '[DATETIME]', 'g') AS c
    FROM app WHERE body IS NOT NULL)
SELECT event_id, regexp_replace(c, {_PHONE_PATTERN}, '[PHONE]', 'g') AS redacted,
       ['URL:' || m FOR m IN regexp_extract_all(body, {_URL_PATTERN})]
       || ['EMAIL:' || m FOR m IN regexp_extract_all(a, {_EMAIL_PATTERN})]
       || ['DATETIME:' || m FOR m IN regexp_extract_all(b, {_DATETIME_PATTERN})]
       || ['PHONE:' || m FOR m IN regexp_extract_all(c, {_PHONE_PATTERN})] AS entities
FROM steps"""

FUNCTION_RUNTIME_REPORT = f"""
WITH {_FUNCTION_RUNS_CTE},
figures AS (
    SELECT function_name, count(*) FILTER (type = 'REPORT') AS invocations, count(*) FILTER (type = 'ERROR') AS errors,
           count(*) FILTER (type = 'REPORT' AND init > 0) AS cold_starts,
           avg(init) FILTER (type = 'REPORT' AND init > 0) AS avg_init_ms,
           max(init) FILTER (type = 'REPORT' AND init > 0) AS max_init_ms,
           avg(100 * used / memory_mb) FILTER (type = 'REPORT' AND memory_mb > 0) AS avg_memory_pct,
           max(100 * used / memory_mb) FILTER (type = 'REPORT' AND memory_mb > 0) AS max_memory_pct,
           coalesce(list(ms ORDER BY ms) FILTER (type = 'REPORT' AND ms IS NOT NULL), []) AS sorted
    FROM runs GROUP BY function_name)
SELECT * EXCLUDE (sorted), sorted[(90 * len(sorted) + 99) // 100] AS p90_ms,
       len([ms FOR ms IN sorted IF ms > p90_ms]) AS slow_runs
FROM figures"""

FUNCTION_POWER_TUNING = f"""
WITH {_FUNCTION_RUNS_CTE},
settings AS (
    SELECT function_name, memory_mb::INT AS memory_mb, count(*) AS runs, avg(ms) AS avg_ms,
           avg(ms) / 1000 * memory_mb / 1024 AS avg_gb_seconds
    FROM runs WHERE type = 'REPORT' AND ms IS NOT NULL AND try_cast(memory_mb AS INT) > 0
    GROUP BY function_name, memory_mb)
SELECT *, row_number() OVER (PARTITION BY function_name ORDER BY avg_gb_seconds, memory_mb) = 1 AS is_cheapest,
       row_number() OVER (PARTITION BY function_name ORDER BY avg_ms, memory_mb) = 1 AS is_fastest
FROM settings"""

FUNCTION_CONCURRENCY_SIZING = f"""
WITH {_FUNCTION_RUNS_CTE},
spans AS (SELECT function_name, ts - to_microseconds(round(ms * 1000)::BIGINT) AS started, ts AS ended
          FROM runs WHERE type = 'REPORT' AND started < ended),
moments AS (
    SELECT function_name, moment, count(*) AS running
    FROM (SELECT DISTINCT function_name, started AS moment FROM spans) JOIN spans USING (function_name)
    WHERE started <= moment AND moment < ended GROUP BY ALL)
SELECT function_name, max(running) AS peak_concurrency, first(moment ORDER BY running DESC, moment) AS first_peak_at,
       (peak_concurrency * 12 + 2499) // 2500 AS subnets_needed
FROM moments GROUP BY function_name"""

QUERY_HISTORY_INSIGHTS = f"""
WITH runs AS (
    SELECT event_id, ts, {string("j", "queryHash")} AS query_hash, {string("j", "query")} AS query,
           {string("j", "status")} AS status, {number("j", "duration")} AS ms
    FROM {json_log_events("/db/warehouse")})
SELECT query_hash, count(*) AS runs, count(*) FILTER (status IS DISTINCT FROM 'Succeeded') AS unsuccessful,
       avg(ms) AS avg_ms, max(ms) AS max_ms, last(query ORDER BY ts, event_id) AS last_query,
       rank() OVER (ORDER BY count(*) DESC) AS frequency_rank,
       CASE WHEN max(ms) IS NOT NULL THEN rank() OVER (ORDER BY max(ms) DESC NULLS LAST) END AS slowness_rank
FROM runs WHERE query_hash IS NOT NULL GROUP BY query_hash"""

LATEST_OBSERVATION_TILE = """
WITH recent AS (
    SELECT DISTINCT * FROM log_events WHERE ingest_ts BETWEEN '2025-03-14 23:30:00Z' AND '2025-03-15 00:00:00Z'),
latest AS (
    SELECT log_group, log_stream, event_id, ingest_ts, message,
           count(*) OVER (PARTITION BY log_group, log_stream) AS events
    FROM recent
    QUALIFY row_number() OVER (PARTITION BY log_group, log_stream ORDER BY ingest_ts DESC, event_id DESC) = 1)
SELECT 'all' AS selection, * FROM latest
UNION ALL
SELECT 'chosen', * FROM latest WHERE log_group IN ('/app/checkout', '/app/payments')"""

EMBEDDED_METRIC_EXTRACTION = f"""
WITH definitions AS (
    SELECT event_id, j, {integer("j", "_aws.Timestamp")} AS millis,
           unnest({array_elements("j", "_aws.CloudWatchMetrics")}) AS definition
    FROM {json_log_events("/metrics/embedded")}),
sets AS (SELECT *, unnest({array_elements("definition", "Dimensions")}) AS dimension_set FROM definitions),
declared AS (
    SELECT *, list_sort([{string("n")} FOR n IN {array_elements("dimension_set")}]) AS names,
           unnest({array_elements("definition", "Metrics")}) AS m
    FROM sets),
looked_up AS (
    SELECT *, json_extract(j, '/' || {string("m", "Name")}) AS v,
           [n || '=' || {string("json_extract(j, '/' || n)")} FOR n IN names] AS pairs
    FROM declared)
SELECT event_id, epoch_ms(millis) AT TIME ZONE 'UTC' AS ts, {string("definition", "Namespace")} AS namespace,
       {string("m", "Name")} AS metric, {string("m", "Unit")} AS unit,
       coalesce(array_to_string(pairs, ','), '') AS dimensions, {number("v")} AS reading
FROM looked_up WHERE millis IS NOT NULL AND reading IS NOT NULL AND list_count(pairs) = len(pairs)"""

SERVICE_CALL_GRAPH = f"""
WITH {_APP_CTE},
spans AS (
    SELECT *, count(*) FILTER (level = 'ERROR') OVER span > 0 AS failed FROM app
    WHERE trace_id IS NOT NULL AND span_id IS NOT NULL
    WINDOW span AS (PARTITION BY trace_id, span_id) QUALIFY event_id = min(event_id) OVER span)
SELECT p.log_group[6:] AS caller, s.log_group[6:] AS callee, count(*) AS calls, count(DISTINCT s.trace_id) AS traces,
       count(*) FILTER (s.failed) AS failed_calls, avg(s.ms) AS avg_ms,
       list(s.ms ORDER BY s.ms)[(95 * count(s.ms) + 99) // 100] AS p95_ms
FROM spans s JOIN spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_id AND p.span_id <> s.span_id
GROUP BY caller, callee"""

FUNCTION_ERRORS_BY_STREAM = f"""
WITH errors AS (
    SELECT DISTINCT *, {json_object("message")} AS j FROM log_events
    WHERE log_group LIKE '/function/%' AND contains(message, 'ERROR')),
texts AS (
    SELECT log_group[11:] AS function_name, log_stream, coalesce({string("j", "message")}, message) AS text,
           count(*) AS n
    FROM errors GROUP BY ALL)
SELECT function_name, log_stream, sum(n)::BIGINT AS errors, first(text ORDER BY n DESC, text) AS top_message,
       max(n) AS top_message_errors,
       (row_number() OVER (PARTITION BY function_name ORDER BY sum(n) DESC, log_stream))::INT AS place
FROM texts GROUP BY function_name, log_stream"""
