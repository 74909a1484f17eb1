"""DuckDB reference queries for the proxy jobs."""

from signalyard.sources.sql import integer, json_object, number, string

REQUESTS_CTE = rf"""lines AS (
    SELECT *, {json_object("line_text")} AS j,
           regexp_extract(line_text, '^(\S+) - \S+ \[([^\]]*)\] "([^"]*)" (\d+) (\S+) "[^"]*" "([^"]*)"$',
                          ['addr', 'time', 'request', 'status', 'bytes', 'agent']) AS c
    FROM file_lines WHERE kind = 'access'),
fields AS (
    SELECT file_path, line_no, host, {string("j", "remote_addr")} AS remote_addr, {string("j", "time_local")} AS time,
           {string("j", "request")} AS request, {integer("j", "status")} AS status,
           {integer("j", "body_bytes_sent")} AS bytes_sent, {string("j", "http_user_agent")} AS agent,
           {number("j", "request_time")} AS request_time, {string("j", "upstream_addr")} AS upstream
    FROM lines WHERE j IS NOT NULL
    UNION ALL
    SELECT file_path, line_no, host, c.addr, c.time, c.request, try_cast(c.status AS BIGINT),
           try_cast(c.bytes AS BIGINT), c.agent, NULL, NULL
    FROM lines WHERE j IS NULL),
requests AS (
    SELECT *, try_strptime(time, '%d/%b/%Y:%H:%M:%S %z') AS ts, string_split(request, ' ')[2] AS target,
           CASE WHEN contains(target, '?') THEN substr(target, strpos(target, '?') + 1) END AS query_string
    FROM fields WHERE remote_addr <> '' AND status IS NOT NULL AND ts IS NOT NULL)"""

ACCESS_LOG_INGEST = f"""
WITH {REQUESTS_CTE}
SELECT file_path, line_no, ts, remote_addr, CASE WHEN regular THEN split_part(request, ' ', 1) END AS method,
       CASE WHEN regular THEN split_part(target, '?', 1) END AS url_path,
       CASE WHEN regular THEN query_string END AS query, try_cast(status AS INT) AS status, bytes_sent, request_time,
       nullif(nullif(upstream, ''), '-') AS upstream_addr, nullif(nullif(agent, ''), '-') AS user_agent,
       coalesce(regexp_matches(agent, '(?i)mobile|android|iphone'), false) AS is_mobile
FROM (SELECT *, regexp_full_match(request, '[^ ]+ [^ ]+ [^ ]+') AS regular FROM requests)"""

RATE_LIMIT_AUDIT = f"""
WITH {REQUESTS_CTE},
clients AS (
    SELECT host, remote_addr, count(*) AS requests,
           list([epoch(ts)::BIGINT, 0, 0, 0, NULL] ORDER BY ts) AS arrivals
    FROM requests WHERE NOT coalesce(starts_with(target, '/api/public/'), false) GROUP BY host, remote_addr),
replayed AS (
    -- The state is [last accepted second, its excess, rejected, peak excess, first rejected second].
    SELECT *, list_reduce(arrivals, lambda s, r:
        CASE WHEN s[2] + 1 - 10 * (r[1] - s[1]) > 20 THEN [s[1], s[2], s[3] + 1, s[4], coalesce(s[5], r[1])]
             ELSE [r[1], greatest(s[2] + 1 - 10 * (r[1] - s[1]), 0), s[3],
                   greatest(s[4], s[2] + 1 - 10 * (r[1] - s[1])), s[5]] END) AS state
    FROM clients)
SELECT host, remote_addr, requests, state[3] AS rejected, state[4]::INT AS peak_excess,
       to_timestamp(state[5]) AS first_rejected_at
FROM replayed"""

EDGE_TRAFFIC_SCREENING = rf"""
WITH {REQUESTS_CTE}
SELECT ts::DATE AS request_day,
       CASE WHEN NOT regexp_full_match(remote_addr || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){{4}}') THEN 'us-east'
            WHEN remote_addr LIKE '192.0.2.%' THEN 'eu-west' WHEN remote_addr LIKE '198.51.100.%' THEN 'ap-south'
            WHEN remote_addr LIKE '10.8.%' THEN 'vpn' WHEN remote_addr LIKE '10.%' THEN 'internal'
            ELSE 'us-east' END AS region,
       count(*) AS requests, count(*) FILTER (query_string ILIKE '%select%from%') AS denied,
       count(DISTINCT remote_addr) AS client_count
FROM requests GROUP BY ALL"""

UPSTREAM_HEALTH_AUDIT = f"""
WITH RECURSIVE
tries AS (
    SELECT host, epoch(try_strptime({string("j", "time_local")}, '%d/%b/%Y:%H:%M:%S %z'))::BIGINT AS t,
           trim(unnest(string_split({string("j", "upstream_addr")}, ',')), ' ') AS backend,
           trim(unnest(string_split({string("j", "upstream_status")}, ',')), ' ') IN ('500', '502', '503', '504') AS bad
    FROM (SELECT host, {json_object("line_text")} AS j FROM file_lines WHERE kind = 'access')),
attempts AS (SELECT * FROM tries WHERE t IS NOT NULL AND backend NOT IN ('', '-')),
thirds AS (
    SELECT *, lag(t, 2) OVER (PARTITION BY host, backend ORDER BY t) AS since FROM attempts WHERE bad
    QUALIFY since > t - 30),
outages AS (
    SELECT host, backend, min(t) AS began FROM thirds GROUP BY ALL
    UNION ALL
    SELECT host, backend, min(t) FROM outages JOIN thirds USING (host, backend) WHERE since >= began + 30 GROUP BY ALL)
SELECT host, backend, attempts, failures, count(began) AS outages, to_timestamp(min(began)) AS first_outage_at,
       to_timestamp(max(began)) AS last_outage_at
FROM (SELECT host, backend, count(*) AS attempts, count(*) FILTER (bad) AS failures FROM attempts GROUP BY ALL)
LEFT JOIN outages USING (host, backend) GROUP BY ALL"""
