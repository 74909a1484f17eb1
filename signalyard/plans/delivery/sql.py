"""DuckDB reference queries for the expected output of the delivery jobs."""

from signalyard.plans.delivery.secrets import (
    BLOCKED_KEYWORDS,
    SECRET_PATTERNS,
    SOURCE_EXTENSIONS,
)

CI_LOG_SHIPPING = r"""
WITH numbered AS (
    SELECT *, count(*) FILTER (CASE kind WHEN 'build_log' THEN starts_with(line_text, '[')
                               ELSE regexp_matches(line_text, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') END)
              OVER (PARTITION BY file_path, kind ORDER BY line_no) AS entry
    FROM file_lines WHERE kind IN ('server_log', 'build_log'))
SELECT file_path, min(line_no) AS first_line,
       CASE kind WHEN 'build_log' THEN 'build' ELSE 'application' END AS log_type,
       arg_min(host, line_no) AS host, 'jenkins-logs-' || strftime(arg_min(read_at, line_no), '%Y.%m.%d') AS index_name,
       count(*) AS line_count, string_agg(line_text, chr(10) ORDER BY line_no) AS message
FROM numbered GROUP BY file_path, kind, entry"""

LOG_FILE_GREP = """
WITH lines AS (
    SELECT *, regexp_matches(line_text, '(?i)error|exception') AND NOT contains(line_text, '[DEBUG') AS hit,
           count(*) OVER (PARTITION BY file_path, line_text) AS copies
    FROM file_lines WHERE kind IN ('server_log', 'build_log'))
SELECT file_path, count(*) AS line_count, count(*) FILTER (hit) AS matches, min(line_no) FILTER (hit) AS first_match,
       coalesce(list_reverse((list(line_text ORDER BY line_no DESC) FILTER (hit))[:10]), []) AS last_matches,
       count(DISTINCT line_text) FILTER (hit AND copies > 1) AS repeated_texts
FROM lines GROUP BY file_path"""

LOAD_TEST_GATE = r"""
WITH lines AS (
    SELECT file_path, line_text <> '' AND NOT starts_with(line_text, 'timeStamp') AS counts,
           try_cast(regexp_extract(line_text, '^[^,]*,(\d{1,9})(,|$)', 1) AS BIGINT) AS ms
    FROM file_lines WHERE kind = 'load_test')
SELECT file_path, count(ms) FILTER (counts) AS samples, count(*) FILTER (counts AND ms IS NULL) AS bad_lines,
       avg(ms) FILTER (counts) AS mean_ms,
       CASE WHEN mean_ms IS NULL THEN 'NO_DATA' WHEN mean_ms > 2000 THEN 'FAIL' ELSE 'PASS' END AS verdict
FROM lines GROUP BY file_path"""

CI_HEALTH_METRICS = """
SELECT poll_id, controller, polled_at, len(queue_items)::INT AS queue_length,
       CASE WHEN queue_items IS NOT NULL
            THEN coalesce((epoch_ms(polled_at) - list_min([q.in_queue_since FOR q IN queue_items])) // 1000, 0)
            END AS queue_wait_s,
       CASE WHEN computers IS NOT NULL
            THEN coalesce(list_sum([c.num_executors FOR c IN computers]), 0) END::BIGINT AS total_executors,
       len([e FOR e IN flatten([c.executors FOR c IN computers])
            IF e.current_executable IS NOT NULL])::INT AS busy_executors,
       len([c FOR c IN computers IF c.offline])::INT AS offline_nodes,
       len([j FOR j IN jobs IF j.outcome = 'FAILURE'])::INT AS failed_jobs
FROM ci_polls"""

EXECUTOR_SATURATION_ALERT = f"""
WITH ci_polls AS (FROM main.ci_polls UNION ALL BY NAME FROM executor_polls),
steps AS (
    SELECT controller, step, last(pct ORDER BY polled_at, pct) AS busy_pct
    FROM (SELECT *, 100 * busy_executors / total_executors AS pct,
                 unnest(range(ceil(epoch(polled_at) / 30)::BIGINT * 30,
                              ceil(epoch(polled_at))::BIGINT + 300, 30)) AS step
          FROM ({CI_HEALTH_METRICS}) WHERE total_executors <> 0)
    GROUP BY ALL),
runs AS (SELECT *, step - 30 * row_number() OVER (PARTITION BY controller ORDER BY step) AS run
         FROM steps WHERE busy_pct > 85)
SELECT controller, to_timestamp(step) AS step_ts, busy_pct, to_timestamp(min(step) OVER w) AS active_since,
       CASE WHEN step >= min(step) OVER w + 600 THEN 'firing' ELSE 'pending' END AS state
FROM runs WINDOW w AS (PARTITION BY controller, run)"""

SLOW_BUILD_WATCH = """
WITH builds AS (SELECT *, unnest(jobs) AS job, unnest(range(1, len(jobs) + 1))::INT AS job_pos FROM ci_polls)
SELECT poll_id, job_pos, finding, controller, polled_at, job.job_name, job.duration_ms, job.estimated_ms
FROM (SELECT *, unnest(['SLOW_BUILD', 'LONG_RUNNING']) AS finding, unnest([2 * job.estimated_ms, 7200000]) AS most
      FROM builds)
WHERE job.building AND job.duration_ms > most"""

PLUGIN_AUDIT = """
WITH listed AS (
    SELECT kind, host, p[1] AS plugin, first(p[2] ORDER BY file_path, line_no) AS version
    FROM (SELECT *, regexp_extract_all(line_text, '[^ ]+') AS p FROM file_lines WHERE kind LIKE 'plugins%')
    WHERE len(p) >= 2 GROUP BY ALL),
wishes AS (
    SELECT file_path, line_no, host, split_part(line_text, ':', 1) AS plugin,
           substr(line_text, length(plugin) + 2) AS wanted
    FROM file_lines WHERE kind = 'plugins_wanted' AND plugin <> '' AND wanted <> '')
SELECT w.*, i.version AS installed, l.version AS latest,
       CASE WHEN i.version IS NULL THEN 'MISSING' WHEN i.version <> wanted THEN 'VERSION MISMATCH'
            ELSE 'OK' END AS status
FROM wishes w
LEFT JOIN listed i ON i.kind = 'plugins_installed' AND i.host = w.host AND i.plugin = w.plugin
LEFT JOIN listed l ON l.kind = 'plugins_latest' AND l.host = w.host AND l.plugin = w.plugin"""

_RULES = {**{keyword: keyword for keyword in BLOCKED_KEYWORDS}, **SECRET_PATTERNS}
_RULE_MATCH_CASES = ",\n".join(
    f"CASE WHEN regexp_matches(line, $rule${regex}$rule$, 'i') THEN '{name}' END"
    for name, regex in _RULES.items()
)

SECRET_SCAN = rf"""
WITH lines AS (
    SELECT *, unnest(pieces) AS line, unnest(range(1, len(pieces) + 1))::INT AS line_no
    FROM (SELECT * EXCLUDE (body), string_split(body, chr(10)) AS pieces FROM repo_files)
    WHERE regexp_matches(file_path, '\.({SOURCE_EXTENSIONS.replace(" ", "|")})$')
      AND file_path <> 'package-lock.json' AND NOT ends_with(file_path, '.min.js'))
SELECT * FROM (SELECT file_id, line_no, unnest([{_RULE_MATCH_CASES}]) AS rule_name, repo, file_path FROM lines)
WHERE rule_name IS NOT NULL"""
