"""DuckDB reference queries that define the expected output of the metric jobs."""

from signalyard.sources.sql import LABEL_TEXT, bin_start, series, windows

_COUNT = "metric = 'http_server_requests_seconds_count'"
_SECONDS = "metric = 'http_server_requests_seconds_sum'"


def _alert_states(
    active_steps_sql: str, keys: str, for_minutes: int, step_s: int = 15
) -> str:
    return f"""
SELECT * EXCLUDE (run), CASE WHEN step_ts >= active_since + INTERVAL {for_minutes} MINUTE THEN 'firing'
                             ELSE 'pending' END AS state
FROM (SELECT *, min(step_ts) OVER (PARTITION BY {keys}, run) AS active_since
      FROM (SELECT *, epoch(step_ts) - {step_s} * row_number() OVER (PARTITION BY {keys} ORDER BY step_ts) AS run
            FROM ({active_steps_sql})))"""


def _gauge_ratio(part: str, total: str) -> str:
    return f"""(
    SELECT address, label_text, step_ts, part.latest / whole.latest AS ratio
    FROM {windows(f"metric = '{part}'")} part JOIN {windows(f"metric = '{total}'")} whole
    USING (address, label_text, step_ts) WHERE whole.latest <> 0)"""


COUNTER_RATES = f"""
SELECT metric, address, label_text, step_ts, increase, rate, instant_rate
FROM {windows("ends_with(metric, '_total')")} WHERE rate IS NOT NULL"""

HIGH_CPU_ALERT = _alert_states(
    f"""SELECT address, step_ts, 100 - 100 * avg(instant_rate) AS cpu_pct
        FROM {windows("metric = 'node_cpu_seconds_total' AND label_set['mode'] = 'idle'")}
        GROUP BY ALL HAVING cpu_pct > 80""",
    "address",
    2,
)

ERROR_RATIO_ALERT = _alert_states(
    f"""SELECT address, step_ts, sum(rate) FILTER (labels['status'] LIKE '5__') / nullif(sum(rate), 0) AS error_ratio
        FROM {windows(_COUNT)} GROUP BY ALL HAVING round(error_ratio, 9) > 0.1""",
    "address",
    2,
)

LATENCY_QUANTILE_ALERT = f"""
WITH buckets AS (
    SELECT address, step_ts, try_cast(labels['le'] AS DOUBLE) AS bound, sum(rate) AS rate
    FROM {windows("metric = 'http_server_requests_seconds_bucket'")}
    WHERE rate IS NOT NULL AND bound IS NOT NULL GROUP BY ALL),
placed AS (
    SELECT *, 0.95 * max(rate) FILTER (isinf(bound)) OVER histogram AS target,
           max(bound) FILTER (isfinite(bound)) OVER histogram AS highest,
           lag(bound, 1, 0) OVER rising AS from_bound, lag(rate, 1, 0) OVER rising AS from_rate
    FROM buckets
    WINDOW histogram AS (PARTITION BY address, step_ts), rising AS (PARTITION BY address, step_ts ORDER BY bound)),
estimates AS (
    SELECT address, step_ts,
           first(CASE WHEN isinf(bound) THEN highest
                      ELSE from_bound + (bound - from_bound) * ((target - from_rate) / (rate - from_rate)) END
                 ORDER BY bound) AS p95_s
    FROM placed WHERE target > 0 AND highest IS NOT NULL AND rate >= target GROUP BY ALL)
SELECT *, CASE WHEN p95_s <= 2 THEN 'inactive'
               WHEN count(*) FILTER (p95_s > 2) OVER (PARTITION BY address ORDER BY epoch(step_ts)
                                                      RANGE 300 PRECEDING) = 21 THEN 'firing'
               ELSE 'pending' END AS state
FROM estimates"""

_POD_TROUBLE = f"""
SELECT 'HighMemoryUsage' AS alert, address, label_text, step_ts, ratio AS figure
FROM {_gauge_ratio("container_memory_usage_bytes", "container_spec_memory_limit_bytes")} WHERE ratio > 0.9
UNION ALL
SELECT 'PodCrashLooping', address, label_text, step_ts, rate
FROM {windows("metric = 'kube_pod_container_status_restarts_total'", 900)} WHERE rate > 0"""

POD_HEALTH_ALERTS = f"""
SELECT * EXCLUDE (active_since) FROM ({_alert_states(_POD_TROUBLE, "alert, address, label_text", 5)})"""

PROVISIONING_STALL_ALERT = _alert_states(
    f"""SELECT labels['cluster'] AS cluster, step_ts FROM {windows("metric = 'autoscaler_nodes_created_total'")}
        WHERE increase = 0 AND cluster IS NOT NULL
        INTERSECT
        SELECT labels['cluster'], step_ts
        FROM {windows("metric = 'kube_pod_status_phase' AND label_set['phase'] = 'Pending'")} WHERE latest > 0""",
    "cluster",
    5,
)

CANARY_GATE = f"""
WITH checks AS (
    SELECT labels['namespace'] AS namespace, step_ts, sum(rate) FILTER ({_COUNT}) AS calls,
           100 * coalesce(sum(rate) FILTER ({_COUNT} AND labels['status'] LIKE '5__'), 0) / calls AS error_pct,
           1000 * coalesce(sum(rate) FILTER ({_SECONDS}), 0) / calls AS latency_ms
    FROM {windows(f"({_COUNT} OR {_SECONDS}) AND label_set['version'] = 'canary'", step_s=30)}
    WHERE namespace IS NOT NULL GROUP BY namespace, step_ts HAVING calls > 0)
SELECT namespace, count(*) AS checks, max(error_pct) AS max_error_pct, max(latency_ms) AS max_latency_ms,
       min(step_ts) FILTER (round(error_pct, 9) > 5 OR round(latency_ms, 9) > 2000) AS failed_at,
       CASE WHEN failed_at IS NULL THEN 'PROMOTE' ELSE 'ROLLBACK' END AS verdict
FROM checks GROUP BY namespace"""

REQUEST_DURATION_RECORDING = f"""
SELECT job, step_ts, 'job:request_duration_seconds:avg5m' AS metric, seconds / calls AS reading
FROM (SELECT coalesce(labels['job'], '') AS job, step_ts, sum(rate) FILTER ({_SECONDS}) AS seconds,
             sum(rate) FILTER ({_COUNT}) AS calls
      FROM {windows(f"{_COUNT} OR {_SECONDS}")} GROUP BY ALL)
WHERE seconds IS NOT NULL AND calls > 0"""

NODE_DASHBOARD_PANELS = f"""
WITH cpu AS (
    SELECT address, step_ts, sum(rate) AS busy_cores
    FROM {windows("metric = 'node_cpu_seconds_total' AND label_set['mode'] IS DISTINCT FROM 'idle'")}
    WHERE rate IS NOT NULL GROUP BY ALL),
in_use AS (
    SELECT address, step_ts, max(100 * ratio) AS memory_pct
    FROM {_gauge_ratio("node_memory_Active_bytes", "node_memory_MemTotal_bytes")} GROUP BY ALL),
network AS (
    SELECT address, step_ts, sum(rate) AS receive_bytes_per_s
    FROM {windows("metric = 'node_network_receive_bytes_total'")} WHERE rate IS NOT NULL GROUP BY ALL)
SELECT * FROM cpu FULL JOIN in_use USING (address, step_ts) FULL JOIN network USING (address, step_ts)"""

AUTOSCALER_DASHBOARD_PANELS = f"""
WITH waiting AS (
    SELECT labels['cluster'] AS cluster, step_ts, sum(latest) AS pending_pods
    FROM {windows("metric = 'kube_pod_status_phase' AND label_set['phase'] = 'Pending'", step_s=60)} GROUP BY ALL),
created AS (
    SELECT labels['cluster'] AS cluster, step_ts, sum(increase) AS nodes_created_last_hour
    FROM {windows("metric = 'autoscaler_nodes_created_total'", 3600, 60)} WHERE increase IS NOT NULL GROUP BY ALL)
SELECT * FROM waiting FULL JOIN created USING (cluster, step_ts) WHERE cluster IS NOT NULL"""

POD_RESTART_RANKING = """
SELECT *, row_number() OVER (PARTITION BY namespace ORDER BY restarts DESC, pod)::INT AS place
FROM (SELECT coalesce(label_set['namespace'], '') AS namespace, coalesce(label_set['pod'], '') AS pod,
             max(reading) AS restarts
      FROM metric_samples WHERE metric = 'kube_pod_container_status_restarts_total' AND isfinite(reading) GROUP BY ALL)
WHERE restarts > 0 QUALIFY place <= 3"""

CLUSTER_UTILISATION_ADVICE = f"""
WITH hourly AS (
    SELECT labels['cluster'] AS cluster, metric, {bin_start("ts", 3600)} AS hour, avg(reading) AS mean
    FROM {series("metric IN ('node_cpu_utilization', 'node_memory_utilization')")}
    WHERE cluster IS NOT NULL AND ts >= '2025-03-08 00:00:00Z' AND ts < '2025-03-15 00:00:00Z' GROUP BY ALL)
SELECT cluster,
       CASE metric WHEN 'node_cpu_utilization' THEN 'UNDERUTILIZED_CPU' ELSE 'UNDERUTILIZED_MEMORY' END AS advice,
       avg(mean) AS mean_pct, count(*) AS hours
FROM hourly GROUP BY cluster, metric HAVING mean_pct < CASE metric WHEN 'node_cpu_utilization' THEN 30 ELSE 40 END"""


def _alarm_periods_cte(metrics: str) -> str:
    return f"""means AS (
    SELECT address, {bin_start("ts", 300)} AS period_start, avg(reading) FILTER (metric = 'CPUUtilization') AS cpu,
           avg(reading) FILTER (metric = 'MemoryUtilization') AS mem
    FROM {series(f"metric IN ({metrics})")} GROUP BY ALL),
periods AS (
    SELECT *, lag(cpu) OVER w AS cpu_before, lag(mem) OVER w AS mem_before, row_number() OVER w AS place
    FROM (SELECT address,
                 unnest(generate_series(min(period_start), max(period_start), INTERVAL 5 MINUTE)) AS period_start
          FROM means GROUP BY address) LEFT JOIN means USING (address, period_start)
    WINDOW w AS (PARTITION BY address ORDER BY period_start))"""


THRESHOLD_ALARM_STATES = f"""
WITH {_alarm_periods_cte("'CPUUtilization'")}
SELECT address, period_start, cpu AS average,
       CASE WHEN cpu > 80 AND cpu_before > 80 THEN 'ALARM' ELSE 'OK' END AS state_not_breaching,
       CASE WHEN place > 1 AND coalesce(cpu > 80, true) AND coalesce(cpu_before > 80, true) THEN 'ALARM'
            ELSE 'OK' END AS state_breaching,
       CASE WHEN cpu IS NULL AND cpu_before IS NULL THEN 'INSUFFICIENT_DATA'
            ELSE state_not_breaching END AS state_missing,
       CASE WHEN seen[-1] > 80 AND seen[-2] > 80 THEN 'ALARM' ELSE 'OK' END AS state_ignore
FROM (SELECT *, list(cpu) FILTER (cpu IS NOT NULL) OVER (PARTITION BY address ORDER BY period_start) AS seen
      FROM periods)"""

COMPOSITE_ALARM_CHANGES = f"""
WITH {_alarm_periods_cte("'CPUUtilization', 'MemoryUtilization'")},
states AS (
    SELECT *, coalesce(cpu > 80 AND cpu_before > 80, false) AS cpu_alarm,
           coalesce(mem > 80 AND mem_before > 80, false) AS memory_alarm,
           CASE WHEN cpu_alarm AND memory_alarm THEN 'ALARM' ELSE 'OK' END AS state
    FROM periods)
SELECT address, period_start, state, cpu_alarm, memory_alarm FROM states
QUALIFY state <> lag(state, 1, 'OK') OVER (PARTITION BY address ORDER BY period_start)"""

METRIC_RETENTION_ROLLUP = f"""
WITH aged AS (
    SELECT *, (epoch(TIMESTAMPTZ '2025-03-15 00:00:00Z') - epoch(ts)) / 86400 AS days,
           CASE WHEN days <= 15 THEN 60 WHEN days <= 63 THEN 300 WHEN days <= 455 THEN 3600 END AS period_s
    FROM {series("true")})
SELECT metric, address, label_text, period_s, {bin_start("ts", "period_s")} AS period_start, count(*) AS sample_count,
       sum(reading) AS total, min(reading) AS minimum, max(reading) AS maximum, avg(reading) AS average
FROM aged WHERE period_s IS NOT NULL GROUP BY ALL"""

METRIC_RELABEL = rf"""
WITH matched AS (
    SELECT metric, address, {LABEL_TEXT} AS old_labels, any_value(label_set) AS labels, count(*) AS samples,
           regexp_extract(metric,
               '^kafka.server<type=(.+), name=(.+), clientId=(.+), topic=(.+), partition=(.*)><>Value$',
               ['type', 'name', 'client', 'topic', 'part']) AS a,
           regexp_extract(metric,
               '^kafka.server<type=(.+), name=(.+), clientId=(.+), brokerHost=(.+), brokerPort=(.+)><>Value$',
               ['type', 'name', 'client', 'host', 'port']) AS b,
           regexp_extract(metric, '^org.apache.ZooKeeperService<name0=(.+)><>(\w+)$', 2) AS c
    FROM metric_samples GROUP BY metric, address, old_labels),
rewritten AS (
    SELECT *, CASE WHEN a.type <> '' THEN lower('kafka_server_' || a.type || '_' || a.name)
                   WHEN b.type <> '' THEN lower('kafka_server_' || b.type || '_' || b.name)
                   WHEN c <> '' THEN lower('zookeeper_' || c) ELSE metric END AS new_metric,
           map_concat(labels,
                      CASE WHEN a.type <> '' THEN map(['clientId', 'topic', 'partition'], [a.client, a.topic, a.part])
                           WHEN b.type <> '' THEN map(['clientId', 'broker'], [b.client, b.host || ':' || b.port])
                           ELSE labels END,
                      map(['instance'], [regexp_replace(address, '^([^:]+):.*$', '\1')])) AS label_set
    FROM matched)
SELECT metric, address, old_labels, new_metric, {LABEL_TEXT} AS new_labels, samples FROM rewritten"""


def _platform_windows(metric: str, step_s: int = 15, window_s: int = 300) -> str:
    return windows(f"metric = '{metric}'", window_s, step_s, "platform_samples")


def _platform_rule_states(
    name: str,
    metrics: list[str],
    value_expr: str,
    condition: str,
    for_minutes: int,
    step_s: int = 15,
) -> str:
    """Build the alert state query for a rule, joining its metrics under the aliases ``a``, ``b`` and ``c``."""
    first_table, *other_tables = (
        f"{_platform_windows(metric, step_s)} {alias}"
        for metric, alias in zip(metrics, "abc")
    )
    from_clause = first_table + "".join(
        f" JOIN {table} USING (address, label_text, step_ts)" for table in other_tables
    )
    active_steps_sql = f"""SELECT '{name}' AS alert, address, label_text, step_ts, {value_expr} AS figure
                  FROM {from_clause} WHERE round(figure, 9) {condition}"""
    return f"SELECT * EXCLUDE (active_since) FROM ({_alert_states(active_steps_sql, 'address, label_text', for_minutes, step_s)})"


_PLATFORM_RULES = [
    (
        "KafkaBrokerDown",
        ["up"],
        "a.latest",
        "= 0 AND a.labels['job'] = 'kafka-brokers'",
        2,
        30,
    ),
    (
        "KafkaHighDiskUsage",
        ["kafka_log_log_size", "kafka_log_log_size_limit"],
        "a.latest / nullif(b.latest, 0)",
        "> 0.85",
        5,
        30,
    ),
    (
        "JenkinsHighMemoryUsage",
        ["jenkins_vm_memory_heap_used", "jenkins_vm_memory_heap_max"],
        "a.latest / nullif(b.latest, 0) * 100",
        "> 85",
        5,
    ),
    (
        "LowCPUUtilization",
        [
            "container_cpu_usage_seconds_total",
            "container_spec_cpu_quota",
            "container_spec_cpu_period",
        ],
        "a.rate / nullif(b.latest, 0) * c.latest",
        "< 0.1",
        30,
    ),
    (
        "ProvisionerResourceLimitExceeded",
        ["autoscaler_limit_resources", "autoscaler_allocatable_resources"],
        "a.latest - b.latest",
        "< 0 AND a.labels['resource'] = 'cpu'",
        5,
    ),
]

ALERT_RULE_EVALUATION = "\nUNION ALL\n".join(
    _platform_rule_states(*rule) for rule in _PLATFORM_RULES
)

ACTIVE_CONTROLLER_ALERT = _alert_states(
    f"""SELECT coalesce(labels['cluster'], '') AS cluster, step_ts, sum(latest) AS active_controllers
        FROM {_platform_windows("kafka_controller_kafkacontroller_activecontrollercount", 30)}
        GROUP BY ALL HAVING round(active_controllers, 9) <> 1""",
    "cluster",
    2,
    30,
)

BUILD_FAILURE_RATIO_ALERT = _alert_states(
    f"""SELECT address, label_text, step_ts, failed.rate / nullif(built.rate, 0) AS failure_ratio
        FROM {_platform_windows("jenkins_builds_failed_build_count", window_s=600)} failed
        JOIN {_platform_windows("jenkins_builds_total_build_count", window_s=600)} built USING (address, label_text, step_ts)
        WHERE round(failure_ratio, 9) > 0.5""",
    "address, label_text",
    15,
)
