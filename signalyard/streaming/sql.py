"""DuckDB reference queries for the expected output of each streaming job once all input is processed."""

from signalyard.sources.sql import (
    USER_EVENTS,
    bin_start,
    array_elements,
    integer,
    iso_timestamp,
    json_object,
    json_log_events,
    number,
    series,
    string,
    topic,
    upper,
    windows,
)

CONSUME_WITH_DEAD_LETTERS = f"""
SELECT partition_id, record_offset, record_key,
       CASE WHEN event_time IS NULL THEN 'dead_letter' ELSE 'processed' END AS sink,
       CASE WHEN payload IS NULL THEN 'null_payload' WHEN j IS NULL THEN 'not_json_object'
            WHEN event_time IS NULL THEN 'bad_timestamp' END AS reason, event_time
FROM (SELECT *, {iso_timestamp(string("j", "timestamp"))} AS event_time FROM {topic("user-events")})"""

UPPERCASE_STREAM = f"""
SELECT partition_id, record_offset, record_key, {upper("payload")} AS payload, ts
FROM {topic("user-events")} WHERE payload IS NOT NULL"""

CDC_USER_REPLICA = f"""
WITH changes AS (
    SELECT *, {string("j", "op")} AS op,
           CASE WHEN op = 'd' THEN {integer("j", "before.id")}
                WHEN op IN ('c', 'r', 'u') THEN {integer("j", "after.id")} END AS user_id
    FROM {topic("cdc.users")})
SELECT user_id, {string("j", "after.name")} AS name, {string("j", "after.email")} AS email,
       {string("j", "after.tier")} AS tier, record_offset AS last_offset
FROM changes WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY record_offset DESC, partition_id DESC) = 1 AND op <> 'd'"""

# Omits the file count, which depends on how the writes were split.
ARCHIVED_RECORD_TOTALS = """
SELECT topic, partition_id, count(*) AS records, count(*) - count(payload) AS tombstones,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes, min(record_offset) AS first_offset,
       max(record_offset) AS last_offset
FROM (SELECT DISTINCT * FROM topic_records) GROUP BY ALL"""

TOPIC_MIRROR = """
SELECT DISTINCT 'primary.' || topic AS target_topic, partition_id, record_offset AS source_offset,
       record_offset AS target_offset, record_key, payload, ts
FROM topic_records"""

APP_LOG_INGEST = f"""
SELECT event_id, ts, j IS NOT NULL AS is_json, {string("j", "level")} AS level,
       coalesce(nullif({string("j", "service")}, ''), substr(log_group, 6)) AS service,
       coalesce(nullif({string("j", "environment")}, ''), 'production') AS environment,
       {string("j", "traceId")} AS trace_id, {string("j", "spanId")} AS span_id, {string("j", "userId")} AS user_id,
       {number("j", "duration")} AS duration_ms,
       CASE WHEN j IS NULL THEN message ELSE {string("j", "message")} END AS body
FROM (SELECT DISTINCT *, {json_object("message")} AS j FROM log_events WHERE log_group LIKE '/app/%')"""

LOG_METRIC_FILTERS = rf"""
WITH logged AS (
    SELECT DISTINCT *, CASE WHEN log_group = '/gateway/api'
                            THEN regexp_extract_all(message, '"[^"]*"|\[[^\]]*\]|[^ ]+') END AS f
    FROM log_events),
points AS (
    SELECT 'ErrorCount' AS metric, log_group, ts, 1::DOUBLE AS value FROM logged WHERE contains(message, 'ERROR')
    UNION ALL
    SELECT '4xxCount', log_group, ts, 1 FROM logged WHERE f[3] = 'ERROR' AND f[4] LIKE '4%'
    UNION ALL
    SELECT 'APILatency', log_group, ts, f[-1]::DOUBLE FROM logged WHERE regexp_full_match(f[-1], '\d+(\.\d+)?')
    UNION ALL
    SELECT 'UnauthorizedAPICalls', log_group, ts, 1 FROM {json_log_events("/audit/trail")}
    WHERE regexp_matches({string("j", "errorCode")}, 'UnauthorizedOperation$|^AccessDenied'))
SELECT metric, log_group, {bin_start("ts", 60)} AS minute_start, count(*) AS matches, sum(value) AS total
FROM points GROUP BY ALL"""

LOG_SUBSCRIPTION_ROUTING = f"""
WITH audit AS (SELECT *, {string("j", "source")} AS source, {string("j", '"detail-type"')} AS kind
               FROM {json_log_events("/audit/trail")})
SELECT 'error_processor' AS destination, event_id, log_group, ts FROM log_events
WHERE log_group LIKE '/app/%' AND contains(message, 'ERROR')
UNION SELECT 'audit_archive', event_id, log_group, ts FROM log_events WHERE log_group = '/audit/trail'
UNION SELECT 'instance_stopped', event_id, log_group, ts FROM audit
WHERE source = 'aws.ec2' AND kind = 'EC2 Instance State-change Notification'
  AND {string("j", "detail.state")} = 'stopped'
UNION SELECT 'file_validator', event_id, log_group, ts FROM audit
WHERE source = 'aws.s3' AND kind = 'AWS API Call via CloudTrail' AND {string("j", "detail.eventName")} = 'PutObject'"""

STREAM_LATE_ARRIVALS = f"""
SELECT window_start, log_group, count(*) FILTER (ingest_ts <= window_start + INTERVAL 15 MINUTE) AS on_time,
       count(*) - on_time AS late, max(epoch_us(ingest_ts) - epoch_us(ts)) // 1000 AS max_delay_ms
FROM (SELECT DISTINCT *, {bin_start("ts", 300)} AS window_start FROM log_events) GROUP BY window_start, log_group"""

_PURCHASES = """count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(value) FILTER (event_type = 'purchase'), 0) AS purchase_value"""

STREAM_TUMBLING_TOTALS = f"""
WITH {USER_EVENTS}
SELECT {bin_start("event_time - INTERVAL 15 MINUTE", 3600)} + INTERVAL 15 MINUTE AS window_start, event_type,
       count(*) AS events, sum(value) AS total_value, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS avg_value
FROM user_events GROUP BY ALL"""

STREAM_HOPPING_TOTALS = f"""
WITH {USER_EVENTS}
SELECT window_start, source, count(*) AS events, {_PURCHASES}
FROM (SELECT *, {bin_start("event_time", 300)} - to_minutes(unnest([0, 5, 10])) AS window_start FROM user_events)
GROUP BY ALL"""

STREAM_SLIDING_AVERAGE = f"""
WITH {USER_EVENTS}
SELECT partition_id, record_offset, user_id, event_time, count(*) OVER w AS window_events,
       avg(value) OVER w AS moving_avg
FROM user_events WHERE user_id IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE 300000000 PRECEDING)"""

STREAM_SNAPSHOT_GROUPS = f"""
WITH {USER_EVENTS}
SELECT event_time, count(*) AS events, count(DISTINCT user_id) AS users, sum(value) AS total_value
FROM user_events GROUP BY ALL"""

STREAM_USER_SESSIONS = f"""
WITH {USER_EVENTS},
gaps AS (SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                                + INTERVAL 30 MINUTE AS opens
         FROM user_events WHERE user_id IS NOT NULL)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events, {_PURCHASES}
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS session FROM gaps)
GROUP BY user_id, session"""

STREAM_CLICK_PURCHASE_JOIN = f"""
WITH {USER_EVENTS}
SELECT p.partition_id AS purchase_partition, p.record_offset AS purchase_offset, c.partition_id AS click_partition,
       c.record_offset AS click_offset, user_id, product,
       (epoch_us(p.event_time) - epoch_us(c.event_time)) // 1000 AS delay_ms
FROM user_events p JOIN user_events c USING (user_id, product)
WHERE p.event_type = 'purchase' AND c.event_type = 'click'
  AND c.event_time BETWEEN p.event_time - INTERVAL 10 MINUTE AND p.event_time"""

STREAM_PRODUCT_DEMAND = f"""
WITH {USER_EVENTS},
demand AS (
    SELECT product, 1 AS bought, 0 AS ordered FROM user_events WHERE event_type = 'purchase'
    UNION ALL
    SELECT {string("line", "product")}, 0, {integer("line", "qty")}
    FROM (SELECT unnest({array_elements("j", "lines")}) AS line FROM {topic("doc-writes")}
          WHERE {string("j", "type")} = 'order')),
names AS (SELECT doc_key AS product, {string("j", "name")} AS product_name
          FROM (SELECT *, {json_object("doc")} AS j FROM bucket_docs))
SELECT product, product_name, sum(bought)::BIGINT AS event_units, sum(ordered)::BIGINT AS order_units
FROM demand LEFT JOIN names USING (product) WHERE product IS NOT NULL AND ordered IS NOT NULL GROUP BY ALL"""

GAUGE_ALERTS_STREAM = f"""
WITH rules(metric, most, minutes) AS (
    VALUES ('kafka_server_replicamanager_underreplicatedpartitions', 0, 5),
           ('kafka_consumer_fetch_manager_records_lag_max', 10000, 10),
           ('jenkins_queue_size_value', 5, 5), ('jenkins_node_offline_value', 0, 2)),
breaching AS (
    SELECT *, epoch(step_ts) - 30 * row_number() OVER (PARTITION BY metric, address, label_text ORDER BY step_ts) AS run
    FROM {windows("metric IN (SELECT metric FROM rules)", step_s=30)} JOIN rules USING (metric) WHERE latest > most)
SELECT metric, address, label_text, min(step_ts) AS active_since, min(step_ts) + to_minutes(minutes) AS fired_at,
       max(step_ts) + INTERVAL 30 SECOND AS resolved_at, max(latest) AS peak
FROM breaching GROUP BY metric, address, label_text, minutes, run HAVING max(step_ts) >= fired_at"""

STREAM_THRESHOLD_TRIGGERS = """
WITH readings AS (SELECT address, ts, max(reading) AS reading FROM metric_samples
                  WHERE metric = 'MemoryUtilization' AND isfinite(reading) GROUP BY ALL)
SELECT address, ts, CASE WHEN reading > 80 THEN 'above' ELSE 'below' END AS direction, reading,
       lag(reading) OVER (PARTITION BY address ORDER BY ts) AS previous_reading
FROM readings QUALIFY (reading > 80) <> coalesce(previous_reading > 80, false)"""

CI_LOG_PATTERN_ALERTS = r"""
WITH tried AS (
    SELECT *, unnest(range(1, 9))::INT AS rule_no,
           unnest(['OutOfMemoryError', 'java.lang.OutOfMemoryError', 'hudson.remoting.ChannelClosedException',
                   'Connection refused', 'Agent went offline during the build', 'ERROR.*Authentication failed',
                   'ExecutorStepExecution\$PlaceholderTask', 'Build step.*failed with exception']) AS pattern
    FROM file_lines WHERE kind = 'server_log')
SELECT file_path, line_no, rule_no,
       CASE WHEN rule_no <= 2 THEN 'CRITICAL' WHEN rule_no <= 6 THEN 'HIGH' ELSE 'MEDIUM' END AS severity,
       rule_no <= 6 AS notify, host, line_text
FROM tried WHERE regexp_matches(line_text, pattern)"""

TABLE_STREAM_TO_TABLE = """
SELECT stage_id, order_number, order_date, (amount + coalesce(tax, 0))::DECIMAL(13, 2) AS gross,
       coalesce(quantity < 0, false) AS is_return
FROM stage_orders WHERE amount IS NOT NULL AND order_date IS NOT NULL"""

MATERIALIZED_DAILY_SUMMARY = """
SELECT store_id, order_date, count(*) AS order_lines, sum(quantity)::BIGINT AS units,
       sum(amount)::DECIMAL(22, 2) AS revenue, max(amount) AS max_amount, avg(amount) AS avg_amount
FROM stage_orders GROUP BY ALL"""

LIVE_ALARM_TRANSITIONS = f"""
WITH means AS (
    SELECT address, floor(epoch(ts) / 300)::BIGINT AS period, round(avg(reading), 9) AS mean
    FROM {series("metric = 'CPUUtilization'")} GROUP BY ALL),
periods AS (
    SELECT address,
           unnest(range(min(period), (SELECT floor(epoch(max(ts)) / 300)::BIGINT FROM metric_samples))) AS period
    FROM means GROUP BY address),
states AS (
    SELECT address, period,
           CASE WHEN count(mean) OVER judged = 0 THEN 'INSUFFICIENT_DATA'
                WHEN count(*) FILTER (mean > 80) OVER judged = 2 THEN 'ALARM' ELSE 'OK' END AS state
    FROM periods LEFT JOIN means USING (address, period)
    WINDOW judged AS (PARTITION BY address ORDER BY period ROWS 1 PRECEDING))
SELECT address, to_timestamp(300 * period + 300) AS changed_at,
       lag(state, 1, 'INSUFFICIENT_DATA') OVER (PARTITION BY address ORDER BY period) AS previous_state, state
FROM states QUALIFY state <> previous_state"""
