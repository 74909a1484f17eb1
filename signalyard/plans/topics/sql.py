"""DuckDB reference queries for the expected output of the topic jobs."""

from signalyard.sources.sql import (
    USER_EVENTS,
    boolean,
    integer,
    iso_date,
    string,
    topic,
)

# Excludes partitions and offsets, which are implementation details of the publisher.
PUBLISHED_KEYS_AND_PAYLOADS = """
SELECT stage_id, cust_no::VARCHAR AS record_key,
       json_object('stage_id', stage_id, 'order_number', order_number, 'line_item', line_item,
                   'quantity', quantity, 'channel', channel)::VARCHAR AS payload
FROM stage_orders"""

REPLAY_FROM_TIMESTAMP = """
WITH records AS (
    SELECT *, ts < '2025-03-14 00:00:00Z' AS older,
           min(record_offset) FILTER (NOT older) OVER (PARTITION BY topic, partition_id) AS start_offset
    FROM (SELECT DISTINCT * FROM topic_records))
SELECT topic, partition_id, start_offset, max(record_offset) AS end_offset,
       count(*) FILTER (record_offset >= start_offset) AS replayed,
       count(*) FILTER (record_offset >= start_offset AND older) AS older_replayed
FROM records GROUP BY ALL"""

TOPIC_COMPACTION = f"""
SELECT partition_id, record_offset, record_key, payload, ts,
       record_offset = max(record_offset) OVER (PARTITION BY partition_id, record_key) AS is_latest
FROM {topic("doc-writes")} WHERE record_key IS NOT NULL
QUALIFY ts > '2025-03-14 23:00:00Z' OR (is_latest AND (payload IS NOT NULL OR ts >= '2025-03-14 00:00:00Z'))"""

DELIVERY_LATENCY_REPORT = f"""
WITH {USER_EVENTS},
sorted AS (
    SELECT partition_id, count(*) AS events, avg(ms) AS avg_ms, list(ms ORDER BY ms) AS latencies
    FROM (SELECT partition_id, (epoch_us(ts) - epoch_us(event_time)) / 1000 AS ms FROM user_events)
    GROUP BY ROLLUP (partition_id) HAVING count(*) > 0)
SELECT partition_id, events, avg_ms, latencies[events * 50 // 100 + 1] AS p50_ms,
       latencies[events * 95 // 100 + 1] AS p95_ms, latencies[events * 99 // 100 + 1] AS p99_ms
FROM sorted"""

TOPIC_PARTITION_SIZING = """
WITH records AS (
    SELECT *, strlen(concat(record_key, payload)) AS size,
           count(*) OVER (PARTITION BY topic, partition_id) AS in_partition,
           sum(size) OVER (PARTITION BY topic, floor(epoch(ts))) AS in_second
    FROM (SELECT DISTINCT * FROM topic_records))
SELECT topic, count(*) AS records, sum(size)::BIGINT AS total_bytes, max(in_partition) / count(*) AS busiest_share,
       max(in_second)::BIGINT AS peak_bytes_per_s,
       greatest((peak_bytes_per_s * 3 + 199) // 200, 1) AS partitions_needed
FROM records GROUP BY topic"""

SIGNUP_VALIDATION_JOB = rf"""
WITH requests AS (
    SELECT *, {string("j", "username")} AS name, {string("j", "email")} AS mail,
           {iso_date(string("j", "birth_date"))} AS born
    FROM {topic("signups")})
SELECT partition_id, record_offset,
       CASE WHEN j IS NULL THEN 'malformed'
            WHEN regexp_full_match(coalesce(name, ''), '[\t-\r\x85\p{{Z}}]*')
              OR regexp_full_match(coalesce(mail, ''), '[\t-\r\x85\p{{Z}}]*') THEN 'empty_field'
            WHEN born IS NULL THEN 'birth_date_required'
            WHEN NOT regexp_full_match(name, '[a-zA-Z0-9]{{3,20}}') THEN 'invalid_username'
            WHEN NOT regexp_full_match(mail, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{{2,}}') THEN 'invalid_email'
            WHEN DATE '2025-03-15' - born < 4745 THEN 'underage' END AS error,
       CASE WHEN error IS NULL THEN name END AS username, CASE WHEN error IS NULL THEN lower(mail) END AS email,
       CASE WHEN error IS NULL THEN year(age(DATE '2025-03-15', born))::INT END AS age
FROM requests"""

EMAIL_RETRY_JOB = f"""
WITH attempts AS (
    SELECT *, {boolean("j", "success")} AS success, {integer("j", "retries")} AS retries,
           {integer("j", "priority")} AS priority
    FROM {topic("email-results")})
SELECT partition_id, record_offset, {string("j", "id")} AS message_id,
       CASE WHEN retries < 3 THEN 'retry' ELSE 'give_up' END AS action,
       CASE WHEN retries < 3 THEN retries + 1 END::INT AS next_retries,
       CASE WHEN retries >= 3 THEN NULL WHEN priority < 3 THEN priority + 1 ELSE priority END::INT AS next_priority,
       ts + to_seconds(next_retries * next_retries) AS due_at
FROM attempts WHERE NOT success AND retries IS NOT NULL AND priority IS NOT NULL"""
