"""DuckDB reference queries for the cloud housekeeping jobs."""

from signalyard.sources.sql import iso_date

CLUSTER_COST_BREAKDOWN = """
SELECT cluster_tag, usage_date, instance_type, usage_type, capacity_type, count(*) AS cost_items,
       sum(billed)::DECIMAL(24, 4) AS billed,
       sum(core_hours * hourly_rate) FILTER (isfinite(core_hours) AND isfinite(hourly_rate)) AS list_cost
FROM (SELECT DISTINCT * FROM cost_lines) WHERE cluster_tag <> '' GROUP BY ALL"""

BUDGET_ALERTS = """
WITH accounts AS (
    SELECT account, sum(billed) FILTER (usage_date BETWEEN '2025-02-01' AND '2025-02-28') AS budget,
           coalesce(sum(billed) FILTER (usage_date BETWEEN '2025-03-01' AND '2025-03-14'), 0) AS so_far
    FROM (SELECT DISTINCT * FROM cost_lines) GROUP BY account),
bases AS (SELECT *, unnest(['actual', 'forecast']) AS basis, unnest([14, 31]) AS days FROM accounts)
SELECT account, basis, threshold_pct, budget::DECIMAL(24, 4) AS budget, so_far * days / 14 AS spend
FROM (SELECT *, unnest([50, 90, 100]) AS threshold_pct FROM bases)
WHERE budget > 0 AND so_far * days * 100 >= budget * threshold_pct * 14"""

OBJECT_LIFECYCLE_PLAN = rf"""
WITH objects AS (
    SELECT f[1] AS name, DATE '2025-03-15' - {iso_date("f[3]")} AS age,
           regexp_extract(f[2], '^(\d+(?:\.\d+)?)(B|kB|MB|GB)$', ['amount', 'unit']) AS size,
           floor(try_cast(size['amount'] AS DECIMAL(27, 9)) * CASE size['unit']
                 WHEN 'B' THEN 1 WHEN 'kB' THEN 1000 WHEN 'MB' THEN 1000000 ELSE 1000000000 END)::BIGINT AS bytes
    FROM (SELECT string_split(line_text, ',') AS f FROM file_lines WHERE kind = 'inventory' AND line_no > 1)
    WHERE len(f) = 3)
SELECT split_part(name, '/', 1) AS top_folder,
       CASE WHEN name LIKE 'logs/%' AND age >= 90 THEN 'GLACIER'
            WHEN name LIKE 'logs/%' AND age >= 30 THEN 'STANDARD_IA'
            WHEN name LIKE 'backups/%' AND age > 30 THEN 'EXPIRE' ELSE 'KEEP' END AS action,
       count(*) AS objects, coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
       first(name ORDER BY bytes DESC, name) FILTER (bytes IS NOT NULL) AS largest_key
FROM objects GROUP BY ALL"""

STALE_ACCESS_KEYS = f"""
SELECT file_path, line_no, f[1] AS user_name, f[2] AS key_id, f[3] AS status,
       (DATE '2025-03-15' - created)::INT AS age_days, created + 90 AS due_on,
       CASE WHEN age_days = 90 THEN 'Due today' ELSE 'Overdue' END AS urgency
FROM (SELECT *, string_split(line_text, ',') AS f, {iso_date("f[4]")} AS created
      FROM file_lines WHERE kind = 'access_keys' AND line_no > 1)
WHERE len(f) = 4 AND age_days >= 90"""
