"""DuckDB SQL reference queries that define the expected output of the warehouse jobs."""

_LATEST_CHANGES_CTE = """changes AS (
    SELECT * FROM stage_members WHERE source_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dim_name, source_key
                               ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1)"""

WAREHOUSE_LOAD_RUN = f"""
WITH {_LATEST_CHANGES_CTE},
members AS (
    SELECT dim_name, source_key, category FROM changes
    UNION ALL
    SELECT dim_name, source_key, last(category ORDER BY member_key)
    FROM dim_members ANTI JOIN changes USING (dim_name, source_key) GROUP BY ALL),
facts AS (SELECT * FROM stage_orders
          QUALIFY row_number() OVER (PARTITION BY order_number, line_item ORDER BY stage_id DESC) = 1)
SELECT year(order_date)::INT AS order_year, quarter(order_date)::INT AS order_quarter,
       p.category AS product_category, s.category AS store_region, count(*) AS order_lines,
       count(DISTINCT c.source_key) AS known_customers, sum(amount)::DECIMAL(22, 2) AS revenue
FROM facts
LEFT JOIN members p ON p.dim_name = 'product' AND p.source_key = product_id
LEFT JOIN members s ON s.dim_name = 'store' AND s.source_key = store_id
LEFT JOIN members c ON c.dim_name = 'customer' AND c.source_key = cust_no
GROUP BY ALL"""

# Excludes the surrogate keys of new versions, since the load may assign any values to them.
DIMENSION_VERSIONS_AFTER_LOAD = f"""
WITH {_LATEST_CHANGES_CTE},
active AS (SELECT * FROM dim_members WHERE is_active
           QUALIFY row_number() OVER (PARTITION BY dim_name, source_key ORDER BY member_key DESC) = 1),
different AS (
    SELECT dim_name, source_key, member_name, category, list_price FROM changes
    EXCEPT SELECT dim_name, source_key, member_name, category, list_price FROM active)
SELECT m.dim_name, m.source_key, member_key AS old_key, m.member_name, m.category, m.list_price, start_date,
       CASE WHEN is_active AND d.source_key IS NOT NULL THEN DATE '2025-03-15' ELSE end_date END AS end_date,
       is_active AND d.source_key IS NULL AS is_active
FROM dim_members m LEFT JOIN different d ON d.dim_name = m.dim_name AND d.source_key = m.source_key
UNION ALL
SELECT dim_name, source_key, NULL, member_name, category, list_price, DATE '2025-03-15', DATE '9999-12-31', true
FROM different"""

DIMENSION_HYBRID_HISTORY = """
WITH states AS (
    SELECT dim_name, source_key, category, 0 AS phase, start_date::TIMESTAMPTZ AS time, member_key AS id
    FROM dim_members
    UNION ALL
    SELECT dim_name, source_key, category, 1, changed_at, change_id FROM stage_members
    WHERE source_key IS NOT NULL AND changed_at IS NOT NULL),
openings AS (
    SELECT * FROM states WINDOW w AS (PARTITION BY dim_name, source_key ORDER BY phase, time, id)
    QUALIFY row_number() OVER w = 1 OR category IS DISTINCT FROM lag(category) OVER w)
SELECT dim_name, source_key, (row_number() OVER w)::INT AS version_no, category,
       lag(category) OVER w AS previous_category,
       last(category) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS current_category,
       time::DATE AS valid_from, coalesce(lead(time::DATE) OVER w, DATE '9999-12-31') AS valid_to,
       CASE WHEN lead(time) OVER w IS NULL THEN 'current' ELSE 'history' END AS held_in
FROM openings WINDOW w AS (PARTITION BY dim_name, source_key ORDER BY phase, time, id)"""

FACT_LOAD_WITH_KEY_LOOKUP = """
SELECT stage_id,
       CASE WHEN order_date BETWEEN '2024-01-01' AND '2025-12-31'
            THEN strftime(order_date, '%Y%m%d')::INT END AS date_key,
       (SELECT max(member_key) FROM dim_members WHERE dim_name = 'customer' AND source_key = cust_no) AS customer_key,
       (SELECT max(member_key) FROM dim_members WHERE dim_name = 'product' AND source_key = product_id) AS product_key,
       (SELECT max(member_key) FROM dim_members WHERE dim_name = 'store' AND source_key = store_id) AS store_key,
       order_number, line_item, quantity, unit_price, discount, tax, amount
FROM stage_orders"""

INCREMENTAL_ORDER_LOAD = """
WITH lines AS (SELECT *, CASE WHEN loaded_at < '2025-01-01 00:00:00Z' THEN 1 ELSE 2 END AS load_run FROM stage_orders),
marked AS (SELECT *, max(modified_at) FILTER (load_run = 1) OVER () AS mark FROM lines)
SELECT order_number, line_item, stage_id, quantity, amount, modified_at, load_run
FROM marked WHERE load_run = 1 OR mark IS NULL OR modified_at > mark
QUALIFY row_number() OVER (PARTITION BY order_number, line_item
                           ORDER BY modified_at DESC NULLS LAST, stage_id DESC) = 1"""

ORDER_DATAFLOW_SHAPING = """
SELECT stage_id, CASE split_part(c, '/', 1) WHEN 'tel' THEN 'phone' ELSE string_split(c, '/')[1] END AS medium,
       CASE WHEN contains(c, '/') THEN substr(c, strpos(c, '/') + 1) END AS area,
       printf('%08d-%03d', order_number, line_item) AS line_ref, strftime(order_date, '%d/%m/%Y') AS order_day,
       order_date + 30 AS due_on, 100 * discount / nullif(unit_price * quantity, 0) AS discount_pct,
       CASE WHEN amount IS NULL OR quantity IS NULL THEN 'incomplete' WHEN quantity < 0 THEN 'returns'
            WHEN amount >= 1000 THEN 'large' ELSE 'regular' END AS branch
FROM (SELECT *, nullif(nullif(lower(trim(channel, ' ')), ''), 'n/a') AS c FROM stage_orders)"""

REVENUE_HIERARCHY = """
WITH lines AS (
    SELECT r_name AS region_name, year(o_orderdate)::INT AS order_year, quarter(o_orderdate)::INT AS order_quarter,
           month(o_orderdate)::INT AS order_month, o_orderkey,
           CASE WHEN isfinite(l_extendedprice) AND isfinite(l_discount)
                THEN l_extendedprice * (1 - l_discount) END AS net
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN customer ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey JOIN region ON r_regionkey = n_regionkey)
SELECT (4 - bit_count(grouping(region_name, order_year, order_quarter, order_month)))::INT AS depth, region_name,
       order_year, order_quarter, order_month, count(*) AS order_lines, count(DISTINCT o_orderkey) AS order_count,
       sum(net) AS revenue
FROM lines GROUP BY ROLLUP (region_name, order_year, order_quarter, order_month) HAVING count(*) > 0"""

PRODUCT_PRICE_RANKS = """
SELECT member_key, category, list_price, (row_number() OVER in_order)::INT AS row_no,
       (rank() OVER by_price)::INT AS price_rank, (dense_rank() OVER by_price)::INT AS dense_price_rank,
       (ntile(4) OVER in_order)::INT AS quartile, row_no <= 3 AS in_top_3,
       row_no > count(*) OVER (PARTITION BY category) - 3 AS in_bottom_3
FROM dim_members WHERE is_active AND dim_name = 'product'
WINDOW by_price AS (PARTITION BY category ORDER BY list_price DESC NULLS LAST),
       in_order AS (PARTITION BY category ORDER BY list_price DESC NULLS LAST, member_key)"""

PRODUCT_ORDER_COVERAGE = """
SELECT coalesce(source_key, product_id) AS product_id, member_key,
       CASE WHEN member_key IS NULL THEN 'unmatched' WHEN count(stage_id) > 0 THEN 'sold' ELSE 'unsold' END AS status,
       count(stage_id) AS order_lines, count(DISTINCT cust_no) AS customers,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
FROM stage_orders FULL JOIN (SELECT * FROM dim_members WHERE dim_name = 'product')
  ON source_key = product_id AND start_date <= order_date AND end_date > order_date
GROUP BY 1, 2"""

TENANT_QUARTER_PIVOT = """
SELECT tenant, year(order_date)::INT AS order_year,
       (sum(amount) FILTER (quarter(order_date) = 1))::DECIMAL(22, 2) AS q1,
       (sum(amount) FILTER (quarter(order_date) = 2))::DECIMAL(22, 2) AS q2,
       (sum(amount) FILTER (quarter(order_date) = 3))::DECIMAL(22, 2) AS q3,
       (sum(amount) FILTER (quarter(order_date) = 4))::DECIMAL(22, 2) AS q4
FROM stage_orders WHERE order_date IS NOT NULL GROUP BY ALL"""

CUSTOMER_YEAR_SETS = """
SELECT tenant, count(DISTINCT cust_no) AS either_year,
       count(DISTINCT cust_no) FILTER (y = 2024) + count(DISTINCT cust_no) FILTER (y = 2025)
           - either_year AS both_years,
       count(DISTINCT cust_no) FILTER (y = 2024) - both_years AS only_2024,
       count(DISTINCT cust_no) FILTER (y = 2025) - both_years AS only_2025
FROM (SELECT *, year(order_date) AS y FROM stage_orders) WHERE cust_no IS NOT NULL AND y IN (2024, 2025)
GROUP BY tenant"""

_CURRENT_LINES_CTE = """current_lines AS (
    SELECT * FROM stage_orders
    QUALIFY row_number() OVER (PARTITION BY order_number, line_item
                               ORDER BY modified_at DESC NULLS LAST, stage_id DESC) = 1)"""

CUSTOMER_TOP_ORDERS = f"""
WITH {_CURRENT_LINES_CTE}
SELECT member_key,
       if(order_number IS NULL, 0,
          row_number() OVER (PARTITION BY member_key ORDER BY sum(amount) DESC NULLS LAST, order_number))::INT AS place,
       source_key, order_number, count(order_number) AS order_lines, sum(amount)::DECIMAL(22, 2) AS revenue
FROM dim_members LEFT JOIN current_lines ON cust_no = source_key WHERE dim_name = 'customer' AND is_active
GROUP BY member_key, source_key, order_number QUALIFY place <= 3"""

CUSTOMER_VERSION_REVENUE = f"""
WITH {_CURRENT_LINES_CTE}
SELECT member_key, source_key, category, count(DISTINCT order_date) AS order_days, count(stage_id) AS order_lines,
       sum(amount)::DECIMAL(22, 2) AS revenue
FROM dim_members LEFT JOIN current_lines ON cust_no = source_key AND order_date >= start_date AND order_date < end_date
WHERE dim_name = 'customer' GROUP BY ALL"""
