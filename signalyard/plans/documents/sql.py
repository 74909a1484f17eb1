"""DuckDB reference queries for the expected output of the document jobs."""

from signalyard.sources.sql import array_elements, integer, json_object, number, string

_DOCS = f"""docs AS (
    SELECT *, {string("j", "type")} AS doc_type FROM (SELECT *, {json_object("doc")} AS j FROM bucket_docs)
    WHERE j IS NOT NULL)"""


def _string_elements(name: str) -> str:
    values = f"coalesce({array_elements('j', name)}, [json_extract(j, '$.{name}')])"
    return f"[{string('e')} FOR e IN {values} IF json_type(e) = 'VARCHAR']"


DOCUMENT_FIELD_CENSUS = f"""
WITH {_DOCS},
members AS (
    SELECT doc_key, doc_type, unnest(json_keys(j)) AS field_name, unnest(json_type(j, '$.*')) AS kind,
           unnest(range(len(json_keys(j)))) AS place
    FROM docs),
fields AS (SELECT doc_key, doc_type, field_name, last(kind ORDER BY place) AS kind FROM members GROUP BY ALL),
types AS (SELECT doc_type, count(*) AS type_docs, avg(len(list_distinct(json_keys(j)))) AS avg_fields
          FROM docs GROUP BY ALL)
SELECT f.doc_type, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS doc_count, type_docs, avg_fields
FROM fields f JOIN types t ON f.doc_type IS NOT DISTINCT FROM t.doc_type GROUP BY ALL"""

CATEGORY_PRICE_TIERS = f"""
WITH {_DOCS}
SELECT category, CASE WHEN price < 200 THEN 'Budget' WHEN price < 400 THEN 'Mid-range' ELSE 'Premium' END AS price_tier,
       count(*) AS listings, count(price) AS priced, avg(price) AS avg_price
FROM (SELECT unnest({_string_elements("categories")}) AS category, {number("j", "unitPrice")} AS price
      FROM docs WHERE doc_type = 'product')
GROUP BY ALL"""

PRODUCT_DOCUMENT_VIEW = rf"""
WITH {_DOCS},
products AS (
    SELECT *, json_type(j, '$.unitPrice') AS price_type, {number("j", "unitPrice")} AS price,
           {array_elements("j", "categories")} AS categories, json_extract(j, '$.sizes')::VARCHAR AS sizes
    FROM docs WHERE doc_type = 'product')
SELECT doc_key,
       CASE WHEN price_type IS NULL THEN 'missing' WHEN price_type = 'NULL' THEN 'null'
            WHEN price IS NOT NULL THEN 'number' ELSE 'other' END AS price_state,
       CASE WHEN price_type IS NULL THEN 0 ELSE price END AS price_or_zero,
       CASE WHEN price_state IN ('missing', 'null') THEN 'No price'
            ELSE round(price)::HUGEINT::VARCHAR END AS price_label,
       coalesce({string("j", "name")} ILIKE '%lantern%', false) AS is_lantern,
       CASE WHEN json_exists(j, '$.categories')
            THEN list_contains({_string_elements("categories")}, 'Tents') END AS in_tents,
       len(categories)::INT AS category_count, {string("categories[-1]")} AS last_category,
       CASE WHEN regexp_full_match(sizes, '\[(\[(-?\d+,?)*\],?)*\]') AND NOT regexp_matches(sizes, '\d{{11}}')
            THEN regexp_extract_all(sizes, '-?\d+')::INT[] END AS all_sizes
FROM products"""

USER_ORDERS_NESTED = f"""
WITH {_DOCS},
placed AS (
    SELECT doc_key AS order_key, {string("j", "status")} AS status,
           coalesce(list_sum([{integer("line", "qty")} FOR line IN {array_elements("j", "lines")}]), 0)::BIGINT AS units
    FROM docs WHERE doc_type = 'order'),
users AS (
    SELECT doc_key, {string("j", "name")} AS name, {string("j", "address.city")} AS city,
           list_distinct({_string_elements("order_ids")}) AS wanted
    FROM docs WHERE doc_type = 'user'),
found AS (
    SELECT doc_key, list(placed ORDER BY order_key) AS user_orders
    FROM (SELECT doc_key, unnest(wanted) AS order_key FROM users) JOIN placed USING (order_key) GROUP BY doc_key)
SELECT doc_key, name, city, coalesce(user_orders, []) AS user_orders,
       (len(wanted) - coalesce(len(user_orders), 0))::INT AS unknown_keys
FROM users LEFT JOIN found USING (doc_key)"""

DOCUMENT_BULK_EDIT = f"""
WITH {_DOCS},
users AS (
    SELECT doc_key, j, {integer("j", "age")} + 1 AS age, [{string("e")} FOR e IN {array_elements("j", "skills")}] AS known,
           known IS NOT NULL AND coalesce(list_contains([{string("e")} FOR e IN {array_elements("j", "roles")}], 'developer'),
                                          false) AS learns
    FROM docs WHERE doc_type = 'user')
SELECT doc_key, age,
       CASE WHEN list_count(known) < len(known) THEN NULL WHEN learns THEN known || ['Python'] ELSE known END AS skills,
       len(list_distinct(json_keys(j)))::INT AS field_count, age IS NOT NULL OR learns AS changed
FROM users WHERE coalesce(age <= 60, true)"""

# Omits skill_count, which is masked with a random value for non-admin viewers.
SECURED_USER_FIELDS = f"""
WITH {_DOCS},
users AS (
    SELECT {string("j", "tenant")} AS tenant, doc_key, {string("j", "name")} AS name, {string("j", "email")} AS email,
           {string("j", "phone")} AS phone, {integer("j", "age")} AS age, {string("j", "address.street")} AS street,
           updated_at::DATE AS updated_on
    FROM docs WHERE doc_type = 'user')
SELECT 'admin' AS viewer, * EXCLUDE (tenant) FROM users
UNION ALL
SELECT tenant, doc_key, name[:0] || 'XXXX', email[:1] || 'XXX@XXXX.com', phone[:1] || 'xxxxxx', age * 0,
       CASE WHEN tenant = 'alder' THEN street END, DATE '1900-01-01'
FROM users WHERE tenant IN ('alder', 'birch')"""

DOCUMENT_KEY_LOOKUP = """
SELECT * FROM bucket_docs WHERE doc_key IN (SELECT record_key FROM topic_records WHERE topic = 'doc-writes')"""

NESTED_FIELD_SELECTION = """
SELECT poll_id, controller,
       [if(c IS NULL, NULL, {
            'node_name': c.node_name,
            'executors': [if(e IS NULL, NULL, {'running': e.current_executable}) FOR e IN c.executors]})
        FOR c IN computers] AS agents,
       [if(j IS NULL, NULL, {'outcome': j.outcome, 'job_name': j.job_name}) FOR j IN jobs] AS jobs
FROM ci_polls"""
