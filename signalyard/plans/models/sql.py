"""DuckDB reference queries for the model jobs that have exact results."""

from signalyard.sources.sql import json_object, string, tokens

# Omits the imputed income, which is an approximate median.
ENGINEERED_FEATURES = r"""
WITH applicants AS (
    SELECT * REPLACE (CASE WHEN isfinite(income) THEN income END AS income), price_history AS p FROM feature_rows),
scored AS (SELECT *, (age < 25 OR age > 65)::INT + 2 * (income < 30000)::INT + 3 * (credit_score < 600)::INT AS points
           FROM applicants)
SELECT row_id, CASE WHEN isfinite(weight) AND isfinite(height) AND height <> 0 THEN weight / height ** 2 END AS bmi,
       CASE WHEN points IS NULL THEN 'unknown' WHEN points >= 4 THEN 'high' WHEN points >= 2 THEN 'medium'
            ELSE 'low' END AS risk_category,
       coalesce(len(regexp_extract_all(description, '[^\p{L}\p{N}\t-\r\x85\p{Z}]')), 0)::INT AS special_char_count,
       CASE WHEN p IS NULL OR len(p) < 2 THEN 0
            WHEN len([x FOR x IN p IF x > 0 AND isfinite(x)]) = len(p)
            THEN list_stddev_pop([ln(p[i]) - ln(p[i - 1]) FOR i IN range(2, len(p) + 1)]) END AS price_volatility,
       income IS NULL AS income_imputed
FROM scored"""

PRICE_HISTORY_PROFILE = """
WITH histories AS (
    SELECT row_id, [CASE WHEN x > 0 AND isfinite(x) THEN x END FOR x IN coalesce(price_history, [])] AS p
    FROM feature_rows),
moves AS (SELECT *, [i FOR i IN range(2, len(p) + 1) IF p[i] IS NOT NULL AND p[i - 1] IS NOT NULL] AS places
          FROM histories),
swings AS (SELECT *, [greatest(p[i] / p[i - 1], p[i - 1] / p[i]) FOR i IN places] AS swing FROM moves)
SELECT row_id, list_count(p) = len(p) AS all_valid, list_count(p)::INT AS valid_prices,
       list_sort([x FOR x IN p IF x IS NOT NULL], 'DESC')[:3] AS top_prices,
       [ln(p[i] / p[i - 1]) FOR i IN places] AS log_returns,
       places[list_position(swing, list_max(swing))]::INT AS sharpest_pos
FROM swings"""

CLASSIFIER_EVALUATION = """
WITH scored AS (
    SELECT *, rank() OVER (PARTITION BY model ORDER BY score)
              + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS mid_rank
    FROM (SELECT label, unnest(['f1', 'f2', 'f3']) AS model, unnest([f1, f2, f3]) AS score, unnest([0.5, 50, 2]) AS cut
          FROM feature_rows)
    WHERE label IN (0, 1) AND isfinite(score))
SELECT model, count(*) FILTER (label = 1 AND score > cut) AS tp, count(*) FILTER (label = 0 AND score > cut) AS fp,
       count(*) FILTER (label = 0 AND score <= cut) AS tn, count(*) FILTER (label = 1 AND score <= cut) AS fn,
       tp / nullif(tp + fp, 0) AS precision_score, tp / nullif(tp + fn, 0) AS recall_score,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score,
       (sum(mid_rank * label) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_area
FROM scored GROUP BY model"""

# For each answer and n from 1 to 4, ``grams`` counts the n-grams in the answer, in the ground truth, and in both.
_NGRAMS_CTE = f"""answers AS (
    SELECT file_path, line_no, {string("j", "truth")} AS truth, coalesce({string("j", "answer")}, '') AS answer
    FROM (SELECT *, {json_object("line_text")} AS j FROM file_lines WHERE kind = 'answers') WHERE truth IS NOT NULL),
lists AS (
    SELECT *, [a[i:i + n - 1] FOR i IN range(1, len(a) - n + 2)] AS given,
           [t[i:i + n - 1] FOR i IN range(1, len(t) - n + 2)] AS wanted
    FROM (SELECT *, {tokens("answer")} AS a, {tokens("truth")} AS t, unnest([1, 2, 3, 4]) AS n FROM answers)),
grams AS (
    SELECT file_path, line_no, truth, answer, n, len(given) AS in_answer, len(wanted) AS in_truth,
           coalesce(list_sum([least(len([x FOR x IN given IF x = g]), len([x FOR x IN wanted IF x = g]))
                              FOR g IN list_distinct(given)]), 0) AS shared
    FROM lists)"""

ANSWER_OVERLAP_SCORES = rf"""
WITH {_NGRAMS_CTE}
SELECT file_path, line_no, answer = truth AS exact_match,
       coalesce(max(2 * shared / nullif(in_answer + in_truth, 0)) FILTER (n = 1), 0) AS word_f1,
       coalesce(max(shared / nullif(in_truth, 0)) FILTER (n = 2), 0) AS rouge2_recall,
       coalesce(max(2 * shared / nullif(in_answer + in_truth, 0)) FILTER (n = 2), 0) AS rouge2_f1,
       regexp_extract_all(truth, 'Final Answer: (-?\d+)', 1)[-1]
           = coalesce(regexp_extract_all(answer, 'Final Answer: (-?\d+)', 1)[-1], '') AS number_match
FROM grams GROUP BY file_path, line_no, truth, answer"""

ANSWER_BLEU = f"""
WITH {_NGRAMS_CTE},
sizes AS (
    SELECT file_path, n, count(*) AS pairs, sum(in_answer)::BIGINT AS in_answer, sum(in_truth)::BIGINT AS in_truth,
           coalesce(sum(shared) / nullif(sum(in_answer), 0), 0) AS p
    FROM grams GROUP BY ALL)
SELECT file_path, max(pairs) AS pairs, max(in_answer) AS answer_tokens, max(in_truth) AS truth_tokens,
       max(p) FILTER (n = 1) AS p1, max(p) FILTER (n = 2) AS p2, max(p) FILTER (n = 3) AS p3,
       max(p) FILTER (n = 4) AS p4,
       (p1 * p2 * p3 * p4) ** 0.25 * CASE WHEN answer_tokens BETWEEN 1 AND truth_tokens
                                          THEN exp(1 - truth_tokens / answer_tokens) ELSE 1 END AS bleu
FROM sizes GROUP BY file_path"""

PART_PRICE_VOLATILITY = """
WITH prices AS (
    SELECT *, CASE WHEN isfinite(l_extendedprice) AND isfinite(l_quantity) AND least(l_extendedprice, l_quantity) > 0
                   THEN l_extendedprice / l_quantity END AS price
    FROM lineitem WHERE l_partkey IS NOT NULL AND l_shipdate IS NOT NULL),
returns AS (
    SELECT *, ln(price) - lag(ln(price)) OVER sales AS log_return FROM prices
    WINDOW sales AS (PARTITION BY l_partkey ORDER BY l_shipdate, l_orderkey, l_linenumber NULLS FIRST, price))
SELECT l_partkey AS part_key, count(*) AS observations,
       CASE WHEN count(*) < 2 THEN 0 WHEN count(price) = count(*) THEN stddev_pop(log_return) END AS volatility
FROM returns GROUP BY l_partkey"""
