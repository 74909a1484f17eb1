"""Risk model features, defined as SQL UDFs that Spark inlines into the query plan."""

from __future__ import annotations

from pyspark.sql import SparkSession

FEATURE_FUNCTIONS = {
    "bmi": """(weight DOUBLE, height DOUBLE) RETURNS DOUBLE
        RETURN try_divide(weight, height * height)""",
    "risk_category": """(age INT, income DOUBLE, credit_score INT) RETURNS STRING
        RETURN coalesce(get(
            array('low', 'low', 'medium', 'medium', 'high', 'high', 'high'),
            int(age NOT BETWEEN 25 AND 65) + 2 * int(income < 30000) + 3 * int(credit_score < 600)), 'unknown')""",
    "special_char_count": r"""(description STRING) RETURNS INT
        RETURN coalesce(length(regexp_replace(description, r'[\p{L}\p{N}\p{IsWhite_Space}]+', '')), 0)""",
    # The mean log return depends only on the first and last prices, so the standard deviation takes a single pass.
    "price_volatility": """(prices ARRAY<DOUBLE>) RETURNS DOUBLE
        RETURN CASE
            WHEN coalesce(array_size(prices), 0) < 2 THEN 0
            WHEN array_max(prices) < double('inf') THEN sqrt(aggregate(
                sequence(1, size(prices) - 1), 0D,
                (squares, i) -> squares + pow(ln(prices[i]) - ln(prices[i - 1])
                    - (ln(element_at(prices, -1)) - ln(prices[0])) / (size(prices) - 1), 2)
            ) / (size(prices) - 1)) END""",
}


def register_feature_functions(spark: SparkSession) -> None:
    """Register the features as temporary functions in this session, callable from SQL or ``call_function``."""
    for name, definition in FEATURE_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definition}")
