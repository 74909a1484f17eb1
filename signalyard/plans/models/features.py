"""Feature engineering on raw applicant data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.features import register_feature_functions
from signalyard.functions.numbers import finite
from signalyard.operators.sequences import volatility
from signalyard.sources import lake
from signalyard.sources.catalog import read_table
from signalyard.workspace import resolve_output_dir

MEDIAN_RANK_ERROR = 0.001


def read_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the applicant rows, replacing NaN and infinite values with null."""
    numeric_cols = ("f1", "f2", "f3", "weight", "height", "income")
    return read_table(spark, data_dir, "feature_rows").withColumns(
        {name: finite(name) for name in numeric_cols}
    )


def engineer_features(applicants: DataFrame) -> DataFrame:
    """Add ``bmi``, ``risk_category``, ``special_char_count`` and ``price_volatility``."""
    register_feature_functions(applicants.sparkSession)
    return applicants.selectExpr(
        "*",
        "bmi(weight, height) AS bmi",
        "risk_category(age, income, credit_score) AS risk_category",
        "special_char_count(description) AS special_char_count",
        "price_volatility(price_history) AS price_volatility",
    )


def approx_medians(df: DataFrame, *columns: str) -> dict[str, float]:
    """Return each column's approximate median, without interpolation. Columns with no values are omitted."""
    estimates = df.approxQuantile(list(columns), [0.5], MEDIAN_RANK_ERROR)
    return {
        name: quantiles[0] for name, quantiles in zip(columns, estimates) if quantiles
    }


def feature_engineering_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ``features`` table, imputing missing incomes with the approximate median."""
    output_dir = resolve_output_dir(spark, "feature_engineering_job", out_dir)
    applicants = read_applicants(spark, data_dir)
    features = engineer_features(applicants).select(
        "row_id",
        "bmi",
        "risk_category",
        "special_char_count",
        "price_volatility",
        F.isnull("income").alias("income_imputed"),
        F.coalesce(
            "income", F.lit(approx_medians(applicants, "income").get("income"))
        ).alias("income_filled"),
    )
    return lake.overwrite(features, f"{output_dir}/features")


def price_history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each price history: top prices, log returns and the position of the largest relative change.

    Changes are computed only between consecutive prices that are both finite and positive.
    """

    def compute_price_change(price: Column, index: Column) -> Column:
        prev_price = F.get("prices", index - 1)
        change_ratio = F.greatest(price, prev_price) / F.least(price, prev_price)
        fields = (
            (-change_ratio).alias("calm"),
            (index + 1).alias("position"),
            F.ln(price / prev_price).alias("log_return"),
        )
        return F.when(price.isNotNull() & prev_price.isNotNull(), F.struct(*fields))

    prices = F.transform(
        F.coalesce("price_history", F.array()),
        lambda price: F.when(price > 0, finite(price)),
    )
    return (
        read_table(spark, data_dir, "feature_rows")
        .withColumn("prices", prices)
        .withColumns(
            {
                "valid": F.array_compact("prices"),
                "moves": F.array_compact(F.transform("prices", compute_price_change)),
            }
        )
        .select(
            "row_id",
            (F.size("valid") == F.size("prices")).alias("all_valid"),
            F.size("valid").alias("valid_prices"),
            F.slice(F.sort_array("valid", asc=False), 1, 3).alias("top_prices"),
            F.col("moves.log_return").alias("log_returns"),
            F.array_min("moves")["position"].alias("sharpest_pos"),
        )
    )


def part_price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volatility of each part's unit price across consecutive sales, ordered by ship date."""
    extended_price, quantity = (
        F.when(F.col(name) > 0, finite(name))
        for name in ("l_extendedprice", "l_quantity")
    )
    order_cols = ["l_shipdate", "l_orderkey", "l_linenumber"]
    sales = read_table(spark, data_dir, "lineitem").dropna(
        subset=["l_partkey", "l_shipdate"]
    )
    unit_prices = sales.select(
        F.col("l_partkey").alias("part_key"),
        *order_cols,
        (extended_price / quantity).alias("price"),
    )
    return volatility(unit_prices, ["part_key"], [*order_cols, "price"], "price")
