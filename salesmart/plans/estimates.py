"""Approximate aggregates whose exact versions would require a full shuffle of the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import sketches
from salesmart.schema import CATEGORY_NAME, PROFILED_MEASURES, SALES_KEYS
from salesmart.sources.warehouse import load_star_schema

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and order counts per category and period.

    `period` is a year, 'unknown' for sales with no match in the date dimension, or 'all'.
    `n_rows` is exact.
    """
    sales = load_star_schema(spark, data_dir).sales_with(CATEGORY_NAME, "calendar_year")
    yearly_sketches = sketches.build_distinct_sketches(
        sales, [CATEGORY_NAME, "calendar_year"], ["customer_key", "sales_order_number"]
    )
    year_label = F.coalesce(F.col("calendar_year").cast("string"), F.lit("unknown"))
    return (
        yearly_sketches.withColumn(
            "period", F.explode(F.array(year_label, F.lit("all")))
        )
        .groupBy(CATEGORY_NAME, "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            sketches.estimate_distinct_count("customer_key").alias("n_customers"),
            sketches.estimate_distinct_count("sales_order_number").alias("n_orders"),
        )
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 99th percentile of each sales measure per category."""
    sales = load_star_schema(spark, data_dir).sales_with(CATEGORY_NAME)
    return sketches.estimate_quantiles(
        sales, [CATEGORY_NAME], PROFILED_MEASURES, QUANTILES
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Detect hot keys that would cause skew when joining or partitioning the sales table.

    Returns each value of the four key columns that occurs in at least `min_share` of the rows,
    with its estimated row count.
    """
    return sketches.find_frequent_values(
        load_star_schema(spark, data_dir).sales, SALES_KEYS, min_share
    )
