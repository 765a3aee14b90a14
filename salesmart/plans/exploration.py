"""Short exploratory sales queries that also serve as examples of composing the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.measures import profit, rounded_percent
from salesmart.functions.text import like_any
from salesmart.operators.aggregates import count_copies, count_rows, totals
from salesmart.operators.frames import cast_decimals_to_double, materialize, union_all
from salesmart.operators.ranking import top_k
from salesmart.plans.questions import TOP_FAMILY_PATTERNS
from salesmart.schema import (
    CATEGORY_NAME,
    INCOME,
    LINE_REVISION_KEY,
    OCCUPATION,
    ORDER_LINE_KEY,
    PRODUCT_NAME,
    PRODUCTS,
    STAR_TABLES,
    TERRITORY_GROUP,
)
from salesmart.sources.warehouse import load_star_schema
from salesmart.star import REVENUE_AND_PROFIT, revenue_sort_order

_ACCOUNTING_COLUMNS = (
    "order_quantity",
    "sales_amount",
    "total_product_cost",
    "tax_amt",
    "freight",
)


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table of the star schema."""
    star = load_star_schema(spark, data_dir)
    return union_all(
        count_rows(star[table], []).select(
            F.lit(table.name).alias("table_name"), "n_rows"
        )
        for table in STAR_TABLES
    )


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quantity, revenue, cost, tax and freight to reconcile the sales table with its source."""
    return cast_decimals_to_double(
        totals(load_star_schema(spark, data_dir).sales, [], _ACCOUNTING_COLUMNS)
    )


def booked_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the accounting columns of every sale, excluding customer data."""
    return cast_decimals_to_double(
        load_star_schema(spark, data_dir).sales.select(
            *LINE_REVISION_KEY, *_ACCOUNTING_COLUMNS
        )
    )


def sales_without_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sales with a null cost, which count towards revenue but not profit."""
    sales = load_star_schema(spark, data_dir).sales.where(
        F.isnull("total_product_cost")
    )
    return cast_decimals_to_double(
        sales.select(*LINE_REVISION_KEY, "product_key", "sales_amount")
    )


def line_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profit of every sale, including those with no product category."""
    sales = load_star_schema(spark, data_dir).sales
    return cast_decimals_to_double(
        sales.select(*LINE_REVISION_KEY, "sales_amount", profit().alias("line_profit"))
    )


def family_products(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = TOP_FAMILY_PATTERNS
) -> DataFrame:
    """List products matching any LIKE pattern, to check the patterns before use in a report."""
    products = load_star_schema(spark, data_dir)[PRODUCTS].where(
        like_any(PRODUCT_NAME, patterns)
    )
    return cast_decimals_to_double(
        products.select("product_key", PRODUCT_NAME, "list_price")
    )


def revised_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order lines with multiple revisions. Reports count every revision."""
    by_order_line = load_star_schema(spark, data_dir).sales.groupBy(*ORDER_LINE_KEY)
    return by_order_line.agg(
        F.count("*").alias("n_rows"),
        F.min("revision_number").alias("first_revision"),
        F.max("revision_number").alias("last_revision"),
    ).where("first_revision < last_revision")


def copy_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile duplicates by counting distinct sales rows per number of occurrences."""
    revision_keys = load_star_schema(spark, data_dir).sales.select(*LINE_REVISION_KEY)
    return count_rows(count_copies(revision_keys), ["n_copies"], "n_distinct_rows")


def sales_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join customer income and occupation onto sales. Duplicate customer keys fan out."""
    sales = load_star_schema(spark, data_dir).sales_with(INCOME, OCCUPATION)
    return cast_decimals_to_double(
        sales.select(
            *LINE_REVISION_KEY, "customer_key", INCOME, OCCUPATION, "sales_amount"
        )
    )


def sales_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join sales to the date dimension to add the order's calendar date, year and quarter."""
    date_cols = ["full_date", "calendar_year", "calendar_quarter"]
    sales = load_star_schema(spark, data_dir).sales_with(*date_cols)
    return cast_decimals_to_double(
        sales.select(*LINE_REVISION_KEY, "order_date_key", *date_cols, "sales_amount")
    )


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar day in ascending date order, with the null date first."""
    star = load_star_schema(spark, data_dir)
    daily_totals = star.attach(star.totals("order_date_key"), "full_date")
    return cast_decimals_to_double(
        totals(daily_totals, ["full_date"], ["total_sales"]).orderBy("full_date")
    )


def yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and profit per calendar year."""
    star = load_star_schema(spark, data_dir)
    daily_totals = star.attach(star.totals("order_date_key"), "calendar_year")
    return cast_decimals_to_double(
        totals(daily_totals, ["calendar_year"], REVENUE_AND_PROFIT)
    )


def color_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product colour."""
    star = load_star_schema(spark, data_dir)
    product_totals = star.attach(star.totals("product_key"), "color")
    return cast_decimals_to_double(totals(product_totals, ["color"], ["total_sales"]))


def region_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per country and sales region, sorted by revenue descending."""
    star = load_star_schema(spark, data_dir)
    country_col = "sales_territory_country"
    region_col = "sales_territory_region"
    territory_totals = star.attach(
        star.totals("sales_territory_key"), country_col, region_col
    )
    region_totals = totals(territory_totals, [country_col, region_col], ["total_sales"])
    return cast_decimals_to_double(
        region_totals.orderBy(*revenue_sort_order(country_col), region_col)
    )


def country_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's revenue and its percentage of the total, rounded to two decimals."""
    star = load_star_schema(spark, data_dir)
    territory_totals = star.attach(
        star.totals("sales_territory_key"), "sales_territory_country"
    )
    country_totals = materialize(
        totals(territory_totals, ["sales_territory_country"], ["total_sales"])
    )
    with_grand_total = country_totals.withColumn(
        "all_sales", totals(country_totals, [], ["total_sales"]).scalar()
    )
    share_pct = rounded_percent("total_sales", "all_sales").alias("share_pct")
    return cast_decimals_to_double(
        with_grand_total.select(*country_totals.columns, share_pct)
    )


def territory_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per territory group and product category."""
    star = load_star_schema(spark, data_dir)
    product_totals = star.attach(
        star.totals(TERRITORY_GROUP, "product_key"), CATEGORY_NAME
    )
    return cast_decimals_to_double(
        totals(product_totals, [TERRITORY_GROUP, CATEGORY_NAME], ["total_sales"])
    )


def largest_orders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` orders by revenue, with their profit."""
    order_totals = load_star_schema(spark, data_dir).totals("sales_order_number")
    top_orders = top_k(
        order_totals, revenue_sort_order("sales_order_number"), k, "sales_rank"
    )
    return cast_decimals_to_double(
        top_orders.select("sales_rank", *order_totals.columns)
    )
