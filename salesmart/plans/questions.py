"""Reports for the six sales questions, covering products, categories, territories and customers.

All sales rows are included, even duplicates, superseded revisions and returns; `clean_sales`
produces a table without the first two. Sales are pre-aggregated by key before dimension joins, so a
hot key such as a best seller or the guest customer is joined as a single row. Each report joins
only the dimensions needed for its output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.measures import rounded_percent
from salesmart.functions.text import like_any
from salesmart.operators.aggregates import count_rows, totals
from salesmart.operators.frames import cast_decimals_to_double, materialize, union_all
from salesmart.operators.joins import balanced_lookup, with_measured_size
from salesmart.operators.ranking import top_k
from salesmart.schema import (
    CATEGORY_NAME,
    INCOME,
    OCCUPATION,
    PRODUCT_NAME,
    PRODUCTS,
    SUBCATEGORY_NAME,
    TERRITORY_GROUP,
)
from salesmart.session import map_concurrently
from salesmart.sources.files import resolve_output_folder
from salesmart.sources.tables import TableSet
from salesmart.sources.warehouse import load_star_schema
from salesmart.star import REVENUE_AND_PROFIT, StarSchema, revenue_sort_order

# LIKE patterns for the names of the top two product families.
TOP_FAMILY_PATTERNS = ("Mountain-200 Black%", "Mountain-200 Silver%")


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and profit per product name, grouping missing names under null."""
    star = load_star_schema(spark, data_dir)
    return _sort_by_revenue(
        _aggregate_by_product_level(star, star.totals("product_key"), PRODUCT_NAME)
    )


def top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` product names by revenue, with their profit."""
    star = load_star_schema(spark, data_dir)
    totals_by_name = _aggregate_by_product_level(
        star, star.totals("product_key"), PRODUCT_NAME
    )
    ranked_products = top_k(totals_by_name, revenue_sort_order(), k, "sales_rank")
    return cast_decimals_to_double(
        ranked_products.select("sales_rank", *totals_by_name.columns)
    )


def revenue_share(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = TOP_FAMILY_PATTERNS
) -> DataFrame:
    """Return the share of total revenue from products whose name matches any LIKE pattern."""
    return cast_decimals_to_double(
        compute_family_revenue_share(load_star_schema(spark, data_dir), patterns)
    )


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and profit per category, excluding sales with no matching category."""
    star = load_star_schema(spark, data_dir)
    return _sort_by_revenue(
        _aggregate_by_product_level(star, star.totals("product_key"), CATEGORY_NAME)
    )


def subcategory_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and profit per subcategory, excluding sales with no matching subcategory."""
    star = load_star_schema(spark, data_dir)
    return _sort_by_revenue(
        _aggregate_by_product_level(star, star.totals("product_key"), SUBCATEGORY_NAME)
    )


def territory_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per territory group. The string 'NA' and null are separate groups."""
    return _sort_by_revenue(
        _aggregate_by_territory_group(load_star_schema(spark, data_dir))
    )


def income_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per distinct yearly income. A sale counts once per matching customer row."""
    star = load_star_schema(spark, data_dir)
    return _sort_by_revenue(
        _aggregate_by_customer_column(star, star.totals("customer_key"), INCOME)
    )


def occupation_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per customer occupation. A sale counts once per matching customer row."""
    star = load_star_schema(spark, data_dir)
    return _sort_by_revenue(
        _aggregate_by_customer_column(star, star.totals("customer_key"), OCCUPATION)
    )


def income_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per customer income and product category, sorted by ascending income."""
    return _sort_by_income(
        revenue_by_income_and_category(load_star_schema(spark, data_dir))
    )


def income_category_sales_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual revenue per income and category with revenue inflated by join fan-out.

    Joining sales to the product hierarchy on the subcategory key instead of the product key counts
    each sale once per product in its subcategory. This reconciles reports built that way by
    weighting each sale, without running the many-to-many join.
    """
    star = load_star_schema(spark, data_dir)
    subcategory_key = "product_subcategory_key"
    product_counts = with_measured_size(
        count_rows(star[PRODUCTS], [subcategory_key], "n_products")
    )
    sales = balanced_lookup(
        star.sales_with(CATEGORY_NAME), product_counts, subcategory_key
    )
    measures = {
        "total_sales": F.col("sales_amount") * F.coalesce("n_products", F.lit(1)),
        "true_sales": F.col("sales_amount"),
    }
    by_customer = totals(sales, ["customer_key", CATEGORY_NAME], measures)
    with_income = star.attach_customers(by_customer, INCOME, measures=list(measures))
    return _sort_by_income(totals(with_income, [INCOME, CATEGORY_NAME], list(measures)))


def sales_questions_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all sales reports from a single input snapshot and publish them together.

    The `sales_questions` table set contains one table per report. The returned DataFrame is the
    union of those tables.
    """
    output_path = resolve_output_folder(spark, "sales_questions_report", output_dir)
    reports = build_all_reports(load_star_schema(spark, data_dir))
    published = TableSet(spark, f"{output_path}/sales_questions").replace(reports)
    return union_all(_to_report_rows(name, table) for name, table in published.items())


def build_all_reports(star: StarSchema) -> dict[str, DataFrame]:
    """Build all reports, keyed by name. The seven reports share three scans of the sales table."""
    by_product, by_customer = map_concurrently(
        star.sales.sparkSession,
        materialize,
        [star.totals("product_key"), _aggregate_by_customer_and_category(star)],
    )
    return {
        "product": _aggregate_by_product_level(star, by_product, PRODUCT_NAME),
        "category": _aggregate_by_product_level(star, by_product, CATEGORY_NAME),
        "subcategory": _aggregate_by_product_level(star, by_product, SUBCATEGORY_NAME),
        "territory": _aggregate_by_territory_group(star),
        "income": _aggregate_by_customer_column(star, by_customer, INCOME),
        "occupation": _aggregate_by_customer_column(star, by_customer, OCCUPATION),
        "income_category": _aggregate_by_customer_column(
            star, by_customer, INCOME, CATEGORY_NAME
        ),
    }


def revenue_by_income_and_category(star: StarSchema) -> DataFrame:
    """Return exact revenue per yearly income and category name, either of which may be null."""
    return _aggregate_by_customer_column(
        star, _aggregate_by_customer_and_category(star), INCOME, CATEGORY_NAME
    )


def compute_family_revenue_share(
    star: StarSchema, patterns: Sequence[str] = TOP_FAMILY_PATTERNS
) -> DataFrame:
    """Return one row with the matching products' revenue, total revenue and percentage share."""
    family_products = star[PRODUCTS].where(like_any(PRODUCT_NAME, patterns))
    product_lookup = with_measured_size(
        family_products.select("product_key", F.lit(True).alias("matched"))
    )
    sales = balanced_lookup(star.sales, product_lookup, "product_key")
    amount = F.col("sales_amount")
    measures = {
        "matched_sales": F.when(F.col("matched"), amount),
        "total_sales": amount,
    }
    return totals(sales, [], measures).withColumn(
        "share_pct", rounded_percent(*measures)
    )


def _aggregate_by_customer_and_category(star: StarSchema) -> DataFrame:
    return star.totals("customer_key", CATEGORY_NAME).drop("profit_margin")


def _aggregate_by_product_level(
    star: StarSchema, by_product: DataFrame, level: str
) -> DataFrame:
    join_type = "left" if level == PRODUCT_NAME else "inner"
    return totals(
        star.attach(by_product, level, how=join_type), [level], REVENUE_AND_PROFIT
    )


def _aggregate_by_territory_group(star: StarSchema) -> DataFrame:
    by_territory = star.attach(star.totals("sales_territory_key"), TERRITORY_GROUP)
    return totals(by_territory, [TERRITORY_GROUP], ["total_sales"])


def _aggregate_by_customer_column(
    star: StarSchema, by_customer: DataFrame, column: str, *keys: str
) -> DataFrame:
    return totals(
        star.attach_customers(by_customer, column), [column, *keys], ["total_sales"]
    )


def _sort_by_revenue(report: DataFrame) -> DataFrame:
    return cast_decimals_to_double(
        report.orderBy(*revenue_sort_order(report.columns[0]))
    )


def _sort_by_income(report: DataFrame) -> DataFrame:
    return cast_decimals_to_double(report.orderBy(INCOME, CATEGORY_NAME))


def _to_report_rows(name: str, report: DataFrame) -> DataFrame:
    group_column, *other_columns = report.columns

    def get_column_or_null(column: str) -> Column:
        return F.col(column) if column in other_columns else F.lit(None)

    return report.select(
        F.lit(name).alias("report"),
        F.col(group_column).cast("string").alias("group_name"),
        get_column_or_null(CATEGORY_NAME).cast("string").alias("category_name"),
        F.col("total_sales").cast("double"),
        get_column_or_null("profit_margin").cast("double").alias("profit_margin"),
    )
