"""Denormalised tables: sales and products joined to their dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.measures import profit
from salesmart.operators.frames import cast_decimals_to_double, create_small_df
from salesmart.operators.joins import lookup
from salesmart.operators.quality import require_joinable
from salesmart.schema import (
    CATEGORY_NAME,
    INCOME,
    LINE_REVISION_KEY,
    OCCUPATION,
    PRODUCT_NAME,
    PRODUCTS,
    SALES_KEYS,
    SUBCATEGORY_NAME,
    TERRITORY_GROUP,
)
from salesmart.sources.files import resolve_output_folder
from salesmart.sources.tables import SnapshotTable
from salesmart.sources.warehouse import load_star_schema


def star_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a denormalised sales table so that downstream queries need no joins.

    `wide_sales` stores all columns, and `wide_sales_counts` stores the row counts before and after
    the joins. The returned DataFrame contains the columns used by the reports.
    """
    star = load_star_schema(spark, data_dir, stored_types=True)
    require_joinable(star.sales, star.sales_dimensions())
    output_path = resolve_output_folder(spark, "star_join", output_dir)
    wide_sales = SnapshotTable(spark, f"{output_path}/wide_sales").replace(star.wide())

    rows_before = star.sales.count()
    rows_after = wide_sales.count()
    row_counts = create_small_df(
        spark,
        [(rows_before, rows_after, rows_before == rows_after)],
        "rows_before bigint, rows_after bigint, preserved boolean",
    )
    SnapshotTable(spark, f"{output_path}/wide_sales_counts").replace(row_counts)
    return cast_decimals_to_double(
        wide_sales.select(
            *LINE_REVISION_KEY,
            *SALES_KEYS,
            "order_quantity",
            "sales_amount",
            "total_product_cost",
            "product_subcategory_key",
            PRODUCT_NAME,
            INCOME,
            OCCUPATION,
            "full_date",
            "calendar_year",
            "sales_territory_region",
            TERRITORY_GROUP,
        )
    )


def limit_preview(spark: SparkSession, data_dir: str, n_rows: int = 10) -> DataFrame:
    """Preview up to `n_rows` rows of the wide sales table without building the full table.

    The limit is applied to the sales first, then each dimension is filtered to their join keys.
    """
    star = load_star_schema(spark, data_dir)
    sales = star.sales.select(*LINE_REVISION_KEY, *SALES_KEYS, "sales_amount")
    arrow_sample = sales.limit(n_rows).toArrow()
    preview = spark.createDataFrame(arrow_sample, sales.schema)
    for key, dimension in star.sales_dimensions().items():
        key_filter = F.col(key).isin(arrow_sample[key].drop_null().to_pylist())
        preview = lookup(preview, dimension.where(key_filter), key)
    output_columns = [
        *LINE_REVISION_KEY,
        "sales_amount",
        PRODUCT_NAME,
        OCCUPATION,
        "full_date",
        TERRITORY_GROUP,
    ]
    return cast_decimals_to_double(preview.select(*output_columns)).limit(n_rows)


def product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product with its subcategory and category names, or nulls where unmatched."""
    star = load_star_schema(spark, data_dir)
    return star.attach(star[PRODUCTS], SUBCATEGORY_NAME, CATEGORY_NAME).select(
        "product_key",
        PRODUCT_NAME,
        "product_subcategory_key",
        SUBCATEGORY_NAME,
        "product_category_key",
        CATEGORY_NAME,
    )


def inner_hierarchy_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join sales to their product, subcategory and category names, and add line profit."""
    name_columns = [PRODUCT_NAME, SUBCATEGORY_NAME, CATEGORY_NAME]
    sales = load_star_schema(spark, data_dir).sales_with(*name_columns, how="inner")
    return cast_decimals_to_double(
        sales.select(
            *LINE_REVISION_KEY,
            "product_key",
            *name_columns,
            "sales_amount",
            profit().alias("line_profit"),
        )
    )
