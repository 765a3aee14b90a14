"""Product analyses: rollups, profit rankings, peer comparisons, families and market baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.measures import bin_number, percent, profit, rounded_percent
from salesmart.functions.text import like_any
from salesmart.operators.aggregates import totals
from salesmart.operators.baskets import find_frequent_pairs
from salesmart.operators.frames import (
    cast_decimals_to_double,
    materialize_and_clean_up,
    materialize,
)
from salesmart.operators.joins import balanced_lookup, lookup, with_measured_size
from salesmart.operators.ranking import top_k
from salesmart.plans.questions import TOP_FAMILY_PATTERNS
from salesmart.schema import (
    CATEGORY_NAME,
    LINE_REVISION_KEY,
    PRODUCT_NAME,
    PRODUCTS,
    SUBCATEGORY_NAME,
)
from salesmart.sources.warehouse import load_star_schema
from salesmart.star import REVENUE_AND_PROFIT, StarSchema

_SUBCATEGORY_KEY = "product_subcategory_key"
_HIERARCHY_LEVELS = {
    "category": CATEGORY_NAME,
    "subcategory": SUBCATEGORY_NAME,
    "product": PRODUCT_NAME,
}


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and profit by category, subcategory and product name.

    `level` is 0 for the grand total and 3 for a product; `share_pct` is a row's share of its
    parent's revenue. Missing names are grouped under null, so no sale is dropped and child rows sum
    to their parent.
    """
    star = load_star_schema(spark, data_dir)
    product_totals = star.attach(
        star.totals("product_key"), *_HIERARCHY_LEVELS.values()
    )
    hierarchy = product_totals.withColumnsRenamed(
        {column: level for level, column in _HIERARCHY_LEVELS.items()}
    )
    depth = len(_HIERARCHY_LEVELS) - F.bit_count(F.grouping_id())
    sum_exprs = [F.sum(measure).alias(measure) for measure in REVENUE_AND_PROFIT]
    nodes = materialize(
        hierarchy.rollup(*_HIERARCHY_LEVELS).agg(depth.alias("level"), *sum_exprs)
    )

    level = F.col("level")
    parents = nodes.where(level < len(_HIERARCHY_LEVELS)).select(
        _ancestor_key(level).alias("parent"), F.col("total_sales").alias("parent_sales")
    )
    children = nodes.withColumn("parent", _ancestor_key(level - 1))
    share = percent("total_sales", "parent_sales").alias("share_pct")
    return cast_decimals_to_double(
        lookup(children, with_measured_size(parents), "parent").select(
            "level", *_HIERARCHY_LEVELS, *REVENUE_AND_PROFIT, share
        )
    )


def _ancestor_key(level: Column) -> Column:
    """Build the join key for a row's ancestor at `level`, as a struct so the join is null-safe."""
    name_columns = [
        F.when(level > index, F.col(name)).alias(name)
        for index, name in enumerate(_HIERARCHY_LEVELS)
    ]
    return F.struct(level.alias("level"), *name_columns)


def top_profit_products_per_category(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top `k` product names by profit in each category.

    Sales with a null amount or cost are excluded, so that `margin_pct` (profit as a percentage of
    revenue) uses the same rows for its numerator and denominator.
    """
    star = load_star_schema(spark, data_dir).having(
        "sales_amount", "total_product_cost"
    )
    name_columns = [CATEGORY_NAME, PRODUCT_NAME]
    product_totals = star.attach(
        star.totals("product_key"), *name_columns, how="inner"
    ).dropna(subset=name_columns)
    sort_order = [F.desc("profit_margin"), PRODUCT_NAME]
    totals_by_name = totals(product_totals, name_columns, REVENUE_AND_PROFIT)
    ranked_products = top_k(
        totals_by_name, sort_order, k, "profit_rank", within=[CATEGORY_NAME]
    )
    margin = rounded_percent("profit_margin", "total_sales").alias("margin_pct")
    return cast_decimals_to_double(
        ranked_products.select(
            CATEGORY_NAME, "profit_rank", PRODUCT_NAME, *REVENUE_AND_PROFIT, margin
        )
    )


def subcategory_peer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of subcategory revenue for each product with a non-null subcategory key.

    The `peer_` columns cover the whole subcategory, including the product itself. `own_sales` is
    null for products with no sales.
    """
    products = materialize(_classified_products(load_star_schema(spark, data_dir)))
    peer_totals = with_measured_size(_peer_totals(products))
    return cast_decimals_to_double(
        balanced_lookup(products, peer_totals, _SUBCATEGORY_KEY, "inner").select(
            "product_key",
            *peer_totals.columns,
            "own_sales",
            percent("own_sales", "peer_sales").alias("share_pct"),
        )
    )


def subcategory_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fan-out of a many-to-many join of sales to products on the subcategory key.

    Each subcategory's joined row count and revenue are derived from counts without running the join.
    """
    peer_totals = _peer_totals(_classified_products(load_star_schema(spark, data_dir)))
    return cast_decimals_to_double(
        peer_totals.select(
            _SUBCATEGORY_KEY,
            F.col("n_peers").alias("n_products"),
            F.col("peer_rows").alias("n_sales"),
            (F.col("n_peers").cast("decimal(19,0)") * F.col("peer_rows")).alias(
                "joined_rows"
            ),
            F.col("peer_sales").alias("true_sales"),
            (F.col("n_peers") * F.col("peer_sales")).alias("joined_sales"),
        )
    )


def _classified_products(star: StarSchema) -> DataFrame:
    products = star[PRODUCTS].where(F.col(_SUBCATEGORY_KEY).isNotNull())
    product_totals = star.sales.groupBy("product_key").agg(
        F.count("*").alias("own_rows"), F.sum("sales_amount").alias("own_sales")
    )
    return lookup(
        products.select("product_key", _SUBCATEGORY_KEY), product_totals, "product_key"
    )


def _peer_totals(products: DataFrame) -> DataFrame:
    return products.groupBy(_SUBCATEGORY_KEY).agg(
        F.count("*").alias("n_peers"),
        F.coalesce(F.sum("own_rows"), F.lit(0)).alias("peer_rows"),
        F.sum("own_sales").alias("peer_sales"),
    )


def product_family_sales(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = TOP_FAMILY_PATTERNS
) -> DataFrame:
    """Return the individual sales rows that `revenue_share` matches for the same patterns."""
    star = load_star_schema(spark, data_dir)
    family_products = star[PRODUCTS].where(like_any(PRODUCT_NAME, patterns))
    product_lookup = with_measured_size(
        family_products.select("product_key", PRODUCT_NAME)
    )
    sales = balanced_lookup(star.sales, product_lookup, "product_key", "inner")
    output_columns = [
        *LINE_REVISION_KEY,
        *product_lookup.columns,
        "customer_key",
        "order_quantity",
        "sales_amount",
    ]
    return cast_decimals_to_double(sales.select(*output_columns))


def sales_profit_points(
    spark: SparkSession, data_dir: str, bin_width: int = 50
) -> DataFrame:
    """Build a 2D histogram of sales amount and profit, so sales can be plotted at any data volume.

    Bin n spans `n * bin_width` to `(n + 1) * bin_width`. Bins are counted per category, with
    uncategorised sales grouped under null.
    """
    star = load_star_schema(spark, data_dir).having(
        "sales_amount", "total_product_cost"
    )
    binned_sales = star.sales_with(CATEGORY_NAME).groupBy(
        F.col(CATEGORY_NAME).alias("category"),
        bin_number("sales_amount", bin_width).alias("sales_bin"),
        bin_number(profit(), bin_width).alias("profit_bin"),
    )
    return binned_sales.agg(
        F.count("*").alias("n_rows"), F.sum("order_quantity").alias("order_quantity")
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules, in both directions, for product pairs found in at least two orders.

    A basket holds the products on an order's latest line revisions that have a positive quantity
    and a match in the product dimension. `confidence` is the fraction of the product's baskets that
    also contain the other product. `lift` is `confidence` divided by the other product's support
    (the fraction of all baskets that contain it).
    """
    return materialize_and_clean_up(
        spark, lambda: _basket_pairs(load_star_schema(spark, data_dir))
    )


def _basket_pairs(star: StarSchema) -> DataFrame:
    order_lines = star.current("product_key", "order_quantity").where(
        F.col("order_quantity") > 0
    )
    purchases = order_lines.sales_with(_SUBCATEGORY_KEY, how="inner").select(
        "sales_order_number", "product_key"
    )
    basket_items = materialize(purchases.toDF("basket", "item").distinct())
    n_baskets = basket_items.agg(F.count_distinct("basket")).scalar()

    def build_rule(antecedent: str, consequent: str) -> Column:
        return F.struct(
            F.col(antecedent).alias("product_key"),
            F.col(consequent).alias("other_product_key"),
            "n_together",
            F.col(f"n_{antecedent}").alias("n_product"),
            F.col(f"n_{consequent}").alias("n_other"),
        )

    return (
        find_frequent_pairs(basket_items)
        .select(
            F.inline(F.array(build_rule("item", "other"), build_rule("other", "item")))
        )
        .withColumn("confidence", F.col("n_together") / F.col("n_product"))
        .withColumn("lift", F.col("confidence") * n_baskets / F.col("n_other"))
    )
