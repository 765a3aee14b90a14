"""Customer analytics: spend by income, rankings, purchase profiles and order sequences.

Guest checkouts share one customer key, which holds a large share of all sales. To handle this skew,
every step uses either map-side partial aggregation or an ordered calculation split into blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.measures import percent, ratio
from salesmart.operators.aggregates import count_rows, cube_with_distinct_count, totals
from salesmart.operators.frames import (
    cast_decimals_to_double,
    estimated_bytes,
    materialize,
)
from salesmart.operators.joins import lookup, with_measured_size
from salesmart.operators.sequences import is_median_value, with_running_totals, with_lag
from salesmart.plans.questions import revenue_by_income_and_category
from salesmart.schema import (
    CATEGORY_NAME,
    CUSTOMERS,
    INCOME,
    OCCUPATION,
    TERRITORY_GROUP,
)
from salesmart.sources.warehouse import load_star_schema
from salesmart.star import REVENUE_AND_PROFIT, revenue_and_profit

_CUSTOMER = "customer_key"
# Bytes of stored sales data per cube task.
_SALES_PER_CUBE_TASK = 4 * 1024 * 1024


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pareto curve of revenue by customer.

    Each customer key gets a `sales_rank` (ties broken by key) and the cumulative revenue to that
    rank. Customers with negative net revenue rank last, so the curve can exceed 100% before them.
    """
    customers = (
        load_star_schema(spark, data_dir)
        .having(_CUSTOMER)
        .totals(_CUSTOMER)
        .select(
            _CUSTOMER,
            F.coalesce("total_sales", F.lit(0)).alias("total_sales"),
            F.lit(1).alias("n"),
        )
    )
    ranked = with_running_totals(
        customers, [], [F.desc("total_sales"), _CUSTOMER], ["n", "total_sales"]
    )
    return cast_decimals_to_double(
        ranked.select(
            _CUSTOMER,
            "total_sales",
            F.col("running_n").alias("sales_rank"),
            F.col("running_total_sales").alias("cumulative_sales"),
            percent("running_total_sales", "overall_total_sales").alias(
                "cumulative_pct"
            ),
        )
    )


def income_category_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's revenue share and lift by income level.

    `share_pct` is a category's share of revenue within an income level, and `overall_pct` is its
    share across all levels. `lift` is their ratio; a value above 1 indicates a preference. Sales
    with a null amount, category or income are excluded.
    """
    star = load_star_schema(spark, data_dir).having("sales_amount")
    keys_not_null = F.col(INCOME).isNotNull() & F.col(CATEGORY_NAME).isNotNull()
    segment_revenue = materialize(
        revenue_by_income_and_category(star).where(keys_not_null)
    )
    total_revenue = totals(segment_revenue, [], ["total_sales"]).scalar()
    overall_shares = totals(segment_revenue, [CATEGORY_NAME], ["total_sales"]).select(
        CATEGORY_NAME, percent("total_sales", total_revenue).alias("overall_pct")
    )
    share_pct = percent(
        "total_sales", F.sum("total_sales").over(Window.partitionBy(INCOME))
    )
    shares_by_income = segment_revenue.withColumn("share_pct", share_pct)
    return cast_decimals_to_double(
        lookup(
            shares_by_income, with_measured_size(overall_shares), CATEGORY_NAME
        ).select(
            *shares_by_income.columns,
            "overall_pct",
            ratio("share_pct", "overall_pct").alias("lift"),
        )
    )


def income_spend_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer and buyer counts and spend per customer for each income level.

    The mean and exact median include customers with no purchases. A customer key listed with two
    incomes is counted under both.
    """
    star = load_star_schema(spark, data_dir)
    customer_incomes = (
        star[CUSTOMERS].where(F.col(_CUSTOMER).isNotNull()).select(_CUSTOMER, INCOME)
    )
    buyers = star.totals(_CUSTOMER).withColumn("bought", F.lit(True))
    spend_distribution = (
        lookup(customer_incomes.distinct(), buyers, _CUSTOMER)
        .groupBy(INCOME, F.coalesce("total_sales", F.lit(0)).alias("spend"))
        .agg(F.count("*").alias("n"), F.count("bought").alias("n_buyers"))
    )
    spend = F.col("spend")
    return (
        with_running_totals(spend_distribution, [INCOME], ["spend"], ["n"])
        .groupBy(INCOME)
        .agg(
            F.sum("n").alias("n_customers"),
            F.sum("n_buyers").alias("n_buyers"),
            ratio(F.sum(spend * F.col("n")), F.sum("n")).alias("mean_spend"),
            F.avg(F.when(is_median_value("n"), spend))
            .cast("double")
            .alias("median_spend"),
        )
    )


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of revenue and distinct customers by territory group, occupation and category.

    `rolled_up` is the grouping ID: a bitmask of the columns a subtotal aggregates over, with values
    4, 2 and 1 respectively. A sale is counted once per matching customer dimension row.
    """
    star = load_star_schema(spark, data_dir)
    measures = {"n_rows": F.lit(1), "total_sales": F.col("sales_amount")}
    group_keys = [_CUSTOMER, TERRITORY_GROUP, CATEGORY_NAME]
    customer_totals = totals(star.sales_with(*group_keys), group_keys, measures)
    segment_cols = [TERRITORY_GROUP, OCCUPATION, CATEGORY_NAME]
    with_occupation = star.attach_customers(
        customer_totals, OCCUPATION, measures=list(measures)
    )
    n_tasks_by_size = estimated_bytes(star.sales) // _SALES_PER_CUBE_TASK
    n_tasks = max(n_tasks_by_size, spark.sparkContext.defaultParallelism)
    cube = cube_with_distinct_count(
        with_occupation, segment_cols, list(measures), _CUSTOMER, "n_customers", n_tasks
    )
    return cast_decimals_to_double(
        cube.select("rolled_up", *segment_cols, "n_rows", "n_customers", "total_sales")
    )


def customer_purchase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales into one profile row per customer for campaign targeting.

    Each row has distinct order and product counts, revenue, profit, first and last order
    timestamps, and `favourite_category`, the category with the highest revenue.
    """
    star = load_star_schema(spark, data_dir).having(_CUSTOMER)
    order_date = F.col("order_date")
    sales = star.sales.withColumns(
        {**revenue_and_profit(), "first_order": order_date, "last_order": order_date}
    )
    agg_exprs = [
        *(F.sum(measure).alias(measure) for measure in REVENUE_AND_PROFIT),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
    ]
    category_totals = (
        star.with_sales(sales)
        .sales_with(CATEGORY_NAME)
        .groupBy(_CUSTOMER, CATEGORY_NAME)
        .agg(F.count_distinct("product_key").alias("n_products"), *agg_exprs)
    )
    # Each product has one category, so distinct product counts can be summed across categories.
    profiles = category_totals.groupBy(_CUSTOMER).agg(
        F.sum("n_products").alias("n_products"),
        *agg_exprs,
        _top_category_by_revenue().alias("favourite_category"),
    )
    orders = star.sales.select(_CUSTOMER, "sales_order_number").distinct()
    order_counts = count_rows(orders, [_CUSTOMER], "n_orders")
    return cast_decimals_to_double(lookup(order_counts, profiles, _CUSTOMER, "inner"))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count category transitions between each customer's consecutive orders.

    Each order is assigned its highest-revenue category. Orders are sorted by timestamp, then order
    number. `share` is the fraction of all transitions with the same `from_category`.
    """
    star = load_star_schema(spark, data_dir).having(
        _CUSTOMER, "order_date", "sales_amount"
    )
    order_keys = [_CUSTOMER, "sales_order_number"]
    orders = (
        star.sales_with(CATEGORY_NAME, how="inner")
        .where(F.col(CATEGORY_NAME).isNotNull())
        .groupBy(*order_keys, CATEGORY_NAME)
        .agg(
            F.min("order_date").alias("placed"),
            F.sum("sales_amount").alias("total_sales"),
        )
        .groupBy(*order_keys)
        .agg(
            F.min("placed").alias("placed"),
            _top_category_by_revenue().alias("to_category"),
        )
    )
    transitions = with_lag(
        orders,
        [_CUSTOMER],
        ["placed", "sales_order_number"],
        "to_category",
        "from_category",
    )
    transition_counts = (
        transitions.where(F.col("from_category").isNotNull())
        .groupBy("from_category", "to_category")
        .agg(
            F.count("*").alias("n_transitions"),
            F.count_distinct(_CUSTOMER).alias("n_customers"),
        )
    )
    total_outgoing = F.sum("n_transitions").over(Window.partitionBy("from_category"))
    return transition_counts.withColumn("share", ratio("n_transitions", total_outgoing))


def _top_category_by_revenue() -> Column:
    """Aggregate category totals to the highest-revenue category, breaking ties by name."""
    category = F.col(CATEGORY_NAME)
    revenue = F.col("total_sales")
    return F.min_by(
        category,
        F.when(
            category.isNotNull() & revenue.isNotNull(), F.struct(-revenue, category)
        ),
    )
