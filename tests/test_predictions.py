"""Test prediction jobs: exact columns against SQL, and model output against quality thresholds."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.ml.segments import with_segments
from salesmart.operators.frames import create_small_df
from salesmart.plans import predictions
from salesmart.plans.features_sql import IS_USABLE, USABLE_EXAMPLES
from salesmart.plans.wide_tables_sql import SALES_WITH_HIERARCHY
from salesmart.schema import DATES
from tests.compare import assert_matches_sql, to_sorted_rows
from tests.made_up import sale, write_test_warehouse

LAST_ORDERS_SQL = f"""
SELECT customer_key, sales_order_number,
       count(*) OVER (PARTITION BY customer_key) - 1 AS n_earlier_orders,
       first(english_product_category_name ORDER BY sales_order_line_number, revision_number DESC)
           AS category
FROM ({SALES_WITH_HIERARCHY})
WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
  AND english_product_category_name IS NOT NULL
GROUP BY customer_key, sales_order_number
QUALIFY n_earlier_orders > 0
    AND row_number() OVER (PARTITION BY customer_key
                           ORDER BY min(order_date) DESC, sales_order_number DESC) = 1
"""


def test_backtest_meets_accuracy_threshold_in_every_test_year(spark, model_shop):
    result = predictions.future_purchase_backtest(spark, model_shop)
    expected_sql = f"""
        WITH dated AS (FROM ({USABLE_EXAMPLES}) JOIN dim_date ON order_date_key = date_key),
        earlier AS (
            SELECT later.calendar_year, count(*) AS n_train, mode(category) AS commonest
            FROM (SELECT DISTINCT calendar_year FROM dated) later
            JOIN dated ON dated.calendar_year < later.calendar_year
            GROUP BY ALL
        )
        SELECT calendar_year, n_train, count(*) AS n_test,
               avg((category = commonest)::INTEGER) AS baseline_accuracy
        FROM dated JOIN earlier USING (calendar_year)
        GROUP BY ALL
    """
    assert_matches_sql(result.drop("accuracy"), expected_sql, model_shop)
    assert min(row.accuracy for row in result.collect()) >= 0.75


def test_backtest_does_not_leak_future_categories(spark, tmp_path):
    date_rows = [
        (year * 10000 + 101, date(year, 1, 1), year, 1, 1) for year in (2020, 2022)
    ]
    future_sales = [
        sale(n, product_key=3, sales_amount=1, order_date_key=20220101)
        for n in range(10, 40)
    ]
    warehouse = write_test_warehouse(
        tmp_path, [*map(sale, range(10)), *future_sales], {DATES: date_rows}
    )
    assert predictions.future_purchase_backtest(spark, warehouse).collect() == [
        (2022, 10, 30, 0, 0)
    ]


def test_next_purchase_meets_accuracy_threshold(spark, model_shop):
    result = predictions.next_purchase_category(spark, model_shop)
    assert_matches_sql(result.drop("predicted_category"), LAST_ORDERS_SQL, model_shop)
    assert (
        np.mean([row.category == row.predicted_category for row in result.collect()])
        >= 0.55
    )


def test_next_purchase_covers_all_repeat_customers_on_edge_cases(spark, awkward_shop):
    result = predictions.next_purchase_category(spark, awkward_shop)
    predicted_df = result.where(F.isnotnull("predicted_category")).drop(
        "predicted_category"
    )
    assert_matches_sql(predicted_df, LAST_ORDERS_SQL, awkward_shop)


def test_last_orders_are_excluded_from_training(spark, tmp_path):
    sales = []
    for customer_key in range(20):
        sales.append(sale(100 + customer_key, customer_key=customer_key))
        last_order = {"product_key": 3, "order_date": datetime(2021, 1, 1)}
        sales.append(sale(customer_key, customer_key=customer_key, **last_order))
    result = predictions.next_purchase_category(
        spark, write_test_warehouse(tmp_path, sales)
    )
    assert (
        to_sorted_rows(result.select("category", "predicted_category"))
        == [("Apparel", "Cycles")] * 20
    )


def test_next_purchase_is_empty_without_repeat_customers(spark, tmp_path):
    assert (
        predictions.next_purchase_category(
            spark, write_test_warehouse(tmp_path, [sale(1)])
        ).count()
        == 0
    )


def test_suggestions_mostly_match_known_categories_and_fill_missing_ones(
    spark, model_shop
):
    result = predictions.suggest_product_categories(spark, model_shop)
    expected_sql = f"""
        SELECT product_key, count(*) AS n_sales, english_product_category_name AS current_category
        FROM ({SALES_WITH_HIERARCHY}) SEMI JOIN dim_product USING (product_key)
        WHERE {IS_USABLE}
        GROUP BY ALL
    """
    assert_matches_sql(
        result.drop("suggested_category", "n_votes"), expected_sql, model_shop
    )
    products = result.toPandas()
    assert products.suggested_category.notna().all()
    assert products.n_votes.between(1, products.n_sales).all()
    labeled = products.dropna()
    assert (labeled.current_category == labeled.suggested_category).mean() >= 0.75


def test_segments_converge_to_compact_clusters(spark, model_shop):
    result = predictions.customer_segments(spark, model_shop)
    expected_sql = """
        SELECT customer_key, yearly_income, count(DISTINCT sales_order_number) AS n_orders,
               sum(sales_amount)::DOUBLE AS total_sales
        FROM fact_internet_sales
        JOIN (SELECT customer_key, max(yearly_income) AS yearly_income
              FROM dim_customer GROUP BY ALL) USING (customer_key)
        WHERE yearly_income IS NOT NULL
        GROUP BY ALL
        HAVING total_sales > 0
    """
    assert_matches_sql(result.drop("segment"), expected_sql, model_shop)

    customers = result.toPandas()
    assert set(customers.segment) == set(range(5))
    log_purchases = np.log(customers[["n_orders", "total_sales"]])
    points = np.column_stack([customers.yearly_income, log_purchases])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[customers.segment == k].mean(axis=0) for k in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.98
    assert ((points - centroids[customers.segment]) ** 2).sum() <= 0.45 * (
        points**2
    ).sum()


@pytest.mark.parametrize(
    "values",
    [[0] * 3000 + [1, 2, 3, 1000], [1, 1, 2], [7], []],
    ids=["rare", "two", "one", "none"],
)
def test_up_to_k_distinct_points_get_separate_segments(spark, values):
    df = create_small_df(
        spark, [(value, 0.1) for value in values], "x int, constant double"
    )
    segments = with_segments(df, [F.col("x"), F.col("constant")], 5).collect()
    assert len(segments) == len(values)
    assert len({row.segment for row in segments}) == len(set(values))
