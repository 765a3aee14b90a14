"""ML jobs: backtesting, next-purchase prediction, category suggestions and segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.ml.classifiers import random_forest
from salesmart.ml.examples import FEATURES, is_usable, select_usable_examples
from salesmart.ml.next_purchase import build_customer_histories, predict_next_category
from salesmart.ml.segments import with_segments
from salesmart.ml.training import TrainingSet
from salesmart.operators.aggregates import count_rows
from salesmart.operators.frames import (
    cast_decimals_to_double,
    cached,
    materialize,
    create_small_df,
)
from salesmart.operators.joins import lookup
from salesmart.schema import CATEGORY_NAME, CUSTOMERS, INCOME
from salesmart.session import map_concurrently
from salesmart.sources.files import short_lived_scratch
from salesmart.sources.warehouse import load_star_schema


def future_purchase_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the random forest category classifier on each year, training only on earlier years.

    `baseline_accuracy` is the accuracy of always predicting the most frequent training category.
    """
    year = F.col("calendar_year")
    examples = select_usable_examples(
        load_star_schema(spark, data_dir), "calendar_year"
    )
    examples = examples.select(year, "category", *FEATURES)

    @short_lived_scratch()
    def evaluate_year(test_year: int) -> tuple:
        training_set = TrainingSet(examples.where(year < test_year), cache=False)
        predictions = training_set.fit(random_forest()).score(
            examples.where(year == test_year)
        )
        prediction_cols = (
            F.lit(training_set.categories[0]),
            F.col("predicted_category"),
        )
        accuracies = [
            F.avg((F.col("category") == pred).cast("int")) for pred in prediction_cols
        ]
        return (
            test_year,
            training_set.size,
            *predictions.agg(F.count("*"), *accuracies).first(),
        )

    with cached(examples):
        years = sorted(row[0] for row in examples.select(year).distinct().collect())
        results = map_concurrently(spark, evaluate_year, years[1:])
    return create_small_df(
        spark,
        results,
        "calendar_year int, n_train bigint, n_test bigint, baseline_accuracy double, "
        "accuracy double",
    )


def next_purchase_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of each customer's last order using only data available before it."""
    histories = materialize(build_customer_histories(load_star_schema(spark, data_dir)))
    return predict_next_category(histories).select(
        "customer_key",
        "sales_order_number",
        "n_earlier_orders",
        "category",
        "predicted_category",
    )


def suggest_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the category that the random forest predicts most often for each product's sales.

    Use this to fill in missing categories and to flag products that may be miscategorized.
    """
    star = load_star_schema(spark, data_dir).where(is_usable())
    known_product_star = star.with_sales(
        star.sales_with("product_subcategory_key", how="inner")
    )
    sales = known_product_star.sales_with(CATEGORY_NAME).select(
        "product_key",
        F.col(CATEGORY_NAME).alias("category"),
        *(F.col(feature).cast("double") for feature in FEATURES),
    )
    with cached(sales):
        model = TrainingSet(sales.where(F.isnotnull("category")), cache=False).fit(
            random_forest()
        )
        group_keys = ["product_key", "category", "predicted_category"]
        vote_counts = materialize(count_rows(model.score(sales), group_keys, "n"))
    sort_key = F.struct(-F.col("n"), "predicted_category")
    return (
        vote_counts.groupBy("product_key", F.col("category").alias("current_category"))
        .agg(
            F.sum("n").alias("n_sales"),
            F.min_by("predicted_category", sort_key).alias("suggested_category"),
            F.max("n").alias("n_votes"),
        )
        .select(
            "product_key",
            "n_sales",
            "current_category",
            "suggested_category",
            "n_votes",
        )
    )


def customer_segments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cluster customers by income, order count and revenue for targeted marketing.

    Only customers with a non-null income and positive revenue are included; duplicate keys use
    their highest income. Order count and revenue are log-transformed so that a few very large
    customers do not dominate the scale.
    """
    star = load_star_schema(spark, data_dir).having("customer_key")
    incomes = star[CUSTOMERS].groupBy("customer_key").agg(F.max(INCOME).alias(INCOME))
    purchases = star.sales.groupBy("customer_key").agg(
        F.count_distinct("sales_order_number").alias("n_orders"),
        F.sum("sales_amount").alias("total_sales"),
    )
    customers = lookup(incomes, purchases, "customer_key", "inner").where(
        F.isnotnull(INCOME) & (F.col("total_sales") > 0)
    )
    feature_cols = [
        F.col(INCOME).cast("double"),
        F.log("n_orders"),
        F.log("total_sales"),
    ]
    return with_segments(
        materialize(cast_decimals_to_double(customers)), feature_cols, k
    )
