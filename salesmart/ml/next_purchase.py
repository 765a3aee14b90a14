"""Predict the category of a customer's next order from their order history.

A history holds order counts per category, so it stays small even for the guest customer. Training
examples come only from histories, using leave-one-out: each earlier order is held out in turn and
predicted from the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.ml.examples import category_counts, label, build_assembler
from salesmart.operators.aggregates import totals
from salesmart.operators.frames import materialize
from salesmart.operators.joins import lookup
from salesmart.schema import CATEGORY_NAME, CUSTOMERS, INCOME, OCCUPATION
from salesmart.star import StarSchema

# Occupations are free text, so feature hashing is used to avoid building a vocabulary.
OCCUPATION_SLOTS = 64
PENALTY = 0.01
TOLERANCE = 1e-4

_CUSTOMER = "customer_key"
_ORDER = "sales_order_number"


def build_customer_histories(star: StarSchema) -> DataFrame:
    """Return one row per customer with at least two orders.

    Each row has the latest order and its `category` (taken from its first line), `n_earlier_orders`,
    a `history` map of earlier order counts by category, and the customer's income and occupation.
    """
    sales_df = star.having(_CUSTOMER, "order_date").sales_with(
        CATEGORY_NAME, how="inner"
    )
    line_sort_key = F.struct(
        "sales_order_line_number", -F.col("revision_number").cast("bigint")
    )
    orders_df = (
        sales_df.where(F.isnotnull(CATEGORY_NAME))
        .groupBy(_CUSTOMER, _ORDER)
        .agg(
            F.min("order_date").alias("placed"),
            F.min_by(CATEGORY_NAME, line_sort_key).alias("category"),
        )
    )
    histories_df = (
        orders_df.groupBy(_CUSTOMER, "category")
        .agg(
            F.count("*").alias("n"),
            F.max(F.struct("placed", _ORDER, "category")).alias("last"),
        )
        .groupBy(_CUSTOMER)
        .agg(
            F.max("last").alias("last"),
            (F.sum("n") - 1).alias("n_earlier_orders"),
            F.map_from_entries(F.collect_list(F.struct("category", "n"))).alias(
                "history"
            ),
        )
        .where(F.col("n_earlier_orders") > 0)
        .select(
            _CUSTOMER, f"last.{_ORDER}", "n_earlier_orders", "last.category", "history"
        )
        .withColumn("history", _leave_one_out_history())
    )
    demographics_df = (
        star[CUSTOMERS]
        .groupBy(_CUSTOMER)
        .agg(
            F.max(INCOME).alias(INCOME),
            F.max(F.lower(F.trim(OCCUPATION))).alias(OCCUPATION),
        )
    )
    return lookup(histories_df, demographics_df, _CUSTOMER)


def predict_next_category(histories_df: DataFrame) -> DataFrame:
    """Add `predicted_category` to customer histories. Their last orders are never looked at."""
    # Holding out any of a customer's orders in the same category yields the same example. Weight
    # the examples so that all customers contribute equally, since each gets one prediction.
    examples_df = (
        histories_df.drop(_ORDER, "category")
        .select("*", F.explode("history").alias("category", "n"))
        .where(F.col("n") > 0)
        .withColumn("weight", F.col("n") / F.col("n_earlier_orders"))
        .withColumn("history", _leave_one_out_history())
    )
    categories = list(category_counts(examples_df))
    if not categories:
        return histories_df.withColumn("predicted_category", F.lit(None).cast("string"))

    # Merge duplicate examples: many customers share features, and training makes many passes.
    features_df = _with_numeric_features(examples_df, categories)
    train_df = totals(features_df, ["numbers", OCCUPATION, "category"], ["weight"])
    classifier = LogisticRegression(
        family="multinomial", regParam=PENALTY, tol=TOLERANCE, weightCol="weight"
    )
    model = classifier.fit(
        _assemble_features(materialize(train_df)).select("*", label(categories))
    )
    predicted_category = F.get(F.lit(categories), F.col("prediction").cast("int"))
    return model.transform(
        _assemble_features(_with_numeric_features(histories_df, categories))
    ).select(*histories_df.columns, predicted_category.alias("predicted_category"))


def _leave_one_out_history() -> Column:
    """Return `history` with the count for the row's `category` decremented by one."""
    category = F.col("category")
    return F.transform_values(
        "history", lambda name, n: n - (name == category).cast("int")
    )


def _with_numeric_features(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Add a `numbers` array of log order counts per category, a has-income flag and log income."""
    counts = [
        F.coalesce(F.try_element_at("history", F.lit(name)), F.lit(0))
        for name in categories
    ]
    has_income = F.coalesce(F.col(INCOME) > 0, F.lit(False))
    log_income = F.when(has_income, F.round(F.log(INCOME), 1)).otherwise(0.0)
    numeric_features = F.array(
        *map(F.log1p, counts), has_income.cast("double"), log_income
    )
    return df.withColumn("numbers", numeric_features)


def _assemble_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=[OCCUPATION],
        outputCol="occupation_slots",
        numFeatures=OCCUPATION_SLOTS,
    )
    hashed_df = hasher.transform(df.withColumn("numbers", array_to_vector("numbers")))
    return build_assembler(["numbers", "occupation_slots"]).transform(hashed_df)
