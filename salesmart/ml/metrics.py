"""Classification metrics, all derived from a single count aggregation over the predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.measures import ratio
from salesmart.ml.model import CategoryModel
from salesmart.operators.aggregates import count_rows, totals
from salesmart.operators.frames import create_small_df

_ACTUAL = "actual_category"
_PREDICTED = "predicted_category"


def count_outcomes(predictions_df: DataFrame) -> DataFrame:
    """Return the row count `n` for each observed pair of actual `category` and prediction."""
    return count_rows(
        predictions_df, [F.col("category").alias(_ACTUAL), _PREDICTED], "n"
    )


def confusion_matrix(outcomes_df: DataFrame) -> DataFrame:
    """Expand outcome counts to all pairs of actual or predicted categories, filling gaps with 0."""
    summary_df = outcomes_df.agg(
        F.array_union(F.collect_set(_ACTUAL), F.collect_set(_PREDICTED)).alias(
            "categories"
        ),
        F.map_from_entries(
            F.collect_list(F.struct(F.array(_ACTUAL, _PREDICTED), "n"))
        ).alias("n"),
    )
    pair_count = F.try_element_at("n", F.array(_ACTUAL, _PREDICTED))
    return (
        summary_df.withColumn(_ACTUAL, F.explode("categories"))
        .withColumn(_PREDICTED, F.explode("categories"))
        .select(_ACTUAL, _PREDICTED, F.coalesce(pair_count, F.lit(0)).alias("n"))
    )


def category_metrics(outcomes_df: DataFrame) -> DataFrame:
    """Return actual, predicted and correct counts, precision, recall and F1 for each category.

    Undefined metrics are reported as 0.
    """

    def count_when(condition: Column) -> Column:
        return F.when(condition, F.col("n")).otherwise(0)

    def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(ratio(numerator, denominator), F.lit(0.0))

    is_actual, is_predicted = (
        F.col(name) == F.col("category") for name in (_ACTUAL, _PREDICTED)
    )
    category = F.explode(F.array_distinct(F.array(_ACTUAL, _PREDICTED)))
    counts = {
        "n_actual": count_when(is_actual),
        "n_predicted": count_when(is_predicted),
        "n_correct": count_when(is_actual & is_predicted),
    }
    n_actual, n_predicted, n_correct = map(F.col, counts)
    return totals(
        outcomes_df.withColumn("category", category), ["category"], counts
    ).withColumns(
        {
            "precision": ratio_or_zero(n_correct, n_predicted),
            "recall": ratio_or_zero(n_correct, n_actual),
            "f1": ratio_or_zero(2 * n_correct, n_actual + n_predicted),
        }
    )


def weighted_metrics(outcomes_df: DataFrame) -> DataFrame:
    """Return a single row with accuracy and support-weighted F1, precision and recall."""
    n_test = F.sum("n_actual")
    accuracy = ratio(F.sum("n_correct"), n_test)

    def weighted_average(metric: str) -> Column:
        return ratio(F.sum(F.col(metric) * F.col("n_actual")), n_test)

    return category_metrics(outcomes_df).agg(
        F.coalesce(n_test, F.lit(0)).alias("n_test"),
        accuracy.alias("accuracy"),
        weighted_average("f1").alias("f1"),
        weighted_average("precision").alias("weighted_precision"),
        # Support-weighted recall equals accuracy because each weight cancels the denominator.
        accuracy.alias("weighted_recall"),
    )


def feature_importances(spark: SparkSession, model: CategoryModel) -> DataFrame:
    """Rank the features of a tree model by normalized impurity-based importance."""
    importances = dict(
        zip(model.features, model.classifier.featureImportances.toArray().tolist())
    )
    ranked = sorted(importances, key=lambda feature: (-importances[feature], feature))
    return create_small_df(
        spark,
        [
            (feature, importances[feature], rank)
            for rank, feature in enumerate(ranked, start=1)
        ],
        "feature string, importance double, importance_rank int",
    )
