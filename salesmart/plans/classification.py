"""Classification jobs that predict a sale's product category from quantity, amount and freight.

All jobs use the same 80/20 train/test split of the usable sales.
"""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.measures import ratio
from salesmart.ml import classifiers, metrics
from salesmart.ml.comparison import (
    METRICS_SCHEMA,
    Comparison,
    evaluate,
    standard_classifiers,
)
from salesmart.ml.examples import FEATURES, cached_split, example_counts, split
from salesmart.ml.model import CategoryModel
from salesmart.ml.regression import log_loss, get_centred_weights
from salesmart.ml.training import TrainingSet, fit_classifier
from salesmart.ml.tuning import ForestGrid, Tuning, tune_forest
from salesmart.operators.frames import repartition_to_cores, create_small_df
from salesmart.schema import LINE_REVISION_KEY
from salesmart.sources.files import resolve_output_folder
from salesmart.sources.tables import SnapshotTable, TableSet
from salesmart.sources.warehouse import load_star_schema
from salesmart.star import StarSchema

SIZE_GRID = ForestGrid(num_trees=(50, 100, 150), max_depth=(5, 10, 15), n_folds=3)
FULL_GRID = ForestGrid(
    SIZE_GRID.num_trees, SIZE_GRID.max_depth, min_split=(2, 5, 10), n_folds=5
)
# A generous limit for a regression on three features; training stops once the loss converges.
CONVERGENCE_ITERATIONS = 2000


def predict_test_set(star: StarSchema, classifier: Estimator) -> DataFrame:
    """Train a classifier and return the prediction and probability for each test example."""
    train, test = split(star)
    return fit_classifier(train, classifier).score(test).drop(*FEATURES)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test set with a random forest of 100 shallow trees."""
    return predict_test_set(
        load_star_schema(spark, data_dir), classifiers.random_forest()
    )


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test set with logistic regression, the baseline for the tree models."""
    return predict_test_set(
        load_star_schema(spark, data_dir), classifiers.logistic_regression()
    )


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test set with naive Bayes, the cheapest model to train."""
    return predict_test_set(
        load_star_schema(spark, data_dir), classifiers.naive_bayes()
    )


def boosted_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the test set with boosted trees and write the `predictions` and `metrics` tables."""
    output_path = resolve_output_folder(spark, "boosted_trees", output_dir)
    predictions = predict_test_set(
        load_star_schema(spark, data_dir), classifiers.boosted_trees()
    )
    snapshot = SnapshotTable(spark, f"{output_path}/predictions").replace(
        predictions.drop("probability")
    )
    test_metrics = metrics.weighted_metrics(metrics.count_outcomes(snapshot))
    SnapshotTable(spark, f"{output_path}/metrics").replace(test_metrics)
    return snapshot


def _count_prediction_outcomes(
    spark: SparkSession, data_dir: str, classifier: Estimator | None
) -> DataFrame:
    star = load_star_schema(spark, data_dir)
    return metrics.count_outcomes(
        predict_test_set(star, classifier or classifiers.naive_bayes())
    )


def held_out_accuracy(
    spark: SparkSession, data_dir: str, classifier: Estimator | None = None
) -> DataFrame:
    """Compare a classifier's accuracy with the majority-class baseline of the test set."""
    n_test = F.sum("n_actual")
    return metrics.category_metrics(
        _count_prediction_outcomes(spark, data_dir, classifier)
    ).agg(
        F.coalesce(n_test, F.lit(0)).alias("n_test"),
        ratio(F.sum("n_correct"), n_test).alias("accuracy"),
        ratio(F.max("n_actual"), n_test).alias("majority_share"),
    )


def weighted_metrics(
    spark: SparkSession, data_dir: str, classifier: Estimator | None = None
) -> DataFrame:
    """Compute accuracy and weighted F1, precision and recall. Defaults to naive Bayes."""
    return metrics.weighted_metrics(
        _count_prediction_outcomes(spark, data_dir, classifier)
    )


def category_metrics(
    spark: SparkSession, data_dir: str, classifier: Estimator | None = None
) -> DataFrame:
    """Train a classifier and return its test metrics per category."""
    return metrics.category_metrics(
        _count_prediction_outcomes(spark, data_dir, classifier)
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, classifier: Estimator | None = None
) -> DataFrame:
    """Return a classifier's dense confusion matrix, suitable for a heat map."""
    return metrics.confusion_matrix(
        _count_prediction_outcomes(spark, data_dir, classifier)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's feature importances for quantity, amount and freight.

    Importance is the decrease in Gini impurity, normalised to sum to 1.
    """
    forest = fit_classifier(
        split(load_star_schema(spark, data_dir)).train, classifiers.random_forest()
    )
    return metrics.feature_importances(spark, forest)


def logistic_regression_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-category weights of a converged logistic regression on unscaled features.

    Each weight is zero-centred across the categories. `log_loss` is the mean loss over the training
    examples.
    """
    train = split(load_star_schema(spark, data_dir)).train
    with TrainingSet(train.select("category", *FEATURES)) as training_set:
        if len(training_set.categories) == 1:
            weights, loss = [[0.0] * (1 + len(FEATURES))], 0.0
        else:
            model = training_set.fit(
                classifiers.logistic_regression(CONVERGENCE_ITERATIONS)
            ).classifier
            weights, loss = get_centred_weights(model).tolist(), log_loss(
                model, training_set.examples, FEATURES
            )
    return create_small_df(
        spark,
        [
            (*category_count, *row, loss)
            for category_count, row in zip(training_set.counts.items(), weights)
        ],
        "category string, n_train bigint, intercept double, w_quantity double, w_sales double, "
        "w_freight double, log_loss double",
    )


def model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare random forest, logistic regression and naive Bayes on the same test set.

    Saves `best_model` and writes the `build_comparison_tables` output to the `model_comparison`
    table set.
    """
    star = load_star_schema(spark, data_dir)
    output_path = resolve_output_folder(spark, "model_comparison", output_dir)
    train, test = split(star)
    with TrainingSet(train.select("category", *FEATURES)) as training_set:
        tables = build_comparison_tables(
            star, training_set, test, f"{output_path}/best_model"
        )
    return TableSet(spark, f"{output_path}/model_comparison").replace(tables)["metrics"]


def build_comparison_tables(
    star: StarSchema, training_set: TrainingSet, test: DataFrame, model_dir: str
) -> dict[str, DataFrame]:
    """Compare the classifiers and save the best model.

    Returns `metrics` for all models, the best model's `confusion_matrix`, the random forest's
    `feature_importances`, and `example_counts`, which reports the number of unusable sales.
    """
    comparison = Comparison(standard_classifiers(), training_set, test)
    comparison.best.model.save(training_set.spark, model_dir)
    forest = comparison.evaluations["random_forest"].model
    return {
        "metrics": comparison.table(),
        "confusion_matrix": metrics.confusion_matrix(comparison.best.outcomes),
        "feature_importances": metrics.feature_importances(training_set.spark, forest),
        "example_counts": example_counts(star),
    }


def cross_validate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: ForestGrid = SIZE_GRID,
) -> DataFrame:
    """Tune tree count and depth with 3-fold cross-validation and save the refitted `tuned_model`.

    Returns one row per candidate. Each is trained on at most `grid.max_search_rows` examples, and
    its `mean_accuracy` is averaged over folds covering all `n_train` examples. The best candidate
    is refitted on the full training set. The test set is not used.
    """
    output_path = resolve_output_folder(spark, "cross_validate", output_dir)
    return grid_search(spark, data_dir, output_path, grid).drop("min_split")


def grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: ForestGrid = FULL_GRID,
) -> DataFrame:
    """Extend `cross_validate` to five folds and also tune the minimum node size for a split."""
    with cached_split(load_star_schema(spark, data_dir)) as examples:
        training_set = TrainingSet(examples.train, cache=False)
        tuning = tune_forest(training_set, grid)
    tuning.model.save(
        spark, f"{resolve_output_folder(spark, 'grid_search', output_dir)}/tuned_model"
    )
    return _build_candidate_table(training_set, tuning)


def tuned_model_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: ForestGrid = SIZE_GRID,
) -> DataFrame:
    """Evaluate the tuned random forest on a test set held out from both tuning and training.

    Saves `tuned_model` and writes the `build_tuning_tables` output to the `tuning` table set.
    """
    output_path = resolve_output_folder(spark, "tuned_model_metrics", output_dir)
    with cached_split(load_star_schema(spark, data_dir)) as (train, test):
        training_set = TrainingSet(train, cache=False)
        tables = build_tuning_tables(
            training_set, test, grid, f"{output_path}/tuned_model"
        )
    return TableSet(spark, f"{output_path}/tuning").replace(tables)["metrics"]


def build_tuning_tables(
    training_set: TrainingSet, test: DataFrame, grid: ForestGrid, model_dir: str
) -> dict[str, DataFrame]:
    """Tune and save the random forest. Return its test `metrics` and the scored `candidates`."""
    tuning = tune_forest(training_set, grid)
    tuning.model.save(training_set.spark, model_dir)
    test_metrics = evaluate(tuning.model, test).figures
    return {
        "candidates": _build_candidate_table(training_set, tuning),
        "metrics": create_small_df(
            training_set.spark,
            [
                (
                    tuning.best.num_trees,
                    tuning.best.max_depth,
                    training_set.size,
                    *test_metrics,
                )
            ],
            f"num_trees int, max_depth int, n_train bigint, {METRICS_SCHEMA}",
        ),
    }


def _build_candidate_table(training_set: TrainingSet, tuning: Tuning) -> DataFrame:
    return create_small_df(
        training_set.spark,
        [
            (*candidate, training_set.size, accuracy, candidate == tuning.best)
            for candidate, accuracy in tuning.scores.items()
        ],
        "num_trees int, max_depth int, min_split int, n_train bigint, mean_accuracy double, "
        "is_best boolean",
    )


def batch_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the category of every sale with a saved model and write the `predictions` table.

    If `model_dir` is not set, a naive Bayes model is first trained and saved as `model`.
    """
    star = load_star_schema(spark, data_dir)
    output_path = resolve_output_folder(spark, "batch_score", output_dir)
    model = CategoryModel.load(
        spark, model_dir or train_and_save_naive_bayes(star, f"{output_path}/model")
    )
    scored = model.score(
        repartition_to_cores(star.sales).select(*LINE_REVISION_KEY, *model.features)
    )
    predictions_table = SnapshotTable(spark, f"{output_path}/predictions")
    return predictions_table.replace(
        scored.select(*LINE_REVISION_KEY, "predicted_category")
    )


def train_and_save_naive_bayes(star: StarSchema, path: str) -> str:
    """Fit naive Bayes on the training set, save the model to `path`, and return that path."""
    fit_classifier(split(star).train, classifiers.naive_bayes()).save(
        star.sales.sparkSession, path
    )
    return path
