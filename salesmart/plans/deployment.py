"""Model deployment jobs: batch scoring of deliveries and model promotion."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.measures import ratio
from salesmart.ml import classifiers
from salesmart.ml.examples import FEATURES, cached_split, split
from salesmart.ml.model import CategoryModel
from salesmart.ml.training import TrainingSet
from salesmart.ml.tuning import ForestGrid, tune_forest
from salesmart.operators.quarantine import OUTCOME_PARTITION_COLUMNS, accepted
from salesmart.plans.classification import SIZE_GRID
from salesmart.schema import CATEGORY_NAME, SALES
from salesmart.sources.delivery import open_delivery
from salesmart.sources.files import resolve_output_folder
from salesmart.sources.tables import CommitLog, SnapshotTable
from salesmart.sources.warehouse import load_star_schema


def score_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    grid: ForestGrid = SIZE_GRID,
) -> DataFrame:
    """Predict the category of every accepted sale in a delivery with a saved random forest.

    If `model_dir` is not set, a forest is first tuned on the warehouse sales and saved as
    `tuned_model`. Otherwise the warehouse sales are not read. Accepted and quarantined rows are
    written to `delivered_sales` and results to `predictions`, where `category` comes from the
    product catalogue.
    """
    star = load_star_schema(spark, data_dir)
    output_path = resolve_output_folder(spark, "score_delivery", output_dir)
    if model_dir is None:
        model_dir = f"{output_path}/tuned_model"
        with cached_split(star) as examples:
            training_set = TrainingSet(examples.train, cache=False)
            tune_forest(training_set, grid).model.save(spark, model_dir)
    model = CategoryModel.load(spark, model_dir)

    staging_table = SnapshotTable(spark, f"{output_path}/delivered_sales")
    accepted_sales = accepted(
        staging_table.replace(
            open_delivery(spark, data_dir).parse(SALES), OUTCOME_PARTITION_COLUMNS
        )
    )
    predictions = model.score(
        star.with_sales(accepted_sales).sales_with(CATEGORY_NAME)
    ).select(
        "file_id",
        "line_number",
        F.col(CATEGORY_NAME).alias("category"),
        "predicted_category",
        "probability",
        F.lit(model.parameters.get("numTrees")).cast("int").alias("num_trees"),
        F.lit(model.parameters.get("maxDepth")).cast("int").alias("max_depth"),
    )
    return SnapshotTable(spark, f"{output_path}/predictions").replace(predictions)


def model_promotion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    classifier: Estimator | None = None,
) -> DataFrame:
    """Promote a challenger model if its test accuracy is higher than the incumbent's.

    The incumbent is loaded from `model_dir`, or by default from `served_model`, which is
    initialised with a random forest of 100 shallow trees. The challenger defaults to boosted trees.
    If promoted, it is saved as the next version at the same path; earlier versions are retained.
    The `decision` table records both accuracies.

    Returns each test example with predictions from the incumbent, the challenger and the model
    served after the decision.
    """
    train, test = split(load_star_schema(spark, data_dir))
    output_path = resolve_output_folder(spark, "model_promotion", output_dir)
    served_model_dir = model_dir or f"{output_path}/served_model"
    with TrainingSet(train.select("category", *FEATURES)) as training_set:
        if model_dir is None and not CommitLog(spark, served_model_dir).exists():
            training_set.fit(classifiers.random_forest()).save(spark, served_model_dir)
        incumbent = CategoryModel.load(spark, served_model_dir)
        challenger = training_set.fit(classifier or classifiers.boosted_trees())

    predictions = _predict(
        challenger, _predict(incumbent, test, "incumbent"), "challenger"
    )
    snapshot = SnapshotTable(spark, f"{output_path}/contest").replace(predictions)
    decision = (
        SnapshotTable(spark, f"{output_path}/decision")
        .replace(_evaluate_challenger(snapshot))
        .first()
    )
    if decision.promoted:
        challenger.save(spark, served_model_dir)
    with_decision = snapshot.withColumn("promoted", F.lit(decision.promoted))
    return _predict(
        CategoryModel.load(spark, served_model_dir), with_decision, "served"
    ).drop(*FEATURES)


def _predict(model: CategoryModel, examples: DataFrame, role: str) -> DataFrame:
    scored = model.score(examples).drop("probability")
    return scored.withColumnRenamed("predicted_category", f"{role}_category")


def _evaluate_challenger(predictions: DataFrame) -> DataFrame:
    def count_correct(role: str) -> Column:
        return F.count_if(F.col(f"{role}_category") == F.col("category"))

    return predictions.agg(
        F.count("*").alias("n_test"),
        ratio(count_correct("incumbent"), F.count("*")).alias("incumbent_accuracy"),
        ratio(count_correct("challenger"), F.count("*")).alias("challenger_accuracy"),
        (count_correct("challenger") > count_correct("incumbent")).alias("promoted"),
    )
