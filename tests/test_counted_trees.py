"""Tests comparing tree models fitted on aggregated counts with MLlib fits on individual rows."""

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from salesmart.ml import classifiers, counted_trees, training
from salesmart.ml.counted_trees import bootstrap_counts
from salesmart.ml.model import CategoryModel
from salesmart.ml.training import fit_classifier
from salesmart.operators.frames import cached
from tests.compare import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def examples(spark):
    """Synthetic examples with noisy labels, varied amounts, a rare quantity and constant freight."""
    return spark.range(0, 3000, numPartitions=2).selectExpr(
        "string(if(id % 50 = 0, 2, int(id % 701 + pmod(hash(id), 200) > 450))) AS category",
        "double(if(id % 50 = 0, 50, 1 + id % 3)) AS order_quantity",
        "id % 701 / 4d AS sales_amount",
        "2d AS freight",
    )


def assert_counted_fit_matches_row_fit(
    examples, classifier, monkeypatch, model_dir
) -> None:
    row_model = fit_classifier(examples, classifier)
    monkeypatch.setattr(training, "MIN_ROWS_TO_COUNT", 0)
    fit_classifier(examples, classifier).save(examples.sparkSession, str(model_dir))
    count_model = CategoryModel.load(examples.sparkSession, str(model_dir))
    # Cover amounts on, between and above the split thresholds, as well as negative amounts.
    df = examples.union(
        examples.withColumn("sales_amount", F.col("sales_amount") - 0.125)
    )
    df = df.union(examples.withColumn("sales_amount", F.col("sales_amount") * 1.37))
    assert_same_rows(count_model.score(df), row_model.score(df))


def test_boosted_trees_fit_on_counts_matches_fit_on_rows(
    examples, monkeypatch, tmp_path
):
    row_counts = []

    def spy_fit(classifier, df, params=None):
        row_counts.append(df.count())
        return Estimator.fit(classifier, df, params)

    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    gbt = classifiers.boosted_trees(2, 3)
    assert_counted_fit_matches_row_fit(examples, gbt, monkeypatch, tmp_path)
    assert row_counts[0] == 3000 > 10 * row_counts[-1]


def test_single_tree_fit_on_counts_matches_fit_on_rows(examples, monkeypatch, tmp_path):
    tree = classifiers.random_forest(1, 6).setParams(
        bootstrap=False, minInstancesPerNode=45
    )
    assert_counted_fit_matches_row_fit(examples, tree, monkeypatch, tmp_path)


def test_bootstrap_samples_examples_not_aggregated_rows(spark):
    counts_df = spark.range(2, numPartitions=1).selectExpr(
        "1 + 399 * id AS n", "id - 1 AS lot"
    )
    bootstrap_df = counts_df.select(bootstrap_counts("n", "lot", 5000))
    samples = np.array(bootstrap_df.collect())[:, 0]
    assert samples.mean(axis=1) == pytest.approx([1, 400], rel=0.05)
    assert samples.var(axis=1) == pytest.approx([1, 400], rel=0.1)
    assert (np.array(bootstrap_df.collect())[:, 0] == samples).all()


def test_forest_fit_on_counts_has_distinct_trees_and_predicts_rare_category(
    examples, monkeypatch
):
    monkeypatch.setattr(training, "MIN_ROWS_TO_COUNT", 0)
    forest = fit_classifier(examples, classifiers.random_forest(4, 3))
    assert (
        len({tuple(tree.featureImportances) for tree in forest.classifier.trees}) == 4
    )
    rare_predictions = forest.score(examples.where("category = '2'")).collect()
    assert [row.predicted_category for row in rare_predictions] == ["2"] * 60


def test_forest_training_avoids_executor_local_cache(examples, monkeypatch):
    plans = []

    def spy_fit(forest, df, params=None):
        plans.append(get_physical_plan(df))
        return Estimator.fit(forest, df, params)

    monkeypatch.setattr(training, "MIN_ROWS_TO_COUNT", 0)
    monkeypatch.setattr(classifiers.RandomForest, "fit", spy_fit)
    from_files = fit_classifier(examples, classifiers.random_forest(2, 3))
    assert ["InMemoryTableScan" in plan for plan in plans] == [False, False]

    monkeypatch.setattr(counted_trees, "for_many_jobs", cached)
    from_cache = fit_classifier(examples, classifiers.random_forest(2, 3))
    assert_same_rows(from_files.score(examples), from_cache.score(examples))
