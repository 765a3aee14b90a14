"""Tests for random forest hyperparameter search against fitting each candidate separately."""

import numpy as np
import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)

from salesmart.ml import classifiers
from salesmart.ml.examples import fold_number, split
from salesmart.ml.model import CategoryModel
from salesmart.ml.training import TrainingSet
from salesmart.plans import classification
from salesmart.sources.warehouse import load_star_schema
from tests.compare import assert_same_rows


def test_search_sample_is_bounded_and_deterministic(spark, awkward_shop):
    train_df = split(load_star_schema(spark, awkward_shop)).train
    original, repartitioned = (
        TrainingSet(df, cache=False) for df in (train_df, train_df.repartition(5))
    )
    assert_same_rows(original.sample(50), repartitioned.sample(50))
    assert (original.sample(50).count(), original.sample(None).count()) == (
        50,
        original.size,
    )


@pytest.mark.parametrize(
    ("job", "n_candidates", "n_fits"),
    [(classification.cross_validate, 9, 28), (classification.grid_search, 27, 136)],
)
def test_search_scores_all_candidates_and_refits_best(
    spark, model_shop, tmp_path, monkeypatch, job, n_candidates, n_fits
):
    fit_calls = []

    def spy_fit(estimator, df):
        fit_calls.append(estimator)
        return RandomForestClassifier.fit(estimator, df)

    monkeypatch.setattr(classifiers.RandomForest, "fit", spy_fit)
    rows = sorted(job(spark, model_shop, str(tmp_path)).collect())
    assert (len(rows), len(fit_calls)) == (n_candidates, n_fits)
    assert len({row.mean_accuracy for row in rows}) > 1
    assert min(row.mean_accuracy for row in rows) >= 0.8
    best = max(rows, key=lambda row: row.mean_accuracy)
    assert [row for row in rows if row.is_best] == [best]

    forest = CategoryModel.load(spark, f"{tmp_path}/tuned_model").classifier
    assert (forest.getNumTrees, forest.getMaxDepth()) == (
        best.num_trees,
        best.max_depth,
    )


def test_tuned_model_is_evaluated_on_holdout_set_and_saved(spark, model_shop, tmp_path):
    metrics = classification.tuned_model_metrics(
        spark, model_shop, str(tmp_path)
    ).first()
    saved_model = CategoryModel.load(spark, f"{tmp_path}/tuned_model")
    assert (
        saved_model.parameters["numTrees"],
        saved_model.parameters["maxDepth"],
    ) == metrics[:2]

    train_df, test_df = split(load_star_schema(spark, model_shop))
    predictions = saved_model.score(test_df).toPandas()
    assert (metrics.n_train, metrics.n_test) == (train_df.count(), len(predictions))
    is_correct = predictions.category == predictions.predicted_category
    assert metrics.accuracy == pytest.approx(is_correct.mean())
    assert metrics.weighted_recall == metrics.accuracy >= 0.8
