"""Tests for scoring delivered extracts and promoting models, including via the CLI."""

import shutil

import pytest
from pyspark.ml import PipelineModel

from salesmart.cli import main
from salesmart.ml import classifiers
from salesmart.ml.examples import split
from salesmart.ml.model import CategoryModel
from salesmart.ml.training import fit_classifier
from salesmart.plans.deployment import model_promotion, score_delivery
from salesmart.plans.features_sql import IS_USABLE
from salesmart.plans.loading_sql import CSV_SCAN
from salesmart.schema import SALES
from salesmart.sources.tables import SnapshotTable
from salesmart.sources.warehouse import load_star_schema

SCORED_LINES_SQL = f"""
SELECT file_id, line_number, english_product_category_name AS category,
       coalesce({IS_USABLE}, false) AS is_scored
FROM ({CSV_SCAN})
LEFT JOIN dim_product USING (product_key)
LEFT JOIN dim_product_subcategory USING (product_subcategory_key)
LEFT JOIN dim_product_category USING (product_category_key)
"""


def make_decision_stump():
    return classifiers.create_classifier("DecisionTreeClassifier", maxDepth=1)


def test_worse_challenger_is_not_promoted(spark, model_shop, tmp_path):
    result = model_promotion(
        spark, model_shop, str(tmp_path), classifier=make_decision_stump()
    ).toPandas()
    assert not result.promoted.any()
    assert result.served_category.equals(result.incumbent_category)
    accuracies = (
        result[["incumbent_category", "challenger_category"]]
        .eq(result.category, axis=0)
        .mean()
    )
    decision = SnapshotTable(spark, f"{tmp_path}/decision").read().first()
    assert decision[:3] == pytest.approx((len(result), *accuracies))
    assert decision.incumbent_accuracy >= 0.8


def test_better_challenger_is_promoted_atomically(
    spark, model_shop, tmp_path, monkeypatch
):
    model_path = f"{tmp_path}/model"
    fit_classifier(
        split(load_star_schema(spark, model_shop)).train, make_decision_stump()
    ).save(spark, model_path)
    command = [
        "run",
        "model_promotion",
        model_shop,
        "--model",
        model_path,
        "--output",
        str(tmp_path),
    ]
    command += [
        "--classifier",
        "GBTClassifier",
        "--param",
        "maxIter=1",
        "--param",
        "maxDepth=3",
    ]

    def save_then_fail(pipeline, path):
        pipeline.write().save(path)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(PipelineModel, "save", save_then_fail)
        main(command)
    assert (
        CategoryModel.load(spark, model_path).parameters["kind"]
        == "DecisionTreeClassifier"
    )

    main(command)
    assert CategoryModel.load(spark, model_path).parameters["maxIter"] == 1
    result = (
        SnapshotTable(spark, f"{tmp_path}/results/model_promotion").read().toPandas()
    )
    assert result.promoted.all()
    assert result.served_category.equals(result.challenger_category)
