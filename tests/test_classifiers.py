"""Tests for training, scoring and evaluating the category classifiers."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    NaiveBayes,
    OneVsRest,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from salesmart.ml import classifiers, metrics, regression
from salesmart.ml.examples import (
    FEATURES,
    fold_number,
    split,
    select_usable_examples,
    build_assembler,
)
from salesmart.ml.model import CategoryModel
from salesmart.ml.training import TrainingSet, fit_classifier
from salesmart.operators.frames import create_small_df
from salesmart.plans import classification
from salesmart.plans.features_sql import USABLE_EXAMPLES
from salesmart.schema import LINE_REVISION_KEY, ORDER_LINE_KEY
from salesmart.sources.tables import SnapshotTable, TableSet
from salesmart.sources.warehouse import load_star_schema
from tests.compare import assert_same_rows, get_physical_plan, to_sorted_rows, run_sql
from tests.made_up import sale, write_test_warehouse


@pytest.fixture(scope="module")
def examples(model_shop) -> pd.DataFrame:
    return run_sql(USABLE_EXAMPLES, model_shop).to_pandas()


@pytest.fixture(scope="module")
def training(spark, model_shop) -> TrainingSet:
    return TrainingSet(split(load_star_schema(spark, model_shop)).train)


def assert_good_predictions(predictions: pd.DataFrame, examples: pd.DataFrame) -> float:
    """Assert one prediction per test example, consistent per feature vector, and accuracy >= 0.8."""
    cols = [*LINE_REVISION_KEY, "category"]
    held_out = examples[examples.held_out]
    assert sorted(predictions[cols].values.tolist()) == sorted(
        held_out[cols].values.tolist()
    )
    with_features = predictions.merge(held_out, on=cols)
    assert (
        with_features.groupby(list(FEATURES)).predicted_category.nunique().eq(1).all()
    )
    accuracy = (predictions.category == predictions.predicted_category).mean()
    assert accuracy >= 0.8
    return accuracy


@pytest.mark.parametrize(
    "job", [classification.random_forest, classification.logistic_regression]
)
def test_holdout_predictions_meet_accuracy_threshold(spark, model_shop, examples, job):
    predictions = job(spark, model_shop).toPandas()
    assert_good_predictions(predictions, examples)
    assert predictions.probability.between(1 / examples.category.nunique(), 1).all()


def test_boosted_trees_report_accuracy(spark, model_shop, examples, tmp_path):
    predictions = classification.boosted_trees(
        spark, model_shop, str(tmp_path)
    ).toPandas()
    reported = SnapshotTable(spark, f"{tmp_path}/metrics").read().first()
    assert reported.accuracy == pytest.approx(
        assert_good_predictions(predictions, examples)
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: DecisionTreeClassifier(seed=1),
        lambda: OneVsRest(classifier=LinearSVC(maxIter=20)),
    ],
    ids=["with probabilities", "without"],
)
def test_any_classifier_can_be_evaluated(spark, model_shop, make):
    metrics_df = classification.category_metrics(spark, model_shop, make())
    assert metrics_df.agg(F.sum("n_correct") / F.sum("n_actual")).first()[0] >= 0.8


def test_split_groups_by_order_line_and_ignores_row_order(spark, awkward_shop):
    star = load_star_schema(spark, awkward_shop)
    train, test = split(star)
    assert_same_rows(train.union(test), select_usable_examples(star))
    assert train.join(test, list(ORDER_LINE_KEY)).count() == 0
    assert_same_rows(split(star.with_sales(star.sales.repartition(5))).test, test)


def test_fold_sizes_are_balanced(spark, shop):
    train = split(load_star_schema(spark, shop)).train
    sizes = [n for _, n in train.groupBy(fold_number(5)).count().collect()]
    assert sizes == pytest.approx([sum(sizes) / 5] * 5, rel=0.05)


def make_synthetic_examples(
    spark, n_rows: int, category: str, quantity: str = "1", amount: str = "100"
):
    return spark.range(n_rows).selectExpr(
        f"string({category}) AS category",
        f"double({quantity}) AS order_quantity",
        f"double({amount}) AS sales_amount",
        "2d AS freight",
    )


def test_forest_predicts_category_from_rare_bulk_quantity(spark):
    df = make_synthetic_examples(
        spark, 10_000, "id % 50 = 0", quantity="if(id % 50 = 0, 50, 1)"
    )
    forest = fit_classifier(df, classifiers.random_forest())
    assert forest.score(df).where("category != predicted_category").isEmpty()
    assert metrics.feature_importances(spark, forest).first()[:2] == (
        "order_quantity",
        1,
    )


def test_forest_has_high_confidence_on_fixed_prices(spark):
    df = make_synthetic_examples(spark, 12_000, "id % 6 div 2", amount="10 + id % 6")
    df = df.withColumn("freight", F.col("sales_amount") / 40)
    predictions = fit_classifier(df, classifiers.random_forest()).score(df)
    assert predictions.agg(F.avg("probability")).first()[0] > 0.95


def test_tree_parameters_match_mllib_semantics(spark):
    df = make_synthetic_examples(spark, 600, "id % 6 div 2", amount="10 + id % 6")
    df = df.union(make_synthetic_examples(spark, 3, "'too rare'", amount="99"))
    tree = DecisionTreeClassifier(minInstancesPerNode=5, seed=1)
    with TrainingSet(df) as training:
        vectors = build_assembler(FEATURES).transform(training.examples)
        baseline = (
            tree.fit(vectors)
            .transform(vectors)
            .select("sales_amount", "prediction")
            .distinct()
        )
        expected = [
            (price, training.categories[int(label)])
            for price, label in to_sorted_rows(baseline)
        ]
        actual = (
            training.fit(tree).score(df).select("sales_amount", "predicted_category")
        )
    assert to_sorted_rows(actual.distinct()) == expected
    assert [category for _, category in expected] == list("0011222")


def test_training_set_unpersists_examples_on_exit(spark):
    df = make_synthetic_examples(spark, 10, "id % 2")
    with TrainingSet(df):
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_naive_bayes_fit_on_means_matches_fit_on_rows(training):
    from_means = training.fit(classifiers.naive_bayes()).classifier
    from_rows = NaiveBayes().fit(build_assembler(FEATURES).transform(training.examples))
    assert from_means.pi.toArray() == pytest.approx(from_rows.pi.toArray())
    assert from_means.theta.toArray() == pytest.approx(from_rows.theta.toArray())


@pytest.mark.parametrize(
    "make",
    [lambda: classifiers.random_forest(5), lambda: classifiers.boosted_trees(2, 2)],
    ids=["forest", "boosted"],
)
def test_reloaded_tree_model_matches_fitted_model(
    spark, training, awkward_shop, tmp_path, make
):
    sales = load_star_schema(spark, awkward_shop).sales
    model = training.fit(make())
    model.save(spark, str(tmp_path))
    scored = CategoryModel.load(spark, str(tmp_path)).score(sales).toArrow()

    assert "EvalPython" not in get_physical_plan(model.score(sales))
    assert_same_rows(scored, model.score(sales))
    assert len(scored) == sales.count()
    for row in scored.to_pylist():
        is_usable = all(
            row[feature] is not None and row[feature] >= 0 for feature in FEATURES
        )
        assert (row["predicted_category"] is not None) == is_usable


def test_scoring_requires_only_saved_model(spark, model_shop, tmp_path):
    model_path = classification.train_and_save_naive_bayes(
        load_star_schema(spark, model_shop), f"{tmp_path}/model"
    )
    input_dir = write_test_warehouse(
        tmp_path / "in", [sale(1, product_key=None, sales_amount=10**13)]
    )
    (row,) = classification.batch_score(
        spark, input_dir, str(tmp_path), model_path
    ).collect()
    assert row.predicted_category in CategoryModel.load(spark, model_path).categories
    assert SnapshotTable(spark, f"{tmp_path}/predictions").read().collect() == [row]


@pytest.mark.parametrize(
    "make",
    [
        lambda: classifiers.random_forest(3),
        lambda: classifiers.boosted_trees(2),
        classifiers.logistic_regression,
        classifiers.naive_bayes,
    ],
    ids=["forest", "boosted", "regression", "bayes"],
)
def test_fits_single_category_with_constant_features(spark, tmp_path, make):
    star = load_star_schema(spark, write_test_warehouse(tmp_path, map(sale, range(40))))
    predictions = classification.predict_test_set(star, make())
    assert {row.predicted_category for row in predictions.collect()} == {"Cycles"}


def test_training_without_usable_examples_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="no usable examples"):
        classification.naive_bayes(
            spark, write_test_warehouse(tmp_path, [sale(1, freight=-1)])
        )


def test_metrics_match_mllib(spark):
    pairs = [
        ("0", "0"),
        ("0", "0"),
        ("0", "1"),
        ("1", "1"),
        ("1", "1"),
        ("2", "0"),
        ("1", "3"),
    ]
    predictions = create_small_df(
        spark, pairs, "category string, predicted_category string"
    )
    outcomes = metrics.count_outcomes(predictions)
    indexed_df = predictions.selectExpr(
        "double(category) AS label", "double(predicted_category) AS prediction"
    )
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(indexed_df)
        for name in ("accuracy", "f1", "weightedPrecision", "weightedRecall")
    ]
    assert list(metrics.weighted_metrics(outcomes).first()) == pytest.approx(
        [7, *expected]
    )
    cells = [n for *_, n in to_sorted_rows(metrics.confusion_matrix(outcomes))]
    assert np.reshape(cells, (4, 4)).tolist() == [
        [2, 1, 0, 0],
        [0, 2, 0, 1],
        [1, 0, 0, 0],
        [0] * 4,
    ]


def test_quantity_has_lowest_feature_importance(spark, model_shop):
    ranking = classification.feature_importance(spark, model_shop).collect()
    assert [row.importance_rank for row in ranking] == [1, 2, 3]
    assert sum(row.importance for row in ranking) == pytest.approx(1)
    assert ranking[-1].feature == "order_quantity"
    assert ranking[-1].importance > 0


def test_regression_weights_are_centred_and_match_newton_method_loss(
    spark, model_shop, examples
):
    actual = classification.logistic_regression_weights(spark, model_shop).toPandas()
    train = examples[~examples.held_out]
    assert (
        dict(zip(actual.category, actual.n_train))
        == train.category.value_counts().to_dict()
    )
    x = np.column_stack([np.ones(len(train)), train[list(FEATURES)].astype(float)])
    y = train.category.to_numpy()[:, None] == actual.category.to_numpy()

    def predict_log_proba(weights: np.ndarray) -> np.ndarray:
        logits = x @ weights.T
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)

    def log_loss(weights: np.ndarray) -> float:
        return -predict_log_proba(weights)[y].mean()

    weights = actual[["intercept", "w_quantity", "w_sales", "w_freight"]].to_numpy()
    assert weights.sum(axis=0) == pytest.approx(0, abs=1e-6)
    assert actual.log_loss.to_numpy() == pytest.approx(log_loss(weights))

    best = np.zeros_like(weights)
    for _ in range(60):
        p = np.exp(predict_log_proba(best))
        covariance = p[:, :, None] * (np.eye(len(best)) - p[:, None, :])
        hessian = np.einsum("nab,ni,nj->aibj", covariance, x, x).reshape(best.size, -1)
        step = np.linalg.lstsq(hessian, ((p - y).T @ x).ravel())[0].reshape(best.shape)
        best = min((best - step / 2**halvings for halvings in range(12)), key=log_loss)
    assert log_loss(weights) <= log_loss(best) + 0.01


def test_regression_does_not_overfit_near_identical_examples(spark):
    """The two class means are separable, but the individual examples are not."""
    df = spark.range(400).selectExpr(
        "string(id % 2) AS category", "100 + id / 1000d AS x"
    )
    training = TrainingSet(df, ["x"], cache=False)
    model = training.fit(classifiers.logistic_regression()).classifier
    assert not model.isSet("weightCol")
    assert regression.log_loss(model, training.examples, ["x"]) == pytest.approx(
        np.log(2), 1e-3
    )


@pytest.mark.parametrize("evenly", [True, False])
def test_regression_shuffles_only_when_partitions_are_skewed(
    spark, monkeypatch, evenly
):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(0, 6000, numPartitions=cores if evenly else 1).selectExpr(
        "string(id % 100 + pmod(hash(id), 50) > 70) AS category",
        "double(id % 100) AS x",
    )
    with TrainingSet(df, ["x"]) as training:
        shuffled_model = training.fit(classifiers.logistic_regression()).classifier
        monkeypatch.setattr("salesmart.ml.training.MIN_ROWS_TO_LEAVE_IN_PLACE", 0)
        model = training.fit(classifiers.logistic_regression()).classifier
        skipped_shuffle = "Sort" not in get_physical_plan(model.summary.predictions)
    assert skipped_shuffle == (evenly or cores == 1)
    assert regression.get_centred_weights(model) == pytest.approx(
        regression.get_centred_weights(shuffled_model)
    )


def test_model_comparison_saves_best_model_and_reports(
    spark, model_shop, examples, tmp_path
):
    comparison_df = classification.model_comparison(spark, model_shop, str(tmp_path))
    rows = {row.model: row for row in comparison_df.collect()}
    min_accuracy = {
        "random_forest": 0.8,
        "logistic_regression": 0.8,
        "naive_bayes": 0.6,
    }
    assert all(
        rows[name].accuracy >= threshold for name, threshold in min_accuracy.items()
    )
    split_sizes = ((~examples.held_out).sum(), examples.held_out.sum())
    assert {(row.n_train, row.n_test) for row in rows.values()} == {split_sizes}
    (best_row,) = [row for row in rows.values() if row.is_best]
    assert best_row.accuracy == max(row.accuracy for row in rows.values())

    reports = TableSet(spark, f"{tmp_path}/model_comparison")
    best_model = CategoryModel.load(spark, f"{tmp_path}/best_model")
    outcomes = metrics.count_outcomes(
        best_model.score(split(load_star_schema(spark, model_shop)).test)
    )
    assert_same_rows(
        reports.read("confusion_matrix"), metrics.confusion_matrix(outcomes)
    )
    assert metrics.weighted_metrics(outcomes).first().accuracy == best_row.accuracy
    assert reports.read("feature_importances").count() == len(FEATURES)
    n_sales, n_examples, *excluded_counts = reports.read("example_counts").first()
    assert n_examples == len(examples) == n_sales - sum(excluded_counts)
