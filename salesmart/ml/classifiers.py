"""Factories for the seeded MLlib classifiers used in the analysis."""

from __future__ import annotations

import inspect
from collections.abc import Sequence

from pyspark import SparkContext
from pyspark.ml import Estimator, classification
from pyspark.ml.classification import (
    FMClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    OneVsRest,
    RandomForestClassificationModel,
    RandomForestClassifier,
)

from salesmart.ml.examples import SEED
from salesmart.session import MAX_CONCURRENT_JOBS

SHALLOW_DEPTH = 5

_BINARY_CLASSIFIERS = (FMClassifier, GBTClassifier, LinearSVC)


class RandomForestModel(RandomForestClassificationModel):
    """Wraps its trees in Python objects lazily, as eager wrapping would double the fit time."""

    @property
    def trees(self) -> list:
        return super().trees

    @classmethod
    def joining(
        cls,
        models: Sequence[RandomForestClassificationModel],
        forest: RandomForestClassifier,
    ) -> RandomForestModel:
        """Merge the trees of all `models` into one MLlib model with the parameters of `forest`."""
        package = SparkContext.getOrCreate()._jvm.org.apache.spark.ml.classification
        trees = [tree for model in models for tree in model._java_obj.trees()]
        java_trees = cls._new_java_array(trees, package.DecisionTreeClassificationModel)
        shape = models[0].numFeatures, models[0].numClasses
        merged = cls(
            package.RandomForestClassificationModel(forest.uid, java_trees, *shape)
        )
        forest._copyValues(merged)._transfer_params_to_java()
        return merged


class RandomForest(RandomForestClassifier):
    """MLlib's random forest, except that fitting returns a `RandomForestModel`."""

    def _create_model(self, java_model) -> RandomForestClassificationModel:
        return RandomForestModel(java_model)


def random_forest(
    num_trees: int = 100, max_depth: int = 5, seed: int = SEED
) -> RandomForestClassifier:
    """Create a random forest that splits on Gini impurity."""
    forest = RandomForest(
        numTrees=num_trees, maxDepth=max_depth, impurity="gini", seed=seed
    )
    if max_depth > SHALLOW_DEPTH:
        # Cache each row's node id to avoid sending all trees to the executors at every level.
        forest.setParams(cacheNodeIds=True, checkpointInterval=2)
    return forest


def logistic_regression(max_iter: int = 100) -> LogisticRegression:
    """Create a multinomial logistic regression with intercepts and no regularisation."""
    return LogisticRegression(family="multinomial", regParam=0.0, maxIter=max_iter)


def naive_bayes(smoothing: float = 1.0) -> NaiveBayes:
    """Create a multinomial naive Bayes classifier, which trains in a single pass."""
    return NaiveBayes(modelType="multinomial", smoothing=smoothing)


def boosted_trees(
    num_trees: int = 10, max_depth: int = 4, step_size: float = 0.3, seed: int = SEED
) -> GBTClassifier:
    """Create a gradient-boosted tree classifier. It is binary, so each category needs a model."""
    return GBTClassifier(
        maxIter=num_trees, maxDepth=max_depth, stepSize=step_size, seed=seed
    )


def create_classifier(name: str, **params) -> Estimator:
    """Create an MLlib classifier by class name, such as `LinearSVC`. Any seed defaults to `SEED`."""
    cls = getattr(classification, name, None)
    if not (inspect.isclass(cls) and issubclass(cls, Estimator)) or inspect.isabstract(
        cls
    ):
        raise ValueError(f"MLlib has no classifier named {name}")
    defaults = {"seed": SEED} if hasattr(cls, "seed") else {}
    return cls(**defaults | params)


def to_multiclass(classifier: Estimator) -> Estimator:
    """Wrap a binary classifier in `OneVsRest`, and return any other classifier unchanged."""
    if isinstance(classifier, _BINARY_CLASSIFIERS):
        return OneVsRest(classifier=classifier, parallelism=MAX_CONCURRENT_JOBS)
    return classifier


def get_explicit_params(classifier: Estimator) -> dict:
    """Return the class name and explicitly set parameters, recursing into nested estimators."""
    params = {"kind": type(classifier).__name__}
    for param in filter(classifier.isSet, classifier.params):
        value = classifier.getOrDefault(param)
        params[param.name] = (
            get_explicit_params(value) if isinstance(value, Estimator) else value
        )
    return params
