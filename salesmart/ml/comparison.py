"""Train several classifiers on the same split and select the most accurate."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, Row

from salesmart.ml import classifiers, metrics
from salesmart.ml.model import CategoryModel
from salesmart.ml.training import TrainingSet
from salesmart.operators.frames import cached, materialize, create_small_df
from salesmart.session import map_concurrently

METRICS_SCHEMA = "n_test bigint, accuracy double, f1 double, weighted_precision double, weighted_recall double"


@dataclass(frozen=True)
class Evaluation:
    """A model with its outcome counts and weighted metrics on the test set."""

    model: CategoryModel
    outcomes: DataFrame
    figures: Row


def evaluate(model: CategoryModel, test: DataFrame) -> Evaluation:
    """Evaluate a model, scoring the test set only once."""
    outcomes = materialize(metrics.count_outcomes(model.score(test)))
    return Evaluation(model, outcomes, metrics.weighted_metrics(outcomes).first())


def standard_classifiers() -> dict[str, Estimator]:
    """Return the classifiers compared in the analysis, keyed by name."""
    return {
        "random_forest": classifiers.random_forest(),
        "logistic_regression": classifiers.logistic_regression(),
        "naive_bayes": classifiers.naive_bayes(),
    }


class Comparison:
    """Fits named classifiers concurrently and evaluates them on the same test set."""

    def __init__(
        self,
        candidates: Mapping[str, Estimator],
        training: TrainingSet,
        test: DataFrame,
    ):
        self._training = training
        with cached(test.select("category", *training.features)) as cached_test:
            results = map_concurrently(
                training.spark,
                lambda classifier: evaluate(training.fit(classifier), cached_test),
                candidates.values(),
            )
        self.evaluations = dict(zip(candidates, results))
        self.best_name = min(
            candidates,
            key=lambda name: (-(self.evaluations[name].figures.accuracy or 0), name),
        )

    @property
    def best(self) -> Evaluation:
        """The evaluation with the highest accuracy. Ties go to the name that sorts first."""
        return self.evaluations[self.best_name]

    def table(self) -> DataFrame:
        """Return one row of metrics per classifier."""
        return create_small_df(
            self._training.spark,
            [
                (name, self._training.size, *evaluation.figures, name == self.best_name)
                for name, evaluation in self.evaluations.items()
            ],
            f"model string, n_train bigint, {METRICS_SCHEMA}, is_best boolean",
        )
