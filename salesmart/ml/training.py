"""Fit any MLlib classifier on the full training set."""

from __future__ import annotations

import math
import threading
from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.ml.classifiers import get_explicit_params, to_multiclass
from salesmart.ml.counted_trees import (
    Cells,
    count_cells,
    fit_on_cells,
    supports_weighted_cells,
)
from salesmart.ml.examples import FEATURES, label, summarize_categories, build_assembler
from salesmart.ml.model import CategoryModel
from salesmart.operators.frames import create_small_df
from salesmart.schema import ORDER_LINE_KEY
from salesmart.session import get_shuffle_partitions
from salesmart.sources.files import get_shared_folder

# Each training task keeps statistics for every active tree node, so amortize that over many rows.
MIN_ROWS_PER_TASK = 5000
# Below this size, trees train faster on raw rows than on pre-aggregated counts.
MIN_ROWS_TO_COUNT = 300_000
# Below this size, the shuffle and sort are too cheap to be worth avoiding.
MIN_ROWS_TO_LEAVE_IN_PLACE = 300_000


class InsufficientDataError(ValueError):
    """Raised when there is no usable data for training or validation."""


class TrainingSet:
    """Training examples with a `category` and non-null features, prepared once for multiple fits.

    The examples are cached so that upstream joins run once, and unpersisted when the `with` block
    exits. If `supports_fit_from_sums` is true for a classifier, it needs one pass and no `cache`.
    """

    def __init__(
        self, df: DataFrame, features: Sequence[str] = FEATURES, cache: bool = True
    ):
        self.spark = df.sparkSession
        # Without a checkpoint directory, each level of a deep tree resends all previous levels.
        get_shared_folder(self.spark)
        self.features = list(features)
        self._rows = df.persist() if cache else df
        self._means = summarize_categories(self._rows, *map(F.avg, features))
        if not self._means:
            self._rows.unpersist()
            raise InsufficientDataError("there are no usable examples to learn from")
        self.counts = {row.category: row.n_examples for row in self._means}
        self.categories = list(self.counts)
        self.size = sum(self.counts.values())
        self.examples = self._rows.select("*", label(self.categories))
        self._counted: dict[tuple[int, int], Cells] = {}
        self._counting = threading.Lock()

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *_) -> None:
        self._rows.unpersist()

    @property
    def worth_counting(self) -> bool:
        """Whether tree models would train faster on pre-aggregated counts than on the raw rows."""
        return self.size >= MIN_ROWS_TO_COUNT

    def sample(self, max_rows: int | None) -> DataFrame:
        """Return up to `max_rows` examples with the lowest order line hashes, or all if None."""
        if max_rows is None or max_rows >= self.size:
            return self.examples
        sort_keys = [F.xxhash64(*ORDER_LINE_KEY), "label", *self.features]
        return self.examples.orderBy(*sort_keys).limit(max_rows)

    def vectors(self, df: DataFrame, n_rows: int, *extra_cols: str) -> DataFrame:
        """Repartition about `n_rows` examples evenly; return `label`, `features` and `extra_cols`.

        Rows are sorted within partitions so that a retried task draws the same bootstrap sample.
        """
        max_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            get_shuffle_partitions(self.spark),
        )
        selected_df = df.select("label", *self.features, *extra_cols)
        balanced_df = selected_df.repartition(
            min(max_tasks, math.ceil(n_rows / MIN_ROWS_PER_TASK))
        )
        sorted_df = balanced_df.sortWithinPartitions(*selected_df.columns)
        return (
            build_assembler(self.features)
            .transform(sorted_df)
            .select("label", "features", *extra_cols)
        )

    def prepare(self, classifier: Estimator) -> None:
        """Precompute any cell counts that `fit` needs. They do not depend on the forest size."""
        if self._fits_on_counts(classifier):
            self._cells(classifier)

    def fit(self, classifier: Estimator) -> CategoryModel:
        """Fit a probabilistic or non-probabilistic classifier on all examples.

        The classifier's parameters are not modified, but it must use MLlib's default column names.
        """
        feature_stages = [build_assembler(self.features)]
        if supports_fit_from_sums(classifier):
            model = classifier.copy().setWeightCol("n").fit(self._mean_examples())
        elif self._fits_on_counts(classifier):
            *feature_stages, model = fit_on_cells(
                classifier, self._cells(classifier), self.size
            )
        elif isinstance(classifier, LogisticRegression) and self._fills_the_cores():
            # Logistic regression only sums over rows, so row order and partitioning do not matter.
            model = classifier.fit(
                build_assembler(self.features).transform(self.examples)
            )
        else:
            model = to_multiclass(classifier).fit(
                self.vectors(self.examples, self.size)
            )
        pipeline = PipelineModel([*feature_stages, model])
        parameters = get_explicit_params(classifier)
        return CategoryModel(pipeline, self.features, self.categories, parameters)

    def _fits_on_counts(self, classifier: Estimator) -> bool:
        return self.worth_counting and supports_weighted_cells(classifier, self.size)

    def _fills_the_cores(self) -> bool:
        """Check that the data is large, cached, and has at most ~1 core's share per partition."""
        if self.size < MIN_ROWS_TO_LEAVE_IN_PLACE or not self._rows.is_cached:
            return False
        partition_sizes_df = self._rows.groupBy(F.spark_partition_id()).count()
        rows_per_core = self.size / self.spark.sparkContext.defaultParallelism
        return partition_sizes_df.agg(F.max("count")).first()[0] <= 1.25 * rows_per_core

    def _cells(self, estimator: Estimator) -> Cells:
        """Return a tree estimator's cell counts, cached across models with the same thresholds."""
        key = estimator.getMaxBins(), estimator.getSeed()
        with self._counting:
            if key not in self._counted:
                self._counted[key] = count_cells(
                    estimator, self.examples, self.features, self.size
                )
            return self._counted[key]

    def _mean_examples(self) -> DataFrame:
        """Return per-category feature means. Weighting by the count `n` recovers the sums."""
        ddl = ", ".join(f"`{feature}` double" for feature in self.features)
        means_df = create_small_df(
            self.spark, self._means, f"category string, n bigint, {ddl}"
        )
        return build_assembler(self.features).transform(
            means_df.select("*", label(self.categories))
        )


def fit_classifier(examples_df: DataFrame, classifier: Estimator) -> CategoryModel:
    """Fit a single classifier to predict `category` from the default features."""
    train_df = examples_df.select("category", *FEATURES)
    with TrainingSet(
        train_df, cache=not supports_fit_from_sums(classifier)
    ) as training_set:
        return training_set.fit(classifier)


def supports_fit_from_sums(classifier: Estimator) -> bool:
    """Return whether the classifier can be fit from per-category counts and feature sums alone."""
    return (
        isinstance(classifier, NaiveBayes)
        and classifier.getModelType() == "multinomial"
    )
