"""Fit and score tree models on examples pre-aggregated by label and feature bin.

MLlib picks fewer than `maxBins` candidate thresholds per feature before training, and splits only
on those. A cell is the set of examples with the same label and the same bin for every feature.
They all follow the same path through a tree, so one row weighted by their count contributes the
same node statistics. After a single aggregation, the cost of each training pass is independent of
the number of examples.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.ml.classifiers import RandomForestModel, to_multiclass
from salesmart.ml.examples import build_assembler
from salesmart.operators.aggregates import count_rows
from salesmart.operators.frames import cached, for_many_jobs, materialize
from salesmart.session import map_concurrently

# MLlib computes thresholds from a sample of this size, or of `maxBins` squared if that is larger.
_THRESHOLD_SAMPLE = 10_000
_CELLS_PER_TASK = 50_000
_LOTS = 2**32

# A feature index and the largest value that goes to the left child.
Threshold = tuple[int, float]


class Cells(NamedTuple):
    """The example count `n` for each `label` and each combination of bins from `binning`."""

    binning: Bucketizer
    counts: DataFrame


def supports_weighted_cells(classifier: Estimator, n_examples: int) -> bool:
    """Return whether training on weighted cells preserves the semantics of every parameter."""
    if not isinstance(classifier, (GBTClassifier, RandomForestClassifier)):
        return False
    row_level_params = filter(
        classifier.hasParam, ("weightCol", "validationIndicatorCol")
    )
    return (
        not any(map(classifier.isSet, row_level_params))
        and classifier.getSubsamplingRate() == 1
        and classifier.getMinWeightFractionPerNode() == 0
        # The minimum node size is converted to a weight fraction, which must stay below 0.5.
        and classifier.getMinInstancesPerNode() < n_examples / 4
    )


def count_cells(
    classifier: Estimator, examples: DataFrame, features: Sequence[str], n_examples: int
) -> Cells:
    """Count examples per cell. Classifiers with the same `maxBins` and seed can share the result."""
    thresholds = candidate_thresholds(classifier, examples, features, n_examples)
    bucketizer = build_bucketizer(thresholds, features)
    counts = count_rows(
        bucketizer.transform(examples), ["label", *bucketizer.getOutputCols()], "n"
    )
    return Cells(bucketizer, materialize(counts))


def fit_on_cells(
    classifier: Estimator, cells: Cells, n_examples: int
) -> list[Transformer]:
    """Fit a classifier on weighted cells and return the stages from features to prediction.

    The classifier must satisfy `supports_weighted_cells`.
    """
    bin_cols = cells.binning.getOutputCols()
    n_cells = cells.counts.count()
    # Raise `maxBins` so that MLlib reads all cells without sampling and finds every bin boundary.
    max_bins = max(classifier.getMaxBins(), math.isqrt(n_cells) + 1)
    classifier = classifier.copy().setMaxBins(max_bins)
    partitioned = cells.counts.repartition(choose_num_tasks(n_cells), *bin_cols)
    vectors = build_assembler(bin_cols).transform(
        partitioned.sortWithinPartitions("label", *bin_cols)
    )
    # Clear the metadata that marks bins as categorical, or tree splits would ignore their order.
    train = vectors.withMetadata("features", {})
    if isinstance(classifier, RandomForestClassifier):
        cell_seed = F.xxhash64(F.lit(classifier.getSeed()), "label", *bin_cols)
        model = _fit_forest(classifier, train.withColumn("lot", cell_seed))
    else:
        weighted_classifier = to_multiclass(
            _make_weighted_classifier(classifier, n_examples)
        )
        model = weighted_classifier.setWeightCol("n").fit(train)
    return [cells.binning, build_assembler(bin_cols), model]


def choose_num_tasks(n_cells: int) -> int:
    """Return the task count for `n_cells`, kept low because each task needs a copy of the trees."""
    return max(1, math.ceil(n_cells / _CELLS_PER_TASK))


def get_split_thresholds(model: Transformer) -> set[Threshold]:
    """Return the split thresholds used by any tree of a fitted model."""
    matches = set(re.findall(r"\(feature (\d+) <= (\S+)\)", model.toDebugString))
    return {(int(feature_index), float(value)) for feature_index, value in matches}


def build_bucketizer(
    thresholds: Iterable[Threshold], features: Sequence[str]
) -> Bucketizer:
    """Build a `Bucketizer` that adds `<feature>_bin`, the number of thresholds below the value."""
    # Buckets include their lower edge, but a value equal to a threshold belongs in the lower bin.
    edges = [[] for _ in features]
    for feature_index, value in sorted(thresholds):
        edges[feature_index].append(math.nextafter(value, math.inf))
    # A feature without thresholds still needs two buckets.
    fallback_edges = [math.nextafter(math.inf, 0)]
    return Bucketizer(
        splitsArray=[
            [-math.inf, *(inner or fallback_edges), math.inf] for inner in edges
        ],
        inputCols=list(features),
        outputCols=[f"{feature}_bin" for feature in features],
    )


def bootstrap_counts(n: Column | str, cell_seed: Column | str, n_trees: int) -> Column:
    """Return per-tree bootstrap counts for a cell of `n` examples, deterministic in `cell_seed`.

    MLlib samples each example Poisson(1) times, so the total for a cell is Poisson(`n`).
    """

    def sample_poisson(sizes: pd.Series, seeds: pd.Series) -> pd.Series:
        generators = map(np.random.default_rng, seeds.to_numpy().view(np.uint64))
        return pd.Series(
            [rng.poisson(size, n_trees) for rng, size in zip(generators, sizes)]
        )

    return F.pandas_udf(sample_poisson, "array<bigint>")(n, cell_seed)


def candidate_thresholds(
    classifier: Estimator, examples: DataFrame, features: Sequence[str], n_examples: int
) -> list[Threshold]:
    """Return MLlib's candidate split thresholds for each feature.

    They are extracted from a regression tree fitted to each value's rank, which uses all of them.
    """
    max_bins = classifier.getMaxBins()
    seed = classifier.getSeed()
    fraction = min(1.0, max(max_bins**2, _THRESHOLD_SAMPLE) / n_examples)
    feature_array = F.array(*(F.col(feature).cast("double") for feature in features))
    values = examples.select(F.posexplode(feature_array).alias("position", "value"))
    # Round each value's scaled count using its hash, so the sample is independent of row order.
    jitter = F.pmod(F.xxhash64(F.lit(seed), *values.columns), F.lit(_LOTS)) / _LOTS
    counts = count_rows(values, values.columns, "n")
    sampled = counts.withColumn("n", F.floor(F.col("n") * fraction + jitter)).where(
        F.col("n") > 0
    )
    rank = F.dense_rank().over(Window.partitionBy("position").orderBy("value"))
    ranked = sampled.repartition(len(features), "position").withColumn("label", rank)

    with cached(build_assembler(["value"]).transform(ranked)) as sample:

        def find_thresholds(feature_index: int) -> list[Threshold]:
            tree = DecisionTreeRegressor(
                maxDepth=30, maxBins=max_bins, weightCol="n", seed=seed
            )
            model = tree.fit(sample.where(F.col("position") == feature_index))
            return [(feature_index, value) for _, value in get_split_thresholds(model)]

        per_feature = map_concurrently(
            examples.sparkSession, find_thresholds, range(len(features))
        )
    return [threshold for thresholds in per_feature for threshold in thresholds]


def _make_weighted_classifier(classifier: Estimator, n_examples: int) -> Estimator:
    """Return a copy that weights each row by `n`, where the weights sum to `n_examples`."""
    min_fraction = (classifier.getMinInstancesPerNode() - 0.5) / n_examples
    return classifier.copy().setParams(
        weightCol="n",
        minInstancesPerNode=1,
        minWeightFractionPerNode=min_fraction,
        cacheNodeIds=False,
    )


def _fit_forest(forest: RandomForestClassifier, cells: DataFrame) -> RandomForestModel:
    """Fit each tree on its own sample of examples, as MLlib's bootstrap would sample whole cells."""
    spark = cells.sparkSession
    n_trees = forest.getNumTrees()
    weights = F.array_repeat("n", n_trees)
    if forest.getBootstrap():
        weights = bootstrap_counts("n", "lot", n_trees)
    strategy = forest.getFeatureSubsetStrategy()
    if strategy.lower() == "auto" and n_trees > 1:
        strategy = "sqrt"
    seeds = (
        np.random.default_rng(forest.getSeed() % _LOTS)
        .integers(2**31, size=n_trees)
        .tolist()
    )

    # Use one weight column per tree so that each fit reads only its own weights.
    weight_cols = {f"n_{index}": F.col("draws")[index] for index in range(n_trees)}
    wide_df = cells.select("label", "features", weights.alias("draws")).withColumns(
        weight_cols
    )

    with for_many_jobs(wide_df.drop("draws")) as weighted_cells:
        long_df = weighted_cells.select(F.posexplode(F.array(*weight_cols)))
        sample_sizes = dict(long_df.groupBy("pos").sum("col").collect())

        def fit_tree(index: int) -> Transformer:
            tree = _make_weighted_classifier(forest, sample_sizes[index]).setParams(
                numTrees=1,
                bootstrap=False,
                featureSubsetStrategy=strategy,
                seed=seeds[index],
            )
            return tree.fit(
                weighted_cells.selectExpr("label", "features", f"n_{index} AS n")
            )

        return RandomForestModel.joining(
            map_concurrently(spark, fit_tree, range(n_trees)), forest
        )
