"""Segmentation using k-means clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.ml.examples import SEED
from salesmart.operators.aggregates import count_rows
from salesmart.operators.frames import cached

# Convergence threshold for centroid movement, in standard deviations.
TOLERANCE = 0.002
MAX_ITERATIONS = 300
MAX_STARTS = 20


def with_segments(
    df: DataFrame, features: Sequence[Column], k: int, seed: int = SEED
) -> DataFrame:
    """Add a `segment` from 0 to k - 1 by running k-means on the standardised `features`.

    With at least `k` distinct points, no segment is empty. `df` is scanned multiple times.
    """
    stat_exprs = [
        F.struct(F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature))
        for feature in features
    ]
    stats = df.agg(*stat_exprs).first()
    if not any(has_variance for _, _, has_variance in stats):
        return df.withColumn("segment", F.lit(0))
    scaled_features = [
        (feature - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, stats)
    ]
    # K-means makes many passes, so deduplicate the points and weight each by its count.
    point = F.array(*scaled_features)
    counts_df = count_rows(df, [point.alias("point")], "weight").sortWithinPartitions(
        "point"
    )
    with cached(
        counts_df.select(array_to_vector("point").alias("features"), "weight")
    ) as train_df:
        model = _fit(train_df, k, seed)
    return model.transform(df.withColumn("features", array_to_vector(point))).drop(
        "features"
    )


def _fit(train_df: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with random initialization if a cluster ends up empty."""
    expected_clusters = min(k, train_df.count())
    for attempt in range(MAX_STARTS):
        model = KMeans(
            k=k,
            initMode="random" if attempt else "k-means||",
            seed=seed + attempt,
            tol=TOLERANCE,
            maxIter=MAX_ITERATIONS,
            weightCol="weight",
            predictionCol="segment",
        ).fit(train_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == expected_clusters:
            return model
    raise RuntimeError(f"k-means left a segment empty in each of {MAX_STARTS} starts")
