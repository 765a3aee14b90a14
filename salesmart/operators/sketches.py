"""Approximate aggregates using mergeable sketches, with one scan and no shuffle of input rows.

Sketches are merged in two stages. A scan of a very large table has hundreds of thousands of tasks,
and a single task merging a sketch from each would take longer than the scan.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from salesmart.operators.aggregates import aggregate_per_column

MERGE_SHARDS = 512
# Counts are exact up to 2 ** 14 distinct values, with a standard error of 0.8% above that.
THETA_LOG_ENTRIES = 14
# Normalized rank error is at most about 0.03%.
KLL_K = 10_000


def _group_by_shard(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    return df.withColumn("_shard", F.spark_partition_id() % MERGE_SHARDS).groupBy(
        "_shard", *keys
    )


def build_distinct_sketches(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Build partial aggregates by `keys`: `n_rows` and a Theta sketch in place of each column.

    Aggregate them with `estimate_distinct_count` to get distinct counts at any coarser grain.
    """
    sketches = [
        F.theta_sketch_agg(name, THETA_LOG_ENTRIES).alias(name) for name in columns
    ]
    return (
        _group_by_shard(df, keys)
        .agg(F.count("*").alias("n_rows"), *sketches)
        .drop("_shard")
    )


def estimate_distinct_count(sketch_col: str) -> Column:
    """Estimate the number of distinct non-null values. Duplicates and row order do not affect it."""
    return F.theta_sketch_estimate(F.theta_union_agg(sketch_col, THETA_LOG_ENTRIES))


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group and column with the exact count `n` and approximate `quantiles`."""
    sketches = {
        name: {"sketch": F.kll_sketch_agg_double(F.col(name).cast("double"), KLL_K)}
        for name in columns
    }
    merged = (
        aggregate_per_column(_group_by_shard(df, keys), sketches)
        .groupBy(*keys, "column_name")
        .agg(F.kll_merge_agg_double("sketch", KLL_K).alias("sketch"))
    )
    n = F.kll_sketch_get_n_double("sketch")
    estimates = [
        F.when(
            n > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(probability))
        ).alias(name)
        for name, probability in quantiles.items()
    ]
    return merged.select(*keys, "column_name", n.alias("n"), *estimates)


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Find frequent non-null values (heavy hitters) in `columns`, which must share a data type.

    Returns every value found in at least `min_fraction` of the rows, and none below half that
    threshold. The error in `n_rows` is at most `min_fraction * total_rows / 20`.
    """
    # A frequent-items sketch with m counters overcounts by less than 3.5 / m of all rows.
    n_counters = math.ceil(20 * 3.5 / min_fraction)
    sketches = {
        name: {
            "sketch": F.expr(f"approx_top_k_accumulate({name}, {n_counters})"),
            "n": F.count("*"),
        }
        for name in columns
    }
    combine_sql = f"approx_top_k_combine(sketch, {n_counters})"
    top_values = F.expr(
        f"approx_top_k_estimate({combine_sql}, {math.ceil(2 / min_fraction)})"
    )
    return (
        aggregate_per_column(_group_by_shard(df, []), sketches)
        .groupBy("column_name")
        .agg(top_values.alias("leaders"), F.sum("n").alias("total_rows"))
        .select(
            "column_name",
            F.inline("leaders").alias("key_value", "n_rows"),
            "total_rows",
        )
        .where(
            F.isnotnull("key_value")
            & (F.col("n_rows") >= 0.75 * min_fraction * F.col("total_rows"))
        )
    )
