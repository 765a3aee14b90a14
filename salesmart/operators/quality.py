"""Key, null and duplicate checks. Results are DataFrames, so they can be stored and compared.

Join checks use per-key row counts. They never execute the join itself, since its output size is
the risk being checked.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.aggregates import (
    count_copies,
    count_rows,
    aggregate_per_column,
)
from salesmart.operators.joins import balanced_lookup, lookup, with_measured_size


def _sum_or_zero(count: Column) -> Column:
    return F.coalesce(F.sum(count), F.lit(0))


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of `columns` is null."""
    return reduce(operator.or_, map(F.isnull, columns), F.lit(False))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with `n_rows` and `null_count`, computed in a single pass."""
    metrics = {
        column: {"n_rows": F.count("*"), "null_count": F.count_if(F.isnull(column))}
        for column in columns
    }
    return aggregate_per_column(df.groupBy(), metrics)


def duplicate_summary(df: DataFrame) -> DataFrame:
    """Return one row counting groups of identical rows (`duplicate_groups`) and their `extra_rows`."""
    n_copies = F.col("n_copies")
    return count_copies(df).agg(
        F.count_if(n_copies > 1).alias("duplicate_groups"),
        _sum_or_zero(n_copies - 1).alias("extra_rows"),
    )


def find_orphan_keys(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the non-null `key` values missing from the dimension, each with its `n_rows`."""
    key_counts = count_rows(df.where(F.col(key).isNotNull()), [key])
    return lookup(key_counts, dimension.select(key).distinct(), key, "left_anti")


def find_duplicate_keys(dimension: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys that appear in more than one row.

    For each key, `n_rows` counts all rows, `n_versions` counts distinct rows, and `n_lone` counts
    rows with no exact duplicate.
    """
    versions = count_copies(dimension.where(F.col(key).isNotNull()))
    key_counts = versions.groupBy(key).agg(
        F.sum("n_copies").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.count_if(F.col("n_copies") == 1).alias("n_lone"),
    )
    return key_counts.where(F.col("n_rows") > 1)


def match_count(key: str) -> Column:
    """Return the dimension match count that `count_matches` added for `key`; null if unmatched."""
    return F.col(f"{key}_matches")


def count_matches(
    df: DataFrame, dimensions: Mapping[str, DataFrame], probe: DataFrame | None = None
) -> DataFrame:
    """Add each join key's `match_count` in its dimension to `df`, without fanning out rows.

    See `balanced_lookup` for `probe`.
    """
    probe = df if probe is None else probe
    for key, dimension in dimensions.items():
        key_counts = count_rows(dimension, [key], f"{key}_matches")
        df = balanced_lookup(df, key_counts, key, probe=probe)
    return df


def audit_join_steps(df: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Report row counts for left-joining each dimension in order, one row per `key` and `step`."""
    metrics = {}
    rows_before = F.lit(1)
    for step, key in enumerate(dimensions, start=1):
        rows_after = rows_before * F.coalesce(match_count(key), F.lit(1))
        metrics[key] = {
            "step": F.lit(step),
            "rows_before": _sum_or_zero(rows_before),
            "rows_after": _sum_or_zero(rows_after),
            "unmatched_rows": _sum_or_zero(
                F.when(match_count(key).isNull(), rows_before)
            ),
            "preserved": _sum_or_zero(rows_before) == _sum_or_zero(rows_after),
        }
        rows_before = rows_after
    return aggregate_per_column(count_matches(df, dimensions).groupBy(), metrics, "key")


def join_audit(
    df: DataFrame, dimensions: Mapping[str, DataFrame], null_columns: Sequence[str]
) -> DataFrame:
    """Return one row of row, duplicate and null counts for `df` left-joined to the dimensions.

    A distinct input row yields one distinct joined row per combination of its dimension versions.
    That row is unique only if neither the input row nor any of those versions is duplicated.
    Only duplicate keys affect these counts, so only they are joined.
    """
    distinct_rows = count_copies(df)
    for key, dimension in dimensions.items():
        duplicate_keys = find_duplicate_keys(dimension, key).select(
            key, F.struct("n_rows", "n_versions", "n_lone").alias(f"{key}_repeats")
        )
        distinct_rows = balanced_lookup(
            distinct_rows, with_measured_size(duplicate_keys), key, probe=df
        )

    def count_combinations(count_field: str) -> Column:
        counts = (
            F.coalesce(F.col(f"{key}_repeats")[count_field], F.lit(1))
            for key in dimensions
        )
        return math.prod(counts, start=F.lit(1))

    n_copies = F.col("n_copies")
    n_joined = n_copies * count_combinations("n_rows")
    n_distinct = _sum_or_zero(count_combinations("n_versions"))
    n_singletons = _sum_or_zero(F.when(n_copies == 1, count_combinations("n_lone")))
    return distinct_rows.agg(
        _sum_or_zero(n_copies).alias("rows_before"),
        _sum_or_zero(n_joined).alias("rows_after"),
        (_sum_or_zero(n_copies) == _sum_or_zero(n_joined)).alias("preserved"),
        (n_distinct - n_singletons).alias("duplicate_groups"),
        (_sum_or_zero(n_joined) - n_distinct).alias("extra_rows"),
        *(
            _sum_or_zero(F.when(F.isnull(name), n_joined)).alias(f"null_{name}")
            for name in null_columns
        ),
    )


def require_joinable(df: DataFrame, dimensions: Mapping[str, DataFrame]) -> None:
    """Raise `ValueError` unless each join key exists on both sides with the same data type."""
    errors = []
    for key, dimension in dimensions.items():
        left_type, right_type = (
            dict(side.dtypes).get(key, "missing") for side in (df, dimension)
        )
        if left_type != right_type or left_type == "missing":
            errors.append(
                f"{key} is {left_type} in the rows and {right_type} in its dimension"
            )
    if errors:
        raise ValueError("cannot join: " + "; ".join(errors))
