"""Grouped aggregations. All use map-side partial aggregation, so large groups cost no extra."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F


def totals(
    df: DataFrame,
    keys: Sequence[str | Column],
    measures: Mapping[str, Column] | Sequence[str],
) -> DataFrame:
    """Sum columns or named expressions, grouped by `keys`.

    Null values are ignored, a sum over no values is null, and null keys form their own group.
    """
    if not isinstance(measures, Mapping):
        measures = {name: F.col(name) for name in measures}
    return df.groupBy(*keys).agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )


def count_rows(
    df: DataFrame, keys: Sequence[str | Column], count_col: str = "n_rows"
) -> DataFrame:
    """Count rows grouped by `keys`, or all rows if `keys` is empty."""
    return df.groupBy(*keys).agg(F.count("*").alias(count_col))


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count, `n_copies`. Nulls compare equal."""
    return count_rows(df, df.columns, "n_copies")


def cube_with_distinct_count(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    id_col: str,
    count_col: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Sum `measures` and count distinct non-null `id_col` values for every subset of `keys`.

    `rolled_up` is a bitmask of the omitted keys, with the first key as the most significant bit. A
    regular cube expands rows once per grouping set before shuffling. This shuffles by `id_col`
    before expanding, so `df` should have only one row per ID and key combination.

    Each partition holds all grouping sets for its IDs, so it grows to many times Spark's size
    estimate. For large tables, set `n_partitions` in proportion to the table size.
    """
    grouping_id = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(keys) - 1)))
    masked_keys = {
        key: F.when(F.getbit("rolled_up", F.lit(bit)) == 0, F.col(key))
        for bit, key in enumerate(reversed(keys))
    }
    shuffled_df = (
        df.repartition(n_partitions, id_col) if n_partitions else df.repartition(id_col)
    )
    expanded_df = shuffled_df.withColumn("rolled_up", grouping_id).withColumns(
        masked_keys
    )
    return (
        totals(expanded_df, [id_col, "rolled_up", *keys], measures)
        .groupBy("rolled_up", *keys)
        .agg(
            F.count(id_col).alias(count_col),
            *(F.sum(name).alias(name) for name in measures),
        )
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str | Column]
) -> DataFrame:
    """Return the full row with the maximum value of `by` for each key."""
    return _select_row_per_key(df, keys, by, F.max_by)


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str | Column]
) -> DataFrame:
    """Return the full row with the minimum value of `by` for each key."""
    return _select_row_per_key(df, keys, by, F.min_by)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str | Column], agg_fn
) -> DataFrame:
    values = F.struct(*(column for column in df.columns if column not in keys))
    selected_df = df.groupBy(*keys).agg(agg_fn(values, F.struct(*by)).alias("_values"))
    return selected_df.select(*keys, "_values.*")


def aggregate_per_column(
    grouped: GroupedData,
    aggs: Mapping[str, Mapping[str, Column]],
    name_col: str = "column_name",
) -> DataFrame:
    """Aggregate multiple columns in one pass and return one row per group and column.

    `aggs` must define the same named aggregates for every column. Unpivoting after the aggregation
    avoids multiplying the input rows.
    """
    structs = [
        F.struct(
            F.lit(column).alias(name_col),
            *(expr.alias(name) for name, expr in exprs.items()),
        )
        for column, exprs in aggs.items()
    ]
    aggregated_df = grouped.agg(F.array(*structs).alias("_figures"))
    return aggregated_df.select("*", F.inline("_figures")).drop("_figures")


def profile(
    grouped: GroupedData, columns: Sequence[str], name_col: str = "column_name"
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum and maximum of each column."""

    def build_stats(column: str) -> dict[str, Column]:
        value = F.col(column).cast("double")
        return {
            "n": F.count(value),
            "mean": F.avg(value),
            "stddev": F.stddev_samp(value),
            "min": F.min(value),
            "max": F.max(value),
        }

    return aggregate_per_column(
        grouped, {name: build_stats(name) for name in columns}, name_col
    )
