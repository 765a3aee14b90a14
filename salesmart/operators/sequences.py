"""Exact ordered window calculations that scale to large or skewed groups.

A regular window sends each group to one task, which fails for a hot key (such as a guest account
with a third of all orders) or a global ranking of customers. Here, rows are range-partitioned by
(group, sort order) into blocks of roughly equal size, and the window runs within each block. Only
the first and last groups in a block can span other blocks, so two rows per block are enough to
combine the partial results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from salesmart.operators.frames import materialize
from salesmart.session import get_shuffle_partitions

_BLOCK_COL = "_block"
_GROUP_COL = "_group"


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    columns: Sequence[str],
) -> DataFrame:
    """Add running and overall totals of `columns`, which must be non-null, grouped by `keys`.

    `running_<column>` is the cumulative sum by `order_by`, including the current row, and
    `overall_<column>` is the group total. `order_by` must be unique within a group.
    """
    block_window = _within_block_window(order_by)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_exprs = {
        f"running_{column}": F.sum(column).over(running_window) for column in columns
    }
    partial_exprs |= {
        f"overall_{column}": F.sum(column).over(_with_unbounded_frame(block_window))
        for column in columns
    }
    partials = materialize(
        _partition_into_blocks(df, keys, order_by).withColumns(partial_exprs)
    )

    preceding_blocks = _cross_block_window().rowsBetween(Window.unboundedPreceding, -1)
    cross_block_exprs, final_exprs = {}, {}
    for column in columns:
        running_col = f"running_{column}"
        overall_col = f"overall_{column}"
        cross_block_exprs[f"_{running_col}"] = F.sum(overall_col).over(preceding_blocks)
        cross_block_exprs[f"_{overall_col}"] = F.sum(overall_col).over(
            _with_unbounded_frame(_cross_block_window())
        )
        final_exprs[running_col] = F.coalesce(
            F.col(running_col) + F.col(f"_{running_col}"), running_col
        )
        final_exprs[overall_col] = F.coalesce(f"_{overall_col}", overall_col)
    joined = _propagate_across_blocks(
        partials, [f"overall_{column}" for column in columns], cross_block_exprs
    )
    return joined.withColumns(final_exprs).select(*df.columns, *final_exprs)


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    column: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the value of a non-null `column` from the group's previous row.

    The first row of each group gets null. `order_by` must be unique within a group.
    """
    block_window = _within_block_window(order_by)
    partial_exprs = {
        output_col: F.lag(column).over(block_window),
        "_last": F.last(column).over(_with_unbounded_frame(block_window)),
    }
    partials = materialize(
        _partition_into_blocks(df, keys, order_by).withColumns(partial_exprs)
    )
    joined = _propagate_across_blocks(
        partials, ["_last"], {"_before": F.lag("_last").over(_cross_block_window())}
    )
    return joined.select(
        *df.columns, F.coalesce(output_col, "_before").alias(output_col)
    )


def is_median_value(count_col: str) -> Column:
    """Return a predicate for the middle values, given `with_running_totals` of value frequencies.

    It matches one or two values per group, whose mean is the exact median.
    """
    running_count = F.col(f"running_{count_col}")
    total_count = F.col(f"overall_{count_col}")
    return total_count.between(
        2 * (running_count - F.col(count_col)), 2 * running_count
    )


def _partition_into_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    # Range boundaries are sampled, so callers must materialize the result before reusing it.
    grouped = df.withColumn(_GROUP_COL, F.struct(*keys) if keys else F.lit(True))
    blocks = grouped.repartitionByRange(*keys, *order_by).withColumn(
        _BLOCK_COL, F.spark_partition_id()
    )
    # The window requires partitioning by block. Hashing would put several blocks in one task.
    return blocks.repartitionById(get_shuffle_partitions(df.sparkSession), _BLOCK_COL)


def _within_block_window(order_by: Sequence[str | Column]) -> WindowSpec:
    return Window.partitionBy(_BLOCK_COL, _GROUP_COL).orderBy(*order_by)


def _cross_block_window() -> WindowSpec:
    return Window.partitionBy(_GROUP_COL).orderBy(_BLOCK_COL)


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _propagate_across_blocks(
    partials: DataFrame,
    summary_cols: Sequence[str],
    cross_block_exprs: dict[str, Column],
) -> DataFrame:
    """Evaluate `cross_block_exprs` on the boundary groups' `summary_cols` and join the results back."""
    group_summary = F.struct(_GROUP_COL, *summary_cols)
    first_and_last = F.array_distinct(
        F.array(F.min(group_summary), F.max(group_summary))
    )
    boundary_groups = (
        partials.groupBy(_BLOCK_COL)
        .agg(first_and_last.alias("ends"))
        .select(_BLOCK_COL, F.inline("ends"))
    )
    # Safe to broadcast: at most two rows per shuffle partition, regardless of data size.
    cross_block_values = boundary_groups.withColumns(cross_block_exprs).drop(
        *summary_cols
    )
    return partials.join(
        F.broadcast(cross_block_values), [_BLOCK_COL, _GROUP_COL], "left"
    )
