"""Top-k ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    order_by: Sequence[str | Column],
    k: int,
    rank_col: str = "rank",
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the first `k` rows by `order_by`, overall or `within` each group, ranked from 1.

    Each task emits only its local top `k` rows per group, so a full group is never shuffled to one
    task. `order_by` should end with a unique column to break ties deterministically.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    if not within:
        return df.orderBy(*order_by).limit(k).withColumn(rank_col, row_number)
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)
