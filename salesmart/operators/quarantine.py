"""Quarantine invalid rows in the same pass that writes the valid ones.

Rows are tagged with an outcome column and partitioned by it on write. This produces two Parquet
tables, `outcome=accepted` and `outcome=quarantined`, which are committed together atomically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTCOME = "outcome"
OUTCOME_PARTITION_COLUMNS = (OUTCOME,)


def outcome(is_valid: Column) -> Column:
    """Build the outcome column: "accepted" where `is_valid` is true, otherwise "quarantined"."""
    return F.when(is_valid, "accepted").otherwise("quarantined").alias(OUTCOME)


def is_accepted() -> Column:
    """Return a predicate that is true for rows tagged as accepted."""
    return F.col(OUTCOME) == "accepted"


def accepted(df: DataFrame) -> DataFrame:
    """Return the accepted rows, without the outcome column."""
    return df.where(is_accepted()).drop(OUTCOME)


def quarantined(df: DataFrame) -> DataFrame:
    """Return the quarantined rows, without the outcome column."""
    return df.where(~is_accepted()).drop(OUTCOME)
