"""Key-based upserts of incoming rows into existing data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.aggregates import max_row_per_key
from salesmart.operators.frames import unused_column_name
from salesmart.operators.joins import balanced_lookup, is_broadcastable, lookup


def upsert_rows(
    existing: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    has_duplicate_keys: bool = False,
) -> DataFrame:
    """Return `updates` plus the existing rows whose key is not in `updates`.

    Set `has_duplicate_keys` if any number of existing rows may share a key.
    """
    join = balanced_lookup if has_duplicate_keys else lookup
    unchanged = join(existing, updates.select(*keys), keys, "left_anti")
    return unchanged.unionByName(updates).select(*existing.columns)


def upsert_range_partitioned(
    existing: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    matched_keys: DataFrame,
) -> DataFrame:
    """Like `upsert_rows`, but `existing` and the result are both range-partitioned by key.

    `matched_keys` holds the keys present on both sides. If Spark will broadcast them, the existing
    rows keep their partitioning and only the updates are shuffled. Otherwise both sides are
    repartitioned by range in one shuffle. That sends all rows for a key to one task, so each key
    should have few rows. `updates` must not contain null keys.
    """
    if is_broadcastable(matched_keys):
        unchanged = lookup(existing, matched_keys, keys, "left_anti").select(
            *existing.columns
        )
        return unchanged.unionByName(
            updates.repartitionByRange(*keys).sortWithinPartitions(*keys)
        )
    is_new_col, keep_col = (
        unused_column_name(existing) + suffix for suffix in ("new", "stays")
    )
    combined = existing.withColumn(is_new_col, F.lit(False)).unionByName(
        updates.withColumn(is_new_col, F.lit(True))
    )
    is_latest = F.col(is_new_col) == F.max(is_new_col).over(Window.partitionBy(*keys))
    flagged = combined.repartitionByRange(*keys).withColumn(keep_col, is_latest)
    return flagged.where(F.col(keep_col)).drop(is_new_col, keep_col)


def select_newer_versions(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return `incoming` rows (one per key) with a new key or a higher version than any stored.

    The `replaced` struct holds the existing row with the highest version, or null for a new key.
    If the incoming keys can be broadcast, the existing rows are filtered to them first, so the
    table is scanned but not shuffled. With more keys, that semi join would itself need the shuffle.
    """
    if is_broadcastable(incoming.select(*keys)):
        existing = lookup(existing, incoming.select(*keys), keys, "left_semi")
    value_cols = [column for column in existing.columns if column not in keys]
    joined = lookup(
        incoming, existing.select(*keys, F.struct(*value_cols).alias("replaced")), keys
    )
    replaced = F.col("replaced")
    latest = max_row_per_key(joined, keys, [replaced[version_col]])
    return latest.where(
        replaced.isNull() | (F.col(version_col) > replaced[version_col])
    )
