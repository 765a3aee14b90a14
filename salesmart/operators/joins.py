"""Skew-aware joins between a large table and a dimension of any size.

No broadcast hints are used. Spark automatically broadcasts dimensions within
`spark.sql.autoBroadcastJoinThreshold`; larger ones use a shuffle join with salted hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.frames import estimated_bytes, materialize, unused_column_name
from salesmart.session import get_shuffle_partitions

MIN_HOT_KEY_ROWS = 100
KEY_SAMPLE_BYTES = 256 * 1024 * 1024

_FILTERING_JOINS = ("left_semi", "left_anti")
_JOIN_TYPES = ("left", "inner", *_FILTERING_JOINS)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the auto-broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def with_measured_size(df: DataFrame) -> DataFrame:
    """Materialize a join input likely much smaller than its source, unless already broadcastable.

    Spark assumes that filters and aggregates keep all rows, so it would shuffle the large side of
    the join before runtime statistics arrive. Materializing exposes the true size at planning time.
    """
    return df if is_broadcastable(df) else materialize(df.hint("rebalance"))


def lookup(
    rows: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to `dimension`, keeping one copy of the join key. Null keys never match.

    Intended for rows already aggregated by the join key; otherwise use `balanced_lookup`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in _JOIN_TYPES:
        raise ValueError(f"a lookup is one of {_JOIN_TYPES}, not {how!r}")
    ambiguous_cols = sorted(set(rows.columns) & set(dimension.columns) - set(keys))
    if ambiguous_cols and how not in _FILTERING_JOINS:
        raise ValueError(
            f"both sides of the join on {keys} have the columns {ambiguous_cols}"
        )
    return rows.join(dimension, keys, how)


class HotKeys:
    """Detects key values that would cause partition skew, caching the result per column.

    Detection is based on a sample. It affects only a join's partitioning, never its result.
    """

    def __init__(self, rows: DataFrame, at_least: int = MIN_HOT_KEY_ROWS):
        self.rows = rows
        self._at_least = at_least
        self._salts = {}

    def salts(self, key: str) -> dict:
        """Return the salt count for each non-null key value that fills over half a partition.

        Salt counts are powers of two and sum to at most four times the number of partitions.
        """
        if key not in self._salts:
            self._salts[key] = self._measure(key)
        return self._salts[key]

    def _measure(self, key: str) -> dict:
        n_half_partitions = 2 * get_shuffle_partitions(self.rows.sparkSession)
        keys_df = self.rows.select(F.col(key).alias("key")).dropna()
        fraction = min(1.0, KEY_SAMPLE_BYTES / max(estimated_bytes(keys_df), 1))
        counts_df = keys_df.sample(fraction=fraction, seed=0).rollup("key").count()
        top_counts = dict(
            counts_df.orderBy(F.desc("count"), "key").take(n_half_partitions + 1)
        )
        half_partition_rows = top_counts.pop(None, 0) / n_half_partitions
        return {
            value: 2 ** math.ceil(math.log2(count / half_partition_rows))
            for value, count in top_counts.items()
            if count > half_partition_rows and count >= self._at_least * fraction
        }


def balanced_lookup(
    rows: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    probe: DataFrame | HotKeys | None = None,
    keys_repeat: bool = False,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Perform a `lookup` that tolerates any degree of skew from hot or null join keys.

    If `rows` is small, such as a streaming micro-batch, a large dimension is first pruned to the
    referenced keys. If the join still needs a shuffle, each hot key is salted in proportion to its
    frequency, and only its dimension rows are replicated. With `keys_repeat`, hot keys in the
    dimension are salted too, and their matches in `rows` are replicated.

    For a composite key, the first column must be the one that identifies a dimension row. `probe`
    is a cheaper source of that column than `rows` and must contain all of its values. Salts are
    derived from the input partition ID and a hash of the `spread_by` columns.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(dimension):
        return lookup(rows, dimension, keys, how)
    if not isinstance(probe, HotKeys):
        probe = HotKeys(rows if probe is None else probe)
    keys_df = probe.rows.select(keys[0])
    if is_broadcastable(keys_df):
        dimension = with_measured_size(
            lookup(dimension, keys_df.distinct(), keys[0], "left_semi")
        )
        if is_broadcastable(dimension):
            return lookup(rows, dimension, keys, how)

    dim_salts = {}
    if keys_repeat and how not in _FILTERING_JOINS:
        # From this threshold up, a row's matches outnumber its replicas.
        min_hot_rows = max(
            4 * get_shuffle_partitions(rows.sparkSession), MIN_HOT_KEY_ROWS
        )
        dim_salts = HotKeys(dimension, at_least=min_hot_rows).salts(keys[0])
    fact_salts = {
        value: n for value, n in probe.salts(keys[0]).items() if value not in dim_salts
    }
    return _salted_lookup(rows, dimension, keys, how, fact_salts, dim_salts, spread_by)


def _salted_lookup(
    rows: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str,
    fact_salts: Mapping,
    dim_salts: Mapping,
    spread_by: Sequence[str],
) -> DataFrame:
    key = F.col(keys[0])
    salt_col, match_col = (
        unused_column_name(rows, dimension) + name for name in ("salt", "found")
    )

    def add_salt(
        df: DataFrame, n_salts: Column, hash_cols: Sequence[str] = ()
    ) -> DataFrame:
        # The input partition ID spreads even identical rows and, unlike a random salt, is
        # deterministic across task retries.
        salt_source = F.spark_partition_id() + (
            F.hash(*hash_cols).cast("long") if hash_cols else 0
        )
        return df.withColumn(salt_col, F.pmod(salt_source, n_salts).cast("int"))

    def replicate(df: DataFrame, salt_counts: Mapping) -> DataFrame:
        if not salt_counts:
            return df
        max_salt = F.col(salt_col) + _number_of_salts(key, salt_counts) - 1
        return df.withColumn(salt_col, F.explode(F.sequence(salt_col, max_salt)))

    n_null_salts = F.when(key.isNull(), 2 * get_shuffle_partitions(rows.sparkSession))
    left_df = add_salt(
        rows, n_null_salts.otherwise(_number_of_salts(key, fact_salts)), spread_by
    )
    right_df = replicate(
        add_salt(dimension.where(key.isNotNull()), _number_of_salts(key, dim_salts)),
        fact_salts,
    )
    if not dim_salts:
        return lookup(left_df, right_df, [*keys, salt_col], how).drop(salt_col)
    # A hot dimension key always has matches, so drop replicas that find none for their salt value.
    flagged_df = right_df.withColumn(match_col, F.lit(True))
    joined_df = lookup(
        replicate(left_df, dim_salts), flagged_df, [*keys, salt_col], how
    )
    return joined_df.where(
        F.col(match_col) | (_number_of_salts(key, dim_salts) == 1)
    ).drop(salt_col, match_col)


def _number_of_salts(key: Column, salt_counts: Mapping) -> Column:
    """Return the key's salt count, using one set lookup per power of two instead of per hot key."""
    n_salts = F.lit(1)
    for n in sorted(set(salt_counts.values())):
        key_values = [value for value in salt_counts if salt_counts[value] == n]
        n_salts = F.when(key.isin(key_values), n).otherwise(n_salts)
    return n_salts
