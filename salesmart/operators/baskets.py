"""Frequent item pair mining for market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.aggregates import count_rows
from salesmart.operators.frames import materialize
from salesmart.operators.joins import balanced_lookup, lookup


def find_frequent_pairs(basket_items_df: DataFrame) -> DataFrame:
    """Return pairs (`item` < `other`) that co-occur in at least two baskets, with `n_together`.

    `basket_items_df` must have distinct, non-null (`basket`, `item`) rows and is scanned multiple
    times. `n_together` counts shared baskets; `n_item` and `n_other` count each item's baskets.

    The self-join skips each item's largest basket. Any pair sharing two baskets is still found in
    another basket, and a lookup then adds the skipped one if it contains both items. A single
    outlier basket therefore generates no candidate pairs, and the counts remain exact.
    """
    basket_sizes_df = count_rows(basket_items_df, ["basket"], "size")
    frequent_items_df = materialize(
        balanced_lookup(basket_items_df, basket_sizes_df, "basket", spread_by=["item"])
        .groupBy("item")
        .agg(
            F.count("*").alias("n_item"),
            F.max_by("basket", F.struct("size", "basket")).alias("largest"),
        )
        .where(F.col("n_item") > 1)
    )
    df = balanced_lookup(
        basket_items_df, frequent_items_df, "item", "inner", spread_by=["basket"]
    )
    df = materialize(df)
    right_df = df.select(
        "basket", F.col("item").alias("other"), F.col("n_item").alias("n_other")
    )

    left_df = df.where(F.col("basket") != F.col("largest"))
    pairs_df = balanced_lookup(
        left_df, right_df, "basket", "inner", keys_repeat=True, spread_by=["item"]
    )
    pair_cols = ["item", "other", "n_item", "n_other"]
    counts_df = count_rows(
        pairs_df.where("item < other"),
        [*pair_cols, F.col("largest").alias("basket")],
        "n",
    )
    membership_df = right_df.select("basket", "other", F.lit(1).alias("in_largest"))
    return (
        lookup(counts_df, membership_df, ["basket", "other"])
        .select(
            *pair_cols,
            (F.col("n") + F.coalesce("in_largest", F.lit(0))).alias("n_together"),
        )
        .where(F.col("n_together") > 1)
    )
