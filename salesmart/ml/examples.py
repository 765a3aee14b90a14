"""Prepare examples from sales: filtering, label encoding and train/test splitting."""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from salesmart.operators.frames import cached
from salesmart.schema import CATEGORY_NAME, LINE_REVISION_KEY, ORDER_LINE_KEY
from salesmart.star import StarSchema

FEATURES = ("order_quantity", "sales_amount", "freight")
SEED = 42
TRAIN_PERCENT = 80
# Category names are stored in the model, so their cardinality must be bounded.
MAX_CATEGORIES = 1000

_SPLIT_HASH_COLUMN = "lot_of_seed_{}"


class Split(NamedTuple):
    train: DataFrame
    test: DataFrame


def is_usable(features: Sequence[str] = FEATURES) -> Column:
    """Check that all features are non-null and non-negative. Sales returns have negative values."""
    return reduce(operator.and_, (F.col(feature) >= 0 for feature in features))


def select_usable_examples(star: StarSchema, *extra_columns: str) -> DataFrame:
    """Select usable sales that have a `category` and join to the dimensions of `extra_columns`.

    Other sales are dropped, never imputed. Duplicates and revisions are kept.
    """
    sales = star.where(is_usable()).sales_with(
        CATEGORY_NAME, *extra_columns, how="inner"
    )
    return sales.where(F.isnotnull(CATEGORY_NAME)).select(
        *LINE_REVISION_KEY,
        F.col(CATEGORY_NAME).alias("category"),
        *(F.col(feature).cast("double") for feature in FEATURES),
        *extra_columns,
    )


def example_counts(star: StarSchema) -> DataFrame:
    """Return one row with counts of sales, usable examples and excluded sales by reason."""
    has_category = F.isnotnull(CATEGORY_NAME)
    n_examples = F.count_if(has_category & is_usable())
    return star.sales_with(CATEGORY_NAME).agg(
        F.count("*").alias("n_sales"),
        n_examples.alias("n_examples"),
        F.count_if(~has_category).alias("n_without_category"),
        (F.count_if(has_category) - n_examples).alias("n_with_unusable_features"),
    )


def summarize_categories(examples: DataFrame, *aggregates: Column) -> list[Row]:
    """Collect `n_examples` and `aggregates` per `category`, by descending count and then name."""
    summary = examples.groupBy("category").agg(
        F.count("*").alias("n_examples"), *aggregates
    )
    rows = summary.orderBy(F.desc("n_examples"), "category").take(MAX_CATEGORIES + 1)
    if len(rows) > MAX_CATEGORIES:
        raise ValueError(
            f"there are more than {MAX_CATEGORIES} categories to tell apart"
        )
    return rows


def category_counts(examples: DataFrame) -> dict[str, int]:
    """Return the number of examples per category, in label order."""
    return dict(summarize_categories(examples))


def label(categories: Sequence[str]) -> Column:
    """Build MLlib's `label` column from the index of each row's category in `categories`."""
    names = F.lit(list(categories)).cast("array<string>")
    label_index = (F.array_position(names, F.col("category")) - 1).cast("double")
    # Providing the number of classes saves MLlib a pass. Its tree models require at least two.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(categories), 2)}}
    return label_index.alias("label", metadata=metadata)


def build_assembler(columns: Sequence[str]) -> VectorAssembler:
    """Build an assembler that packs `columns`, in order and unscaled, into a `features` vector."""
    return VectorAssembler(inputCols=list(columns), outputCol="features")


def _split_hash(seed: int, columns: Sequence[str] = ()) -> Column:
    """Return a seeded hash of the order line key, stable across runs and for all rows of a line.

    Reuses the precomputed hash column if it is present in `columns`.
    """
    if _SPLIT_HASH_COLUMN.format(seed) in columns:
        return F.col(_SPLIT_HASH_COLUMN.format(seed))
    digest = F.md5(F.concat_ws("|", F.lit(seed), *ORDER_LINE_KEY))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def is_held_out(
    train_percent: int = TRAIN_PERCENT, seed: int = SEED, columns: Sequence[str] = ()
) -> Column:
    """Check if a row is in the test set. Duplicates and revisions cannot leak across the split."""
    return _split_hash(seed, columns) % 100 >= train_percent


def fold_number(n_folds: int, seed: int = SEED, columns: Sequence[str] = ()) -> Column:
    """Assign a cross-validation fold using digits of the split hash that `is_held_out` ignores."""
    return (F.floor(_split_hash(seed, columns) / 100) % n_folds).cast("int")


def split(
    star: StarSchema, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> Split:
    """Split the usable examples into train and test sets. Sales are split before any join."""
    held_out = is_held_out(train_percent, seed)
    return Split(
        select_usable_examples(star.where(~held_out)),
        select_usable_examples(star.where(held_out)),
    )


@contextmanager
def cached_split(
    star: StarSchema, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> Iterator[Split]:
    """Yield the same examples as `split` from one scan of the sales, cached within the context.

    Hashing a sale costs more than reading it, so the split hash is cached for `fold_number`.
    """
    hashed = select_usable_examples(star).withColumn(
        _SPLIT_HASH_COLUMN.format(seed), _split_hash(seed)
    )
    with cached(hashed) as examples:
        held_out = is_held_out(train_percent, seed, examples.columns)
        yield Split(examples.where(~held_out), examples.where(held_out))
