"""Document fingerprints using bottom-k MinHash sketches of word shingles (Broder, 1997).

A sketch holds the k smallest shingle hashes, a uniform sample of the distinct shingles. Sketches
are mergeable: the k smallest values across two sketches are the sketch of the union. Comparing two
sketches estimates the similarity of their shingle sets. A sketch with fewer than k values contains
the full set, so estimates between such sketches are exact. Otherwise the error is about
1 / sqrt(k).

Sketches are stored as an ascending `array<long>`. This module uses only built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.batches import text_or_empty
from salesmart.operators.frames import unused_column_name

K = 128
SHINGLE_WORDS = 5


def sketch(text: Column, k: int = K, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's bottom-k sketch. Words are split on ASCII whitespace and not normalized.

    A text with fewer than `shingle_words` words is a single shingle. A text that is null or has no
    words produces an empty sketch.
    """

    def hash_shingles(words: Column) -> Column:
        n_shingles = F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        starts = F.slice(words, 1, n_shingles)
        return F.transform(
            starts, lambda _, i: F.xxhash64(F.slice(words, i + 1, shingle_words))
        )

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S+"), 0)
    return _bottom_k(
        _evaluate_once(
            F.transform(words, lambda word: F.xxhash64(word)), hash_shingles
        ),
        k,
    )


def with_sketches(
    docs: DataFrame,
    text_col: str = "text",
    k: int = K,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add `sketch` and estimated `n_shingles` columns, overwriting any with the same names."""
    sketches_df = docs.withColumn(
        "sketch", sketch(text_or_empty(text_col), k, shingle_words)
    )
    return sketches_df.withColumn(
        "n_shingles", estimate_distinct_shingles(F.col("sketch"), k)
    )


def merge(left: Column, right: Column, k: int = K) -> Column:
    """Merge two sketches into the sketch of their union. A null sketch is treated as empty.

    To reproduce the sketch of a full text, its chunks must overlap by `shingle_words - 1` words.
    """
    return _bottom_k(F.concat(_or_empty(left), _or_empty(right)), k)


def merge_sketches(
    df: DataFrame, keys: Sequence[str], sketch_col: str = "sketch", k: int = K
) -> DataFrame:
    """Group by `keys`, including null keys, and merge the `sketch_col` sketches in each group.

    Each task emits only its k smallest distinct hashes per key, regardless of group size.
    """
    hash_col = unused_column_name(df)
    rank_col = f"{hash_col}rank"
    exploded_df = df.select(*keys, F.explode_outer(sketch_col).alias(hash_col))
    hash_rank = F.dense_rank().over(
        Window.partitionBy(*keys).orderBy(F.asc_nulls_last(hash_col))
    )
    bottom_k_df = (
        exploded_df.distinct()
        .withColumn(rank_col, hash_rank)
        .where(F.col(rank_col) <= k)
    )
    return bottom_k_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(hash_col)).alias(sketch_col)
    )


def estimate_jaccard(left: Column, right: Column, k: int = K) -> Column:
    """Estimate the Jaccard similarity of two shingle sets from sketches; 1 if both are empty."""
    union = merge(left, right, k)
    intersection = F.array_intersect(
        F.array_intersect(_or_empty(left), _or_empty(right)), union
    )
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def estimate_containment(query: Column, reference: Column, k: int = K) -> Column:
    """Estimate the fraction of `query` shingles contained in `reference`; 1 if `query` is empty.

    Only hashes small enough to appear in the `reference` sketch can be compared. Returns null if
    the query text is so much shorter that it has no such hash.
    """
    query, reference = _or_empty(query), _or_empty(reference)
    comparable = F.filter(
        query, lambda value: F.coalesce(value <= F.get(reference, k - 1), F.lit(True))
    )
    containment = F.try_divide(
        F.size(F.array_intersect(query, reference)), F.size(comparable)
    )
    return F.when(F.size(query) == 0, 1.0).otherwise(containment)


def estimate_distinct_shingles(hashes: Column, k: int = K) -> Column:
    """Estimate the distinct shingle count with the k-minimum-values (KMV) estimator."""
    kth_fraction = (F.get(hashes, k - 1).cast("double") + 2.0**63) / 2.0**64
    return F.coalesce(
        F.try_divide(F.lit(k - 1), kth_fraction),
        F.size(_or_empty(hashes)).cast("double"),
    )


def to_hex(hashes: Column) -> Column:
    """Encode a sketch as a hexadecimal string with 16 digits per hash."""
    hex_values = F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(hex_values, ""))


def _bottom_k(values: Column, k: int) -> Column:
    if k < 2:
        raise ValueError("a sketch holds at least two values")
    return F.slice(F.sort_array(F.array_distinct(values)), 1, k)


def _or_empty(values: Column) -> Column:
    return F.coalesce(values, F.array())


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` without re-evaluating `value` for every element inside a lambda."""
    return F.transform(F.array(value), func)[0]
