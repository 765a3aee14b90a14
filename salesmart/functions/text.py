"""Text matching and column name normalization."""

from __future__ import annotations

import operator
import re
import string
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_START = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


def like_any(column: str, patterns: Sequence[str]) -> Column:
    """Check whether the column matches any case-sensitive LIKE pattern. Null never matches."""
    return reduce(
        operator.or_,
        (F.col(column).like(pattern) for pattern in patterns),
        F.lit(False),
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def snake_case(name: Column) -> Column:
    """Convert a string column to snake_case, inserting '_' before each non-leading capital.

    `SalesAmount` becomes `sales_amount`, and `PromotionID` becomes `promotion_i_d`.
    """

    def convert_char(character: Column, index: Column) -> Column:
        lower = F.lower(character)
        is_upper = character.rlike(r"\p{Lu}") & (lower != character)
        return (
            F.when(index == 0, lower)
            .when(is_upper, F.concat(F.lit("_"), lower))
            .otherwise(character)
        )

    # Per-character Unicode case mapping is slow and rarely needed, so ASCII names take a fast path.
    unicode_result = F.array_join(F.transform(F.split(name, ""), convert_char), "")
    separated = F.regexp_replace(name, r"(?!\A)(?=[A-Z])", "_")
    ascii_result = F.translate(
        separated, string.ascii_uppercase, string.ascii_lowercase
    )
    return F.when(F.octet_length(name) == F.length(name), ascii_result).otherwise(
        unicode_result
    )


def snake_case_name(name: str, keep_acronyms: bool = False) -> str:
    """Convert a column name using the same rules as `snake_case`.

    With `keep_acronyms`, `PromotionID` becomes `promotion_id` instead of `promotion_i_d`.
    """
    if keep_acronyms:
        return _WORD_START.sub("_", name).lower()
    starts = [
        index for index, letter in enumerate(name) if index == 0 or letter.isupper()
    ]
    return "_".join(
        name[start:end] for start, end in zip(starts, [*starts[1:], None])
    ).lower()
