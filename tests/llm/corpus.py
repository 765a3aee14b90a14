"""Small test corpora. All words, names and numbers are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.frames import create_small_df

SYLLABLES = {
    "aa": ["th", "ing", "er", "ou", "wh", "ly", "a"],
    "bb": ["sch", "ung", "ei", "ü", "ver", "tz", "a"],
    "cc": ["ción", "ñ", "os", "ado", "ll", "que", "a"],
    "dd": ["ка", "но", "ст", "ви", "ж", "ой"],
}

# Null, empty and blank texts, unusual whitespace, and characters of every UTF-8 byte length.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a\xa0b c\x1fd\x00e",
    "É é İ ß 漢字 \U0001f3d5 ▁",
]


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    """Generate `n_words` random words in a synthetic language."""
    rng = random.Random(seed)
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns."""
    return create_small_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or temporary columns."""
    return df.withColumns({name: F.lit("in the way") for name in (*names, "_", "a.b")})
