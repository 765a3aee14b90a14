"""From raw documents to token ids: a pipeline of five corpus operators.

    spark-submit --conf spark.checkpoint.dir=<shared dir> corpus_pipeline.py <corpus> <output>

The corpus directory contains `documents.parquet` and `benchmark.parquet`. Each stage consumes the
previous stage's output, and all but the last preserve their input columns. Every stage handles
empty tables, nulls, duplicate rows and extra columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontamination, language_id, pieces, pii, simhash
from salesmart.llm.queries import read_table
from salesmart.operators.frames import materialize_and_clean_up
from salesmart.session import build_session

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below `MIN_LANGUAGE_SCORE`.

    The language model is trained on the documents' own labels, and a null `lang` is filled with
    the prediction. If there are no labels, every document that contains a letter is kept.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(language_id.has_letter())
    return (
        language_id.identify_language(_pack_documents(docs), model)
        .where(F.col("score") >= MIN_LANGUAGE_SCORE)
        .withColumn(
            "doc", F.col("doc").withField("lang", F.coalesce("doc.lang", "lang_pred"))
        )
        .select("doc.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 4), keeping the smallest id in each cluster.

    Exact duplicates share a cluster, as do all texts that are null or have no words.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share ten consecutive words with a benchmark item. Null texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    contamination_df = decontamination.find_contamination(
        _pack_documents(docs), benchmark
    )
    return contamination_df.where(F.col("n_hit") == 0).select("doc.*")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. Null texts stay null."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trips` (whether the ids decode to the original text).

    Null text is treated as empty. Existing columns with these names are overwritten.
    """
    packed_df = _pack_documents(docs.drop("token_ids", "n_tokens", "round_trips"))
    return pieces.round_trip(packed_df, pieces.Vocabulary()).select(
        "doc.*",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents.

    Each stage's output is materialized as Parquet in the checkpoint directory and deleted once the
    next stage's output is written, so at most two versions of the corpus are stored at a time.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_table(spark, sf_dir)
        _, stage = STAGES[n_stages - 1]
        return materialize_and_clean_up(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select `text` and pack the row into a `doc` struct so operators cannot overwrite columns."""
    return docs.select("text", F.struct("*").alias("doc"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder of the documents and the benchmark")
    parser.add_argument("output", help="a new folder for the tokenized documents")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)
