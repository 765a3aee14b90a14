"""Corpus reports, each of which applies one operator to a full table in a data directory.

Large values, such as texts and token ids, are reported as digests so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    decontamination,
    language_id,
    pieces,
    pii,
    simhash,
    substring_dedup,
    warc,
)
from salesmart.llm.pii_patterns import KINDS
from salesmart.operators.frames import materialize, repartition_to_cores
from salesmart.sources.files import create_scratch_folder


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `<name>.parquet` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document.

    The counts and `base_sha256` cover regex matches only; `spans` also includes model predictions.
    Spans are formatted as comma-separated `kind:start:end` entries.
    """

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(pattern_spans, lambda span: span.kind == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return pii.find_spans(read_table(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group.

    Uses 4-word shingles and a maximum Hamming distance of 4.
    """
    groups = simhash.group_near_duplicates(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to deduplicated WARC files and report the record stored for each page.

    `payload_bytes` and `payload_digest` describe the full payload, and `refers_to` is a revisit
    record's original page. Without `output_dir`, the archives last until the application exits.
    """
    archive_dir = output_dir or f"{create_scratch_folder(spark)}/archives"
    records = warc.build_response_records(read_table(spark, data_dir, "pages"))
    warc.write_archives(warc.deduplicate(records), archive_dir)

    archived_records = warc.read_archives(spark, archive_dir).withColumn(
        "n_bytes", F.length("payload")
    )
    headers = archived_records.select(
        "page_id", "record_id", "record_type", "payload_digest", "n_bytes"
    )
    return warc.resolve_revisits(materialize(headers), "page_id", "n_bytes").select(
        "page_id",
        F.coalesce("original.n_bytes", "n_bytes").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% `held_out` split from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, data_dir).withColumn("held_out", is_held_out)
    model = language_id.train(docs.where(~F.col("held_out")))
    return language_id.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded text."""
    docs = repartition_to_cores(read_table(spark, data_dir))
    return pieces.round_trip(docs, pieces.Vocabulary(model_path)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words per document are covered by benchmark 10-grams, and which items match."""
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's removed word count and a digest of its remaining text.

    A word is removed if it is part of a 13-gram that occurs in an earlier document.
    """
    deduplicated_docs = substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir)
    )
    return deduplicated_docs.withColumn("kept_sha256", F.sha2("kept_text", 256)).drop(
        "kept_text"
    )
