"""Tests for the corpus reports, using the sample corpus and synthetic rows."""

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import queries, queries_sql
from salesmart.operators.frames import create_small_df
from tests.compare import assert_matches_sql, assert_same_rows, to_sorted_rows
from tests.llm.corpus import documents
from tests.llm.test_simhash import reference_simhash


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name", ["archived_pages", "benchmark_overlap", "repeated_passages"]
)
def test_reports_match_reference_sql_on_sample_corpus(spark, small_shop, name):
    reference_sql = getattr(queries_sql, name.upper())
    assert_matches_sql(
        getattr(queries, name)(spark, small_shop), reference_sql, small_shop
    )


def test_revisits_match_reference_sql(spark, tmp_path):
    rows = [
        (page_id, None, [None, "x" * 999, "é" * 500][page_id % 3])
        for page_id in range(12)
    ]
    pages = create_small_df(spark, rows, "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    report = queries.archived_pages(spark, str(tmp_path))
    assert_matches_sql(report, queries_sql.ARCHIVED_PAGES, str(tmp_path))


def test_predicts_held_out_languages_without_label_leakage(spark, small_shop, tmp_path):
    docs = queries.read_table(spark, small_shop)
    report = queries.predicted_languages(spark, small_shop).toArrow()
    labels = dict(docs.select("doc_id", "lang").collect())
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    predictions = {
        row["doc_id"]: row["lang_pred"] for row in report.to_pylist() if row["held_out"]
    }
    assert sorted(predictions) == sorted(held_out_ids)
    assert (
        np.mean([predictions[doc_id] == labels[doc_id] for doc_id in held_out_ids])
        >= 0.95
    )

    corrupted_lang = F.when(F.col("doc_id").isin(held_out_ids), "wrong").otherwise(
        F.col("lang")
    )
    docs.withColumn("lang", corrupted_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(queries.predicted_languages(spark, str(tmp_path)), report)


def test_digests_and_lists_use_documented_format(spark, tmp_path):
    text, data_dir = "é a@example.org", str(tmp_path)
    docs = documents(spark, [(1, text), (2, None)])
    docs.coalesce(1).write.parquet(f"{data_dir}/documents.parquet")
    assert to_sorted_rows(queries.personal_data(spark, data_dir)) == [
        (1, 1, 0, 0, 0, sha256("email:2:15"), "email:2:15"),
        (2, 0, 0, 0, 0, sha256(""), ""),
    ]
    assert to_sorted_rows(queries.simhash_groups(spark, data_dir)) == [
        (1, f"{reference_simhash(text):016x}", 1),
        (2, "0" * 16, 2),
    ]
    assert to_sorted_rows(queries.piece_encodings(spark, data_dir)) == [
        (1, 6, sha256("1233,264,28818,7476,28723,1909"), sha256(text)),
        (2, 0, sha256(""), sha256("")),
    ]
