"""Tests for the corpus pipeline. All texts and addresses are synthetic."""

import pytest

import corpus_pipeline
from salesmart.operators.frames import create_small_df
from salesmart.sources import files
from tests.llm.corpus import SYLLABLES, generate_text, with_conflicting_columns

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(500, 30)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 80, lang), lang)
    for doc_id, lang in enumerate([*SYLLABLES] * 10)
]


def table(spark, rows):
    return create_small_df(
        spark, [(*row, None, len(row[1] or "")) for row in rows], DOCS_SCHEMA
    )


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark = create_small_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, folder):
    long_text = generate_text(101, 50_000)
    prefix = generate_text(102, 40)
    injected_rows = [
        (100, "1234 !!! 5678", "aa"),
        (101, long_text, "aa"),
        (102, f"{long_text} thing", "aa"),
        (103, CLEAN_DOCS[0][1], "aa"),
        (104, f"{generate_text(104, 40)} {BENCHMARK_ITEM}", "aa"),
        (105, f"{prefix} kim@example.org", None),
    ]
    table(spark, CLEAN_DOCS + injected_rows).coalesce(2).write.parquet(
        f"{folder}/documents.parquet"
    )
    rows = sorted(corpus_pipeline.run(spark, folder).collect())
    expected = [*CLEAN_DOCS, injected_rows[1], (105, f"{prefix} <EMAIL>", "aa")]
    assert [row[:3] for row in rows] == expected
    assert all(row.n_chars == len(row.text) and row.round_trips for row in rows)
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in rows)


@pytest.mark.parametrize(
    ("stage", "n_kept"),
    [
        (stage, n)
        for (_, stage), n in zip(corpus_pipeline.STAGES, [4, 3, 6, 6, 6], strict=True)
    ],
)
def test_each_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, folder, stage, n_kept
):
    rows = [
        CLEAN_DOCS[0],
        *CLEAN_DOCS[:2],
        (None, CLEAN_DOCS[1][1], None),
        (None, None, None),
        (7, "", "aa"),
    ]
    extra_columns = [
        "score",
        "lang_pred",
        "fingerprint",
        "spans",
        "n_hit",
        "decoded",
        "doc",
    ]
    docs = with_conflicting_columns(table(spark, rows).coalesce(1), *extra_columns)
    result = stage(spark, docs, folder)
    assert result.dtypes[: len(docs.columns)] == docs.dtypes
    assert (
        result.select(*extra_columns).collect()
        == [("in the way",) * len(extra_columns)] * n_kept
    )


def test_intermediate_output_is_deleted_after_next_stage_is_written(
    spark, folder, monkeypatch
):
    input_paths, exists_by_stage = [], []

    def spy_stage(spark, docs, _):
        input_paths.append(docs.inputFiles()[0])
        exists_by_stage.append([files.exists(spark, path) for path in input_paths])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", spy_stage)] * 4)
    table(spark, CLEAN_DOCS).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == len(CLEAN_DOCS)
    assert exists_by_stage[-1] == [True, False, False, True]
    assert [files.exists(spark, path) for path in input_paths] == [
        True,
        False,
        False,
        False,
    ]


def test_empty_corpus_returns_no_rows(spark, folder):
    table(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
