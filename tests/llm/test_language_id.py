import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import language_id
from salesmart.llm.language_id import identify_language, ngrams, train
from salesmart.operators.frames import create_small_df
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)


def make_labeled_df(spark, rows):
    return create_small_df(spark, rows, "lang string, text string")


def generate_samples(seeds, n_words: int) -> list[tuple]:
    return [
        (language, generate_text(seed, n_words, language))
        for language in SYLLABLES
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, generate_text(1, 9)),
        ("ee", None),
        ("ee", "123"),
        *[("aa", generate_text(1, 40))] * 300,
    ]
    train_df = with_conflicting_columns(
        make_labeled_df(spark, generate_samples(range(60), 40) + edge_cases),
        "hash",
        "number",
    )
    return train(train_df, max_texts_per_language=40, n_landmarks=48)


def test_extracts_character_ngrams_of_length_one_to_four(monkeypatch):
    padded = " ab, abé "
    substrings = {
        padded[n : n + length] for length in (1, 2, 3, 4) for n in range(len(padded))
    }
    assert len(ngrams("Ab, abÉ")) == len(substrings)
    unchunked_ngrams = ngrams(generate_text(1, 300))
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 7)
    assert np.array_equal(ngrams(generate_text(1, 300)), unchunked_ngrams)


def test_kernel_is_independent_of_block_width(monkeypatch):
    ngram_sets = [ngrams(text) for _, text in generate_samples(range(10), 12)]
    expected = [
        [len({*a} & {*b}) / (len(a) * len(b)) ** 0.5 for b in ngram_sets[:5]]
        for a in ngram_sets
    ]
    monkeypatch.setattr(language_id, "_NGRAMS_PER_PRODUCT", 37)
    assert (
        max(
            block.shape[1] for _, block in language_id._iter_presence_blocks(ngram_sets)
        )
        == 37
    )
    assert language_id._compute_kernel(ngram_sets, ngram_sets[:5]) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rows = identify_language(
        make_labeled_df(spark, generate_samples(range(100, 150), 6)), model
    ).collect()
    assert model.languages == sorted(SYLLABLES)
    assert np.mean([row.lang == row.lang_pred for row in rows]) >= 0.98
    assert all(0 <= row.score <= 1 for row in rows)


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rows = generate_samples(range(5), 12)
    mixed_texts = [
        f"{generate_text(n, 5, 'aa')} {generate_text(n, n, 'cc')}" for n in range(1, 9)
    ]

    def compute_kernel(texts) -> np.ndarray:
        left = [set(ngrams(text)) for text in texts]
        right = [set(ngrams(text)) for _, text in rows]
        return np.array(
            [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in right] for a in left]
        )

    targets = np.array(
        [[language == label for label in sorted(SYLLABLES)] for language, _ in rows]
    )
    gram = compute_kernel([text for _, text in rows]) + 0.1 * np.eye(len(rows))
    outputs = (compute_kernel(mixed_texts) @ np.linalg.solve(gram, targets)).clip(0)
    result_df = identify_language(
        documents(spark, enumerate(mixed_texts)),
        train(make_labeled_df(spark, rows), ridge=0.1),
    )
    scores = [row.score for row in sorted(result_df.collect())]
    assert scores == pytest.approx(outputs.max(axis=1) / outputs.sum(axis=1), abs=1e-3)


def test_handles_edge_case_rows(spark, model):
    text_with_long_prefix = "12 " * 200_000 + generate_text(1, 50, "dd")
    rows = [(1, None), (2, ""), (3, "42 -_- ²"), (4, text_with_long_prefix)]
    rows += [(None, generate_text(1, 9, "bb"))] * 2
    result_df = identify_language(
        with_conflicting_columns(documents(spark, rows), "lang_pred", "score"), model
    )
    assert to_sorted_rows(
        result_df.select("doc_id", "lang_pred", F.col("score") > 0)
    ) == [
        *[(None, "bb", True)] * 2,
        *((doc_id, "und", False) for doc_id in (1, 2, 3)),
        (4, "dd", True),
    ]
    assert identify_language(documents(spark, []), model).count() == 0


def test_language_is_undetermined_without_training_data(spark):
    result_df = identify_language(
        documents(spark, [(1, "text")]), train(make_labeled_df(spark, []))
    )
    assert to_sorted_rows(result_df) == [(1, "text", "und", 0)]
