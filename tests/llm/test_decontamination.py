import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm import decontamination
from salesmart.llm.batches import concat_ranges
from salesmart.llm.decontamination import find_contamination, remove_spans
from salesmart.llm.fm_index import SEPARATOR, FmIndex, WaveletTree
from salesmart.operators.frames import materialize, create_small_df
from tests.compare import get_physical_plan, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

SYMBOLS = st.lists(st.integers(0, 4), max_size=150).map(
    lambda xs: [1, 2, 3, *xs, SEPARATOR]
)


def items(spark, rows):
    return create_small_df(spark, rows, "item_id long, text string")


def find_words(text: str | None) -> list[re.Match]:
    lowercased = (text or "").encode().lower().decode()
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_contamination(text: str | None, benchmark, window: int) -> dict:
    matches = find_words(text)
    words = [word[0] for word in matches]
    ids_by_ngram = {}
    for item_id, item in benchmark:
        item = [word[0] for word in find_words(item)]
        for ngram in zip(*(item[start:] for start in range(min(window, len(item))))):
            ids_by_ngram.setdefault(ngram, set()).add(item_id)
    hit_positions, item_ids = set(), set()
    for length in set(map(len, ids_by_ngram)):
        for start, ngram in enumerate(zip(*(words[start:] for start in range(length)))):
            if ngram in ids_by_ngram:
                hit_positions.update(range(start, start + length))
                item_ids |= ids_by_ngram[ngram] - {None}
    starts, ends = (
        sorted(i for i in hit_positions if i + step not in hit_positions)
        for step in (-1, 1)
    )
    spans = [
        {
            "first_word": a,
            "end_word": b + 1,
            "start": matches[a].start(),
            "end": matches[b].end(),
        }
        for a, b in zip(starts, ends)
    ]
    ids = sorted(map(str, item_ids))
    return {
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "spans": spans,
        "item_ids": ids,
    }


def assert_matches_brute_force(
    result_df, n_rows: int, benchmark, window: int = 10
) -> None:
    rows = (
        result_df.select("text", "n_words", "n_hit", "spans", "item_ids")
        .toArrow()
        .to_pylist()
    )
    assert len(rows) == n_rows
    for row in rows:
        assert row == {
            "text": row["text"],
            **brute_force_contamination(row["text"], benchmark, window),
        }


@settings(deadline=None)
@given(SYMBOLS)
def test_wavelet_tree_rank_matches_prefix_counts(symbols):
    tree = WaveletTree(np.array(symbols))
    positions = np.arange(len(symbols) + 1)
    ranks_of_two = tree.rank(np.full(len(positions), 2), positions)
    assert ranks_of_two.tolist() == [symbols[:n].count(2) for n in positions]
    decoded, ranks = tree.symbol_and_rank(positions[:-1])
    assert decoded.tolist() == symbols
    assert ranks.tolist() == [
        symbols[:n].count(symbol) for n, symbol in enumerate(symbols)
    ]


@settings(deadline=None)
@given(SYMBOLS, st.lists(st.integers(1, 3), min_size=1, max_size=4), st.integers(1, 20))
def test_fm_index_locates_all_occurrences(symbols, pattern, sample_interval):
    index = FmIndex(np.array(symbols), sample_interval)
    rows = concat_ranges(*index.search(np.array([pattern]), np.array([len(pattern)])))
    expected = [
        n for n in range(len(symbols)) if symbols[n : n + len(pattern)] == pattern
    ]
    assert sorted(index.locate(rows)) == expected


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 900, "block_bytes": 60}])
def test_results_are_independent_of_shard_and_block_size(spark, options):
    rng = random.Random(1)

    def make_random_text(min_words: int, max_words: int) -> str:
        return " ".join(
            rng.choices(["a", "A,", "é", "-b_"], k=rng.randint(min_words, max_words))
        )

    benchmark = [(item_id, make_random_text(3, 6)) for item_id in range(7, 16)]
    docs_df = documents(
        spark, [(doc_id, make_random_text(0, 40)) for doc_id in range(100)]
    )
    result_df = find_contamination(
        docs_df, items(spark, benchmark), window=4, **options
    )
    assert_matches_brute_force(result_df, 100, benchmark, window=4)


def test_additional_blocks_materialize_only_matches(spark, no_broadcast, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    benchmark = [(item_id, generate_text(item_id, 12)) for item_id in range(8)]
    all_items = " and ".join(text for _, text in benchmark)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 30) for seed in range(100, 150)),
        *[all_items] * 200,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(texts)), "digest", "hits"
    )
    result_df = find_contamination(
        docs_df, items(spark, benchmark), block_bytes=len(all_items) // 3
    )
    assert_matches_brute_force(result_df, len(texts), benchmark)
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert max(df.count() for df in materialized_dfs) == 1


def test_edge_cases_match_brute_force(spark):
    item_text = generate_text(1, 14)
    null_id_text = generate_text(2, 10)
    parts = item_text.split(" ", 7)
    benchmark = [
        *enumerate(EDGE_CASE_TEXTS),
        (9, item_text),
        (9, item_text),
        (10, item_text),
        (None, null_id_text),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        item_text.upper(),
        item_text.upper(),
        null_id_text,
        f"{generate_text(3, 150_000)} {item_text}",
    ]
    rows = [*enumerate(texts), (None, " ".join(parts[:7])), (None, parts[7])]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_words", "spans", "n_hit", "item_id"
    )
    result_df = find_contamination(
        docs_df, with_conflicting_columns(items(spark, benchmark), "doc_id")
    )
    assert_matches_brute_force(result_df, len(rows), benchmark)
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    ("texts", "benchmark"),
    [([], [(1, "x")]), (["x"], []), ([None], [(1, "x")]), (["x"], [(1, None)])],
)
def test_handles_empty_and_null_inputs(spark, texts, benchmark):
    result_df = find_contamination(
        documents(spark, enumerate(texts)), items(spark, benchmark)
    )
    assert_matches_brute_force(result_df, len(texts), benchmark)


def test_removes_contaminated_spans(spark):
    docs_df = documents(
        spark, enumerate(["Été: One, two three! Été", "one three", None])
    )
    result_df = find_contamination(
        docs_df, items(spark, [(1, "one two three")]), window=2
    )
    assert to_sorted_rows(remove_spans(result_df).select("text")) == [
        (None,),
        ("one three",),
        ("Été: ! Été",),
    ]
