import random
import re

import pytest

from salesmart.llm.substring_dedup import (
    plan_routes,
    remove_repeated_passages,
    window_lengths,
)
from tests.compare import get_physical_plan, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force_dedup(rows, window: int) -> list[tuple]:
    def enumerate_ngrams(words: list[str]):
        return enumerate(zip(*(words[start:] for start in range(window))))

    tokenized = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]
    rank = {doc_id: float("inf") if doc_id is None else doc_id for doc_id, _ in rows}
    min_rank = {}
    for doc_id, words in sorted(tokenized, key=lambda row: rank[row[0]]):
        for _, ngram in enumerate_ngrams(words):
            min_rank.setdefault(ngram, rank[doc_id])
    expected = []
    for doc_id, words in tokenized:
        duplicate_starts = [
            start
            for start, ngram in enumerate_ngrams(words)
            if min_rank[ngram] < rank[doc_id]
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        kept_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        expected.append(
            (doc_id, len(words), len(removed_positions), " ".join(kept_words))
        )
    return sorted(expected, key=repr)


def collect_deduplicated_rows(docs, **options) -> list[tuple]:
    return sorted(to_sorted_rows(remove_repeated_passages(docs, **options)), key=repr)


def test_window_lengths_double_up_to_target_size():
    assert window_lengths(13, 4) == [4, 8, 13]
    assert window_lengths(50, 1) == [1, 2, 4, 8, 16, 32, 50]
    assert window_lengths(3, 4) == [3]


@pytest.mark.parametrize(("window", "first_window"), [(13, 4), (9, 9)])
def test_random_texts_with_two_word_vocabulary_match_brute_force(
    spark, window, first_window
):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(80)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    options = {"window": window, "first_window": first_window, "shard_bytes": 700}
    assert collect_deduplicated_rows(
        documents(spark, rows), **options
    ) == brute_force_dedup(rows, window)


def test_routing_respects_max_fan_out():
    assert plan_routes(1, 8192) == (1, 1)
    assert plan_routes(8192, 8192) == (8192, 8192)
    assert plan_routes(8193, 8192) == (91, 91**2)
    assert plan_routes(25_000_000, 8192) == (5000, 5000**2)
    assert plan_routes(20, 3) == (3, 3**3)


@pytest.mark.parametrize(
    ("max_fan_out", "first_window"), [(5, 4), (3, 7)], ids=["one", "two"]
)
def test_multi_hop_routing_matches_brute_force(spark, max_fan_out, first_window):
    rng = random.Random(max_fan_out)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(80)]
    texts += [
        f"{generate_text(seed, 3)} {generate_text(seed % 7, 15)}" for seed in range(30)
    ]
    rows = [
        *zip(rng.sample(range(-500, 500), len(texts)), texts),
        (None, texts[-1]),
        (501, None),
    ]
    shard_bytes = sum(map(len, texts)) // 20
    options = {
        "shard_bytes": shard_bytes,
        "max_fan_out": max_fan_out,
        "first_window": first_window,
    }
    result = remove_repeated_passages(documents(spark, rows), **options)
    assert sorted(map(tuple, result.collect()), key=repr) == brute_force_dedup(rows, 13)


def test_edge_case_rows_match_brute_force(spark):
    passage = generate_text(1, 13)
    long_text = generate_text(2, 120_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, f"{passage} again {passage}"),
        (11, "before\n" + passage.replace(" ", " \t") + "\r\nafter"),
        (12, passage.upper()),
        (13, passage.rsplit(" ", 1)[0]),
        *[(14, generate_text(3, 20))] * 2,
        (14, passage),
        (None, f"{passage} {generate_text(4, 15)}"),
        (None, generate_text(4, 15)),
        (15, long_text),
        (16, long_text[-400:]),
        *((doc_id, "same " * 50) for doc_id in range(100, 400)),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "id", "shard", "n_words", "kept_text"
    )
    assert collect_deduplicated_rows(docs, shard_bytes=100_000) == brute_force_dedup(
        rows, 13
    )


def test_many_identical_rows_match_brute_force(spark):
    rows = [(1, generate_text(1, 20)), *[(2, generate_text(1, 30))] * 500]
    assert collect_deduplicated_rows(
        documents(spark, rows), shard_bytes=20_000
    ) == brute_force_dedup(rows, 13)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_null_or_empty_text(spark, rows):
    assert collect_deduplicated_rows(documents(spark, rows)) == brute_force_dedup(
        rows, 13
    )


def test_all_window_lengths_reuse_one_text_shuffle(spark, small_shop):
    result = remove_repeated_passages(
        spark.read.parquet(f"{small_shop}/documents.parquet")
    )
    result.collect()
    assert len(re.findall(r"\) ReusedExchange", get_physical_plan(result))) == 3


def test_relay_reuses_one_shuffle_for_forward_and_return_passes(spark, small_shop):
    docs = spark.read.parquet(f"{small_shop}/documents.parquet")
    total_bytes = docs.selectExpr("sum(octet_length(text))").first()[0]
    result = remove_repeated_passages(
        docs, first_window=13, shard_bytes=total_bytes // 8, max_fan_out=3
    )
    result.collect()
    assert len(re.findall(r"\) ReusedExchange", get_physical_plan(result))) == 2
