import pytest
from pyspark.sql import functions as F

from salesmart.llm import fingerprints
from salesmart.llm.fingerprints import (
    K,
    estimate_containment,
    merge,
    estimate_jaccard,
    sketch,
)
from salesmart.operators.frames import materialize, create_small_df
from tests.compare import get_physical_plan, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def shingles(text: str | None) -> set:
    words = (text or "").encode().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def estimate_similarities(spark, pairs) -> list:
    indexed_pairs = [(n, *pair) for n, pair in enumerate(pairs)]
    pairs_df = create_small_df(spark, indexed_pairs, "n int, a string, b string")
    a, b = F.col("a"), F.col("b")
    sketches_df = materialize(pairs_df.withColumns({"a": sketch(a), "b": sketch(b)}))
    n_shingles = fingerprints.estimate_distinct_shingles(a)
    estimates_df = sketches_df.select(
        "n", estimate_jaccard(a, b), estimate_containment(a, b), n_shingles
    )
    return [row[1:] for row in sorted(estimates_df.collect())]


def exact_similarity(a: str | None, b: str | None) -> tuple:
    a, b = shingles(a), shingles(b)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_estimates_are_exact_for_short_and_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30),
        generate_text(1, 60),
        generate_text(2, 40),
        "again " * 500,
    ]
    pairs = [(a, b) for a in texts for b in texts]
    assert estimate_similarities(spark, pairs) == [
        pytest.approx(exact_similarity(*pair)) for pair in pairs
    ]


def test_estimates_are_within_sampling_error_for_long_texts(spark):
    pairs = [
        (
            generate_text(seed, 3000),
            f"{generate_text(seed, 300 * seed)} {generate_text(100 + seed, 1000)}",
        )
        for seed in range(11)
    ]
    pairs.append((generate_text(1, 200_000), generate_text(1, 100_000)))
    for actual, expected in zip(
        estimate_similarities(spark, pairs), (exact_similarity(*pair) for pair in pairs)
    ):
        assert actual[:2] == pytest.approx(expected[:2], abs=1.5 / K**0.5)
        assert actual[2] == pytest.approx(expected[2], rel=3.5 / K**0.5)


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = generate_text(1, 2004).split()
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 2000, 100)
    ]
    full_docs = [(1, " ".join(words)), (None, "without a key"), (2, None)]
    sketches_df = fingerprints.with_sketches(
        documents(spark, chunks * 2 + full_docs[1:])
    )
    expected_df = fingerprints.with_sketches(documents(spark, full_docs)).select(
        "doc_id", "sketch"
    )
    assert to_sorted_rows(
        fingerprints.merge_sketches(sketches_df, ["doc_id"])
    ) == to_sorted_rows(expected_df)

    texts = [" ".join(tokens) for tokens in (words[:904], words[900:], words)]
    left_sketch, right_sketch, full_sketch = (sketch(F.lit(text)) for text in texts)
    assert (
        spark.range(1)
        .select(merge(left_sketch, right_sketch) == full_sketch)
        .first()[0]
    )


def test_identical_texts_have_equal_sketches_regardless_of_other_columns(spark):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 500)),
            (1, generate_text(1, 500)),
            (None, generate_text(1, 500)),
        ],
    )
    sketches_df = fingerprints.with_sketches(
        with_conflicting_columns(materialize(docs_df), "sketch", "n_shingles")
    )
    (hex_sketch,) = {
        row[0]
        for row in sketches_df.select(fingerprints.to_hex(F.col("sketch"))).collect()
    }
    assert len(hex_sketch) == 16 * K
    assert "Python" not in get_physical_plan(sketches_df)


def test_empty_input_returns_no_sketches(spark):
    sketches_df = fingerprints.with_sketches(documents(spark, []))
    assert fingerprints.merge_sketches(sketches_df, ["doc_id"]).count() == 0
