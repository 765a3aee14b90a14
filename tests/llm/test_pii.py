"""All names, addresses and numbers in these tests are synthetic."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm import pii, semi_crf
from salesmart.llm.pii_examples import generate_synthetic_passages
from salesmart.llm.pii_patterns import find_pattern_spans
from salesmart.operators.frames import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

CARD = "4111 1111 1111 1111"
TEXT_FRAGMENTS = [
    *"a@.-+ (0é",
    "1.2",
    "255",
    "256",
    "0000001",
    "b.c",
    "555 0100",
    "٣",
    CARD,
]


@pytest.fixture(scope="module")
def model() -> pii.PiiModel:
    return pii.default_model()


def detect_spans(model, text: str) -> list[tuple]:
    return [
        (span.kind, text[span.start : span.end])
        for span in model.find(pa.array([text]))[0]
    ]


def reference_matches(text: str) -> list[tuple]:
    def reversed_digits(match: str) -> list[int]:
        return [int(digit) for digit in reversed(re.findall("[0-9]", match))]

    def is_valid_card(match: str) -> bool:
        luhn_digits = "".join(
            str(digit * (1 + i % 2)) for i, digit in enumerate(reversed_digits(match))
        )
        return (
            12 <= len(reversed_digits(match)) <= 19
            and sum(map(int, luhn_digits)) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(reversed_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span(), True)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_matches(text)


def enumerate_segmentations(
    scores: np.ndarray, transitions: np.ndarray, start: int = 0, prev_label=None
):
    """Yield (score, entities) for every segmentation of the tokens from `start` onward."""
    if start == len(scores):
        yield 0.0, []
        return
    yield from enumerate_segmentations(scores, transitions, start + 1)
    for offset, label in np.ndindex(scores.shape[1:]):
        if start + offset < len(scores):
            transition_score = (
                0 if prev_label is None else transitions[prev_label, label]
            )
            span_score = scores[start, offset, label] + transition_score
            for score, rest in enumerate_segmentations(
                scores, transitions, start + offset + 1, label
            ):
                yield span_score + score, [(label, start, start + offset), *rest]


@pytest.mark.parametrize("seed", range(8))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(6, 3, 2))
    transitions = rng.normal(size=(2, 2))
    segmentations = list(enumerate_segmentations(scores, transitions))

    indices = [
        index for index in np.ndindex(scores.shape) if index[0] + index[1] < len(scores)
    ]
    spans = [
        (first + offset, first, y, scores[first, offset, y])
        for first, offset, y in indices
    ]
    assert semi_crf.viterbi_decode(spans, transitions) == max(segmentations)[1]

    log_partition = np.logaddexp.reduce([score for score, _ in segmentations])
    span_marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for score, entities in segmentations:
        for label, first, last in entities:
            span_marginals[first, last - first, label] += np.exp(score - log_partition)
        for (prev_label, _, prev_last), (label, first, _) in itertools.pairwise(
            entities
        ):
            transition_counts[prev_label, label] += np.exp(score - log_partition) * (
                first == prev_last + 1
            )
    actual_marginals, actual_counts = semi_crf.compute_marginals(
        scores[:, :, None], transitions
    )
    assert actual_marginals[:, :, 0] == pytest.approx(span_marginals)
    assert actual_counts == pytest.approx(transition_counts)


def test_exact_match_precision_and_recall_on_held_out_passages(model):
    passages = generate_synthetic_passages(1500, seed=1)
    expected = {
        (row, span) for row, (_, spans) in enumerate(passages) for span in spans
    }
    predicted = set(model.predict(enumerate(text for text, _ in passages)))
    assert len(predicted & expected) >= 0.97 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    ("sentence", "kind", "value"),
    [
        ("You can reach me at {} after lunch.", "email", "kim [at] example [dot] org"),
        ("Please ring {} before noon.", "phone", "(212) 555-0147"),
        ("The results went to Dr. {} last week.", "person", "Robin Example"),
        ("They moved to {} in spring.", "address", "12 Maple Street"),
        ("Their number is {}, apparently.", "national_id", "987-65-4320"),
        ("Pay to {} by Friday.", "iban", "DE00 1234 5678 9012 3456 78"),
        ("The patient was born on {} and is well.", "birth_date", "4 March 1981"),
    ],
)
def test_model_detects_pii_missed_by_patterns(model, sentence, kind, value):
    assert find_pattern_spans(sentence.format(value)) == []
    assert detect_spans(model, sentence.format(value)) == [(kind, value)]


@pytest.mark.parametrize(
    ("sentence", "kind", "value"),
    [
        ("You can reach me at {} after lunch.", "email", "kim [AT] example [DOT] org"),
        ("Please write to {} after lunch.", "email", "kim AT example DOT org"),
        ("Please write to {} after lunch.", "email", "kim at example\tdot\torg"),
        ("The results went to DR. {} last week.", "person", "Robin Example"),
        ("NAME: {}", "person", "Robin Example"),
    ],
)
def test_model_handles_case_and_whitespace_variants(model, sentence, kind, value):
    assert detect_spans(model, sentence.format(value)) == [(kind, value)]


def test_predictions_match_unpruned_decoding(model):
    texts = [
        f"{generate_text(n, 30)} {text}"
        for n, (text, _) in enumerate(generate_synthetic_passages(100, seed=2))
    ]
    texts += [
        convert_case(text)
        for convert_case in (str.upper, str.title)
        for text in texts[:40]
    ]
    for text in "\n".join(texts).splitlines():
        tokens = semi_crf.Tokens([text])
        first, last, features = tokens.candidates(tokens.real)
        scores = model.field.scores(features)
        upper_bounds = tokens.ceilings(model.field.weights, np.zeros(len(model.kinds)))
        assert (scores.max(axis=1) <= upper_bounds[first]).all()
        # A span has at most two neighbours, so at most two transitions can offset a negative score.
        indices = np.argwhere(scores > -2 * np.abs(model.field.transitions).max())
        spans = [
            (last[span], first[span], label, scores[span, label])
            for span, label in indices
        ]
        best_path = semi_crf.viterbi_decode(spans, model.field.transitions)
        expected = [
            (model.kinds[y], tokens.starts[i], tokens.ends[j]) for y, i, j in best_path
        ]
        assert [span[:3] for _, span in model.predict([(0, text)])] == expected


def test_detects_entities_at_line_ends(model):
    text = "Ask DR. Robin\n    Call (212) 555-0147\n\n12 Maple Street\nOslo"
    expected = [
        ("person", "Robin"),
        ("phone", "(212) 555-0147"),
        ("address", "12 Maple Street"),
    ]
    assert detect_spans(model, text) == expected


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Apache License, Version 2.0.",
        "In 1998 about 1,250,000 people paid $19.99 for release 3.11.4 at 10:45.",
        "See Table 4 on page 112, and order 4111111111111112 of 2024-05-17.",
        "Schheit. Schheit. Schheit. Schheit. Schheit. Des. Des. Oueux Oueux",
        "que&&& de%%% con*** 12 la### sol$$$",
    ],
)
def test_no_false_positives_on_non_pii_text(model, text):
    assert detect_spans(model, text) == []


def test_detects_pii_at_end_of_very_long_texts(model):
    for filler in (
        "x" * 500_000,
        "7" * 100_000,
        "1 2, " * 5000,
        generate_text(1, 100_000),
    ):
        assert detect_spans(model, f"{filler} and a@example.org")[-1] == (
            "email",
            "a@example.org",
        )


def test_detection_and_redaction_handle_edge_case_rows(spark):
    overlapping = "é 10.0.0.1@example.org"
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, overlapping)] * 2]
    rows.append((9, f"Mrs. Example paid with {CARD}."))
    docs = with_conflicting_columns(documents(spark, rows), "spans")
    spans = [
        (row.doc_id, [*map(tuple, row.spans)]) for row in pii.find_spans(docs).collect()
    ]
    assert spans == [
        *((doc_id, []) for doc_id in range(len(EDGE_CASE_TEXTS))),
        *[(None, [("email", 2, 22, True), ("ip", 2, 10, True)])] * 2,
        (9, [("person", 5, 12, False), ("card", 23, 42, True)]),
    ]
    redacted = [row.text for row in pii.redact(docs).collect()]
    assert redacted == [
        *EDGE_CASE_TEXTS,
        "é <EMAIL>",
        "é <EMAIL>",
        "Mrs. <PERSON> paid with <CARD>.",
    ]
    assert pii.find_spans(documents(spark, [])).collect() == []


def test_trains_model_on_labelled_rows(spark):
    def make_labelled_row(n: int) -> tuple:
        prefix = f"{generate_text(n, 3)} {n} "
        badge = f"QX-{1000 + n}"
        span = {"kind": "badge", "start": len(prefix), "end": len(prefix + badge)}
        return f"{prefix}{badge} {generate_text(-n, 2)}", [span]

    rows = [
        *map(make_labelled_row, range(200)),
        (None, None),
        ("", []),
        ("nothing 5", None),
    ]
    schema = "text string, spans array<struct<kind string, start long, end long>>"
    trained_model = pii.train(create_small_df(spark, rows, schema))
    assert detect_spans(trained_model, "room 7 opens for QX-4821 only") == [
        ("badge", "QX-4821")
    ]


def test_vocabulary_caches_token_features_without_changing_spans(model, monkeypatch):
    texts = [text for text, _ in generate_synthetic_passages(200, seed=3)]
    expected = model.field.decode(texts)
    vocabulary = semi_crf.Vocabulary()
    batch_results = [
        model.field.decode(batch, vocabulary) for batch in (texts[:100], texts[100:])
    ]
    assert batch_results[0] + batch_results[1] == expected
    monkeypatch.delattr(semi_crf.Vocabulary, "__missing__")
    assert model.field.decode(texts, vocabulary) == expected
