"""Detection and redaction of personally identifiable information (PII).

Regex patterns with validation detect well-formed email addresses, IP addresses, card numbers and
phone numbers. A semi-Markov conditional random field (CRF) covers what they miss: obfuscated
addresses, national phone formats, names, street addresses, account numbers and dates of birth.

The CRF processes every line of every text as a separate passage. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import pii_patterns, semi_crf
from salesmart.llm.batches import map_in_slices, text_or_empty
from salesmart.llm.pii_examples import generate_synthetic_passages
from salesmart.llm.pii_patterns import Span, find_pattern_spans
from salesmart.llm.words import replace_spans

_CHARACTERS_AT_ONCE = 200_000
_SLICE_BYTES = 2 * 1024 * 1024
_SPANS_TYPE = pa.list_(
    pa.struct(zip(Span._fields, [pa.string(), pa.int64(), pa.int64(), pa.bool_()]))
)


class _Passage(NamedTuple):
    row: int
    offset: int
    text: str


class PiiModel(NamedTuple):
    """A semi-Markov CRF and the PII kinds that its label indices map to."""

    field: semi_crf.SemiCrf
    kinds: list[str]

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return sorted spans per text: all regex matches, plus CRF spans that overlap no match."""
        strings = texts.to_pylist()
        spans = [[] for _ in strings]
        for row, span in self.predict(enumerate(text or "" for text in strings)):
            spans[row].append(span)
        kind_order = [*pii_patterns.KINDS, *self.kinds]
        # Prefilter rows, since every pattern requires a digit or an at sign.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist():
            pattern_spans = find_pattern_spans(strings[row])
            pattern_mask = bytearray(len(strings[row]))
            for span in pattern_spans:
                pattern_mask[span.start : span.end] = b"\1" * (span.end - span.start)
            crf_spans = [
                span
                for span in spans[row]
                if not any(pattern_mask[span.start : span.end])
            ]
            spans[row] = sorted(
                pattern_spans + crf_spans,
                key=lambda s: (s.start, kind_order.index(s.kind)),
            )
        return spans

    def predict(self, texts: Iterable[tuple[int, str]]) -> Iterator[tuple[int, Span]]:
        """Yield `(row, span)` predictions for `(row, text)` pairs, using only the CRF."""
        vocabulary = semi_crf.Vocabulary()
        for batch in _batch_passages(_iter_lines(texts)):
            decoded = self.field.decode([passage.text for passage in batch], vocabulary)
            for (row, offset, _), entities in zip(batch, decoded):
                for label, start, end in entities:
                    yield row, Span(self.kinds[label], offset + start, offset + end)


@cache
def default_model(n_passages: int = 4000) -> PiiModel:
    """Return a cached model trained on synthetic passages. Training takes a few seconds."""
    return _fit(generate_synthetic_passages(n_passages))


def train(labelled_df: DataFrame, max_passages: int = 20_000) -> PiiModel:
    """Train a model on sentences with `text` and `spans` columns, as returned by `find_spans`.

    At most `max_passages` distinct rows are sampled by hash. Rows with null text are dropped, and
    null `spans` are treated as empty.
    """
    rows = labelled_df.select("text", "spans").dropna(subset="text").distinct()
    rows = rows.orderBy(F.xxhash64("text", "spans")).take(max_passages)
    passages = [
        (row.text, [Span(**span.asDict()) for span in row.spans or ()]) for row in rows
    ]
    return _fit(passages)


def find_spans(
    docs: DataFrame, model: PiiModel | None = None, text_col: str = "text"
) -> DataFrame:
    """Detect PII in each full text and add it as a `spans` column, replacing any existing one.

    Each span has `kind`, `start` and `end` (zero-based code point offsets, end exclusive) and
    `by_pattern`. Spans are sorted by start, then by kind: email, ip, card, phone. Spans from
    different patterns may overlap. Null or empty text yields no spans. Rows are processed
    independently, so duplicate rows get identical spans.
    """
    model = model or default_model()

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.find(texts), _SPANS_TYPE)

    return_type = "array<struct<kind string, start long, end long, by_pattern boolean>>"
    spans = map_in_slices(
        detect_batch, text_or_empty(text_col), return_type, _SLICE_BYTES
    )
    return docs.withColumn("spans", spans)


def redact(
    docs: DataFrame, model: PiiModel | None = None, text_col: str = "text"
) -> DataFrame:
    """Replace each span detected by `find_spans` with a placeholder for its kind, e.g. `<EMAIL>`.

    Overlapping spans are merged and take the first span's kind. Other text and nulls are unchanged.
    """
    model = model or default_model()

    def redact_batch(texts: pa.Array) -> pa.Array:
        edits_per_text = (
            [(span.start, span.end, f"<{span.kind.upper()}>") for span in spans]
            for spans in model.find(texts)
        )
        redacted_texts = [
            replace_spans(text.as_py(), edits) if edits else None
            for text, edits in zip(texts, edits_per_text)
        ]
        return pa.array(redacted_texts, pa.string())

    redacted = map_in_slices(
        redact_batch, text_or_empty(text_col), "string", _SLICE_BYTES
    )
    return docs.withColumn(text_col, F.coalesce(redacted, text_col))


def _fit(passages: Sequence[tuple[str, Sequence[Span]]]) -> PiiModel:
    kinds = sorted({span.kind for _, spans in passages for span in spans})
    if not kinds:
        raise ValueError("there are no labelled spans to learn from")
    examples = [
        (text, [(kinds.index(span.kind), span.start, span.end) for span in spans])
        for text, spans in passages
    ]
    return PiiModel(semi_crf.fit(examples, len(kinds)), kinds)


def _iter_lines(texts: Iterable[tuple[int, str]]) -> Iterator[_Passage]:
    for row, text in texts:
        for line in re.finditer(".+", text):
            yield _Passage(row, line.start(), line[0])


def _batch_passages(passages: Iterable[_Passage]) -> Iterator[list[_Passage]]:
    batch, n_chars = [], 0
    for passage in passages:
        batch.append(passage)
        n_chars += len(passage.text)
        if n_chars >= _CHARACTERS_AT_ONCE:
            yield batch
            batch, n_chars = [], 0
    yield batch
