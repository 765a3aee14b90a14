"""Tokenize batches of texts into words, and replace spans of text."""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesmart.llm.batches import (
    binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    find_true_runs,
)


class TokenizedTexts:
    """Non-null texts tokenized into words: runs of bytes that match `word_byte_pattern`.

    Word `i` is `vocabulary[symbols[i]]`. Text `t` contains the words `bounds[t]:bounds[t + 1]`.
    The pattern is a regex character class that must exclude the space and include all non-ASCII
    bytes.
    """

    def __init__(self, texts: pa.Array, word_byte_pattern: bytes):
        empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
        self._data, self._offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts, empty, space)
        )
        lookup_table = bytes(
            bool(re.match(word_byte_pattern, bytes([byte]))) for byte in range(256)
        )
        word_mask = np.frombuffer(self._data.tobytes().translate(lookup_table), bool)
        self._starts, self._ends = find_true_runs(word_mask)
        words = binary_array(
            self._data[word_mask], lengths_to_offsets(self._ends - self._starts)
        )
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.symbols = encoded.indices.to_numpy()
        self.bounds = np.searchsorted(self._starts, self._offsets)
        self.counts = np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def code_points(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end code point offsets of the spans from word `first` to word `last`.

        Offsets are relative to the text that contains each span.
        """
        continuations = np.flatnonzero(self._data & 0xC0 == 0x80)
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuations, byte_offsets)
            for byte_offsets in (
                self._offsets[self.text_of(first)],
                self._starts[first],
                self._ends[last],
            )
        )
        return start - text_start, end - text_start


def replace_spans(text: str, edits: Iterable[tuple[int, int, str]]) -> str:
    """Replace spans, which must be sorted by start. Overlapping spans use the first replacement."""
    parts, cursor = [], 0
    for start, end, replacement in edits:
        if start >= cursor:
            parts += text[cursor:start], replacement
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
