"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A segmentation labels spans of at most `MAX_TOKENS` tokens as entities. Its score is the sum of the
entity scores, computed from hashed span-level features, plus a transition score for each pair of
adjacent entities. Tokens outside entities contribute zero.
"""

from __future__ import annotations

import re
import string
import zlib
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np

from salesmart.llm.batches import lengths_to_offsets

MAX_TOKENS = 16

# Matches a token and its leading whitespace.
_TOKEN = re.compile(r"\s*(?:[^\W\d_]+|[0-9]+|\S)")
# Token kinds: other, digits, words by letter case, spelled-out symbols, and punctuation.
_KINDS = ("", "0", "a", "Aa", "A", "at", "dot", *string.punctuation)
_FEATURE_BITS = 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TOKEN_BATCH_SIZE = 4096
_LOG_ZERO = -1e9
# Well above the floating-point error that summation order can introduce in a score.
_ROUNDING_TOLERANCE = 0.01

Entity = tuple[int, int, int]
# Maps each feature id to the arrays that are hashed to produce the feature.
_Features = dict[int, tuple[np.ndarray, ...]]


class Vocabulary(dict):
    """Maps each raw token, including leading whitespace, to an id and caches its attributes."""

    def __init__(self):
        super().__init__()
        self._traits = array("Q")

    def __missing__(self, raw_token: str) -> int:
        text = raw_token.lstrip()
        can_end = text[:1].isalnum()
        can_start = can_end or text in ("+", "(")
        self._traits.fromlist(
            [
                len(raw_token),
                len(text),
                "\n" in raw_token,
                can_start,
                can_end,
                *_traits(text),
            ]
        )
        token_id = self[raw_token] = len(self)
        return token_id

    def describe(self, raw_tokens: Sequence[str]) -> np.ndarray:
        """Return an attribute matrix with one column per token.

        The rows are raw length, stripped length, a newline flag, whether the token can start a
        span, whether it can end one, and the values from `_traits`.
        """
        token_ids = np.fromiter(
            map(self.__getitem__, raw_tokens), np.int64, len(raw_tokens)
        )
        table = np.frombuffer(self._traits, np.uint64).reshape(len(self), -1)
        return np.ascontiguousarray(table.take(token_ids, axis=0).T)


class Tokens:
    """Passages tokenized into runs of letters, runs of digits, and other single characters.

    Passages are padded with empty tokens, which no span includes. Pass `vocabulary` to reuse cached
    token attributes across batches of passages.
    """

    def __init__(self, passages: Iterable[str], vocabulary: Vocabulary | None = None):
        padding = [""] * 3
        tokenized = [_TOKEN.findall(passage.rstrip()) + padding for passage in passages]
        raw_tokens = list(chain(padding, *tokenized, [""] * MAX_TOKENS))
        vocabulary = Vocabulary() if vocabulary is None else vocabulary
        raw_lengths, lengths, starts_line, can_start, can_end, *attributes = (
            vocabulary.describe(raw_tokens)
        )
        raw_lengths = raw_lengths.view(np.int64)
        lengths = lengths.view(np.int64)

        self.real = np.flatnonzero(lengths)
        passage_starts = len(padding) + lengths_to_offsets(
            [len(tokens) for tokens in tokenized]
        )
        self.passage = np.full(len(raw_tokens), -1)
        self.passage[self.real] = (
            np.searchsorted(passage_starts, self.real, "right") - 1
        )
        char_offsets = lengths_to_offsets(raw_lengths)
        self.ends = char_offsets[1:] - char_offsets[passage_starts[self.passage]]
        self.starts = self.ends - lengths

        (
            self._word,
            self._shape,
            self._kind,
            n_digits,
            exceeds_octet,
            luhn_even,
            luhn_odd,
        ) = attributes
        has_space = raw_lengths > lengths
        has_space[passage_starts] = lengths[passage_starts] > 0
        self._spaced = has_space.astype(np.uint64)
        self._breaks = lengths_to_offsets((self.passage < 0) | (starts_line > 0))
        self._n_digits = lengths_to_offsets(n_digits)
        self._too_large = lengths_to_offsets(exceeds_octet)
        # Luhn doubles every other digit from the right, so keep prefix sums for both end parities.
        ends_odd = self._n_digits[1:] % 2 == 1
        by_parity = (
            np.where(ends_odd == odd, luhn_even, luhn_odd) for odd in (False, True)
        )
        self._luhn = np.array([lengths_to_offsets(sums) for sums in by_parity])
        self._opens = can_start > 0
        self._closes = can_end > 0

    def candidates(
        self, start_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first token, last token and features of each span starting at `start_indices`.

        A span stays within one line, and does not start or end with stray punctuation.
        """
        first = start_indices[self._opens[start_indices]]
        start_features, columns = self._opening(first), []
        for last, valid, span_features in self._by_length(first):
            feature_indices = _slots(
                start_features | span_features | self._closing(last), len(first)
            )
            columns.append(
                (first, last, valid, np.array(list(feature_indices), np.int32))
            )
        first, last, valid, feature_indices = (
            np.stack(column, axis=-1) for column in zip(*columns)
        )
        return first[valid], last[valid], feature_indices[:, valid]

    def ceilings(self, weights: np.ndarray, label_bonus: np.ndarray) -> np.ndarray:
        """Return an upper bound on span score plus `label_bonus` for each start token.

        Boundary features are summed once per token. The remaining features use their maximum weight
        across labels, which takes a single lookup instead of one per label.
        """

        def max_label_score(
            features: _Features, n_spans: int, initial: np.ndarray | int
        ) -> np.ndarray:
            weight_rows = (
                weights.take(indices, axis=0) for indices in _slots(features, n_spans)
            )
            return reduce(np.maximum, sum(weight_rows, initial).T)

        max_weights = reduce(np.maximum, weights.T)
        end_scores, upper_bounds = np.full(
            (2, len(self.passage)), _LOG_ZERO, np.float32
        )
        for last in _batch_tokens(self.real):
            end_scores[last] = max_label_score(self._closing(last), len(last), 0)
        for first in _batch_tokens(np.flatnonzero(self._opens)):
            best_scores = upper_bounds[first]
            for last, valid, span_features in self._by_length(first):
                partial_scores = sum(
                    map(max_weights.take, _slots(span_features, len(first))),
                    end_scores[last],
                )
                best_scores = np.maximum(
                    best_scores, np.where(valid, partial_scores, _LOG_ZERO)
                )
            upper_bounds[first] = best_scores + max_label_score(
                self._opening(first), len(first), label_bonus
            )
        return upper_bounds + _ROUNDING_TOLERANCE

    def _opening(self, first: np.ndarray) -> _Features:
        word = self._word
        kind = self._kind
        has_space = self._spaced
        return {
            0: (),
            9: (word[first],),
            12: (word[first - 1],),
            13: (word[first - 2],),
            14: (word[first - 3],),
            15: (has_space[first], kind[first - 1]),
            16: (
                has_space[first],
                kind[first - 1],
                has_space[first - 1],
                kind[first - 2],
            ),
        }

    def _closing(self, last: np.ndarray) -> _Features:
        word = self._word
        kind = self._kind
        has_space = self._spaced
        return {
            10: (word[last],),
            17: (has_space[last + 1], kind[last + 1]),
            18: (
                has_space[last + 1],
                kind[last + 1],
                has_space[last + 2],
                kind[last + 2],
            ),
        }

    def _by_length(
        self, first: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, _Features]]:
        """Yield the last token indices, validity mask and features for each span length."""
        kind_hash = shape_hash = n_spaces = kind_mask = np.zeros(len(first), np.uint64)
        prev_word = self._word[first - 1]
        prev2_word = self._word[first - 2]
        first_shape = self._shape[first]
        line_id = self._breaks[first + 1]
        digits_before = self._n_digits[first]
        non_octets_before = self._too_large[first]
        for offset, factor in enumerate(
            np.cumprod(np.full(MAX_TOKENS, _HASH_MULTIPLIER))
        ):
            last, end = first + offset, first + (offset + 1)
            kind, shape = self._kind[last], self._shape[last]
            has_space = self._spaced[last] if offset else 0
            kind_hash = kind_hash + (2 * kind + has_space) * factor
            shape_hash = shape_hash + (2 * shape + has_space) * factor
            n_spaces = n_spaces + has_space
            kind_mask = kind_mask | np.uint64(1) << kind
            n_digits = self._n_digits[end] - digits_before
            passes_luhn = n_digits > 11
            eligible = np.flatnonzero(passes_luhn)
            parity = self._n_digits[end[eligible]] % 2
            checksum = (
                self._luhn[parity, end[eligible]] - self._luhn[parity, first[eligible]]
            )
            passes_luhn[eligible] = checksum % 10 == 0
            features = {
                1: (kind_hash,),
                2: (shape_hash,),
                3: (kind_hash, self._too_large[end] > non_octets_before),
                4: (kind_hash, prev_word),
                5: (kind_hash, prev2_word, prev_word),
                6: (kind_mask, n_spaces),
                7: (kind_mask, n_digits),
                8: (np.clip(n_digits, 11, 20), passes_luhn),
                11: (first_shape, shape),
            }
            yield last, self._closes[last] & (self._breaks[end] == line_id), features


class SemiCrf(NamedTuple):
    """Model parameters: a weight per feature and label, and a transition score per label pair."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the score of each candidate span for each label."""
        return sum(self.weights.take(indices, axis=0) for indices in features)

    def decode(
        self, passages: Sequence[str], vocabulary: Vocabulary | None = None
    ) -> list[list[Entity]]:
        """Return the best segmentation of each passage, as (label, start, end) in code points."""
        tokens = Tokens(passages, vocabulary)
        # A span can be pruned if even the best transitions cannot make its contribution positive.
        max_transition_gain = self.transitions.max(axis=0).clip(
            0
        ) + self.transitions.max(axis=1).clip(0)
        candidates = []
        for start_indices in _batch_tokens(
            np.flatnonzero(tokens.ceilings(self.weights, max_transition_gain) > 0)
        ):
            first, last, features = tokens.candidates(start_indices)
            scores = self.scores(features)
            span, label = np.nonzero(scores + max_transition_gain > 0)
            columns = last[span], first[span], label, scores[span, label]
            candidates += zip(*(column.tolist() for column in columns))
        entities = [[] for _ in passages]
        for label, first, last in viterbi_decode(candidates, self.transitions):
            start = int(tokens.starts[first])
            end = int(tokens.ends[last])
            entities[tokens.passage[first]].append((label, start, end))
        return entities


class _Path(NamedTuple):
    """A partial segmentation ending in `entity`, with `before` as its backpointer."""

    score: float
    entity: Entity | None
    before: _Path | None


def viterbi_decode(
    spans: Iterable[tuple[int, int, int, float]], transitions: np.ndarray
) -> list[Entity]:
    """Run Viterbi over (last token, first token, label, score) spans.

    Returns the entities on the best path as (label, first token, last token).
    """
    spans = sorted(spans)
    last_indices = [last for last, *_ in spans]
    # `best_paths[i]` is the best path over the first i spans; `best_ending_at[i]` ends with span i.
    best_paths = [_Path(0.0, None, None)]
    best_ending_at = []
    for last, first, label, score in spans:
        adjacent_start = bisect_left(last_indices, first - 1)
        adjacent_end = bisect_left(last_indices, first)
        prefix_score = best_paths[adjacent_start].score
        prev_path = best_paths[adjacent_start]
        for path in best_ending_at[adjacent_start:adjacent_end]:
            if (
                candidate_score := path.score + transitions.item(path.entity[0], label)
            ) > prefix_score:
                prefix_score, prev_path = candidate_score, path
        best_ending_at.append(
            _Path(prefix_score + score, (label, first, last), prev_path)
        )
        best_paths.append(
            max(best_paths[-1], best_ending_at[-1], key=lambda path: path.score)
        )
    entities, (_, entity, prev_path) = [], best_paths[-1]
    while entity:
        entities.append(entity)
        _, entity, prev_path = prev_path
    return entities[::-1]


def fit(
    examples: Sequence[tuple[str, Sequence[Entity]]],
    n_labels: int,
    epochs: int = 3,
    batch_size: int = 64,
    learning_rate: float = 0.7,
) -> SemiCrf:
    """Fit a model to labelled passages by maximum likelihood, using mini-batch AdaGrad.

    An entity that is not a candidate span, such as one that is too long, is treated as non-entity
    text.
    """
    shapes = (1 << _FEATURE_BITS, n_labels), (n_labels, n_labels)
    model = SemiCrf(*(np.zeros(shape, np.float32) for shape in shapes))
    accumulators = [np.full(shape, 0.1, np.float32) for shape in shapes]
    batches = [
        _Batch(examples[start : start + batch_size], n_labels)
        for start in range(0, len(examples), batch_size)
    ]
    for batch in batches * epochs:
        for params, accumulator, rows, gradient in zip(
            model, accumulators, (batch.used, slice(None)), batch.gradients(model)
        ):
            accumulator[rows] += gradient**2
            params[rows] += learning_rate * gradient / np.sqrt(accumulator[rows])
    return model


class _Batch:
    """A training batch with candidate spans indexed by start token, length and passage."""

    def __init__(self, examples: Sequence[tuple[str, Sequence[Entity]]], n_labels: int):
        tokens = Tokens(text for text, _ in examples)
        first, last, self._features = tokens.candidates(tokens.real)
        self.used, self._slots = np.unique(self._features, return_inverse=True)
        passage_ids = tokens.passage[first]
        passage_starts = tokens.real[
            np.searchsorted(tokens.passage[tokens.real], passage_ids)
        ]
        self._cells = first - passage_starts, last - first, passage_ids
        self._grid = (
            (last - passage_starts).max(initial=0) + 1,
            MAX_TOKENS,
            len(examples),
            n_labels,
        )

        locations = zip(
            passage_ids.tolist(),
            tokens.starts[first].tolist(),
            tokens.ends[last].tolist(),
        )
        span_by_location = {location: span for span, location in enumerate(locations)}
        gold = {
            span_by_location[passage_id, start, end]: label
            for passage_id, (_, entities) in enumerate(examples)
            for label, start, end in entities
            if (passage_id, start, end) in span_by_location
        }
        self._gold = list(gold), list(gold.values())
        self._gold_transitions = np.zeros((n_labels, n_labels))
        label_ending_at = {last[span]: label for span, label in gold.items()}
        for span, label in gold.items():
            if first[span] - 1 in label_ending_at:
                self._gold_transitions[label_ending_at[first[span] - 1], label] += 1

    def gradients(self, model: SemiCrf) -> tuple[np.ndarray, np.ndarray]:
        """Return gradients (observed minus expected counts) for `used` features and transitions."""
        scores = np.full(self._grid, _LOG_ZERO, np.float32)
        scores[self._cells] = model.scores(self._features)
        marginals, expected_transitions = compute_marginals(scores, model.transitions)
        residuals = -marginals[self._cells]
        residuals[self._gold] += 1
        span, label = np.nonzero(np.abs(residuals) > 1e-5)
        n_labels = residuals.shape[1]
        gradient = np.bincount(
            (self._slots[:, span] * n_labels + label).ravel(),
            np.tile(residuals[span, label], len(self._features)),
            len(self.used) * n_labels,
        )
        return (
            gradient.reshape(-1, n_labels),
            self._gold_transitions - expected_transitions,
        )


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute span marginals and expected transition counts with the forward-backward algorithm.

    `scores` is indexed by first token, length minus one, passage and label.
    """
    n_tokens, n_lengths, n_passages, n_labels = scores.shape
    # The last state is the outside (non-entity) label; transitions to and from it score zero.
    padded_transitions = np.pad(transitions, (0, 1))
    alpha = np.full((n_tokens + 1, n_passages, n_labels + 1), _LOG_ZERO, scores.dtype)
    alpha[0, :, -1] = 0
    incoming = np.empty_like(alpha[:-1])
    for token in range(n_tokens):
        incoming[token] = _logsumexp(
            alpha[token][:, :, None] + padded_transitions, axis=1
        )
        lengths = np.arange(min(token + 1, n_lengths))
        span_scores = (
            incoming[token - lengths, :, :-1] + scores[token - lengths, lengths]
        )
        alpha[token + 1] = np.column_stack(
            [_logsumexp(span_scores, axis=0), incoming[token, :, -1]]
        )
    log_z = _logsumexp(alpha[-1], axis=1)[:, None]

    beta = np.full(
        (n_tokens + n_lengths, n_passages, n_labels + 1), _LOG_ZERO, scores.dtype
    )
    beta[n_tokens] = 0
    marginals = np.empty_like(scores)
    transition_counts = np.zeros_like(padded_transitions)
    for token in reversed(range(n_tokens)):
        span_scores = scores[token] + beta[token + 1 : token + 1 + n_lengths, :, :-1]
        marginals[token] = np.exp(span_scores + incoming[token, :, :-1] - log_z)
        outgoing = (
            np.column_stack([_logsumexp(span_scores, axis=0), beta[token + 1, :, -1]])[
                :, None
            ]
            + padded_transitions
        )
        transition_counts += np.exp((alpha[token] - log_z)[:, :, None] + outgoing).sum(
            axis=0
        )
        beta[token] = _logsumexp(outgoing, axis=2)
    return marginals, transition_counts[:-1, :-1]


def _logsumexp(log_values: np.ndarray, axis: int) -> np.ndarray:
    max_value = log_values.max(axis=axis, keepdims=True)
    return np.log(np.exp(log_values - max_value).sum(axis=axis)) + max_value.squeeze(
        axis
    )


def _traits(text: str) -> tuple[int, ...]:
    """Return a token's word hash, shape hash, kind, digit count, >255 flag and two Luhn sums."""
    word = text.lower()
    numeric_attributes = (0, 0, 0, 0)
    if text.isascii() and text.isdigit():
        kind, shape = "0", f"0{min(len(text), 20)}"
        word = f"{shape}{text[0] == '0'}"
        reversed_digits = [int(digit) for digit in reversed(text)]
        doubled = [sum(divmod(2 * digit, 10)) for digit in reversed_digits]
        luhn_sums = sum(reversed_digits[::2] + doubled[1::2]), sum(
            doubled[::2] + reversed_digits[1::2]
        )
        numeric_attributes = (len(text), len(text) > 3 or int(text) > 255, *luhn_sums)
    elif text.isalpha() and word not in ("at", "dot"):
        kind = "Aa" if text.istitle() else "A" if text.isupper() else "a"
        shape = f"{kind}{min(len(text), 3)}"
    else:
        kind, shape = word if word in _KINDS else "", word
    return (
        zlib.crc32(word.encode()),
        zlib.crc32(shape.encode()),
        _KINDS.index(kind) + 1,
        *numeric_attributes,
    )


def _slots(features: _Features, n_spans: int) -> Iterator[np.ndarray]:
    """Hash each feature to row indices in the weight matrix, one per span."""
    for feature_id, parts in sorted(features.items()):
        hashes = np.uint64((feature_id + 1) * int(_HASH_MULTIPLIER) % 2**64)
        for part in parts:
            hashes ^= hashes >> 29
            hashes += part.astype(np.uint64, copy=False)
            hashes *= _HASH_MULTIPLIER
        hashes >>= 64 - _FEATURE_BITS
        yield hashes.view(np.int64) if parts else np.full(n_spans, hashes, np.int64)


def _batch_tokens(tokens: np.ndarray) -> Iterator[np.ndarray]:
    return (
        tokens[i : i + _TOKEN_BATCH_SIZE]
        for i in range(0, len(tokens), _TOKEN_BATCH_SIZE)
    )
