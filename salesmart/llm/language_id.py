"""Language identification by kernel ridge regression on a string kernel.

The kernel of two texts is the number of distinct character n-grams (length 1 to 4) they share,
divided by the geometric mean of their n-gram counts (Ionescu et al., 2014). N-grams are identified
by a 20-bit hash. The regression uses only the kernel values against a set of landmark texts
(Nystroem approximation) and has one output per language, trained on one-hot targets.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.batches import (
    map_in_slices,
    run_start_mask,
    struct_array,
    text_or_empty,
    with_struct_fields,
)
from salesmart.operators.frames import materialize, create_small_df
from salesmart.sources.files import short_lived_scratch

UNDETERMINED = "und"
LONGEST_NGRAM = 4
MAX_LANGUAGES = 1000

_HASH_BITS = 20
_HASH_BASE = 0x9E3779B1
_CHARACTERS_AT_ONCE = 1 << 18
_SLICE_BYTES = 2 * 1024 * 1024
_TEXTS_PER_PRODUCT = 32
_NGRAMS_PER_PRODUCT = 1 << 16
_FITTING_PARTS = 16


class LanguageModel(NamedTuple):
    """Sorted landmark n-grams and their per-language weights.

    The outputs are `presence @ landmarks.T @ coefficients`. The last two factors are the same for
    all texts, so `weights` stores their precomputed product.
    """

    languages: list[str]
    ngrams: np.ndarray
    weights: np.ndarray


def has_letter(text_col: str = "text") -> Column:
    """Return whether the text contains a letter in any script. False for null."""
    return text_or_empty(text_col).rlike(r"\p{L}")


@short_lived_scratch()
def train(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_texts_per_language: int = 1000,
    n_landmarks: int = 256,
    ridge: float = 1e-3,
) -> LanguageModel:
    """Train a language classifier on full texts, reading only `text_col` and `lang_col`.

    Up to `max_texts_per_language` distinct texts per language are sampled by hash. Landmarks are
    split evenly across languages, with at least one each. Rows with a null language or no letters
    are dropped; if no rows remain, an empty model is returned.
    """
    sample = _sample_per_language(labelled, text_col, lang_col, max_texts_per_language)
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.empty(0, np.int64), np.empty((0, 0), np.float32))
    landmarks = sample.where(
        F.col("number") <= max(1, n_landmarks // len(languages))
    ).toArrow()
    landmarks = landmarks.sort_by([("lang", "ascending"), ("number", "ascending")])
    landmark_ngrams = _ngram_sets(landmarks["ngrams"].combine_chunks())
    n_selected = len(landmark_ngrams)
    labels = np.array(languages, object)

    def accumulate_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        sums = np.zeros((n_selected, n_selected + len(languages)))
        for batch in itertools.chain([first_batch], batches):
            kernel = _compute_kernel(_ngram_sets(batch["ngrams"]), landmark_ngrams)
            targets = batch["lang"].to_numpy(zero_copy_only=False)[:, None] == labels
            sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    # Only non-empty partitions emit partial sums, which bounds the data collected to the driver.
    partitions = sample.repartition(_FITTING_PARTS, F.col("number") % _FITTING_PARTS)
    partitions = partitions.sortWithinPartitions("number", "lang")
    partitions = partitions.mapInArrow(
        accumulate_normal_equations, "sums binary"
    ).collect()
    sums = sum(np.frombuffer(row.sums) for row in partitions).reshape(n_selected, -1)

    # Nystroem features are kernel values times the inverse square root of the landmark kernel.
    landmark_kernel = sum(
        block @ block.T for _, block in _iter_presence_blocks(landmark_ngrams)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel.astype(np.float64))
    above_cutoff = eigenvalues > 1e-6 * eigenvalues[-1]
    inv_sqrt = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    gram = inv_sqrt.T @ sums[:, :n_selected] @ inv_sqrt + ridge * np.eye(
        above_cutoff.sum()
    )
    coefficients = (
        inv_sqrt @ np.linalg.solve(gram, inv_sqrt.T @ sums[:, n_selected:])
    ).astype(np.float32)
    weight_blocks = [
        (vocab, block.T @ coefficients)
        for vocab, block in _iter_presence_blocks(landmark_ngrams)
    ]
    return LanguageModel(languages, *map(np.concatenate, zip(*weight_blocks)))


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Classify each full text, adding or replacing the `lang_pred` and `score` columns.

    The score is the predicted language's share of the positive outputs, from 0 to 1. Ties go to the
    first language alphabetically. Null texts and texts without letters get `und` with score 0, as
    do all texts if the model is empty. Each row is classified independently.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        label_ids = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        rows = [row for row, text in enumerate(texts) if any(map(str.isalpha, text))]
        if rows and model.languages:
            outputs = _multiply_presence(
                [ngrams(texts[row]) for row in rows], model.ngrams, model.weights
            )
            positive = outputs.clip(min=0)
            label_ids[rows] = outputs.argmax(axis=1)
            scores[rows] = positive.max(axis=1) / positive.sum(axis=1).clip(min=1e-12)
        return struct_array(lang_pred=labels.take(label_ids), score=scores.round(4))

    return_type = "lang_pred string, score double"
    prediction = map_in_slices(
        predict, text_or_empty(text_col), return_type, _SLICE_BYTES
    )
    return with_struct_fields(docs, prediction, "lang_pred", "score")


def ngrams(text: str) -> np.ndarray:
    """Return the sorted, distinct n-gram hashes of the lowercased, space-padded text."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    unique_hashes = np.empty(0, np.uint32)
    for start in range(0, len(code_points), _CHARACTERS_AT_ONCE):
        chunk = code_points[start : start + _CHARACTERS_AT_ONCE + LONGEST_NGRAM - 1]
        hashes = np.ones(len(chunk) + 1, np.uint32)
        hash_arrays = [unique_hashes]
        for offset in range(LONGEST_NGRAM):
            hashes = (hashes[:-1] + chunk[offset:]) * np.uint32(_HASH_BASE)
            hash_arrays.append(hashes >> (32 - _HASH_BITS))
        unique_hashes = np.concatenate(hash_arrays)
        unique_hashes.sort()
        unique_hashes = np.compress(run_start_mask(unique_hashes), unique_hashes)
    return unique_hashes


def _sample_per_language(
    labelled: DataFrame, text_col: str, lang_col: str, max_texts: int
) -> DataFrame:
    """Sample up to `max_texts` texts per `lang`, with their `ngrams` and 1-based row `number`."""
    df = labelled.select(
        F.col(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    )
    df = df.where(F.isnotnull("lang") & has_letter()).withColumn(
        "hash", F.xxhash64("*")
    )
    # Sample on the hashes alone so that only the selected texts are shuffled.
    hashes = materialize(df.select("lang", "hash").distinct())
    counts = hashes.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    counts = create_small_df(df.sparkSession, counts, "lang string, size long")
    # Hashes are uniform, so the smallest fall below a predictable cutoff. Sort only those.
    below_cutoff = F.col("hash") / 2.0**64 + 0.5 <= (1.5 * max_texts + 100) / F.col(
        "size"
    )
    row_number = (
        F.row_number().over(Window.partitionBy("lang").orderBy("hash")).alias("number")
    )
    ranked = (
        hashes.join(F.broadcast(counts), "lang")
        .where(below_cutoff)
        .select("hash", row_number)
    )
    sampled_hashes = ranked.where(F.col("number") <= max_texts)

    def extract_ngrams(texts: pa.Array) -> pa.Array:
        ngram_sets = [ngrams(text).view(np.int32) for text in texts.to_pylist()]
        return pa.array(ngram_sets, pa.list_(pa.int32()))

    texts = df.join(F.broadcast(sampled_hashes), "hash").dropDuplicates(["hash"])
    ngram_sets = map_in_slices(
        extract_ngrams, F.col("text"), "array<int>", _SLICE_BYTES
    )
    return materialize(texts.select("lang", "number", ngram_sets.alias("ngrams")))


def _ngram_sets(list_array: pa.Array) -> list[np.ndarray]:
    return [row.values.to_numpy() for row in list_array]


def _iter_presence_blocks(
    ngram_sets: Sequence[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (n-grams, column block) pairs of the n-gram presence matrix, with L2-normalized rows.

    There is one row per text. Block size is bounded regardless of text length or script.
    """
    all_ngrams = np.concatenate(ngram_sets)
    all_ngrams.sort()
    vocab = np.compress(run_start_mask(all_ngrams), all_ngrams)
    column_index = np.empty(1 << _HASH_BITS, np.int32)
    for offset in range(0, len(vocab), _NGRAMS_PER_PRODUCT):
        block_ngrams = vocab[offset : offset + _NGRAMS_PER_PRODUCT]
        column_index[block_ngrams] = np.arange(len(block_ngrams))
        bounds = np.array([block_ngrams[0], block_ngrams[-1] + 1], block_ngrams.dtype)
        block = np.zeros((len(ngram_sets), len(block_ngrams)), np.float32)
        for row, text_ngrams in zip(block, ngram_sets):
            start, end = text_ngrams.searchsorted(bounds)
            row[column_index.take(text_ngrams[start:end])] = len(text_ngrams) ** -0.5
        yield block_ngrams, block


def _compute_kernel(
    ngram_sets: Sequence[np.ndarray], landmarks: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the kernel matrix between the texts and the landmarks."""
    blocks = _iter_presence_blocks(landmarks)
    return sum(
        _multiply_presence(ngram_sets, vocab, np.ascontiguousarray(block.T))
        for vocab, block in blocks
    )


def _multiply_presence(
    ngram_sets: Sequence[np.ndarray], vocab: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Multiply the texts' presence matrix by `weights`, which has one row per n-gram in `vocab`."""
    row_index = np.full(1 << _HASH_BITS, -1, np.int32)
    row_index[vocab] = np.arange(len(vocab))
    products = np.zeros((len(ngram_sets), weights.shape[1]))
    for offset in range(0, len(ngram_sets), _TEXTS_PER_PRODUCT):
        batch = slice(offset, offset + _TEXTS_PER_PRODUCT)
        for block_ngrams, presence in _iter_presence_blocks(ngram_sets[batch]):
            rows = row_index.take(block_ngrams)
            products[batch] += presence @ (
                weights.take(rows, axis=0) * (rows >= 0)[:, None]
            )
    return products
