"""Tokenization and detokenization with a SentencePiece byte-pair encoding (BPE) vocabulary.

The sentencepiece library loads the model file and normalises the text. BPE merges are applied here,
once per distinct word in an Arrow batch, and each batch is validated against the library.
No shuffle is required.
"""

from __future__ import annotations

import itertools
import os
import re
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from salesmart.llm.batches import (
    binary_array,
    get_bytes_and_offsets,
    map_in_slices,
    lengths_to_offsets,
    struct_array,
    text_or_empty,
    with_struct_fields,
)
from salesmart.llm.merges import GAP, MergeRules

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker.
_SPACE = "▁"
# Appending this serialized normaliser spec (no character map, no dummy prefix, no whitespace
# removal) to a model proto disables text normalisation.
_NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# Encoding a slice takes about fifty times its size in memory.
_SLICE_BYTES = 2 * 1024 * 1024
_SLICE_IDS = 1024 * 1024


class Vocabulary:
    """A SentencePiece BPE model with byte fallback and no user-defined pieces.

    `model_path` is a local file on the machine that submits the job. It defaults to `DEFAULT_MODEL`
    in the directory given by the `TOKENIZER_DIR` environment variable.
    """

    def __init__(self, model_path: str | None = None):
        self._model = Path(model_path or _default_path()).read_bytes()
        self._library = processor = SentencePieceProcessor(model_proto=self._model)
        self._literal = SentencePieceProcessor(
            model_proto=self._model + _NO_NORMALISATION
        )
        pieces, byte_ids, surfaces = {}, {}, []
        for token_id, piece in enumerate(
            processor.id_to_piece(list(range(processor.vocab_size())))
        ):
            if processor.is_byte(token_id):
                byte_ids[int(piece[1:-1], 16)] = token_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                pieces[piece] = token_id, processor.get_score(token_id)
                surfaces.append(piece.replace(_SPACE, " ").encode())
        if len(byte_ids) < 256:
            raise ValueError("the model has no pieces for single bytes to fall back on")

        self._rules = MergeRules(pieces)
        self._byte_ids = np.array([byte_ids[byte] for byte in range(256)], np.int32)
        char_ids = {ord(piece): pieces[piece][0] for piece in pieces if len(piece) == 1}
        self._character_ids = np.full(max(char_ids) + 2, -1, np.int32)
        self._character_ids[list(char_ids)] = list(char_ids.values())
        self._splits_at_spaces = not any(
            _SPACE in piece.lstrip(_SPACE) for piece in pieces
        )

        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_silent = np.array([not surface for surface in surfaces])
        self._has_dummy_space = np.zeros(len(surfaces), bool)
        space_prefixed_ids = [
            token_id
            for piece, (token_id, _) in pieces.items()
            if piece.startswith(_SPACE)
        ]
        self._has_dummy_space[space_prefixed_ids] = processor.normalize("a").startswith(
            _SPACE
        )

    def encode(self, texts: pa.Array, check: bool = True) -> pa.Array:
        """Encode texts as token ids. `check` validates every word and the first full text."""
        normalised = pa.array(
            map(self._library.normalize, texts.to_pylist()), pa.string()
        )
        words, text_offsets = self._split(normalised)
        distinct_words = words.dictionary.cast(pa.string())
        distinct_word_ids = self._encode_words(distinct_words)
        word_ids = distinct_word_ids.take(words.indices)
        ids = pa.ListArray.from_arrays(
            word_ids.offsets.take(text_offsets), word_ids.values
        )
        if check:
            _require_ids(
                distinct_word_ids,
                self._literal.encode(distinct_words.to_pylist(), num_threads=1),
            )
            _require_ids(
                ids[:1], self._library.encode(texts[:1].to_pylist(), num_threads=1)
            )
        return ids

    def decode(self, ids: pa.Array, check: bool = True) -> pa.Array:
        """Decode each list of token ids to text. `check` validates every decoded text."""
        flat_ids = ids.flatten()
        offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        token_ids = flat_ids.fill_null(-1).to_numpy()
        in_vocab = (token_ids >= 0) & (token_ids < len(self._surfaces))
        output_indices = np.flatnonzero(
            in_vocab & ~self._is_silent.take(token_ids, mode="clip")
        )
        token_ids, offsets = token_ids[output_indices], np.searchsorted(
            output_indices, offsets
        )

        surfaces = pa.ListArray.from_arrays(offsets, self._surfaces.take(token_ids))
        joined = pc.binary_join(surfaces, b"")
        prefix_lengths = np.append(self._has_dummy_space[token_ids], False)[
            offsets[:-1]
        ].tolist()
        texts = [
            _decode_utf8(data[start:])
            for data, start in zip(joined.to_pylist(), prefix_lengths)
        ]
        if check:
            id_lists = [
                token_ids[start:end].tolist()
                for start, end in itertools.pairwise(offsets)
            ]
            if texts != [
                self._library.decode(row_ids) if row_ids else "" for row_ids in id_lists
            ]:
                raise ValueError("the sentencepiece library decodes a text differently")
        return pa.array(texts, pa.string())

    def _split(self, normalised: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts before each run of spaces, unless a piece can span such a boundary."""
        data, offsets = get_bytes_and_offsets(normalised)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._splits_at_spaces:
            first, second, third = _SPACE.encode()
            is_space = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            space_offsets = np.flatnonzero(is_space)
            is_boundary[space_offsets[np.diff(space_offsets, prepend=0) != 3]] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Apply BPE to each word. Unknown characters fall back to byte tokens, which never merge."""
        data, offsets = get_bytes_and_offsets(words)
        is_lead_byte = data & 0xC0 != 0x80
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_id_per_byte = self._character_ids.take(code_points, mode="clip")[
            np.cumsum(is_lead_byte) - 1
        ]
        symbol_starts = np.flatnonzero(is_lead_byte | (char_id_per_byte < 0))
        symbols = np.where(
            char_id_per_byte < 0, self._byte_ids[data], char_id_per_byte
        )[symbol_starts]
        offsets = np.searchsorted(symbol_starts, offsets)

        merged = self._rules.apply(np.insert(symbols, offsets[1:], GAP))
        token_indices = np.flatnonzero(merged != GAP)
        offsets = np.searchsorted(token_indices, offsets + np.arange(len(offsets)))
        return pa.ListArray.from_arrays(offsets, merged[token_indices].astype(np.int32))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", check: bool = True
) -> DataFrame:
    """Tokenize each full text into a `token_ids` column, without BOS or EOS tokens.

    Null or empty text yields an empty array. Rows are encoded independently, and any existing
    `token_ids` column is replaced. With `check`, the job fails if the output differs from the
    sentencepiece library's, as it does for unsupported model types.
    """
    encoder = partial(vocabulary.encode, check=check)
    return docs.withColumn(
        "token_ids",
        map_in_slices(encoder, text_or_empty(text_col), "array<int>", _SLICE_BYTES),
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    check: bool = True,
) -> DataFrame:
    """Decode each row's token ids into a `decoded` column, replacing any existing one.

    A null or empty array decodes to an empty string. Control, null and out-of-vocabulary ids are
    skipped, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    ids = F.coalesce(F.col(ids_col), F.array()).cast("array<int>")
    decoder = partial(vocabulary.decode, check=check)
    return df.withColumn("decoded", map_in_slices(decoder, ids, "string", _SLICE_IDS))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", check: bool = True
) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts, check)
        return struct_array(token_ids=ids, decoded=vocabulary.decode(ids, check))

    return_type = "token_ids array<int>, decoded string"
    result_col = map_in_slices(
        encode_and_decode, text_or_empty(text_col), return_type, _SLICE_BYTES
    )
    return with_struct_fields(docs, result_col, "token_ids", "decoded")


def _default_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a model, or set TOKENIZER_DIR to the folder of {DEFAULT_MODEL}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def _require_ids(actual: pa.Array, expected: list[list[int]]) -> None:
    if not actual.equals(pa.array(expected, actual.type)):
        raise ValueError("the sentencepiece library encodes a text differently")


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
