"""Detect benchmark contamination in training documents by word n-gram overlap.

Each task splits its documents into shards, builds a word-level FM-index per shard and searches it
for every benchmark window (n-gram). The benchmark is sent to the tasks in size-bounded blocks.
With a single block the corpus is never shuffled. Each additional block needs another pass that
materializes only its hits, and those hits are added to the documents in a single join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import (
    spans_to_mask,
    lists_by_row,
    map_in_slices,
    concat_ranges,
    struct_array,
    text_or_empty,
    find_true_runs,
    with_struct_fields,
)
from salesmart.llm.fm_index import SEPARATOR, FmIndex
from salesmart.llm.words import TokenizedTexts, replace_spans
from salesmart.operators.frames import materialize, union_all, unused_column_name
from salesmart.operators.joins import balanced_lookup

SHARD_BYTES = 2 * 1024 * 1024
BLOCK_BYTES = 8 * 1024 * 1024

_WORD_BYTE = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_NO_WORD = -1
_HITS = """
    n_words long,
    spans array<struct<first_word long, end_word long, start long, end long>>,
    item_ids array<string>
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the spans where a document shares `window` consecutive words with a benchmark item.

    `benchmark` must have `item_id` and `text` columns. An item shorter than `window` is treated as
    a single window. Words are runs of ASCII letters, ASCII digits and non-ASCII characters; only
    A-Z are lowercased.

    Adds the following columns, overwriting any with the same names:

    - `n_words` and `n_hit`: the total word count and the number of words covered by a match;
    - `spans`: the matches, merged when overlapping or adjacent, as zero-based, end-exclusive
      offsets in words (`first_word`, `end_word`) and in code points (`start`, `end`);
    - `item_ids`: the distinct ids of the matched items, as sorted strings.

    Rows are evaluated independently, so duplicates get identical results. Null or empty text in
    either table has no words. An item with a null id still matches but is omitted from `item_ids`.
    An empty benchmark matches nothing. `shard_bytes` and `block_bytes` limit task memory and do not
    affect the result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    hits_col, join_key, extra_hits_col = (
        unused_column_name(docs) + name for name in ("found", "key", "further")
    )
    text = text_or_empty(text_col)
    block_hits = (
        map_in_slices(
            partial(_search_shard, _WindowIndex(items, window)),
            text,
            _HITS,
            shard_bytes,
        )
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    first_block_hits = next(block_hits)
    digest = F.sha2(text, 256)
    hit_dfs = [_materialize_hits(docs, digest, hits) for hits in block_hits]
    if hit_dfs:
        docs = (
            balanced_lookup(
                docs.withColumn(join_key, digest),
                _merge_hits_by_digest(hit_dfs).toDF(join_key, extra_hits_col),
                join_key,
            )
            .withColumn(hits_col, first_block_hits)
            .withColumn(hits_col, _merge_hits(hits_col, extra_hits_col))
            .drop(join_key, extra_hits_col)
        )
    else:
        docs = docs.withColumn(hits_col, first_block_hits)
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    docs = with_struct_fields(docs, F.col(hits_col), "n_words", "spans", "item_ids")
    return docs.withColumn("n_hit", n_hit).drop(hits_col)


def remove_spans(contamination_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Remove the `spans` reported by `find_contamination`. Texts with no spans are unchanged."""

    @F.arrow_udf("string")
    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        cleaned_texts = [
            text
            and replace_spans(
                text, [(span["start"], span["end"], "") for span in text_spans]
            )
            for text, text_spans in zip(texts.to_pylist(), spans.to_pylist())
        ]
        return pa.array(cleaned_texts, pa.string())

    return contamination_df.withColumn(
        text_col, strip_spans(F.make_valid_utf8(text_col), "spans")
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct items in blocks of about `block_bytes`, collecting one block at a time."""
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"),
        text_or_empty("text").alias("text"),
    ).distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block in range(n_blocks):
        yield items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        ).toArrow()


def _materialize_hits(docs: DataFrame, digest: Column, hits: Column) -> DataFrame:
    """Materialize one block's non-empty `hits`, deduplicated by text `digest`."""
    hits_df = docs.select(digest.alias("digest"), hits.alias("hits"))
    return materialize(
        hits_df.where(F.size("hits.spans") > 0).dropDuplicates(["digest"])
    )


def _merge_hits_by_digest(hit_dfs: list[DataFrame]) -> DataFrame:
    """Combine all blocks' spans and item ids by digest. A block has at most one row per digest."""
    field_names = ("spans", "item_ids")
    agg_exprs = [
        F.flatten(F.collect_list(f"hits.{name}")).alias(name) for name in field_names
    ]
    return materialize(
        union_all(hit_dfs).groupBy("digest").agg(F.struct(*agg_exprs).alias("hits"))
    )


class _WindowIndex:
    """Inverted index from distinct windows (rows of word ids) to the items that contain them."""

    def __init__(self, items: pa.Table, window: int):
        items = items.sort_by("item_id")
        words = TokenizedTexts(
            pc.ascii_lower(items["text"].combine_chunks()), _WORD_BYTE
        )
        lengths = np.minimum(words.counts, window)
        n_windows = np.where(lengths > 0, words.counts - lengths + 1, 0)
        item_rows = np.repeat(np.arange(items.num_rows), n_windows)
        starts = concat_ranges(words.bounds[:-1], n_windows)
        phrases = np.full((len(starts), window), _NO_WORD, np.int32)
        for offset in range(window):
            in_bounds = offset < lengths[item_rows]
            phrases[in_bounds, offset] = words.symbols[starts[in_bounds] + offset]

        self.vocabulary = words.vocabulary
        self.phrases, phrase_ids = np.unique(phrases, axis=0, return_inverse=True)
        self.lengths = (self.phrases != _NO_WORD).sum(axis=1)
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        item_codes = encoded_ids.indices.fill_null(-1).to_numpy()[item_rows]
        phrase_ids, self._owners = _distinct_pairs(
            phrase_ids.ravel()[item_codes >= 0], item_codes[item_codes >= 0]
        )
        self._first_owner = np.searchsorted(
            phrase_ids, np.arange(len(self.phrases) + 1)
        )
        self._item_ids = encoded_ids.dictionary

    def items_by_text(
        self, texts: np.ndarray, phrase_ids: np.ndarray, n_texts: int
    ) -> pa.Array:
        """Return the sorted ids of the matched benchmark items for each text."""
        texts, phrase_ids = _distinct_pairs(texts, phrase_ids)
        starts = self._first_owner[phrase_ids]
        n_items = self._first_owner[phrase_ids + 1] - starts
        item_codes = self._owners[concat_ranges(starts, n_items)]
        texts, item_codes = _distinct_pairs(np.repeat(texts, n_items), item_codes)
        return lists_by_row(texts, self._item_ids.take(item_codes), n_texts)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)


def _search_shard(windows: _WindowIndex, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(pc.ascii_lower(texts), _WORD_BYTE)
    symbols = np.insert(words.symbols + 1, words.bounds[1:], SEPARATOR)
    index = FmIndex(symbols)

    # Map benchmark word ids to shard symbols. Windows with out-of-vocabulary words cannot match.
    symbol_map = (
        pc.index_in(windows.vocabulary, words.vocabulary).fill_null(-1).to_numpy() + 1
    )
    phrases = np.append(symbol_map, np.int32(_NO_WORD))[windows.phrases]
    candidate_ids = np.flatnonzero((phrases != SEPARATOR).all(axis=1))
    first_rows, n_rows = index.search(
        phrases[candidate_ids], windows.lengths[candidate_ids]
    )
    positions = index.locate(concat_ranges(first_rows, n_rows))
    matched_ids = np.repeat(candidate_ids, n_rows)

    separators = np.flatnonzero(symbols == SEPARATOR)
    starts, ends = find_true_runs(
        spans_to_mask(positions, positions + windows.lengths[matched_ids], len(symbols))
    )
    text_indices = np.searchsorted(separators, starts)
    starts = starts - text_indices
    ends = ends - text_indices
    char_starts, char_ends = words.code_points(starts, ends - 1)
    spans = struct_array(
        first_word=starts - words.bounds[text_indices],
        end_word=ends - words.bounds[text_indices],
        start=char_starts,
        end=char_ends,
    )
    return struct_array(
        n_words=words.counts,
        spans=lists_by_row(text_indices, spans, len(texts)),
        item_ids=windows.items_by_text(
            separators.searchsorted(positions), matched_ids, len(texts)
        ),
    )


def _merge_hits(left: str, right: str) -> Column:
    """Merge one block's hits (`left`) with the remaining blocks' hits (`right`, null if none).

    Starts and ends are sorted independently. A new merged span begins at each start that is greater
    than the previous end.
    """
    spans = F.concat(f"{left}.spans", f"{right}.spans")
    starts = F.sort_array(
        F.transform(spans, lambda span: F.array(span.first_word, span.start))
    )
    ends = F.sort_array(
        F.transform(spans, lambda span: F.array(span.end_word, span.end))
    )
    boundaries = F.arrays_zip(
        F.array_prepend(ends, F.lit(None).cast("array<long>")), starts
    )
    gaps = F.filter(
        boundaries.cast("array<struct<end array<long>, start array<long>>>"),
        lambda gap: F.coalesce(gap.start[0] > gap.end[0], F.lit(True)),
    )
    merged_spans = F.zip_with(
        F.array_compact(gaps.start),
        F.array_compact(gaps.end),
        lambda start, end: F.struct(start[0], end[0], start[1], end[1]),
    )
    item_ids = F.sort_array(F.array_union(f"{left}.item_ids", f"{right}.item_ids"))
    merged_hits = F.struct(f"{left}.n_words", merged_spans, item_ids).cast(
        f"struct<{_HITS}>"
    )
    return F.when(F.isnull(right), F.col(left)).otherwise(merged_hits)
