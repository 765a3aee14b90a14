"""Cross-document substring deduplication by iterative window doubling.

A window of words can only be a duplicate if both its halves are. All short windows are compared
first, and each later level compares a window of twice the length only where both halves matched,
until the target length is reached or no candidates remain. The halves may overlap at the last level.

Documents are hash-partitioned once into shards of a few megabytes. At each level a shard sends the
hashes of its distinct candidates to buckets, packed into one request row per bucket, and receives
one bit per hash in response. A bucket therefore sees a passage at most once per shard, however often
it is duplicated. Early levels only prune candidates, so short hashes suffice; the final level
matches on a 64-bit hash plus the bucket id.

There are about as many buckets as shards, so on a very large corpus each row would hold only one
hash. In that case hashes are routed through intermediate relays. Each relay receives one partition
of the hashes from a subset of shards, deduplicates them and repacks them. This limits every task to
`max_fan_out` senders or receivers, regardless of corpus size or passage frequency.
"""

from __future__ import annotations

import itertools
import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import (
    binary_array,
    get_bytes_and_offsets,
    spans_to_mask,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    text_or_empty,
)
from salesmart.llm.words import TokenizedTexts
from salesmart.session import get_shuffle_partitions

SHARD_BYTES = 4 * 1024 * 1024
MAX_FAN_OUT = 8192

_MIN_SHARD_BYTES = 128 * 1024
_WORD_BYTE = rb"[^\x20\x09-\x0D]"
# Odd multipliers for the two polynomial hashes over word hashes.
_KEY_BASE = 0x9E3779B97F4A7C15
_BUCKET_BASE = 0xC2B2AE3D27D4EB4F

# One row per shard also carries the candidate bitmap (one bit per word) to the next level. The row
# varies by shard to avoid sending every bitmap to the same bucket.
_ENVELOPE_SCHEMA = "sender long, receiver long, n_keys long, candidates binary"
_REQUEST_SCHEMA = f"{_ENVELOPE_SCHEMA}, keys binary, routes binary, owners binary"
_RESPONSE_SCHEMA = f"{_ENVELOPE_SCHEMA}, flags binary"
_RESULT_SCHEMA = (
    "id long, n_copies long, n_words long, n_removed long, kept_text string"
)


class _Level(NamedTuple):
    length: int
    decides: bool
    fan_out: int
    n_buckets: int

    @property
    def key_type(self) -> type:
        return np.uint64 if self.decides else np.uint32


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    first_window: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Returns one row per input row with the integer `id_col`, `n_words`, `n_removed` and `kept_text`
    (the remaining words, joined by single spaces). Other columns are ignored. Words are split on
    ASCII whitespace and compared exactly. `first_window`, `shard_bytes` and `max_fan_out` affect
    performance only.

    Null or empty text has no words. Duplicates within a document, or between rows with the same id,
    are kept. Null ids sort last. Empty input produces an empty result.
    """
    lengths = window_lengths(window, first_window)
    rows = docs.select(F.col(id_col).cast("long"), text_or_empty(text_col)).toDF(
        "id", "text"
    )
    sharded, n_shards = _assign_shards(rows, shard_bytes)
    routing_plan = plan_routes(n_shards, max_fan_out)
    levels = [_Level(length, length == window, *routing_plan) for length in lengths]

    # All levels reuse the same shuffle of the texts.
    shards = sharded.groupBy("shard")
    requests = shards.applyInArrow(
        lambda shard: _build_first_requests(levels[0], shard), _REQUEST_SCHEMA
    )
    for level, next_level in zip(levels, levels[1:]):
        cogrouped = shards.cogroup(
            _compute_responses(requests, level).groupBy("sender")
        )
        requests = cogrouped.applyInArrow(
            partial(_build_next_requests, level, next_level), _REQUEST_SCHEMA
        )
    cogrouped = shards.cogroup(
        _compute_responses(requests, levels[-1]).groupBy("sender")
    )
    return (
        cogrouped.applyInArrow(
            partial(_remove_duplicate_windows, levels[-1]), _RESULT_SCHEMA
        )
        .transform(_explode_duplicates)
        .select(F.col("id").alias(id_col), "n_words", "n_removed", "kept_text")
    )


def window_lengths(window: int, first_window: int) -> list[int]:
    """Return the window length for each level, each at most twice the previous one."""
    if min(window, first_window) < 1:
        raise ValueError("a window has at least one word")
    lengths = [min(first_window, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    return lengths


def plan_routes(n_shards: int, max_fan_out: int) -> tuple[int, int]:
    """Return the fan-out and bucket count (a power of the fan-out) that need the fewest hops."""
    if max_fan_out < 2:
        raise ValueError("a shard must be able to send to two receivers")
    n_hops = next(hops for hops in itertools.count(1) if max_fan_out**hops >= n_shards)
    fan_out = next(width for width in itertools.count(1) if width**n_hops >= n_shards)
    return fan_out, fan_out**n_hops


def _assign_shards(rows: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Assign each row a `shard` by content hash, so that task retries are deterministic."""
    content_hash = F.xxhash64("id", "text")
    text_bytes = F.octet_length("text")
    total_bytes, max_duplicate_bytes = (
        rows.groupBy(content_hash)
        .agg(F.sum(text_bytes).alias("all"), F.max(text_bytes).alias("one"))
        .agg(F.sum("all"), F.max(F.col("all") - F.col("one")))
        .first()
    )
    total_bytes = total_bytes or 1
    max_duplicate_bytes = max_duplicate_bytes or 0
    min_parallelism = min(
        get_shuffle_partitions(rows.sparkSession), total_bytes // _MIN_SHARD_BYTES
    )
    n_shards = max(math.ceil(total_bytes / shard_bytes), min_parallelism)
    if max_duplicate_bytes > shard_bytes:
        # Collapse rows with the same id and text, which would otherwise skew their shard.
        rows = rows.groupBy("id", "text").agg(F.count("*").alias("n_copies"))
    else:
        rows = rows.withColumn("n_copies", F.lit(1).cast("long"))
    return rows.withColumn("shard", F.pmod(content_hash, F.lit(n_shards))), n_shards


def _explode_duplicates(rows: DataFrame, block: int = 100_000) -> DataFrame:
    """Repeat each row `n_copies` times, exploding in two steps to avoid very large arrays."""
    block_starts = F.sequence(F.lit(1), "n_copies", F.lit(block))
    copy_numbers = F.sequence("first", F.least(F.col("first") + block - 1, "n_copies"))
    return rows.withColumn("first", F.explode(block_starts)).withColumn(
        "copy", F.explode(copy_numbers)
    )


class _Shard:
    """The tokenized documents of one shard, sorted by id."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        self.words = TokenizedTexts(self.rows["text"].combine_chunks(), _WORD_BYTE)
        self.size = len(self.words.symbols)
        doc_ids = self.rows["id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        self.owners = np.repeat(doc_ids, self.words.counts)
        vocabulary = self.words.vocabulary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        self._hashes = hashes[self.words.symbols]

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of start positions where a `length`-word window fits in its document."""
        is_valid_start = np.ones(self.size, bool)
        n_trailing = np.minimum(self.words.counts, length - 1)
        is_valid_start[
            concat_ranges(self.words.bounds[1:] - n_trailing, n_trailing)
        ] = False
        return is_valid_start

    def hash_windows(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash the windows at `starts`, returning a row of key hashes and one of bucket hashes."""
        bases = np.array([[_KEY_BASE], [_BUCKET_BASE]], np.uint64)
        hashes = np.zeros((2, len(starts)), np.uint64)
        for offset in range(length):
            hashes += self._hashes[offset:][starts]
            hashes *= bases
        return hashes


class _RoutedKeys(NamedTuple):
    """Distinct keys sorted by `routes`, each key's destination among `n_routes` buckets."""

    values: np.ndarray
    routes: np.ndarray
    n_routes: int
    owners: np.ndarray | None

    def pack(
        self, level: _Level, sender: int, candidate_bitmap: bytes | None = None
    ) -> pa.Table:
        """Pack the keys into one request row per receiver.

        Each hop replaces one base-`fan_out` digit of the sender id with a digit of the route, so
        after the last hop the receiver depends only on the route.
        """
        n_next_routes = self.n_routes // level.fan_out
        digits, next_routes = np.divmod(self.routes, n_next_routes)
        offsets = np.append(np.flatnonzero(run_start_mask(digits)), len(digits))
        n_rows = len(offsets) - 1
        receiver_prefixes = digits[offsets[:-1]].astype(np.int64) * (
            level.n_buckets // level.fan_out
        )
        next_routes = (
            next_routes.astype(np.min_scalar_type(n_next_routes))
            if n_next_routes > 1
            else None
        )
        bitmaps = [None] * n_rows
        bitmaps[sender % n_rows] = candidate_bitmap

        def pack_column(values: np.ndarray | None) -> pa.Array:
            column = (
                pa.nulls(n_rows) if values is None else binary_array(values, offsets)
            )
            return column.cast(pa.binary())

        return pa.table(
            {
                "sender": pa.repeat(sender, n_rows),
                "receiver": receiver_prefixes + sender // level.fan_out,
                "n_keys": np.diff(offsets),
                "candidates": pa.array(bitmaps, pa.binary()),
                "keys": pack_column(self.values),
                "routes": pack_column(next_routes),
                "owners": pack_column(self.owners),
            }
        )


class _Candidates:
    """A shard's candidate windows at one level, as distinct keys sorted by bucket."""

    def __init__(self, shard: _Shard, level: _Level, is_candidate: np.ndarray):
        self._shard = shard
        self._level = level
        self._is_candidate = is_candidate
        starts = np.flatnonzero(is_candidate)
        keys, buckets = shard.hash_windows(starts, level.length)
        key_order = np.argsort(keys)
        run_starts = np.flatnonzero(run_start_mask(keys[key_order]))
        self._starts = starts[key_order]
        self._firsts = run_starts
        self._n_windows = np.diff(run_starts, append=len(starts))
        buckets = (buckets[key_order[run_starts]] >> 32) * level.n_buckets >> 32
        buckets = buckets.astype(np.min_scalar_type(level.n_buckets))
        self._by_bucket = np.argsort(buckets, kind="stable")
        self._buckets = buckets[self._by_bucket]
        self._keys = keys[key_order[run_starts[self._by_bucket]]]

    def questions(self) -> pa.Table:
        """Build the request rows, including each key's smallest document id at the final level."""
        level, owners = self._level, None
        if level.decides:
            min_doc_ids = np.minimum.reduceat(
                self._shard.owners[self._starts], self._firsts
            )
            owners = min_doc_ids[self._by_bucket]
        keys = _RoutedKeys(
            self._keys.astype(level.key_type), self._buckets, level.n_buckets, owners
        )
        shard_id = self._shard.rows["shard"][0].as_py()
        return keys.pack(level, shard_id, np.packbits(self._is_candidate).tobytes())

    def confirmed(self, flags: np.ndarray) -> np.ndarray:
        """Return the start positions of duplicate windows, found locally or marked in `flags`."""
        is_duplicate = np.empty(len(flags), bool)
        is_duplicate[self._by_bucket] = flags
        doc_ids = self._shard.owners[self._starts]
        in_earlier_doc = doc_ids > np.repeat(
            np.minimum.reduceat(doc_ids, self._firsts), self._n_windows
        )
        if not self._level.decides:
            is_duplicate |= np.logical_or.reduceat(in_earlier_doc, self._firsts)
        return self._starts[in_earlier_doc | np.repeat(is_duplicate, self._n_windows)]


def _build_requests(shard: _Shard, level: _Level, is_candidate: np.ndarray) -> pa.Table:
    if not is_candidate.any():
        return pa.table({})
    return _Candidates(shard, level, is_candidate).questions()


def _build_first_requests(level: _Level, rows: pa.Table) -> pa.Table:
    shard = _Shard(rows)
    return _build_requests(shard, level, shard.fits(level.length))


def _build_next_requests(
    level: _Level, following: _Level, rows: pa.Table, answers: pa.Table
) -> pa.Table:
    if not answers.num_rows:
        return pa.table({})
    shard = _Shard(rows)
    offset = following.length - level.length
    is_duplicate = np.zeros(shard.size + offset, bool)
    is_duplicate[_confirm_candidates(shard, level, answers)] = True
    return _build_requests(
        shard,
        following,
        is_duplicate[:-offset] & is_duplicate[offset:] & shard.fits(following.length),
    )


class _Inbox:
    """The keys received by a bucket, or by a relay with `n_routes` downstream buckets."""

    def __init__(self, requests: pa.Table, level: _Level, n_routes: int):
        def unpack_column(column: str, dtype: type) -> np.ndarray:
            return get_bytes_and_offsets(requests[column].combine_chunks())[0].view(
                dtype
            )

        self._envelopes = requests.drop_columns(["keys", "routes", "owners"])
        keys = unpack_column("keys", level.key_type)
        routes = np.zeros(len(keys), np.uint8)
        owners = None
        self._order = np.argsort(keys)
        if n_routes > 1:
            routes = unpack_column("routes", np.min_scalar_type(n_routes))[self._order]
            route_order = np.argsort(routes, kind="stable")
            routes = routes[route_order]
            self._order = self._order[route_order]
        keys = keys[self._order]
        run_starts = np.flatnonzero(run_start_mask(keys) | run_start_mask(routes))
        self._n_senders = np.diff(run_starts, append=len(keys))
        if level.decides:
            doc_ids = unpack_column("owners", np.int64)[self._order]
            owners = np.minimum.reduceat(doc_ids, run_starts)
            self._met_here = doc_ids > np.repeat(owners, self._n_senders)
        else:
            self._met_here = np.repeat(self._n_senders > 1, self._n_senders)
        self.distinct = _RoutedKeys(
            keys[run_starts], routes[run_starts], n_routes, owners
        )

    def answers(self, downstream_flags: np.ndarray | None = None) -> pa.Table:
        """Build the response rows, with one duplicate flag per received key.

        A relay also merges in `downstream_flags`, which has one flag per key in `distinct`.
        """
        is_duplicate = self._met_here
        if downstream_flags is not None:
            is_duplicate = is_duplicate | np.repeat(downstream_flags, self._n_senders)
        flags = np.empty(len(is_duplicate), bool)
        flags[self._order] = is_duplicate
        parts = np.split(
            flags, lengths_to_offsets(self._envelopes["n_keys"].to_numpy())[1:-1]
        )
        packed = pa.array([np.packbits(part).tobytes() for part in parts])
        return self._envelopes.append_column("flags", packed)


def _compute_responses(requests: DataFrame, level: _Level, hop: int = 1) -> DataFrame:
    """Flag keys shared with another sender. At the final level, the match must have a smaller id."""
    n_routes = level.n_buckets // level.fan_out**hop
    make_inbox = partial(_Inbox, level=level, n_routes=n_routes)
    receivers = requests.groupBy("receiver")
    if n_routes == 1:
        return receivers.applyInArrow(
            lambda request_rows: make_inbox(request_rows).answers(), _RESPONSE_SCHEMA
        )

    def forward_requests(request_rows: pa.Table) -> pa.Table:
        return make_inbox(request_rows).distinct.pack(
            level, request_rows["receiver"][0].as_py()
        )

    def merge_responses(request_rows: pa.Table, answers: pa.Table) -> pa.Table:
        return make_inbox(request_rows).answers(_unpack_response_flags(answers))

    downstream_responses = _compute_responses(
        receivers.applyInArrow(forward_requests, _REQUEST_SCHEMA), level, hop + 1
    )
    return receivers.cogroup(downstream_responses.groupBy("sender")).applyInArrow(
        merge_responses, _RESPONSE_SCHEMA
    )


def _unpack_bits(packed: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).view(bool)


def _unpack_response_flags(answers: pa.Table) -> np.ndarray:
    """Return one sender's response flags in the order its keys were sent."""
    columns = answers.sort_by("receiver").select(["flags", "n_keys"]).to_pydict()
    return np.concatenate([*map(_unpack_bits, columns["flags"], columns["n_keys"])])


def _confirm_candidates(shard: _Shard, level: _Level, answers: pa.Table) -> np.ndarray:
    if not answers.num_rows:
        return np.empty(0, np.int64)
    (candidate_bitmap,) = answers["candidates"].drop_null().to_pylist()
    return _Candidates(
        shard, level, _unpack_bits(candidate_bitmap, shard.size)
    ).confirmed(_unpack_response_flags(answers))


def _remove_duplicate_windows(
    level: _Level, rows: pa.Table, answers: pa.Table
) -> pa.Table:
    shard = _Shard(rows)
    words = shard.words
    starts = _confirm_candidates(shard, level, answers)
    kept_indices = np.flatnonzero(
        ~spans_to_mask(starts, starts + level.length, shard.size)
    )
    doc_offsets = np.searchsorted(kept_indices, words.bounds)
    kept_words = words.vocabulary.cast(pa.string()).take(words.symbols[kept_indices])
    return pa.table(
        {
            "id": shard.rows["id"],
            "n_copies": shard.rows["n_copies"],
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(doc_offsets),
            "kept_text": pc.binary_join(
                pa.ListArray.from_arrays(doc_offsets, kept_words), " "
            ),
        }
    )
