"""Near-duplicate detection using SimHash (Charikar, 2002) and a self-join of binary tries.

Fingerprints are deduplicated before the join, so exact duplicates add no join cost. Their bits are
split into blocks. Two fingerprints within Hamming distance k differ in at most k blocks, so under
some permutation of the blocks they share a trie prefix (Manku et al., 2007). Spark distributes the
subtries of every permutation across tasks, which self-join each subtrie. A task emits at most one
edge per fingerprint instead of all pairs, and the connected components of the edges are the groups.
"""

from __future__ import annotations

import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.batches import map_in_slices, text_or_empty
from salesmart.llm.components import find_connected_components
from salesmart.llm.hamming_trie import Trie, union_groups
from salesmart.operators.frames import (
    materialize_and_clean_up,
    materialize,
    unused_column_name,
)
from salesmart.operators.joins import balanced_lookup
from salesmart.session import get_shuffle_partitions

SEED = 42
KEYS_PER_TASK = 200_000

_SLICE_BYTES = 4 * 1024 * 1024
_SHINGLE_BATCH_SIZE = 60_000
_TARGET_SUBTRIE_SIZE = 32


def fingerprint(text_col: str = "text", shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of a text column as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half of the shingles. Text with fewer than `shingle_words` words forms
    a single shingle. Text that is null or has no words hashes to 0.
    """

    def hash_text(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = zip(
            *(words[start:] for start in range(min(shingle_words, len(words))))
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(SEED)
        )
        votes = np.zeros(64, np.int64)
        while len(
            batch := np.fromiter(
                itertools.islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64
            )
        ):
            bit_counts = (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            votes += 2 * bit_counts.astype(np.int64) - len(batch)
        return np.packbits(votes > 0).tobytes()

    def hash_texts(texts: pa.Array) -> pa.Array:
        packed = b"".join(map(hash_text, texts.cast(pa.large_binary()).to_pylist()))
        return pa.array(np.frombuffer(packed, np.int64))

    return map_in_slices(hash_texts, text_or_empty(text_col), "long", _SLICE_BYTES)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Transitively group documents whose fingerprints differ in at most `max_distance` bits.

    Returns one row per input row with `id_col`, `fingerprint` and `component_id` (the group's
    smallest id). Other columns are ignored. Null and blank texts have fingerprint 0 and are matched
    normally. Rows that share an id are grouped independently by their text. Rows with a null id are
    matched normally but never supply the group id, so `component_id` is null if all ids in the
    group are null.
    """
    doc_fingerprints = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            fingerprint(text_col, shingle_words).alias("fingerprint"),
        )
    )
    component_ids = materialize_and_clean_up(
        docs.sparkSession, lambda: _component_ids(doc_fingerprints, max_distance)
    )
    return balanced_lookup(doc_fingerprints, component_ids, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )


def _component_ids(doc_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct `fingerprint` to the smallest `id` in its connected component."""
    deduplicated = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )
    roots = find_connected_components(
        find_near_duplicate_edges(deduplicated.select("fingerprint"), max_distance)
    )
    members = materialize(
        deduplicated.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("root", F.coalesce("root", "fingerprint"))
    )
    component_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return balanced_lookup(members, component_ids, "root").select(
        "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by `group_near_duplicates`.

    The row with the smallest id is kept, with null ids sorted last. Ties are broken by a hash of
    the text and then of the remaining columns, so the result is deterministic.
    """
    sort_key = F.struct(
        F.isnull(id_col).alias("unnamed"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text"),
    )
    keyed_docs = docs.select(sort_key.alias("identity"), F.col(text_col).alias("text"))
    groups = group_near_duplicates(keyed_docs, shingle_words, max_distance, "identity")
    # A plain string key lets the window and the join share one shuffle of the documents.
    key_col = unused_column_name(docs)
    canonical_keys = groups.where("identity = component_id").select(
        F.to_json("identity").alias(key_col)
    )

    row_number_col = f"{key_col}copy"
    other_cols_json = F.to_json(F.struct(*_other_columns(docs, text_col)))
    row_number = F.row_number().over(
        Window.partitionBy(key_col).orderBy(F.xxhash64(other_cols_json))
    )
    return (
        docs.withColumn(key_col, F.to_json(sort_key))
        .withColumn(row_number_col, row_number)
        .where(F.col(row_number_col) == 1)
        .join(canonical_keys.distinct(), key_col, "left_semi")
        .drop(key_col, row_number_col)
    )


def _other_columns(docs: DataFrame, excluded_col: str) -> list[Column]:
    return [
        F.col("`{}`".format(name.replace("`", "``")))
        for name in docs.drop(excluded_col).columns
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 4, keys_per_task: int = KEYS_PER_TASK
) -> DataFrame:
    """Return edges (`fingerprint`, `linked`) that connect near-duplicate fingerprints.

    The edges have the same connected components as the graph of all pairs within `max_distance`.
    `fingerprints` must be distinct and is read several times. A subtrie with more than
    `keys_per_task` fingerprints is split into parts, and each pair of parts is assigned to a task.
    """
    n_fingerprints = fingerprints.count()
    permutations = _plan_bit_permutations(n_fingerprints, max_distance)
    masks = F.array(
        *(F.lit(permutation.root_mask).cast("long") for permutation in permutations)
    )
    subtrie_rows = fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("order", "mask")
    ).select(
        "fingerprint",
        "order",
        F.xxhash64("order", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "subtrie"
        ),
    )
    n_tasks = max(
        get_shuffle_partitions(fingerprints.sparkSession),
        math.ceil(n_fingerprints * len(permutations) / keys_per_task),
    )

    def join_subtries(rows: pa.Table) -> pa.Table:
        values, value_indices = np.unique(
            rows["fingerprint"].to_numpy(), return_inverse=True
        )
        groups = np.arange(len(values))
        permutation_ids = rows["order"].to_numpy()
        for permutation_id in np.unique(permutation_ids):
            permutation = permutations[permutation_id]
            members = value_indices[permutation_ids == permutation_id]
            keys, key_indices = np.unique(
                permutation.rearrange(values[members]), return_index=True
            )
            trie_groups = Trie(keys, permutation.root_bits).groups(max_distance)
            groups = union_groups(
                groups, members[key_indices], members[key_indices[trie_groups]]
            )
        has_edge = groups != np.arange(len(values))
        return pa.table(
            {"fingerprint": values[has_edge], "linked": values[groups[has_edge]]}
        )

    return (
        _split_skewed_subtries(subtrie_rows, keys_per_task)
        .select("fingerprint", "order", F.pmod("cell", F.lit(n_tasks)).alias("task"))
        .groupBy("task")
        .applyInArrow(join_subtries, "fingerprint long, linked long")
    )


def _split_skewed_subtries(subtrie_rows: DataFrame, max_rows: int) -> DataFrame:
    """Assign rows to `cell`s of up to about `max_rows` rows, salting oversized subtries.

    Salted rows are replicated so that any two rows of a subtrie share at least one cell.
    """
    skewed_counts = (
        subtrie_rows.groupBy("subtrie").count().where(F.col("count") > max_rows)
    )
    part_counts = materialize(
        skewed_counts.select(
            "subtrie", F.ceil(2 * F.col("count") / max_rows).alias("parts")
        )
    )
    n_parts = F.coalesce("parts", F.lit(1))
    salt = F.pmod(F.xxhash64("fingerprint"), n_parts)
    return (
        balanced_lookup(subtrie_rows, part_counts, "subtrie")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_parts - 1)))
        .where((n_parts == 1) | (salt != F.col("other")))
        .withColumn(
            "cell",
            F.xxhash64("subtrie", F.least(salt, "other"), F.greatest(salt, "other")),
        )
    )


class _BitPermutation(NamedTuple):
    """A permutation of (lowest bit, width) blocks. The `leading` blocks form the subtrie prefix."""

    leading: tuple[tuple[int, int], ...]
    others: tuple[tuple[int, int], ...]

    @property
    def root_bits(self) -> int:
        return sum(width for _, width in self.leading)

    @property
    def root_mask(self) -> int:
        mask = sum(((1 << width) - 1) << low for low, width in self.leading)
        return int(np.uint64(mask).view(np.int64))

    def rearrange(self, fingerprints: np.ndarray) -> np.ndarray:
        keys = np.zeros(len(fingerprints), np.uint64)
        for low, width in self.leading + self.others:
            keys = keys << width | fingerprints.view(np.uint64) >> low & (
                (1 << width) - 1
            )
        return keys


def _plan_bit_permutations(
    n_fingerprints: int, max_distance: int
) -> list[_BitPermutation]:
    """Return one permutation for each combination of leading blocks.

    Uses enough leading blocks to keep subtries of unrelated fingerprints small.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("the bit distance must be between 0 and 16")
    n_leading = 2
    while n_fingerprints > _TARGET_SUBTRIE_SIZE << (
        64 * n_leading // (n_leading + max_distance)
    ):
        n_leading += 1
    n_blocks = n_leading + max_distance
    boundaries = [64 * block // n_blocks for block in range(n_blocks + 1)]
    blocks = [(low, high - low) for low, high in itertools.pairwise(boundaries)]
    return [
        _BitPermutation(
            leading, tuple(block for block in blocks if block not in leading)
        )
        for leading in itertools.combinations(blocks, n_leading)
    ]
