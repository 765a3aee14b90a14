import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from salesmart.llm import simhash
from salesmart.llm.components import find_connected_components
from salesmart.llm.hamming_trie import Trie
from salesmart.operators.frames import create_small_df
from tests.compare import get_physical_plan, to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def all_near_pairs(fingerprints, max_distance: int = 4) -> list[tuple]:
    pairs = itertools.combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def clustered_keys(seed: int, count: int) -> np.ndarray:
    rng = random.Random(seed)
    keys = {0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(count // 10))}
    while len(keys) < count:
        flipped_bits = rng.sample(range(64), rng.randint(1, 7))
        keys.add(rng.choice(sorted(keys)) ^ sum(1 << bit for bit in flipped_bits))
    return np.array(sorted(keys), np.uint64)


@pytest.mark.parametrize("distance", [0, 1, 4, 9])
def test_trie_components_match_brute_force(distance):
    keys = clustered_keys(distance, 700)
    nodes = keys.tolist()
    roots = keys[Trie(keys, 1).groups(distance)].tolist()
    subtrie_edges = [
        (a, b) for a, b in all_near_pairs(nodes, distance) if a >> 63 == b >> 63
    ]
    assert reference_components(nodes, zip(nodes, roots)) == reference_components(
        nodes, subtrie_edges
    )


def test_dense_cluster_avoids_pairwise_comparison():
    keys = np.arange(1 << 17, dtype=np.uint64)
    assert not Trie(keys, 20).groups(4).any()


@pytest.mark.parametrize("keys_per_task", [simhash.KEYS_PER_TASK, 30])
def test_edge_connectivity_matches_brute_force_even_with_split_subtries(
    spark, keys_per_task
):
    rng = random.Random(2)
    dense_cluster = [(123 << 40) + rng.getrandbits(21) for _ in range(100)]
    nodes = sorted({*clustered_keys(1, 150).view(np.int64).tolist(), *dense_cluster})
    fingerprints_df = create_small_df(spark, zip(nodes), "fingerprint long")
    edges = simhash.find_near_duplicate_edges(
        fingerprints_df, keys_per_task=keys_per_task
    ).collect()
    assert reference_components(nodes, edges) == reference_components(
        nodes, all_near_pairs(nodes)
    )


def test_connected_components_handle_long_chains_and_large_star_graphs(spark):
    chain = random.Random(1).sample(range(1000, 2000), 40)
    edges = [
        *itertools.pairwise(chain),
        *((500, leaf) for leaf in range(300)),
        (700, 700),
    ]
    components = reference_components({node for edge in edges for node in edge}, edges)
    roots = find_connected_components(create_small_df(spark, edges, "a long, b long"))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert to_sorted_rows(roots) == expected


def test_near_duplicate_groups_match_brute_force_on_edge_case_rows(spark):
    original = generate_text(1, 3000)
    variants = [f"{original} {generate_text(seed, 3 * seed)}" for seed in range(2, 20)]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        original.upper(),
        "a b c d e",
        generate_text(5, 70_000),
        generate_text(6, 50),
    ]
    rows = [
        *enumerate(texts),
        (3, "one"),
        (3, original),
        (None, original),
        (None, generate_text(7, 50)),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "id", "fingerprint", "component_id", "root"
    )
    actual = simhash.group_near_duplicates(docs).collect()

    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = reference_components(fingerprints, all_near_pairs(fingerprints))
    assert max(map(len, components.values())) > 1

    def get_min_doc_id(fingerprint: int) -> int | None:
        doc_ids = [
            doc_id
            for doc_id, fp in doc_fingerprints
            if fp in components[fingerprint] and doc_id is not None
        ]
        return min(doc_ids, default=None)

    expected = [(doc_id, fp, get_min_doc_id(fp)) for doc_id, fp in doc_fingerprints]
    actual_unsigned = [
        (doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in actual
    ]
    assert sorted(actual_unsigned, key=repr) == sorted(expected, key=repr)


def test_keeps_exactly_one_row_per_near_duplicate_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 200) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (6, text_a.upper()),
        (None, text_a),
        (5, text_b),
        *[(None, text_c)] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (8, None), (9, "")]), "identity", "fingerprint"
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    actual = sorted(to_sorted_rows(deduped_df.select("doc_id", "text")), key=repr)
    assert actual == sorted(
        [(5, text_a), (5, text_b), (None, text_c), (8, None)], key=repr
    )


def test_documents_are_shuffled_once(spark, small_shop, no_broadcast):
    result = simhash.drop_near_duplicates(
        spark.read.parquet(f"{small_shop}/documents.parquet")
    )
    assert (
        len(re.findall(r"\) Exchange\nInput.* text#", get_physical_plan(result))) == 1
    ), get_physical_plan(result)
