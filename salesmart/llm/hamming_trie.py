"""Group 64-bit keys by Hamming distance using a self-join on a binary trie."""

from __future__ import annotations

import numpy as np

from salesmart.llm.batches import run_start_mask

# Node pairs are processed depth first in chunks of this size to bound the join's memory use.
_CHUNK_SIZE = 1 << 16


class Trie:
    """Path-compressed binary tries over sorted, distinct keys, one per `root_bits`-bit prefix.

    A node covers the keys from `first` to `last`, which differ only in their lowest `height` bits.
    Its children are the nodes `child` and `child + 1`. Root nodes are stored first.
    """

    def __init__(self, keys: np.ndarray, root_bits: int):
        self.keys = keys
        first = np.flatnonzero(run_start_mask(keys >> np.uint64(64 - root_bits)))
        last = np.append(first[1:], len(keys)) - 1
        self.n_roots = len(first)
        levels = []
        while len(first):
            height = _bit_length(keys[first] ^ keys[last])
            levels.append((first, last, height))
            first = first[height > 0]
            last = last[height > 0]
            split_bit = height[height > 0] - 1
            split_idx = np.searchsorted(keys, keys[last] >> split_bit << split_bit)
            first = np.column_stack([first, split_idx]).ravel()
            last = np.column_stack([split_idx - 1, last]).ravel()
        self.first, self.last, self.height = map(np.concatenate, zip(*levels))
        self.child = self.n_roots + 2 * (np.cumsum(self.height > 0) - 1)

    def groups(self, max_distance: int) -> np.ndarray:
        """Label each key with the lowest key index in its connected component, within its trie.

        Node pairs are traversed while their prefixes differ in at most `max_distance` bits, and
        leaf pairs within that distance are linked. Pairs whose keys are already all in one group
        are pruned, which avoids pairwise comparisons within a dense cluster.
        """
        groups = np.arange(len(self.keys))
        run_ids = groups
        # Any two keys diverge at their lowest common ancestor, so start from all sibling pairs.
        left_children = self.child[self.height > 0]
        stack = [(left_children, left_children + 1)]
        while stack:
            left, right = stack.pop()
            if len(left) > _CHUNK_SIZE:
                stack.append((left[:-_CHUNK_SIZE], right[:-_CHUNK_SIZE]))
                left = left[-_CHUNK_SIZE:]
                right = right[-_CHUNK_SIZE:]
            swap = self.height[left] < self.height[right]
            taller = np.where(swap, right, left)
            shorter = np.where(swap, left, right)
            idx_a = self.first[taller]
            idx_b = self.first[shorter]
            height = self.height[taller]
            distance = np.bitwise_count((self.keys[idx_a] ^ self.keys[idx_b]) >> height)
            already_merged = (
                (groups[idx_a] == groups[idx_b])
                & (run_ids[idx_a] == run_ids[self.last[taller]])
                & (run_ids[idx_b] == run_ids[self.last[shorter]])
            )
            is_candidate = (distance <= max_distance) & ~already_merged
            to_merge = is_candidate & (height == 0)
            to_expand = is_candidate & (height > 0)
            if to_merge.any():
                groups = union_groups(groups, idx_a[to_merge], idx_b[to_merge])
                run_ids = np.cumsum(run_start_mask(groups))
            if to_expand.any():
                children = self.child[taller[to_expand], None] + np.arange(2)
                stack.append((children.ravel(), np.repeat(shorter[to_expand], 2)))
        return groups


def union_groups(groups: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair's groups. A group's ID is its lowest index, in both input and output."""
    groups = groups.copy()
    while (disjoint := groups[left] != groups[right]).any():
        left = groups[left[disjoint]]
        right = groups[right[disjoint]]
        np.minimum.at(groups, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := groups[groups]) != groups).any():
            groups = grandparents
    return groups


def _bit_length(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return np.bitwise_count(values)
