"""Apply byte-pair encoding (BPE) merges to adjacent symbols in score order.

A word's merge candidates are its adjacent pairs that form a vocabulary piece. The highest-scoring
pair is merged (leftmost on ties), and the two new adjacent pairs are considered as candidates.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from salesmart.llm.batches import lengths_to_offsets

# Sentinel for the end of a word, and for a symbol that was merged into its predecessor.
GAP = -1

# Up to this word length, a linear scan for the best pair is faster than maintaining a heap.
_MAX_SCAN_LENGTH = 96


class MergeRules:
    """BPE merge rules derived from a vocabulary. `pieces` maps piece text to (id, score)."""

    def __init__(self, pieces: Mapping[str, tuple[int, float]]):
        self._rules = {
            pieces[piece[:split]][0] << 32
            | pieces[piece[split:]][0]: (-score, merged_id)
            for piece, (merged_id, score) in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        }
        # The rule arrays end with a "no rule" sentinel that has the lowest priority.
        costs, merged_ids = zip(*self._rules.values(), (np.inf, GAP))
        self._pairs = pd.Index(np.fromiter(self._rules, np.int64))
        self._ranks = np.unique(costs, return_inverse=True)[1] << 32
        self._merged = np.array(merged_ids)

    def apply(self, symbols: np.ndarray) -> np.ndarray:
        """Apply merges within each `GAP`-terminated word, filling vacated positions with `GAP`."""
        symbols = symbols.astype(np.int64)
        ends = np.flatnonzero(symbols == GAP)
        lengths = np.diff(ends, prepend=-1)
        is_long = lengths > _MAX_SCAN_LENGTH
        for start, end in zip((ends - lengths + 1)[is_long], ends[is_long] + 1):
            symbols[start:end] = self._merge_by_heap(symbols[start:end].tolist())
        short_mask = np.repeat(~is_long, lengths)
        symbols[short_mask] = self._merge_side_by_side(
            symbols[short_mask], lengths[~is_long]
        )
        return symbols

    def _rule_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left << 32 | right)

    def _merge_side_by_side(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge each word's best candidate pair in vectorized passes until none remain."""
        result = np.full(len(symbols), GAP)
        positions = np.arange(len(symbols))
        rule_ids = self._rule_of(symbols, np.roll(symbols, -1))
        while len(lengths):
            sort_keys = self._ranks.take(rule_ids) | np.arange(len(rule_ids))
            best_idx = (
                np.minimum.reduceat(sort_keys, lengths_to_offsets(lengths)[:-1])
                & 0xFFFFFFFF
            )
            can_merge = rule_ids[best_idx] >= 0
            is_active = np.repeat(can_merge, lengths)
            finished = np.flatnonzero(~is_active)
            result[positions[finished]] = symbols[finished]

            merge_idx = best_idx[can_merge]
            symbols[merge_idx] = merged_ids = self._merged[rule_ids[merge_idx]]
            rule_ids[merge_idx - 1] = self._rule_of(symbols[merge_idx - 1], merged_ids)
            rule_ids[merge_idx] = self._rule_of(merged_ids, symbols[merge_idx + 2])
            is_active[merge_idx + 1] = False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            rule_ids = rule_ids[active]
            positions = positions[active]
            lengths = lengths[can_merge] - 1
        return result

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))
        heap = []

        def push_candidate(pos: int) -> None:
            pair = symbols[pos] << 32 | symbols[next_pos[pos]]
            if pair in self._rules:
                heapq.heappush(heap, (self._rules[pair][0], pos, pair))

        for pos in range(len(symbols) - 1):
            push_candidate(pos)
        while heap:
            _, pos, pair = heapq.heappop(heap)
            right = next_pos[pos]
            if symbols[pos] << 32 | symbols[right] == pair:
                symbols[pos], symbols[right] = self._rules[pair][1], GAP
                next_pos[pos] = next_pos[right]
                prev_pos[next_pos[pos]] = pos
                push_candidate(pos)
                if pos:
                    push_candidate(prev_pos[pos])
        return symbols
