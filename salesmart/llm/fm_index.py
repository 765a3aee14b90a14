"""An FM-index over the words of one shard (Ferragina and Manzini, 2000).

All operations are vectorized, so a single call can search for or locate many phrases.
"""

from __future__ import annotations

import numpy as np

from salesmart.llm.batches import lengths_to_offsets, run_start_mask

# Document terminator. Sorts before all words and before any later separator.
SEPARATOR = 0


class FmIndex:
    """Phrase index over positive symbols and separators. The input must end with a separator."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        self._size = len(symbols)
        self._preceding = WaveletTree(bwt)
        self._first_row = lengths_to_offsets(np.bincount(symbols))
        # Sample every document start so that LF-mapping never crosses a separator.
        is_sampled = (suffixes % sample_every == 0) | (bwt == SEPARATOR)
        self._is_sampled = RankedBits(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, phrases: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each phrase.

        Phrase `i` is `phrases[i, :lengths[i]]`. Uses backward search, starting at the last symbol.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self._size)
        for column in reversed(range(phrases.shape[1])):
            active = np.flatnonzero((column < lengths) & (low < high))
            symbols = phrases[active, column]
            for bound in (low, high):
                ranks = self._preceding.rank(symbols, bound[active])
                bound[active] = self._first_row[symbols] + ranks
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by LF-mapping to the nearest sample."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            sampled = self._is_sampled[rows]
            samples = self._samples[self._is_sampled.rank(rows[sampled])]
            positions[pending[sampled]] = samples + steps
            symbols, ranks = self._preceding.symbol_and_rank(rows[~sampled])
            pending = pending[~sampled]
            rows = self._first_row[symbols] + ranks
            steps = steps + 1
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling."""
    size = len(symbols)
    suffixes = np.arange(size)
    ranks = np.where(symbols == SEPARATOR, suffixes, symbols + size)
    tied, step = np.arange(size), 1
    while len(tied):
        starts = suffixes[tied]
        keys = ranks[starts] << 32 | ranks.take(starts + step, mode="clip")
        sort_order = np.argsort(keys)
        suffixes[tied] = starts = starts[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        ranks[starts] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        step = 2 * step
    return suffixes


class WaveletTree:
    """Answers symbol rank queries in one step per bit of the symbol.

    The nodes of a level share one bit vector, with all left children before all right children
    (the wavelet matrix layout).
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(symbols.max()).bit_length())):
            is_right = symbols & (1 << bit) != 0
            left = np.compress(~is_right, symbols)
            right = np.compress(is_right, symbols)
            self._levels.append((bit, RankedBits(is_right), len(left)))
            symbols = np.concatenate([left, right])
        leaf_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_start = np.zeros(symbols.max() + 1, np.int64)
        self._leaf_start[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must exist in the tree."""
        for bit, bit_vector, n_left in self._levels:
            ones = bit_vector.rank(positions)
            positions = np.where(symbols & (1 << bit), n_left + ones, positions - ones)
        return positions - self._leaf_start[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for _, bit_vector, n_left in self._levels:
            ones = bit_vector.rank(positions)
            is_right = bit_vector[positions]
            symbols = 2 * symbols + is_right
            positions = np.where(is_right, n_left + ones, positions - ones)
        return symbols, positions - self._leaf_start[symbols]


class RankedBits:
    """Packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[word_idx] + np.bitwise_count(self._words[word_idx] & mask)
