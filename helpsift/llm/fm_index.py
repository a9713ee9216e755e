"""An FM-index over a shard's sequence of integer symbols, with batched pattern search."""

from __future__ import annotations

import numpy as np

from helpsift.llm.batches import lengths_to_offsets, ranges

SAMPLE_STEP = 16
# Left-pads shorter patterns to a common length.
PADDING = -1


class FMIndex:
    """Indexes positive symbols using a wavelet tree over their Burrows-Wheeler transform and a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_step: int = SAMPLE_STEP):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        self._size = len(text)
        self._tree = WaveletTree(text[suffixes - 1])
        is_sampled = suffixes % sample_step == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and start position of every match.

        ``patterns`` has one pattern per row. Every pattern symbol must occur in the indexed text.
        """
        low, high = self._search_backward(patterns)
        return np.repeat(np.arange(len(patterns)), high - low), self._locate(
            ranges(low, high - low)
        )

    def _search_backward(self, patterns: np.ndarray) -> np.ndarray:
        """Return the suffix array interval matching each pattern."""
        bounds = np.tile([[0], [self._size]], len(patterns))
        for symbols in patterns.T[::-1]:
            active = np.flatnonzero((bounds[0] < bounds[1]) & (symbols != PADDING))
            bounds[:, active] = self._tree.sorted_rank(
                bounds[:, active], symbols[active]
            )
        return bounds

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by following the LF mapping to a sampled row."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._tree.sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


class WaveletTree:
    """A wavelet tree with one bit vector per level, split least significant bit first so that its leaves are sorted."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each symbol's occurrence count before its position, plus the total count of smaller symbols.

        ``symbols`` defaults to the symbols at ``positions``.
        """
        for bit, level in enumerate(self._levels):
            ones = level.rank(positions)
            is_set = (
                level.at(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            positions = np.where(is_set, level.zeros + ones, positions - ones)
        return positions


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return self._words[positions >> 6] & self._bit(positions) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & (self._bit(positions) - 1)
        )

    @staticmethod
    def _bit(positions: np.ndarray) -> np.ndarray:
        return 1 << (positions & 63).astype(np.uint64)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text terminated by a unique 0 sentinel.

    Uses prefix doubling, re-sorting only the suffixes that are still tied on each pass.
    """
    size = len(text)
    order = np.arange(size)
    tied = np.arange(size)
    rank = text.astype(np.int64)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = (
            rank[suffixes] << 32 | rank[np.minimum(suffixes + prefix_length, size - 1)]
        )
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length = 2 * prefix_length
    return order
