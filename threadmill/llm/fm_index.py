"""An FM-index over a sequence of integers (Ferragina and Manzini, 2000), with vectorized phrase search."""

import numpy as np

from threadmill.llm.arrays import lengths_to_offsets, run_start_mask

SAMPLE_INTERVAL = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. ``symbols`` must end with a unique 0 sentinel.

    Uses prefix doubling, re-sorting only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    rank = symbols.astype(np.int64)
    radix = max(size, int(rank.max())) + 1
    prefix_len = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = rank[suffixes] * radix + rank.take(suffixes + prefix_len, mode="clip")
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        suffix_array[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        prefix_len *= 2
    return suffix_array


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & np.uint64(1) == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        lower_bits = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & lower_bits
        )


class WaveletTree:
    """A wavelet tree with each level's nodes in one bit vector (Claude, Navarro and Ordóñez, 2015).

    Levels partition on the least significant bit first, so the leaves are in symbol order. Following a symbol's
    path from a position therefore gives the number of smaller symbols plus the symbol's rank at that position.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Follow the paths of ``symbols`` to the leaves, defaulting to the symbols stored at ``positions``."""
        for bit, level in enumerate(self._levels):
            go_right = (
                level[positions] if symbols is None else symbols & (1 << bit) != 0
            )
            ones_before = level.rank(positions)
            positions = np.where(
                go_right, level.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """Stores the Burrows-Wheeler transform of positive ``symbols`` in a wavelet tree, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_interval: int = SAMPLE_INTERVAL):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_interval == 0
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each row of ``phrases``.

        Phrase symbols must not exceed the largest indexed symbol.
        """
        start = np.zeros(len(phrases), np.int64)
        stop = np.full(len(phrases), self._size)
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero(start < stop)
            start[active] = self._preceding.descend(start[active], symbols[active])
            stop[active] = self._preceding.descend(stop[active], symbols[active])
        return start, stop - start

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text positions of suffix array ``rows``, applying LF-mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            done = self._is_sampled[rows]
            positions[pending[done]] = (
                self._samples[self._is_sampled.rank(rows[done])] + steps
            )
            rows = self._preceding.descend(rows[~done])
            pending = pending[~done]
            steps = steps + 1
        return positions
