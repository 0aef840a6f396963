"""An FM-index (Ferragina and Manzini, 2000) with backward search vectorised across patterns."""

import numpy as np

from tallyard.llm.kernels.arrays import is_run_start

SEPARATOR = 0


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each round sorts only the suffixes still tied."""
    size = len(text)
    order = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    tied_rows = np.arange(size)
    keys = text
    prefix_length = 1
    while len(tied_rows):
        sort_indices = np.argsort(keys)
        order[tied_rows], is_group_start = order[tied_rows][sort_indices], is_run_start(
            keys[sort_indices]
        )
        rank[order[tied_rows]] = (
            np.maximum.accumulate(np.where(is_group_start, tied_rows, 0)) + 1
        )
        tied_rows = tied_rows[~(is_group_start & np.roll(is_group_start, -1))]
        keys = (
            rank[order[tied_rows]] * (size + 1)
            + rank[np.minimum(order[tied_rows] + prefix_length, size)]
        )
        prefix_length *= 2
    return order


class _RankBitVector:
    """A packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = (np.cumsum(popcounts, dtype=np.int64) - popcounts).astype(
            np.int32
        )
        self.zeros = len(bits) - int(popcounts.sum())

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._before.take(word_indices) + np.bitwise_count(
            self._words.take(word_indices) & low_mask
        )


class WaveletTree:
    """A symbol sequence stored level by level, with one bit vector per symbol bit.

    Uses the wavelet matrix layout, which needs no pointers regardless of alphabet size. Each
    level stably partitions the symbols so that those whose bit is 0 come first.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max(initial=1)).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            self._levels.append(_RankBitVector(bits))
            symbols = np.concatenate((symbols[~bits], symbols[bits]))

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, count all smaller symbols plus its occurrences before its position."""
        for level, bits in enumerate(self._levels):
            ones = bits.ones_before(positions)
            zeros = positions - ones
            positions = zeros + (symbols >> level & 1) * (bits.zeros + ones - zeros)
        return positions


class FmIndex:
    """The Burrows-Wheeler transform of a text, stored in a wavelet tree.

    Neither the text nor its suffix array is retained, so each symbol takes 1.5 times its bit
    width. The text must end with :data:`SEPARATOR`, and matches never cross a separator.
    """

    def __init__(self, text: np.ndarray):
        self.rows = len(text)
        self._transform = WaveletTree(text[suffix_array(text) - 1])

    def matching_statistics(
        self, query: np.ndarray, ends: np.ndarray, max_length: int, min_count: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search from each end position in ``query``, using the index's alphabet.

        For each end, returns the length (up to ``max_length``) of the longest string ending there
        that occurs at least ``min_count`` times in the index, and the first row of its suffix
        array interval.
        """
        lengths = np.zeros(len(ends), np.int64)
        first_rows = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        intervals = np.repeat([[0], [self.rows]], len(ends), axis=1)
        for length in range(1, max_length + 1):
            positions = ends[active] - length
            symbols = np.where(
                positions >= 0, query.take(positions, mode="clip"), SEPARATOR
            )
            intervals = self._transform.sorted_rank(symbols, intervals)
            is_match = (intervals[1] - intervals[0] >= min_count) & (
                symbols != SEPARATOR
            )
            active = active[is_match]
            intervals = intervals.compress(is_match, axis=1)
            if not len(active):
                break
            lengths[active], first_rows[active] = length, intervals[0]
        return lengths, first_rows
