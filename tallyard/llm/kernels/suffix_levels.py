"""An incremental suffix array index using the logarithmic method (Bentley and Saxe, 1980)."""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

from tallyard.llm.kernels.arrays import is_run_start

_SUFFIXES_AT_ONCE = 2**14


class SuffixLevels:
    """Suffix arrays over one text, each sorted by the first ``depth`` bytes of its suffixes.

    Level k is empty or holds 2^k batches. A new batch is scanned against every level, then
    repeatedly merged with the level of its own size, like a carry in a binary counter, so each
    suffix is merged only a logarithmic number of times. Suffixes are deduplicated on their first
    ``depth`` bytes, keeping the first occurrence.
    """

    def __init__(self, text: bytes, depth: int):
        self._prefixes = np.ndarray(
            max(len(text) - depth + 1, 0), f"S{depth}", text, strides=(1,)
        )
        self.levels: dict[int, np.ndarray] = {}

    def add(self, starts: np.ndarray) -> np.ndarray:
        """Index a batch of suffixes and return the offset where each one's prefix was first seen.

        ``starts`` must be ascending and greater than those of all earlier batches.
        """
        prefixes = self._prefixes[starts]
        order = np.argsort(prefixes, kind="stable")
        is_first = is_run_start(prefixes[order])
        suffixes = starts[order[is_first]]

        first_seen = suffixes.copy()
        unseen = np.arange(len(suffixes))
        for level in self.levels.values():
            matches = self._scan(level, suffixes[unseen])
            first_seen[unseen[matches >= 0]] = matches[matches >= 0]
            unseen = unseen[matches < 0]

        carry, level_idx = suffixes[unseen], 0
        while level_idx in self.levels:
            chunks = self._merge_steps(self.levels.pop(level_idx), carry)
            carry = np.concatenate([merged for merged, _ in chunks])
            level_idx = level_idx + 1
        self.levels[level_idx] = carry

        first_offsets = np.empty_like(starts)
        first_offsets[order] = first_seen[np.cumsum(is_first) - 1]
        return first_offsets

    def _merge_steps(
        self, older: np.ndarray, newer: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge two suffix arrays in chunks, placing the older suffix first on ties.

        Yields the merged suffixes and a mask of those from the newer array. A stable sort of two
        sorted runs takes a single merge pass.
        """
        splits = range(_SUFFIXES_AT_ONCE, len(older), _SUFFIXES_AT_ONCE)
        get_prefix = self._prefixes.item
        newer_splits = [
            bisect_left(newer, get_prefix(older[i]), key=get_prefix) for i in splits
        ]
        for old, new in zip(np.split(older, splits), np.split(newer, newer_splits)):
            combined = np.concatenate((old, new))
            order = np.argsort(self._prefixes[combined], kind="stable")
            yield combined[order], order >= len(old)

    def _scan(self, level: np.ndarray, batch: np.ndarray) -> np.ndarray:
        """For each suffix in ``batch``, return the one in ``level`` with the same prefix, or -1."""
        matches = []
        for merged, is_new in self._merge_steps(level, batch):
            pos = np.flatnonzero(is_new)
            previous = merged[pos - 1]
            is_match = (pos > 0) & (
                self._prefixes[previous] == self._prefixes[merged[pos]]
            )
            matches.append(np.where(is_match, previous, -1))
        return np.concatenate(matches)
