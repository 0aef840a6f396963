"""Assign each sliding window of a text an anchor that depends only on the window's content.

The anchor is the window's n-gram with the minimum hash (winnowing; Schleimer et al., 2003). Equal
windows have equal anchors, and adjacent windows usually share one, so anchors are sparse.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyard.llm.kernels.arrays import is_run_start
from tallyard.llm.kernels.text import TextBuffer, hash_ngrams, mix64

# Hashing windows in blocks of this size keeps the working set in the CPU cache.
_WINDOWS_AT_ONCE = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)


class ByteUnits:
    """Texts as byte sequences. Text ``i`` has ``counts[i]`` units, starting at ``firsts[i]``."""

    TYPICAL_BYTES = 1

    def __init__(self, texts: pa.Array):
        self._bytes = TextBuffer(texts).bytes
        self.firsts, self.counts = self._bytes.offsets[:-1], self._bytes.lengths - 1

    def symbols(self) -> np.ndarray:
        return self._bytes.values

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return each span as canonical bytes, which are equal if and only if the units are."""
        data = self._bytes.values.tobytes()
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with the spans removed. Spans must be sorted and disjoint."""
        size = len(self._bytes.values)
        boundaries = np.concatenate(
            ([0], np.column_stack((starts, ends)).ravel(), [size])
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        keep_mask[self._bytes.offsets[1:] - 1] = False
        offsets = np.concatenate(([0], np.cumsum(self._bytes.count(keep_mask)))).astype(
            np.int32
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self._bytes.values[keep_mask]),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class WordUnits(ByteUnits):
    """Texts as word sequences, ignoring differences in the whitespace between words."""

    TYPICAL_BYTES = 6

    def __init__(self, texts: pa.Array):
        self._texts = TextBuffer(texts)
        self._bytes = self._texts.bytes
        offsets = np.searchsorted(self._texts.word_spans[0], self._bytes.offsets)
        self.firsts = offsets[:-1]
        self.counts = np.diff(offsets)

    def symbols(self) -> np.ndarray:
        return self._texts.words.values

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        raw_passages = super().passages(*self._in_bytes(starts, ends))
        return [b" ".join(passage.split()) for passage in raw_passages]

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return super().without(*self._in_bytes(starts, ends))

    def _in_bytes(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        word_starts, word_ends = self._texts.word_spans
        return word_starts[starts], word_ends[ends - 1]


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of consecutive windows in the same ``text`` that share an anchor, whose hash is
    ``anchor``. Each run covers the windows starting in ``[start, end)``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def find_anchor_runs(units: ByteUnits, window: int, ngram_size: int) -> AnchorRuns:
    """Group all windows of the texts into runs that share an anchor, ordered by position."""
    symbols = units.symbols()
    window_counts = np.maximum(units.counts - window + 1, 0)
    is_text_start = np.zeros(len(symbols) + 1, bool)
    is_text_start[units.firsts] = True

    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for offset in range(0, len(symbols) - window + 1, _WINDOWS_AT_ONCE):
        block = symbols[offset : offset + _WINDOWS_AT_ONCE + window - 1].astype(
            np.uint64
        )
        hashes = hash_ngrams(block, ngram_size)
        # Pack each hash's position into its low bits, so the minimum also gives the argmin.
        packed = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minima = _sliding_minimum(packed, window - ngram_size + 1)
        run_starts = np.flatnonzero(
            is_run_start(minima) | is_text_start[offset : offset + len(minima)]
        )
        starts.append(offset + run_starts)
        anchors.append(
            mix64(hashes[(minima[run_starts] & _POSITION_MASK).view(np.int64)])
        )

    start = np.concatenate(starts)
    anchor = np.concatenate(anchors)
    text_index = np.searchsorted(units.firsts, start, "right") - 1
    end = np.minimum(
        np.append(start, len(symbols))[1:], (units.firsts + window_counts)[text_index]
    )
    non_empty = start < end
    return AnchorRuns(
        text_index[non_empty], start[non_empty], end[non_empty], anchor[non_empty]
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]
