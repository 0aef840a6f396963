"""Vectorized tokenization and hashing of words, lines and n-grams for batches of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyard.llm.kernels.arrays import Ragged, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(8)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a 64-bit permutation where every output bit depends on all input bits."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def hash_ngrams(tokens: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` tokens by repeatedly doubling the hashed span."""
    hashes, span = tokens, 1
    while span < length:
        step = min(span, length - span)
        combined = hashes[:-step] * (_MIX_MULTIPLIER_1 + np.uint64(2 * span))
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes, span = combined, span + step
    return hashes


def hash_ngrams_per_list(lists: Ragged, length: int) -> Ragged:
    """Hash the n-grams of ``length`` tokens within each list of token hashes, in order."""
    ngrams = Ragged(hash_ngrams(lists.values, length), lists.offsets)
    return ngrams.heads(np.maximum(lists.lengths - length + 1, 0))


def shingles(words: Ragged, length: int) -> Ragged:
    """Return each text's shingle hashes, in order.

    A text with fewer than ``length`` words is padded to one shingle. A text with no words has none.
    """
    if length > 1:
        n_missing = np.where(
            words.lengths > 0, np.maximum(length - words.lengths, 0), 0
        )
        padded = np.insert(words.values, np.repeat(words.offsets[1:], n_missing), 0)
        words = hash_ngrams_per_list(
            Ragged(padded, words.offsets + lengths_to_offsets(n_missing)), length
        )
    return words


class TextBuffer:
    """A batch of texts in one contiguous UTF-8 buffer, each terminated by a line feed."""

    def __init__(self, texts: pa.Array, lower_case: bool = False):
        """Null texts are treated as empty. ``lower_case`` affects only ASCII letters."""
        empty, line_feed = (
            pa.scalar(value, pa.large_binary()) for value in (b"", b"\n")
        )
        filled = texts.cast(pa.large_binary()).fill_null(empty)
        terminated = pc.binary_join_element_wise(filled, empty, line_feed)
        offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        size = offsets[-1]
        # Pad the buffer so that an 8-byte read is safe at any offset.
        self._padded = np.zeros(size + 8, np.uint8)
        data = self._padded[:size]
        data[:] = np.frombuffer(terminated.buffers()[2] or b"", np.uint8, size)
        if lower_case:
            data |= (data - ord("A") < 26).view(np.uint8) * np.uint8(32)
        self.bytes = Ragged(data, offsets)

    @cached_property
    def in_word(self) -> np.ndarray:
        """Mask of bytes that are not ASCII whitespace (space, or tab through carriage return)."""
        return (self.bytes.values != ord(" ")) & (self.bytes.values - ord("\t") > 4)

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """The start and end offsets of each word in the buffer."""
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        return boundaries[::2].copy(), boundaries[1::2].copy()

    @cached_property
    def line_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """The start and end offsets of each non-blank line in the buffer."""
        ends = np.flatnonzero(self.bytes.values == ord("\n"))
        starts = np.concatenate(([0], ends + 1))[:-1]
        has_word = np.diff(np.searchsorted(self.word_spans[0], ends), prepend=0) > 0
        return starts[has_word], ends[has_word]

    @cached_property
    def words(self) -> Ragged:
        """The hashes of each text's words."""
        return self._hashed(*self.word_spans)

    @cached_property
    def lines(self) -> Ragged:
        """The hashes of each text's non-blank lines."""
        return self._hashed(*self.line_spans)

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``."""
        table = bytes(byte in byte_set for byte in range(256))
        return self.bytes.count(
            np.frombuffer(self.bytes.values.tobytes().translate(table), bool)
        )

    def _hashed(self, starts: np.ndarray, ends: np.ndarray) -> Ragged:
        """Hash each span of the buffer by summing the hashes of its 8-byte chunks."""
        lengths = ends - starts
        n_chunks = (lengths >> 3) + 1
        offsets = lengths_to_offsets(n_chunks)
        chunk_idx = concat_ranges(np.zeros_like(starts), n_chunks)
        uint64_view = np.ndarray(
            len(self._padded) - 7, "<u8", self._padded, strides=(1,)
        )
        chunks = uint64_view[np.repeat(starts, n_chunks) + 8 * chunk_idx]
        # A span's last chunk has at most seven bytes, so store its length in the eighth.
        last, tail_len = offsets[1:] - 1, lengths & 7
        chunks[last] = (
            chunks[last] & _LOW_BYTE_MASKS[tail_len] | tail_len.astype(np.uint64) << 56
        )
        chunk_hashes = mix64(chunks + chunk_idx.view(np.uint64) * _MIX_MULTIPLIER_2)
        hashes = np.diff(np.cumsum(chunk_hashes)[last], prepend=np.uint64(0))
        return Ragged(hashes, np.searchsorted(starts, self.bytes.offsets))
