"""Exact Jaccard similarity between token sets, with filters that prune most comparisons."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tallyard.llm.kernels.arrays import (
    Ragged,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    run_offsets,
)
from tallyard.llm.kernels.text import TextBuffer, mix64, shingles


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if their shingle sets have a Jaccard similarity of at least ``threshold``.

    ASCII letters are lowercased first, and shingles are compared by 64-bit hashes.
    """

    shingle_words: int
    threshold: float

    def __post_init__(self):
        if self.shingle_words < 1 or not 0.001 <= self.threshold <= 1:
            raise ValueError(f"{self} is out of range")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, which avoids rounding errors at the boundary."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def tokens(self, texts: pa.Array) -> Ragged:
        return shingles(TextBuffer(texts, lower_case=True).words, self.shingle_words)

    def sets(self, texts: pa.Array) -> Ragged:
        return self.tokens(texts).distinct()

    def least_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum size of a similar set, which is also the minimum required overlap."""
        numerator, denominator = self.ratio
        return -(-sizes * numerator // denominator)

    def suffices(self, overlap: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        """Return whether two sets with this overlap meet the similarity threshold."""
        numerator, denominator = self.ratio
        return overlap * denominator >= (summed_sizes - overlap) * numerator


def compute_fingerprints(sets: Ragged) -> dict[str, np.ndarray]:
    """Compute an order-independent fingerprint of each set, as two 64-bit columns."""
    sums = (
        sets.reduce(np.add, mix64(terms)).view(np.int64)
        for terms in (sets.values, ~sets.values)
    )
    return dict(zip(("set_a", "set_b"), sums))


def compute_bitmaps(sets: Ragged) -> dict[str, np.ndarray]:
    """Compute a bitmap of each set, as two 64-bit columns. Each token toggles one bit.

    The Hamming distance of two bitmaps is a lower bound on the number of differing tokens.
    """
    positions = mix64(sets.values) >> 57
    bits = np.uint64(1) << (positions & 63)
    halves = (
        sets.reduce(np.bitwise_xor, bits * (positions >> 6 == half)) for half in (0, 1)
    )
    return {
        name: half.view(np.int64) for name, half in zip(("bits_a", "bits_b"), halves)
    }


def compute_prefixes(sorted_sets: Ragged, rule: Similarity, width: int = 1) -> Ragged:
    """Hash combinations of ``width`` prefix tokens per set, such that similar sets share a hash.

    The tokens of each set must be sorted rarest first.

    Wider prefixes follow Wang et al. (2016). Tokens are hash-partitioned into g groups. Of the
    first ``(width - 1) * g + 1`` tokens that two sets share, ``width`` are in one group, so it is
    enough to combine tokens within a group. g grows with the smaller set's size rounded down to a
    power of two, which keeps the number of combinations proportional to the set size.
    """
    size = sorted_sets.lengths
    min_size = rule.least_partner(size)
    if width == 1:
        return sorted_sets.heads(np.minimum(size - min_size + 1, size))

    min_exp, max_exp = (
        np.frexp(np.maximum(sizes, 1))[1] - 1 for sizes in (min_size, size)
    )
    set_idx = np.repeat(np.arange(len(size)), max_exp - min_exp + 1)
    size_class = 1 << concat_ranges(min_exp, max_exp - min_exp + 1)
    overlap = rule.least_partner(size_class)
    widths = np.minimum(width, overlap)
    n_groups = np.maximum(
        np.minimum(size_class - overlap, overlap - 1) // (width - 1), 1
    )
    prefix_length = (size - min_size + 1)[set_idx] + (widths - 1) * n_groups
    prefixes = sorted_sets.take(set_idx).heads(np.minimum(prefix_length, size[set_idx]))

    prefix_idx = prefixes.owners
    group = (
        prefix_idx << 32
        | (prefixes.values & 0xFFFFFFFF).view(np.int64) % n_groups[prefix_idx]
    )
    order = np.argsort(group)
    tokens = prefixes.values[order]
    group = group[order]
    group_end = np.searchsorted(group, group, "right")
    last = np.arange(len(tokens))
    sums = tokens + mix64(size_class)[prefix_idx]
    for n_selected in range(1, width):
        extend = widths[prefix_idx[last]] > n_selected
        n_choices = np.where(extend, group_end[last] - last - 1, 1)
        last = concat_ranges(last + extend, n_choices)
        extend = np.repeat(extend, n_choices)
        sums = np.repeat(sums, n_choices) + tokens[last] * extend
    return Ragged(
        mix64(sums),
        lengths_to_offsets(np.bincount(set_idx[prefix_idx[last]], minlength=len(size))),
    )


def has_candidate(
    group: np.ndarray,
    size: np.ndarray,
    max_size: np.ndarray,
    bitmaps: np.ndarray,
    rule: Similarity,
) -> np.ndarray:
    """Flag each set that passes the length, positional and bitmap filters with one in its group.

    Sets must be sorted by group and size. ``max_size`` is the largest candidate size that the
    positional filter allows. Each search stops at its first candidate, so near duplicates cost
    one step each.
    """
    sort_key = group << 32 | size
    cursor = np.searchsorted(sort_key, group << 32 | rule.least_partner(size))
    end = np.searchsorted(
        sort_key, group << 32 | np.minimum(max_size, 2**32 - 1), "right"
    )
    found = np.zeros(len(size), bool)
    probes = np.flatnonzero(cursor < end)
    while len(probes):
        candidates = cursor[probes]
        summed_sizes = size[probes] + size[candidates]
        hamming = sum(
            np.bitwise_count(half[probes] ^ half[candidates]) for half in bitmaps
        )
        passes = (candidates != probes) & (max_size[candidates] >= size[probes])
        passes &= rule.suffices((summed_sizes - hamming) // 2, summed_sizes)
        found[probes[passes]] = found[candidates[passes]] = True
        cursor[probes] += 1
        probes = probes[~found[probes] & (candidates + 1 < end[probes])]
    return found


def _filter_shared_tokens(group: np.ndarray, sets: Ragged) -> tuple[Ragged, int]:
    """Dictionary-encode tokens and keep those that occur more than once in their group.

    Returns the filtered sets and the vocabulary size.
    """
    encoded = pa.array(sets.values + mix64(group)[sets.owners]).dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    shared = Ragged(token_ids, sets.offsets).where(
        np.bincount(token_ids)[token_ids] > 1
    )
    return shared, len(encoded.dictionary)


def link_within_groups(
    group: np.ndarray, sets: Ragged, rule: Similarity, transitive: bool
) -> np.ndarray:
    """For each set, return the index of the first similar set in its group, possibly itself.

    If ``transitive``, return the first set in its connected component instead. Step k compares
    the k-th set of every group with the later sets for which the result could still change.
    """
    tokens, vocab_size = _filter_shared_tokens(group, sets)
    size, n_shared = sets.lengths, tokens.lengths
    indices = np.arange(len(size))
    label = indices.copy()
    in_pivot = np.zeros(vocab_size, bool)

    candidates = np.flatnonzero((size > 0) & (n_shared >= rule.least_partner(size)))
    bounds = run_offsets(is_run_start(group[candidates]))
    pos, end = bounds[:-1], bounds[1:]
    while (active := pos + 1 < end).any():
        pos, end = pos[active] + 1, end[active]
        pivot = np.repeat(candidates[pos - 1], end - pos)
        other = candidates[concat_ranges(pos, end - pos)]
        unresolved = (
            label[other] != label[pivot] if transitive else label[other] == other
        )
        pivot = pivot[unresolved]
        other = other[unresolved]
        can_match = rule.suffices(
            np.minimum(n_shared[pivot], n_shared[other]), size[pivot] + size[other]
        )
        pivot, other = pivot[can_match], other[can_match]
        if not len(other):
            continue

        pivot_tokens = tokens.take(pivot[is_run_start(pivot)]).values
        other_tokens = tokens.take(other)
        in_pivot[pivot_tokens] = True
        overlap = other_tokens.count(in_pivot[other_tokens.values])
        in_pivot[pivot_tokens] = False
        is_similar = rule.suffices(overlap, size[pivot] + size[other])
        pivot = pivot[is_similar]
        other = other[is_similar]
        if transitive:
            label_map = indices.copy()
            np.minimum.at(label_map, label[pivot], label[other])
            label_map[label[other]] = label_map[label[pivot]]
            label = label_map[label]
        else:
            label[other] = pivot
    return label
