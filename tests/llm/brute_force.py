"""Brute-force reference implementations of the deduplication operators."""

import os
import re
import string
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import groupby

from tests.llm.corpus import Document

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def deduplicate_and_sort(rows: Iterable[Document]) -> list[Document]:
    """Return one row per non-null document id, sorted by id."""
    return sorted({doc_id: text for doc_id, text in rows if doc_id is not None}.items())


def flag_repeated_units(
    rows: Iterable[Document],
    split_units: Callable[[str], Sequence],
    window: int,
    within_document: bool,
) -> dict[int, list[bool]]:
    """Return a mask per document flagging the units in any window that duplicates an earlier one."""
    first_seen, masks = {}, {}
    for doc_id, text in deduplicate_and_sort(rows):
        units = split_units(text or "")
        masks[doc_id] = [False] * len(units)
        for start in range(len(units) - window + 1):
            first = first_seen.setdefault(
                units[start : start + window], (doc_id, start)
            )
            if first[0] < doc_id or (within_document and first[1] < start):
                masks[doc_id][start : start + window] = [True] * window
    return masks


def mask_to_spans(mask: Sequence[bool]) -> list[dict[str, int]]:
    runs = (
        list(run)
        for is_flagged, run in groupby(range(len(mask)), mask.__getitem__)
        if is_flagged
    )
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def shingles(text: str | None, shingle_size: int) -> frozenset:
    words = split_words((text or "").translate(_LOWER_CASE))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def are_similar(left: frozenset, right: frozenset, threshold: float) -> bool:
    overlap = len(left & right)
    is_candidate = 2 * overlap >= threshold * (len(left) + len(right)) > 0
    return is_candidate and Fraction(overlap, len(left | right)) >= Fraction(
        str(threshold)
    )


def find_connected_components(
    rows: Iterable[Document], shingle_size: int, threshold: float
) -> dict[int, int]:
    """Map each document to the smallest id in its connected component of the similarity graph."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size)
        for doc_id, text in deduplicate_and_sort(rows)
    }
    roots = {}
    for doc_id, doc_shingles in shingle_sets.items():
        matched_roots = {
            roots[other]
            for other in roots
            if are_similar(doc_shingles, shingle_sets[other], threshold)
        }
        roots[doc_id] = min(matched_roots, default=doc_id)
        roots.update(
            {other: roots[doc_id] for other in roots if roots[other] in matched_roots}
        )
    return roots


def deduplicate_lines(
    rows: Iterable[Document], threshold: float
) -> dict[int, list[str]]:
    """Return each document's lines, excluding near-duplicates of any earlier line."""
    seen, unique_lines = set(), {}
    for doc_id, text in deduplicate_and_sort(rows):
        unique_lines[doc_id] = []
        for line in (text or "").split("\n"):
            line_shingles = shingles(line, 1)
            if not any(
                are_similar(line_shingles, earlier, threshold) for earlier in seen
            ):
                unique_lines[doc_id].append(line)
            seen.add(line_shingles)
    return unique_lines


def tokenize_words(text: str | None) -> list[str]:
    return re.findall("[a-z\u00c0-\u00ff]+", (text or "").translate(_LOWER_CASE))


def _one_edit_apart(word: str, other: str) -> bool:
    prefix_length = len(os.path.commonprefix([word, other]))
    word = word[prefix_length:]
    other = other[prefix_length:]
    return word != other and (word[1:] in (other, other[1:]) or word == other[1:])


def group_spelling_variants(counts: Mapping[str, int]) -> list[tuple]:
    """Compare all pairs and return (word, correction, root, count, neighbour count, correction count) rows."""
    neighbours = {
        word: [other for other in counts if _one_edit_apart(word, other)]
        for word in counts
    }
    corrections = {}
    for word, candidates in neighbours.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=None)
        corrections[word] = (
            best if candidates and counts[best] >= 5 * counts[word] else None
        )

    def find_root(word: str) -> str:
        return word if corrections[word] is None else find_root(corrections[word])

    return [
        (
            w,
            corrections[w],
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections[w]),
        )
        for w, n in counts.items()
    ]
