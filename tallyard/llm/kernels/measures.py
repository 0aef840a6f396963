"""Per-text counts and ratios, computed over a batch of texts."""

import string

import numpy as np

from tallyard.llm.kernels.arrays import Ragged, concat_ranges
from tallyard.llm.kernels.text import TextBuffer, hash_ngrams_per_list, mix64

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

STATISTICS = (
    "words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "distinct_pair_share",
    "repeated_word_share",
    "words_per_line",
    "repeated_line_share",
    "ended_line_share",
    "symbol_share",
    "punctuation_share",
    "exclamation_share",
    "upper_case_share",
    "digit_share",
    "non_ascii_share",
)


def _count_repeated_words(words: Ragged) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    ngrams = hash_ngrams_per_list(words, REPEAT_WINDOW)
    texts_with_repeats = np.flatnonzero(ngrams.distinct().lengths < ngrams.lengths)
    ngrams = ngrams.take(texts_with_repeats)
    keys = ngrams.values + mix64(ngrams.owners)
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_repeated = counts[inverse] > 1
    starts = concat_ranges(words.offsets[texts_with_repeats], ngrams.lengths)[
        is_repeated
    ]
    newly_covered = np.minimum(np.diff(starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW)
    text_indices = texts_with_repeats[ngrams.owners[is_repeated]]
    return np.bincount(text_indices, newly_covered, len(words.lengths)).astype(np.int64)


def compute_text_counts(texts: TextBuffer) -> dict[str, np.ndarray]:
    """Compute the :data:`COUNTS` for each text."""
    return {
        "n_words": texts.words.lengths,
        "word_chars": texts.bytes.count(texts.in_word)
        - texts.count(_CONTINUATION_BYTES),
        "n_symbols": texts.count(SYMBOLS),
        "n_dup_lines": texts.lines.lengths - texts.lines.distinct().lengths,
        "n_repeat_words": _count_repeated_words(texts.words),
    }


def compute_text_statistics(texts: TextBuffer) -> np.ndarray:
    """Return a :data:`STATISTICS` matrix, one row per text. Zero-denominator ratios are 0."""
    counts = compute_text_counts(texts)
    words = texts.words
    lines = texts.lines
    word_bytes = texts.word_spans[1] - texts.word_spans[0]
    bigrams = hash_ngrams_per_list(words, 2)
    last_words = np.searchsorted(texts.word_spans[0], texts.line_spans[1]) - 1
    last_bytes = texts.bytes.values[texts.word_spans[1][last_words] - 1]
    per_word, per_bigram, per_line, per_character = (
        1 / np.maximum(total, 1)
        for total in (
            words.lengths,
            bigrams.lengths,
            lines.lengths,
            counts["word_chars"],
        )
    )
    statistics = {
        "words": words.lengths,
        "mean_word_length": counts["word_chars"] * per_word,
        "short_word_share": words.count(word_bytes <= 3) * per_word,
        "long_word_share": words.count(word_bytes >= 20) * per_word,
        "distinct_word_share": words.distinct().lengths * per_word,
        "distinct_pair_share": bigrams.distinct().lengths * per_bigram,
        "repeated_word_share": counts["n_repeat_words"] * per_word,
        "words_per_line": words.lengths * per_line,
        "repeated_line_share": counts["n_dup_lines"] * per_line,
        "ended_line_share": lines.count(np.isin(last_bytes, list(b'.!?"'))) * per_line,
        "symbol_share": counts["n_symbols"] * per_character,
        "punctuation_share": texts.count(string.punctuation.encode()) * per_character,
        "exclamation_share": texts.count(b"!?") * per_character,
        "upper_case_share": texts.count(string.ascii_uppercase.encode())
        * per_character,
        "digit_share": texts.count(string.digits.encode()) * per_character,
        "non_ascii_share": texts.bytes.count(texts.bytes.values >= 0xC0)
        * per_character,
    }
    return np.column_stack([statistics[name] for name in STATISTICS]).astype(float)
