"""Line-level cleaning: remove non-prose lines, then reject documents that lost too much text.

Filtering lines first preserves a good article on a page full of menus and notices, which
document-level rules would either reject or accept along with the boilerplate. Both steps run in
a single pass with no shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    coalesce,
    exists,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tallyard.functions.binding import let
from tallyard.llm.frames import WORD_CHARACTER, encode_utf8
from tallyard.llm.kernels.arrays import map_sub_batches
from tallyard.llm.kernels.measures import COUNTS, compute_text_counts
from tallyard.llm.kernels.text import TextBuffer

# Phrases found in legal notices, consent banners and calls to action.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "uses cookies",
    "use of cookies",
    "accept cookies",
    "enable javascript",
    "subscribe to our",
    "sign up for our",
    "follow us on",
    "share this",
    "click here",
    "lorem ipsum",
)

# Link and button labels, matched only when they make up an entire line.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "log in",
    "login",
    "sign in",
    "sign up",
    "next",
    "previous",
    "read more",
    "back to top",
    "skip to content",
    "contact us",
    "about us",
)

RULES = ("navigation", "boilerplate", "punctuation")

_SEPARATOR = r"[|•·]|\s[>»›/]\s"
_SENTENCE_END = r"""[.!?…।؟]["'”’)\]»]{0,3}(?:\s|$)|[。！？]"""
_PUNCTUATION_RUN = r"[\p{P}\p{S}]{2,}"
_MIN_SEPARATORS = 2
_MIN_PUNCTUATION_RUNS = 3


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    return f"(?iu:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def _meets_pattern_density(
    line: Column, pattern: str, min_matches: int, max_spacing: int
) -> Column:
    """Check for at least ``min_matches`` matches, averaging one per ``max_spacing`` characters."""
    required_matches = greatest(lit(min_matches), length(line) / max_spacing)
    return regexp_count(line, lit(pattern)) >= required_matches


@dataclass(frozen=True)
class LineRules:
    """Configuration for the line filters and the document rejection threshold.

    Attributes:
        navigation_labels: A line consisting of one of these (case-insensitive) is navigation.
        max_menu_item_chars: A line is also navigation if separators split it into items of at
            most this average length.
        boilerplate_phrases: A line containing one of these (case-insensitive) is boilerplate.
        max_notice_chars: Maximum length of a boilerplate line. Longer lines are treated as
            paragraphs that only mention the phrase.
        min_chars_per_run_of_marks: A line fails the punctuation rule if runs like ``!!`` or
            ``###`` are closer together than this on average, or if it has no sentence ending.
        max_loss: Maximum fraction of its characters that a document can lose and still pass.
    """

    navigation_labels: Sequence[str] = NAVIGATION_LABELS
    max_menu_item_chars: int = 30
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES
    max_notice_chars: int = 200
    min_chars_per_run_of_marks: int = 25
    max_loss: float = 0.5

    def broken_by(self, line: Column) -> Column:
        """Return the first of :data:`RULES` that a line violates, or null. Blank lines pass."""
        is_label = line.rlike(
            rf"^\W{{0,4}}{_build_phrase_pattern(self.navigation_labels)}\W{{0,4}}$"
        )
        is_menu = _meets_pattern_density(
            line, _SEPARATOR, _MIN_SEPARATORS, self.max_menu_item_chars
        )
        is_short = length(line) <= self.max_notice_chars
        is_noisy = _meets_pattern_density(
            line,
            _PUNCTUATION_RUN,
            _MIN_PUNCTUATION_RUNS,
            self.min_chars_per_run_of_marks,
        )
        return (
            when(~line.rlike(WORD_CHARACTER), None)
            .when(is_label | is_menu, "navigation")
            .when(
                is_short & line.rlike(_build_phrase_pattern(self.boilerplate_phrases)),
                "boilerplate",
            )
            .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
        )


def _count_characters(lines: Column) -> Column:
    return aggregate(lines, lit(0), lambda total, line: total + length(line["text"]))


def _summarize_lines(lines: Column, max_loss: float) -> Column:
    """Build the cleaning result from an array of ``text`` and ``broke`` (violated rule) structs."""

    def count_violations(rule: str) -> Column:
        return size(F.filter(lines, lambda line: line["broke"] == rule))

    passed_lines = F.filter(lines, lambda line: line["broke"].isNull())
    failed_lines = F.filter(lines, lambda line: line["broke"].isNotNull())
    removed_fraction = coalesce(
        try_divide(_count_characters(failed_lines), _count_characters(lines)), lit(0.0)
    )
    has_words = exists(passed_lines, lambda line: line["text"].rlike(WORD_CHARACTER))
    return struct(
        array_join(passed_lines["text"], "\n").alias("clean_text"),
        *(count_violations(rule).alias(f"{rule}_lines") for rule in RULES),
        removed_fraction.alias("lost_share"),
        (has_words & (removed_fraction <= max_loss)).alias("passes_rules"),
    )


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add each document's text with failing lines removed, along with a pass/fail flag.

    The new columns are ``clean_text``, the number of lines removed per rule (``navigation_lines``,
    ``boilerplate_lines``, ``punctuation_lines``), the fraction of characters removed
    (``lost_share``) and ``passes_rules``. A document passes if it lost at most ``rules.max_loss``
    and still contains a word. Null or empty text therefore fails, with an empty ``clean_text``.
    """
    classified_lines = transform(
        split(coalesce("text", lit("")), "\n"),
        lambda line: struct(line.alias("text"), rules.broken_by(line).alias("broke")),
    )
    summary = let(
        classified_lines, lambda lines: _summarize_lines(lines, rules.max_loss)
    )
    output_cols = (
        "clean_text",
        *(f"{rule}_lines" for rule in RULES),
        "lost_share",
        "passes_rules",
    )
    return docs.drop(*output_cols).select("*", inline(array(summary)))


def _compute_batch_counts(texts: pa.Array) -> pa.Array:
    counts = compute_text_counts(TextBuffer(texts))
    return pa.StructArray.from_arrays([counts[name] for name in COUNTS], COUNTS)


def base_counts(text_col: str = "text") -> Column:
    """Return a struct of document-level counts, all zero for null or empty text.

    * ``n_words`` and ``word_chars``: words, and the code points in them.
    * ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    * ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    * ``n_repeat_words``: words covered by an 8-gram that occurs at least twice in the text.
    """

    @arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in COUNTS)}>")
    def count(texts: pa.Array) -> pa.Array:
        return map_sub_batches(_compute_batch_counts, texts)

    return count(encode_utf8(text_col))


def fails_base_rules(
    counts: Column, min_words: int = 20, max_repeated_percent: int = 30
) -> Column:
    """Check :func:`base_counts` for text that is too short or repetitive to be worth cleaning."""
    n_words = counts["n_words"]
    return (n_words < min_words) | (
        100 * counts["n_repeat_words"] > max_repeated_percent * n_words
    )
