"""Test line rules and document statistics against brute force on sample and edge-case texts."""

import re
import string
import unicodedata
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyard.llm import queries
from tallyard.llm.kernels.measures import compute_text_statistics
from tallyard.llm.kernels.text import TextBuffer
from tallyard.llm.quality_rules import BOILERPLATE_PHRASES, NAVIGATION_LABELS, RULES
from tests.llm.brute_force import split_words
from tests.llm.corpus import make_documents_df
from tests.llm.test_quality import LINE_RULE_CASES
from tests.support import assert_rows


@pytest.fixture(scope="module")
def texts(samples, odd_rows) -> list[str | None]:
    sample_texts = pq.read_table(samples / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    return [*sample_texts, *(text for _, text in odd_rows), "\n".join(LINE_RULE_CASES)]


def _count_repeated_words(words: list[str]) -> int:
    windows = list(zip(*(words[start:] for start in range(8))))
    counts = Counter(windows)
    starts = (start for start, window in enumerate(windows) if counts[window] > 1)
    return len({start + offset for start in starts for offset in range(8)})


def _find_violated_rule(line: str) -> str | None:
    symbol_mask = (unicodedata.category(character)[0] in "PS" for character in line)
    symbol_run_count = sum(
        is_symbol and len(list(run)) > 1 for is_symbol, run in groupby(symbol_mask)
    )
    separator_count = len(re.findall(r"[|•·]|\s[>»›/]\s", line, re.ASCII))
    label = re.sub(r"^\W{0,4}|\W{0,4}$", "", line.lower(), flags=re.ASCII)
    endings = {word.rstrip("\"'”’)]»")[-1:] for word in split_words(line)}
    if not split_words(line):
        return None
    if label in NAVIGATION_LABELS or separator_count >= max(2, len(line) / 30):
        return "navigation"
    if len(line) <= 200 and any(
        phrase in line.lower() for phrase in BOILERPLATE_PHRASES
    ):
        return "boilerplate"
    has_sentence = endings & set(".!?…।؟") or set(line) & set("。！？")
    return (
        None
        if has_sentence and symbol_run_count < max(3, len(line) / 25)
        else "punctuation"
    )


def test_quality_rules_query_matches_brute_force(spark, tmp_path, texts):
    expected = []
    for doc_id, text in enumerate(texts):
        words, lines = split_words(text), (text or "").split("\n")
        violations = list(map(_find_violated_rule, lines))
        clean_text = "".join(line for line, rule in zip(lines, violations) if not rule)
        base_failed = len(words) < 20 or 100 * _count_repeated_words(words) > 30 * len(
            words
        )
        is_kept = (
            not base_failed
            and bool(split_words(clean_text))
            and 2 * len(clean_text) >= sum(map(len, lines))
        )
        expected.append((doc_id, base_failed, is_kept, *map(violations.count, RULES)))
    make_documents_df(spark, enumerate(texts), clashing=True).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.quality_rules(spark, str(tmp_path))
    rule_columns = (f"{rule}_lines" for rule in RULES)
    assert_rows(
        result_df.select("doc_id", "base_failed", "kept", *rule_columns), expected
    )


def _compute_expected_statistics(text: str) -> list[float]:
    words = split_words(text)
    lines = list(filter(split_words, text.split("\n")))
    bigrams = list(zip(words, words[1:]))
    characters = "".join(words)
    byte_lengths = [len(word.encode()) for word in words]
    char_classes = (
        "#*$%&|<>",
        string.punctuation,
        "!?",
        string.ascii_uppercase,
        string.digits,
    )
    ratio_terms = [
        (len(characters), words),
        (sum(length <= 3 for length in byte_lengths), words),
        (sum(length >= 20 for length in byte_lengths), words),
        (len(set(words)), words),
        (len(set(bigrams)), bigrams),
        (_count_repeated_words(words), words),
        (len(words), lines),
        (len(lines) - len(set(lines)), lines),
        (sum(split_words(line)[-1][-1] in '.!?"' for line in lines), lines),
        *(
            (sum(map(characters.count, char_class)), characters)
            for char_class in char_classes
        ),
        (sum(not character.isascii() for character in characters), characters),
    ]
    return [len(words), *(count / max(len(items), 1) for count, items in ratio_terms)]


def test_classifier_statistics_match_brute_force(texts):
    for text, actual in zip(
        texts, compute_text_statistics(TextBuffer(pa.array(texts))), strict=True
    ):
        assert list(actual) == pytest.approx(_compute_expected_statistics(text or ""))
