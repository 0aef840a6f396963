"""Test spelling variant grouping against an all-pairs comparison, using synthetic words and typos."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit

from tallyard.llm import spelling_variants
from tallyard.llm.spelling_variants import (
    count_words,
    group_variants,
    extract_words,
    find_near_pairs,
)
from tallyard.sources.literals import create_literal_df
from tests.llm import brute_force
from tests.support import assert_rows, rows_of


def _make_vocabulary_df(spark, rows):
    colliding_columns = (
        lit(name).alias(name)
        for name in ("form", "root", "rest", "size", "bucket", "q")
    )
    return create_literal_df(spark, rows, "word string, n bigint").select(
        "*", *colliding_columns
    )


def test_resolves_canonical_forms_chains_and_ties(spark):
    rows = [
        *[
            ("separate", 100),
            ("separate", 25),
            ("seperate", 25),
            ("seperat", 5),
            ("separates", 26),
        ],
        *[
            ("grey", 50),
            ("gray", 50),
            ("gry", 10),
            ("gyr", 1),
            (None, 9),
            ("unknown", None),
        ],
    ]
    assert_rows(
        group_variants(_make_vocabulary_df(spark, rows)),
        [
            ("separate", None, "separate", 125, 2, None),
            ("seperate", "separate", "separate", 25, 2, 125),
            ("seperat", "seperate", "separate", 5, 1, 25),
            ("separates", None, "separates", 26, 1, None),
            ("grey", None, "grey", 50, 2, None),
            ("gray", None, "gray", 50, 2, None),
            ("gry", "gray", "gray", 10, 2, 50),
            ("gyr", None, "gyr", 1, 0, None),
        ],
    )


@pytest.mark.parametrize(
    "pairs_per_word", [1000, 0], ids=["never split", "always split"]
)
def test_variant_groups_match_brute_force(spark, monkeypatch, pairs_per_word):
    monkeypatch.setattr(spelling_variants, "PAIRS_PER_WORD", pairs_per_word)
    rng = random.Random(3)
    words = {"", "a", "😀", "a" * 15, "a" * 16, "a" * 8 + "é" + "a" * 7, "abababababab"}
    while len(words) < 700:
        word = rng.choice(sorted(words))
        offset = rng.randint(0, len(word))
        words.add(
            word[:offset]
            + rng.choice(["", *"abé😀"])
            + word[offset + rng.randint(0, 1) :]
        )
    counts = {word: 5 ** rng.randint(0, 4) for word in sorted(words)}
    assert_rows(
        group_variants(_make_vocabulary_df(spark, counts.items())),
        brute_force.group_spelling_variants(counts),
    )


def test_edge_case_documents_match_brute_force(odd_docs, odd_rows):
    counts = Counter(
        word for _, text in odd_rows for word in brute_force.tokenize_words(text)
    )
    assert Counter(word for _, word in rows_of(extract_words(odd_docs))) == counts
    filtered_counts = {
        word: n for word, n in counts.items() if len(word) >= 6 and n >= 9
    }
    assert_rows(
        group_variants(count_words(extract_words(odd_docs, 6), min_count=9)),
        brute_force.group_spelling_variants(filtered_counts),
    )


def test_very_long_words_are_compared_without_truncation(spark):
    stem = "xy" * 50_000
    words = [
        stem[:-3] + suffix for suffix in ("yxy", "yxy😀", "éxy", "yyx", "yzzz")
    ] + ["x" + stem]
    pairs_df = find_near_pairs(
        _make_vocabulary_df(spark, [(word, n) for n, word in enumerate(words)])
    )
    assert_rows(pairs_df.select("n", "other_n"), [(0, 1), (0, 2), (0, 5)])


def test_shared_prefix_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    original_verified = spelling_variants._verified
    comparison_counts = []

    def spy_on_verified(members):
        pair_count = count_if(isnull("longer")) * count("longer")
        buckets_df = members.groupBy("bucket").agg(pair_count.alias("pairs"))
        comparison_counts.append(buckets_df.agg(F.sum("pairs")).first()[0])
        return original_verified(members)

    monkeypatch.setattr(spelling_variants, "_verified", spy_on_verified)
    suffix_expr = "left(md5(string(id)), 8)"
    find_near_pairs(
        spark.range(20_000).selectExpr(
            f"'sharedstem' || {suffix_expr} AS word", "1L AS n"
        )
    )
    assert comparison_counts[0] < 20_000 * 10


def test_empty_input_returns_no_rows(no_docs):
    assert rows_of(group_variants(count_words(extract_words(no_docs)))) == []


def test_rejects_min_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError):
        group_variants(_make_vocabulary_df(spark, []), min_ratio=1)
