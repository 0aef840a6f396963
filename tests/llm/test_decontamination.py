"""Test that short benchmark items are detected in documents of any length, with no false positives."""

import re

import duckdb
import pytest

from tallyard.llm import decontamination
from tallyard.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_contamination,
)
from tallyard.llm.queries import duckdb_sql
from tallyard.sources.literals import create_literal_df
from tests.llm.corpus import make_documents_df, generate_text, words
from tests.support import assert_rows, rows_of

BENCHMARK_ITEMS = [
    *((i, " ".join(words(900 + i, 5 + 3 * i))) for i in range(25)),
    *[(25, generate_text(2, 60))] * 2,
    (None, generate_text(7, 30)),
    (26, "one two"),
    (27, ""),
    (28, None),
]


def _extract_shingles(text: str | None, is_item: bool = False) -> set:
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    shingle_sizes = [min(len(tokens), 5)] if is_item else range(1, 6)
    return {
        shingle
        for n in shingle_sizes
        for shingle in zip(*(tokens[start:] for start in range(n)))
    }


def _make_contaminated_documents() -> list[tuple[int, str]]:
    """Embed verbatim, uppercased and truncated variants of each item in documents of increasing length."""
    texts = []
    for item_id, item_text in BENCHMARK_ITEMS[:25]:
        tokens = item_text.split()
        variants = [
            item_text,
            "!!\n".join(tokens).upper(),
            *(" ".join(tokens[start:]) for start in (2, 8, 14)),
        ]
        texts += [
            f"{generate_text(item_id, 9 * item_id**2)} {variant} {generate_text(-item_id, 7)}"
            for variant in variants
        ]
    return list(enumerate(texts, 10_000))


@pytest.fixture
def benchmark(spark):
    return create_literal_df(
        spark, BENCHMARK_ITEMS, "item_id bigint, text string"
    ).selectExpr("*", "1 AS doc_id")


@pytest.mark.parametrize(
    "broadcast_entries", [1_000_000, 0], ids=["broadcast", "shuffled"]
)
def test_contamination_matches_brute_force(
    spark, odd_docs, odd_rows, benchmark, monkeypatch, broadcast_entries
):
    monkeypatch.setattr(
        "tallyard.llm.decontamination.MAX_BROADCAST_ENTRIES", broadcast_entries
    )
    shingles_by_doc = {
        i: _extract_shingles(text)
        for i, text in [*odd_rows, *_make_contaminated_documents()]
        if i is not None
    }
    shingles_by_item = {
        item_id: _extract_shingles(text, is_item=True)
        for item_id, text in BENCHMARK_ITEMS
    }
    expected = [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in shingles_by_doc.items()
        for item_id, item_shingles in shingles_by_item.items()
        if item_shingles
        and 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    ]
    assert 0.8 in {containment for *_, containment in expected}
    docs_df = odd_docs.union(
        make_documents_df(spark, _make_contaminated_documents(), clashing=True)
    )
    matches_df = find_contamination(docs_df, benchmark)
    assert_rows(matches_df.select("doc_id", "item_id", "containment"), expected)


def test_shared_template_generates_no_extra_candidates(spark, monkeypatch):
    template = " ".join(words(1, 13))
    questions = [" ".join(words(100 + i, 1 + i % 20)) for i in range(300)]
    items = [
        (item_id, f"{template} q{item_id} {text}")
        for item_id, text in enumerate(questions)
    ]
    rows = [
        (n, f"{generate_text(n + 500, 40)} {template} {generate_text(n + 900, 9)}")
        for n in range(300)
    ]
    rows += [(1000 + item_id, text.rsplit(" ", 1)[0]) for item_id, text in items[:40]]
    items = [item for item in items if item[0] % 20]
    doc_sets, item_sets = (
        [(i, _extract_shingles(text, True)) for i, text in texts]
        for texts in (rows, items)
    )
    expected = [
        (d, i)
        for d, doc_set in doc_sets
        for i, item_set in item_sets
        if 5 * len(doc_set & item_set) >= 4 * len(item_set)
    ]

    original = decontamination._candidates
    candidate_counts = []

    def record_candidate_count(*args):
        candidate_counts.append(original(*args).count())
        return original(*args)

    monkeypatch.setattr(decontamination, "_candidates", record_candidate_count)
    benchmark_df = create_literal_df(spark, items, "item_id bigint, text string")
    matches_df = find_contamination(make_documents_df(spark, rows), benchmark_df)
    assert_rows(matches_df.select("doc_id", "item_id"), expected)
    assert candidate_counts == [len(expected)] == [38]


def test_common_short_item_is_reported_without_dropping_documents(spark):
    items = [(1, "Yes."), (1, "Zugzwang"), (2, generate_text(5, 12))]
    benchmark_df = create_literal_df(spark, items, "item_id bigint, text string")
    rows = [(doc_id, f"{generate_text(doc_id + 50, 20)} yes") for doc_id in range(30)]
    rows += [
        (30, "zugzwang"),
        (30, "another text"),
        *((40 + n, generate_text(5, 12)) for n in range(20)),
    ]
    docs_df = make_documents_df(spark, rows)
    matches_df = (
        find_contamination(docs_df, benchmark_df)
        .drop("doc_id", "containment")
        .distinct()
    )
    assert_rows(matches_df, [(1, 1, 30, False), (1, 1, 1, True), (2, 12, 20, True)])
    assert_rows(
        drop_contaminated(docs_df, benchmark_df).select("doc_id"), zip(range(30))
    )


def test_short_and_cjk_items_match_only_when_fully_contained(spark):
    items = ["Zugzwang", "Who painted the moon?", "月亮是谁画的？", "ねこ", "?!"]
    cases = [
        ("zugzwang", [0]),
        (f"{generate_text(1, 3000)} WHO painted\nthe moon, in zugzwang?", [0, 1]),
        ("Who painted the sun and the moon in zugzwangs?!", []),
        ("请问月亮是谁画的呢", [2]),
        ("このねこはかわいい", [3]),
        ("月亮是圆的", []),
    ]
    benchmark_df = create_literal_df(
        spark, enumerate(items), "item_id bigint, text string"
    )
    docs_df = make_documents_df(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    expected = [
        (i, bool(item_ids), item_ids, float(bool(item_ids)))
        for i, (_, item_ids) in enumerate(cases)
    ]
    report_df = contamination_report(docs_df, find_contamination(docs_df, benchmark_df))
    assert sorted(rows_of(report_df)) == expected
    with duckdb.connect() as conn:
        conn.register("documents", docs_df.toArrow())
        conn.register("benchmark", benchmark_df.toArrow())
        assert sorted(conn.sql(duckdb_sql("decontamination")).fetchall()) == expected


def test_empty_inputs_return_no_matches(spark, no_docs, benchmark):
    assert rows_of(find_contamination(no_docs, benchmark)) == []
    docs_df = make_documents_df(spark, [(1, generate_text(1, 50))])
    matches_df = find_contamination(docs_df, benchmark.limit(0))
    assert rows_of(contamination_report(docs_df, matches_df)) == [(1, False, [], 0.0)]
