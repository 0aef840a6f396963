"""Test exact detection of near-duplicate lines and documents, even in groups too large for one task."""

import itertools
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import explode

from tallyard.llm import prefix_filter
from tallyard.llm.kernels.similarity import Similarity, compute_prefixes
from tallyard.llm.line_dedup import remove_repeated_lines
from tallyard.llm.minhash_dedup import near_duplicate_components
from tallyard.llm.verification import Verifier
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df
from tests.support import assert_rows, rows_of


def _make_numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


# Threshold boundary cases: lines sharing 8/10 and 7/9 words, texts sharing 17/20 and 16/19 shingles.
TIE_DOCUMENTS = [
    (5000, f"{_make_numbered_words('p', 10)}\n{_make_numbered_words('q', 9)}"),
    (5001, f"{_make_numbered_words('P', 8)}\n\n{_make_numbered_words('q', 7)}"),
    (5002, _make_numbered_words("r", 22)),
    (5003, _make_numbered_words("r", 19)),
    (5004, _make_numbered_words("s", 21)),
    (5005, _make_numbered_words("s", 18)),
]


@pytest.fixture
def corpus(spark, odd_docs, odd_rows):
    rows = [row for row in (*odd_rows, *TIE_DOCUMENTS) if row[0] is not None]
    return odd_docs.union(make_documents_df(spark, TIE_DOCUMENTS, clashing=True)), rows


def test_repeated_lines_match_brute_force(corpus, task_room):
    docs_df, rows = corpus
    retained_lines = brute_force.deduplicate_lines(rows, 0.8)
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        nonblank_count = sum(bool(brute_force.split_words(line)) for line in lines)
        deduped_text = None if text is None else "\n".join(retained_lines[doc_id])
        expected.append(
            (
                doc_id,
                deduped_text,
                nonblank_count,
                len(lines) - len(retained_lines[doc_id]),
                "lines",
            )
        )
    assert retained_lines[5001] == ["", _make_numbered_words("q", 7)]

    result_df = remove_repeated_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_lines"]
    assert_rows(
        result_df.select("doc_id", "text", "n_lines", "n_removed", "lines"), expected
    )


def test_components_match_brute_force(corpus, task_room):
    docs_df, rows = corpus
    component_ids = brute_force.find_connected_components(rows, 3, 0.85)
    assert (component_ids[5003], component_ids[5005]) == (5002, 5005)
    assert_rows(
        near_duplicate_components(docs_df, Similarity(3, 0.85)),
        [
            (
                i,
                len(brute_force.shingles(text, 3)),
                component_ids[i],
                component_ids[i] == i,
            )
            for i, text in rows
        ],
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
@pytest.mark.parametrize("width", [2, 3, 4])
def test_similar_sets_share_a_prefix_signature(width, threshold):
    rng, texts = random.Random(width), [""]
    for size in (1, 2, 3, 4, 5, 7, 8, 9, 16, 20, 33, 70, 130):
        vocabulary = [f"w{size}x{i}" for i in range(int(size / threshold**0.5) + 1)]
        texts += [
            " ".join(rng.sample(vocabulary, rng.randint(size, len(vocabulary))))
            for _ in range(25)
        ]
    similarity = Similarity(1, threshold)
    signatures = map(
        set,
        compute_prefixes(similarity.sets(pa.array(texts)), similarity, width)
        .to_arrow()
        .to_pylist(),
    )
    sets_with_signatures = zip(
        (brute_force.shingles(text, 1) for text in texts), signatures
    )
    shares_signature = [
        bool(left_signatures & right_signatures)
        for (left, left_signatures), (
            right,
            right_signatures,
        ) in itertools.combinations(sets_with_signatures, 2)
        if brute_force.are_similar(left, right, threshold)
    ]
    assert len(shares_signature) > 100 and all(shares_signature)


def test_dissimilar_lines_with_hot_tokens_are_pruned_before_verification(
    spark, monkeypatch
):
    """The small vocabulary puts each token in several times more prefixes than MAX_SETS_PER_TOKEN."""
    monkeypatch.setattr(prefix_filter, "MAX_SETS_PER_TOKEN", 300)
    rng = random.Random(0)
    vocabulary = [f"word{i}" for i in range(100)]
    lines = [rng.sample(vocabulary, 20) for _ in range(20_000)]
    lines += [line[2:] + ["new"] for line in lines[:50]]
    original_links = Verifier._links
    candidate_counts = []

    def spy_on_links(verifier, members, tiles):
        candidate_counts.append(members.select(explode(tiles)).count())
        return original_links(verifier, members, tiles)

    monkeypatch.setattr(Verifier, "_links", spy_on_links)
    result_df = remove_repeated_lines(
        make_documents_df(spark, enumerate(map(" ".join, lines)))
    )
    assert_rows(
        result_df.where("n_removed > 0").select("doc_id"), zip(range(20_000, 20_050))
    )
    assert sum(candidate_counts) < 200


@pytest.mark.parametrize("operator", [remove_repeated_lines, near_duplicate_components])
def test_empty_input_returns_no_rows(no_docs, operator):
    assert rows_of(operator(no_docs)) == []


@pytest.mark.parametrize("arguments", [(0, 0.8), (5, 0), (5, 1.1)])
def test_similarity_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Similarity(*arguments)
