"""Test the vectorised kernels against pure Python references on small generated inputs."""

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm.kernels import anchors, suffix_levels
from tallyard.llm.kernels.arrays import pieces
from tallyard.llm.kernels.fm_index import FmIndex, suffix_array
from tallyard.llm.kernels.measures import compute_text_counts, compute_text_statistics
from tallyard.llm.kernels.similarity import Similarity, link_within_groups
from tallyard.llm.kernels.text import TextBuffer
from tallyard.llm.kernels.trees import fit_boosted_trees, fit_random_forest
from tallyard.llm.minhash_dedup import CirculantMinHash
from tests.llm import brute_force

hypothesis_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)

texts = st.lists(st.none() | st.text("abA \n\t\x00é#", max_size=60), max_size=6)
symbols = st.lists(st.integers(0, 3), max_size=70).map(lambda values: [*values, 0])
byte_strings = st.lists(st.sampled_from(b"\x00a\xff"), min_size=3, max_size=90).map(
    bytes
)
repetitive_texts = st.lists(
    st.sampled_from(["a ", "a ", "a ", "é#\n", " \n"]), max_size=40
).map("".join)
sentences = st.lists(st.sampled_from("abcdefg"), max_size=9).map(" ".join)


@hypothesis_settings
@given(texts)
def test_word_hashes_are_equal_iff_words_are_equal(rows):
    words = TextBuffer(pa.array(rows, pa.string())).words
    expected = [brute_force.split_words(text) for text in rows]
    flat_words = [word for row in expected for word in row]
    assert words.lengths.tolist() == list(map(len, expected))
    assert (
        len(set(flat_words))
        == len(set(words.values))
        == len(set(zip(flat_words, words.values)))
    )


@hypothesis_settings
@given(texts, st.integers(1, 5))
def test_shingle_set_sizes_match_brute_force(rows, length):
    sizes = Similarity(length, 0.8).sets(pa.array(rows, pa.string())).lengths
    assert sizes.tolist() == [len(brute_force.shingles(text, length)) for text in rows]


@hypothesis_settings
@given(st.lists(repetitive_texts))
def test_text_counts_match_brute_force(rows):
    def compute_expected_counts(text: str) -> list[int]:
        words = brute_force.split_words(text)
        lines = [line for line in text.split("\n") if brute_force.split_words(line)]
        windows = [words[start : start + 8] for start in range(len(words) - 7)]
        repeated_positions = {
            i + j
            for i, w in enumerate(windows)
            if windows.count(w) > 1
            for j in range(8)
        }
        repeated_lines = len(lines) - len(set(lines))
        return [
            len(words),
            len("".join(words)),
            text.count("#"),
            repeated_lines,
            len(repeated_positions),
        ]

    buffer = TextBuffer(pa.array(rows, pa.string()))
    assert np.column_stack(list(compute_text_counts(buffer).values())).tolist() == list(
        map(compute_expected_counts, rows)
    )
    assert np.isfinite(compute_text_statistics(buffer)).all()


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 1), max_size=6), max_size=6), st.integers(1, 5))
def test_chunks_preserve_rows_and_split_at_group_boundary_after_limit(
    key_increments, limit
):
    keys = iter(
        accumulate(increment for batch in key_increments for increment in batch)
    )
    batches = [
        pa.record_batch({"k": pa.array([next(keys) for _ in b], pa.int64())})
        for b in key_increments
    ]
    chunks = [
        chunk["k"].to_pylist()
        for chunk in pieces(batches, lambda b: np.ones(len(b)), limit, "k")
    ]
    assert sum(chunks, []) == [
        key for batch in batches for key in batch["k"].to_pylist()
    ]
    assert all(
        chunk[-1] != next_chunk[0] and len(chunk) >= limit
        for chunk, next_chunk in zip(chunks, chunks[1:])
    )
    assert all(chunk.index(chunk[-1]) < limit for chunk in chunks)


@hypothesis_settings
@given(st.lists(st.text("ab", max_size=40), max_size=5), st.integers(1, 6))
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    rows, ngram_size
):
    units = anchors.ByteUnits(pa.array(rows, pa.string()))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "_WINDOWS_AT_ONCE", 16)
        runs = anchors.find_anchor_runs(units, 6, ngram_size)
    actual = [
        (text_index, position - units.firsts[text_index], anchor)
        for text_index, start, end, anchor in zip(
            runs.text, runs.start, runs.end, runs.anchor
        )
        for position in range(start, end)
    ]
    expected_windows = [
        (i, offset) for i, text in enumerate(rows) for offset in range(len(text) - 5)
    ]
    assert [window[:2] for window in actual] == expected_windows
    window_anchors = {
        (rows[text_index][offset : offset + 6], anchor)
        for text_index, offset, anchor in actual
    }
    assert len(window_anchors) == len(dict(window_anchors))


@hypothesis_settings
@given(symbols)
def test_suffix_array(text):
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@hypothesis_settings
@given(symbols, symbols, st.integers(1, 2))
def test_matching_statistics(text, stream, min_count):
    text = [3, *text]

    def get_longest_match_length(end: int) -> int:
        patterns = (stream[end - length : end] for length in range(1, min(end, 6) + 1))
        return sum(
            0 not in pattern
            and sum(text[i : i + len(pattern)] == pattern for i in range(len(text)))
            >= min_count
            for pattern in patterns
        )

    ends = np.arange(len(stream) + 1)
    lengths, _ = FmIndex(np.array(text)).matching_statistics(
        np.array(stream), ends, 6, min_count
    )
    assert lengths.tolist() == list(map(get_longest_match_length, ends))


@hypothesis_settings
@given(byte_strings, st.integers(1, 13))
def test_suffix_levels_find_first_occurrences_and_encode_batch_count_in_binary(
    text, batch_count
):
    suffix_index = suffix_levels.SuffixLevels(text, 3)
    starts = np.arange(len(text) - 2)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_levels, "_SUFFIXES_AT_ONCE", 3)
        first_seen = np.concatenate(
            [suffix_index.add(b) for b in np.array_split(starts, batch_count)]
        )
    assert first_seen.tolist() == [
        text.index(text[start : start + 3]) for start in starts
    ]
    assert sum(2**level for level in suffix_index.levels) == batch_count


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 1), sentences), max_size=25), st.booleans())
def test_link_within_groups_matches_brute_force(rows, transitive):
    rows, similarity = sorted(rows, key=lambda row: row[0]), Similarity(1, 0.6)
    shingle_sets = [brute_force.shingles(text, 1) for _, text in rows]
    expected = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if rows[i][0] == rows[j][0] and brute_force.are_similar(
            shingle_sets[i], shingle_sets[j], 0.6
        ):
            pair_labels = (expected[i], expected[j])
            if transitive:
                expected = [
                    min(pair_labels) if label in pair_labels else label
                    for label in expected
                ]
            expected[j] = min(expected[j], i)
    group_ids = np.array([group_id for group_id, _ in rows], int)
    hashed_sets = similarity.sets(pa.array([text for _, text in rows], pa.string()))
    assert (
        link_within_groups(group_ids, hashed_sets, similarity, transitive).tolist()
        == expected
    )


def test_circulant_minhash_estimates_jaccard_and_pairs_at_threshold_share_a_bucket():
    pairs = [[f"w{pair}x{i}" for i in range(100)] for pair in range(400)]
    rows = [
        " ".join(doc_words) for words in pairs for doc_words in (words[:90], words[10:])
    ]
    minhash = CirculantMinHash()
    shingle_sets = Similarity(1, 0.8).sets(pa.array(rows))
    signatures = minhash.signatures(shingle_sets)
    buckets = minhash.buckets(shingle_sets).values.reshape(800, -1)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.8, abs=0.01)
    assert (buckets[::2] == buckets[1::2]).any(axis=1).all()
    assert not (buckets[:-2] == buckets[2:]).any()


@pytest.mark.parametrize("fit", [fit_boosted_trees, fit_random_forest])
def test_trees_learn_feature_interaction_and_sql_scores_match_numpy(spark, fit):
    features = np.random.default_rng(0).normal(size=(3000, 3))
    labels = (
        (features[:, 0] > 0.3) & (features[:, 1] < 0.5) | (features[:, 2] > 1.2)
    ).astype(float)
    model = fit(features[:2000], labels[:2000])
    scores = model.score(features[2000:])
    assert ((scores >= 0.5) == labels[2000:]).mean() > 0.97

    holdout_df = spark.createDataFrame(pa.table(dict(zip("xyz", features[2000:].T))))
    sql_scores = holdout_df.selectExpr(model.to_sql("xyz")).toArrow()[0].to_numpy()
    np.testing.assert_allclose(sql_scores, scores, atol=1e-9)
    assert fit(features[:0], labels[:0]).score(features[:2]).tolist() == [0.5, 0.5]
