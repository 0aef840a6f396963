"""Test that word- and byte-level substring deduplication is exact regardless of sharding."""

from itertools import compress

import pytest

from tallyard.llm.substring_dedup import remove_repeated_words
from tallyard.llm.suffix_array_dedup import remove_repeated_bytes
from tests.llm.brute_force import flag_repeated_units, mask_to_spans, split_words
from tests.support import rows_of


@pytest.fixture(params=[1_000_000, 700], ids=["one shard", "overloaded shards"])
def shard_size(request, monkeypatch) -> int:
    if request.param < 1000:
        monkeypatch.setattr("tallyard.llm.repeats.BLOCK_BYTES", 100_000)
        monkeypatch.setattr("tallyard.llm.repeats.ANCHORS_PER_BUCKET", 5000)
    return request.param


def _sort_by_id(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: row[0])


def _compute_expected_rows(rows, tokenize, window: int, within: bool) -> list[tuple]:
    removal_masks = flag_repeated_units(rows, tokenize, window, within)
    expected = []
    for doc_id, text in rows:
        if doc_id is not None:
            mask = removal_masks[doc_id]
            retained_units = list(
                compress(tokenize(text or ""), (not is_removed for is_removed in mask))
            )
            expected.append(
                (doc_id, len(mask), sum(mask), mask_to_spans(mask), retained_units)
            )
    return _sort_by_id(expected)


def test_repeated_words_match_brute_force(odd_docs, odd_rows, shard_size):
    result = rows_of(remove_repeated_words(odd_docs, shard_words=shard_size))
    actual = _sort_by_id([(*row[:-1], split_words(row[-1])) for row in result])
    assert actual == _compute_expected_rows(
        odd_rows, lambda text: tuple(split_words(text)), 20, within=True
    )
    texts_by_id = dict(odd_rows)
    assert all(row[-1] == (texts_by_id[row[0]] or "") for row in result if not row[2])


def test_repeated_bytes_match_brute_force(odd_docs, odd_rows, shard_size):
    size_options = {
        "shard_bytes": 3 * shard_size,
        "batch_bytes": min(shard_size // 2, 9000),
    }
    result = rows_of(remove_repeated_bytes(odd_docs, **size_options))
    actual = _sort_by_id([(*row[:-1], list(row[-1])) for row in result])
    assert actual == _compute_expected_rows(odd_rows, str.encode, 50, within=False)


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_empty_input_returns_no_rows(no_docs, remove):
    assert rows_of(remove(no_docs)) == []
