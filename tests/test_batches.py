"""Tests that batching preserves order and respects row and size limits, regardless of partitioning."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from tallyard.operators.ranking import with_batch_number
from tallyard.sources.literals import create_literal_df
from tests.support import rows_of


def _collect_batches(
    spark, sizes: list, max_rows: int, max_size: int
) -> list[list[int]]:
    df = create_literal_df(
        spark, reversed(list(enumerate(sizes))), "place int, size bigint"
    )
    batched_df = with_batch_number(
        df, "place", size=col("size"), max_rows=max_rows, max_size=max_size
    )
    groups = groupby(sorted(rows_of(batched_df)), lambda row: row[2])
    batches = [
        (batch_number, [size or 0 for _, size, _ in rows])
        for batch_number, rows in groups
    ]
    assert [batch_number for batch_number, _ in batches] == list(range(len(batches)))
    return [batch for _, batch in batches]


def test_batching_respects_row_and_size_limits_without_excess_batches(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sizes = random.Random(0).choices([None, 0, 1, 3, 9, 40, 99, 100, 2**62], k=2000)
    batches = _collect_batches(spark, sizes, max_rows=7, max_size=100)
    assert sum(map(len, batches)) == len(sizes)
    assert all(len(batch) <= 7 and sum(batch[:-1]) < 100 for batch in batches)
    assert (
        len(batches)
        <= len(sizes) / 7 + sum(min(size or 0, 100) for size in sizes) / 100 + 1
    )


@pytest.mark.parametrize("count, lengths", [(0, []), (7, [3, 3, 1])])
def test_small_rows_fill_batches_to_max_rows(spark, count, lengths):
    assert (
        list(map(len, _collect_batches(spark, [1] * count, max_rows=3, max_size=2**62)))
        == lengths
    )


def test_zero_max_size_raises(spark):
    with pytest.raises(ValueError):
        _collect_batches(spark, [1], max_rows=1, max_size=0)
