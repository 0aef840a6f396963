"""Test that every prefix of a mixture stays within one block of its target weights."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import DataFrame

from tallyard.llm.mixing import (
    mix_sources,
    schedule_mixture,
    compute_temperature_weights,
)
from tallyard.sources.literals import create_literal_df

# Ordering by deadline alone would let the highest-weight source run several blocks ahead.
WEIGHTS = {
    "web": 41,
    "books": 7,
    **dict.fromkeys("abcdef", 1),
    None: 3,
    "unwanted": 0,
    "absent": 9,
}
SIZES = {
    "web": 400,
    "books": 300,
    **dict.fromkeys("abcdef", 5),
    None: 9,
    "new": 4,
    "unwanted": 20,
}


def _make_sources_df(spark, sizes: dict) -> DataFrame:
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return create_literal_df(spark, enumerate(sources), "doc_id bigint, source string")


def _earliest_deadline_first(shares: dict, num_slots: int) -> list:
    block_counts, order = Counter(), []
    for slot in range(num_slots):
        released = [
            source
            for source, share in shares.items()
            if block_counts[source] // share <= slot
        ]
        order.append(
            min(
                released,
                key=lambda source: -(-(block_counts[source] + 1) // shares[source]),
            )
        )
        block_counts[order[-1]] += 1
    return order


def test_schedule_is_earliest_deadline_first_and_within_one_block_of_target(spark):
    rows = schedule_mixture(
        _make_sources_df(spark, SIZES), WEIGHTS, length=900, block_docs=3
    ).collect()
    scheduled = sorted(
        (row for row in rows if row.position is not None), key=lambda row: row.position
    )
    assert [row.position for row in scheduled] == list(range(900))
    assert all(
        row.release <= row.slot == row.position // 3 < row.deadline for row in scheduled
    )

    shares = {
        s: Fraction(WEIGHTS[s], 57)
        for s in [*sorted({*"abcdef", "books", "web"}), None]
    }
    order = _earliest_deadline_first(shares, 300)
    assert [row.source for row in scheduled] == [
        source for source in order for _ in range(3)
    ]
    for num_slots in range(301):
        assert all(
            abs(order[:num_slots].count(s) - share * num_slots) < 1
            for s, share in shares.items()
        )

    assert sorted(row.doc_id for row in rows if row.epoch == 0) == list(
        range(sum(SIZES.values()))
    )
    doc_counts = Counter(row.doc_id for row in scheduled)
    for source in shares:
        counts = [doc_counts[row.doc_id] for row in rows if row.source == source]
        assert max(counts) - min(counts) <= 1


@pytest.mark.parametrize(
    ("max_epochs", "limited"),
    [(None, ()), (4, ("small", None)), (2.35, ("small", None, "medium"))],
)
def test_temperature_weights_keep_tiny_sources_and_respect_max_epochs(
    spark, max_epochs, limited
):
    sizes = {"large": 900, "medium": 100, "small": 4, None: 5}
    weights = dict(
        compute_temperature_weights(
            _make_sources_df(spark, sizes), max_epochs=max_epochs
        ).collect()
    )
    expected = {source: max_epochs * sizes[source] / 1009 for source in limited}
    sqrt_sizes = {
        source: size**0.5 for source, size in sizes.items() if source not in limited
    }
    scale = (1 - sum(expected.values())) / sum(sqrt_sizes.values())
    expected |= {source: sqrt_size * scale for source, sqrt_size in sqrt_sizes.items()}
    assert weights == pytest.approx(
        {s: share * 10**15 for s, share in expected.items()}, 1e-12
    )


@pytest.mark.parametrize(
    ("max_epochs", "each"), [(None, 4000 / (100 + 3900**0.5)), (4, 4)]
)
def test_many_tiny_sources_reach_target_share_or_epoch_cap(spark, max_epochs, each):
    docs_df = _make_sources_df(
        spark, {"large": 3900, **{f"tiny{i}": 1 for i in range(100)}}
    )
    weights_df = compute_temperature_weights(docs_df, max_epochs=max_epochs)
    scheduled_df = schedule_mixture(docs_df, weights_df, block_docs=1).dropna(
        subset="position"
    )
    source_counts = dict(scheduled_df.groupBy("source").count().collect())
    assert abs(source_counts.pop("large") - (4000 - 100 * each)) < 1
    assert len(source_counts) == 100 and all(
        abs(count - each) < 1 for count in source_counts.values()
    )


def test_long_tail_sources_each_reach_target_share(spark):
    sizes = {"hot": 4000, **{f"site{i}": 4 for i in range(2000)}}
    source_expr = "if(id < 4000, 'hot', 'site' || id % 2000) AS source"
    docs_df = spark.range(12_000).selectExpr("id AS doc_id", source_expr)
    scheduled = (
        schedule_mixture(docs_df, compute_temperature_weights(docs_df))
        .dropna(subset="position")
        .collect()
    )
    assert sorted(row.position for row in scheduled) == list(range(12_000))
    assert all(row.release <= row.slot < row.deadline for row in scheduled)
    assert {row.doc_id for row in scheduled} >= set(range(4000, 12_000))
    source_counts = Counter(row.source for row in scheduled)
    total_weight = sum(size**0.5 for size in sizes.values())
    assert set(source_counts) == set(sizes)
    assert all(
        abs(source_counts[s] - 12_000 * size**0.5 / total_weight) < 4
        for s, size in sizes.items()
    )


def test_large_weights_preserve_schedule_order_across_slot_ranges(
    spark, monkeypatch, settings
):
    monkeypatch.setattr("tallyard.llm.scheduling.SLOTS_PER_RANGE", 23)
    monkeypatch.setattr("tallyard.llm.mixing._BLOCKS_PER_SLICE", 7)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    weights = {f"s{n:02}": 10**17 // (1 + n * 37 % 45) ** 2 + 1 for n in range(60)}
    docs_df = _make_sources_df(spark, dict.fromkeys(weights, 2))
    scheduled_df = (
        schedule_mixture(docs_df, weights, length=1500, block_docs=1)
        .dropna()
        .orderBy("position")
    )
    shares = {
        s: Fraction(weight, sum(weights.values())) for s, weight in weights.items()
    }
    assert [row.source for row in scheduled_df.collect()] == _earliest_deadline_first(
        shares, 1500
    )


def test_mixture_of_edge_case_rows_is_independent_of_partitioning(odd_docs):
    def collect_mixture(docs_df: DataFrame) -> list:
        mixture_df = mix_sources(docs_df, compute_temperature_weights(docs_df))
        return sorted(
            mixture_df.select("position", "doc_id", "epoch", "rank").collect()
        )

    rows = collect_mixture(odd_docs)
    assert rows == collect_mixture(odd_docs.repartition(5))
    distinct_id_count = odd_docs.select("doc_id").dropna().distinct().count()
    assert [row.position for row in rows] == list(range(distinct_id_count))


def test_empty_inputs_schedule_nothing_and_negative_weights_are_rejected(
    spark, no_docs
):
    assert (
        schedule_mixture(no_docs, compute_temperature_weights(no_docs)).collect() == []
    )
    unweighted_df = schedule_mixture(_make_sources_df(spark, {"web": 2}), {})
    assert [row.position for row in unweighted_df.collect()] == [None, None]
    with pytest.raises(ValueError):
        schedule_mixture(no_docs, {"web": -1})
