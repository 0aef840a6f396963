"""Check generic operators against brute-force references on small random and edge-case data."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyard.operators import series
from tallyard.operators.clipping import sigma_clip
from tallyard.operators.components import connected_components
from tallyard.operators.joins import with_group_totals
from tallyard.operators.percentiles import column_percentiles, exact_percentiles
from tallyard.operators.ranking import with_position
from tallyard.operators.running import running_totals
from tallyard.sources.literals import create_literal_df
from tests.support import assert_rows, rows_of


def make_grouped_df(spark, groups: dict, value_type: str):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return create_literal_df(spark, rows, f"name string, value {value_type}")


@pytest.mark.parametrize(
    "values_per_task", [10_000, 7], ids=["whole bands", "sliced bands"]
)
def test_exact_percentiles_match_numpy(spark, monkeypatch, values_per_task):
    monkeypatch.setattr(
        "tallyard.operators.percentiles.MAX_VALUES_PER_TASK", values_per_task
    )
    rng = random.Random(1)
    groups = {
        "tailed": [rng.lognormvariate(5, 2) for _ in range(3000)],
        "signed": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-12, 300) for _ in range(500)
        ],
        "dense": [1e9 + rng.random() for _ in range(500)],
        "repeats": [rng.choice([0.0, -0.0, 0.0, 7.0, None]) for _ in range(500)],
        None: [1.0, 2.0, 4.0, 10.0],
        "single": [3.0],
    }
    percentiles = [0, 0.1, 50, 95, 99.9, 100]
    actual_df = exact_percentiles(
        make_grouped_df(spark, groups | {"unknown": [None]}, "double"),
        col("value"),
        percentiles,
        by=["name"],
        rows_seen=(F.sum, lit(1)),
    )

    def compute_expected(name, values):
        non_null = [value for value in values if value is not None]
        return (
            name,
            len(non_null),
            len(values),
            *np.percentile(non_null, percentiles).tolist(),
        )

    assert_rows(
        actual_df,
        [
            ("unknown", 0, 1, *[None] * 6),
            *map(compute_expected, groups, groups.values()),
        ],
    )


def test_weighted_percentiles_treat_weights_as_frequencies(spark):
    df = create_literal_df(
        spark, [(1, 3), (5, 1), (5, 1), (9, 1)], "value int, copies int"
    )
    actual_df = exact_percentiles(df, col("value"), [50, 90], weight="copies")
    assert_rows(actual_df, [(6, 3.0, 7.0)])


def test_column_percentiles_interpolate_and_return_zero_for_empty_input(spark):
    df = make_grouped_df(spark, {"all": [1, 2, 4, 10, None]}, "int")
    assert_rows(column_percentiles(df, "value", [50, 95]), [(3.0, 9.1)])
    assert_rows(column_percentiles(df.limit(0), "value", [50, 95]), [(0.0, 0.0)])


@pytest.mark.parametrize("instants_per_slice", [10_000, 7], ids=["whole", "sliced"])
def test_running_totals_carry_across_slices(spark, instants_per_slice):
    rng = random.Random(2)
    rows = [
        (rng.choice(["a", "b", None]), rng.randint(-200, 200), rng.choice([None, n]), 1)
        for n in range(300)
    ] + [("a", 17, None, 1)] * 3000
    actual_df = running_totals(
        create_literal_df(
            spark, rows, "name string, clock int, top int, copies int"
        ).withColumn("so_far", lit(1)),
        "clock",
        {"top": F.max, "so_far": F.sum},
        by=["name"],
        summed=["copies"],
        instants_per_slice=instants_per_slice,
    )

    def compute_expected(name, timestamp):
        window_rows = [row for row in rows if row[0] == name and row[1] <= timestamp]
        running_max = max(
            (row[2] for row in window_rows if row[2] is not None), default=None
        )
        return (
            name,
            timestamp,
            running_max,
            len(window_rows),
            sum(row[1] == timestamp for row in window_rows),
        )

    distinct_keys = {row[:2] for row in rows}
    totals_df = actual_df.groupBy("name", "clock", "top", "so_far").sum("copies")
    assert_rows(totals_df, [compute_expected(*key) for key in distinct_keys])
    assert actual_df.count() == len(distinct_keys)


@pytest.mark.parametrize("size", [2, 200_000, 200_001])
def test_running_totals_merge_duplicate_rows_at_any_input_size(spark, size):
    df = spark.range(size).selectExpr("id div 1000000 AS clock", "1 AS total")
    assert rows_of(running_totals(df, "clock", {"total": F.sum})) == [(0, size)]


def _reference_sigma_clip(name, values):
    retained, iterations = values, 0
    while True:
        mean = Fraction(sum(retained), len(retained))
        sum_of_squares = sum((value - mean) ** 2 for value in retained)
        threshold = Fraction(25, 4) * sum_of_squares
        inliers = [
            value
            for value in retained
            if (value - mean) ** 2 * (len(retained) - 1) <= threshold
        ]
        if inliers == retained:
            stddev = (
                math.sqrt(sum_of_squares / (len(retained) - 1))
                if len(retained) > 1
                else None
            )
            return (
                name,
                len(values),
                len(retained),
                iterations,
                float(mean),
                stddev,
                min(retained),
                max(retained),
            )
        retained, iterations = inliers, iterations + 1


@pytest.mark.parametrize(
    "values_per_task", [100_000, 330, 0], ids=["fold", "mixed", "distributed"]
)
def test_sigma_clipping_matches_exact_arithmetic(spark, values_per_task):
    rng = random.Random(4)
    groups = {
        "tailed": [int(rng.lognormvariate(7, 1.2)) for _ in range(400)],
        "both ends": [-(2**31), 2**31 - 1, -900, 800, *[0, 1, 2] * 20],
        "large and close": [2**31 - 1 - offset for offset in [40, *[0, 1, 2] * 10]],
        "exactly at the limit": [-5, 5, *[0] * 7, *[-1, 1] * 3, *[-2, 2] * 2],
        "constant once clipped": [5] * 20 + [6],
        None: [3],
    }
    actual_df = sigma_clip(
        make_grouped_df(spark, groups, "int"),
        "value",
        ["name"],
        max_values_per_task=values_per_task,
    )
    assert_rows(actual_df, map(_reference_sigma_clip, groups, groups.values()))


def test_connected_components_match_union_find(spark):
    rng = random.Random(6)
    shuffled = rng.sample(range(1000, 1150), 150)
    edges = [
        *zip(range(200), range(1, 201)),
        *zip(shuffled, shuffled[1:]),
        *((2999, leaf) for leaf in range(2000, 2300)),
        *((rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(220)),
        (5000, 5000),
    ]
    parent = {}

    def find_root(node):
        while node in parent:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parent[max_root] = min_root

    actual_df = connected_components(
        create_literal_df(spark, edges, "a int, b int"), "a", "b"
    )
    assert_rows(actual_df, [(node, find_root(node)) for node in parent])


def test_group_totals_join_to_every_row_with_skewed_and_null_keys(spark):
    groups = {"hot": list(range(5000)), None: [4, 4, 9], "one": [7]}
    actual_df = with_group_totals(
        make_grouped_df(spark, groups, "int"),
        "name",
        "value",
        low=(F.min, "value"),
        n=(F.sum, lit(1)),
    )
    totals = {name: (min(values), len(values)) for name, values in groups.items()}
    assert_rows(
        actual_df, [(name, v, *totals[name]) for name in groups for v in groups[name]]
    )


def test_positions_follow_global_sort_order_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    groups = defaultdict(list)
    for value in random.Random(8).sample(range(2000), 2000):
        groups["hot" if value % 2 else f"g{value % 7}"].append(value)
    sorted_rows = sorted((name, value) for name in groups for value in groups[name])
    actual_df = with_position(make_grouped_df(spark, groups, "int"), "name", "value")
    assert_rows(
        actual_df, [(*row, position, 2000) for position, row in enumerate(sorted_rows)]
    )


def _make_series_df(spark, values):
    return create_literal_df(spark, enumerate(values), "step int, value int")


def test_moving_average_skips_nulls_and_includes_partial_windows(spark):
    actual_df = _make_series_df(spark, [1, 2, None, 4]).select(
        series.moving_average("value", "step", points=2)
    )
    assert rows_of(actual_df) == [(1.0,), (1.5,), (2.0,), (4.0,)]


def test_growth_rate_is_null_when_previous_value_is_missing_or_zero(spark):
    growth = series.growth_rate(col("value"), series.previous_value("value", "step"))
    assert rows_of(_make_series_df(spark, [0, 10, 15]).select(growth)) == [
        (None,),
        (None,),
        (0.5,),
    ]


def test_anomalies_are_detected_per_series(spark):
    groups = {"spike": [0] * 9 + [10, None], "constant": [10] * 5, "single": [10]}
    scored_df = series.detect_anomalies(
        make_grouped_df(spark, groups, "int"), "value", ["name"]
    )
    assert_rows(scored_df.where("is_anomaly"), [("spike", 10, 9 / math.sqrt(10), True)])
    assert scored_df.where(
        "is_anomaly IS NULL OR (name != 'spike' AND z_score IS NOT NULL)"
    ).isEmpty()
