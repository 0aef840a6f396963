"""Check fitted and approximate results against brute-force reference computations."""

import datetime
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, timestamp_seconds

from tallyard.jobs.summaries import write_activity_sketches
from tallyard.reports.distributions import approx_tool_duration_percentiles
from tallyard.reports.engagement import approx_active_users, segment_users
from tallyard.reports.pricing import fit_token_prices
from tallyard.reports.trends import fit_token_forecast
from tests.builders import parse_utc, parse_date, make_df
from tests.odd_data import INT_MAX

TOKEN_COLUMNS = (
    "input_tokens",
    "output_tokens",
    "cache_creation_tokens",
    "cache_read_tokens",
)


def _noon_on_day(day_offset: int) -> datetime.datetime:
    return parse_utc("2025-03-03 12:00:00") + datetime.timedelta(days=day_offset)


def _run_holt_smoothing(values, alpha, beta, level, trend):
    sse = 0.0
    for value in values:
        sse += (value - level - trend) ** 2
        new_level = alpha * value + (1 - alpha) * (level + trend)
        level, trend = new_level, beta * (new_level - level) + (1 - beta) * trend
    return sse, level, trend


def test_fitted_forecasts_match_reference_and_are_no_worse_than_grid_search(spark):
    rng = random.Random(9)
    tokens = {
        "line": [1000 + 50 * n for n in range(40)],
        "walk": list(itertools.accumulate(rng.randint(-90, 110) for _ in range(40))),
        "gaps": [INT_MAX, 0, 0, 12, 0, INT_MAX, 0, 0],
        "flat": [INT_MAX] * 9,
        "two days": [5, 9],
        "one day": [7],
    }
    requests = [
        {
            "model": model,
            "timestamp": _noon_on_day(n),
            "input_tokens": value,
            "output_tokens": 0,
        }
        for model, values in tokens.items()
        for n, value in enumerate(values, 40 - len(values))
        if value
    ]
    padded = [[0] * (40 - len(values)) + values for values in tokens.values()]
    tokens[None] = list(map(sum, zip(*padded)))

    actual = fit_token_forecast(make_df(spark, "api_requests", requests)).collect()
    assert {(r.model, r.horizon) for r in actual} == set(
        itertools.product(tokens, range(1, 8))
    )
    grid = list(itertools.product([n / 10 for n in range(11)], repeat=2))
    for r in actual:
        values = tokens[r.model]
        sse, level, trend = _run_holt_smoothing(
            values, r.alpha, r.beta, r.start_level, r.start_trend
        )
        assert 0 <= r.alpha <= 1 and 0 <= r.beta <= 1
        assert r.sse == pytest.approx(sse, rel=1e-12, abs=1e-9)
        assert r.sse <= 1e-9 + min(
            _run_holt_smoothing(values, a, b, values[0], 0)[0] for a, b in grid
        )
        assert r.forecast_tokens == pytest.approx(level + r.horizon * trend)
        assert r.forecast_date == _noon_on_day(39 + r.horizon).date()
        if r.model == "line":
            assert r.forecast_tokens == pytest.approx(1000 + 50 * (39 + r.horizon))


def test_fitted_prices_recover_true_prices_and_are_no_worse_than_numpy(spark):
    rng = np.random.default_rng(10)
    true_prices = np.array([3.0, 15.0, 3.75, 0.3])
    base_matrix = rng.integers(0, [4_000, 900, 20_000, 500_000], size=(300, 4))
    design_matrices = {
        "exact": base_matrix,
        "noisy": base_matrix,
        "no cache": base_matrix * [1, 1, 0, 0],
        "collinear": base_matrix[:, [0, 0, 2, 2]] * [1, 3, 1, 2],
        "one giant": np.vstack([base_matrix[:30], [INT_MAX, INT_MAX, 0, 0]]),
        "two requests": base_matrix[:2],
        "no tokens": base_matrix[:3] * 0,
    }
    costs = {
        model: x @ true_prices / 1e6 + (model != "exact") * rng.normal(0, 0.01, len(x))
        for model, x in design_matrices.items()
    }
    requests = [
        {
            "model": model,
            "cost_usd": cost,
            **dict(zip(TOKEN_COLUMNS, [*x[:3], x[3] or None])),
        }
        for model in design_matrices
        for x, cost in zip(design_matrices[model].tolist(), costs[model].tolist())
    ]

    actual = {
        r.model: r
        for r in fit_token_prices(make_df(spark, "api_requests", requests)).collect()
    }
    assert actual["exact"][2:6] == pytest.approx(true_prices)
    for model, x in design_matrices.items():
        numpy_prices = np.linalg.lstsq(x / 1e6, costs[model], rcond=None)[0]
        fitted_rmse, numpy_rmse = (
            np.sqrt(np.mean((costs[model] - x @ prices / 1e6) ** 2))
            for prices in (np.array(actual[model][2:6]), numpy_prices)
        )
        assert actual[model].request_count == len(x)
        assert actual[model].rmse == pytest.approx(fitted_rmse, abs=1e-9)
        assert fitted_rmse <= numpy_rmse * 1.000001 + 1e-9


def _within_cluster_sse(points: np.ndarray, segments: np.ndarray) -> float:
    clusters = (points[segments == segment] for segment in set(segments))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def _make_usage_profiles(count: int) -> list[tuple[int, int, int]]:
    rng = random.Random(count)

    def make_profile() -> tuple[int, int, int]:
        request_count = 1 + int(rng.lognormvariate(1, 1))
        return request_count, rng.randint(-5, 3000), rng.choice([0, 0, 3, 9])

    return [make_profile() for _ in range(count)]


@pytest.mark.parametrize(
    "habits",
    [
        _make_usage_profiles(300),
        _make_usage_profiles(7),
        _make_usage_profiles(3) * 20,
        _make_usage_profiles(1) * 95 + _make_usage_profiles(5),
        _make_usage_profiles(1),
    ],
    ids=["many", "few", "three kinds", "nearly all alike", "one"],
)
def test_segments_converge_and_are_no_worse_than_quantile_buckets(spark, habits):
    requests, tool_results, expected = [], [], {}
    for i, (request_count, tokens, tool_runs) in enumerate(habits):
        user = {"user_id": f"u{i}"}
        request = {**user, "input_tokens": tokens, "output_tokens": 0}
        requests += [
            {**request, "timestamp": _noon_on_day(n // 2)} for n in range(request_count)
        ]
        tool_results += [user] * tool_runs
        expected[user["user_id"]] = (
            request_count,
            request_count * tokens,
            (request_count + 1) // 2,
            tool_runs,
        )

    actual = segment_users(
        make_df(spark, "api_requests", requests),
        make_df(spark, "tool_results", tool_results),
    ).collect()
    assert {r.user_id: r[1:5] for r in actual} == expected

    actual.sort(key=lambda r: (r.request_count, r.user_id))
    log_features = np.log1p(np.maximum([r[1:5] for r in actual], 0))
    points = (log_features - log_features.mean(axis=0)) / np.where(
        np.ptp(log_features, axis=0), log_features.std(axis=0), np.inf
    )
    segments = np.array([r.segment for r in actual])
    labels = sorted(set(segments))
    assert set(labels) <= set(range(5)) and len(labels) == min(
        5, len(np.unique(log_features, axis=0))
    )

    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in labels]
    )
    nearest = np.array(labels)[
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    ]
    assert (nearest == segments).mean() >= 0.98
    quantile_buckets = 5 * np.arange(len(actual)) // len(actual)
    assert (
        _within_cluster_sse(points, segments)
        <= _within_cluster_sse(points, quantile_buckets) + 1e-9
    )


def test_sketches_estimate_distinct_counts_per_period(spark, tmp_path):
    num_rows = 240_000
    num_days = 40
    num_users = 90_001
    requests = spark.range(num_rows).select(
        expr(f"if(id % {num_users} = 0, '', string(id % {num_users}))").alias(
            "user_id"
        ),
        expr("string(id div 3)").alias("session_id"),
        timestamp_seconds(
            int(_noon_on_day(0).timestamp()) + col("id") % num_days * 86_400
        ).alias("timestamp"),
    )
    ids_by_period = defaultdict(list)
    for n in range(num_days):
        date = _noon_on_day(n).date()
        monday = date - datetime.timedelta(days=date.weekday())
        period_starts = {"day": date, "week": monday, "month": date.replace(day=1)}
        for period in [*period_starts.items(), ("all", parse_date("2025-03-03"))]:
            ids_by_period[period] += range(n, num_rows, num_days)

    sketches = write_activity_sketches(requests, str(tmp_path))
    assert sketches.select(F.max(length("users"))).first()[0] < 17_000
    actual = {r[:2]: r[2:] for r in approx_active_users(sketches).collect()}
    assert actual.keys() == ids_by_period.keys()
    for period, ids in ids_by_period.items():
        distinct_counts = len({n % num_users for n in ids}), len({n // 3 for n in ids})
        assert actual[period][0] == len(ids)
        assert actual[period][1:] == pytest.approx(distinct_counts, rel=0.04)


def test_approximate_percentiles_stay_within_rank_error_bound(spark):
    tool_results = spark.range(0, 300_003, numPartitions=40).selectExpr(
        "if(id < 3, 'rare', 'busy') AS tool_name",
        "timestamp'2025-05-04 23:59:59Z' AS timestamp",
        "int(exp(pmod(hash(id), 100000) / 7000) - 50) AS duration_ms",
    )
    results_pdf = tool_results.toArrow().to_pandas()
    actual = approx_tool_duration_percentiles(tool_results).collect()
    assert {r[:3] for r in actual} == {
        ("rare", parse_date("2025-04-28"), 3),
        ("busy", parse_date("2025-04-28"), 300_000),
    }
    for r in actual:
        durations = results_pdf.duration_ms[results_pdf.tool_name == r.tool_name]
        for quantile, estimate in zip((0.5, 0.75, 0.9, 0.95, 0.99), r[3:], strict=True):
            assert (durations < estimate).sum() <= (quantile + 0.001) * len(
                durations
            ) + 1
            assert (durations <= estimate).sum() >= (quantile - 0.001) * len(
                durations
            ) - 1
