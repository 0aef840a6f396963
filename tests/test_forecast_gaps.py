"""Test that forecasts cover date gaps in a few steps and match day-by-day smoothing."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_date

from tallyard.operators import smoothing
from tallyard.reports import trends
from tallyard.sources.literals import create_literal_df
from tests.builders import parse_utc, parse_date, make_df


def _make_series_df(spark, tokens_by_date: dict[str, int], end_date: str):
    rows = [("a", parse_date(date), value) for date, value in tokens_by_date.items()]
    daily_df = create_literal_df(spark, rows, "name string, date date, tokens bigint")
    return smoothing.build_series(daily_df, "tokens", ["name"], to_date(lit(end_date)))


@pytest.mark.parametrize(("alpha", "beta"), [(0.5, 0.1), (0.001, 0.3), (0, 0), (1, 1)])
def test_forecast_with_gaps_matches_zero_filled_daily_smoothing(spark, alpha, beta):
    tokens_by_date = {
        "2001-01-01": 900,
        "2001-01-02": 5,
        "2020-02-28": 70,
        "2020-03-07": 40,
    }
    values = [0.0] * ((parse_date("2020-03-30") - parse_date("2001-01-01")).days + 1)
    for date, value in tokens_by_date.items():
        values[(parse_date(date) - parse_date("2001-01-01")).days] = value
    level, trend, sse = values[0], 0.0, 0.0
    for value in values:
        error = value - level - trend
        level = level + trend + alpha * error
        trend = trend + alpha * beta * error
        sse += error**2

    series = smoothing.with_fixed_parameters(
        _make_series_df(spark, tokens_by_date, "2020-03-30"), alpha, beta
    )
    (actual,) = smoothing.forecast(series, days=1).collect()
    assert (actual.forecast, actual.sse) == pytest.approx(
        (level + trend, sse), rel=1e-9, abs=1e-9
    )


def test_outlier_dates_add_few_steps_and_are_not_dropped(spark):
    series = _make_series_df(spark, {"0001-01-01": 1, "2025-05-05": 9}, "9999-01-01")
    assert len(series.first().steps) < 30

    requests = make_df(
        spark, "api_requests", [{}, {"timestamp": parse_utc("9999-01-01")}]
    )
    for report in (trends.forecast_tokens, trends.fit_token_forecast):
        assert report(requests).agg(F.min("forecast_date")).first()[0] == parse_date(
            "9999-01-02"
        )
