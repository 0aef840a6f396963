"""Token, cost and latency reports: overall, by model and over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    try_divide,
    when,
)

from tallyard.functions.dates import day_of_week, utc_date, utc_hour
from tallyard.operators.nulls import zero_for_null
from tallyard.reports.measures import avg_latency_ms, mean_per_request, aggregate_usage

DAY_NAMES = [
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
]


def _weekday() -> Column:
    return day_of_week(utc_date("timestamp")).alias("day_of_week")


def _hour() -> Column:
    return utc_hour("timestamp").alias("hour")


def _day_name() -> Column:
    return lit(DAY_NAMES)[col("day_of_week")]


def date_range(requests: DataFrame) -> DataFrame:
    """Return one row with the requests' ``min_date`` and ``max_date``, null for empty input."""
    return requests.agg(
        utc_date(F.min("timestamp")).alias("min_date"),
        utc_date(F.max("timestamp")).alias("max_date"),
    )


def overview_metrics(requests: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return summary metrics in one row, all zero if there are no requests.

    Two distinct counts make Spark triple its input rows, so pre-aggregate by session first.
    """
    totals = aggregate_usage(
        aggregate_usage(requests, *by, "user_id", "session_id"),
        *by,
        unique_users=count_distinct("user_id"),
        unique_sessions=count_distinct("session_id"),
    )
    return totals.select(
        *by,
        col("request_count").alias("total_requests"),
        "total_tokens",
        col("input_tokens").alias("total_input_tokens"),
        col("output_tokens").alias("total_output_tokens"),
        col("total_cost").alias("total_cost_usd"),
        avg_latency_ms(),
        "unique_users",
        "unique_sessions",
    ).transform(zero_for_null)


def token_metrics(requests: DataFrame) -> DataFrame:
    """Return token and cost totals, per-request averages and the input-to-output ratio."""
    output_tokens = col("output_tokens")
    return (
        aggregate_usage(requests)
        .select(
            "total_tokens",
            col("input_tokens").alias("total_input_tokens"),
            output_tokens.alias("total_output_tokens"),
            mean_per_request("total_tokens", "avg_tokens_per_request"),
            "total_cost",
            mean_per_request("total_cost", "avg_cost_per_request"),
            when(output_tokens > 0, col("input_tokens") / output_tokens).alias(
                "input_output_ratio"
            ),
        )
        .transform(zero_for_null)
    )


def tokens_by_model(requests: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return tokens, cost, request count and latency per model, by total tokens descending."""
    return (
        aggregate_usage(requests, *by, "model")
        .select(
            *by,
            "model",
            "input_tokens",
            "output_tokens",
            "total_tokens",
            "total_cost",
            "request_count",
            avg_latency_ms(),
        )
        .orderBy(*by, desc("total_tokens"), "model")
    )


def token_efficiency(requests: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare models by cost per token, output-to-input ratio and latency per output token.

    The last two are averages of per-request ratios and exclude requests with a zero denominator.
    """
    return (
        aggregate_usage(requests, *by, "model")
        .select(
            *by,
            "model",
            "request_count",
            mean_per_request("total_tokens", "avg_tokens_per_request"),
            mean_per_request("total_cost", "avg_cost_per_request"),
            (try_divide("total_cost", "total_tokens") * 1000).alias(
                "cost_per_1k_tokens"
            ),
            try_divide("summed_output_per_input", "requests_with_input").alias(
                "output_input_ratio"
            ),
            try_divide("summed_ms_per_output", "requests_with_output").alias(
                "ms_per_output_token"
            ),
        )
        .orderBy(*by, desc("request_count"), "model")
    )


def usage_by_user_day(requests: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate usage by ``date`` and ``user_id``, the grain at which daily usage can be merged."""
    return aggregate_usage(
        requests, *by, utc_date("timestamp").alias("date"), "user_id"
    )


def summarize_days(daily_user_usage: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up usage to daily totals. Input rows must be unique per date and user."""
    return aggregate_usage(
        daily_user_usage, *by, "date", active_users=count("*")
    ).select(
        *by,
        "date",
        "input_tokens",
        "output_tokens",
        "total_tokens",
        "total_cost",
        "request_count",
        "active_users",
        avg_latency_ms(),
    )


def daily_token_usage(requests: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return tokens, cost, request count, active users and latency for each date with requests."""
    return summarize_days(usage_by_user_day(requests, by), by).orderBy(*by, "date")


def hourly_usage(requests: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return request count, tokens and latency by hour of day, across all dates."""
    return (
        aggregate_usage(requests, *by, _hour())
        .select(*by, "hour", "request_count", "total_tokens", avg_latency_ms())
        .orderBy(*by, "hour")
    )


def weekday_usage(requests: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return request count, tokens and cost by weekday. Sunday is day 0, but Monday sorts first."""
    return (
        aggregate_usage(requests, *by, _weekday())
        .select(
            *by,
            "day_of_week",
            _day_name().alias("day_name"),
            ((col("day_of_week") + 6) % 7).alias("sort_key"),
            "request_count",
            "total_tokens",
            "total_cost",
        )
        .orderBy(*by, "sort_key")
    )


def usage_heatmap(requests: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return request count and tokens for each weekday and hour with requests."""
    return (
        aggregate_usage(requests, *by, _weekday(), _hour())
        .select(*by, "day_of_week", "hour", "request_count", "total_tokens")
        .orderBy(*by, "day_of_week", "hour")
    )


def heatmap_matrix(requests: DataFrame) -> DataFrame:
    """Pivot request counts to one row per weekday, with zero-filled columns ``h00`` to ``h23``."""
    hour_cols = [
        expr(f"sum(if(hour = {hour}, request_count, 0)) AS h{hour:02d}")
        for hour in range(24)
    ]
    return (
        aggregate_usage(requests, _weekday(), _hour())
        .groupBy("day_of_week", _day_name().substr(1, 3).alias("day_label"))
        .agg(*hour_cols)
        .orderBy("day_of_week")
    )
