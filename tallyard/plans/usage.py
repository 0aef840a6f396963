"""Named queries on tokens, cost and latency: overall, by model and over time."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.functions.dates import DateBound
from tallyard.plans.dataset import read_tables
from tallyard.reports import distributions, periods, pricing, usage


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first and last date with requests."""
    return usage.date_range(*read_tables(spark, data_dir, ["api_requests"]))


def overview_metrics(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return the overview metrics: requests, tokens, cost, latency, users and sessions."""
    tables = read_tables(spark, data_dir, ["api_requests"], start_date, end_date)
    return usage.overview_metrics(*tables)


def trailing_days_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview metrics for the 7- and 30-day windows ending at the latest request."""
    return periods.trailing_days_overview(
        *read_tables(spark, data_dir, ["api_requests"])
    )


def token_metrics(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return token and cost totals, per-request averages and the input-to-output ratio."""
    tables = read_tables(spark, data_dir, ["api_requests"], start_date, end_date)
    return usage.token_metrics(*tables)


def tokens_by_model(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return tokens, cost, request count and latency per model."""
    tables = read_tables(spark, data_dir, ["api_requests"], start_date, end_date)
    return usage.tokens_by_model(*tables)


def token_efficiency(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return each model's cost per token, output-to-input ratio and latency per output token."""
    tables = read_tables(spark, data_dir, ["api_requests"], start_date, end_date)
    return usage.token_efficiency(*tables)


def daily_token_usage(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return a daily time series of tokens, cost, requests, active users and latency."""
    tables = read_tables(spark, data_dir, ["api_requests"], start_date, end_date)
    return usage.daily_token_usage(*tables)


def hourly_usage(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return request count, tokens and latency by hour of day."""
    return usage.hourly_usage(
        *read_tables(spark, data_dir, ["api_requests"], start_date, end_date)
    )


def weekday_usage(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return request count, tokens and cost by day of week, from Monday to Sunday."""
    tables = read_tables(spark, data_dir, ["api_requests"], start_date, end_date)
    return usage.weekday_usage(*tables)


def usage_heatmap(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return request count and tokens by day of week and hour."""
    tables = read_tables(spark, data_dir, ["api_requests"], start_date, end_date)
    return usage.usage_heatmap(*tables)


def heatmap_matrix(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return request counts pivoted into a weekday-by-hour matrix."""
    tables = read_tables(spark, data_dir, ["api_requests"], start_date, end_date)
    return usage.heatmap_matrix(*tables)


def request_percentiles(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return exact percentiles of latency, tokens and cost, per model and overall."""
    tables = read_tables(spark, data_dir, ["api_requests"], start_date, end_date)
    return distributions.request_percentiles(*tables)


def clipped_latency_baseline(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return each model's baseline latency after removing outliers by sigma clipping."""
    tables = read_tables(spark, data_dir, ["api_requests"], start_date, end_date)
    return distributions.clipped_latency_baseline(*tables)


def fit_token_prices(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Estimate each model's input, output and cache token prices from request costs."""
    tables = read_tables(spark, data_dir, ["api_requests"], start_date, end_date)
    return pricing.fit_token_prices(*tables)


def cache_usage_by_model(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return prompt cache read and write usage per model."""
    tables = read_tables(spark, data_dir, ["api_requests"], start_date, end_date)
    return pricing.cache_usage_by_model(*tables)
