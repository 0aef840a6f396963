"""Named queries on trends, anomalies and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.plans.dataset import read_tables
from tallyard.reports import trends


def user_token_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's daily token usage with a trailing seven-point moving average."""
    return trends.user_token_moving_average(
        *read_tables(spark, data_dir, ["api_requests"])
    )


def daily_token_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with unusually high or low total token usage."""
    return trends.daily_token_anomalies(*read_tables(spark, data_dir, ["api_requests"]))


def user_token_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in daily token usage relative to each user's own baseline."""
    return trends.user_token_anomalies(*read_tables(spark, data_dir, ["api_requests"]))


def practice_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-over-week growth in token usage per practice."""
    tables = read_tables(spark, data_dir, ["api_requests", "employees"])
    return trends.practice_weekly_growth(*tables)


def model_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cost and latency per model, with smoothed and cumulative cost."""
    return trends.model_daily_trends(*read_tables(spark, data_dir, ["api_requests"]))


def usage_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly seasonality of each practice's detrended token usage."""
    return trends.usage_seasonality(
        *read_tables(spark, data_dir, ["api_requests", "employees"])
    )


def forecast_user_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each user's daily token usage for the next seven days."""
    return trends.forecast_tokens(*read_tables(spark, data_dir, ["api_requests"]))


def fit_token_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit smoothing parameters and forecast seven days of token usage per model and overall."""
    return trends.fit_token_forecast(*read_tables(spark, data_dir, ["api_requests"]))
