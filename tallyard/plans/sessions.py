"""Named queries on sessions."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.functions.dates import DateBound
from tallyard.plans.dataset import read_tables
from tallyard.reports import sessions


def session_statistics(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Summarize session durations and event counts, filtering on session start date."""
    tables = read_tables(spark, data_dir, ["sessions"], start_date, end_date)
    return sessions.session_statistics(*tables)


def session_metrics(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return the mean and median duration of sessions with a positive duration."""
    tables = read_tables(spark, data_dir, ["sessions"], start_date, end_date)
    return sessions.session_metrics(*tables)


def session_cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost and activity metrics for each session."""
    table_names = [
        "sessions",
        "user_prompts",
        "api_requests",
        "tool_decisions",
        "tool_results",
        "api_errors",
    ]
    tables = read_tables(spark, data_dir, table_names)
    return sessions.session_cost_breakdown(*tables)


def prompt_turn_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests, cost and tool runs attributed to each prompt."""
    tables = read_tables(
        spark, data_dir, ["user_prompts", "api_requests", "tool_results"]
    )
    return sessions.prompt_turn_costs(*tables)


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions per day and when it occurred."""
    return sessions.peak_concurrent_sessions(
        *read_tables(spark, data_dir, ["sessions"])
    )
