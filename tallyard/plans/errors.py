"""Named queries on API errors."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.functions.dates import DateBound
from tallyard.plans.dataset import read_tables
from tallyard.reports import errors


def error_summary(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Count errors and affected sessions by status and message."""
    return errors.error_summary(
        *read_tables(spark, data_dir, ["api_errors"], start_date, end_date)
    )


def error_rate_by_day(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return the daily ratio of errors to requests."""
    tables = read_tables(
        spark, data_dir, ["api_requests", "api_errors"], start_date, end_date
    )
    return errors.error_rate_by_day(*tables)


def error_rate_by_type(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return the ratio of errors to requests by model and status."""
    tables = read_tables(
        spark, data_dir, ["api_requests", "api_errors"], start_date, end_date
    )
    return errors.error_rate_by_type(*tables)


def error_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session recovery rate and time to the next successful request after an error."""
    return errors.error_recovery(
        *read_tables(spark, data_dir, ["api_requests", "api_errors"])
    )
