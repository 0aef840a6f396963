"""Named queries on employees, their groups and user engagement."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.functions.dates import DateBound
from tallyard.plans.dataset import read_tables
from tallyard.reports import engagement, people


def requests_with_employees(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Enrich every request with the employee's name, practice, level and location."""
    tables = read_tables(
        spark, data_dir, ["api_requests", "employees"], start_date, end_date
    )
    return people.requests_with_employees(*tables)


def tokens_by_practice(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return token usage, cost and share of total tokens by engineering practice."""
    tables = read_tables(
        spark, data_dir, ["api_requests", "employees"], start_date, end_date
    )
    return people.tokens_by_practice(*tables)


def tokens_by_level(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return token usage, cost and user count by seniority level, in natural sort order."""
    tables = read_tables(
        spark, data_dir, ["api_requests", "employees"], start_date, end_date
    )
    return people.tokens_by_level(*tables)


def tokens_by_location(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return token usage, cost and user count by office location."""
    tables = read_tables(
        spark, data_dir, ["api_requests", "employees"], start_date, end_date
    )
    return people.tokens_by_location(*tables)


def top_users_by_tokens(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
    top_n: int = 10,
) -> DataFrame:
    """Return the top employees by token usage."""
    tables = read_tables(
        spark, data_dir, ["api_requests", "employees"], start_date, end_date
    )
    return people.top_users_by_tokens(*tables, top_n)


def top_users_by_cost(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
    top_n: int = 10,
) -> DataFrame:
    """Return the top employees by cost."""
    tables = read_tables(
        spark, data_dir, ["api_requests", "employees"], start_date, end_date
    )
    return people.top_users_by_cost(*tables, top_n)


def sessions_per_user(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
    top_n: int = 20,
) -> DataFrame:
    """Return the top employees by session count."""
    tables = read_tables(
        spark, data_dir, ["sessions", "employees"], start_date, end_date
    )
    return people.sessions_per_user(*tables, top_n)


def user_details_report(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Return the top 15 users by usage, formatted for display with emails omitted."""
    tables = read_tables(
        spark, data_dir, ["api_requests", "employees"], start_date, end_date
    )
    return people.user_details_report(*tables)


def user_activity_profile(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Build an activity profile for every employee, including inactive ones."""
    table_names = [
        "employees",
        "sessions",
        "user_prompts",
        "api_requests",
        "tool_results",
        "api_errors",
    ]
    tables = read_tables(spark, data_dir, table_names, start_date, end_date)
    return people.user_activity_profile(*tables)


def usage_cube(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Usage for every combination of practice, level, location and model."""
    tables = read_tables(
        spark, data_dir, ["api_requests", "employees"], start_date, end_date
    )
    return people.usage_cube(*tables)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, 7-day and 30-day active user counts."""
    return engagement.rolling_active_users(
        *read_tables(spark, data_dir, ["api_requests"])
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user retention by weekly cohort."""
    return engagement.weekly_retention(*read_tables(spark, data_dir, ["api_requests"]))


def resolve_user_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user IDs that are linked by shared emails."""
    tables = read_tables(spark, data_dir, ["sessions", "api_requests"])
    return engagement.resolve_user_identities(*tables)


def segment_users(
    spark: SparkSession,
    data_dir: str,
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> DataFrame:
    """Group users into five segments with similar usage."""
    tables = read_tables(
        spark, data_dir, ["api_requests", "tool_results"], start_date, end_date
    )
    return engagement.segment_users(*tables)
