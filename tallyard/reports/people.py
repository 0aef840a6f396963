"""Usage by employee, practice, level and location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    lit,
    nullif,
    struct,
    try_divide,
)

from tallyard.functions.dates import utc_date
from tallyard.functions.formatting import dollars, thousands
from tallyard.operators.joins import join_lookup, union_all
from tallyard.operators.nulls import zero_for_null
from tallyard.operators.ranking import top_n_per_group
from tallyard.reports.measures import (
    employee_labels,
    mean_per_request,
    measure,
    summed_measures,
    aggregate_usage,
    with_employees,
)

LEVELS = [f"L{number}" for number in range(1, 11)]

_EMPLOYEE_COLUMNS = ("full_name", "practice", "level")


def requests_with_employees(requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Enrich each request with employee attributes for detailed cost allocation."""
    request_details = requests.select(
        "session_id",
        "user_id",
        "email",
        "timestamp",
        "model",
        measure(requests, "total_tokens"),
        "cost_usd",
    )
    return join_lookup(
        request_details, "email", employee_labels(employees), "employee_email"
    )


def _usage_by_label(
    requests: DataFrame, employees: DataFrame, dimension: str, by: Sequence[str]
) -> DataFrame:
    """Aggregate usage by an employee attribute. ``user_count`` counts distinct request emails."""
    by_email = with_employees(aggregate_usage(requests, *by, "email"), employees)
    return aggregate_usage(by_email, *by, dimension, user_count=count("email"))


def tokens_by_practice(
    requests: DataFrame, employees: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return tokens, cost and token share per practice, ordered by tokens descending."""
    all_tokens = F.sum("total_tokens").over(Window.partitionBy(*by))
    return (
        _usage_by_label(requests, employees, "practice", by)
        .select(
            *by,
            "practice",
            "total_tokens",
            "total_cost",
            "request_count",
            mean_per_request("total_tokens", "avg_tokens_per_request"),
            try_divide("total_tokens", all_tokens).alias("token_share"),
        )
        .orderBy(*by, desc("total_tokens"), asc_nulls_last("practice"))
    )


def tokens_by_level(
    requests: DataFrame, employees: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return tokens, cost and user count per level, ordered L1 to L10 with other values last."""
    sort_key = nullif(array_position(lit(LEVELS), col("level")), lit(0))
    return (
        _usage_by_label(requests, employees, "level", by)
        .select(
            *by,
            "level",
            sort_key.cast("int").alias("sort_key"),
            "total_tokens",
            "total_cost",
            "request_count",
            "user_count",
        )
        .orderBy(*by, asc_nulls_last("sort_key"), asc_nulls_last("level"))
    )


def tokens_by_location(
    requests: DataFrame, employees: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return tokens, cost and user count per location, ordered by tokens descending."""
    return (
        _usage_by_label(requests, employees, "location", by)
        .select(
            *by, "location", "total_tokens", "total_cost", "request_count", "user_count"
        )
        .orderBy(*by, desc("total_tokens"), asc_nulls_last("location"))
    )


def _resolve_employee_emails(by_email: DataFrame, employees: DataFrame) -> DataFrame:
    """Join employee attributes and set unmatched emails to null so that they form one group."""
    enriched = with_employees(by_email, employees)
    return enriched.drop("email").withColumnRenamed("employee_email", "email")


def _rank_top_users(
    users: DataFrame, column: str, top_n: int, by: Sequence[str] = ()
) -> DataFrame:
    return top_n_per_group(users, top_n, desc(column), asc_nulls_last("email"), by=by)


def top_users_by_tokens(
    requests: DataFrame, employees: DataFrame, top_n: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top employees by token usage. Unmatched users are ranked as a single row."""
    by_session = _resolve_employee_emails(
        aggregate_usage(requests, *by, "email", "session_id"), employees
    )
    by_email = aggregate_usage(
        by_session, *by, "email", session_count=count_distinct("session_id")
    )
    attributes = ("email", *_EMPLOYEE_COLUMNS, "location")
    measures = ("total_tokens", "total_cost", "request_count", "session_count")
    users = with_employees(by_email, employees).select(*by, *attributes, *measures)
    return _rank_top_users(users, "total_tokens", top_n, by)


def top_users_by_cost(
    requests: DataFrame, employees: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top employees by total cost. Unmatched users are ranked as a single row."""
    users = aggregate_usage(
        _resolve_employee_emails(aggregate_usage(requests, "email"), employees),
        "email",
        *_EMPLOYEE_COLUMNS,
    )
    measures = ("total_cost", "total_tokens", "request_count")
    return _rank_top_users(
        users.select("email", *_EMPLOYEE_COLUMNS, *measures), "total_cost", top_n
    )


def sessions_per_user(
    sessions: DataFrame, employees: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the top employees by session count. Unmatched users are ranked as a single row."""
    by_email = sessions.groupBy("email").agg(
        count("*").alias("session_count"), F.sum("event_count").alias("total_events")
    )
    users = (
        _resolve_employee_emails(by_email, employees)
        .groupBy("email", *_EMPLOYEE_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in ("session_count", "total_events")))
    )
    return _rank_top_users(users, "session_count", top_n)


def user_details_report(
    requests: DataFrame, employees: DataFrame, top_n: int = 15
) -> DataFrame:
    """Return the top users by token usage, formatted for display with emails omitted."""
    return top_users_by_tokens(requests, employees, top_n).select(
        "place",
        col("full_name").alias("name"),
        "practice",
        "level",
        "location",
        thousands("total_tokens").alias("tokens"),
        dollars("total_cost").alias("cost"),
        col("request_count").alias("requests"),
        col("session_count").alias("sessions"),
    )


def user_activity_profile(
    employees: DataFrame,
    sessions: DataFrame,
    prompts: DataFrame,
    requests: DataFrame,
    results: DataFrame,
    errors: DataFrame,
) -> DataFrame:
    """Return one activity profile per employee, including employees with no activity."""
    count_sources = {
        "session_count": sessions,
        "prompt_count": prompts,
        "tool_executions": results,
        "error_count": errors,
        "active_days": requests.select("email", utc_date("timestamp")).distinct(),
    }
    by_model = aggregate_usage(
        requests, "email", "model", last_request_at=F.max("timestamp")
    )
    top_model = F.min(struct(-col("request_count"), "model"))["model"]
    usage = aggregate_usage(
        by_model, "email", last_request_at=F.max("last_request_at"), top_model=top_model
    )
    counts = (
        union_all(
            df.select("email", lit(1).alias(name)) for name, df in count_sources.items()
        )
        .groupBy("email")
        .agg(*(count(name).alias(name) for name in count_sources))
    )
    measures = (
        "session_count",
        "prompt_count",
        "request_count",
        "tool_executions",
        "error_count",
        "total_tokens",
        "total_cost",
        "active_days",
    )
    profiles = (
        employees.join(counts, "email", "left")
        .join(usage, "email", "left")
        .select("email", "practice", *measures, "last_request_at", "top_model")
    )
    return zero_for_null(profiles, *measures)


def usage_cube(requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Usage for every subset of practice, level, location and model.

    ``rolled_up`` has a bit (8, 4, 2, 1 in that order) for each dimension that a row sums over,
    which tells those nulls from a stranger's. The cube multiplies its input by 16, so it starts
    from one row per user and model rather than from the requests.
    """
    dimensions = ("practice", "level", "location", "model")
    by_user = with_employees(
        aggregate_usage(requests, "email", "user_id", "model"), employees
    )
    cube = by_user.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        count_distinct("user_id").alias("unique_users"),
        *summed_measures(by_user),
    )
    return cube.select(
        "rolled_up",
        *dimensions,
        "request_count",
        "total_tokens",
        "total_cost",
        "unique_users",
    )
