"""API error reports: error counts, error rates and session recovery times."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    try_divide,
    unix_micros,
)

from tallyard.functions.dates import SECONDS_PER_HOUR, period_start, utc_date
from tallyard.operators.joins import join_lookup, union_all
from tallyard.operators.nulls import zero_for_null
from tallyard.operators.percentiles import exact_percentiles
from tallyard.operators.running import running_totals
from tallyard.reports.measures import measure
from tallyard.sources.scratch import materialize


def error_rate() -> Column:
    """Return errors per successful request, or null when there are no requests."""
    return try_divide("error_count", "request_count")


def error_summary(errors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count errors and affected sessions by status code and message, most frequent first."""
    return (
        errors.groupBy(*by, "status_code", "error_message")
        .agg(
            count("*").alias("error_count"),
            count_distinct("session_id").alias("affected_sessions"),
        )
        .orderBy(
            *by,
            desc("error_count"),
            asc_nulls_last("status_code"),
            asc_nulls_last("error_message"),
        )
    )


def _error_rate_by(
    requests: DataFrame, errors: DataFrame, time: Column, *by: str
) -> DataFrame:
    """Compute the error rate per time bucket, aggregating a union to avoid an outer join."""
    calls = union_all(
        [
            requests.select(*by, "timestamp", measure(requests, "request_count")),
            errors.selectExpr(*by, "timestamp", "0 AS request_count", "true AS failed"),
        ]
    )
    counts = calls.groupBy(*by, time).agg(
        F.sum("request_count").alias("request_count"),
        count("failed").alias("error_count"),
    )
    return counts.withColumn("error_rate", error_rate())


def error_rate_by_day(
    requests: DataFrame, errors: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return errors per successful request for each date with requests. The rate may exceed 1."""
    daily_rates = _error_rate_by(
        requests, errors, utc_date("timestamp").alias("date"), *by
    )
    return daily_rates.where(col("request_count") > 0).orderBy(*by, "date")


def error_rate_by_hour(requests: DataFrame, errors: DataFrame) -> DataFrame:
    """Return hourly errors per successful request. Hours with only errors have a null rate."""
    hour_start = period_start("timestamp", SECONDS_PER_HOUR).alias("hour_start")
    return _error_rate_by(requests, errors, hour_start)


def error_rate_by_type(requests: DataFrame, errors: DataFrame) -> DataFrame:
    """Return the error rate by model and status code, relative to the model's request count."""
    error_counts = errors.groupBy("model", "status_code").agg(
        count("*").alias("error_count"),
        count_if(col("attempt") > 1).alias("retry_errors"),
    )
    request_counts = requests.groupBy("model").agg(count("*").alias("request_count"))
    joined = zero_for_null(
        error_counts.join(request_counts, "model", "left"), "request_count"
    )
    return joined.withColumn("error_rate", error_rate())


def error_recovery(requests: DataFrame, errors: DataFrame) -> DataFrame:
    """Return the recovered error count and time to recovery for each status code.

    An error is recovered if a successful request follows it in the same session. A running minimum
    in reverse time order finds the next success. Error timestamps are shifted forward by one
    microsecond so that only strictly later successes match.
    """
    micros = unix_micros("timestamp")
    error_sessions = errors.where(col("session_id") != "").selectExpr(
        "session_id AS troubled"
    )
    successes = (
        join_lookup(
            requests, "session_id", materialize(error_sessions.distinct()), "troubled"
        )
        .where(col("troubled").isNotNull())
        .select("session_id", (-micros).alias("clock"), micros.alias("answered_at"))
    )
    failures = errors.select(
        "session_id",
        (-micros - 1).alias("clock"),
        "status_code",
        lit(1).alias("errors"),
    )
    timeline = running_totals(
        union_all([successes, failures]),
        "clock",
        {"answered_at": F.min},
        by=["session_id"],
        summed=["errors"],
    )

    failed_at = -col("clock") - 1
    seconds = ((col("answered_at") - failed_at) / 1e6).alias("seconds")
    wait_times = materialize(
        timeline.where("errors > 0").select("status_code", "errors", seconds)
    )
    by_status = exact_percentiles(
        wait_times,
        col("seconds"),
        [50],
        by=["status_code"],
        weight="errors",
        error_count=(F.sum, "errors"),
        total_seconds=(F.sum, col("seconds") * col("errors")),
    )
    return by_status.selectExpr(
        "status_code",
        "error_count",
        "value_count AS recovered_count",
        "try_divide(total_seconds, value_count) AS avg_wait_seconds",
        "p50 AS median_wait_seconds",
    )
