"""Session duration, cost and concurrency reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tallyard.functions.dates import utc_day_start, minutes_between, utc_date
from tallyard.operators.joins import union_all
from tallyard.operators.nulls import zero_for_null
from tallyard.operators.percentiles import exact_percentiles
from tallyard.operators.running import running_totals
from tallyard.operators.series import build_date_spine
from tallyard.reports.measures import measure

_REQUEST_MEASURES = ("request_count", "total_tokens", "total_cost")


def _request_measures(requests: DataFrame) -> list[Column]:
    return [measure(requests, name) for name in _REQUEST_MEASURES]


def _duration_minutes() -> Column:
    return minutes_between("started_at", "ended_at")


def _summarize_sessions(
    sessions: DataFrame, condition: Column, median_of: str
) -> DataFrame:
    """Summarize sessions matching ``condition`` in one row. ``p50`` is the ``median_of`` median."""
    session_sizes = sessions.select(
        when(condition, _duration_minutes()).alias("minutes"),
        when(condition, col("event_count")).alias("events"),
    )
    totals = exact_percentiles(
        session_sizes,
        col(median_of),
        [50],
        all_sessions=(F.sum, lit(1)),
        counted_sessions=(F.sum, isnotnull("minutes").cast("int")),
        sessions_with_events=(F.sum, isnotnull("events").cast("int")),
        total_events=(F.sum, "events"),
        total_minutes=(F.sum, "minutes"),
        max_duration_minutes=(F.max, "minutes"),
    )
    averages = {
        "avg_events_per_session": try_divide("total_events", "sessions_with_events"),
        "avg_duration_minutes": try_divide("total_minutes", "counted_sessions"),
    }
    return zero_for_null(totals.withColumns(averages))


def session_statistics(sessions: DataFrame) -> DataFrame:
    """Return duration and event stats for sessions with both timestamps, even if zero-length."""
    return _summarize_sessions(
        sessions, _duration_minutes().isNotNull(), median_of="events"
    ).selectExpr(
        "counted_sessions AS total_sessions",
        "avg_events_per_session",
        "avg_duration_minutes",
        "max_duration_minutes",
        "p50 AS median_events",
    )


def session_metrics(sessions: DataFrame) -> DataFrame:
    """Count all sessions and compute duration and event stats for those with positive duration."""
    return _summarize_sessions(
        sessions, _duration_minutes() > 0, median_of="minutes"
    ).selectExpr(
        "all_sessions AS total_sessions",
        "avg_events_per_session",
        "avg_duration_minutes",
        "p50 AS median_duration_minutes",
    )


def session_cost_breakdown(
    sessions: DataFrame,
    prompts: DataFrame,
    requests: DataFrame,
    decisions: DataFrame,
    results: DataFrame,
    errors: DataFrame,
) -> DataFrame:
    """Return cost and event counts for each session in ``sessions``.

    The five fact tables are unioned and aggregated per session first, so only one join is needed.
    """
    events = union_all(
        [
            prompts.selectExpr("session_id", "1 AS prompt_count"),
            requests.select("session_id", *_request_measures(requests)),
            decisions.where("decision = 'reject'").selectExpr(
                "session_id", "1 AS tool_rejects"
            ),
            results.selectExpr(
                "session_id",
                "1 AS tool_executions",
                "int(NOT success) AS tool_failures",
            ),
            errors.selectExpr("session_id", "1 AS error_count"),
        ]
    )
    measures = events.columns[1:]
    totals = events.groupBy("session_id").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    session_attrs = sessions.select(
        "session_id", "user_id", _duration_minutes().alias("duration_minutes")
    )
    return zero_for_null(session_attrs.join(totals, "session_id", "left"), *measures)


def prompt_turn_costs(
    prompts: DataFrame, requests: DataFrame, results: DataFrame
) -> DataFrame:
    """Attribute requests, cost and tool runs to the latest prompt at or before them.

    Prompts with the same session and timestamp count as one turn. Events before a session's
    first prompt are excluded.
    """
    epoch_micros = unix_micros("timestamp").alias("clock")
    turns = prompts.groupBy("session_id", epoch_micros).agg(
        F.max("timestamp").alias("turn_start"),
        lit(1).alias("turn_number"),
        F.max("prompt_length").alias("prompt_length"),
    )
    events = union_all(
        [
            turns,
            requests.select("session_id", epoch_micros, *_request_measures(requests)),
            results.select("session_id", epoch_micros, lit(1).alias("tool_executions")),
        ]
    )
    measures = (*_REQUEST_MEASURES, "tool_executions")
    attributed_events = running_totals(
        events.where(col("session_id") != ""),
        "clock",
        {"turn_start": F.max, "turn_number": F.sum},
        by=["session_id"],
        summed=["prompt_length", *measures],
    )
    totals = (
        attributed_events.where(col("turn_start").isNotNull())
        .groupBy("session_id", "turn_start", "turn_number")
        .agg(
            F.max("prompt_length").cast("int").alias("prompt_length"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )
    return zero_for_null(totals, *measures)


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Return the peak number of concurrent sessions per date and when it was first reached.

    Uses a sweep line: each session emits +1 at its start and -1 a microsecond after its end, since
    both bounds are inclusive. A zero delta at each midnight captures sessions that are still open.
    """
    valid_sessions = sessions.where(col("ended_at") >= col("started_at"))
    time_bounds = valid_sessions.agg(
        F.min("started_at").alias("first"), F.max("ended_at").alias("last")
    )
    deltas = union_all(
        [
            valid_sessions.selectExpr(
                "unix_micros(started_at) AS clock", "1 AS open", "1 AS started"
            ),
            valid_sessions.selectExpr(
                "unix_micros(ended_at) + 1 AS clock", "-1 AS open", "0 AS started"
            ),
            build_date_spine(time_bounds, utc_date("first"), utc_date("last")).select(
                unix_micros(utc_day_start("date")).alias("clock"),
                lit(0).alias("open"),
                lit(0).alias("started"),
            ),
        ]
    )
    concurrency = running_totals(deltas, "clock", {"open": F.sum}, summed=["started"])
    event_time = timestamp_micros("clock")
    first_peak = F.min(struct(-col("open"), event_time.alias("instant")))
    return (
        concurrency.where(col("open") > 0)
        .groupBy(utc_date(event_time).alias("date"))
        .agg(
            F.sum("started").alias("sessions_started"),
            F.max("open").alias("peak_sessions"),
            first_peak["instant"].alias("peak_at"),
        )
    )
