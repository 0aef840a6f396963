"""Aggregate events into sessions, and merge sessions from different deliveries.

A single event, a delivery's partial session and a stored session all have the same schema,
so one aggregation combines any mix of them. Map-side partial aggregation reduces even a skewed
session with a third of all events to one row per task before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from tallyard.feed.extraction import extract_session_info
from tallyard.feed.validation import filter_valid_events
from tallyard.tables import SESSION_DETAIL_COLUMNS


def _nulls_last(name: str) -> tuple[Column, Column]:
    return isnull(name).alias(f"no_{name}"), col(name)


def combine_sessions(
    partial_sessions: DataFrame, tie_break: str, *extra_aggs: Column
) -> DataFrame:
    """Merge partial sessions into one row per session.

    All available detail columns come from the row with the earliest start, with ties broken by
    the lowest ``tie_break``. Nulls sort last in both. ``extra_aggs`` are additional aggregates.
    """
    detail_columns = [
        name for name in SESSION_DETAIL_COLUMNS if name in partial_sessions.columns
    ]
    earliest = F.min(
        struct(*_nulls_last("started_at"), *_nulls_last(tie_break), *detail_columns)
    )
    combined_df = partial_sessions.groupBy("session_id").agg(
        earliest.alias("first"),
        F.max("ended_at").alias("ended_at"),
        coalesce(F.sum("event_count"), lit(0)).alias("event_count"),
        *extra_aggs,
    )
    earliest_fields = [
        f"first.{name}" for name in (*detail_columns, "started_at", tie_break)
    ]
    return combined_df.select("*", *earliest_fields).drop("first")


def build_sessions(session_info: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate typed events into one row per non-empty session id, with no inactivity timeout.

    ``first_entry_id`` records the event that the details came from, so that a later delivery
    can break timestamp ties exactly as a single pass over all events would.
    """
    partial_sessions = session_info.where(col("session_id") != "").withColumns(
        {
            "started_at": col("timestamp"),
            "ended_at": col("timestamp"),
            "event_count": lit(1),
            "first_entry_id": col("entry_id"),
        }
    )
    return combine_sessions(partial_sessions, "first_entry_id", *extra_aggs)


def build_sessions_from_valid_events(events: DataFrame) -> DataFrame:
    """Build sessions from the decoded events, of any type, that pass validation."""
    return build_sessions(extract_session_info(filter_valid_events(events)))
