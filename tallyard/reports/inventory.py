"""Summaries for reconciling stored tables and exports with their sources and each other."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    timestamp_millis,
    when,
)

from tallyard.feed.decoding import decode_events, get_part_schemas
from tallyard.feed.extraction import has_attribute, typed_column
from tallyard.feed.format import attribute_key
from tallyard.functions.dates import utc_date
from tallyard.operators.joins import union_all


def rows_by_day(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, distinct session count and event time range per fact table and date."""
    events = union_all(
        df.select(lit(table).alias("table_name"), "session_id", "timestamp")
        for table, df in facts.items()
    )
    return events.groupBy("table_name", utc_date("timestamp").alias("event_date")).agg(
        count("*").alias("row_count"),
        count_distinct("session_id").alias("session_count"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )


def events_by_day(
    facts: Mapping[str, DataFrame], sessions: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Return the row count, source event count and latest event time per table and date.

    Sessions are grouped by start date. The quarantine has a null date and counts only records
    rejected from the log itself: events and unparseable text.
    """

    def project(
        table: str, df: DataFrame, first: str, last: str, count_sql: str
    ) -> DataFrame:
        times = (f"{first} AS first_at", f"{last} AS last_at")
        return df.selectExpr(
            f"'{table}' AS table_name", *times, f"bigint({count_sql}) AS events"
        )

    rejected = quarantine.where("stage != 'session'")
    projections = [
        *(
            project(table, df, "timestamp", "timestamp", "1")
            for table, df in facts.items()
        ),
        project("sessions", sessions, "started_at", "ended_at", "event_count"),
    ]
    totals = [
        count("*").alias("row_count"),
        coalesce(F.sum("events"), lit(0)).alias("event_count"),
    ]
    dated = union_all(projections).groupBy(
        "table_name", utc_date("first_at").alias("event_date")
    )
    undated = rejected.selectExpr(
        "bigint(stage IN ('validation', 'constraint')) AS events"
    )
    return union_all(
        [
            dated.agg(*totals, F.max("last_at").alias("last_at")),
            undated.agg(lit("quarantine").alias("table_name"), *totals),
        ]
    )


def entries_by_day(lines: DataFrame) -> DataFrame:
    """Return log entry, distinct session and email counts and the time range per body and date."""
    entries = decode_events(lines, get_part_schemas(["session_id", "email"])).select(
        "body",
        "entry_ms",
        typed_column("session_id"),
        has_attribute(attribute_key("email")).alias("has_email"),
    )
    event_date = utc_date(timestamp_millis("entry_ms")).alias("event_date")
    return entries.groupBy("body", event_date).agg(
        count("*").alias("entry_count"),
        count_distinct("session_id").alias("session_count"),
        count_if("has_email").alias("email_count"),
        F.min("entry_ms").alias("first_ms"),
        F.max("entry_ms").alias("last_ms"),
    )


def reconcile_sessions(
    sessions: DataFrame, facts: Mapping[str, DataFrame]
) -> DataFrame:
    """Return mismatches between the sessions table and the fact tables, labelled by ``problem``.

    A session is flagged if it is missing, has fact rows outside its time range, or has fewer events
    than fact rows. A higher event count is valid, since not every event produces a fact row.
    """
    fact_stats = (
        union_all(df.select("session_id", "timestamp") for df in facts.values())
        .where(col("session_id") != "")
        .groupBy("session_id")
        .agg(
            count("*").alias("fact_rows"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
    )
    in_range = (col("started_at") <= col("first_at")) & (
        col("last_at") <= col("ended_at")
    )
    problem = (
        when(col("user_id").isNull(), "missing_session")
        .when(~in_range.eqNullSafe(True), "facts_outside_span")
        .when(coalesce("event_count", lit(0)) < col("fact_rows"), "too_few_events")
    )
    return (
        fact_stats.join(sessions, "session_id", "left")
        .select(
            *fact_stats.columns,
            "event_count",
            "started_at",
            "ended_at",
            problem.alias("problem"),
        )
        .where(col("problem").isNotNull())
    )
