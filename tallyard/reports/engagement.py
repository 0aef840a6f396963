"""User engagement reports: active users, retention, identity resolution and segmentation."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    least,
    lit,
    log1p,
    nullif,
    struct,
    translate,
    trim,
    when,
    xxhash64,
)

from tallyard.functions.dates import utc_date, week_start
from tallyard.operators.components import connected_components
from tallyard.operators.joins import union_all, with_group_totals
from tallyard.operators.kmeans import refine_clusters, standardize
from tallyard.operators.nulls import zero_for_null
from tallyard.operators.ranking import with_position
from tallyard.operators.series import build_date_spine, cumulative_sum
from tallyard.reports.measures import aggregate_usage
from tallyard.reports.usage import date_range, usage_by_user_day
from tallyard.sources.scratch import materialize

# Sketches of 2^14 registers take at most 16 KB and have a standard error of 0.8%.
_SKETCH_BITS = 14


def rolling_active_users(
    requests: DataFrame, windows: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return exact distinct user counts over trailing N-day windows for every date in the range.

    Each active date opens an interval that ends when the window expires or on the user's next
    active date. A user's intervals never overlap, so a cumulative sum of +1 per start and -1 per
    end gives the distinct count without exploding each interval into one row per date.
    """
    count_columns = [f"active_{days}d" for days in windows]
    user_days = requests.select(
        "user_id", utc_date("timestamp").alias("date")
    ).distinct()
    next_active_date = lead("date").over(Window.partitionBy("user_id").orderBy("date"))

    def build_delta(date: Column, changes: dict[str, int]) -> Column:
        counts = (lit(changes.get(name, 0)).alias(name) for name in count_columns)
        return struct(date.alias("date"), *counts)

    end_deltas = [
        build_delta(least(date_add("date", days), "next_visit"), {name: -1})
        for days, name in zip(windows, count_columns)
    ]
    deltas = user_days.withColumn("next_visit", next_active_date).select(
        inline(
            array(
                build_delta(col("date"), dict.fromkeys(count_columns, 1)), *end_deltas
            )
        )
    )
    date_spine = build_date_spine(
        date_range(requests), "min_date", "max_date"
    ).withColumn("shown", lit(True))
    return (
        union_all([deltas, date_spine])
        .groupBy("date")
        .agg(
            F.max("shown").alias("shown"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .withColumns({name: cumulative_sum(name, "date") for name in count_columns})
        .where("shown")
        .drop("shown")
        .orderBy("date")
    )


def weekly_retention(requests: DataFrame) -> DataFrame:
    """Return weekly retention for cohorts defined by each user's first active week."""
    user_weeks = requests.select(
        "user_id", week_start("timestamp").alias("week")
    ).distinct()
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", weeks_since)
        .agg(count("*").alias("active_users"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_size"),
            "active_users",
            (col("active_users") / cohort_size).alias("retention"),
        )
    )


def daily_activity_sketches(requests: DataFrame) -> DataFrame:
    """Return the request count and HyperLogLog sketches of users and sessions for each date.

    IDs are hashed first because the sketch ignores empty strings.
    """
    return requests.groupBy(utc_date("timestamp").alias("date")).agg(
        count("*").alias("request_count"),
        hll_sketch_agg(xxhash64("user_id"), _SKETCH_BITS).alias("users"),
        hll_sketch_agg(xxhash64("session_id"), _SKETCH_BITS).alias("sessions"),
    )


def approx_active_users(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate users and sessions per day, week, month and overall."""
    periods = "'day', date, 'week', trunc(date, 'week'), 'month', trunc(date, 'month'), 'all', NULL"
    return (
        sketches.selectExpr("*", f"stack(4, {periods}) AS (grain, period)")
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min("date")).alias("period_start"),
            F.sum("request_count").alias("request_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
            hll_sketch_estimate(hll_union_agg("sessions")).alias("approx_sessions"),
        )
        .drop("period")
    )


def resolve_user_identities(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Group user IDs that are linked by shared emails, directly or transitively.

    Emails are trimmed and ASCII-lowercased before matching. ``group_id`` is the group's minimum ID.
    Each ID is linked only to the minimum ID for each of its emails, so an email shared by many IDs
    adds one edge per ID rather than one per pair.
    """
    raw_pairs = union_all(df.select("user_id", "email") for df in (sessions, requests))
    email = translate(trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    pairs = raw_pairs.distinct().withColumn("email", nullif(email, lit(""))).distinct()
    linkable_id = when(col("email").isNotNull(), col("user_id"))
    edges = materialize(
        with_group_totals(
            pairs, by="email", spread_by="user_id", owner=(F.min, linkable_id)
        )
    )

    roots = connected_components(edges, "user_id", "owner").withColumnRenamed(
        "node", "user_id"
    )
    members = (
        edges.groupBy("user_id")
        .agg(count_if(col("owner") == col("user_id")).alias("emails_owned"))
        .join(roots, "user_id", "left")
        .withColumn("group_id", coalesce("root", "user_id"))
    )
    return with_group_totals(
        members,
        by="group_id",
        spread_by="user_id",
        id_count=(F.sum, lit(1)),
        email_count=(F.sum, "emails_owned"),
    ).select("user_id", "group_id", "id_count", "email_count")


def segment_users(
    requests: DataFrame, results: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Cluster users with k-means on request count, tokens, active days and tool executions.

    The counts are heavy-tailed, so they are log-transformed. Clusters are initialised as
    equal-sized buckets ordered by request count, so lower segment numbers tend to mean less usage.
    """
    measures = ["request_count", "total_tokens", "active_days", "tool_executions"]
    tool_counts = results.groupBy("user_id").agg(count("*").alias("tool_executions"))
    users = zero_for_null(
        aggregate_usage(usage_by_user_day(requests), "user_id", active_days=count("*"))
        .join(tool_counts, "user_id", "left")
        .select("user_id", *measures),
        "tool_executions",
    )
    log_features = {f"log_{name}": log1p(greatest(name, lit(0))) for name in measures}
    ranked = with_position(users, "request_count", "user_id")
    scaled = standardize(ranked.withColumns(log_features), list(log_features))
    initial_segment = expr(f"int({num_segments:d} * position div row_count)")
    segment = refine_clusters(scaled, list(log_features), initial_segment, num_segments)
    return scaled.select("user_id", *measures, segment.alias("segment"))
