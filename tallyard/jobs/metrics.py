"""Compute a delivery's data quality metrics as rows of the ``load_metrics`` table.

The sections are ``parse``, ``validation``, ``error`` (per code), ``event_type`` (per body),
``rejected`` and ``from_invalid`` (per table), and ``integrity``.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from tallyard.feed.constraints import orphan_sessions
from tallyard.feed.decoding import is_batch_start

logger = logging.getLogger(__name__)

# Counter increments for a group of `n` records, as (section, name, value).
_LOG_COUNTERS = """
    concat(
        array(
            ('parse', 'batches_parsed', if(opens_batch, n, 0)),
            ('parse', 'events_parsed', if(is_event, n, 0)),
            ('parse', 'parse_errors', if(failure IS NOT NULL, n, 0)),
            ('validation', 'valid_records', if(is_event AND is_valid, n, 0)),
            ('validation', 'invalid_records', if(is_event AND NOT is_valid, n, 0)),
            ('validation', 'warnings_count', if(is_event, warnings, 0)),
            ('event_type', if(is_event, coalesce(body, ''), NULL), bigint(n)),
            ('rejected', string(target_table), if(stage IS NOT NULL, n, 0)),
            ('from_invalid', string(target_table), if(stage IS NULL AND NOT is_valid, n, 0))
        ),
        transform(errors, code -> ('error', if(is_event, code, NULL), bigint(n)))
    )
"""


def compute_log_metrics(records: DataFrame) -> DataFrame:
    """Compute all counters from grouped counts, in a single pass over validated log records."""
    group_keys = (
        "is_event",
        "failure",
        "body",
        "target_table",
        "is_valid",
        "errors",
        "stage",
    )
    counts_df = records.groupBy(is_batch_start().alias("opens_batch"), *group_keys).agg(
        count("*").alias("n"), F.sum(size("warnings")).alias("warnings")
    )
    return (
        counts_df.selectExpr(f"inline({_LOG_COUNTERS}) AS (section, name, value)")
        .where(col("name").isNotNull())
        .groupBy("section", "name")
        .agg(F.sum("value").alias("value"))
    )


def _aggregate_counters(
    df: DataFrame, name: str, **aggregate_by_section: str
) -> DataFrame:
    counters = ", ".join(
        f"'{section}', '{name}', {aggregate}"
        for section, aggregate in aggregate_by_section.items()
    )
    stack_expr = (
        f"stack({len(aggregate_by_section)}, {counters}) AS (section, name, value)"
    )
    return df.selectExpr(stack_expr)


def compute_session_metrics(sessions: DataFrame) -> DataFrame:
    """Count a delivery's rejected sessions and its accepted sessions with invalid events."""
    return _aggregate_counters(
        sessions,
        "sessions",
        rejected="count_if(user_id IS NULL)",
        from_invalid="count_if(user_id IS NOT NULL AND has_invalid_event)",
    )


def compute_roster_metrics(validated_df: DataFrame) -> DataFrame:
    """Count the roster records that were not loaded, including duplicates of loaded records."""
    rejected_expr = "count(*) - count(DISTINCT if(reason IS NULL, email, NULL))"
    return _aggregate_counters(validated_df, "employees", rejected=rejected_expr)


def compute_integrity_metrics(sessions: DataFrame, employees: DataFrame) -> DataFrame:
    """Count the sessions whose email is not in the employee directory."""
    return _aggregate_counters(
        orphan_sessions(sessions, employees), "orphan_sessions", integrity="count(*)"
    )


def report_metrics(metrics: DataFrame) -> None:
    """Log the metrics, excluding event types because their cardinality is unbounded."""
    if logger.isEnabledFor(logging.INFO):
        for row in sorted(metrics.where(col("section") != "event_type").collect()):
            logger.info("%s %s: %d", row.section, row.name, row.value)
