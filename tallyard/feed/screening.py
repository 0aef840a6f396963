"""Validate and route every record of a delivery in a single pass over the raw text.

Parsing JSON is by far the most expensive step of a load, and a load has many outputs. So
:func:`validate_lines` parses the text into compact typed records once, and every output is a cheap
selection from those records. Raw text is retained only for quarantined records.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    expr,
    isnull,
    lit,
    size,
    struct,
    to_json,
    when,
)

from tallyard.feed.decoding import SESSION_PART_SCHEMAS, decode_entries
from tallyard.feed.extraction import build_typed_columns
from tallyard.feed.format import DEFAULT_NAMESPACE
from tallyard.feed.sessions import build_sessions
from tallyard.feed.validation import (
    collect_matching_codes,
    build_required_conditions,
    with_errors,
    with_warnings,
)
from tallyard.operators.evaluation import with_pushdown_barrier
from tallyard.sources.lines import with_line_numbers
from tallyard.tables import FACT_TABLES, QUARANTINE, SESSIONS

# Partitioning records by this column lets each table read only its own partition.
DESTINATION_PARTITION_COLUMNS = ("destination",)

_DESTINATION = "if(stage IS NULL, coalesce(target_table, 'nowhere'), 'quarantine')"


@cache
def _constraint_violations() -> Column:
    """Return sorted ``null_<column>`` codes for the fact table's violated NOT NULL constraints."""
    required = build_required_conditions(
        {table: spec.required for table, spec in FACT_TABLES.items()}
    )
    return collect_matching_codes(
        {f"null_{name}": isnull(name) & required[name] for name in required}
    )


def validate_entries(entries: DataFrame, keep_invalid: bool = False) -> DataFrame:
    """Add typed columns, validation results and a destination to decoded entries.

    ``stage`` is null for an accepted record. Otherwise it is the step that quarantined the record
    (``line``, ``entry``, ``message``, ``validation`` or ``constraint``) and ``reasons`` lists the
    error codes. ``destination`` is the table that the record is routed to, or ``nowhere``. With
    ``keep_invalid``, validation errors are reported but do not quarantine the record.
    """
    typed_df = with_errors(
        with_warnings(entries.select("*", *build_typed_columns(entries)))
    )
    failure = col("failure")
    violations = col("broken")
    is_rejected = lit(False) if keep_invalid else col("is_event") & ~col("is_valid")
    stage = (
        when(failure.isNotNull(), failure)
        .when(is_rejected, "validation")
        .when(size(violations) > 0, "constraint")
    )
    reasons = (
        when(failure.isNotNull(), array(concat(lit("malformed_"), failure)))
        .when(is_rejected, col("errors"))
        .otherwise(violations)
    )
    return (
        with_pushdown_barrier(typed_df, broken=_constraint_violations())
        .withColumns({"stage": stage, "reasons": reasons})
        .withColumn("destination", expr(_DESTINATION))
        .drop("broken")
    )


def validate_lines(
    lines: DataFrame, keep_invalid: bool = False, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Decode and validate log lines, keeping only the data that a load needs."""
    records = validate_entries(
        decode_entries(lines, SESSION_PART_SCHEMAS, namespace), keep_invalid
    )
    raw_text = when(col("stage").isNotNull(), col("raw_text"))
    intermediate_columns = (
        "entry_ms",
        "has_body",
        "null_attributes",
        *SESSION_PART_SCHEMAS,
    )
    return records.withColumn("raw_text", raw_text).drop(*intermediate_columns)


def get_fact_rows(records: DataFrame, table: str) -> DataFrame:
    """Return the accepted rows for one fact table."""
    return records.where(col("destination") == table).select(
        *FACT_TABLES[table].columns
    )


def get_quarantined_rows(records: DataFrame) -> DataFrame:
    """Return the quarantined rows of materialized records, with location, reasons and raw text."""
    quarantined_df = records.where(col("destination") == "quarantine")
    return with_line_numbers(quarantined_df, records).select(*QUARANTINE.columns)


def build_delivery_sessions(records: DataFrame) -> DataFrame:
    """Build sessions from the events, of any type, that validation did not reject.

    An event that violates a constraint of its fact table still counts toward its session.
    """
    accepted_df = records.where(
        col("is_event") & ~col("stage").eqNullSafe("validation")
    )
    return build_sessions(
        accepted_df, bool_or(~col("is_valid")).alias("has_invalid_event")
    )


def get_valid_sessions(sessions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return sessions that have a user, with the sessions table's columns and ``extra_columns``."""
    return sessions.where(col("user_id").isNotNull()).select(
        *SESSIONS.columns, *extra_columns
    )


def get_quarantined_sessions(sessions: DataFrame) -> DataFrame:
    """Return sessions without a user as quarantine rows, with each session serialized as JSON."""
    return sessions.where(col("user_id").isNull()).select(
        col("first_entry_id").alias("entry_id"),
        lit("session").alias("stage"),
        lit(["null_user_id"]).alias("reasons"),
        to_json(struct(*SESSIONS.columns), {"timeZone": "UTC"}).alias("raw_text"),
    )
