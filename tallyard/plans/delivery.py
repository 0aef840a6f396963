"""Named queries that check a raw delivery before loading: parsing, validation and constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, create_map, lit, size

from tallyard.feed import constraints, decoding, extraction, sessions, validation
from tallyard.feed.decoding import (
    ALL_PART_SCHEMAS,
    BODY_ONLY,
    FACT_PART_SCHEMAS,
    SESSION_PART_SCHEMAS,
    PartSchemas,
)
from tallyard.feed.roster import parse_roster
from tallyard.operators.joins import union_all
from tallyard.plans.dataset import Dataset
from tallyard.sources.scratch import materialize
from tallyard.tables import FACT_TABLES, SESSIONS


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoding.decode_entries(Dataset(spark, data_dir).log_lines(), BODY_ONLY)


def _read_events(
    spark: SparkSession, data_dir: str, parts: PartSchemas = FACT_PART_SCHEMAS
) -> DataFrame:
    return decoding.decode_events(Dataset(spark, data_dir).log_lines(), parts)


def _facts(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    events_df = decoding.route_events(Dataset(spark, data_dir).log_lines(), table)
    return extraction.extract_facts(events_df, table)


def read_log_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each non-blank log line is a batch and, if so, its type, date and size."""
    return decoding.describe_batches(Dataset(spark, data_dir).log_lines())


def explode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per decoded event, with its source position, body and sender."""
    return _read_events(spark, data_dir, ALL_PART_SCHEMAS).select(
        "line_id",
        "entry_pos",
        "entry_id",
        "entry_ms",
        "body",
        *map(extraction.typed_column, ("session_id", "email", "service_version")),
        size(coalesce("attributes", create_map())).alias("attribute_count"),
    )


def parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed line, entry and message, with its source position and raw text."""
    return decoding.parse_errors(_read_entries(spark, data_dir))


def parse_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count batches, events and parse failures."""
    return decoding.parse_stats(_read_entries(spark, data_dir))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type before validation, with each type's target fact table."""
    return decoding.event_type_counts(_read_events(spark, data_dir, BODY_ONLY))


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's raw timestamp string and parsed UTC timestamp."""
    return extraction.extract_event_times(_read_events(spark, data_dir))


def extract_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract API requests as typed, unvalidated rows with tokens, cost and latency."""
    return _facts(spark, data_dir, "api_requests")


def extract_tool_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract tool permission decisions as typed, unvalidated rows."""
    return _facts(spark, data_dir, "tool_decisions")


def extract_tool_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract tool results as typed, unvalidated rows with outcome, duration and size."""
    return _facts(spark, data_dir, "tool_results")


def extract_user_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract prompts as typed, unvalidated rows with the prompt length but not its text."""
    return _facts(spark, data_dir, "user_prompts")


def extract_api_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract API errors as typed, unvalidated rows with message, status and attempt."""
    return _facts(spark, data_dir, "api_errors")


def extract_session_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract session, user and client attributes from every event, including invalid ones."""
    return extraction.extract_session_info(
        _read_events(spark, data_dir, SESSION_PART_SCHEMAS)
    )


def build_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid events into sessions with client details, time range and event count."""
    events_df = _read_events(spark, data_dir, SESSION_PART_SCHEMAS)
    return sessions.build_sessions_from_valid_events(events_df).select(
        *SESSIONS.columns
    )


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's validity flag and error codes."""
    validated_df = validation.with_errors(_read_events(spark, data_dir))
    return validated_df.select("line_id", "entry_pos", "is_valid", "errors")


def event_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warning per suspicious timestamp, negative count or unexpected category."""
    return validation.list_warnings(_read_events(spark, data_dir))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize valid and invalid event counts, warnings and the validity rate in one row."""
    validated_df = validation.with_errors(
        validation.with_warnings(_read_events(spark, data_dir))
    )
    return validation.validation_summary(validated_df)


def errors_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors by code, most frequent first."""
    return validation.errors_by_type(
        validation.with_errors(_read_events(spark, data_dir))
    )


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the required columns of valid events and five-field roster records."""
    dataset = Dataset(spark, data_dir)
    required_cols = {name for spec in FACT_TABLES.values() for name in spec.required}
    typed_cols = map(extraction.typed_column, sorted(required_cols))
    valid_df = validation.filter_valid_events(_read_events(spark, data_dir))
    events_df = materialize(valid_df.select("entry_id", "target_table", *typed_cols))
    table_filters = {table: col("target_table") == table for table in FACT_TABLES}
    roster_df = parse_roster(dataset.roster_lines())
    return union_all(
        [
            constraints.count_nulls(roster_df, {"employees": col("has_five_fields")}),
            constraints.count_nulls(
                sessions.build_sessions(events_df), {"sessions": lit(True)}
            ),
            constraints.count_nulls(events_df, table_filters),
        ]
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails and session IDs that would be duplicated if the delivery were appended as is."""
    dataset = Dataset(spark, data_dir)
    incoming_df = sessions.build_sessions_from_valid_events(
        _read_events(spark, data_dir)
    )
    return constraints.find_duplicate_keys(
        {
            "employees": parse_roster(dataset.roster_lines()).where("is_complete"),
            "sessions": union_all([dataset.read("sessions"), incoming_df]),
        }
    )
