"""Turn the text attributes of decoded events into typed columns."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, when

from tallyard.feed.format import (
    COLUMN_TYPES,
    RESOURCE_KEYS,
    DEFAULT_VALUES,
    attribute_key,
)
from tallyard.functions.dates import is_standard_timestamp, parse_timestamp
from tallyard.functions.values import parse_finite, parse_flag, parse_int
from tallyard.tables import FACT_TABLES, SESSION_DETAIL_COLUMNS

_PARSERS = {
    "string": lambda text: text,
    "int": parse_int,
    "double": parse_finite,
    "boolean": parse_flag,
    "timestamp": parse_timestamp,
}


@cache
def attribute(key: str) -> Column:
    """Return an event attribute as a string, or null if it is missing or explicitly null."""
    return col("attributes")[key]


@cache
def has_attribute(key: str) -> Column:
    """Return whether an event has an attribute, even if its value is null."""
    return attribute(key).isNotNull() | array_contains("null_attributes", key)


@cache
def typed_column(name: str) -> Column:
    """Extract a typed fact or session column from an event's attributes or resource."""
    if name in RESOURCE_KEYS:
        return col("resource")[RESOURCE_KEYS[name]].alias(name)
    key = attribute_key(name)
    value = _PARSERS[COLUMN_TYPES[name]](attribute(key))
    if name in DEFAULT_VALUES:
        value = when(has_attribute(key), value).otherwise(DEFAULT_VALUES[name])
    return value.alias(name)


def build_typed_columns(
    events_df: DataFrame, names: Iterable[str] = COLUMN_TYPES
) -> list[Column]:
    """Build typed columns, skipping resource columns if ``resource`` was not decoded."""
    has_resource = "resource" in events_df.columns
    return [
        typed_column(name)
        for name in names
        if has_resource or name not in RESOURCE_KEYS
    ]


def extract_facts(events_df: DataFrame, table: str) -> DataFrame:
    """Select the events routed to a fact table and project them to that table's schema."""
    routed_df = events_df.where(col("target_table") == table)
    return routed_df.select(*build_typed_columns(events_df, FACT_TABLES[table].columns))


def extract_session_info(events_df: DataFrame) -> DataFrame:
    """Extract the session ID, user, client details and timestamp from each event."""
    columns = build_typed_columns(
        events_df, ("session_id", *SESSION_DETAIL_COLUMNS, "timestamp")
    )
    return events_df.select("line_id", "entry_pos", "entry_id", *columns)


def extract_event_times(events_df: DataFrame) -> DataFrame:
    """Return each event's raw and parsed timestamp, and whether it uses the standard format."""
    raw_time = attribute(attribute_key("timestamp"))
    return events_df.select(
        "line_id",
        "entry_pos",
        raw_time.alias("raw_time"),
        parse_timestamp(raw_time).alias("event_time"),
        is_standard_timestamp(raw_time).alias("is_standard"),
    )
