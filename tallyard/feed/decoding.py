"""Decode log lines into batches, and batches into events.

A line is a JSON batch, a batch holds entries, and an entry's message is JSON again: one event.
Clean text is parsed once at each of the two levels. Only text that this typed parse stumbles
over gets a second, slower look, which tells a bad entry from its good neighbours.

Input frames have ``line_id``, ``file_name`` and ``line``, and may be streams. Nothing shuffles.
"""

from collections.abc import Collection, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    desc,
    json_object_keys,
    lit,
    map_filter,
    map_keys,
    posexplode_outer,
    schema_of_variant,
    try_make_timestamp_ntz,
    when,
    zip_with,
)

from tallyard.feed.format import (
    COLUMN_TYPES,
    DEFAULT_NAMESPACE,
    EVENT_TYPES,
    RESOURCE_KEYS,
    attribute_key,
    event_body,
)
from tallyard.functions.binding import let
from tallyard.functions.json_text import (
    is_flawless,
    is_object,
    may_close_array,
    may_contain_word,
    parse_object,
    get_parsed_value,
    preserve_number_literals,
)
from tallyard.operators.evaluation import with_pushdown_barrier
from tallyard.sources.lines import source_position_columns

_WHITESPACE = " \t\n\r\f\v"
_HEADER_FIELDS = "messageType string, year int, month int, day int"
_ENTRY_FIELDS = "id string, timestamp bigint, message string"
_BATCH_FIELDS = f"{_HEADER_FIELDS}, logEvents array<struct<{_ENTRY_FIELDS}>>"

# Which of an event's objects to decode, and into what type. A map holds every key. A struct holds
# only chosen keys, and is much cheaper to look into.
PartSchemas = Mapping[str, str]


def get_part_schemas(columns: Collection[str]) -> PartSchemas:
    """The least that has to be decoded to read the given fact or session columns."""
    keys = {
        "attributes": [
            attribute_key(name) for name in columns if name not in RESOURCE_KEYS
        ],
        "resource": [RESOURCE_KEYS[name] for name in columns if name in RESOURCE_KEYS],
    }
    fields = {part: ", ".join(f"`{key}` string" for key in keys[part]) for part in keys}
    return {part: f"struct<{ddl}>" for part, ddl in fields.items() if ddl}


ALL_PART_SCHEMAS = dict.fromkeys(
    ("attributes", "scope", "resource"), "map<string, string>"
)
SESSION_PART_SCHEMAS = get_part_schemas(COLUMN_TYPES)
FACT_PART_SCHEMAS = {"attributes": SESSION_PART_SCHEMAS["attributes"]}
BODY_ONLY = get_part_schemas(())


def _entry_or_null(text: Column, variant: Column) -> Column:
    """As text, an object looks the same as a string that spells one. The variant tells which."""
    is_string = schema_of_variant(variant).eqNullSafe("STRING")
    return when(~is_string, get_parsed_value(parse_object(text, _ENTRY_FIELDS)))


def _parse_batch_permissive(line: Column) -> Column:
    """Decode a line entry by entry, with null for non-objects. Null if it is no batch."""
    text = btrim(line, lit(_WHITESPACE))
    variants = get_parsed_value(parse_object(text, "logEvents array<variant>"))[
        "logEvents"
    ]

    def rebuilt(parsed: Column) -> Column:
        texts = get_parsed_value(parsed)["logEvents"]
        entries = zip_with(texts, coalesce(variants, array()), _entry_or_null)
        header = get_parsed_value(parse_object(text, _HEADER_FIELDS))
        batch = let(header, lambda fields: fields.withField("logEvents", entries))
        return when(is_flawless(parsed), batch)

    return let(parse_object(text, "logEvents array<string>"), rebuilt)


def _is_non_blank() -> Column:
    line = col("line")
    return line.startswith("{") | line.rlike(r"\S")


@cache
def _parse_batch() -> Column:
    """The decoded line, or null if it is no batch."""
    line = col("line")
    # Numbers that stand for an id or a message, or lie in an inline one, are read with the line.
    reads_numbers = line.rlike(r'"message"\s*+:\s*+[-{\d]') | line.rlike(
        r'"id"\s*+:\s*+[-\d]'
    )
    text = when(reads_numbers, preserve_number_literals(line)).otherwise(line)
    parsed = parse_object(text, _BATCH_FIELDS)
    return when(is_flawless(parsed), get_parsed_value(parsed)).otherwise(
        let(text, _parse_batch_permissive)
    )


def describe_batches(lines: DataFrame) -> DataFrame:
    """One row per non-blank line: whether it is a batch and, if so, its type, date and size."""
    batch = col("batch")
    zero = lit(0)
    day = try_make_timestamp_ntz(
        batch["year"], batch["month"], batch["day"], zero, zero, zero
    )
    entry_count = coalesce(array_size(batch["logEvents"]), zero)
    decoded = lines.where(_is_non_blank()).withColumn("batch", _parse_batch())
    return decoded.select(
        "line_id",
        batch.isNotNull().alias("is_batch"),
        batch["messageType"].alias("message_type"),
        when(batch["year"].between(1, 9999), day.cast("date")).alias("batch_date"),
        when(batch.isNotNull(), entry_count).alias("entry_count"),
    )


@cache
def _null_attribute_keys() -> Column:
    """The attribute keys that hold null. Few messages have the word, so few are parsed again."""
    message = col("message")
    attributes = get_parsed_value(
        parse_object(message, "attributes map<string, string>")
    )["attributes"]
    keys = map_keys(map_filter(attributes, lambda _, text: text.isNull()))
    return coalesce(when(message.rlike("null"), keys), array())


@cache
def _entry_columns(namespace: str) -> tuple[Column | str, ...]:
    message = col("message")
    bad_line = col("bad_line")
    is_event = col("is_event")
    failure = (
        when(bad_line.isNotNull(), "line")
        .when(col("bad_entry"), "entry")
        .when(~is_event & (message != ""), "message")
    )
    body = when(is_event, col("body"))
    has_body = body.isNotNull() | array_contains(json_object_keys(message), "body")
    routes = [
        when(body == event_body(table, namespace), table) for table in EVENT_TYPES
    ]
    return (
        "entry_pos",
        "entry_id",
        "entry_ms",
        "is_event",
        failure.alias("failure"),
        coalesce(bad_line, message).alias("raw_text"),
        (is_event & has_body).alias("has_body"),
        body.alias("body"),
        coalesce(*routes).alias("target_table"),
    )


def _explode_entries(lines: DataFrame) -> DataFrame:
    place = source_position_columns(lines)
    return (
        lines.withColumns({"batch": _parse_batch(), "is_filled": _is_non_blank()})
        .selectExpr(
            *place,
            "batch",
            "is_filled",
            "if(is_filled AND batch IS NULL, line, NULL) bad",
        )
        .select("*", posexplode_outer("batch.logEvents").alias("position", "entry"))
        .selectExpr(
            *place,
            "if(is_filled, coalesce(position, -1), NULL) AS entry_pos",
            "entry.id AS entry_id",
            "entry.timestamp AS entry_ms",
            "entry.message",
            "bad AS bad_line",
            "position IS NOT NULL AND entry IS NULL AS bad_entry",
        )
    )


def _decode_messages(
    entries: DataFrame, parts: PartSchemas, namespace: str
) -> DataFrame:
    message = col("message")
    fields = {"body": "string", **parts}
    schema = ", ".join(f"{name} {kind}" for name, kind in fields.items())
    parsed = parse_object(preserve_number_literals(message), schema)
    decoded = {name: get_parsed_value(parsed)[name] for name in fields}
    if "attributes" in parts:
        decoded["null_attributes"] = _null_attribute_keys()
    is_event = (is_flawless(parsed) & ~may_close_array(message)) | is_object(message)
    return with_pushdown_barrier(entries, is_event=is_event, **decoded).select(
        *source_position_columns(entries),
        *_entry_columns(namespace),
        *(name for name in decoded if name != "body"),
    )


def decode_entries(
    lines: DataFrame,
    parts: PartSchemas = ALL_PART_SCHEMAS,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """One row per log entry, plus one with ``entry_pos`` -1 for each line without entries.

    For a blank line it is null. Each row is an event (``is_event``), a failure (``failure`` is
    ``line``, ``entry`` or ``message``), or neither when there was nothing to decode.
    ``raw_text`` is the message, or the malformed line. ``target_table`` is the fact table that
    the event's body routes it to.

    Each of ``parts`` becomes a column of text values, which is null if the event has no such
    object. ``null_attributes`` tells the attributes that hold null from those that are absent.
    """
    return _decode_messages(_explode_entries(lines), parts, namespace)


def decode_events(
    lines: DataFrame,
    parts: PartSchemas = ALL_PART_SCHEMAS,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """The rows of :func:`decode_entries` that are events."""
    return decode_entries(lines, parts, namespace).where("is_event")


def route_events(
    lines: DataFrame, table: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """The events of one fact table. Lines and messages that cannot hold any are never parsed."""
    event_type = EVENT_TYPES[table]
    entries = _explode_entries(lines.where(may_contain_word(col("line"), event_type)))
    candidates = entries.where(may_contain_word(col("message"), event_type))
    return _decode_messages(candidates, FACT_PART_SCHEMAS, namespace).where(
        col("target_table") == table
    )


def parse_errors(entries: DataFrame) -> DataFrame:
    """Every line, entry and message that could not be decoded, with its place and text."""
    return entries.where(col("failure").isNotNull()).select(
        "line_id", "entry_pos", "file_name", col("failure").alias("stage"), "raw_text"
    )


def is_batch_start() -> Column:
    """Whether a row of :func:`decode_entries` is the first of a well-formed batch."""
    return (col("entry_pos") <= 0) & ~col("failure").eqNullSafe("line")


def parse_stats(entries: DataFrame) -> DataFrame:
    """Count batches, events and failures in one row."""
    return entries.agg(
        count_if(is_batch_start()).alias("batches_parsed"),
        count_if("is_event").alias("events_parsed"),
        count("failure").alias("parse_errors"),
    )


def event_type_counts(events: DataFrame) -> DataFrame:
    """Count events by body, most frequent first. A missing body counts as empty text."""
    return (
        events.groupBy(coalesce("body", lit("")).alias("body"), "target_table")
        .agg(count("*").alias("event_count"))
        .orderBy(desc("event_count"), "body")
    )
