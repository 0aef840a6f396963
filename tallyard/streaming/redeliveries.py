"""Deduplicate log entries redelivered by collectors or the queue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyard.feed.decoding import BODY_ONLY, decode_events
from tallyard.sources.table import Table
from tallyard.streaming.sinks import create_checkpointed_writer
from tallyard.tables import TableSpec

UNIQUE_EVENTS = TableSpec(
    "unique_events",
    {
        "line_id": "bigint",
        "entry_pos": "int",
        "file_name": "string",
        "entry_id": "string",
        "entry_ms": "bigint",
        "body": "string",
        "raw_text": "string",
    },
)


def drop_redeliveries(events: DataFrame) -> DataFrame:
    """Deduplicate events by entry ID and body, keeping all events that have no ID.

    Null bodies become empty strings. The state store holds one entry per key and never expires
    them. Events without an ID bypass it.
    """
    filled_df = events.fillna({"body": ""})
    has_id = col("entry_id").isNotNull()
    return (
        filled_df.where(has_id)
        .dropDuplicates(["entry_id", "body"])
        .union(filled_df.where(~has_id))
    )


def start_unique_events(
    lines: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each event, with its raw message, to ``unique_events``."""
    table = Table(lines.sparkSession, target, UNIQUE_EVENTS)
    events = drop_redeliveries(
        decode_events(lines, BODY_ONLY).select(*UNIQUE_EVENTS.columns)
    )
    return create_checkpointed_writer(events, target, UNIQUE_EVENTS.name, every).start(
        table.path, "parquet"
    )
