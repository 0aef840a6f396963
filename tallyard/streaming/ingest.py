"""Stream raw log lines into the warehouse from files or a message broker."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyard.feed.decoding import SESSION_PART_SCHEMAS, decode_events
from tallyard.feed.format import DEFAULT_NAMESPACE
from tallyard.feed.sessions import build_sessions_from_valid_events
from tallyard.jobs.incremental import load_delivery
from tallyard.sources.broker import read_topic, records_as_lines
from tallyard.sources.lines import with_sequential_line_ids, repartition_for_parallelism
from tallyard.sources.session_table import SessionTable
from tallyard.sources.warehouse import Warehouse
from tallyard.streaming.sinks import start_batch_loads
from tallyard.tables import SESSIONS

LIVE_SESSIONS = replace(
    SESSIONS,
    name="live_sessions",
    columns={**SESSIONS.columns, "first_entry_id": "string"},
    required=("session_id",),
)


def start_ingest(
    lines: DataFrame,
    target: str,
    every: str | None = None,
    with_sessions: bool = False,
    namespace: str = DEFAULT_NAMESPACE,
    job: str = "ingest",
) -> StreamingQuery:
    """Validate a stream of log lines and append them to the fact and quarantine tables.

    With ``with_sessions``, each micro-batch also appends partial sessions to ``sessions``. These
    are merged on read and treated as a single delivery until a compaction or update merges them in.
    ``job`` names the checkpoint, so it must be unique for each source of the same warehouse.
    """
    warehouse = Warehouse(lines.sparkSession, target)
    warehouse.create_tables()

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        session_mode = "pieces" if with_sessions else None
        load_delivery(
            warehouse,
            repartition_for_parallelism(with_sequential_line_ids(batch_df)),
            load_id,
            session_mode,
            namespace,
        )

    return start_batch_loads(lines, target, job, process_batch, every)


def start_record_ingest(
    records: DataFrame,
    target: str,
    every: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
    topic: str | None = None,
) -> StreamingQuery:
    """Stream Kafka records into the fact tables and ``sessions``, optionally filtered by topic."""
    lines = records_as_lines(
        records if topic is None else records.where(col("topic") == topic)
    )
    return start_ingest(
        lines, target, every, with_sessions=True, namespace=namespace, job="broker"
    )


def start_topic_ingest(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    target: str,
    every: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
    options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Update the warehouse from a Kafka topic, resuming from the checkpointed offsets."""
    return start_record_ingest(
        read_topic(spark, bootstrap_servers, topic, options), target, every, namespace
    )


def start_sessions(
    lines: DataFrame,
    target: str,
    every: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> StreamingQuery:
    """Maintain ``live_sessions`` from all valid events seen so far.

    Sessions have no end event, so streaming state would grow without bound. The table holds the
    state instead: each micro-batch appends partial sessions to a :class:`SessionTable`. Unlike
    ``sessions``, it retains sessions without a user, since a late event may still supply one. Merge
    timing therefore does not affect the result, so the stream merges partial sessions itself.
    """
    spark = lines.sparkSession
    table = SessionTable(spark, target, LIVE_SESSIONS)
    table.create()

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        events = decode_events(
            repartition_for_parallelism(batch_df), SESSION_PART_SCHEMAS, namespace
        )
        table.add_pieces(build_sessions_from_valid_events(events), load_id)
        if table.is_fold_due():
            table.fold()

    return start_batch_loads(lines, target, LIVE_SESSIONS.name, process_batch, every)
