"""Upsert sessions from new deliveries into the sessions table."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.feed.decoding import SESSION_PART_SCHEMAS, decode_events
from tallyard.feed.format import DEFAULT_NAMESPACE
from tallyard.feed.sessions import build_sessions_from_valid_events
from tallyard.sources.ledger import Ledger
from tallyard.sources.scratch import materialize
from tallyard.sources.warehouse import Warehouse
from tallyard.tables import FACT_TABLES


def upsert_sessions(
    spark: SparkSession, log_path: str, target: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Upsert only the sessions from new log files under ``log_path`` into ``target``.

    The warehouse must have no fact tables, because the files are marked as loaded afterwards.
    Sessions without a user are quarantined. Returns the full table with a ``merge_action``
    column recording this run's effect on each session: ``inserted``, ``updated`` or
    ``kept``.
    """
    warehouse = Warehouse(spark, target)
    if any(warehouse.table(name).exists() for name in FACT_TABLES):
        raise ValueError(f"{target} has fact tables, which would miss these files")
    table = warehouse.table("sessions")
    ledger = Ledger(spark, warehouse.root)
    table.create()
    for delivery in ledger.claim(log_path):
        events = decode_events(delivery.lines, SESSION_PART_SCHEMAS, namespace)
        table.add_pieces(build_sessions_from_valid_events(events), delivery.load_id)
        ledger.finish(delivery)

    merge_actions = materialize(table.fold().select("session_id", "merge_action"))
    sessions = (
        table.read()
        .select(*table.spec.columns)
        .join(merge_actions, "session_id", "left")
    )
    return sessions.fillna({"merge_action": "kept"})
