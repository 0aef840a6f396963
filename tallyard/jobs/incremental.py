"""Incrementally load new deliveries of log files into a warehouse, exactly once."""

import logging
from collections import Counter
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tallyard.concurrency import run_concurrently
from tallyard.feed import screening
from tallyard.feed.format import DEFAULT_NAMESPACE
from tallyard.jobs import metrics
from tallyard.operators.joins import union_all
from tallyard.sources.ledger import Ledger
from tallyard.sources.scratch import Scratch
from tallyard.sources.warehouse import Warehouse
from tallyard.tables import FACT_TABLES

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableChange:
    """The number of rows that a load inserted and updated in a table."""

    inserted: int = 0
    updated: int = 0


def _merge_pending_sessions(warehouse: Warehouse) -> TableChange:
    counts = [
        count_if(col("merge_action") == action) for action in ("inserted", "updated")
    ]
    return TableChange(*warehouse.table("sessions").fold().agg(*counts).first())


def load_delivery(
    warehouse: Warehouse,
    lines: DataFrame,
    load_id: str,
    session_mode: Literal["merge", "pieces"] | None = "merge",
    namespace: str = DEFAULT_NAMESPACE,
) -> dict[str, TableChange]:
    """Append log lines to the fact tables and the quarantine, and merge their sessions.

    Late-arriving events are always accepted. The load is idempotent: retrying with the same lines
    and ``load_id`` after an interruption at any point yields the same tables as one complete call.

    Set ``session_mode`` to ``pieces`` when loading many deliveries: the merge is deferred, so
    stored sessions are not read and all partial sessions count as inserted. None skips sessions.
    """
    spark = warehouse.spark
    sessions = warehouse.table("sessions")
    with Scratch(spark) as scratch:
        validated_df = screening.validate_lines(lines, namespace=namespace)
        records = scratch.table(validated_df, screening.DESTINATION_PARTITION_COLUMNS)
        rows_by_table = {
            **{table: screening.get_fact_rows(records, table) for table in FACT_TABLES},
            "quarantine": screening.get_quarantined_rows(records),
            "load_metrics": metrics.compute_log_metrics(records),
        }
        writes = {
            name: partial(warehouse.table(name).append, df, load_id)
            for name, df in rows_by_table.items()
        }
        if session_mode:
            # Merge recovery may write to the quarantine, so it cannot overlap with these writes.
            sessions.settle()
            partial_sessions = screening.build_delivery_sessions(records)
            writes["sessions"] = partial(sessions.add_pieces, partial_sessions, load_id)
        changes = {
            name: TableChange(count)
            for name, count in run_concurrently(spark, writes).items()
        }
    if session_mode == "merge":
        changes["sessions"] = _merge_pending_sessions(warehouse)
    return changes


def load_new_files(
    spark: SparkSession,
    log_path: str,
    target: str,
    namespace: str = DEFAULT_NAMESPACE,
    files_per_delivery: int | None = None,
    bytes_per_delivery: int | None = None,
    max_deliveries: int | None = None,
) -> dict[str, TableChange]:
    """Load the unprocessed log files under ``log_path`` into the warehouse at ``target``.

    Unfinished deliveries from an earlier run are completed first. Sessions from all deliveries are
    merged once, at the end, so the resulting tables match those of a single delivery.
    Returns the changes to the sessions and the fact tables.

    ``max_deliveries`` splits a large backlog across runs. A run that leaves deliveries pending
    does not merge its sessions or count them as changes, but they are already visible to readers.
    """
    warehouse = Warehouse(spark, target)
    warehouse.create_tables()
    ledger = Ledger(spark, warehouse.root)
    inserted = Counter()
    deliveries = ledger.claim(log_path, files_per_delivery, bytes_per_delivery)
    for loaded_count, delivery in enumerate(deliveries):
        if loaded_count == max_deliveries:
            logger.info("The next run goes on with %s", delivery.load_id)
            session_change = TableChange()
            break
        changes = load_delivery(
            warehouse, delivery.lines, delivery.load_id, "pieces", namespace
        )
        ledger.finish(delivery)
        inserted.update({name: changes[name].inserted for name in FACT_TABLES})
    else:
        session_change = _merge_pending_sessions(warehouse)
    return {
        "sessions": session_change,
        **{name: TableChange(inserted[name]) for name in FACT_TABLES},
    }


def delivery_report(warehouse: Warehouse) -> DataFrame:
    """Report file statistics and fact table row counts for each delivery since the last refresh.

    A table's count is null until it has committed the delivery, which shows the progress of an
    interrupted run. Only the ledger and the tables' history logs are read.
    """
    claims = warehouse.read("loaded_files").where("NOT finished")
    deliveries = claims.groupBy("delivery_id").agg(
        F.min("file_name").alias("first_file"),
        F.max("file_name").alias("last_file"),
        F.count("*").alias("file_count"),
        F.sum("file_bytes").alias("file_bytes"),
    )
    history_df = union_all(
        warehouse.table(name).history.entries().withColumn("table_name", lit(name))
        for name in FACT_TABLES
    )
    counts = (
        F.sum(when(col("table_name") == t, col("rows"))).alias(t) for t in FACT_TABLES
    )
    row_counts_df = history_df.groupBy(col("load_id").alias("delivery_id")).agg(*counts)
    return deliveries.join(row_counts_df, "delivery_id", "left").orderBy("first_file")
