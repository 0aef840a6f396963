"""Full refresh job: overwrite all warehouse tables from the raw source files."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyard.concurrency import run_concurrently
from tallyard.feed import screening
from tallyard.feed.format import DEFAULT_NAMESPACE
from tallyard.feed.roster import (
    get_accepted_employees,
    get_rejected_records,
    validate_roster,
)
from tallyard.feed.validation import errors_by_type
from tallyard.jobs import metrics
from tallyard.operators.joins import union_all
from tallyard.operators.nulls import zero_for_null
from tallyard.sources.ledger import Ledger
from tallyard.sources.lines import read_log_lines
from tallyard.sources.roster_files import read_roster
from tallyard.sources.scratch import Scratch
from tallyard.sources.table import LOAD_ID, new_load_id
from tallyard.sources.warehouse import Warehouse
from tallyard.tables import FACT_TABLES

logger = logging.getLogger(__name__)

OnInvalid = Literal["quarantine", "keep", "fail"]


class InvalidDeliveryError(RuntimeError):
    """Raised when a strict load finds invalid events. The warehouse is left unchanged."""

    def __init__(self, invalid_events: int, error_counts: Mapping[str, int]):
        super().__init__(f"{invalid_events} invalid events: {dict(error_counts)}")
        self.invalid_events = invalid_events
        self.error_counts = dict(error_counts)


def _raise_if_invalid(records: DataFrame) -> None:
    invalid = records.where("is_event AND NOT is_valid")
    if count := invalid.count():
        raise InvalidDeliveryError(count, dict(errors_by_type(invalid).collect()))


def _build_tables(
    records: DataFrame, sessions: DataFrame, roster: DataFrame
) -> dict[str, DataFrame]:
    employees = get_accepted_employees(roster)
    valid_sessions = screening.get_valid_sessions(sessions)
    return {
        **{table: screening.get_fact_rows(records, table) for table in FACT_TABLES},
        "sessions": valid_sessions,
        "employees": employees,
        "quarantine": union_all(
            [
                screening.get_quarantined_rows(records),
                screening.get_quarantined_sessions(sessions),
            ]
        ),
        "roster_quarantine": get_rejected_records(roster),
        "load_metrics": union_all(
            [
                metrics.compute_log_metrics(records),
                metrics.compute_session_metrics(sessions),
                metrics.compute_roster_metrics(roster),
                metrics.compute_integrity_metrics(valid_sessions, employees),
            ]
        ),
    }


def full_refresh(
    spark: SparkSession,
    log_path: str,
    roster_path: str,
    target: str,
    reset: bool = False,
    on_invalid: OnInvalid = "quarantine",
    namespace: str = DEFAULT_NAMESPACE,
) -> dict[str, int]:
    """Load JSONL logs and a CSV roster into the warehouse at ``target``, replacing all tables.

    All input is decoded and validated before any table is modified. Rejected records are written
    to ``quarantine`` and ``roster_quarantine`` with their rejection reasons, and counts are
    written to ``load_metrics``. Returns the number of rows written to each table.

    Args:
        reset: Drop and recreate all tables before writing, so that an interrupted run cannot
            leave a mix of old and new tables.
        on_invalid: How to handle events that fail validation: quarantine them
            (``quarantine``), load those that still fit the table schema (``keep``), or raise
            :class:`InvalidDeliveryError` (``fail``).
        namespace: The prefix before the event type in each event body.
    """
    if on_invalid not in ("quarantine", "keep", "fail"):
        raise ValueError(f"unknown on_invalid {on_invalid!r}")
    warehouse = Warehouse(spark, target)
    load_id = new_load_id()

    with Scratch(spark) as scratch:

        def stage_logs() -> tuple[DataFrame, DataFrame]:
            lines = read_log_lines(spark, log_path)
            validated = screening.validate_lines(lines, on_invalid == "keep", namespace)
            records = scratch.table(validated, screening.DESTINATION_PARTITION_COLUMNS)
            if on_invalid == "fail":
                _raise_if_invalid(records)
            return records, scratch.table(screening.build_delivery_sessions(records))

        def stage_roster() -> DataFrame:
            return scratch.table(validate_roster(read_roster(spark, roster_path)))

        staged = run_concurrently(spark, {"logs": stage_logs, "roster": stage_roster})
        records, sessions = staged["logs"]

        if reset:
            warehouse.reset()
        warehouse.create_tables()
        writes = {
            name: partial(
                warehouse.table(name).replace, df.withColumn(LOAD_ID, lit(load_id))
            )
            for name, df in _build_tables(records, sessions, staged["roster"]).items()
        }
        row_counts = run_concurrently(spark, writes)
        loaded_files = records.select("file_name").distinct()
        Ledger(spark, warehouse.root).start_over(loaded_files, load_id, log_path)

    metrics.report_metrics(warehouse.read("load_metrics"))
    if row_counts["sessions"] and not any(row_counts[table] for table in FACT_TABLES):
        logger.warning(
            "No event reached a fact table. Do the bodies start with %r?", namespace
        )
    return row_counts


def load_summary(warehouse: Warehouse) -> DataFrame:
    """Return each table's ``row_count`` with its ``rejected_count`` and ``from_invalid`` totals."""

    def sum_section(section: str) -> Column:
        return F.sum(when(col("section") == section, col("value")))

    counts = (
        warehouse.read("load_metrics")
        .groupBy(col("name").alias("table_name"))
        .agg(
            sum_section("rejected").alias("rejected_count"),
            sum_section("from_invalid").alias("from_invalid"),
        )
    )
    summary = warehouse.table_stats().join(counts, "table_name", "left")
    return zero_for_null(summary, "rejected_count", "from_invalid")
