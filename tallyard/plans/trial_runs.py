"""Trial runs of the write jobs.

Each function runs a job on a dataset's input files and tables, writes to a scratch folder, and
returns the result. The source dataset is never modified.
"""

import datetime
import logging
import math
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyard.concurrency import run_concurrently
from tallyard.jobs import directory, sessions
from tallyard.jobs.dashboard import publish_dashboard
from tallyard.jobs.health import check_health
from tallyard.jobs.incremental import delivery_report, load_new_files
from tallyard.jobs.refresh import (
    InvalidDeliveryError,
    OnInvalid,
    full_refresh,
    load_summary,
)
from tallyard.jobs.summaries import DailyUsageSummary, write_activity_sketches
from tallyard.jobs.triage import split_events
from tallyard.operators.filters import is_in_dates
from tallyard.plans.dataset import Dataset
from tallyard.reports import engagement, inventory, people
from tallyard.sources import exports
from tallyard.sources.ledger import FILES_PER_DELIVERY
from tallyard.sources.lines import list_files, read_log_lines
from tallyard.sources.literals import create_literal_df
from tallyard.sources.scratch import create_scratch_folder
from tallyard.sources.table import TableNotEmptyError
from tallyard.sources.warehouse import Warehouse
from tallyard.tables import DATA_TABLES, FACT_TABLES, ROSTER_COLUMNS

logger = logging.getLogger(__name__)


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark))


def _refresh_warehouse(
    dataset: Dataset, warehouse: Warehouse, on_invalid: OnInvalid
) -> Warehouse:
    full_refresh(
        dataset.spark,
        dataset.log_path,
        dataset.roster_path,
        warehouse.root,
        on_invalid=on_invalid,
    )
    return warehouse


def ingest_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the seven tables and return their loaded and rejected row counts."""
    warehouse = _refresh_warehouse(
        Dataset(spark, data_dir), _create_scratch_warehouse(spark), "quarantine"
    )
    return load_summary(warehouse).drop("from_invalid")


def ingest_keep_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load in lenient mode and count each table's total rows and rows from invalid events."""
    warehouse = _refresh_warehouse(
        Dataset(spark, data_dir), _create_scratch_warehouse(spark), "keep"
    )
    return load_summary(warehouse).drop("rejected_count")


def ingest_fail_on_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load in strict mode over a copy of the tables and return the load status and row counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    copy_tasks = {
        name: partial(dataset.read(name).write.parquet, warehouse.table(name).path)
        for name in DATA_TABLES
    }
    run_concurrently(spark, copy_tasks)
    status, invalid_events = "loaded", 0
    try:
        _refresh_warehouse(dataset, warehouse, "fail")
    except InvalidDeliveryError as exc:
        logger.info("The strict load was refused: %s", exc)
        status, invalid_events = "failed", exc.invalid_events
    return warehouse.table_stats().select(
        "table_name",
        lit(status).alias("status"),
        lit(invalid_events).cast("bigint").alias("invalid_events"),
        "row_count",
    )


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a copy of the tables, reload it with a reset, then drop and recreate it.

    Returns each table's existence and row count after every phase.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    warehouse.copy_from(dataset, DATA_TABLES)
    paths = (dataset.log_path, dataset.roster_path, warehouse.root)
    phases = {
        "initialise": [warehouse.create_tables],
        "reset": [partial(full_refresh, spark, *paths, reset=True)],
        "drop": [warehouse.drop_tables, warehouse.drop_tables],
        "recreate": [warehouse.create_tables],
    }
    states = []
    for phase, steps in phases.items():
        for step in steps:
            step()
        counts = warehouse.table_stats().collect()
        states += [
            (phase, name, warehouse.table(name).exists(), count)
            for name, count in counts
        ]
    schema = "phase string, table_name string, table_exists boolean, row_count bigint"
    return create_literal_df(spark, states, schema)


def ingest_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery, run the warehouse health check and return token usage by practice."""
    warehouse = _refresh_warehouse(
        Dataset(spark, data_dir), _create_scratch_warehouse(spark), "quarantine"
    )
    logger.info("Warehouse health: %s", check_health(warehouse))
    report = people.tokens_by_practice(
        warehouse.read("api_requests"), warehouse.read("employees")
    )
    return report.drop("token_share")


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental load twice on a copy of the tables and return per-table change counts.

    ``rows_after`` is read after the second run to show that the load is idempotent.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    before = warehouse.copy_from(dataset, ("sessions", *FACT_TABLES))
    changes = load_new_files(spark, dataset.log_path, warehouse.root)
    load_new_files(spark, dataset.log_path, warehouse.root)
    change_counts = create_literal_df(
        spark,
        [
            (name, before[name], change.inserted, change.updated)
            for name, change in changes.items()
        ],
        "table_name string, rows_before bigint, rows_inserted bigint, rows_updated bigint",
    )
    after = warehouse.table_stats(changes).withColumnRenamed("row_count", "rows_after")
    return change_counts.join(after, "table_name")


def ingest_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the log files in two runs and return load statistics per delivery.

    Each delivery holds a third of the files, capped at ``FILES_PER_DELIVERY``. The first run stops
    after one delivery, and the second resumes from its manifest.
    """
    log_path = Dataset(spark, data_dir).log_path
    warehouse = _create_scratch_warehouse(spark)
    batch_size = min(
        math.ceil(list_files(spark, log_path).count() / 3), FILES_PER_DELIVERY
    )
    load_new_files(
        spark, log_path, warehouse.root, files_per_delivery=batch_size, max_deliveries=1
    )
    load_new_files(spark, log_path, warehouse.root)
    return delivery_report(warehouse).drop("delivery_id", "file_bytes")


def load_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load employees from the roster only, excluding incomplete and conflicting records."""
    warehouse = _create_scratch_warehouse(spark)
    directory.replace_employees(
        spark, Dataset(spark, data_dir).roster_path, warehouse.root
    )
    return warehouse.read("employees").select(*ROSTER_COLUMNS)


def upsert_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the roster and return all employees, flagging new, changed and unlisted ones."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    warehouse.copy_from(dataset, ["employees"])
    return directory.upsert_employees(spark, dataset.roster_path, warehouse.root).drop(
        "created_at"
    )


def upsert_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery's sessions and return all sessions, marked new, extended or unchanged."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    warehouse.copy_from(dataset, ["sessions"])
    return sessions.upsert_sessions(spark, dataset.log_path, warehouse.root)


def refresh_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily usage from the stored requests, add the delivery and flag the refreshed dates."""
    dataset = Dataset(spark, data_dir)
    summary = DailyUsageSummary(spark, create_scratch_folder(spark))
    summary.rebuild(dataset.read("api_requests"))
    refreshed_dates = summary.add_new_files(dataset.log_path)
    return summary.read().withColumn("refreshed", is_in_dates("date", refreshed_dates))


def quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery's events that fail validation or violate a constraint, with reasons."""
    _, quarantined = split_events(
        Dataset(spark, data_dir).log_lines(), create_scratch_folder(spark)
    )
    return quarantined.drop("raw_text")


def write_fact_tables(
    spark: SparkSession,
    data_dir: str,
    cutover: datetime.date = datetime.date(2025, 5, 1),
) -> DataFrame:
    """Copy the fact tables using every write mode and return counts per table and date.

    Appends all rows, overwrites them with the rows before ``cutover``, then appends the rest.
    A final write in ``fail`` mode is rejected, so each copy ends up equal to its source.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)

    def copy_table(name: str) -> None:
        source = dataset.table(name)
        target = warehouse.table(name)
        target.create()
        rows_written = [
            target.write(source.read(), "append"),
            target.write(
                source.read(end_date=cutover - datetime.timedelta(days=1)), "replace"
            ),
            target.write(source.read(start_date=cutover), "append"),
        ]
        with suppress(TableNotEmptyError):
            rows_written.append(target.write(source.read(), "fail"))
        logger.info("Rows written to %s by each call: %s", name, rows_written)

    run_concurrently(spark, {name: partial(copy_table, name) for name in FACT_TABLES})
    return inventory.rows_by_day(warehouse.read_facts()).drop("first_at", "last_at")


def export_log_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact tables as JSONL log batches and summarise them by event type and date."""
    folder = create_scratch_folder(spark)
    exports.write_log_batches(Dataset(spark, data_dir).read_facts(), folder)
    return inventory.entries_by_day(read_log_lines(spark, folder))


def export_employees_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the employee directory as CSV and read the records back."""
    folder = create_scratch_folder(spark)
    exports.write_employees_csv(Dataset(spark, data_dir).read("employees"), folder)
    return exports.read_employees_csv(spark, folder)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard reports and return their row counts and control totals per period."""
    return publish_dashboard(spark, data_dir, create_scratch_folder(spark))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and estimate users and sessions per day, week, month and overall."""
    requests = Dataset(spark, data_dir).read("api_requests")
    return engagement.approx_active_users(
        write_activity_sketches(requests, create_scratch_folder(spark))
    )
