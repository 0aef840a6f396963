"""Named queries that replay a dataset through a streaming job and return its output.

Each query streams the tables under ``data_dir``, writes to a scratch directory and stops when
the input is exhausted. Use them to test a job before running it against a live source.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, isnull, lit, pmod

from tallyard.functions.dates import utc_day_start, utc_date
from tallyard.jobs.compaction import compact_warehouse
from tallyard.jobs.incremental import load_new_files
from tallyard.jobs.refresh import full_refresh
from tallyard.jobs.summaries import DAILY_USAGE, HOURLY_ERROR_RATE, PRACTICE_SPEND
from tallyard.operators.joins import union_all
from tallyard.plans.dataset import Dataset
from tallyard.reports.inventory import events_by_day, rows_by_day
from tallyard.sources.broker import RECORD_SCHEMA
from tallyard.sources.file_streams import stream_files
from tallyard.sources.lines import read_lines, stream_lines
from tallyard.sources.scratch import materialize, create_scratch_folder
from tallyard.sources.session_table import SessionTable
from tallyard.sources.table import Table
from tallyard.sources.warehouse import Warehouse
from tallyard.streaming import ingest, redeliveries, reports
from tallyard.streaming.sinks import await_all
from tallyard.tables import DATA_TABLES, FACT_TABLES, SESSIONS

logger = logging.getLogger(__name__)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_lines(spark, Dataset(spark, data_dir).log_path)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw logs into empty fact tables and return row counts by table and event date."""
    target = create_scratch_folder(spark)
    ingest.start_ingest(_lines(spark, data_dir), target).awaitTermination()
    return rows_by_day(Warehouse(spark, target).read_facts())


def replay_broker_ingest(
    spark: SparkSession, data_dir: str, topic: str = "usage-logs"
) -> DataFrame:
    """Ingest a topic into a copy of the tables, resume the job and return row counts by date.

    ``broker_records`` replaces the Kafka connector. Everything downstream is the production job.
    """
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    warehouse.copy_from(Dataset(spark, data_dir), ("sessions", *FACT_TABLES))
    records_path = f"{data_dir}/broker_records.parquet"
    records = stream_files(spark, records_path, "parquet", RECORD_SCHEMA, None)
    for _ in ("first run", "resumed run"):
        ingest.start_record_ingest(
            records, warehouse.root, topic=topic
        ).awaitTermination()
    warehouse.table("sessions").fold()
    return events_by_day(
        warehouse.read_facts(), *map(warehouse.read, ("sessions", "quarantine"))
    )


def compact_fact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw logs into a copy of the fact tables in two runs, compacting after each.

    A third run finds no new data. Returns the final row counts by table and event date.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    warehouse.copy_from(dataset, FACT_TABLES)
    landing_path = f"{create_scratch_folder(spark)}/arrived.parquet"
    for parity in (0, 1):
        batch_df = read_lines(spark, dataset.log_path).where(
            pmod("line_id", lit(2)) == parity
        )
        batch_df.write.parquet(landing_path, "append")
        ingest.start_ingest(
            stream_lines(spark, landing_path), warehouse.root
        ).awaitTermination()
        logger.info("Compacted: %s", compact_warehouse(warehouse))
    ingest.start_ingest(
        stream_lines(spark, landing_path), warehouse.root
    ).awaitTermination()
    return rows_by_day(warehouse.read_facts())


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw logs and return the resulting session table."""
    target = create_scratch_folder(spark)
    ingest.start_sessions(_lines(spark, data_dir), target).awaitTermination()
    return (
        SessionTable(spark, target, ingest.LIVE_SESSIONS)
        .read()
        .select(*SESSIONS.columns)
    )


def stream_recent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent sessions, with pending partial sessions merged on read.

    Streams the raw logs into a copy of ``sessions``. The result covers sessions that start in the
    last seven days of the original table or later, or all sessions if it had no start times.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    warehouse.copy_from(dataset, ["sessions"])
    start_date_expr = date_sub(F.max(utc_date("started_at")), 6).cast("string")
    (start_date,) = dataset.read("sessions").agg(start_date_expr).first()
    lines = _lines(spark, data_dir)
    ingest.start_ingest(lines, warehouse.root, with_sessions=True).awaitTermination()
    return warehouse.read("sessions", start_date).select(*SESSIONS.columns)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the streamed events and count, per body, all events and those without an ID."""
    target = create_scratch_folder(spark)
    redeliveries.start_unique_events(_lines(spark, data_dir), target).awaitTermination()
    events = Table(spark, target, redeliveries.UNIQUE_EVENTS).read()
    return events.groupBy("body").agg(
        count("*").alias("event_count"),
        count_if(isnull("entry_id")).alias("without_id"),
    )


def stream_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests and return the resulting daily usage table."""
    requests = Dataset(spark, data_dir).table("api_requests")
    target = create_scratch_folder(spark)
    reports.start_daily_usage(requests, target).awaitTermination()
    return Table(spark, target, DAILY_USAGE).read().orderBy("date")


def stream_hourly_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests and errors and return the resulting hourly error rates."""
    target = create_scratch_folder(spark)
    requests, errors = map(
        Dataset(spark, data_dir).table, ("api_requests", "api_errors")
    )
    reports.start_hourly_error_rate(requests, errors, target).awaitTermination()
    return Table(spark, target, HOURLY_ERROR_RATE).read()


def stream_practice_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests and return the resulting monthly spend per practice."""
    target = create_scratch_folder(spark)
    requests, employees = map(
        Dataset(spark, data_dir).table, ("api_requests", "employees")
    )
    reports.start_practice_spend(requests, employees, target).awaitTermination()
    return Table(spark, target, PRACTICE_SPEND).read()


def stream_warehouse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three streaming reports on a warehouse copy through a load, compaction and refresh.

    Returns a snapshot of every report after each phase, once its stream has resumed and caught up.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    target = create_scratch_folder(spark)

    def run_and_snapshot(phase: str) -> DataFrame:
        await_all(reports.start_warehouse_reports(warehouse, target))
        return materialize(
            _read_report_rows(spark, target).select(lit(phase).alias("phase"), "*")
        )

    warehouse.copy_from(dataset, DATA_TABLES)
    initial_df = run_and_snapshot("stored")

    load_new_files(spark, dataset.log_path, warehouse.root)
    compact_warehouse(warehouse)
    compacted_df = run_and_snapshot("compacted")

    full_refresh(spark, dataset.log_path, dataset.roster_path, warehouse.root)
    return union_all([initial_df, compacted_df, run_and_snapshot("refreshed")])


def _read_report_rows(spark: SparkSession, target: str) -> DataFrame:
    report_periods = (
        (DAILY_USAGE, utc_day_start("date")),
        (HOURLY_ERROR_RATE, col("hour_start")),
        (PRACTICE_SPEND, utc_day_start("month_start")),
    )
    reports_df = union_all(
        Table(spark, target, spec)
        .read()
        .withColumns(
            {"report": lit(f"stream_{spec.name}"), "period_start": period_start}
        )
        for spec, period_start in report_periods
    )
    metric_columns = (
        "request_count",
        "total_tokens",
        "total_cost",
        "active_users",
        "error_count",
    )
    return reports_df.select("report", "period_start", "practice", *metric_columns)
