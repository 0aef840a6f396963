"""Report tables that are updated incrementally as requests and errors arrive.

A report on warehouse tables streams their commit logs and processes each load exactly once, tracked
by commit number (:mod:`tallyard.streaming.cursor`). It runs concurrently with loads, tolerates
compaction and rebuilds after a refresh, all without a restart.

A source may also be any stream of typed rows, or a plain Parquet table that other tools append
files to. Progress for those sources is tracked by Spark's own checkpoint.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyard.jobs.summaries import (
    DailyUsageSummary,
    HourlyErrorSummary,
    PracticeSpendSummary,
    Summary,
)
from tallyard.operators.joins import union_all
from tallyard.sources import files
from tallyard.sources.table import Table
from tallyard.sources.warehouse import Warehouse
from tallyard.streaming.cursor import LoadCursor
from tallyard.streaming.sinks import get_checkpoint_path, start_batch_loads
from tallyard.tables import TableSpec

Source = Table | DataFrame


class SourceRewrittenError(RuntimeError):
    """Source files were overwritten while being streamed. The query must be restarted."""


def start_daily_usage(
    requests: Source, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_usage``. A late request updates only its own date."""
    return _start_report_stream(
        DailyUsageSummary(_get_spark_session(requests), target),
        [requests],
        target,
        every,
    )


def start_hourly_error_rate(
    requests: Source, errors: Source, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``hourly_error_rate``. Either source may lag behind the other."""
    summary = HourlyErrorSummary(_get_spark_session(requests), target)
    return _start_report_stream(summary, [requests, errors], target, every)


def start_practice_spend(
    requests: Source, employees: Source, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``practice_spend``: monthly requests, tokens and cost per practice.

    With warehouse tables, all months reflect the current employee directory. When an employee
    changes practice, their historical spend is reassigned without rereading any requests.
    """
    dimension_tables = [employees] if isinstance(employees, Table) else []
    read_employees = employees.read if dimension_tables else lambda: employees
    summary = PracticeSpendSummary(_get_spark_session(requests), target, read_employees)
    return _start_report_stream(summary, [requests], target, every, dimension_tables)


def start_warehouse_reports(
    warehouse: Warehouse, target: str, every: str | None = None
) -> list[StreamingQuery]:
    """Keep all three reports under ``target`` in sync with the warehouse tables."""
    requests, errors, employees = map(
        warehouse.table, ("api_requests", "api_errors", "employees")
    )
    return [
        start_daily_usage(requests, target, every),
        start_hourly_error_rate(requests, errors, target, every),
        start_practice_spend(requests, employees, target, every),
    ]


def _get_spark_session(source: Source) -> SparkSession:
    return source.spark if isinstance(source, Table) else source.sparkSession


def _start_report_stream(
    summary: Summary,
    sources: Sequence[Source],
    target: str,
    every: str | None,
    dimension_tables: Sequence[Table] = (),
) -> StreamingQuery:
    summary.create()
    if all(isinstance(source, Table) and source.history.exists() for source in sources):
        return _start_from_load_logs(summary, sources, dimension_tables, target, every)
    streams = [
        source.stream() if isinstance(source, Table) else source for source in sources
    ]
    return _start_from_row_streams(summary, streams, target, every)


def _start_from_load_logs(
    summary: Summary,
    fact_tables: Sequence[Table],
    dimension_tables: Sequence[Table],
    target: str,
    every: str | None,
) -> StreamingQuery:
    checkpoint_name = _prepare_checkpoint("loads", summary, target)
    cursor = LoadCursor(
        summary,
        fact_tables,
        f"{get_checkpoint_path(target, checkpoint_name)}/cursor",
        dimension_tables,
    )
    commit_streams = [
        table.history.stream()
        for table in (*fact_tables, *dimension_tables)
        if table.history.exists()
    ]
    return start_batch_loads(
        union_all(commit_streams),
        target,
        checkpoint_name,
        lambda *_: cursor.catch_up(),
        every,
    )


def _start_from_row_streams(
    summary: Summary, streams: Sequence[DataFrame], target: str, every: str | None
) -> StreamingQuery:
    """Start a report from row streams. A file checkpoint is valid for one layout version only."""
    column_metadata = (field.metadata for stream in streams for field in stream.schema)
    layouts = {
        Table(
            summary.spark, metadata["root"], TableSpec(metadata["table"], {})
        ): metadata["layout"]
        for metadata in column_metadata
        if "layout" in metadata
    }

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        if any(
            table.was_overwritten_since(layout) for table, layout in layouts.items()
        ):
            raise SourceRewrittenError(
                f"a source of {summary.name} was rewritten; start it again"
            )
        summary.add(batch_df, load_id)

    checkpoint_name = _prepare_checkpoint(
        "+".join(["rows", *layouts.values()]), summary, target
    )
    return start_batch_loads(
        summary.terms(*streams), target, checkpoint_name, process_batch, every
    )


def _prepare_checkpoint(source_id: str, summary: Summary, target: str) -> str:
    """Return the checkpoint name, resetting the summary and checkpoint if the source changed."""
    marker_path = f"{get_checkpoint_path(target, summary.name)}/feed"
    last_source_id, _, run_id = files.read_marker(summary.spark, marker_path).partition(
        " "
    )
    if last_source_id != source_id:
        if files.exists(summary.spark, get_checkpoint_path(target, summary.name)):
            summary.recreate()
        run_id = uuid.uuid4().hex
        files.write_note(summary.spark, marker_path, f"{source_id} {run_id}")
    return f"{summary.name}/{run_id}"
