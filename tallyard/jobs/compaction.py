"""Compact the small files produced by incremental loads, without changing any rows."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyard.concurrency import run_concurrently
from tallyard.operators.filters import collect_distinct_dates, is_in_dates
from tallyard.sources.scratch import Scratch
from tallyard.sources.table import Table
from tallyard.sources.warehouse import Warehouse
from tallyard.tables import FACT_TABLES

APPENDED_TABLES = (*FACT_TABLES, "quarantine", "load_metrics")

# A quarter of the 64 MB that Spark assigns to a write task by default, before Parquet compression.
SMALL_FILE_BYTES = 16 * 2**20


class CompactionStats(NamedTuple):
    """A table's row and data file counts before and after compaction."""

    rows_before: int
    files_before: int
    rows_after: int
    files_after: int


def _folders(table: Table) -> DataFrame:
    """Count ``rows``, ``files`` and ``bytes`` per ``date`` partition, or for the whole table."""
    stored_df = table.stored_rows()
    date = (
        col("event_date")
        if "event_date" in stored_df.columns
        else lit(None).cast("date")
    )
    by_file = stored_df.groupBy(
        date.alias("date"), "_metadata.file_path", "_metadata.file_size"
    )
    return (
        by_file.count()
        .groupBy("date")
        .agg(
            F.sum("count").alias("rows"),
            count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
        )
    )


def _count_rows_and_files(partitions: DataFrame) -> tuple[int, int]:
    return tuple(
        total or 0 for total in partitions.agg(F.sum("rows"), F.sum("files")).first()
    )


def compact_table(
    table: Table, small_file_bytes: int = SMALL_FILE_BYTES
) -> CompactionStats:
    """Rewrite the partitions whose files are smaller than ``small_file_bytes`` on average."""
    table.settle()
    with Scratch(table.spark) as scratch:
        partitions = scratch.table(_folders(table))
        counts_before = _count_rows_and_files(partitions)
        is_fragmented = (col("files") - 1) * small_file_bytes > col("bytes")
        dates = collect_distinct_dates(partitions.where(is_fragmented), "date")
        if not dates:
            return CompactionStats(*counts_before, *counts_before)
        table.compact(dates)
        is_compacted = is_in_dates("date", dates)
        unchanged_df = partitions.where(~coalesce(is_compacted, lit(False)))
        return CompactionStats(
            *counts_before,
            *_count_rows_and_files(
                unchanged_df.union(_folders(table).where(is_compacted))
            )
        )


def compact_warehouse(
    warehouse: Warehouse, small_file_bytes: int = SMALL_FILE_BYTES
) -> dict[str, CompactionStats]:
    """Compact the tables that loads append to, in place, and merge pending partial sessions.

    Run this between loads. Load history is stored separately from data files, so resumed loads
    and replayed streaming batches remain idempotent. Rows keep their load number, so incremental
    reports resume from their previous position. If the job is interrupted, rerun it.
    """
    warehouse.table("sessions").fold()
    tables = filter(Table.exists, map(warehouse.table, APPENDED_TABLES))
    tasks = {
        table.spec.name: partial(compact_table, table, small_file_bytes)
        for table in tables
    }
    return run_concurrently(warehouse.spark, tasks)
