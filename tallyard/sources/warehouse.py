"""A warehouse directory containing the seven tables and their load metadata."""

from collections.abc import Iterable, Sequence
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyard.concurrency import run_concurrently
from tallyard.feed.screening import get_quarantined_sessions
from tallyard.functions.dates import DateBound
from tallyard.operators.joins import union_all
from tallyard.sources.ledger import Ledger
from tallyard.sources.literals import create_literal_df
from tallyard.sources.session_table import SessionTable
from tallyard.sources.table import Table
from tallyard.tables import ALL_TABLES, DATA_TABLES, FACT_TABLES, LOAD_METRICS, SESSIONS

_temp_view_lock = Lock()


class UnfinishedLoadError(RuntimeError):
    """The warehouse has an incomplete load that must be rerun first. Nothing was written."""


class Warehouse:
    """The tables under ``root``, on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def table(self, name: str) -> Table:
        if name == "sessions":
            return SessionTable(
                self.spark, self.root, SESSIONS, self._quarantine_sessions
            )
        return Table(self.spark, self.root, ALL_TABLES[name])

    def read(
        self, name: str, start_date: DateBound = None, end_date: DateBound = None
    ) -> DataFrame:
        """Read a table, optionally filtered to an inclusive range of UTC dates."""
        return self.table(name).read(start_date, end_date)

    def read_facts(
        self, start_date: DateBound = None, end_date: DateBound = None
    ) -> dict[str, DataFrame]:
        """Read all five fact tables, keyed by table name."""
        read_tasks = {
            name: partial(self.read, name, start_date, end_date) for name in FACT_TABLES
        }
        return run_concurrently(self.spark, read_tasks)

    def create_tables(self) -> None:
        """Create any missing tables."""
        for name in ALL_TABLES:
            self.table(name).create()

    def drop_tables(self) -> None:
        """Drop the tables managed by the warehouse and their data, ignoring missing tables."""
        run_concurrently(
            self.spark, {name: self.table(name).drop for name in ALL_TABLES}
        )

    def reset(self) -> None:
        """Recreate every table as an empty table."""
        run_concurrently(
            self.spark, {name: self.table(name).recreate for name in ALL_TABLES}
        )

    def copy_from(
        self, source: "Warehouse", names: Iterable[str] | None = None
    ) -> dict[str, int]:
        """Overwrite tables with those of another warehouse, regardless of the source layout.

        By default, all source tables are copied, including the record of loaded files. A source
        with an incomplete load is rejected, since the copy could not tell which parts were applied.
        """
        if source.root == self.root:
            raise ValueError("a warehouse cannot be copied onto itself")
        has_unfinished_write = any(
            source.table(name).unfinished_write() for name in ALL_TABLES
        )
        if has_unfinished_write or Ledger(self.spark, source.root).unfinished():
            raise UnfinishedLoadError(
                f"run the unfinished load of {source.root} again first"
            )
        if names is None:
            names = [name for name in ALL_TABLES if source.table(name).exists()]
        copy_tasks = {
            name: partial(self.table(name).replace, source.read(name)) for name in names
        }
        return run_concurrently(self.spark, copy_tasks)

    def table_stats(self, names: Iterable[str] = DATA_TABLES) -> DataFrame:
        """Return the ``row_count`` of each table, treating missing tables as empty."""

        def count_rows(name: str) -> DataFrame:
            table = self.table(name)
            df = table.read() if table.exists() else self.spark.range(0)
            return df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))

        return union_all(
            run_concurrently(
                self.spark, {n: partial(count_rows, n) for n in names}
            ).values()
        )

    def sql(self, statement: str, parameters: Sequence = ()) -> DataFrame:
        """Run Spark SQL against the warehouse tables, binding each ``?`` to a parameter.

        Parameters are bound as values, never interpolated into the SQL text. Tables are registered
        by name as temporary views only while the statement is analysed. Any existing temporary
        views with the same names are restored afterwards.
        """
        catalog = self.spark.catalog
        tables = {
            name: self.read(name) for name in ALL_TABLES if self.table(name).exists()
        }
        with _temp_view_lock:
            saved_views = {
                name: self.spark.table(name) for name in filter(self._is_view, tables)
            }
            try:
                for name, df in tables.items():
                    df.createOrReplaceTempView(name)
                return self.spark.sql(statement, args=list(parameters))
            finally:
                for name in tables:
                    catalog.dropTempView(name)
                for name, df in saved_views.items():
                    df.createTempView(name)

    def _quarantine_sessions(self, sessions: DataFrame, load_id: str) -> None:
        if sessions.isEmpty():
            return
        row_count = self.table("quarantine").append(
            get_quarantined_sessions(sessions), load_id
        )
        metrics_df = create_literal_df(
            self.spark, [("rejected", "sessions", row_count)], LOAD_METRICS.ddl
        )
        self.table("load_metrics").append(metrics_df, load_id)

    def _is_view(self, name: str) -> bool:
        catalog = self.spark.catalog
        return catalog.tableExists(name) and catalog.getTable(name).isTemporary
