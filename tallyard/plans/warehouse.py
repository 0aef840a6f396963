"""Named queries on the warehouse itself: row counts, integrity checks and ad hoc SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyard.feed import constraints
from tallyard.plans.dataset import read_tables
from tallyard.reports import inventory
from tallyard.sources.warehouse import Warehouse

TOOL_SUCCESS_STATEMENT = """
    SELECT tool_name,
           count(*) AS executions,
           count_if(success = ?) / count(*) AS success_rate,
           avg(duration_ms) AS avg_duration_ms
    FROM tool_results
    GROUP BY tool_name
    ORDER BY executions DESC, tool_name
"""


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each table. A missing table counts as empty."""
    return Warehouse(spark, data_dir).table_stats()


def orphan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored sessions whose email is missing from the employee directory."""
    orphans = constraints.orphan_sessions(
        *read_tables(spark, data_dir, ["sessions", "employees"])
    )
    event_count = col("event_count").try_cast("int")
    return orphans.select("session_id", "user_id", "email", "started_at", event_count)


def reconcile_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions missing from the sessions table or inconsistent with the fact tables."""
    warehouse = Warehouse(spark, data_dir)
    return inventory.reconcile_sessions(
        warehouse.read("sessions"), warehouse.read_facts()
    )


def adhoc_sql_tool_success(
    spark: SparkSession, data_dir: str, outcome: bool = True
) -> DataFrame:
    """Return each tool's share of executions with ``outcome``, as a parameterised SQL example."""
    return Warehouse(spark, data_dir).sql(TOOL_SUCCESS_STATEMENT, [outcome])
