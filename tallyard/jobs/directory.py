"""Sync the employee directory with the staff roster.

Both jobs overwrite ``roster_quarantine`` with their rejected records. A file whose header does not
match the expected columns raises ``RosterHeaderError`` before any table is modified.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyard.feed import roster
from tallyard.sources.roster_files import read_roster
from tallyard.sources.scratch import Scratch
from tallyard.sources.table import new_load_id
from tallyard.sources.warehouse import Warehouse


@contextmanager
def _stage_roster_employees(
    warehouse: Warehouse, roster_path: str
) -> Iterator[DataFrame]:
    with Scratch(warehouse.spark) as scratch:
        validated_df = scratch.table(
            roster.validate_roster(read_roster(warehouse.spark, roster_path))
        )
        warehouse.table("roster_quarantine").replace(
            roster.get_rejected_records(validated_df)
        )
        yield roster.get_accepted_employees(validated_df)


def replace_employees(
    spark: SparkSession, roster_path: str, warehouse_path: str
) -> int:
    """Overwrite the directory with the roster's valid records and return the row count."""
    warehouse = Warehouse(spark, warehouse_path)
    with _stage_roster_employees(warehouse, roster_path) as incoming_df:
        return warehouse.table("employees").replace(incoming_df)


def upsert_employees(
    spark: SparkSession, roster_path: str, warehouse_path: str
) -> DataFrame:
    """Upsert the roster into the directory. Returns the new directory with ``merge_action``."""
    warehouse = Warehouse(spark, warehouse_path)
    with _stage_roster_employees(warehouse, roster_path) as incoming_df:
        return warehouse.table("employees").rewrite(
            new_load_id(),
            lambda existing_df: roster.merge_employees(existing_df, incoming_df),
        )
