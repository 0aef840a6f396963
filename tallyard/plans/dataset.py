"""Access to the dataset directory that named queries read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyard.functions.dates import DateBound
from tallyard.sources.lines import read_lines, read_log_lines
from tallyard.sources.warehouse import Warehouse


class Dataset(Warehouse):
    """A warehouse plus its next delivery, staged as raw line archives awaiting ingestion."""

    @property
    def log_path(self) -> str:
        return f"{self.root}/telemetry_lines.parquet"

    @property
    def roster_path(self) -> str:
        return f"{self.root}/roster_lines.parquet"

    def log_lines(self) -> DataFrame:
        return read_log_lines(self.spark, self.log_path)

    def roster_lines(self) -> DataFrame:
        return read_lines(self.spark, self.roster_path)


def read_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    start_date: DateBound = None,
    end_date: DateBound = None,
) -> list[DataFrame]:
    """Read tables in the given order, applying the date filter to those with a time column."""
    warehouse = Warehouse(spark, data_dir)
    return [warehouse.read(name, start_date, end_date) for name in table_names]
