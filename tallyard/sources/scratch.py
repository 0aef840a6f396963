"""Scratch tables on the cluster's shared storage, which survive executor loss.

The root directory is the session's ``spark.checkpoint.dir``, falling back to ``_scratch`` under
``spark.sql.warehouse.dir``. All data is written to new, uniquely named subdirectories, and only
those subdirectories are ever deleted.
"""

import uuid
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyard.sources.files import locate

_current_scratch: ContextVar["Scratch | None"] = ContextVar(
    "innermost_scratch", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch").rstrip(
        "/"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch directory that is deleted when the application exits."""
    folder = f"{_get_scratch_root(spark)}/tallyard-{uuid.uuid4().hex}"
    file_system, path = locate(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and store it in a scratch table.

    This truncates its lineage and gives Spark accurate size statistics for join planning.
    The table lives as long as the innermost open :class:`Scratch`, or the application if none.
    """
    return (_current_scratch.get() or Scratch(df.sparkSession)).table(df)


class Scratch:
    """Context manager that deletes its scratch tables on exit.

    This includes tables that reports and operators :func:`materialize` inside the context,
    so a long-running application should build and write each report within one.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._outer = _current_scratch.get()
        self._folders: dict[DataFrame, str] = {}

    def table(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` to a new scratch table and return a DataFrame that reads it."""
        folder = create_scratch_folder(self._spark)
        try:
            df.write.parquet(folder, "append", list(partition_by))
        except BaseException:
            self._remove(folder)
            raise
        table = self._spark.read.schema(df.schema).parquet(folder)
        self._folders[table] = folder
        return table

    def release(self, table: DataFrame) -> None:
        """Delete one of this context's tables early. It must not be read afterwards."""
        self._remove(self._folders.pop(table))

    def keep(self, table: DataFrame) -> DataFrame:
        """Transfer a table to the enclosing scope, as if it had been materialized there."""
        folder = self._folders.pop(table)
        if self._outer:
            self._outer._folders[table] = folder
        return table

    def _remove(self, folder: str) -> None:
        file_system, path = locate(self._spark, folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)

    def __enter__(self) -> "Scratch":
        self._token = _current_scratch.set(self)
        return self

    def __exit__(self, *_) -> None:
        _current_scratch.reset(self._token)
        for table in list(self._folders):
            self.release(table)
