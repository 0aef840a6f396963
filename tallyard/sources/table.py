"""A Parquet table with a declared schema and idempotent writes.

Plain Parquet has no transactions, so every write has three steps. First, all rows are written to a
staging directory. Next, the staged files are moved into the table or, for a merge, the affected
partitions are overwritten. Finally, the write is recorded in the commit log. Each write first
recovers any write interrupted after staging and skips loads that are already committed, so loads
are applied exactly once regardless of the order in which jobs fail and retry. A failure during
staging leaves the table unchanged.

A table must have only one writer at a time.
"""

import dataclasses
import posixpath
import uuid
from collections.abc import Callable, Mapping, Set
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, explode, expr, lit

from tallyard.functions.dates import DateBound
from tallyard.operators.filters import filter_dates, is_in_dates
from tallyard.operators.joins import union_all
from tallyard.sources import files
from tallyard.sources.file_streams import stream_files
from tallyard.sources.history import CommitLog, Write, WriteKind
from tallyard.sources.literals import create_literal_df
from tallyard.sources.lookups import bloom_filter_options
from tallyard.tables import LOAD_NUMBER, TableSpec

LOAD_ID = "load_id"

WriteMode = Literal["append", "replace", "fail"]


class ConstraintError(ValueError):
    """Rows violate the table's schema or constraints. Nothing was written."""


class TableNotEmptyError(RuntimeError):
    """A write in ``fail`` mode targeted a non-empty table. Nothing was written."""


def new_load_id() -> str:
    return f"load-{uuid.uuid4().hex}"


class Table:
    """A Parquet table stored at ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.root = root
        self.path = f"{root}/{spec.name}.parquet"
        self.history = CommitLog(spark, f"{root}/_history/{spec.name}")
        self._staging = f"{root}/_staging/{spec.name}"
        self._date_folders = [spec.date_partition] if spec.date_partition else []
        audit_columns = {
            f"{LOAD_ID} string": spec.stamped,
            f"{LOAD_NUMBER} bigint": spec.numbered,
        }
        self._ddl = ", ".join([spec.ddl, *filter(audit_columns.get, audit_columns)])
        null_checks = (f"`{name}` IS NULL" for name in spec.required)
        self._lacks_required_column = " OR ".join(["false", *null_checks])

    def exists(self) -> bool:
        """Return whether the table has been created and not dropped, even if it is empty."""
        return files.exists(self.spark, self.path) and not self._is_dropped()

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not files.exists(self.spark, self.path):
            self.history.create()
            files.make_folder(self.spark, self.path)
        elif self._is_dropped():
            self.recreate()

    def recreate(self) -> None:
        """Reset the table to an empty state with no recorded loads."""
        self.replace(self._no_rows())

    def drop(self) -> None:
        """Drop the table and its data if it exists, leaving a tombstone in its directory."""
        if self.exists():
            self.recreate()
            files.write_note(self.spark, f"{self.path}/_DROPPED")

    def clear(self) -> None:
        """Truncate the table but keep its load history, so retried loads do not restore rows."""
        self._finish_write()
        self._move_in(self._no_rows(), "clear", new_load_id())

    def stored_rows(self) -> DataFrame:
        """Read the table's files with all stored columns, including the partition column."""
        return self.spark.read.schema(self._ddl).parquet(self.path)

    def read(
        self, start_date: DateBound = None, end_date: DateBound = None
    ) -> DataFrame:
        """Read the table, filtering by date range if it has a time column."""
        df = self.stored_rows().drop(LOAD_NUMBER)
        if self.spec.time_column is None:
            return df
        return filter_dates(df, start_date, end_date, self.spec.time_column)

    def read_loads(self, after: int | None, through: int) -> DataFrame:
        """Read the rows added to a ``numbered`` table by the commits in ``(after, through]``.

        Only the directories touched by those commits are listed. Within them, Parquet statistics
        prune files from other loads, as well as their pages in compacted files. If ``after`` is
        None, return all rows as of commit ``through``.
        """
        load_number = col(LOAD_NUMBER)
        if after is None:
            df = self.stored_rows().where(
                load_number.isNull() | (load_number <= through)
            )
        elif folders := self._folders_appended_to(range(after + 1, through + 1)):
            reader = self.spark.read.schema(self._ddl).option("basePath", self.path)
            df = reader.parquet(*folders).where(load_number.between(after + 1, through))
        else:
            df = self._no_rows()
        return df.select(*self.spec.columns)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's files as a stream, starting from the beginning.

        The layout version is stored in the time column's metadata so reports can detect rewrites.
        """
        metadata = {
            "root": self.root,
            "table": self.spec.name,
            "layout": self.history.latest().layout,
        }
        df = stream_files(
            self.spark, self.path, "parquet", self.spec.ddl, files_per_batch
        )
        return df.withMetadata(self.spec.time_column or df.columns[0], metadata)

    def has_load(self, load_id: str) -> bool:
        return self.history.rows_of(load_id) is not None

    def write(self, rows: DataFrame, mode: WriteMode = "append") -> int:
        """Validate rows against the table's constraints, write them and return the row count.

        Columns are matched by name, and missing columns use their defaults. ``replace`` deletes
        the existing rows even if the input is empty, and the input may be derived from the table
        itself. ``fail`` appends only to an empty table. The input is evaluated once, and
        validation runs against the staged files.
        """
        if mode not in ("append", "replace", "fail"):
            raise ValueError(f"unknown write mode {mode!r}")
        self.settle()
        if mode == "fail" and self.exists() and not self.read().isEmpty():
            raise TableNotEmptyError(f"{self.spec.name} already has rows")

        def validate(staged_df: DataFrame) -> None:
            self._refuse_nulls(staged_df)
            self._refuse_repeated_keys(
                staged_df, beside_stored=mode == "append" and self.exists()
            )

        kind = "replace" if mode == "replace" or not self.exists() else "append"
        if kind == "append":
            self._refuse_flat_layout()
        return self._move_in(rows, kind, new_load_id(), validate)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with already validated rows."""
        self._finish_write()
        return self._move_in(rows, "replace", new_load_id())

    def append(self, rows: DataFrame, load_id: str | None = None) -> int:
        """Append already validated rows and return the row count. Idempotent per load ID."""
        load_id = load_id or new_load_id()
        self._prepare_write()
        row_count = self.history.rows_of(load_id)
        return (
            self._move_in(rows, "append", load_id) if row_count is None else row_count
        )

    def rewrite(
        self, load_id: str, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Rewrite part of the table from its existing rows. Idempotent per load ID.

        ``merge_fn`` maps the stored rows to the full new contents of the affected date partitions,
        or of the whole table if it is unpartitioned. Its result is returned, including any extra
        columns, and stays readable until the table's next write. Retrying the load after a later
        write returns an empty DataFrame.
        """
        self._prepare_write()
        merged_df = merge_fn(self._with_date_partition(self.stored_rows()))
        if not self.has_load(load_id):
            self._write_back(merged_df, "merge", load_id)
        elif self._last_staged().load_id != load_id:
            return merged_df.limit(0)
        return self.spark.read.schema(merged_df.schema).parquet(self._staging)

    def compact(self, dates: Set[str | None]) -> None:
        """Compact the given date partitions, or the whole table if it is unpartitioned."""
        self._prepare_write()
        df = self._with_date_partition(self.stored_rows())
        partition_col = self.spec.date_partition
        selected_df = (
            df.where(is_in_dates(partition_col, dates)) if partition_col else df
        )
        self._write_back(selected_df, "compact", new_load_id())

    def unfinished_write(self) -> Write | None:
        """Return the staged but uncommitted write, if any. It may be partially applied."""
        write = self._last_staged()
        return write if write.number and not self.history.has(write.number) else None

    def settle(self) -> None:
        """Complete any write left unfinished by an interrupted job."""
        self._finish_write()

    def was_overwritten_since(self, layout: str) -> bool:
        """Return whether any files of the given layout version were or are being overwritten."""
        # Order matters: an overwrite that commits between the two reads is seen by one of them.
        writes = (self.unfinished_write(), self.history.latest())
        return any(write.layout != layout for write in writes if write)

    def _finish_write(self) -> None:
        if write := self.unfinished_write():
            self._publish(write)

    def _prepare_write(self) -> None:
        self.settle()
        self.create()
        self._refuse_flat_layout()

    def _is_dropped(self) -> bool:
        return files.exists(self.spark, f"{self.path}/_DROPPED")

    def _no_rows(self) -> DataFrame:
        return create_literal_df(self.spark, [], self.spec.ddl)

    def _folders_appended_to(self, commit_numbers: range) -> list[str]:
        if not commit_numbers:
            return []
        folders = (
            self.history.entries(commit_numbers)
            .select(explode("folders"))
            .distinct()
            .collect()
        )
        return [
            files.escape_glob(posixpath.join(self.path, folder))
            for (folder,) in folders
        ]

    def _move_in(
        self,
        rows: DataFrame,
        kind: WriteKind,
        load_id: str,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> int:
        write = self.history.latest().followed_by(kind, load_id)
        row_count = self._save(
            self._conform(rows, write), self._staging, files.STATIC_OVERWRITE_OPTIONS
        )
        if validate:
            validate(self._staged_rows())
        folders = sorted(
            files.list_parquet_files(
                self.spark, self._staging, bool(self._date_folders)
            )
        )
        self._publish(
            self._note_staged(
                dataclasses.replace(write, rows=row_count, folders=folders)
            )
        )
        return row_count

    def _write_back(self, rows: DataFrame, kind: WriteKind, load_id: str) -> None:
        options = files.STATIC_OVERWRITE_OPTIONS | files.COMMITTER_V2_OPTIONS
        rows.write.options(**options).parquet(self._staging, "overwrite")
        self._publish(
            self._note_staged(self.history.latest().followed_by(kind, load_id))
        )

    def _note_staged(self, write: Write) -> Write:
        files.write_note(self.spark, f"{self._staging}/_STAGED", write.to_note())
        return write

    def _last_staged(self) -> Write:
        marker = files.read_marker(self.spark, f"{self._staging}/_STAGED")
        return Write.from_note(marker) if marker else Write()

    def _staged_rows(self) -> DataFrame:
        partition_fields = [
            f"{name} date"
            for name in self._date_folders
            if name not in self.spec.columns
        ]
        return self.spark.read.schema(
            ", ".join([self._ddl, *partition_fields])
        ).parquet(self._staging)

    def _publish(self, write: Write) -> None:
        if write.kind in ("merge", "compact"):
            write = dataclasses.replace(
                write, rows=self._overwrite(self._staged_rows())
            )
        elif write.kind != "append" and not files.exists(
            self.spark, f"{self._staging}/_MOVING"
        ):
            self._discard_rows()
            files.write_note(self.spark, f"{self._staging}/_MOVING")
        if write.rows and write.folders:
            files.move_parquet_files(
                self.spark, self._staging, self.path, bool(self._date_folders)
            )
        if write.kind in ("append", "merge"):
            self.history.record(write.load_id, write.rows)
        self.history.log(write)

    def _overwrite(self, rows: DataFrame) -> int:
        return self._save(rows, self.path, files.DYNAMIC_OVERWRITE_OPTIONS)

    def _discard_rows(self) -> None:
        if not files.exists(self.spark, self.path):
            files.make_folder(self.spark, self.path)
        elif not files.is_empty_folder(self.spark, self.path):
            empty_writer = self._conform(self._no_rows(), Write()).write.options(
                **files.STATIC_OVERWRITE_OPTIONS
            )
            empty_writer.parquet(self.path, "overwrite", self._date_folders)

    def _save(
        self, rows: DataFrame, path: str, overwrite_options: Mapping[str, str]
    ) -> int:
        # Rebalance by date so late events do not produce a small file per task, and skewed dates
        # are split across tasks. Unpartitioned tables rebalance by key, so a recomputed row goes
        # to the same task even if its floating-point sums round differently.
        rebalanced_df = rows.hint("rebalance", *(self._date_folders or self.spec.key))
        observation = Observation()
        observed_df = rebalanced_df.observe(observation, count("*").alias("rows"))
        if self.spec.sorted_by:
            observed_df = observed_df.sortWithinPartitions(
                *self._date_folders, self.spec.sorted_by
            )
        options = {
            **overwrite_options,
            **files.COMMITTER_V2_OPTIONS,
            **bloom_filter_options(self.spec.indexed),
        }
        observed_df.write.options(**options).parquet(
            path, "overwrite", self._date_folders
        )
        return observation.get["rows"]

    def _conform(self, rows: DataFrame, write: Write) -> DataFrame:
        spec, input_columns = self.spec, set(rows.columns)
        if unknown := input_columns - {
            *spec.columns,
            *self._date_folders,
            LOAD_ID,
            LOAD_NUMBER,
        }:
            raise ConstraintError(f"{spec.name} has no column {sorted(unknown)}")
        if missing := set(spec.required) - input_columns:
            raise ConstraintError(f"{spec.name} requires {sorted(missing)}")

        def conform_column(name: str) -> Column:
            value = (
                f"`{name}`"
                if name in input_columns
                else spec.defaults.get(name, "NULL")
            )
            return expr(f"CAST({value} AS {spec.columns[name]}) AS `{name}`")

        columns = list(map(conform_column, spec.columns))
        if spec.stamped:
            load_id_col = (
                col(LOAD_ID) if LOAD_ID in input_columns else lit(write.load_id)
            )
            columns.append(load_id_col.alias(LOAD_ID))
        if spec.numbered:
            columns.append(lit(write.number).cast("bigint").alias(LOAD_NUMBER))
        return self._with_date_partition(rows.select(*columns))

    def _with_date_partition(self, rows: DataFrame) -> DataFrame:
        partition_col = self.spec.date_partition
        if partition_col is None:
            return rows
        if partition_col in rows.columns:
            return rows.withColumn(partition_col, col(partition_col).cast("date"))
        return rows.withColumn(
            partition_col, self.spec.partition_of(self.spec.time_column)
        )

    def _refuse_nulls(self, rows: DataFrame) -> None:
        required = self.spec.required
        if (
            invalid_row := rows.select(*required)
            .where(self._lacks_required_column)
            .first()
        ):
            null_columns = [name for name in required if invalid_row[name] is None]
            raise ConstraintError(
                f"{self.spec.name} does not allow null in {null_columns}"
            )

    def _refuse_repeated_keys(self, rows: DataFrame, beside_stored: bool) -> None:
        if not self.spec.key:
            return
        dfs = [rows, *([self.read()] if beside_stored else [])]
        key_counts = union_all(dfs).groupBy(*self.spec.key).count()
        if duplicate_key := key_counts.where("count > 1").drop("count").first():
            raise ConstraintError(
                f"{self.spec.name} would hold {duplicate_key.asDict()} twice"
            )

    def _refuse_flat_layout(self) -> None:
        """Reject top-level data files, which Spark ignores once partition directories exist."""
        if self._date_folders and files.has_parquet_files(self.spark, self.path):
            raise ConstraintError(
                f"{self.path} is not partitioned; use Warehouse.copy_from first"
            )
