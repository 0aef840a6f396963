"""A merge-on-read session table, where the cost of ingesting a batch depends only on its size."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trunc, when

from tallyard.feed.sessions import combine_sessions
from tallyard.functions.dates import DateBound, date_literal, week_start
from tallyard.operators.filters import collect_distinct_dates, filter_dates, is_in_dates
from tallyard.operators.joins import broadcast_if_small, union_all
from tallyard.sources import files
from tallyard.sources.lookups import filter_by_keys
from tallyard.sources.scratch import Scratch
from tallyard.sources.table import Table
from tallyard.tables import TableSpec

# Compact once pending deltas reach this fraction of the table's size in bytes. This keeps total
# compaction work proportional to the data added, regardless of table size.
COMPACTION_THRESHOLD = 0.25

# Receives sessions that violate the table's constraints, and an id to handle them idempotently.
QuarantineHandler = Callable[[DataFrame, str], None]


def _merge_sessions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge sessions. Timestamp ties go to the lower entry id, or else to the stored row."""
    if "first_entry_id" not in stored.columns:
        stored = stored.withColumn("first_entry_id", lit(""))
        incoming = incoming.drop("first_entry_id")
    inputs = [stored.withColumn("is_stored", lit(True)), incoming.drop("filed_week")]

    is_new = count("is_stored") == 0
    filed_week = when(is_new, week_start(F.min("started_at"))).otherwise(
        F.max("filed_week")
    )
    action = when(is_new, "inserted").otherwise("updated")
    return combine_sessions(
        union_all(inputs),
        "first_entry_id",
        filed_week.alias("filed_week"),
        action.alias("merge_action"),
    )


class SessionTable(Table):
    """A table with one row per session, even when a session spans multiple deliveries.

    Merging rewrites whole weekly partitions, which is too expensive for every micro-batch or
    backlog batch. These instead append partial sessions (deltas) to ``<name>_pieces``. Until
    :meth:`fold` compacts the deltas into the table, reads merge them with the stored rows, which
    are looked up using Bloom filters on the session id.

    All pending deltas count as one delivery, regardless of batching: they are combined before the
    table's constraints apply. Sessions still missing a required column are excluded from reads,
    and compaction passes them to ``quarantine``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        quarantine: QuarantineHandler | None = None,
    ):
        super().__init__(spark, root, spec)
        columns = {**spec.columns, "first_entry_id": "string"}
        delta_spec = replace(
            spec, name=f"{spec.name}_pieces", columns=columns, indexed=None
        )
        self._pieces = Table(spark, root, delta_spec)
        self._set_aside = quarantine

    def read(
        self, start_date: DateBound = None, end_date: DateBound = None
    ) -> DataFrame:
        """Read the sessions that start within a date range, with pending deltas merged in.

        A session's start time comes from its stored row or one of its deltas. Stored rows outside
        the range therefore only need to be looked up for deltas that start within it.
        """
        stored = self._with_date_partition(self.stored_rows())
        in_range = filter_dates(stored, start_date, end_date, "started_at")
        if start_date is not None:
            # A session's start only ever moves earlier, so earlier partitions can be pruned.
            first_week = trunc(date_literal(start_date), "week")
            in_range = in_range.where(
                coalesce(col("filed_week") >= first_week, lit(True))
            )
        if not self._has_waiting_pieces():
            return in_range

        pending = self._storable(self._waiting_sessions())
        ids = broadcast_if_small(pending.select("session_id"))
        matched, unchanged = (
            in_range.join(ids, "session_id", how) for how in ("semi", "anti")
        )
        if (start_date, end_date) != (None, None):
            deltas_in_range = self._pieces.read(start_date, end_date)
            base_rows = self._rows_of(stored, deltas_in_range)
            matched = matched.join(deltas_in_range, "session_id", "anti").unionByName(
                base_rows
            )
        merged = _merge_sessions(matched, pending).select(*stored.columns)
        return unchanged.unionByName(
            filter_dates(merged, start_date, end_date, "started_at")
        )

    def find(self, ids: DataFrame) -> DataFrame:
        """Look up sessions whose ``session_id`` is in ``ids``, with pending deltas merged in."""
        matched = self._rows_of(self._with_date_partition(self.stored_rows()), ids)
        if not self._has_waiting_pieces():
            return matched
        pending = self._storable(self._waiting_sessions()).join(
            ids, "session_id", "semi"
        )
        return _merge_sessions(matched, pending).select(*matched.columns)

    def merge(self, incoming: DataFrame, load_id: str) -> DataFrame:
        """Upsert sessions, extending existing ones, and return the inserted and updated rows.

        A session's attributes come from the row that starts first. The result includes a
        ``merge_action`` column. Only weekly partitions with a changed row are rewritten.
        """
        with Scratch(self.spark) as scratch:

            def rebuild_partitions(stored: DataFrame) -> DataFrame:
                changed = scratch.table(
                    _merge_sessions(self._rows_of(stored, incoming), incoming)
                )
                is_affected = is_in_dates(
                    "filed_week", collect_distinct_dates(changed, "filed_week")
                )
                changed_ids = broadcast_if_small(changed.select("session_id"))
                unchanged = stored.where(is_affected).join(
                    changed_ids, "session_id", "anti"
                )
                return union_all([changed, unchanged])

            return self.rewrite(load_id, rebuild_partitions).where(
                "merge_action IS NOT NULL"
            )

    def add_pieces(self, incoming: DataFrame, load_id: str) -> int:
        """Append deltas for the next compaction without reading the table. Return the row count."""
        self._prepare_write()
        return self._pieces.append(incoming.select(*self._pieces.spec.columns), load_id)

    def is_fold_due(self) -> bool:
        """Return whether the deltas have reached :data:`COMPACTION_THRESHOLD` of the table size."""
        delta_bytes, table_bytes = (
            files.size_in_bytes(self.spark, t.path) for t in (self._pieces, self)
        )
        return delta_bytes >= COMPACTION_THRESHOLD * table_bytes

    def fold(self) -> DataFrame:
        """Compact pending deltas into the table with :meth:`merge`. Read results do not change."""
        self.settle()
        self._pieces.settle()
        if not self._has_waiting_pieces():
            return self._no_rows().withColumn("merge_action", lit(None).cast("string"))
        merged = self.merge(self._storable(self._waiting_sessions()), self._fold_id())
        self.settle()
        return merged

    def settle(self) -> None:
        """Extend recovery to complete a compaction whose deltas are merged but not yet cleared."""
        super().settle()
        if self.has_load(compaction_id := self._fold_id()):
            if self._set_aside and not self._pieces.unfinished_write():
                pending = self._waiting_sessions()
                self._set_aside(
                    pending.where(self._lacks_required_column), compaction_id
                )
            self._pieces.clear()

    def _discard_rows(self) -> None:
        if self._pieces.exists():
            self._pieces.recreate()
        super()._discard_rows()

    def _rows_of(self, stored: DataFrame, ids: DataFrame) -> DataFrame:
        return filter_by_keys(stored, ids, "session_id", "filed_week")

    def _has_waiting_pieces(self) -> bool:
        has_files = files.has_parquet_files(self.spark, f"{self._pieces.path}/*=*")
        return has_files and not self.has_load(self._fold_id())

    def _waiting_sessions(self) -> DataFrame:
        return combine_sessions(self._pieces.read(), "first_entry_id")

    def _storable(self, sessions: DataFrame) -> DataFrame:
        return sessions.where(f"NOT ({self._lacks_required_column})")

    def _fold_id(self) -> str:
        """Return the load id for the current compaction.

        It is stable until the deltas are cleared, so an interrupted compaction is not reapplied.
        """
        return f"fold-{self._pieces.history.latest().edition}"
