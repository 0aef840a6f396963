"""Update a summary incrementally from fact tables, using commit numbers as offsets.

File names cannot track progress reliably, because compaction rewrites existing rows into new files.
Each fact row permanently stores the number of the commit that added it, so a summary only needs to
track the last processed commit of each table.

Each cursor step is persisted before the summary is updated. An interrupted step is replayed with
the same rows and load ID, even after compaction. Completion is recorded in a second marker file, so
a crash while writing one marker leaves the other intact.
"""

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallyard.jobs.summaries import Summary
from tallyard.sources import files
from tallyard.sources.scratch import Scratch
from tallyard.sources.table import Table, new_load_id

logger = logging.getLogger(__name__)

# Limits the commit log entries per step, and the work lost to a failure during a large backlog.
WRITES_PER_STEP = 1_000


@dataclass(frozen=True)
class CursorStep:
    """The commit ranges ``(after, through]`` to process, keyed by table name.

    ``after`` is empty for a full rebuild of the summary. The commit numbers are valid as long as
    the fact tables' ``editions`` are unchanged.
    """

    editions: Mapping[str, str]
    after: Mapping[str, int]
    through: Mapping[str, int]
    load_id: str = field(default_factory=new_load_id)
    is_done: bool = False


def _iter_pending_steps(
    last_step: CursorStep, end_offsets: Mapping[str, int]
) -> Iterator[CursorStep]:
    """Yield the steps needed to reach ``end_offsets``, with ``last_step`` first if unfinished."""
    if not last_step.is_done:
        yield last_step
    while (after := last_step.through) != end_offsets:
        through = {
            name: min(end_offsets[name], after.get(name, 0) + WRITES_PER_STEP)
            for name in end_offsets
        }
        last_step = CursorStep(last_step.editions, after, through)
        yield last_step


class _ConcurrentOverwriteError(Exception):
    """Files were overwritten during a read, so rows may be missing or duplicated."""


class LoadCursor:
    """Tracks a summary's offsets in its source tables, using marker files prefixed with ``path``.

    Rows from ``fact_tables`` are aggregated. ``labels`` are dimension tables that are only joined
    to the report, which is recomputed when they change.
    """

    def __init__(
        self,
        summary: Summary,
        fact_tables: Sequence[Table],
        path: str,
        labels: Sequence[Table] = (),
    ):
        self._summary = summary
        self._facts = {table.spec.name: table for table in fact_tables}
        self._labels = {table.spec.name: table for table in labels}
        self._tables = self._facts | self._labels
        self._begun, self._done = path, f"{path}-done"

    def last_step(self) -> CursorStep | None:
        started = self._read(self._begun)
        completed = self._read(self._done)
        return (
            completed
            if started is None or (completed and completed.load_id == started.load_id)
            else started
        )

    def catch_up(self) -> bool:
        """Process new loads since the last call, or rebuild the summary if fact rows were replaced.

        Loads may run concurrently. If a table is being compacted or refreshed, the current step is
        not applied and False is returned. Retry once that write appears in the table's commit log.
        """
        latest_writes = {
            name: table.history.latest() for name, table in self._tables.items()
        }
        editions = {name: latest_writes[name].edition for name in self._facts}
        end_offsets = {name: write.number for name, write in latest_writes.items()}
        layouts = {name: write.layout for name, write in latest_writes.items()}

        last_step = self.last_step()
        needs_rebuild = last_step is None or last_step.editions != editions
        steps = (
            [CursorStep(editions, {}, end_offsets)]
            if needs_rebuild
            else _iter_pending_steps(last_step, end_offsets)
        )
        try:
            for step in steps:
                self._take(step, layouts)
        except (_ConcurrentOverwriteError, PySparkException, Py4JJavaError):
            if not self._was_overwritten(layouts):
                raise
            logger.info(
                "%s waits for a table that is being rewritten", self._summary.name
            )
            return False
        return True

    def _take(self, step: CursorStep, layouts: Mapping[str, str]) -> None:
        summary = self._summary
        self._refuse_overwritten(layouts)
        if step != self._read(self._begun):
            self._store(step)
        fact_dfs = (
            table.read_loads(step.after.get(name), step.through[name])
            for name, table in self._facts.items()
        )
        with Scratch(summary.spark) as scratch:
            aggregated_df = scratch.table(summary.summed(summary.terms(*fact_dfs)))
            self._refuse_overwritten(layouts)
            if step.after:
                summary.add(aggregated_df, step.load_id)
            else:
                summary.replace(aggregated_df)
        if step.after and any(
            step.after.get(name) != step.through[name] for name in self._labels
        ):
            summary.derive_all()
        self._store(replace(step, is_done=True))
        logger.info(
            "%s has counted the loads through %s", summary.name, dict(step.through)
        )

    def _store(self, step: CursorStep) -> None:
        path = self._done if step.is_done else self._begun
        files.write_note(self._summary.spark, path, json.dumps(asdict(step)))

    def _read(self, path: str) -> CursorStep | None:
        try:
            return CursorStep(
                **json.loads(files.read_marker(self._summary.spark, path))
            )
        except json.JSONDecodeError:
            return None

    def _was_overwritten(self, layouts: Mapping[str, str]) -> bool:
        return any(
            table.was_overwritten_since(layouts[name])
            for name, table in self._tables.items()
        )

    def _refuse_overwritten(self, layouts: Mapping[str, str]) -> None:
        if self._was_overwritten(layouts):
            raise _ConcurrentOverwriteError
