"""Per-table commit log, stored as small metadata files in ``<root>/_history/<table>``."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallyard.sources import files
from tallyard.sources.file_streams import stream_files

WriteKind = Literal["append", "compact", "merge", "clear", "replace"]

# The table version ids that each kind of write regenerates.
_VERSIONS_BUMPED_BY_KIND = {
    "append": (),
    "compact": ("layout",),
    "merge": ("layout", "edition"),
    "clear": ("layout", "edition"),
    "replace": ("layout", "edition", "generation"),
}

_LOG_SCHEMA = (
    "number bigint, kind string, load_id string, rows bigint, folders array<string>"
)

# The latest commit is found by probing forward from a hint, which avoids listing the log.
_WRITES_PER_HINT = 4


@dataclass(frozen=True)
class Write:
    """A commit and the resulting table state. The defaults represent a table with no commits.

    Attributes:
        number: Commit sequence number. Starts at 1 and never resets.
        folders: The partition directories that received the ``rows``, if files were moved in.
        layout: Version id that changes whenever data files are overwritten.
        edition: Version id that changes when rows are updated or deleted, but not on compaction.
        generation: Version id that changes when the table is replaced, resetting its load history.
    """

    number: int = 0
    kind: WriteKind = "append"
    load_id: str = ""
    rows: int = 0
    folders: Sequence[str] = ()
    layout: str = "first"
    edition: str = "first"
    generation: str = "first"

    def followed_by(self, kind: WriteKind, load_id: str) -> "Write":
        # The first commit also bumps the edition, to distinguish tables recreated at the same path.
        bumped_fields = (
            _VERSIONS_BUMPED_BY_KIND[kind]
            if self.number
            else (*_VERSIONS_BUMPED_BY_KIND[kind], "edition")
        )
        versions = dict.fromkeys(bumped_fields, uuid.uuid4().hex)
        return replace(
            self,
            number=self.number + 1,
            kind=kind,
            load_id=load_id,
            rows=0,
            folders=(),
            **versions,
        )

    def to_note(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_note(cls, payload: str) -> "Write":
        return cls(**json.loads(payload))


class CommitLog:
    """Tracks a table's committed writes and the ids of its completed loads."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._log = f"{folder}/log"
        self.folder = folder

    def exists(self) -> bool:
        """Return whether the table has a commit log. Tables written by other tools do not."""
        return files.exists(self._spark, self._log)

    def create(self) -> None:
        files.make_folder(self._spark, self._log)

    def latest(self) -> Write:
        number = int(files.read_marker(self._spark, f"{self.folder}/search_from") or 0)
        while self.has(number + 1):
            number += 1
        if not number:
            return Write()
        return Write.from_note(files.read_marker(self._spark, self._entry(number)))

    def has(self, number: int) -> bool:
        return files.exists(self._spark, self._entry(number))

    def entries(self, numbers: range | None = None) -> DataFrame:
        """Read the commits with the given sequence numbers, or all commits by default.

        The columns are ``number``, ``kind``, ``load_id``, ``rows`` and ``folders``.
        """
        paths = (
            [files.escape_glob(self._entry(n)) for n in numbers]
            if numbers
            else self._log
        )
        return self._spark.read.json(paths, _LOG_SCHEMA, mode="FAILFAST")

    def stream(self) -> DataFrame:
        """Stream the :meth:`entries`. A commit appears only after all its rows are written."""
        return stream_files(self._spark, self._log, "json", _LOG_SCHEMA, None)

    def log(self, commit: Write) -> None:
        files.write_marker_atomically(
            self._spark, self._entry(commit.number), commit.to_note()
        )
        if commit.number % _WRITES_PER_HINT == 0:
            files.write_note(
                self._spark, f"{self.folder}/search_from", str(commit.number)
            )

    def rows_of(self, load_id: str) -> int | None:
        """Return a load's row count, or None if it has not completed in the current generation."""
        count = files.read_marker(
            self._spark, f"{self.folder}/{self.latest().generation}/{load_id}"
        )
        return int(count) if count else None

    def record(self, load_id: str, row_count: int) -> None:
        marker_path = f"{self.folder}/{self.latest().generation}/{load_id}"
        files.write_note(self._spark, marker_path, str(row_count))

    def _entry(self, number: int) -> str:
        return f"{self._log}/{number:012d}.json"
