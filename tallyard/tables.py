"""Warehouse table definitions: schemas, constraints and storage layout."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column

from tallyard.functions.dates import utc_date, week_start

LOAD_NUMBER = "load_number"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and storage layout, shared by readers and writers.

    Attributes:
        columns: SQL type of each column, in order.
        required: Non-nullable columns.
        defaults: Default SQL expressions for columns a writer omits. Other omitted columns are null.
        key: Primary key columns, if any.
        time_column: Timestamp column used for date range filters.
        date_partition: Date column the table is partitioned by.
        partition_of: Derives the partition column from ``time_column`` when the input lacks it.
        stamped: Whether each row also stores the ``load_id`` of the load that wrote it.
        numbered: Whether data files also store each row's ``load_number``, its write's position in
            the table's log. This keeps a load's rows identifiable after file compaction.
        sorted_by: Sort column within each file, so that range filters read few pages.
        indexed: Column with a Bloom filter, so that point lookups read few files.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    time_column: str | None = None
    date_partition: str | None = None
    partition_of: Callable[[str], Column] = utc_date
    stamped: bool = False
    numbered: bool = False
    sorted_by: str | None = None
    indexed: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )


def _build_fact_table_spec(
    name: str,
    columns: Mapping[str, str],
    required: tuple[str, ...] = (),
    defaults: Mapping[str, str] | None = None,
) -> TableSpec:
    common_columns = {
        "session_id": "string",
        "user_id": "string",
        "email": "string",
        "timestamp": "timestamp",
    }
    return TableSpec(
        name,
        {**common_columns, **columns},
        required=("session_id", "user_id", "timestamp", *required),
        defaults=defaults or {},
        time_column="timestamp",
        date_partition="event_date",
        numbered=True,
        sorted_by=LOAD_NUMBER,
    )


ROSTER_COLUMNS = ("email", "full_name", "practice", "level", "location")

EMPLOYEES = TableSpec(
    "employees",
    {**dict.fromkeys(ROSTER_COLUMNS, "string"), "created_at": "timestamp"},
    required=ROSTER_COLUMNS,
    defaults={"created_at": "current_timestamp()"},
    key=("email",),
)

# The columns that describe a session's user and client. They all come from its first event.
SESSION_DETAIL_COLUMNS = (
    "user_id",
    "email",
    "organization_id",
    "terminal_type",
    "os_type",
    "os_version",
    "host_arch",
    "host_name",
    "service_version",
)

# A session is partitioned by its start week as of its first write. Late-arriving events can change
# its start time but never its partition, so a merge rewrites only the affected partitions.
SESSIONS = TableSpec(
    "sessions",
    {
        "session_id": "string",
        **dict.fromkeys(SESSION_DETAIL_COLUMNS, "string"),
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "event_count": "bigint",
    },
    required=("session_id", "user_id"),
    defaults={"event_count": "0"},
    key=("session_id",),
    time_column="started_at",
    date_partition="filed_week",
    partition_of=week_start,
    sorted_by="started_at",
    indexed="session_id",
)

API_REQUESTS = _build_fact_table_spec(
    "api_requests",
    {
        "model": "string",
        "input_tokens": "int",
        "output_tokens": "int",
        "cache_creation_tokens": "int",
        "cache_read_tokens": "int",
        "cost_usd": "double",
        "duration_ms": "int",
    },
    required=("model", "input_tokens", "output_tokens", "cost_usd", "duration_ms"),
    defaults={"cache_creation_tokens": "0", "cache_read_tokens": "0"},
)

TOOL_DECISIONS = _build_fact_table_spec(
    "tool_decisions",
    {"tool_name": "string", "decision": "string", "source": "string"},
    required=("tool_name", "decision"),
)

TOOL_RESULTS = _build_fact_table_spec(
    "tool_results",
    {
        "tool_name": "string",
        "success": "boolean",
        "duration_ms": "int",
        "decision_source": "string",
        "decision_type": "string",
        "result_size_bytes": "int",
    },
    required=("tool_name", "success", "duration_ms"),
)

USER_PROMPTS = _build_fact_table_spec(
    "user_prompts", {"prompt_length": "int"}, required=("prompt_length",)
)

API_ERRORS = _build_fact_table_spec(
    "api_errors",
    {
        "model": "string",
        "error_message": "string",
        "status_code": "string",
        "attempt": "int",
        "duration_ms": "int",
    },
)

QUARANTINE = TableSpec(
    "quarantine",
    {
        "line_id": "bigint",
        "entry_pos": "int",
        "file_name": "string",
        "entry_id": "string",
        "body": "string",
        "stage": "string",
        "reasons": "array<string>",
        "raw_text": "string",
    },
    stamped=True,
)

ROSTER_QUARANTINE = TableSpec(
    "roster_quarantine",
    {
        "line_id": "bigint",
        "file_name": "string",
        "reason": "string",
        "raw_text": "string",
    },
)

LOAD_METRICS = TableSpec(
    "load_metrics",
    {"section": "string", "name": "string", "value": "bigint"},
    stamped=True,
)

LOADED_FILES = TableSpec(
    "loaded_files",
    {
        "delivery_id": "string",
        "source": "string",
        "file_name": "string",
        "file_bytes": "bigint",
        "finished": "boolean",
        "recorded_at": "timestamp",
    },
    defaults={"recorded_at": "current_timestamp()"},
)


def _index_by_name(*specs: TableSpec) -> dict[str, TableSpec]:
    return {spec.name: spec for spec in specs}


FACT_TABLES = _index_by_name(
    API_REQUESTS, TOOL_DECISIONS, TOOL_RESULTS, USER_PROMPTS, API_ERRORS
)
DATA_TABLES = _index_by_name(EMPLOYEES, SESSIONS) | FACT_TABLES
ALL_TABLES = DATA_TABLES | _index_by_name(
    QUARANTINE, ROSTER_QUARANTINE, LOAD_METRICS, LOADED_FILES
)
