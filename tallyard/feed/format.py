"""The wire format of the usage feed: event types, attribute keys and validation rules."""

from tallyard.tables import FACT_TABLES, SESSION_DETAIL_COLUMNS

# An event's body is "<namespace>.<event type>".
DEFAULT_NAMESPACE = "assistant"

# The source event type for each fact table.
EVENT_TYPES = {
    "api_requests": "api_request",
    "tool_decisions": "tool_decision",
    "tool_results": "tool_result",
    "user_prompts": "user_prompt",
    "api_errors": "api_error",
}

# SQL types of all columns extracted from events. Shared columns mean the same in every table.
COLUMN_TYPES = {
    name: sql_type
    for spec in FACT_TABLES.values()
    for name, sql_type in spec.columns.items()
} | dict.fromkeys(SESSION_DETAIL_COLUMNS, "string")

# Source attribute keys for columns whose key differs from the column name.
ATTRIBUTE_KEYS = {
    "session_id": "session.id",
    "user_id": "user.id",
    "email": "user.email",
    "timestamp": "event.timestamp",
    "organization_id": "organization.id",
    "terminal_type": "terminal.type",
    "result_size_bytes": "tool_result_size_bytes",
    "error_message": "error",
}

# The session columns that come from the event's resource, with their keys.
RESOURCE_KEYS = {
    "os_type": "os.type",
    "os_version": "os.version",
    "host_arch": "host.arch",
    "host_name": "host.name",
    "service_version": "service.version",
}

# Column defaults for missing keys. A key that is present but cannot be parsed yields null.
DEFAULT_VALUES = {
    "input_tokens": 0,
    "output_tokens": 0,
    "cache_creation_tokens": 0,
    "cache_read_tokens": 0,
    "cost_usd": 0.0,
    "duration_ms": 0,
    "prompt_length": 0,
    "attempt": 1,
}

# Required attribute keys for each fact table's events.
_IDENTITY_KEYS = ("session.id", "user.id", "event.timestamp")
REQUIRED_KEYS = {
    "api_requests": (
        *_IDENTITY_KEYS,
        "model",
        "input_tokens",
        "output_tokens",
        "cost_usd",
        "duration_ms",
    ),
    "tool_decisions": (*_IDENTITY_KEYS, "tool_name", "decision"),
    "tool_results": (*_IDENTITY_KEYS, "tool_name", "success", "duration_ms"),
    "user_prompts": (*_IDENTITY_KEYS, "prompt_length"),
    "api_errors": (*_IDENTITY_KEYS, "error"),
}

# Numeric attributes. Counts should be non-negative, but costs may be negative.
COUNT_KEYS = (
    "input_tokens",
    "output_tokens",
    "cache_creation_tokens",
    "cache_read_tokens",
    "duration_ms",
    "prompt_length",
    "attempt",
    "tool_result_size_bytes",
)
NUMERIC_KEYS = (*COUNT_KEYS, "cost_usd")

# The expected values of the categorical attributes.
EXPECTED_VALUES = {"decision": ("accept", "reject"), "success": ("true", "false")}


def attribute_key(column: str) -> str:
    """Return the source attribute key for a fact or session column."""
    return ATTRIBUTE_KEYS.get(column, column)


def event_body(table: str, namespace: str = DEFAULT_NAMESPACE) -> str:
    """Return the ``body`` value that identifies a fact table's events."""
    return f"{namespace}.{EVENT_TYPES[table]}"
