"""Builders for small test DataFrames and raw log lines. All people, ids and events are synthetic."""

import datetime
import json
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyard.sources.lines import LINE_SCHEMA
from tallyard.sources.literals import create_literal_df
from tallyard.tables import DATA_TABLES

ABSENT = object()

ROSTER_HEADER = "email,full_name,practice,level,location"


def parse_utc(text: str) -> datetime.datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)


def parse_date(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


_ROW_DEFAULTS = {
    "session_id": "s1",
    "user_id": "u1",
    "email": "ada@example.test",
    "timestamp": parse_utc("2025-05-05 12:00:00"),
    "model": "m1",
    "input_tokens": 10,
    "output_tokens": 5,
    "cost_usd": 0.25,
    "duration_ms": 100,
    "tool_name": "grep",
    "decision": "accept",
    "success": True,
    "prompt_length": 40,
    "full_name": "Ada Test",
    "practice": "Data",
    "level": "L3",
    "location": "Harbour",
}


def make_row(table: str, **overrides) -> tuple:
    """Build a row for ``table``, using test defaults for unspecified columns."""
    columns = DATA_TABLES[table].columns
    assert overrides.keys() <= columns.keys()
    return tuple({**_ROW_DEFAULTS, **overrides}.get(name) for name in columns)


def make_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return create_literal_df(
        spark,
        [make_row(table, **overrides) for overrides in rows],
        DATA_TABLES[table].ddl,
    )


_EVENT_ATTRIBUTES = {
    "api_request": {
        "model": "m1",
        "input_tokens": "10",
        "output_tokens": "5",
        "cost_usd": "0.25",
        "duration_ms": "100",
    },
    "tool_decision": {"tool_name": "grep", "decision": "accept"},
    "tool_result": {"tool_name": "grep", "success": "true", "duration_ms": "7"},
    "user_prompt": {"prompt_length": "40"},
    "api_error": {"error": "overloaded", "status_code": "529"},
}

EVENT_KINDS = tuple(_EVENT_ATTRIBUTES)


def _drop_absent(values: dict) -> dict:
    return {key: value for key, value in values.items() if value is not ABSENT}


def make_event(
    kind: str = "api_request",
    session="s1",
    user="u1",
    email="ada@example.test",
    time="2025-05-05T12:00:00.000Z",
    terminal="plain",
    **attributes,
) -> dict:
    """Build an event that is valid by default. Pass ``ABSENT`` to omit an attribute."""
    common_attributes = {
        "session.id": session,
        "user.id": user,
        "user.email": email,
        "event.timestamp": time,
        "terminal.type": terminal,
    }
    return {
        "body": f"assistant.{kind}",
        "attributes": _drop_absent(
            {**common_attributes, **_EVENT_ATTRIBUTES.get(kind, {}), **attributes}
        ),
        "scope": {"name": "usage"},
        "resource": {"os.type": "linux", "service.version": "1.2", "user.email": ""},
    }


def entry(message, entry_id="1", timestamp=1_746_446_400_000) -> dict:
    """Build a log entry. A dict message is serialised to JSON; any other value is used as is."""
    payload = json.dumps(message) if isinstance(message, dict) else message
    return _drop_absent({"id": entry_id, "timestamp": timestamp, "message": payload})


def make_log_batch(*entries, **header) -> str:
    envelope = {
        "messageType": "DATA",
        "logEvents": entries,
        "year": 2025,
        "month": 5,
        "day": 5,
    }
    return json.dumps(_drop_absent({**envelope, **header}))


def make_log_lines(events: Iterable[dict], first_id: int = 0) -> list[str]:
    """Build one log line per event, with sequential entry ids."""
    return [
        make_log_batch(entry(event, f"{entry_id:06d}"))
        for entry_id, event in enumerate(events, first_id)
    ]


def make_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return create_literal_df(
        spark, [(i, "a.jsonl", line) for i, line in enumerate(lines)], LINE_SCHEMA
    )


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)
