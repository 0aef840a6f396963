"""A small synthetic test dataset of edge-case rows and deliberately corrupted lines.

The only guarantees are the table constraints: required columns are non-null and keys are unique.
"""

import datetime
import json
import random
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyard.sources.broker import RECORD_SCHEMA
from tallyard.tables import DATA_TABLES
from tests.builders import (
    ABSENT,
    EVENT_KINDS,
    ROSTER_HEADER,
    parse_utc,
    make_log_batch,
    entry,
    make_event,
    make_row,
)

INT_MAX = 2**31 - 1

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_LINE_COLUMNS = {"line_id": "bigint", "file_name": "string", "line": "string"}
_COLUMNS = {
    **{name: spec.columns for name, spec in DATA_TABLES.items()},
    "sessions": {**DATA_TABLES["sessions"].columns, "event_count": "int"},
    "telemetry_lines": _LINE_COLUMNS,
    "roster_lines": _LINE_COLUMNS,
    "broker_records": dict(column.split() for column in RECORD_SCHEMA.split(",")),
}

_EMPLOYEES = [
    ("ada@example.test", "Ada Test", "Data", "L10", "Harbour"),
    ("bo@example.test", 'Bo "B", Jr.', "Data", "L2", "Ødeby, East"),
    ("cy@example.test", "Ada Test", "data", "l2", " Harbour "),
    ("di@example.test", "Di\r\nTwo Lines\\", "", "Intern", "#4"),
    ("idle@example.test", "ヴェル 😀", "Idle", "L11", "Harbour"),
]
_EMAILS = [
    *(employee[0] for employee in _EMPLOYEES[:4]),
    None,
    "",
    "Ada@example.test ",
    "x@y.test",
]
_SESSION_IDS = ["", "S1", *(f"s{i}" for i in range(1, 13))]
_TOOLS = ["grep", "Grep", "grep ", "编辑", "x" * 300]

# Day and month boundaries, a daylight saving transition and the microseconds around them.
_TIMESTAMPS = [
    parse_utc("2025-03-09 02:30:00"),
    parse_utc("2025-04-20 23:59:59.999999"),
    parse_utc("2025-04-21 00:00:00"),
    parse_utc("2025-04-27 12:00:00.000500"),
    parse_utc("2025-04-30 23:59:59.999999"),
    parse_utc("2025-05-01 00:00:00"),
    parse_utc("2025-05-02 00:29:59.999999"),
    parse_utc("2025-05-04 01:00:00"),
    parse_utc("2025-05-09 02:00:00"),
]

EDGE_CASE_TIMES = [
    "2025-05-05T12:00:00.000Z",
    "2025-05-01T00:00:00.000Z",
    "2025-04-20T23:59:59.9999999Z",
    "2025-05-05T01:30:00.5+02:00",
    "2025-05-05T22:00:00-05:30",
    "2025-03-09 02:30:00",
    "2025-05-05T12:00:00Z",
    "2025-05-06",
    "2025-02-30T00:00:00.000Z",
    "2025-05-05T24:00:00.000Z",
    "2025-05-05T12:00:60.000Z",
    "2025-05-05T12:00:00.000Z\n",
    "12:00:00",
    "1746446400000",
    "",
    None,
    ABSENT,
]
EDGE_CASE_NUMBERS = [
    *(
        "0",
        "-3",
        "+4",
        " 12 ",
        "007",
        str(INT_MAX),
        str(INT_MAX + 1),
        "-0",
        "12.5",
        "1e3",
        "-.5",
    ),
    *(
        "NaN",
        "-inf",
        "1e999",
        "12d",
        "0x1F",
        "1,000",
        "1_000",
        "\t5",
        "5\n",
        "١٢",
        "many",
        "",
    ),
    *(17, -2, 2.0, True, None, ABSENT),
]
EDGE_CASE_LINES = [
    "",
    " \t ",
    "collector restarted",
    "{'logEvents': []}",
    "null",
    "404",
    '[{"logEvents": []}]',
    "{}",
    '{"logEvents": null}',
    '{"logEvents": "dropped"}',
    '{"logEvents": ""}',
    '{"logEvents": {}}',
    '{"LogEvents": [7], "flaw": "none", "value": 3}',
    make_log_batch(entry(make_event()))[:-40],
    f" \t{make_log_batch(entry(make_event(), 'padded'))}  ",
    f"\f{make_log_batch(entry(make_event(), 'form feed'))}\v",
    make_log_batch(entry(make_event(), "text year"), year="2025", messageType=7),
    make_log_batch(
        entry(make_event(), "no such day"), month=2, day=30, messageType=ABSENT
    ),
    make_log_batch(
        7,
        entry(make_event(), "after a number"),
        None,
        "flush",
        [entry(make_event())],
        entry(make_event()),
    ),
    make_log_batch(
        json.dumps(entry(make_event())), entry(make_event(), 56, timestamp="soon"), None
    ),
    make_log_batch(
        *(
            entry(text)
            for text in (ABSENT, None, "", " ", "17", 17, False, [4], "null", "{")
        )
    ),
    make_log_batch(
        {"id": "inline", "message": make_event(input_tokens=2.0)}, {"message": {}}
    ),
    make_log_batch(
        entry({**make_event(), "body": None}, "null body"),
        entry({"attributes": {}}, "null body"),
    ),
    make_log_batch(
        entry(
            {**make_event(), "attributes": json.dumps(make_event()["attributes"])},
            "text attributes",
        )
    ),
    make_log_batch(
        entry({**make_event(), "resource": [1], "scope": 3}, ABSENT, timestamp=1.5)
    ),
    make_log_batch(
        entry(make_event(session="zeroed clock", time="0001-01-01T00:00:00.000Z"))
    ),
    make_log_batch(entry(make_event(session="calendar gap", time="1582-10-10"))),
    make_log_batch(
        entry(make_event(session="before the epoch", time="1969-12-31T23:59:59.999Z"))
    ),
    make_log_batch(entry({**make_event(), "body": "ASSISTANT.API_REQUEST"}, ABSENT)),
]
EDGE_CASE_ROSTER = [
    ROSTER_HEADER,
    "ada@example.test,Ada Test,Data,L10,Harbour",
    '"ada@example.test","Ada Test","Data","L10","Harbour"',
    'bo@example.test,"Bo ""B"", Jr.",Platform,L3,"Ødeby, East"',
    "bo@example.test,,Platform,L4,Harbour",
    "cy@example.test,Cy One,Data,L1,Harbour",
    "cy@example.test,Cy Two,Data,L1,Harbour",
    "",
    "  ",
    ROSTER_HEADER,
    "Ada@example.test , Ada ,Data,L1,Harbour ",
    "#hash@example.test,null,N/A,L1,back\\slash",
    "short@example.test,Too,Few",
    "long@example.test,One,Too,Many,Fields,",
    'empty@example.test,Quoted Empty,"",L1,Harbour',
    "last@example.test,No Location,Data,L1,",
    ",,,,",
]


def make_edge_case_events(rng: random.Random, count: int) -> list[dict]:
    """Generate a mix of valid and invalid events by setting random fields to edge-case values."""

    def sample_value(edge_cases: list, default):
        return rng.choice(edge_cases) if rng.random() < 0.25 else default

    edge_cases_by_field = {
        **dict.fromkeys(
            ("input_tokens", "cache_read_tokens", "cost_usd"), EDGE_CASE_NUMBERS
        ),
        **dict.fromkeys(("duration_ms", "prompt_length", "attempt"), EDGE_CASE_NUMBERS),
        "tool_result_size_bytes": EDGE_CASE_NUMBERS,
        "decision": ["reject", "Accept", "", None, ABSENT],
        "success": ["false", "TRUE", " true", True, False, 1, None, ABSENT],
        **dict.fromkeys(
            ("model", "tool_name", "error"), ['"null"\n😀', "", None, ABSENT]
        ),
    }
    return [
        make_event(
            rng.choice([*EVENT_KINDS, "heartbeat"]),
            session=sample_value(["", None, ABSENT], f"s{rng.randrange(6, 40)}"),
            user=sample_value([None, ABSENT], f"u{rng.randrange(4)}"),
            email=rng.choice([*_EMAILS, ABSENT]),
            time=sample_value(EDGE_CASE_TIMES, rng.choice(EDGE_CASE_TIMES[:3])),
            terminal=rng.choice(["plain", "mux", None]),
            **{
                key: rng.choice(edge_cases_by_field[key])
                for key in rng.sample(list(edge_cases_by_field), 2)
            },
        )
        for _ in range(count)
    ]


def make_edge_case_log_lines() -> list[str]:
    rng = random.Random(11)
    entries = [
        entry(event, f"{i * 7919 % 1000}")
        for i, event in enumerate(make_edge_case_events(rng, 500))
    ]
    lines = [
        make_log_batch(*entries[start : start + 4])
        for start in range(0, len(entries), 4)
    ]
    return [*EDGE_CASE_LINES, *lines, *lines[:5]]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)

    def sample_timestamp() -> datetime.datetime:
        return rng.choice(_TIMESTAMPS) + datetime.timedelta(
            microseconds=rng.choice([0, 0, 1])
        )

    def make_fact_rows(table: str, count: int, **choices: list) -> list[tuple]:
        choices |= {
            "session_id": _SESSION_IDS,
            "user_id": ["", "u1", "U1", "u2"],
            "email": _EMAILS,
        }
        rows = [
            make_row(
                table,
                timestamp=sample_timestamp(),
                **{k: rng.choice(v) for k, v in choices.items()},
            )
            for _ in range(count)
        ]
        return rows + rows[:5]

    durations = [0, -5, 1, 2, 100, 101, 7_000, INT_MAX, -INT_MAX - 1]
    requests = make_fact_rows(
        "api_requests",
        150,
        model=["m1", "M1", "", "模型"],
        input_tokens=[0, -1, 7, 1_000, INT_MAX],
        output_tokens=[0, 3, 250, INT_MAX],
        cache_read_tokens=[None, 0, 9_000],
        cost_usd=[0.0, -0.5, 0.25, 1234.75],
        duration_ms=durations,
    )
    single_request_user = {
        "user_id": "loner",
        "email": None,
        "model": "idle",
        "timestamp": _TIMESTAMPS[-1],
    }
    sessions = [
        make_row(
            "sessions",
            session_id=session_id,
            user_id=f"chain{i // 2}",
            email=rng.choice([*_EMAILS, f"link{(i + 1) // 2}", f" LINK{i // 2}"]),
            started_at=rng.choice(
                [None, sample_timestamp(), sample_timestamp(), sample_timestamp()]
            ),
            ended_at=rng.choice(
                [None, sample_timestamp(), sample_timestamp(), sample_timestamp()]
            ),
            event_count=rng.choice([None, 0, 3, 8, INT_MAX]),
        )
        for i, session_id in enumerate(["", *(f"s{n}" for n in range(3, 30))])
    ]
    return {
        "employees": [(*employee, None) for employee in _EMPLOYEES],
        "sessions": sessions,
        "api_requests": [
            *requests,
            make_row(
                "api_requests", input_tokens=0, output_tokens=0, **single_request_user
            ),
        ],
        "tool_decisions": make_fact_rows(
            "tool_decisions",
            80,
            tool_name=_TOOLS[:-1],
            decision=["accept", "reject", "Accept", ""],
        ),
        "tool_results": make_fact_rows(
            "tool_results",
            80,
            tool_name=_TOOLS[1:],
            success=[True, False],
            duration_ms=durations,
        ),
        "user_prompts": make_fact_rows(
            "user_prompts", 50, prompt_length=[-1, 0, 9, INT_MAX]
        ),
        "api_errors": make_fact_rows(
            "api_errors",
            50,
            model=[None, "m1", "gone"],
            error_message=[None, "", 'trace:\n  "line" \\ 😀', "Trace"],
            status_code=[None, "", "429", "unknown"],
            attempt=[None, 1, 3],
        ),
        "telemetry_lines": [
            (i, f"{i % 3}.jsonl", line)
            for i, line in enumerate(make_edge_case_log_lines())
        ],
        "roster_lines": [
            (i, "roster.csv", line) for i, line in enumerate(EDGE_CASE_ROSTER)
        ],
        "broker_records": [
            (line and line.encode(), topic, offset % 3, offset)
            for offset, line in enumerate([*make_edge_case_log_lines(), None])
            for topic in ("usage-logs", "usage-logs-old")
        ],
    }


def write_dataset(output_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write the given rows as one Parquet file per table. Omitted tables are written empty."""
    for name, columns in _COLUMNS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[data_type] for column, data_type in columns.items()}
        )
        records = [dict(zip(columns, values)) for values in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
