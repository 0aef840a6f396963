"""Tests for typed extraction, validation and record rejection using synthetic events."""

from pyspark.sql.functions import col, isnotnull

from tallyard.feed import screening, validation
from tallyard.feed.decoding import (
    ALL_PART_SCHEMAS,
    FACT_PART_SCHEMAS,
    SESSION_PART_SCHEMAS,
    decode_events,
)
from tallyard.feed.extraction import extract_facts
from tallyard.feed.sessions import build_sessions_from_valid_events
from tallyard.functions.dates import is_standard_timestamp, parse_timestamp
from tallyard.functions.formatting import dollars, percentage, thousands
from tallyard.functions.values import is_number, parse_finite, parse_flag, parse_int
from tallyard.sources.literals import create_literal_df
from tests.builders import (
    ABSENT,
    parse_utc,
    make_log_batch,
    entry,
    make_event,
    make_lines_df,
    make_log_lines,
)
from tests.odd_data import make_edge_case_log_lines
from tests.support import assert_rows, rows_of


def assert_maps(spark, column_fn, expected: dict, input_type: str = "string") -> None:
    input_df = create_literal_df(
        spark, [(value,) for value in expected], f"given {input_type}"
    )
    assert dict(rows_of(input_df.select("given", column_fn(col("given"))))) == expected


def make_decoded_events_df(spark, *events, part_schemas=FACT_PART_SCHEMAS):
    return decode_events(
        make_lines_df(spark, make_log_lines(events)), part_schemas
    ).coalesce(1)


def test_parse_timestamp_normalizes_to_utc(spark):
    expected = {
        "2025-01-01T12:34:56.123Z": parse_utc("2025-01-01 12:34:56.123"),
        "2025-01-01T12:34:56+02:00": parse_utc("2025-01-01 10:34:56"),
        "2025-01-01T23:00:00.9999999-01:30": parse_utc("2025-01-02 00:30:00.999999"),
        "2025-03-09 02:30:00": parse_utc("2025-03-09 02:30:00"),
        "2024-02-29": parse_utc("2024-02-29 00:00:00"),
    }
    invalid = [
        "2025-02-29",
        "2025-1-1",
        "12:34:56",
        "2025-01-01T12:34",
        " 2025-01-01",
        "",
        None,
    ]
    assert_maps(spark, parse_timestamp, expected | dict.fromkeys(invalid))


def test_is_standard_timestamp_accepts_only_feed_format(spark):
    standard = ["2025-01-01T12:34:56.1Z", "2025-01-01T12:34:56.123456Z"]
    nonstandard = [
        "2025-01-01T12:34:56Z",
        "2025-01-01T12:34:56.1234567Z",
        "2025-13-01T00:00:00.0Z",
        None,
    ]
    expected = dict.fromkeys(standard, True) | dict.fromkeys(nonstandard, False)
    assert_maps(spark, is_standard_timestamp, expected)


def test_parse_int_is_strict(spark):
    invalid = ["2147483648", "12.5", "7.0", "1e3", "1,000", "\t5", "١٢", "", None]
    expected = {" 12 ": 12, "+4": 4, "-2147483648": -(2**31), "000000000000007": 7}
    assert_maps(spark, parse_int, expected | dict.fromkeys(invalid))


def test_non_finite_values_parse_to_null_but_count_as_numbers(spark):
    finite = {"-1.5e-3": -0.0015, " 2 ": 2.0, ".5": 0.5}
    non_finite = ["NaN", "-inf", "INFINITY", "1e999"]
    non_numeric = ["$1", "1d", "0x1p3", "", None]
    assert_maps(
        spark, parse_finite, finite | dict.fromkeys([*non_finite, *non_numeric])
    )
    expected = dict.fromkeys([*finite, *non_finite], True) | dict.fromkeys(
        non_numeric, False
    )
    assert_maps(spark, is_number, expected)


def test_parse_flag_is_case_insensitive_and_defaults_to_false(spark):
    assert_maps(
        spark, parse_flag, {"TRUE": True, " true": False, "yes": False, None: False}
    )


def test_display_formats(spark):
    assert_maps(
        spark, thousands, {2**62: "4,611,686,018,427,387,904", -5: "-5"}, "bigint"
    )
    assert_maps(
        spark, dollars, {1234.5: "$1,234.50", -0.5: "$-0.50", 2.675: "$2.67"}, "double"
    )
    rates = {14 / 15: "93.3%", 13 / 16: "81.2%", 0.0: "0.0%", None: "N/A"}
    assert_maps(spark, percentage, rates, "double")


def test_defaults_apply_to_absent_keys_only(spark):
    attempts = [ABSENT, None, "2.0", "3"]
    events_df = make_decoded_events_df(
        spark, *(make_event("api_error", attempt=attempt) for attempt in attempts)
    )
    errors_df = extract_facts(events_df, "api_errors").select("attempt", "duration_ms")
    assert rows_of(errors_df) == [(1, 0), (None, 0), (None, 0), (3, 0)]


def test_result_size_has_no_default(spark):
    sizes = [ABSENT, "", "0"]
    events_df = make_decoded_events_df(
        spark, *(make_event("tool_result", tool_result_size_bytes=s) for s in sizes)
    )
    results_df = extract_facts(events_df, "tool_results").select("result_size_bytes")
    assert rows_of(results_df) == [(None,), (None,), (0,)]


def test_error_codes(spark):
    events_df = make_decoded_events_df(
        spark,
        make_event(model=None),
        make_event(session=ABSENT, cost_usd=ABSENT, duration_ms="slow", attempt=None),
        make_event("heartbeat", session=ABSENT, duration_ms="slow"),
        {"attributes": {"duration_ms": "slow"}},
        {"body": None},
    )
    assert [row.errors for row in validation.with_errors(events_df).collect()] == [
        [],
        [
            "invalid_attempt",
            "invalid_duration_ms",
            "missing_cost_usd",
            "missing_session.id",
        ],
        ["invalid_duration_ms"],
        ["missing_body"],
        [],
    ]


def test_warnings(spark):
    events_df = make_decoded_events_df(
        spark,
        make_event(time="2025-05-05", duration_ms="-5", cost_usd="-1"),
        make_event("tool_result", time="", success="TRUE", decision=None),
        make_event("tool_result", success=True),
        {"attributes": {"duration_ms": "-5"}},
    )
    assert_rows(
        validation.list_warnings(events_df).drop("entry_pos"),
        [
            (0, "event.timestamp", "nonstandard_timestamp", "2025-05-05"),
            (0, "duration_ms", "negative_value", "-5"),
            (1, "success", "unexpected_value", "TRUE"),
            (1, "decision", "unexpected_value", None),
        ],
    )


def test_validate_lines_reports_rejection_stage(spark):
    events = [
        make_event(),
        make_event(model=None, time="soon"),
        make_event(cost_usd=ABSENT),
    ]
    lines_df = make_lines_df(spark, [*make_log_lines(events), "{cut"])

    def run_validation(keep_invalid: bool) -> list[tuple]:
        records_df = screening.validate_lines(lines_df, keep_invalid).orderBy("line_id")
        return rows_of(records_df.select("stage", "reasons", isnotnull("raw_text")))

    accepted = (None, [], False)
    malformed = ("line", ["malformed_line"], True)
    constraint_violation = ("constraint", ["null_model", "null_timestamp"], True)
    assert run_validation(False) == [
        accepted,
        constraint_violation,
        ("validation", ["missing_cost_usd"], True),
        malformed,
    ]
    assert run_validation(True) == [accepted, constraint_violation, accepted, malformed]


def test_map_and_struct_attributes_produce_same_rows(spark):
    lines_df = make_lines_df(spark, make_edge_case_log_lines())
    map_df, struct_df = (
        screening.validate_entries(decode_events(lines_df, part_schemas)).drop(
            *ALL_PART_SCHEMAS, "warnings"
        )
        for part_schemas in (ALL_PART_SCHEMAS, SESSION_PART_SCHEMAS)
    )
    assert_rows(map_df, rows_of(struct_df))


def test_session_uses_first_event_attributes_including_nulls(spark):
    early = "2025-05-05T08:00:00.000Z"
    late = "2025-05-09T08:00:00.000Z"
    line = make_log_batch(
        entry(make_event(time="soon", terminal="no time"), "0"),
        entry(make_event(time=late, terminal="later"), "1"),
        entry(make_event(time=early, terminal="no id"), ABSENT),
        entry(make_event(time=early, terminal="greater id"), "9"),
        entry(make_event("heartbeat", time=early, terminal=None, user="first"), "10"),
        entry(make_event(time="2025-01-01T00:00:00.000Z", cost_usd="invalid"), "2"),
        entry(make_event(session=""), "3"),
    )
    sessions_df = build_sessions_from_valid_events(
        decode_events(make_lines_df(spark, [line]), SESSION_PART_SCHEMAS)
    )
    actual_df = sessions_df.select(
        "user_id", "terminal_type", "started_at", "ended_at", "event_count"
    )
    assert rows_of(actual_df) == [
        ("first", None, parse_utc("2025-05-05 08:00"), parse_utc("2025-05-09 08:00"), 5)
    ]
