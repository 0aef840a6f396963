"""Tests for log line decoding. All lines, including the corrupted ones, are synthetic."""

import json
import random

from tallyard.feed import decoding, extraction, validation
from tests.builders import (
    ABSENT,
    make_log_batch,
    parse_date,
    entry,
    make_event,
    make_lines_df,
)
from tests.odd_data import EDGE_CASE_LINES
from tests.support import assert_rows, get_physical_plan, rows_of


def _parse_strict_json_object(text: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _compute_expected_outcomes(line_id: int, line: str):
    """Yield (line_id, entry_pos, failure) for each event or failure, using Python's JSON parser."""
    text = line.strip(" \t\n\r\f\v")
    if not text:
        return
    batch = _parse_strict_json_object(text)
    if batch is None or not isinstance(batch.get("logEvents"), list | None):
        yield line_id, -1, "line"
        return
    for position, element in enumerate(batch.get("logEvents") or []):
        if not isinstance(element, dict):
            yield line_id, position, "entry"
        elif (message := element.get("message")) not in (None, ""):
            payload = (
                _parse_strict_json_object(message)
                if isinstance(message, str)
                else message
            )
            yield line_id, position, None if isinstance(payload, dict) else "message"


def _corrupt_text(rng: random.Random, text: str) -> str:
    index = rng.randrange(len(text))
    noise = rng.choice([*"{}[]\",:\\'\t ", "NaN", "null", ""])
    return rng.choice(
        [text[:index], text[:index] + noise + text[index + 1 :], text + noise]
    )


def test_decoding_fuzzed_input_matches_strict_json_parser(spark):
    rng = random.Random(3)
    message_json = json.dumps(
        {"body": "b", "attributes": {"k": "v", "n": 1}, "resource": {}}
    )
    base_line = make_log_batch(
        entry(message_json), 7, {"id": "2", "message": json.loads(message_json)}
    )
    lines = [
        *EDGE_CASE_LINES,
        *(_corrupt_text(rng, base_line) for _ in range(1500)),
        *(
            make_log_batch(entry(_corrupt_text(rng, message_json)), entry(message_json))
            for _ in range(1500)
        ),
    ]
    entries_df = decoding.decode_entries(make_lines_df(spark, lines))
    assert_rows(
        entries_df.where("is_event OR failure IS NOT NULL").select(
            "line_id", "entry_pos", "failure"
        ),
        [
            outcome
            for i, line in enumerate(lines)
            for outcome in _compute_expected_outcomes(i, line)
        ],
    )


def test_parse_stats_ignore_blank_lines_and_count_empty_object_as_batch(spark):
    entries_df = decoding.decode_entries(make_lines_df(spark, ["", "{}", "{bad"]))
    assert rows_of(decoding.parse_stats(entries_df)) == [(1, 0, 1)]


def test_concatenated_batches_are_reported_as_parse_error(spark):
    line = make_log_batch(entry(make_event())) * 2
    errors_df = decoding.parse_errors(
        decoding.decode_entries(make_lines_df(spark, [line]))
    )
    assert rows_of(errors_df) == [(0, -1, "a.jsonl", "line", line)]


def test_large_message_is_decoded_without_truncation(spark):
    line = make_log_batch(entry(make_event("user_prompt", prompt="x" * 21_000_000)))
    events_df = decoding.decode_events(make_lines_df(spark, [line]))
    assert rows_of(events_df.selectExpr("length(attributes.prompt)")) == [(21_000_000,)]


def test_inline_and_string_encoded_messages_decode_to_same_event(spark):
    line = make_log_batch(entry(make_event()), {"message": make_event()})
    events_df = decoding.decode_events(make_lines_df(spark, [line]))
    string_event, inline_event = events_df.select(
        "body", "attributes", "scope", "resource"
    ).collect()
    assert string_event.asDict() == inline_event.asDict() == make_event()


def test_missing_keys_are_distinguished_from_null_values(spark):
    message = {"body": "x", "attributes": {"empty": None, "count": 503, "flag": True}}
    decoded = decoding.decode_events(
        make_lines_df(spark, [make_log_batch(entry(message))])
    ).first()
    assert decoded.attributes == {"empty": None, "count": "503", "flag": "true"}
    assert decoded.null_attributes == ["empty"]


def _with_bare_numbers(message: dict) -> list[str]:
    """Build string-encoded and inline log lines, replacing ``"#text#"`` with the JSON number ``text``."""
    text = json.dumps(message).replace('"#', "").replace('#"', "")
    return [make_log_batch(entry(text)), f'{{"logEvents": [{{"message": {text}}}, 7]}}']


def test_numeric_attributes_preserve_source_text(spark):
    numbers = [
        "1.50",
        "1.5",
        "12345678901234567890.5",
        "5e2",
        "-1.50",
        "1E+999",
        "-0",
        "0.0",
        "7",
    ]
    attributes = {number: f"#{number}#" for number in numbers} | {
        'quoted ": 1.50,': '": 2.50}'
    }
    lines_df = make_lines_df(spark, _with_bare_numbers({"attributes": attributes}))
    expected = {key: value.strip("#") for key, value in attributes.items()}
    assert [row.attributes for row in decoding.decode_events(lines_df).collect()] == [
        expected
    ] * 2


def test_numbers_preserve_source_text_through_extraction_and_validation(spark):
    message = make_event(
        "api_error", status_code="#5e2#", attempt="#-1.50#", duration_ms="#1e999#"
    )
    events_df = decoding.route_events(
        make_lines_df(spark, _with_bare_numbers(message)), "api_errors"
    )
    facts_df = extraction.extract_facts(events_df, "api_errors")
    assert rows_of(facts_df.select("status_code")) == [("5e2",)] * 2
    assert (
        rows_of(validation.list_warnings(events_df).select("raw_value"))
        == [("-1.50",)] * 2
    )
    assert rows_of(validation.with_errors(events_df).select("errors")) == [([],)] * 2


def test_numeric_ids_and_messages_preserve_source_text(spark):
    numbers = ["1.50", "5e2", "-0", "9" * 56]
    lines = [
        *(
            f'{{"logEvents": [{{"id": {number}, "message": "{{}}"}}]}}'
            for number in numbers
        ),
        *(
            f'{{"logEvents": [{{"id": "a", "message" : {number}}}]}}'
            for number in numbers
        ),
    ]
    assert_rows(
        decoding.decode_entries(make_lines_df(spark, lines)).select(
            "entry_id", "raw_text", "failure"
        ),
        [
            row
            for number in numbers
            for row in ((number, "{}", None), ("a", number, "message"))
        ],
    )


def test_json_injection_via_closing_bracket_is_rejected(spark):
    prefixes = [
        "",
        " ",
        "{}",
        "{}\n",
        "null",
        "{},null",
        "null\t",
        "1",
        '""',
        "true",
        "[]",
    ]
    injected_messages = [f'{prefix}],"values":[{{"body":"a"}}' for prefix in prefixes]
    valid_messages = ['{"body":"[withheld]"}', '{"body":"[all]","b":[null,{} ]}']
    entries_df = decoding.decode_entries(
        make_lines_df(
            spark, [make_log_batch(*map(entry, injected_messages + valid_messages))]
        )
    )
    assert_rows(
        entries_df.select("raw_text", "is_event"),
        [(text, text in valid_messages) for text in injected_messages + valid_messages],
    )


def test_trailing_content_and_malformed_numbers_are_rejected(spark):
    suffixes = [
        ',"x":1',
        ",{}",
        '],"x":[1',
        '],"ended":true}',
        ',"ended":true}',
        "}",
        "]",
    ]
    malformed_messages = [
        *('{"body":"a"}' + suffix for suffix in suffixes),
        '{"a":01.5}',
        '{"a":1.}',
        "{1.5:2.5}",
    ]
    lines_df = make_lines_df(
        spark,
        [make_log_batch(*map(entry, [*malformed_messages, '{"body":"[a]","b":[{}]}']))],
    )
    errors_df = decoding.parse_errors(decoding.decode_entries(lines_df))
    assert_rows(
        errors_df.select("stage", "raw_text"),
        [("message", text) for text in malformed_messages],
    )


def test_batch_date_requires_valid_integer_year_month_and_day(spark):
    lines = [
        make_log_batch(),
        make_log_batch(month=2, day=30),
        make_log_batch(year="2025"),
        make_log_batch(day=ABSENT),
        make_log_batch(year=0),
    ]
    batches_df = decoding.describe_batches(make_lines_df(spark, lines)).orderBy(
        "line_id"
    )
    assert [row.batch_date for row in batches_df.collect()] == [
        parse_date("2025-05-05"),
        *[None] * 4,
    ]


def test_only_events_in_configured_namespace_are_routed(spark):
    line = make_log_batch(
        entry(make_event()), entry({**make_event(), "body": "helper.api_request"})
    )
    events_df = decoding.decode_events(make_lines_df(spark, [line]), namespace="helper")
    assert_rows(
        events_df.select("entry_pos", "target_table"), [(0, None), (1, "api_requests")]
    )


def test_routing_handles_unicode_escapes_in_body(spark):
    message = json.dumps(make_event("api_error"))
    nested_escape_line = make_log_batch(
        entry(message.replace("api_error", r"api\u005Ferror"))
    )
    lines = [
        make_log_batch(entry(make_event()), entry(message)),
        make_log_batch(entry(message)).replace("api_error", r"\u0061pi_error"),
        nested_escape_line,
        nested_escape_line.replace(r"\\u", r"\u005c\u0075"),
        make_log_batch(entry(make_event(model="api_error"))),
    ]
    routed_df = decoding.route_events(make_lines_df(spark, lines), "api_errors")
    assert_rows(
        routed_df.select("line_id", "entry_pos"), [(0, 1), (1, 0), (2, 0), (3, 0)]
    )


def test_event_filters_do_not_reparse_json(spark, odd_dir):
    lines_df = spark.read.parquet(f"{odd_dir}/telemetry_lines.parquet")
    requests_df = decoding.decode_events(lines_df).where(
        "target_table = 'api_requests'"
    )
    plan_lines = get_physical_plan(requests_df).splitlines()
    assert not [
        line for line in plan_lines if "Filter" in line[:80] and "from_json" in line
    ]
    assert not [line for line in plan_lines if "Exchange" in line]
