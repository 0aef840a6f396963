"""Test full and incremental loads from files containing synthetic data."""

import gzip
import json
from pathlib import Path

import pytest

from tallyard import Warehouse
from tallyard.catalog import duckdb_sql
from tallyard.jobs.incremental import TableChange, load_delivery, load_new_files
from tallyard.jobs.refresh import InvalidDeliveryError, full_refresh, load_summary
from tallyard.jobs.sessions import upsert_sessions
from tallyard.jobs.summaries import DailyUsageSummary
from tallyard.jobs.triage import locate_parse_errors, split_events
from tallyard.sources.history import CommitLog
from tallyard.sources.ledger import Ledger
from tallyard.sources.table import Table
from tallyard.sources.warehouse import UnfinishedLoadError
from tallyard.tables import DATA_TABLES, FACT_TABLES
from tests.builders import (
    ABSENT,
    EVENT_KINDS,
    parse_utc,
    parse_date,
    make_event,
    make_df,
    make_lines_df,
    make_log_lines,
    write_lines,
)
from tests.odd_data import EDGE_CASE_ROSTER, make_edge_case_log_lines
from tests.support import assert_rows, collect_table_rows, connect_duckdb, rows_of

LOG_TABLES = ("sessions", *FACT_TABLES, "quarantine")

ONE_LINE_PER_EVENT_KIND = make_log_lines(make_event(kind) for kind in EVENT_KINDS)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def roster(tmp_path) -> str:
    return write_lines(tmp_path / "roster.csv", EDGE_CASE_ROSTER)


def _make_table_predicate(table_name: str):
    return lambda table, *_: table.spec.name == table_name


def test_full_refresh_from_text_files_matches_reference_sql_and_records_metrics(
    spark, tmp_path, warehouse, roster, odd_dir
):
    lines = make_edge_case_log_lines()[::-1]
    log_dir = tmp_path / "raw logs"
    write_lines(log_dir / "plain.jsonl", lines[:60])
    (log_dir / "packed.jsonl.gz").write_bytes(
        gzip.compress("\n".join(lines[60:]).encode())
    )
    row_counts = full_refresh(spark, str(log_dir), roster, warehouse.root)

    def get_expected(query_name: str) -> list[tuple]:
        return rows_of(
            connect_duckdb(odd_dir).sql(duckdb_sql(query_name)).to_arrow_table()
        )

    def read_metrics(section: str) -> dict[str, int]:
        metric_rows = warehouse.read("load_metrics").collect()
        return {row.name: row.value for row in metric_rows if row.section == section}

    assert_rows(
        load_summary(warehouse).drop("from_invalid"),
        get_expected("ingest_full_refresh"),
    )
    assert all(
        row_counts[name] == count
        for name, count, _ in get_expected("ingest_full_refresh")
    )
    assert read_metrics("error") == dict(get_expected("errors_by_type"))
    assert read_metrics("event_type") == {
        body: n for body, _, n in get_expected("event_type_counts")
    }
    parse_counters = ("batches_parsed", "events_parsed", "parse_errors")
    assert read_metrics("parse") == dict(
        zip(parse_counters, get_expected("parse_stats")[0])
    )
    validation_counters = ("valid_records", "invalid_records", "warnings_count")
    summary = get_expected("validation_summary")[0]
    assert read_metrics("validation") == dict(zip(validation_counters, summary[1:]))
    orphan_count_sql = (
        "SELECT count(*) FROM sessions WHERE email NOT IN (SELECT email FROM employees)"
    )
    assert read_metrics("integrity") == {
        "orphan_sessions": warehouse.sql(orphan_count_sql).first()[0]
    }

    quarantine = warehouse.read("quarantine")
    assert_rows(
        quarantine.where("stage IN ('line', 'entry', 'message')").select(
            "stage", "raw_text"
        ),
        [failure[3:] for failure in get_expected("parse_errors")],
    )
    assert_rows(
        quarantine.where("stage IN ('validation', 'constraint')").select(
            "stage", "reasons"
        ),
        [rejected[5:] for rejected in get_expected("quarantine_events")],
    )
    assert (
        quarantine.where("stage = 'session'").count()
        == read_metrics("rejected")["sessions"]
        > 0
    )


def test_rerun_recovers_interrupted_refresh(
    spark, tmp_path, warehouse, roster, odd_dir, stop_once
):
    warehouse.copy_from(Warehouse(spark, odd_dir))
    log_path = write_lines(tmp_path / "one.jsonl", make_log_lines([make_event()]))
    stop_once(Table, "replace", _make_table_predicate("tool_results"))
    with pytest.raises(InterruptedError):
        full_refresh(spark, log_path, roster, warehouse.root)
    assert not warehouse.read("tool_results").isEmpty()

    full_refresh(spark, log_path, roster, warehouse.root)
    row_counts = {
        name: len(rows)
        for name, rows in collect_table_rows(warehouse, DATA_TABLES).items()
        if rows
    }
    assert row_counts == {"employees": 4, "sessions": 1, "api_requests": 1}


def test_strict_load_fails_on_invalid_events_without_writing(
    spark, tmp_path, warehouse, roster
):
    accepted_path = write_lines(
        tmp_path / "a.jsonl", ["{cut", *make_log_lines([make_event(duration_ms="-1")])]
    )
    assert full_refresh(
        spark, accepted_path, roster, warehouse.root, on_invalid="fail"
    )["sessions"]
    files_before = set(Path(warehouse.root).rglob("*"))

    events = [
        make_event(model=ABSENT),
        make_event(model=ABSENT, cost_usd="free"),
        make_event(),
    ]
    log_path = write_lines(tmp_path / "b.jsonl", make_log_lines(events))
    with pytest.raises(InvalidDeliveryError) as exc_info:
        full_refresh(
            spark, log_path, roster, warehouse.root, reset=True, on_invalid="fail"
        )
    assert exc_info.value.invalid_events == 2
    assert exc_info.value.error_counts == {"missing_model": 2, "invalid_cost_usd": 1}
    assert set(Path(warehouse.root).rglob("*")) == files_before


def test_namespace_mismatch_logs_hint(spark, tmp_path, warehouse, roster, caplog):
    log_path = write_lines(tmp_path / "a.jsonl", ONE_LINE_PER_EVENT_KIND)
    assert (
        full_refresh(spark, log_path, roster, warehouse.root, namespace="other")[
            "api_errors"
        ]
        == 0
    )
    assert "Do the bodies start with 'other'?" in caplog.text


def test_incremental_load_reads_only_new_files(spark, tmp_path, warehouse, roster):
    log_dir = tmp_path / "raw logs"
    log_dir.mkdir()
    (log_dir / "first.jsonl.gz").write_bytes(
        gzip.compress("\n".join(ONE_LINE_PER_EVENT_KIND).encode())
    )
    full_refresh(spark, str(log_dir), roster, warehouse.root)

    (log_dir / "first.jsonl.gz").write_bytes(
        b"no longer gzip, so opening it would fail"
    )
    write_lines(
        log_dir / "june" / "second [1] 50%.jsonl",
        make_log_lines([make_event(), make_event(session="s2")]),
    )
    changes = load_new_files(spark, str(log_dir), warehouse.root)
    assert changes["sessions"] == TableChange(inserted=1, updated=1)
    assert changes["api_requests"] == TableChange(inserted=2)

    files_before = set(Path(warehouse.root).rglob("*"))
    assert set(load_new_files(spark, str(log_dir), warehouse.root).values()) == {
        TableChange()
    }
    assert set(Path(warehouse.root).rglob("*")) == files_before


@pytest.mark.parametrize(
    "stop",
    [
        (Table, "append", _make_table_predicate("tool_results")),
        (Table, "rewrite"),
        (
            CommitLog,
            "record",
            lambda commit_log, *_: commit_log.folder.endswith("/sessions"),
        ),
        (Ledger, "finish"),
    ],
    ids=["between tables", "before the merge", "during the merge", "at the very end"],
)
def test_interrupted_incremental_load_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, warehouse, stop_once, stop
):
    log_dir = tmp_path / "logs"
    write_lines(log_dir / "first.jsonl", [*ONE_LINE_PER_EVENT_KIND, "{cut"])
    stop_once(*stop)
    with pytest.raises(InterruptedError):
        load_new_files(spark, str(log_dir), warehouse.root)

    write_lines(log_dir / "arrived meanwhile.jsonl", [*ONE_LINE_PER_EVENT_KIND, "{cut"])
    load_new_files(spark, str(log_dir), warehouse.root)
    row_counts = {
        name: len(rows)
        for name, rows in collect_table_rows(warehouse, LOG_TABLES).items()
    }
    assert row_counts == dict.fromkeys(LOG_TABLES, 2) | {"sessions": 1}
    assert warehouse.read("sessions").first().event_count == 10


def test_unfinished_load_blocks_copy_and_applies_exactly_once_after_another_merge(
    spark, tmp_path, warehouse, stop_once
):
    log_path = write_lines(tmp_path / "a.jsonl", make_log_lines([make_event()]))
    copy_dir = tmp_path / "copy"
    stop_once(Ledger, "finish")
    with pytest.raises(InterruptedError):
        load_new_files(spark, log_path, warehouse.root)
    with pytest.raises(UnfinishedLoadError):
        Warehouse(spark, copy_dir).copy_from(warehouse)
    assert not copy_dir.exists()

    load_delivery(
        warehouse,
        make_lines_df(spark, make_log_lines([make_event(session="s2")])),
        "another",
    )
    load_new_files(spark, log_path, warehouse.root)
    assert warehouse.read("api_requests").count() == 2
    assert rows_of(warehouse.read("sessions").select("event_count")) == [(1,), (1,)]


def test_many_files_load_exactly_once_in_bounded_batches(
    spark, tmp_path, warehouse, monkeypatch, settings
):
    monkeypatch.setattr("tallyard.sources.ledger.FILES_PER_DELIVERY", 1100)
    settings({"spark.sql.sources.parallelPartitionDiscovery.parallelism": "8"})
    settings({"spark.sql.files.openCostInBytes": "1"})
    for i in range(2100):
        events = [make_event(session=f"s{i}"), make_event(session="shared")]
        write_lines(tmp_path / "logs" / f"{i}.jsonl", make_log_lines(events))
    merged_df = upsert_sessions(spark, str(tmp_path / "logs"), warehouse.root)
    assert_rows(
        merged_df.groupBy("merge_action", "event_count").count(),
        [("inserted", 1, 2100), ("inserted", 2100, 1)],
    )
    batch_sizes = (
        warehouse.read("loaded_files")
        .where("NOT finished")
        .groupBy("delivery_id")
        .count()
    )
    assert_rows(batch_sizes.select("count"), [(1100,), (1000,)])


def test_parse_error_line_numbers_are_correct_across_file_splits(
    spark, tmp_path, warehouse, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [
        "",
        "{cut",
        *ONE_LINE_PER_EVENT_KIND,
        *[" "] * 1000,
        "{cut",
        '{"logEvents": [{}, 7]}',
    ]
    file_names = ("a b+é.jsonl", "c.jsonl")
    log_dir = tmp_path / "logs"
    for name in file_names:
        write_lines(log_dir / name, lines)
    locations = [(2, -1, "line"), (1008, -1, "line"), (1009, 1, "entry")]

    errors_df = locate_parse_errors(spark, str(log_dir)).drop("raw_text", "file_path")
    assert_rows(
        errors_df, [(name, *location) for name in file_names for location in locations]
    )
    load_new_files(spark, str(log_dir), warehouse.root)
    assert_rows(
        warehouse.read("quarantine").select("line_id", "entry_pos", "stage"),
        2 * locations,
    )


def test_session_upsert_is_idempotent_and_quarantines_null_user_ids(
    spark, tmp_path, warehouse
):
    log_path = write_lines(
        tmp_path / "a.jsonl",
        make_log_lines([make_event(), make_event(session="s2", user=None)]),
    )
    for action in ("inserted", "kept"):
        merged_df = upsert_sessions(spark, log_path, warehouse.root)
        assert rows_of(merged_df.select("event_count", "merge_action")) == [(1, action)]
    (quarantined,) = warehouse.read("quarantine").collect()
    assert (
        quarantined.reasons == ["null_user_id"]
        and '"session_id":"s2"' in quarantined.raw_text
    )

    warehouse.create_tables()
    with pytest.raises(ValueError, match="has fact tables"):
        upsert_sessions(spark, log_path, warehouse.root)


def test_late_arriving_requests_update_their_event_date_exactly_once(
    spark, tmp_path, stop_once
):
    summary = DailyUsageSummary(spark, str(tmp_path / "summary"))
    summary.rebuild(
        make_df(spark, "api_requests", [{}, {"timestamp": parse_utc("2025-05-06")}])
    )
    late_events = [
        make_event(),
        make_event(user="u2"),
        make_event(time="2025-06-01T00:00:00.000Z"),
        make_event(model=None),
    ]
    log_path = write_lines(tmp_path / "late.jsonl", make_log_lines(late_events))

    stop_once(Table, "rewrite", _make_table_predicate("daily_usage"))
    with pytest.raises(InterruptedError):
        summary.add_new_files(log_path)
    assert summary.add_new_files(log_path) == {"2025-05-05", "2025-06-01"}
    assert summary.add_new_files(log_path) == set()
    assert_rows(
        summary.read().select("date", "request_count", "active_users"),
        [
            (parse_date("2025-05-05"), 3, 2),
            (parse_date("2025-05-06"), 1, 1),
            (parse_date("2025-06-01"), 1, 1),
        ],
    )


def test_triage_preserves_raw_messages_and_rerun_overwrites_both_outputs(
    spark, tmp_path
):
    output_dir = str(tmp_path / "triage")
    lines_df = make_lines_df(
        spark, [*make_log_lines([make_event(), make_event(model=None)]), "{cut"]
    )
    valid_df, quarantined_df = split_events(lines_df, output_dir)
    assert [json.loads(row.raw_text) for row in valid_df.collect()] == [make_event()]
    assert [json.loads(row.raw_text) for row in quarantined_df.collect()] == [
        make_event(model=None)
    ]

    valid_df, quarantined_df = split_events(
        make_lines_df(spark, ONE_LINE_PER_EVENT_KIND), output_dir
    )
    assert (valid_df.count(), quarantined_df.count()) == (5, 0)
