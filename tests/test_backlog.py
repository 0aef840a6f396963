"""Tests that a multi-delivery backlog loads with one ledger read and one sessions merge."""

import itertools
from collections import Counter

import pytest

from tallyard import Warehouse
from tallyard.jobs.incremental import TableChange, delivery_report, load_new_files
from tallyard.jobs.summaries import USER_DAY_USAGE, DailyUsageSummary
from tallyard.sources import ledger as ledger_module
from tallyard.sources.ledger import Ledger
from tallyard.sources.table import Table
from tallyard.tables import FACT_TABLES
from tests.builders import make_event, make_df, make_log_lines, write_lines
from tests.odd_data import make_edge_case_log_lines
from tests.support import collect_table_rows, rows_of


@pytest.fixture
def two_files_a_delivery(monkeypatch) -> None:
    monkeypatch.setattr(ledger_module, "FILES_PER_DELIVERY", 2)


def _write_input_files(log_dir, names: str) -> str:
    for name in names:
        write_lines(log_dir / name, [name])
    return str(log_dir)


def _take(
    ledger: Ledger, log_dir: str, max_deliveries: int | None = None, **limits
) -> list[str]:
    """Claim and finish up to ``max_deliveries`` deliveries (default: all), returning their contents."""
    contents = []
    for delivery in itertools.islice(ledger.claim(log_dir, **limits), max_deliveries):
        contents.append("".join(sorted(row.line for row in delivery.lines.collect())))
        ledger.finish(delivery)
    return contents


def test_backlog_matches_single_delivery_and_reads_ledger_and_sessions_once(
    spark, tmp_path, monkeypatch
):
    log_dir = tmp_path / "logs"
    lines = make_edge_case_log_lines()
    for i in range(5):
        write_lines(log_dir / f"{i}.jsonl", lines[i::5])
    baseline_warehouse, batched_warehouse = (
        Warehouse(spark, tmp_path / name) for name in ("at once", "in parts")
    )
    changes = load_new_files(spark, str(log_dir), baseline_warehouse.root)

    original_stored_rows = Table.stored_rows
    read_counts = Counter()

    def stored_rows_spy(table: Table):
        read_counts[table.spec.name] += 1
        return original_stored_rows(table)

    with monkeypatch.context() as patch:
        patch.setattr(ledger_module, "FILES_PER_DELIVERY", 2)
        patch.setattr(Table, "stored_rows", stored_rows_spy)
        assert load_new_files(spark, str(log_dir), batched_warehouse.root) == changes
    assert (read_counts["loaded_files"], read_counts["sessions"]) == (1, 1)
    assert batched_warehouse.table("api_requests").history.latest().number == 3

    tables = ("sessions", *FACT_TABLES, "quarantine")
    assert collect_table_rows(batched_warehouse, tables) == collect_table_rows(
        baseline_warehouse, tables
    )


def test_interrupted_run_resumes_manifest_before_loading_new_files(
    spark, tmp_path, two_files_a_delivery
):
    ledger = Ledger(spark, str(tmp_path / "root"))
    log_dir = _write_input_files(tmp_path / "logs", "bcdef")
    assert _take(ledger, log_dir, 1) == ["bc"]
    pending_load_id = next(ledger.claim(log_dir)).load_id
    assert ledger.unfinished().deliveries == 3

    _write_input_files(tmp_path / "logs", "az")
    assert next(ledger.claim(log_dir)).load_id == pending_load_id
    assert _take(ledger, log_dir) == ["de", "f", "az"]
    assert ledger.unfinished() is None and _take(ledger, log_dir) == []


def test_byte_limit_reduces_files_per_delivery(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "root"))
    log_dir = _write_input_files(tmp_path / "logs", "defgh")
    for name, size in {"a": 5000, "b": 50, "c": 50}.items():
        write_lines(tmp_path / "logs" / name, [name, *[""] * (size - 2)])
    assert _take(ledger, log_dir, max_files=4, max_bytes=100) == [
        "a",
        "bc",
        "defg",
        "h",
    ]


def test_file_appended_after_load_is_reported_and_not_reloaded(spark, tmp_path, caplog):
    ledger = Ledger(spark, str(tmp_path / "root"))
    log_dir = _write_input_files(tmp_path / "logs", "ab")
    assert _take(ledger, log_dir) == ["ab"] and _take(ledger, log_dir) == []
    assert "changed" not in caplog.text

    write_lines(tmp_path / "logs" / "b", ["b", "more"])
    assert _take(ledger, _write_input_files(tmp_path / "logs", "c")) == ["c"]
    assert "1 loaded file(s) changed" in caplog.text and "logs/b" in caplog.text


def test_backlog_loads_across_runs_and_reports_progress(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    log_dir = _write_request_files(tmp_path / "logs", "abc")

    def load_next_delivery() -> tuple:
        limits = {"files_per_delivery": 2, "max_deliveries": 1}
        changes = load_new_files(spark, log_dir, warehouse.root, **limits)
        report_df = delivery_report(warehouse).select(
            "file_count", "api_requests", "api_errors"
        )
        return (
            changes["sessions"],
            warehouse.read("sessions").first().event_count,
            rows_of(report_df),
        )

    assert load_next_delivery() == (TableChange(), 4, [(2, 4, 0), (1, None, None)])
    assert load_next_delivery() == (TableChange(inserted=1), 6, [(2, 4, 0), (1, 2, 0)])
    assert warehouse.read("api_requests").count() == 6
    assert Ledger(spark, warehouse.root).unfinished() is None


def test_refresh_discards_unfinished_manifest(spark, tmp_path, two_files_a_delivery):
    ledger = Ledger(spark, str(tmp_path / "root"))
    log_dir = _write_input_files(tmp_path / "logs", "abc")
    _take(ledger, log_dir, 1)
    ledger.start_over(spark.range(0).selectExpr("'' AS file_name"), "refresh", log_dir)
    assert ledger.unfinished() is None and _take(ledger, log_dir) == ["ab", "c"]


def test_skipping_unfinished_delivery_raises(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "root"))
    log_dir = _write_input_files(tmp_path / "logs", "a")
    with pytest.raises(RuntimeError, match="not finished"):
        list(ledger.claim(log_dir))
    assert _take(ledger, log_dir) == ["a"]


def test_pending_sessions_from_interrupted_run_are_readable_and_merged_on_retry(
    spark, tmp_path, stop_once
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    log_path = write_lines(
        tmp_path / "a.jsonl", make_log_lines([make_event(), make_event()])
    )
    stop_once(Table, "rewrite")
    with pytest.raises(InterruptedError):
        load_new_files(spark, log_path, warehouse.root)
    assert warehouse.read("sessions").first().event_count == 2

    assert load_new_files(spark, log_path, warehouse.root)["sessions"] == TableChange(
        inserted=1
    )
    assert warehouse.table("sessions").stored_rows().first().event_count == 2


def _write_request_files(log_dir, users: str) -> str:
    """Write one file per user, with a request from that user and one from a user shared by all files."""
    for user in users:
        requests = [make_event(**{"user.id": user_id}) for user_id in (user, "regular")]
        write_lines(log_dir / f"{user}.jsonl", make_log_lines(requests))
    return str(log_dir)


def _read_request_and_user_counts(summary: DailyUsageSummary) -> list[tuple]:
    return rows_of(summary.read().select("request_count", "active_users"))


def test_backlog_rewrites_daily_summary_once(spark, tmp_path, two_files_a_delivery):
    root = str(tmp_path / "summary")
    log_dir = _write_request_files(tmp_path / "logs", "abcde")
    summary = DailyUsageSummary(spark, root)
    assert summary.add_new_files(log_dir) == {"2025-05-05"}
    assert summary.add_new_files(log_dir) == set()
    assert _read_request_and_user_counts(summary) == [(10, 6)]
    assert Table(spark, root, USER_DAY_USAGE).history.latest().number == 1


@pytest.mark.parametrize(
    "stop",
    [
        (Ledger, "finish"),
        (Table, "rewrite", lambda table, *_: table.spec.name == "daily_usage"),
        (Table, "_discard_rows"),
    ],
    ids=["among the deliveries", "between its tables", "while clearing"],
)
def test_daily_summary_counts_interrupted_backlog_exactly_once_when_new_files_arrive(
    spark, tmp_path, stop_once, stop
):
    summary = DailyUsageSummary(spark, str(tmp_path / "summary"))
    stop_once(*stop)
    with pytest.raises(InterruptedError):
        summary.add_new_files(_write_request_files(tmp_path / "logs", "ab"))
    summary.add_new_files(_write_request_files(tmp_path / "logs", "c"))
    assert _read_request_and_user_counts(summary) == [(6, 4)]


def test_rebuild_discards_partial_aggregates_from_interrupted_backlog(
    spark, tmp_path, stop_once
):
    summary = DailyUsageSummary(spark, str(tmp_path))
    log_dir = _write_request_files(tmp_path / "logs", "a")
    stop_once(Table, "rewrite")
    with pytest.raises(InterruptedError):
        summary.add_new_files(log_dir)
    summary.rebuild(make_df(spark, "api_requests", [{}]))
    assert summary.add_new_files(log_dir) == set() and _read_request_and_user_counts(
        summary
    ) == [(1, 1)]
