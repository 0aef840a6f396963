"""Test that reports updated by load number match batch results despite failures and rewrites."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyard import Warehouse
from tallyard.functions.dates import month_start
from tallyard.jobs.compaction import compact_table, compact_warehouse
from tallyard.jobs.summaries import (
    DAILY_USAGE,
    HOURLY_ERROR_RATE,
    PRACTICE_SPEND,
    DailyUsageSummary,
)
from tallyard.reports.errors import error_rate_by_hour
from tallyard.reports.measures import aggregate_usage, with_employees
from tallyard.reports.usage import daily_token_usage
from tallyard.sources import files
from tallyard.sources.history import CommitLog
from tallyard.sources.table import Table
from tallyard.streaming.cursor import LoadCursor
from tallyard.streaming.reports import start_daily_usage, start_warehouse_reports
from tallyard.streaming.sinks import await_all
from tests.builders import parse_utc, make_df
from tests.support import assert_rows, rows_of, count_scanned_rows


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    new_warehouse = Warehouse(spark, tmp_path / "ware house")
    new_warehouse.create_tables()
    return new_warehouse


@pytest.fixture
def requests(warehouse) -> Table:
    return warehouse.table("api_requests")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "reports")


@pytest.fixture
def summary(spark, target) -> DailyUsageSummary:
    return DailyUsageSummary(spark, target)


@pytest.fixture
def cursor(summary, requests, target) -> LoadCursor:
    return LoadCursor(summary, [requests], f"{target}/cursor")


@pytest.fixture
def rows_taken_in(monkeypatch) -> list[int]:
    """Record the row count of each fact table read made by a report."""
    original_read_loads = Table.read_loads
    row_counts = []

    def read_and_count(*args):
        df = original_read_loads(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(Table, "read_loads", read_and_count)
    return row_counts


def _make_df_for_dates(spark, *dates: str, table: str = "api_requests"):
    return make_df(
        spark, table, [{"timestamp": parse_utc(f"2025-{date}")} for date in dates]
    )


def _assert_daily_usage(summary: DailyUsageSummary, requests: Table) -> None:
    assert_rows(summary.read(), rows_of(daily_token_usage(requests.read())))


def _resume_and_compare(warehouse: Warehouse, target: str) -> None:
    await_all(start_warehouse_reports(warehouse, target))
    requests, errors, employees = map(
        warehouse.read, ("api_requests", "api_errors", "employees")
    )
    month = month_start("timestamp").alias("month_start")
    batch_reports = (
        (DAILY_USAGE, daily_token_usage(requests)),
        (HOURLY_ERROR_RATE, error_rate_by_hour(requests, errors)),
        (
            PRACTICE_SPEND,
            aggregate_usage(with_employees(requests, employees), "practice", month),
        ),
    )
    for spec, expected_df in batch_reports:
        assert_rows(
            Table(warehouse.spark, target, spec).read(),
            rows_of(expected_df[list(spec.columns)]),
        )


def test_reports_do_not_reread_old_loads_after_compaction_or_employee_update(
    spark, warehouse, requests, target, rows_taken_in
):
    employees = warehouse.table("employees")
    errors = warehouse.table("api_errors")
    employees.write(make_df(spark, "employees", [{}]))
    requests.append(_make_df_for_dates(spark, *["05-05"] * 20, "04-30"))
    errors.append(_make_df_for_dates(spark, *["05-05"] * 10, table="api_errors"))
    _resume_and_compare(warehouse, target)

    requests.append(
        make_df(spark, "api_requests", [{}, {"email": None}, {"user_id": "u2"}])
    )
    errors.append(_make_df_for_dates(spark, "05-05", table="api_errors"))
    assert compact_warehouse(warehouse)["api_requests"].files_after == 2
    rows_taken_in.clear()
    _resume_and_compare(warehouse, target)
    assert sorted(rows_taken_in) == [1, 3, 3, 3]

    employees.write(make_df(spark, "employees", [{"practice": "Platform"}]), "replace")
    rows_taken_in.clear()
    _resume_and_compare(warehouse, target)
    assert rows_taken_in == [0]


def test_read_loads_skips_older_rows_in_compacted_file(spark, requests):
    older_df = _make_df_for_dates(spark, "05-05", "05-06").selectExpr(
        "*", "explode(sequence(1, 150000)) AS copy"
    )
    requests.append(older_df.drop("copy"))
    requests.append(_make_df_for_dates(spark, "05-05", "05-05"))
    compact_table(requests)
    requests.append(_make_df_for_dates(spark, "05-07"))

    load_df = requests.read_loads(after=1, through=3)
    assert [Path(file).parent.name for file in load_df.inputFiles()] == [
        "event_date=2025-05-05"
    ]
    assert load_df.count() == 2 and count_scanned_rows(load_df) <= 20_000
    assert requests.read_loads(None, through=1).count() == 300_000


@pytest.mark.parametrize(
    "stop",
    [
        (Table, "rewrite", lambda table, *_: table.spec.name == "daily_usage"),
        (LoadCursor, "_store", lambda _, step: step.is_done),
    ],
    ids=["between its tables", "before the cursor moves"],
)
def test_interrupted_step_applies_exactly_once_despite_later_writes(
    spark, requests, summary, cursor, stop_once, stop
):
    requests.append(_make_df_for_dates(spark, "05-05"))
    cursor.catch_up()
    requests.append(_make_df_for_dates(spark, "05-05", "05-06"))
    stop_once(*stop)
    with pytest.raises(InterruptedError):
        cursor.catch_up()

    requests.append(_make_df_for_dates(spark, "05-05"))
    requests.compact({"2025-05-05"})
    assert cursor.catch_up()
    _assert_daily_usage(summary, requests)


@pytest.mark.parametrize("note", ["cursor", "cursor-done"])
@pytest.mark.parametrize("written", [0, 30], ids=["emptied", "cut short"])
def test_partial_marker_write_does_not_trigger_full_rebuild(
    spark, requests, summary, cursor, target, rows_taken_in, monkeypatch, note, written
):
    requests.append(_make_df_for_dates(spark, *["05-05"] * 5))
    cursor.catch_up()
    requests.append(_make_df_for_dates(spark, "05-05"))
    original_write_note = files.write_note

    def truncate_and_fail(session, path: str, text: str = "") -> None:
        if path != f"{target}/{note}":
            return original_write_note(session, path, text)
        original_write_note(session, path, text[:written])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_note", truncate_and_fail)
        cursor.catch_up()
    rows_taken_in.clear()
    assert cursor.catch_up() and rows_taken_in == [1]
    _assert_daily_usage(summary, requests)


def test_interrupted_catch_up_resumes_after_last_completed_step(
    spark, requests, summary, cursor, rows_taken_in, stop_once, monkeypatch
):
    monkeypatch.setattr("tallyard.streaming.cursor.WRITES_PER_STEP", 2)
    requests.append(_make_df_for_dates(spark, "05-05"))
    cursor.catch_up()
    for date in ("05-05", "05-06", "05-05", "05-07", "05-06"):
        requests.append(_make_df_for_dates(spark, date))
    stop_once(LoadCursor, "_take", lambda _, step, __: step.after["api_requests"] == 3)
    with pytest.raises(InterruptedError):
        cursor.catch_up()

    rows_taken_in.clear()
    assert cursor.catch_up() and rows_taken_in == [2, 1]
    _assert_daily_usage(summary, requests)


def test_load_is_counted_only_after_commit(spark, requests, summary, cursor, stop_once):
    requests.append(_make_df_for_dates(spark, "05-05"))
    stop_once(CommitLog, "log")
    with pytest.raises(InterruptedError):
        requests.append(_make_df_for_dates(spark, "05-05"))
    assert cursor.catch_up() and summary.read().first().request_count == 1

    requests.settle()
    assert cursor.catch_up() and summary.read().first().request_count == 2


def test_catch_up_is_deferred_while_files_are_being_overwritten(
    spark, requests, summary, cursor, stop_once, monkeypatch
):
    requests.append(_make_df_for_dates(spark, "05-05"))
    cursor.catch_up()
    requests.append(_make_df_for_dates(spark, "05-05"))
    original_read_loads = Table.read_loads

    def compact_after_listing(*args):
        df = original_read_loads(*args)
        requests.compact({"2025-05-05"})
        return df

    with monkeypatch.context() as patch:
        patch.setattr(Table, "read_loads", compact_after_listing)
        assert not cursor.catch_up()

    stop_once(Table, "_overwrite")
    with pytest.raises(InterruptedError):
        requests.compact({"2025-05-05"})
    assert not cursor.catch_up() and summary.read().first().request_count == 1

    requests.settle()
    assert cursor.catch_up()
    _assert_daily_usage(summary, requests)


def test_rows_deleted_by_merge_are_removed_from_report(
    spark, requests, summary, cursor
):
    requests.append(make_df(spark, "api_requests", [{}, {"user_id": "forgotten"}]))
    cursor.catch_up()
    requests.rewrite("erasure", lambda df: df.where("user_id != 'forgotten'"))
    assert cursor.catch_up() and summary.read().first().active_users == 1


def test_streaming_report_continues_through_compaction_and_refresh(
    spark, requests, summary, target
):
    def await_request_total() -> int:
        (metadata_path,) = Path(target).glob("_checkpoints/daily_usage/*/metadata")
        cursor = LoadCursor(summary, [requests], str(metadata_path.with_name("cursor")))
        latest_commits = {"api_requests": requests.history.latest().number}
        deadline = time.time() + 120
        while not (
            (step := cursor.last_step())
            and step.is_done
            and step.through == latest_commits
        ):
            assert not query.awaitTermination(1) and time.time() < deadline
        return summary.read().agg(F.sum("request_count")).first()[0]

    query = start_daily_usage(requests, target, every="200 milliseconds")
    try:
        for _ in range(2):
            requests.append(_make_df_for_dates(spark, "05-05", "05-06"))
            requests.compact({"2025-05-05"})
        assert await_request_total() == 4
        requests.replace(_make_df_for_dates(spark, "06-01"))
        assert await_request_total() == 1
    finally:
        query.stop()


def test_report_is_rebuilt_when_source_type_changes(spark, requests, summary, target):
    for source in (requests, requests.stream(), requests):
        requests.append(_make_df_for_dates(spark, "05-05"))
        start_daily_usage(source, target).awaitTermination()
        _assert_daily_usage(summary, requests)


def test_marker_read_during_overwrite_is_complete_or_empty(spark, tmp_path):
    marker_path = str(tmp_path / "note")
    texts = ("first " * 200, "second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: [files.write_note(spark, marker_path, text) for text in texts * 100]
        )
        while not future.done():
            assert files.read_marker(spark, marker_path) in ("", *texts)
    future.result()
