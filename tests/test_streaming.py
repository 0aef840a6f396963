"""Tests that streams match batch results across out-of-order input, micro-batches and restarts."""

import os
import random
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count, count_if, isnull

from tallyard import Warehouse
from tallyard.catalog import duckdb_sql
from tallyard.jobs.summaries import DAILY_USAGE, HOURLY_ERROR_RATE, PRACTICE_SPEND
from tallyard.reports.inventory import rows_by_day
from tallyard.sources.broker import RECORD_SCHEMA
from tallyard.sources.lines import stream_lines
from tallyard.sources.literals import create_literal_df
from tallyard.sources.session_table import SessionTable
from tallyard.sources.table import Table
from tallyard.streaming import ingest, redeliveries, replays, reports
from tallyard.tables import SESSIONS
from tests.builders import (
    ABSENT,
    parse_utc,
    make_log_batch,
    entry,
    make_event,
    make_df,
    make_log_lines,
    write_lines,
)
from tests.odd_data import make_edge_case_log_lines
from tests.support import assert_rows, connect_duckdb, rows_of


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def expected(odd_dir) -> Callable[[str], list[tuple]]:
    return lambda query: rows_of(
        connect_duckdb(odd_dir).sql(duckdb_sql(query)).to_arrow_table()
    )


@pytest.fixture
def deliver_logs(spark, tmp_path):
    """Return a function that writes half the shuffled edge-case logs and streams the directory."""
    lines = make_edge_case_log_lines()
    random.Random(1).shuffle(lines)

    def write_and_stream(split_index: int):
        path = write_lines(
            tmp_path / "logs" / f"{split_index}.jsonl", lines[split_index::2]
        )
        if split_index:
            os.utime(path, (1e9, 1e9))
        return stream_lines(spark, str(tmp_path / "logs"))

    return write_and_stream


@pytest.fixture
def deliver_rows(spark, tmp_path, odd_dir):
    """Return a function that appends half an edge-case fact table to a source and streams it."""
    source = Warehouse(spark, tmp_path / "source")
    source.create_tables()

    def append_and_stream(name: str, split_index: int | None):
        stream = source.table(name).stream()
        if split_index is not None:
            rows = rows_of(pq.read_table(f"{odd_dir}/{name}.parquet"))[split_index::2]
            source.table(name).append(
                create_literal_df(spark, rows, source.table(name).spec.ddl)
            )
        return stream

    return append_and_stream


def _assert_query_fails(query) -> None:
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        query.awaitTermination()


def test_ingest_replays_partially_written_batch(
    spark, target, deliver_logs, expected, stop_once
):
    stop_once(Table, "append", lambda table, *_: table.spec.name == "api_errors")
    _assert_query_fails(ingest.start_ingest(deliver_logs(0), target))
    ingest.start_ingest(deliver_logs(1), target).awaitTermination()

    warehouse = Warehouse(spark, target)
    assert_rows(rows_by_day(warehouse.read_facts()), expected("stream_ingest"))
    expected_quarantine_count = len(expected("parse_errors")) + len(
        expected("quarantine_events")
    )
    quarantined_rows = warehouse.read("quarantine").collect()
    assert len(quarantined_rows) == expected_quarantine_count
    for row in (row for row in quarantined_rows if row.stage == "line"):
        source_path = Path(target).with_name("logs") / Path(row.file_name).name
        assert (
            source_path.read_bytes().splitlines()[row.line_id - 1].decode()
            == row.raw_text
        )


def test_running_ingest_discovers_new_files(spark, tmp_path, target):
    logs_dir = tmp_path / "logs"
    logs_dir.mkdir()
    query = ingest.start_ingest(
        stream_lines(spark, str(logs_dir)), target, every="1 second"
    )
    try:
        Path(write_lines(tmp_path / "upload", make_log_lines([make_event()]))).rename(
            logs_dir / "new.jsonl"
        )
        # Wait twice: the first call can return after a listing that began before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert (
            query.isActive
            and Warehouse(spark, target).read("api_requests").count() == 1
        )
    finally:
        query.stop()


def test_sessions_do_not_double_count_replayed_batch(
    spark, target, deliver_logs, expected, stop_once
):
    stop_once(Table, "rewrite", after=True)
    _assert_query_fails(ingest.start_sessions(deliver_logs(0), target))
    ingest.start_sessions(deliver_logs(1), target).awaitTermination()
    live_sessions_df = SessionTable(spark, target, ingest.LIVE_SESSIONS).read()
    assert_rows(live_sessions_df.select(*SESSIONS.columns), expected("build_sessions"))


def test_deduplicates_events_across_restarts(
    spark, tmp_path, target, deliver_logs, expected
):
    redeliveries.start_unique_events(deliver_logs(0), target).awaitTermination()
    write_lines(tmp_path / "logs" / "all again.jsonl", make_edge_case_log_lines())
    redeliveries.start_unique_events(deliver_logs(1), target).awaitTermination()

    events_df = Table(spark, target, redeliveries.UNIQUE_EVENTS).read()
    assert_rows(
        events_df.groupBy("body").agg(count("entry_id"), count_if(isnull("entry_id"))),
        [
            (body, total - null_ids, 2 * null_ids)
            for body, total, null_ids in expected("stream_drop_redeliveries")
        ],
    )


def test_duplicates_and_events_without_id_do_not_grow_state_store(
    spark, tmp_path, target
):
    lines = [
        make_log_batch(*[entry(make_event())] * 50, entry(make_event(), ABSENT))
    ] * 100
    stream = stream_lines(spark, write_lines(tmp_path / "storm.jsonl", lines))
    query = redeliveries.start_unique_events(stream, target)
    query.awaitTermination()
    assert [
        state["numRowsTotal"] for state in query.lastProgress["stateOperators"]
    ] == [1]
    assert Table(spark, target, redeliveries.UNIQUE_EVENTS).read().count() == 101


def test_daily_usage_rewrites_only_late_data_partition_and_rebuilds_after_refresh(
    spark, tmp_path, target
):
    source = Warehouse(spark, tmp_path / "source").table("api_requests")
    requests_df = make_df(
        spark, "api_requests", [{}, {"timestamp": parse_utc("2025-05-06")}]
    )

    def run_and_get_counts() -> list[int]:
        reports.start_daily_usage(source.stream(), target).awaitTermination()
        daily_usage_df = Table(spark, target, DAILY_USAGE).read().orderBy("date")
        return [row.request_count for row in daily_usage_df.collect()]

    source.replace(requests_df)
    assert run_and_get_counts() == [1, 1]
    (unaffected_file,) = Path(target).glob(
        "user_day_usage.parquet/date=2025-05-06/part-*"
    )
    source.append(requests_df.limit(1))
    assert run_and_get_counts() == [2, 1] and unaffected_file.exists()

    stale_stream = source.stream()
    source.replace(requests_df.limit(1))
    with pytest.raises(StreamingQueryException, match="was rewritten"):
        reports.start_daily_usage(stale_stream, target).awaitTermination()
    assert run_and_get_counts() == [1]


def test_daily_usage_counts_distinct_users_across_batches(
    spark, target, deliver_rows, expected, stop_once
):
    stop_once(Table, "rewrite", after=True)
    _assert_query_fails(
        reports.start_daily_usage(deliver_rows("api_requests", 0), target)
    )
    reports.start_daily_usage(
        deliver_rows("api_requests", 1), target
    ).awaitTermination()
    assert_rows(Table(spark, target, DAILY_USAGE).read(), expected("daily_token_usage"))


def test_hourly_error_rate_tolerates_lagging_stream(
    spark, target, deliver_rows, expected, stop_once
):
    def start_query(request_split, error_split):
        streams = deliver_rows("api_requests", request_split), deliver_rows(
            "api_errors", error_split
        )
        return reports.start_hourly_error_rate(*streams, target)

    table = Table(spark, target, HOURLY_ERROR_RATE)
    start_query(None, 0).awaitTermination()
    assert rows_of(table.read().select("request_count", "error_rate").distinct()) == [
        (0, None)
    ]
    stop_once(Table, "rewrite", after=True)
    _assert_query_fails(start_query(0, 1))
    start_query(1, None).awaitTermination()
    assert_rows(table.read(), expected("stream_hourly_error_rate"))


def test_practice_spend_is_stateless_and_idempotent_on_replay(
    spark, target, odd_dir, deliver_rows, expected, stop_once
):
    def start_query(split_index):
        employees_df = Warehouse(spark, odd_dir).read("employees")
        return reports.start_practice_spend(
            deliver_rows("api_requests", split_index), employees_df, target
        )

    start_query(0).awaitTermination()
    stop_once(Table, "rewrite", after=True)
    _assert_query_fails(start_query(1))
    resumed_query = start_query(None)
    resumed_query.awaitTermination()
    assert not resumed_query.lastProgress["stateOperators"]
    spend_df = Table(spark, target, PRACTICE_SPEND).read()
    assert_rows(spend_df, expected("stream_practice_spend"))


def test_broker_records_update_warehouse_across_restarts(spark, tmp_path, target):
    """Stream synthetic records from files, using the Kafka connector's columns."""
    schema = "value binary, topic string, partition int, offset bigint"
    valid_payload = make_log_lines([make_event()])[0].encode()
    records_dir = Path(tmp_path, "records")
    for first_offset, values in (
        (0, [valid_payload, None]),
        (2, [b"{cut \xff", valid_payload]),
    ):
        records = [
            (value, "usage", 3, offset)
            for offset, value in enumerate(values, first_offset)
        ]
        create_literal_df(spark, records, schema).write.parquet(
            str(records_dir), "append"
        )
        stream = spark.readStream.schema(schema).parquet(str(records_dir))
        ingest.start_record_ingest(stream, target).awaitTermination()

    warehouse = Warehouse(spark, target)
    assert warehouse.read("api_requests").count() == 2
    assert warehouse.read("sessions").first().event_count == 2
    assert rows_of(warehouse.read("quarantine").select("file_name", "line_id")) == [
        ("usage-3", 2)
    ]


def test_broker_ingest_row_counts_match_incremental_load(spark, odd_dir, expected):
    daily_counts_df = replays.replay_broker_ingest(spark, odd_dir)
    counts = dict(daily_counts_df.groupBy("table_name").sum("row_count").collect())
    assert counts.pop("quarantine") > 0
    assert counts == {
        name: count_after for name, *_, count_after in expected("ingest_incremental")
    }


def _run_broker_ingest(spark, target: str, *values: bytes) -> Warehouse:
    """Ingest synthetic records in a separate run of the broker job and return the warehouse."""
    records_dir = f"{target}-records"
    records = [(value, "usage", 0, offset) for offset, value in enumerate(values)]
    create_literal_df(spark, records, RECORD_SCHEMA).write.parquet(
        records_dir, "append"
    )
    stream = spark.readStream.schema(RECORD_SCHEMA).parquet(records_dir)
    ingest.start_record_ingest(stream, target, topic="usage").awaitTermination()
    return Warehouse(spark, target)


def test_broker_record_is_parsed_as_one_line_and_quarantined_if_invalid_utf8(
    spark, target
):
    valid_payload = make_log_lines([make_event()])[0].encode()
    invalid_payload = valid_payload.replace(b"plain", b"pl\xffin")
    warehouse = _run_broker_ingest(
        spark,
        target,
        valid_payload.replace(b', "year', b',\n"year'),
        b" \n",
        invalid_payload,
    )
    assert warehouse.read("api_requests").count() == 1
    (quarantined,) = warehouse.read("quarantine").collect()
    assert (
        quarantined.stage == "line"
        and bytes.fromhex(quarantined.raw_text.split()[-1]) == invalid_payload
    )


def test_session_user_validation_is_independent_of_batch_boundaries(spark, target):
    def make_payload(session_id: str, user_id: str | None, hour: int) -> bytes:
        timestamp = f"2025-05-05T{hour}:00:00.000Z"
        return make_log_lines(
            [make_event(session=session_id, user=user_id, time=timestamp)]
        )[0].encode()

    _run_broker_ingest(
        spark,
        target,
        make_payload("named late", None, 12),
        make_payload("nameless", "u1", 12),
    )
    warehouse = _run_broker_ingest(
        spark,
        target,
        make_payload("named late", "u1", 11),
        make_payload("nameless", None, 11),
    )
    session_table = warehouse.table("sessions")
    for _ in ("waiting", "folded"):
        assert rows_of(session_table.read().select("session_id", "event_count")) == [
            ("named late", 2)
        ]
        session_table.fold()
    (quarantined,) = warehouse.read("quarantine").where("stage = 'session'").collect()
    assert (
        '"nameless"' in quarantined.raw_text
        and '"event_count":2' in quarantined.raw_text
    )
