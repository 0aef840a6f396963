"""Tests for exports and published dashboard reports."""

import datetime
import gzip
import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import timestamp_millis, unix_millis

from tallyard import Warehouse
from tallyard.catalog import get_named_queries
from tallyard.concurrency import run_concurrently
from tallyard.feed.format import DEFAULT_VALUES
from tallyard.feed.roster import get_accepted_employees, validate_roster
from tallyard.feed.screening import get_fact_rows, validate_lines
from tallyard.jobs.dashboard import REPORTS, publish_dashboard
from tallyard.jobs.triage import split_events
from tallyard.sources.exports import write_employees_csv, write_log_batches
from tallyard.sources.files import own_output
from tallyard.sources.lines import read_lines
from tallyard.sources.scratch import materialize
from tests.builders import ROSTER_HEADER, parse_date, make_lines_df
from tests.support import assert_rows, rows_of


def _read_gzipped_lines(directory: Path) -> list[bytes]:
    contents = (gzip.decompress(file.read_bytes()) for file in directory.glob("part-*"))
    return [line for content in contents for line in content.splitlines()]


def _make_prompts_df(spark, concurrent_sessions: int):
    """Build 5,000 synthetic prompts, ten per session, interleaved across concurrent sessions."""
    session_expr = (
        f"concat(id div {10 * concurrent_sessions}, '-', id % {concurrent_sessions})"
    )
    return spark.range(0, 5000, numPartitions=1).selectExpr(
        f"md5({session_expr}) AS session_id",
        f"sha2({session_expr}, 256) AS user_id",
        f"concat({session_expr}, '@example.test') AS email",
        "timestamp_seconds(1746403200 + id) AS timestamp",
        "int(id % 100) AS prompt_length",
    )


def test_log_export_round_trips(spark, odd_dir, tmp_path):
    facts = Warehouse(spark, odd_dir).read_facts()
    output_dir = str(tmp_path / "logs")
    write_log_batches({"api_errors": facts["api_errors"]}, output_dir)
    write_log_batches(facts, output_dir, compression="gzip")

    validated_df = materialize(validate_lines(read_lines(spark, output_dir)))
    truncated_timestamp = timestamp_millis(unix_millis("timestamp"))
    for table_name, df in facts.items():
        defaults = {
            name: value for name, value in DEFAULT_VALUES.items() if name in df.columns
        }
        expected = rows_of(
            df.withColumn("timestamp", truncated_timestamp).fillna(defaults)
        )
        assert_rows(get_fact_rows(validated_df, table_name), expected)


def test_exported_batches_are_bounded_sorted_and_dated_by_first_entry(
    spark, odd_dir, tmp_path
):
    write_log_batches(Warehouse(spark, odd_dir).read_facts(), str(tmp_path))
    lines = _read_gzipped_lines(tmp_path)
    entry_ids = []
    for batch in map(json.loads, lines):
        timestamps = [entry["timestamp"] for entry in batch["logEvents"]]
        batch_start = datetime.datetime.fromtimestamp(
            timestamps[0] // 1000, datetime.timezone.utc
        )
        assert 1 <= len(timestamps) <= 10 and timestamps == sorted(timestamps)
        assert (batch["year"], batch["month"], batch["day"]) == batch_start.timetuple()[
            :3
        ]
        for entry in batch["logEvents"]:
            entry_ids.append(entry["id"])
            attributes = json.loads(entry["message"])["attributes"]
            assert {
                key for key in attributes if not isinstance(attributes[key], str)
            } <= {"error"}
    assert len(entry_ids) == len(set(entry_ids)) > 400


def test_export_compresses_well_regardless_of_session_concurrency(spark, tmp_path):
    def measure_export_size(concurrent_sessions: int, **options: str) -> int:
        prompts_df = _make_prompts_df(spark, concurrent_sessions)
        write_log_batches({"user_prompts": prompts_df}, str(tmp_path), **options)
        return sum(file.stat().st_size for file in tmp_path.glob("part-*"))

    sequential = measure_export_size(1)
    interleaved = measure_export_size(500)
    uncompressed = measure_export_size(500, compression="none")
    assert interleaved < uncompressed / 10
    assert interleaved < 1.25 * sequential


@pytest.mark.parametrize("batch_size", [1, 7, 10])
def test_overlapping_sessions_are_exported_in_full_sorted_batches(
    spark, tmp_path, batch_size
):
    write_log_batches(
        {"user_prompts": _make_prompts_df(spark, 500)}, str(tmp_path), batch_size
    )
    batches = [
        [entry["timestamp"] for entry in json.loads(line)["logEvents"]]
        for line in _read_gzipped_lines(tmp_path)
    ]
    assert {len(timestamps) for timestamps in batches[:-1]} == {batch_size}
    assert all(timestamps == sorted(timestamps) for timestamps in batches)
    epoch_seconds = sorted(
        timestamp // 1000 for timestamps in batches for timestamp in timestamps
    )
    assert epoch_seconds == list(range(1746403200, 1746403200 + 5000))


def test_employee_csv_export_round_trips(spark, sample_dir, tmp_path):
    employees_df = Warehouse(spark, sample_dir).read("employees").drop("created_at")
    write_employees_csv(employees_df.repartition(3), str(tmp_path))
    headers = [
        file.read_text("utf-8").splitlines()[0] for file in tmp_path.glob("part-*")
    ]
    assert headers == [ROSTER_HEADER] * 3
    loaded_df = get_accepted_employees(
        validate_roster(read_lines(spark, str(tmp_path)))
    )
    assert_rows(loaded_df, rows_of(employees_df))


def test_jobs_refuse_to_overwrite_other_datasets_or_output_types(
    spark, odd_dir, tmp_path
):
    warehouse = Warehouse(spark, odd_dir)
    other_dir = tmp_path / "other"
    roster_dir = tmp_path / "roster"
    spark.range(3).write.parquet(str(other_dir))
    write_employees_csv(warehouse.read("employees"), str(roster_dir))
    paths_before = set(tmp_path.rglob("*"))
    cases = [
        (partial(write_employees_csv, warehouse.read("employees")), other_dir),
        (partial(write_log_batches, warehouse.read_facts()), other_dir),
        (partial(write_log_batches, warehouse.read_facts()), roster_dir),
        (partial(split_events, make_lines_df(spark, [])), other_dir),
        (partial(publish_dashboard, spark, odd_dir), other_dir),
    ]
    for write, output_dir in cases:
        with pytest.raises(FileExistsError):
            write(str(output_dir))
    assert set(tmp_path.rglob("*")) == paths_before


def test_published_reports_match_named_queries_and_overwrite_stale_output(
    spark, odd_dir, tmp_path, scratch_folder
):
    output_dir = tmp_path / "published"
    with own_output(spark, str(output_dir), "dashboard"):
        for name in REPORTS:
            Path(output_dir, name, "period=stale").mkdir(parents=True)
    manifest_df = publish_dashboard(
        spark, odd_dir, str(output_dir), "2025-04-21", "2025-05-03"
    )
    assert not list(scratch_folder.iterdir())
    assert set(rows_of(manifest_df.select("period", "start_date", "end_date"))) == {
        ("all", parse_date("2025-04-21"), parse_date("2025-05-02")),
        ("last_7", parse_date("2025-04-25"), parse_date("2025-05-02")),
        ("last_30", parse_date("2025-04-21"), parse_date("2025-05-02")),
    }
    assert not list(output_dir.glob("*/period=stale"))

    def assert_matches_query(name: str) -> None:
        options = {"top_n": 15} if name == "top_users_by_tokens" else {}
        expected_df = get_named_queries()[name](
            spark, odd_dir, "2025-04-25", "2025-05-02", **options
        )
        published_df = spark.read.parquet(f"{output_dir}/{name}/period=last_7")
        assert published_df.dtypes == expected_df.dtypes
        assert_rows(published_df, rows_of(expected_df), ordered=True)

    run_concurrently(
        spark, {name: partial(assert_matches_query, name) for name in REPORTS}
    )


def test_dashboard_without_requests_logs_message_and_writes_nothing(
    spark, empty_dir, tmp_path, caplog
):
    assert publish_dashboard(spark, empty_dir, str(tmp_path)).isEmpty()
    assert "No requests" in caplog.text and not list(tmp_path.iterdir())
