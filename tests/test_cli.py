"""End-to-end CLI tests, from synthetic raw files to reports."""

import gzip
import json
from unittest.mock import Mock

import pytest

from tallyard.cli import main
from tests.builders import (
    ABSENT,
    ROSTER_HEADER,
    make_event,
    make_log_lines,
    write_lines,
)

ROSTER = [ROSTER_HEADER, "ada@example.test,Ada,Data,L3,Port"]


def test_load_then_query(spark, tmp_path, capsys):
    def run_cli(*args: str) -> tuple[int, str]:
        exit_code = main([args[0], str(tmp_path / "warehouse"), *args[1:]], spark)
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    events = [
        {**event, "body": "helper.api_request"}
        for event in (make_event(), make_event(model=ABSENT))
    ]
    load_args = (
        *("load", "--namespace", "helper"),
        *("--logs", write_lines(tmp_path / "logs.jsonl", make_log_lines(events))),
        *("--roster", write_lines(tmp_path / "roster.csv", ROSTER)),
    )
    exit_code, output = run_cli(*load_args, "--on-invalid", "fail")
    assert exit_code == 1 and "missing_model" in output

    assert run_cli(*load_args, "--reset")[0] == 0
    assert json.loads(run_cli("health")[1])["overview"]["total_tokens"] == 15
    assert (
        "|Data "
        in run_cli("query", "tokens_by_practice", "--end-date", "2025-05-05")[1]
    )
    assert (
        "|m1 "
        in run_cli(
            "sql", "SELECT model FROM api_requests WHERE input_tokens = ?", "10"
        )[1]
    )
    assert "|u1 " in run_cli("session", "s1", "unknown")[1]
    assert "|replace|" in run_cli("history", "api_requests")[1]

    assert run_cli("follow", str(tmp_path / "live"))[0] == 0
    spend = spark.read.parquet(
        str(tmp_path / "live" / "practice_spend.parquet")
    ).first()
    assert (spend.practice, spend.total_tokens) == ("Data", 15)


def test_export_gzips_logs_unless_compression_is_disabled(spark, odd_dir, tmp_path):
    def export_logs(*options: str) -> list[bytes]:
        assert main(["export", odd_dir, str(tmp_path), *options], spark) == 0
        return [file.read_bytes() for file in sorted(tmp_path.glob("logs/part-*"))]

    uncompressed = export_logs("--compression", "none")
    assert uncompressed and list(map(gzip.decompress, export_logs())) == uncompressed


def test_update_stops_at_max_deliveries_and_pending_deliveries_are_listed(
    spark, tmp_path, capsys
):
    for name in "ab":
        write_lines(tmp_path / "logs" / name, make_log_lines([make_event()]))
    root = str(tmp_path / "warehouse")
    report_path = str(tmp_path / "listed")
    update_args = [
        "update",
        root,
        "--logs",
        str(tmp_path / "logs"),
        "--bytes-per-delivery",
        "1",
    ]
    assert main([*update_args, "--max-deliveries", "1"], spark) == 0
    assert json.loads(capsys.readouterr().out)["api_requests"]["inserted"] == 1

    assert main(["deliveries", root, "--output", report_path], spark) == 0
    actual = {
        (row.file_bytes, row.api_requests)
        for row in spark.read.parquet(report_path).collect()
    }
    file_size = (tmp_path / "logs" / "a").stat().st_size
    assert actual == {(file_size, 1), (file_size, None)}
    with pytest.raises(SystemExit):
        main([*update_args, "--max-deliveries", "0"], spark)


def test_copied_warehouse_preserves_ledger_and_accepts_roster(spark, tmp_path, capsys):
    def run_cli(*args) -> dict:
        assert main(list(map(str, args)), spark) == 0
        return json.loads(capsys.readouterr().out)

    source_root = tmp_path / "old"
    target_root = tmp_path / "new"
    log_dir = tmp_path / "logs"
    for name in ("first", "second"):
        write_lines(log_dir / name, make_log_lines([make_event()]))
        assert (
            run_cli("update", source_root, "--logs", log_dir)["api_requests"][
                "inserted"
            ]
            == 1
        )

    assert run_cli("copy", target_root, "--source", source_root)["api_requests"] == 2
    assert list(run_cli("compact", source_root)["api_requests"].values()) == [
        2,
        2,
        2,
        1,
    ]
    assert (
        run_cli("update", target_root, "--logs", log_dir)["api_requests"]["inserted"]
        == 0
    )

    roster_path = write_lines(tmp_path / "roster.csv", ROSTER)
    assert run_cli("employees", target_root, "--roster", roster_path) == {
        "employees": 1
    }
    assert run_cli("employees", target_root, "--roster", roster_path, "--merge") == {
        "unchanged": 1
    }


def test_connector_options_are_passed_to_topic_reader(spark, monkeypatch):
    read_topic = Mock(side_effect=InterruptedError)
    monkeypatch.setattr("tallyard.streaming.ingest.read_topic", read_topic)
    options = [
        "--option",
        "maxOffsetsPerTrigger=500",
        "--option",
        "kafka.client.id=a=b",
    ]
    with pytest.raises(InterruptedError):
        main(
            ["consume", "anywhere", "--servers", "none", "--topic", "usage", *options],
            spark,
        )
    expected = {"maxOffsetsPerTrigger": "500", "kafka.client.id": "a=b"}
    read_topic.assert_called_once_with(spark, "none", "usage", expected)


def test_missing_path_is_reported_without_traceback(spark, tmp_path, capsys):
    assert main(["query", str(tmp_path), "date_range"], spark) == 2
    assert capsys.readouterr().err.startswith("tallyard: error: [PATH_NOT_FOUND]")


def test_unsupported_query_option_is_rejected(capsys):
    with pytest.raises(SystemExit):
        main(["query", "anywhere", "table_stats", "--top-n", "3"])
    assert "table_stats does not take top_n" in capsys.readouterr().err


def test_list_prints_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["date_range"] == "The first and last date with requests."
