"""Test that writes move files concurrently and apply exactly once after an interruption."""

import itertools
import shutil
import threading
from pathlib import Path

import pytest
from py4j.clientserver import ClientServerConnection
from pyspark.errors import PySparkException

from tallyard import Warehouse
from tallyard.sources import files
from tallyard.sources.history import CommitLog
from tallyard.sources.table import Table
from tests.support import rows_of


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Warehouse(spark, tmp_path / "ware house").table("user_prompts")


def _make_prompts_df(spark, num_rows: int, num_dates: int = 3):
    return spark.range(num_rows).selectExpr(
        "'s' AS session_id",
        "'u' AS user_id",
        f"timestamp_seconds(1746000000 + id % {num_dates} * 86400) AS timestamp",
        "id AS prompt_length",
    )


def _read_prompt_lengths(table: Table) -> list[int]:
    return sorted(length for (length,) in rows_of(table.read().select("prompt_length")))


def _list_parquet_files(directory: Path) -> set[str]:
    return {str(file.relative_to(directory)) for file in directory.rglob("*.parquet")}


def test_moves_files_concurrently_with_few_main_thread_py4j_calls(
    spark, tmp_path, monkeypatch
):
    source = tmp_path / "from here"
    target = tmp_path / "to"
    for partition, i in itertools.product(("date=known", "date=new"), range(1500)):
        (source / partition).mkdir(parents=True, exist_ok=True)
        (source / partition / f"{i}.parquet").touch()
    (target / "date=known").mkdir(parents=True)
    source_files = _list_parquet_files(source)
    main_thread_calls = itertools.count()
    rename_calls = itertools.count()
    original_send = ClientServerConnection.send_command
    original_rename = files._rename
    barrier = threading.Barrier(files.MAX_CONCURRENT_MOVES, timeout=60)

    def send_and_count(*args):
        if threading.current_thread() is threading.main_thread():
            next(main_thread_calls)
        return original_send(*args)

    def rename_with_barrier(*args):
        if next(rename_calls) < files.MAX_CONCURRENT_MOVES:
            barrier.wait()
        original_rename(*args)

    monkeypatch.setattr(ClientServerConnection, "send_command", send_and_count)
    monkeypatch.setattr(files, "_rename", rename_with_barrier)
    files.move_parquet_files(spark, str(source), str(target), partitioned=True)
    assert _list_parquet_files(target) == source_files and not _list_parquet_files(
        source
    )
    assert next(main_thread_calls) < 100 and next(rename_calls) == 1500 + 1


@pytest.mark.parametrize("mode", ["append", "replace"])
def test_write_interrupted_during_file_moves_is_recovered_by_next_write(
    spark, table, settings, stop_once, mode
):
    table.append(_make_prompts_df(spark, 2))
    settings({"spark.sql.files.maxRecordsPerFile": "1"})
    rename_calls = itertools.count()
    stop_once(files, "_rename", lambda *_: next(rename_calls) == 1)
    with pytest.raises(InterruptedError):
        table.write(_make_prompts_df(spark, 60), mode)
    assert table.unfinished_write().rows == 60

    table.append(_make_prompts_df(spark, 1))
    retained_lengths = [0, 1] if mode == "append" else []
    assert _read_prompt_lengths(table) == sorted([*retained_lengths, *range(60), 0])
    assert sorted(
        rows_of(table.history.entries().select("number", "kind", "rows"))
    ) == [
        (1, "append", 2),
        (2, mode, 60),
        (3, "append", 1),
    ]


def test_file_left_in_both_staging_and_table_is_not_duplicated(spark, table, stop_once):
    stop_once(files, "move_parquet_files")
    with pytest.raises(InterruptedError):
        table.append(_make_prompts_df(spark, 3), "load-1")
    staging_dir = Path(table.path).parent / "_staging" / table.spec.name
    partition_dir = min(staging_dir.glob("event_date=*"))
    shutil.copytree(partition_dir, Path(table.path, partition_dir.name))
    assert table.append(
        _make_prompts_df(spark, 3), "load-1"
    ) == 3 and _read_prompt_lengths(table) == [0, 1, 2]


@pytest.mark.parametrize("stop", [(Table, "_discard_rows"), (CommitLog, "log")])
def test_replace_interrupted_after_staging_is_recovered(spark, table, stop_once, stop):
    table.append(_make_prompts_df(spark, 5))
    stop_once(*stop)
    with pytest.raises(InterruptedError):
        table.replace(_make_prompts_df(spark, 2))
    table.settle()
    assert _read_prompt_lengths(table) == [0, 1]


def test_replace_preserves_existing_rows_when_source_query_fails(spark, table):
    table.append(_make_prompts_df(spark, 3))
    failing_df = _make_prompts_df(spark, 9).where(
        "assert_true(prompt_length < 8) IS NULL"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    table.settle()
    assert _read_prompt_lengths(table) == [0, 1, 2]
