"""Tests for warehouse table write modes, constraints and idempotent writes."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tallyard import Warehouse
from tallyard.jobs.compaction import CompactionStats, compact_table
from tallyard.sources import files
from tallyard.sources.history import CommitLog
from tallyard.sources.scratch import Scratch, materialize, create_scratch_folder
from tallyard.sources.table import ConstraintError, Table, TableNotEmptyError
from tests.builders import parse_utc, make_df
from tests.support import assert_rows, rows_of


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "ware house")


def _make_sessions_df(spark, **start_times):
    rows = [
        {"session_id": session_id, "user_id": f"from {start}", "event_count": 1}
        | dict.fromkeys(
            ("started_at", "ended_at"), start and parse_utc(f"2025-{start}")
        )
        for session_id, start in start_times.items()
    ]
    return make_df(spark, "sessions", rows)


def test_write_modes(spark, warehouse):
    table = warehouse.table("user_prompts")
    df = make_df(spark, "user_prompts", [{}, {}])
    assert not table.exists()
    assert table.write(df, "fail") == 2
    assert table.write(df, "append") == 2
    table.create()
    with pytest.raises(TableNotEmptyError):
        table.write(df, "fail")
    assert table.read().count() == 4
    assert table.write(df.limit(0), "replace") == 0
    assert table.read().count() == 0


def _list_data_files(table: Table) -> set[Path]:
    return set(Path(table.path).rglob("part-*"))


def _make_prompts_df(spark, *dates: str):
    return make_df(
        spark,
        "user_prompts",
        [{"timestamp": parse_utc(f"2025-{date}")} for date in dates],
    )


@pytest.mark.parametrize(
    "stop",
    [(Table, "_note_staged"), (files, "move_parquet_files"), (CommitLog, "record")],
    ids=["while staging", "before the move", "after the move"],
)
def test_append_retry_is_idempotent_with_interleaved_load(
    spark, warehouse, stop_once, stop
):
    table = warehouse.table("user_prompts")
    df = _make_prompts_df(spark, "05-01", "05-02")
    stop_once(*stop)
    with pytest.raises(InterruptedError):
        table.append(df, "load-1")
    table.append(df.limit(1), "load-2")
    assert table.append(df, "load-1") == 2
    files_before = _list_data_files(table)
    assert table.append(df, "load-1") == 2
    assert _list_data_files(table) == files_before and table.read().count() == 3


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_interruption(
    spark, warehouse, stop_once
):
    table = warehouse.table("user_prompts")
    table.append(_make_prompts_df(spark, "05-01"))
    already_compact = _list_data_files(table)
    for i in range(3):
        table.append(_make_prompts_df(spark, "05-02", "05-02", "05-03"), f"load-{i}")
    rows_before = rows_of(table.read())
    assert compact_table(table) == CompactionStats(10, 7, 10, 3)
    assert already_compact < _list_data_files(table)

    table.append(_make_prompts_df(spark, "05-02", "05-02", "05-03"), "load-2")
    assert_rows(table.read(), rows_before)
    table.append(_make_prompts_df(spark, "05-03"))
    stop_once(Table, "_overwrite", after=True)
    with pytest.raises(InterruptedError):
        compact_table(table)
    table.append(_make_prompts_df(spark, "05-03"))
    assert compact_table(table) == CompactionStats(12, 4, 12, 3)


def test_replace_overwrites_all_partitions_in_dynamic_overwrite_mode(
    spark, warehouse, settings
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table = warehouse.table("user_prompts")
    for date in ("2025-01-01", "2025-01-02"):
        table.write(
            make_df(spark, "user_prompts", [{"timestamp": parse_utc(date)}]), "replace"
        )
    assert table.read().count() == 1


def test_write_matches_columns_by_name_and_defaults_missing_columns(spark, warehouse):
    full_df = make_df(spark, "api_requests", [{"cache_read_tokens": None}])
    input_df = full_df.select(*reversed(full_df.columns)).drop(
        "email", "cache_creation_tokens"
    )
    warehouse.table("api_requests").write(input_df)
    row = warehouse.read("api_requests").first()
    assert (row.input_tokens, row.output_tokens, row.email) == (10, 5, None)
    assert (row.cache_creation_tokens, row.cache_read_tokens) == (0, None)


def test_constraint_violations_are_rejected_before_writing(spark, warehouse):
    table = warehouse.table("user_prompts")
    valid_df = make_df(spark, "user_prompts", [{}])
    table.write(valid_df)
    invalid_cases = {
        "does not allow null in .'user_id'": make_df(
            spark, "user_prompts", [{}, {"user_id": None}]
        ),
        "requires .'timestamp'": valid_df.drop("timestamp"),
        "has no column .'e_mail'": valid_df.withColumnRenamed("email", "e_mail"),
    }
    for message, invalid_df in invalid_cases.items():
        with pytest.raises(ConstraintError, match=message):
            table.write(invalid_df, "replace")
    assert table.read().count() == 1


def test_write_rejects_duplicate_keys(spark, warehouse):
    table = warehouse.table("employees")
    employee_df = make_df(spark, "employees", [{}])
    table.write(employee_df)
    for df, mode in (
        (employee_df, "append"),
        (employee_df.union(employee_df), "replace"),
    ):
        with pytest.raises(ConstraintError, match="twice"):
            table.write(df, mode)
    assert table.write(employee_df, "replace") == table.read().count() == 1


def test_replace_can_read_from_target_table(spark, warehouse):
    table = warehouse.table("user_prompts")
    table.write(make_df(spark, "user_prompts", [{"prompt_length": n} for n in (-1, 7)]))
    assert table.write(table.read().where("prompt_length > 0"), "replace") == 1
    assert rows_of(table.read().select("prompt_length")) == [(7,)]
    with pytest.raises(ValueError, match="onto itself"):
        warehouse.copy_from(warehouse)


def test_append_rejects_unpartitioned_table(spark, warehouse):
    table = warehouse.table("user_prompts")
    df = make_df(spark, "user_prompts", [{}])
    df.write.parquet(table.path)
    with pytest.raises(ConstraintError, match="not partitioned"):
        table.write(df)


def test_missing_tables_count_as_empty_and_reset_empties_all_tables(spark, warehouse):
    warehouse.table("user_prompts").write(make_df(spark, "user_prompts", [{}]))
    counts = dict(warehouse.table_stats().collect())
    assert len(counts) == 7 and sum(counts.values()) == counts["user_prompts"] == 1
    warehouse.reset()
    assert all(warehouse.table(name).exists() for name in counts)
    assert not any(dict(warehouse.table_stats().collect()).values())


def test_drop_tables_removes_data_and_preserves_unrelated_files(spark, warehouse):
    table = warehouse.table("user_prompts")
    table.append(_make_prompts_df(spark, "05-01"), "load-1")
    Path(warehouse.root, "notes.parquet").touch()
    warehouse.drop_tables()
    warehouse.drop_tables()
    assert not table.exists() and not _list_data_files(table)
    assert Path(warehouse.root, "notes.parquet").exists()
    table.append(_make_prompts_df(spark, "05-02"), "load-1")
    assert table.exists() and table.read().count() == 1


def test_sql_preserves_existing_temp_views(spark, odd_dir):
    view_names = ("employees", "quarantine")
    for name in view_names:
        spark.range(777).createTempView(name)
    try:
        result_df = Warehouse(spark, odd_dir).sql("SELECT email FROM employees")
        assert [spark.table(name).count() for name in view_names] == [777, 777]
        assert 0 < result_df.count() < 777 and not spark.catalog.tableExists("sessions")
    finally:
        for name in view_names:
            spark.catalog.dropTempView(name)


def test_sql_parameter_binding_prevents_injection(spark, warehouse, odd_dir):
    injection_payload = "x' OR '1' = '1"
    Warehouse(spark, odd_dir).sql("SELECT * FROM employees")
    tool_results_df = make_df(
        spark, "tool_results", [{}, {"tool_name": injection_payload}]
    )
    warehouse.table("tool_results").write(tool_results_df)
    statement = (
        "SELECT tool_name FROM tool_results WHERE tool_name = ? AND duration_ms > ?"
    )
    assert rows_of(warehouse.sql(statement, [injection_payload, 5])) == [
        (injection_payload,)
    ]
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        warehouse.sql("SELECT * FROM employees")


def test_merge_rewrites_only_affected_week_partitions(spark, warehouse):
    table = warehouse.table("sessions")
    table.write(
        _make_sessions_df(
            spark, old="03-03", tie="05-05", late="05-06", timeless=None, idle=None
        )
    )
    unaffected_files = set(Path(table.path, "filed_week=2025-03-03").iterdir())

    incoming_df = _make_sessions_df(
        spark, tie="05-05 00:00", late="03-04", timeless="06-01", new="06-02"
    )
    merged_df = table.merge(incoming_df, "load-1")
    assert dict(merged_df.groupBy("merge_action").count().collect()) == {
        "updated": 3,
        "inserted": 1,
    }
    assert_rows(
        table.read().select("session_id", "user_id", "event_count"),
        [
            ("old", "from 03-03", 1),
            ("tie", "from 05-05", 2),
            ("late", "from 03-04", 2),
            ("timeless", "from 06-01", 2),
            ("idle", "from None", 1),
            ("new", "from 06-02", 1),
        ],
    )
    assert set(Path(table.path, "filed_week=2025-03-03").iterdir()) == unaffected_files


def test_small_session_batches_do_not_rewrite_large_table(spark, warehouse, stop_once):
    table = warehouse.table("sessions")
    filler_df = spark.range(5000).selectExpr(
        "md5(string(id)) AS session_id", "'u' AS user_id"
    )
    table.write(
        _make_sessions_df(spark, late="05-06").unionByName(
            filler_df, allowMissingColumns=True
        )
    )
    files_before = _list_data_files(table)

    def add_batch_and_read(load_id: str, **start_times: str) -> list[tuple]:
        table.add_pieces(
            _make_sessions_df(spark, **start_times).selectExpr(
                "*", "'1' first_entry_id"
            ),
            load_id,
        )
        sessions_df = table.read().where("user_id != 'u'")
        return sorted(
            rows_of(sessions_df.select("session_id", "user_id", "event_count"))
        )

    add_batch_and_read("batch-1", late="03-04", new="06-02")
    expected = [("late", "from 03-04", 2), ("new", "from 06-02", 2)]
    assert add_batch_and_read("batch-2", new="06-03") == expected
    assert (
        _list_data_files(table) == files_before
        and table.read("2025-03-04", "2025-03-04").count() == 1
    )

    stop_once(Table, "clear")
    with pytest.raises(InterruptedError):
        table.fold()
    assert table.read().selectExpr("sum(event_count)").first()[0] == 4
    assert (
        add_batch_and_read("batch-2", new="06-03") == expected
        and _list_data_files(table) != files_before
    )


@pytest.mark.parametrize("next_load", ["load-1", "load-2"])
def test_merge_interrupted_during_copy_is_recovered_by_next_merge(
    spark, warehouse, monkeypatch, next_load
):
    table = warehouse.table("sessions")
    table.write(_make_sessions_df(spark, goes_on=None, neighbour=None))
    incoming_df = _make_sessions_df(spark, goes_on="05-06")

    def truncate_then_fail(self, df, path, *_, **__):
        df.limit(0).write.parquet(path, "overwrite", "filed_week")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_save", truncate_then_fail)
        table.merge(incoming_df, "load-1")
    assert table.read().isEmpty()

    table.merge(incoming_df, next_load)
    counts = dict(table.read().select("session_id", "event_count").collect())
    assert counts == {"goes_on": 2 if next_load == "load-1" else 3, "neighbour": 1}


def test_scratch_uses_shared_folder_and_removes_only_its_own_tables(
    spark, scratch_folder
):
    (scratch_folder / "someone else's").touch()
    unscoped_df = materialize(spark.range(3))
    with Scratch(spark):
        with Scratch(spark) as inner:
            retained_df = inner.keep(inner.table(materialize(spark.range(2))))
        assert retained_df.count() == 2 and len(list(scratch_folder.iterdir())) == 3
    assert len(list(scratch_folder.iterdir())) == 2 and unscoped_df.count() == 3


def test_scratch_falls_back_to_warehouse_dir_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    shared_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.conf.get("spark.sql.warehouse.dir")
    )
    assert create_scratch_folder(spark).startswith(shared_dir)
