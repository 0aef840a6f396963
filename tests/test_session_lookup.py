"""Tests for session lookup by ID and for read consistency before and after compaction (`fold`)."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tallyard import Warehouse
from tallyard.sources.literals import create_literal_df
from tallyard.sources.session_table import SessionTable
from tallyard.sources.table import Table
from tests.builders import parse_utc, make_df
from tests.support import assert_rows, rows_of, count_scanned_rows, count_shuffled_rows

STORED_SESSION_COUNT = 200_000


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def table(warehouse) -> SessionTable:
    return warehouse.table("sessions")


def _pieces(spark, start_times, user_prefix: str | None = "u"):
    rows = [
        {
            "session_id": session_id,
            "user_id": user_prefix and f"{user_prefix} {start}",
            "event_count": 1,
        }
        | dict.fromkeys(
            ("started_at", "ended_at"), start and parse_utc(f"2025-{start}")
        )
        for session_id, start in dict(start_times).items()
    ]
    return make_df(spark, "sessions", rows).withColumn("first_entry_id", lit("1"))


def _make_session_ids_df(spark, *session_ids: str | None):
    return create_literal_df(spark, zip(session_ids), "session_id string")


def _write_session_history(spark, table: SessionTable) -> None:
    started_at_expr = f"timestamp_seconds({int(parse_utc('2025-01-06').timestamp())} + id % 140 * 86400)"
    table.replace(
        spark.range(STORED_SESSION_COUNT).selectExpr(
            "string(id) AS session_id",
            "'u' AS user_id",
            f"{started_at_expr} AS started_at",
        )
    )


def test_week_read_with_pending_deltas_avoids_full_scan(spark, table):
    _write_session_history(spark, table)
    start_times = {
        "0": "03-04",
        "139": "03-05",
        **{f"{i} new": "03-06" for i in range(500)},
    }
    table.add_pieces(_pieces(spark, start_times), "batch-1")

    week_df = table.read("2025-03-03", "2025-03-09")
    assert count_scanned_rows(week_df) < STORED_SESSION_COUNT / 4
    changed_ids = {row.session_id for row in week_df.where("event_count > 0").collect()}
    assert changed_ids == start_times.keys() - {"0"}

    matched_df = table.find(_make_session_ids_df(spark, "0", "7 new", "unknown", None))
    assert count_scanned_rows(matched_df) < STORED_SESSION_COUNT / 15
    assert_rows(
        matched_df.select("session_id", "user_id"), [("0", "u"), ("7 new", "u 03-06")]
    )


def test_deltas_over_key_list_limit_do_not_shuffle_unaffected_sessions(
    spark, table, settings, monkeypatch
):
    monkeypatch.setattr("tallyard.sources.lookups.MAX_LISTED_KEYS", 2)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    _write_session_history(spark, table)
    updated_ids = [str(i) for i in range(100)]
    table.add_pieces(_pieces(spark, dict.fromkeys(updated_ids, "03-04")), "batch-1")
    week_df = table.read("2025-03-03", "2025-03-09")
    matched_df = table.find(_make_session_ids_df(spark, *updated_ids))
    for result_df in (table.read(), week_df, matched_df):
        assert 0 < count_shuffled_rows(result_df) < STORED_SESSION_COUNT / 100


@pytest.mark.parametrize(
    "listed_keys, broadcast_bytes",
    [(5_000, 2**20), (2, 2**20), (3, 0)],
    ids=["few pieces", "many pieces", "too many to broadcast"],
)
def test_reads_match_before_and_after_compaction(
    spark, table, monkeypatch, listed_keys, broadcast_bytes
):
    monkeypatch.setattr("tallyard.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr("tallyard.sources.lookups.MAX_LISTED_KEYS", listed_keys)
    rng = random.Random(listed_keys)
    session_ids = ["it's", "a\\b", "${x}", "é😀", *(f"s{i}" for i in range(60))]
    dates = [None, "03-03", "03-09 23:59", "03-10", "04-01", "05-05"]

    def make_random_sessions(user_prefix: str):
        return _pieces(
            spark,
            {
                session_id: rng.choice(dates)
                for session_id in rng.sample(session_ids, 45)
            },
            user_prefix,
        )

    def collect_read_results() -> list[list[tuple]]:
        date_ranges = [(None, None), ("2025-03-04", "2025-04-01"), (None, "2025-03-09")]
        result_dfs = [
            *(table.read(*bounds) for bounds in date_ranges),
            table.find(_make_session_ids_df(spark, *session_ids[:9])),
        ]
        return [sorted(rows_of(df), key=lambda row: row[0]) for df in result_dfs]

    table.replace(make_random_sessions("stored").drop("first_entry_id"))
    for batch_id in range(2):
        table.add_pieces(make_random_sessions("piece"), f"batch-{batch_id}")
    before_compaction = collect_read_results()
    table.fold()
    assert collect_read_results() == before_compaction and all(before_compaction)
    totals_df = table.read().agg(
        count("*"), count_distinct("session_id"), F.sum("event_count")
    )
    assert totals_df.first() == (
        len(before_compaction[0]),
        len(before_compaction[0]),
        135,
    )


def test_session_continued_in_later_week_merges_into_one_row(spark, table):
    table.replace(_pieces(spark, {"long": "03-03"}).drop("first_entry_id"))
    table.add_pieces(_pieces(spark, {"long": "05-05"}), "batch-1")
    assert [row.merge_action for row in table.fold().collect()] == ["updated"]
    assert rows_of(table.stored_rows().select("user_id", "event_count")) == [
        ("u 03-03", 2)
    ]


@pytest.mark.parametrize(
    "stop",
    [
        (Table, "append", lambda table, *_: table.spec.name == "load_metrics"),
        (Table, "_discard_rows"),
    ],
    ids=["while setting aside", "while clearing"],
)
def test_interrupted_compaction_quarantines_session_without_user_exactly_once(
    spark, warehouse, table, stop_once, stop
):
    deltas_df = _pieces(spark, {"named": "05-05"}).union(
        _pieces(spark, {"nameless": "05-05"}, None)
    )
    table.add_pieces(deltas_df, "batch-1")
    stop_once(*stop)
    with pytest.raises(InterruptedError):
        table.fold()

    table.add_pieces(_pieces(spark, {"named": "05-06"}), "batch-2")
    table.fold()
    assert rows_of(table.read().select("session_id", "event_count")) == [("named", 2)]
    assert warehouse.read("quarantine").count() == 1
    assert rows_of(warehouse.read("load_metrics").drop("load_id")) == [
        ("rejected", "sessions", 1)
    ]
