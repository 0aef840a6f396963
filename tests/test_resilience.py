"""Tests that partitions stay balanced under key skew and results survive task failures."""

from collections.abc import Iterator
from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyard import Warehouse
from tallyard.catalog import duckdb_sql, get_named_queries
from tallyard.feed.sessions import build_sessions
from tallyard.jobs.incremental import TableChange, load_delivery
from tallyard.operators.components import connected_components
from tallyard.operators.joins import with_group_totals
from tallyard.operators.running import running_totals
from tallyard.reports import (
    distributions,
    engagement,
    errors,
    people,
    sessions,
    tools,
    trends,
    usage,
)
from tallyard.sources.exports import write_log_batches
from tallyard.sources.lines import read_lines
from tests.builders import make_df
from tests.support import assert_same_table, connect_duckdb

ROW_COUNT = 150_000

HOT_KEY_COLUMNS = {
    "session_id": "if(hot, 'hot', md5(string(id div 5)))",
    "user_id": "if(hot, 'hot', md5(string(id div 10)))",
    "email": "if(hot, 'ada@example.test', md5(string(id div 10)))",
    "model": "if(hot, 'hot', string(id % 7))",
    "tool_name": "if(hot, 'hot', string(id % 7))",
    "timestamp": "timestamp_seconds(1746000000 + pmod(hash(id), 28 * 86400))",
    "entry_id": "md5(string(id))",
    "decision": "'accept'",
    "success": "true",
    "cost_usd": "pmod(hash(id), 1000000) / 1e6",
    **dict.fromkeys(
        ("input_tokens", "output_tokens", "duration_ms", "prompt_length"),
        "pmod(hash(id), 100000)",
    ),
}

HOT_KEY_REPORTS = {
    "overview": lambda df, _: usage.overview_metrics(df),
    "top users": people.top_users_by_tokens,
    "cube": people.usage_cube,
    "labels": people.requests_with_employees,
    "percentiles": lambda df, _: distributions.request_percentiles(df),
    "anomalies": lambda df, _: trends.user_token_anomalies(df),
    "forecast": lambda df, _: trends.forecast_tokens(df),
    "active users": lambda df, _: engagement.rolling_active_users(df),
    "turns": lambda df, _: sessions.prompt_turn_costs(df, df, df),
    "audit": lambda df, _: tools.tool_approval_audit(df, df),
    "sessions": lambda df, _: build_sessions(df),
    "totals": lambda df, _: with_group_totals(
        df, "email", "id", n=(F.sum, "duration_ms")
    ),
}


def _make_skewed_events(spark, row_count: int = ROW_COUNT) -> DataFrame:
    """Build four weeks of events with all fact table columns; a third share the same hot keys."""
    return (
        spark.range(0, row_count, numPartitions=4)
        .withColumn("hot", col("id") % 3 == 0)
        .withColumns({name: expr(sql) for name, sql in HOT_KEY_COLUMNS.items()})
    )


def _iter_max_partition_rows(node) -> Iterator[float]:
    """Yield the largest partition's estimated row count for each shuffle in an executed subplan."""
    if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
        partition_bytes = list(node.mapStats().get().bytesByPartitionId())
        row_count = node.shuffle().metrics().apply("shuffleRecordsWritten").value()
        yield row_count * max(partition_bytes) / max(sum(partition_bytes), 1)
    if node.nodeName().endswith("QueryStage"):
        yield from _iter_max_partition_rows(node.plan())
    for index in range(node.children().size()):
        yield from _iter_max_partition_rows(node.children().apply(index))


def _max_shuffle_partition_rows(df: DataFrame) -> float:
    df.toArrow()
    return max(
        _iter_max_partition_rows(df._jdf.queryExecution().executedPlan().executedPlan())
    )


@pytest.mark.parametrize("report", HOT_KEY_REPORTS)
def test_hot_key_does_not_skew_shuffle_partitions(spark, settings, monkeypatch, report):
    settings(
        {
            "spark.sql.shuffle.partitions": "200",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr("tallyard.operators.joins.MAX_BROADCAST_BYTES", 0)
    result_df = HOT_KEY_REPORTS[report](
        _make_skewed_events(spark), make_df(spark, "employees", [{}])
    )
    assert _max_shuffle_partition_rows(result_df) < ROW_COUNT / 3 / 4


TIMELINE_REPORTS = {
    "turns": (sessions, lambda df: sessions.prompt_turn_costs(df, df, df)),
    "recovery": (errors, lambda df: errors.error_recovery(df, df)),
    "peaks": (sessions, sessions.peak_concurrent_sessions),
}


@pytest.mark.parametrize(
    "burst_micros", [1_800_000_000, 1], ids=["half an hour", "one instant"]
)
@pytest.mark.parametrize("report", TIMELINE_REPORTS)
def test_burst_does_not_skew_shuffle_partitions(
    spark, settings, monkeypatch, report, burst_micros
):
    settings(
        {
            "spark.sql.shuffle.partitions": "100",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    burst_expr = f"timestamp_micros(1746000000000000 + pmod(hash(id), {burst_micros}))"
    event_time = expr(f"if(hot, {burst_expr}, timestamp)")
    time_columns = dict.fromkeys(("timestamp", "started_at", "ended_at"), event_time)
    events_df = _make_skewed_events(spark).withColumns(
        {"status_code": lit("429"), **time_columns}
    )

    def intercept_running_totals(*args, **kwargs):
        raise InterruptedError(running_totals(*args, **kwargs))

    module, run_report = TIMELINE_REPORTS[report]
    monkeypatch.setattr(module, "running_totals", intercept_running_totals)
    with pytest.raises(InterruptedError) as exc_info:
        run_report(events_df)
    assert _max_shuffle_partition_rows(*exc_info.value.args) < ROW_COUNT / 3 / 4


def test_skew_metric_detects_hot_key_in_naive_window(spark, settings):
    settings({"spark.sql.shuffle.partitions": "200"})
    events_df = _make_skewed_events(spark)
    windowed_df = events_df.selectExpr(
        "entry_id", "sum(duration_ms) OVER (PARTITION BY email)"
    )
    assert _max_shuffle_partition_rows(windowed_df) > ROW_COUNT / 3 / 2


@pytest.mark.parametrize(
    "name", ["prompt_turn_costs", "error_recovery", "peak_concurrent_sessions"]
)
def test_time_slicing_does_not_change_results(spark, odd_dir, monkeypatch, name):
    for module in (sessions, errors):
        monkeypatch.setattr(
            module, "running_totals", partial(running_totals, instants_per_slice=3)
        )
    expected = connect_duckdb(odd_dir).sql(duckdb_sql(name)).to_arrow_table()
    assert_same_table(get_named_queries()[name](spark, odd_dir).toArrow(), expected)


def test_failed_tasks_are_retried_without_data_loss_or_duplicates(
    spark, tmp_path, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})

    def fail_on_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 1 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost by the test")
            yield batch

    write_log_batches(
        {"user_prompts": _make_skewed_events(spark, 3000)}, str(tmp_path / "logs")
    )
    lines_df = read_lines(spark, str(tmp_path / "logs"))
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    flaky_df = lines_df.mapInArrow(fail_on_first_attempt, lines_df.schema)
    assert load_delivery(warehouse, flaky_df, "load-1")["user_prompts"] == TableChange(
        inserted=3000
    )
    assert warehouse.read("sessions").agg(F.sum("event_count")).first()[0] == 3000


def test_connected_components_keeps_only_final_iteration_output(spark, scratch_folder):
    edges_df = spark.range(8).selectExpr("id", "id + 1 AS next")
    assert connected_components(edges_df, "id", "next").where("root = 0").count() == 8
    assert len(list(scratch_folder.iterdir())) == 1
