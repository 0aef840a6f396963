"""Tests for the physical plan properties that the reports rely on to scale."""

import re

from tallyard import Warehouse
from tallyard.feed.encoding import encode_log_text
from tallyard.feed.screening import (
    DESTINATION_PARTITION_COLUMNS,
    get_fact_rows,
    validate_lines,
)
from tallyard.jobs.dashboard import REPORTS
from tallyard.operators import joins
from tallyard.plans import people, usage
from tallyard.sources.lines import read_lines
from tallyard.sources.scratch import Scratch
from tests.support import assert_rows, get_physical_plan, rows_of


def test_date_filtered_report_prunes_partitions_and_columns(
    spark, odd_dir, tmp_path, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    Warehouse(spark, tmp_path).copy_from(Warehouse(spark, odd_dir), ["api_requests"])
    plan = get_physical_plan(
        usage.usage_heatmap(spark, str(tmp_path), "2025-05-01", "2025-05-02")
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*>= 2025-05-01[^\]]*<= 2025-05-02", plan
    )
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(timestamp", plan)
    assert (
        "ReadSchema: struct<timestamp:timestamp,input_tokens:int,output_tokens:int>"
        in plan
    )


def test_requests_are_aggregated_before_employee_join(spark, odd_dir):
    plan = get_physical_plan(people.tokens_by_practice(spark, odd_dir))
    assert re.search(r"Join.*HashAggregate\(keys=\[email", plan, re.DOTALL)


def test_lookup_table_is_fully_broadcast_only_below_size_limit(spark, monkeypatch):
    facts_df = spark.range(3000).selectExpr(
        "id", "nullif(if(id % 3 = 0, 7, id % 500), 8) AS code"
    )
    lookup_df = spark.range(400).selectExpr("id AS known", "md5(string(id)) AS label")
    expected = rows_of(
        facts_df.join(lookup_df, facts_df.code == lookup_df.known, "left")
    )
    monkeypatch.setattr(joins, "HOT_KEYS", 20)
    for max_bytes, expect_shuffle in ((100_000, False), (10_000, True)):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
        joined_df = joins.join_lookup(facts_df, "code", lookup_df, "known")
        assert_rows(joined_df, expected)
        assert ("SortMergeJoin" in get_physical_plan(joined_df)) == expect_shuffle


def test_validation_codegen_stays_within_jit_method_size_limit(
    spark, odd_dir, settings, capsys
):
    """The JVM does not JIT-compile methods over 8,000 bytes, which makes loads much slower."""
    settings({"spark.sql.adaptive.enabled": "false"})
    validate_lines(read_lines(spark, f"{odd_dir}/telemetry_lines.parquet")).explain(
        "codegen"
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert method_sizes and max(map(int, method_sizes)) <= 8000


def test_fact_table_scans_only_its_own_partition(spark, odd_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    validated_df = validate_lines(
        read_lines(spark, f"{odd_dir}/telemetry_lines.parquet")
    )
    with Scratch(spark) as scratch:
        plan = get_physical_plan(
            get_fact_rows(
                scratch.table(validated_df, DESTINATION_PARTITION_COLUMNS), "api_errors"
            )
        )
    assert re.search(r"PartitionFilters: \[[^\]]*= api_errors", plan)


def test_overall_percentiles_do_not_explode_requests(spark, odd_dir):
    plan = get_physical_plan(usage.request_percentiles(spark, odd_dir))
    assert "Generate" not in plan and "BroadcastHashJoin" in plan


def test_published_reports_do_not_read_raw_request_or_tool_tables():
    inputs = {name for report in REPORTS.values() for name in report.inputs}
    assert inputs.isdisjoint({"api_requests", "tool_results", "tool_decisions"})


def test_export_does_not_shuffle(spark, odd_dir):
    assert "Exchange" not in get_physical_plan(
        encode_log_text(Warehouse(spark, odd_dir).read_facts())
    )
