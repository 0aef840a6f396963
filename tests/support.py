"""Helpers for comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyard import Warehouse
from tallyard.concurrency import run_concurrently
from tallyard.tables import DATA_TABLES

DATASET_TABLES = (*DATA_TABLES, "telemetry_lines", "roster_lines", "broker_records")


def get_test_data_dir() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in DATASET_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, using Arrow to keep timestamps timezone-aware."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: Sequence) -> list:
    """Sort by non-float values first, so that rounding cannot change which rows are compared."""
    exact_keys = [
        (value is None, 0 if isinstance(value, float | None) else value)
        for value in row
    ]
    return [*exact_keys, *(f"{value:.6e}" for value in row if isinstance(value, float))]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], ordered: bool = False
) -> None:
    """Assert equal rows, with a tolerance for floating-point rounding only."""
    actual_rows = rows_of(actual)
    expected = list(expected)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows instead of {len(expected)}"


def _format_arrow_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_timestamp(arrow_type):
        return "timestamp"
    return (
        f"list of {arrow_type.value_type}"
        if pa.types.is_list(arrow_type)
        else str(arrow_type)
    )


def assert_same_table(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert equal column names, types and rows."""
    actual_schema, expected_schema = (
        [(f.name, _format_arrow_type(f.type)) for f in t.schema]
        for t in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_rows(actual, rows_of(expected), ordered)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. It includes AQE changes once ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def _find_plan_nodes(node, node_prefix: str) -> Iterator:
    if node.nodeName().startswith(node_prefix):
        yield node
    elif node.nodeName() == "AdaptiveSparkPlan":
        yield from _find_plan_nodes(node.executedPlan(), node_prefix)
    elif node.nodeName().endswith("QueryStage"):
        yield from _find_plan_nodes(node.plan(), node_prefix)
    for index in range(node.children().size()):
        yield from _find_plan_nodes(node.children().apply(index), node_prefix)


def _sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    df.toArrow()
    nodes = _find_plan_nodes(df._jdf.queryExecution().executedPlan(), node_prefix)
    return sum(node.metrics().apply(metric).value() for node in nodes)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the number of rows read by its Parquet scans."""
    return _sum_plan_metric(df, "Scan parquet", "numOutputRows")


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the number of shuffle records written."""
    return _sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def collect_table_rows(
    warehouse: Warehouse, table_names: Iterable[str]
) -> dict[str, list[tuple]]:
    """Return each table's sorted rows, excluding load metadata and lineage columns."""
    metadata_columns = ("load_id", "filed_week", "created_at", "line_id", "file_name")

    def read_sorted_rows(name: str) -> list[tuple]:
        return sorted(
            rows_of(warehouse.read(name).drop(*metadata_columns)), key=_sort_key
        )

    return run_concurrently(
        warehouse.spark, {name: partial(read_sorted_rows, name) for name in table_names}
    )
