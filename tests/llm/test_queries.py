"""Test the corpus queries against reference DuckDB SQL that uses no indexes or prefiltering."""

import duckdb
import pytest

from tallyard.llm import queries
from tests.support import assert_same_table

QUERIES_UNDER_TEST = {
    "substring_dedup": queries.substring_dedup,
    "suffix_array_dedup": queries.suffix_array_dedup,
    "line_dedup": queries.line_dedup,
    "minhash_dedup": queries.minhash_dedup,
    "decontamination": queries.decontamination,
    "base_counts": queries.quality_rules,
}


@pytest.mark.parametrize("name", QUERIES_UNDER_TEST)
def test_query_matches_reference_sql(spark, samples, name):
    data_dir = samples / "sf0.001"
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(table)
    expected = connection.sql(queries.duckdb_sql(name)).to_arrow_table()
    result = QUERIES_UNDER_TEST[name](spark, str(data_dir)).toArrow()
    assert_same_table(result.select(range(expected.num_columns)), expected)
