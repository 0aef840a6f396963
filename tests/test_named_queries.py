"""Run each named query on sample, edge-case and empty data, and check any reference SQL matches."""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from tallyard.catalog import duckdb_sql, get_named_queries
from tests.support import assert_same_table, connect_duckdb, get_physical_plan

QUERIES = get_named_queries()

UNSCALABLE_STEPS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)


class QueryResult(NamedTuple):
    rows: pa.Table
    plan: str


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir) -> dict[str, Future]:
    """Run the selected queries concurrently, since a single query would leave most cores idle."""

    def run_query(name: str) -> QueryResult:
        result_df = QUERIES[name](spark, data_dir)
        return QueryResult(result_df.toArrow(), get_physical_plan(result_df))

    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(selected_names)}


@pytest.mark.parametrize("name", [name for name in QUERIES if duckdb_sql(name)])
def test_query_matches_reference_sql(outcomes, data_dir, name):
    statement = duckdb_sql(name)
    expected = connect_duckdb(data_dir).sql(statement).to_arrow_table()
    is_ordered = statement.rstrip(")\n").splitlines()[-1].startswith("ORDER BY")
    assert_same_table(outcomes[name].result().rows, expected, is_ordered)


@pytest.mark.parametrize("name", QUERIES)
def test_query_plan_has_no_cross_join_or_python_udf(outcomes, name):
    assert not UNSCALABLE_STEPS.findall(outcomes[name].result().plan)
