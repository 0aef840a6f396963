"""Additive measures for the usage reports, and helpers for joining the employee directory.

Every measure is a sum, and averages are derived last. Reports can therefore pre-aggregate by email
before joining the directory, which avoids join skew, and can take either a shared rollup or raw
requests as input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyard.tables import ROSTER_COLUMNS

# SQL expression for a single request's contribution to each measure.
_REQUEST_MEASURE_EXPRS = {
    "request_count": "1",
    "input_tokens": "input_tokens",
    "output_tokens": "output_tokens",
    "total_tokens": "bigint(input_tokens) + output_tokens",
    "total_cost": "cost_usd",
    "total_latency_ms": "duration_ms",
    "requests_with_input": "int(input_tokens != 0)",
    "summed_output_per_input": "try_divide(output_tokens, input_tokens)",
    "requests_with_output": "int(output_tokens != 0)",
    "summed_ms_per_output": "try_divide(duration_ms, output_tokens)",
}


def _measure_exprs(usage: DataFrame) -> dict[str, str]:
    """Return the row-level SQL expression of each measure, for raw requests or a rollup."""
    columns = usage.columns
    if "request_count" in columns:
        return {name: name for name in _REQUEST_MEASURE_EXPRS if name in columns}
    return _REQUEST_MEASURE_EXPRS


def measure(usage: DataFrame, name: str) -> Column:
    """Return a measure's row-level expression, aliased to the measure name."""
    return F.expr(f"{_measure_exprs(usage)[name]} AS {name}")


def summed_measures(usage: DataFrame) -> list[Column]:
    """Return a sum aggregate for each measure."""
    return [
        F.expr(f"sum({expr}) AS {name}") for name, expr in _measure_exprs(usage).items()
    ]


def aggregate_usage(
    usage: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Sum the measures and compute ``extra_aggs`` per key. Spark prunes unused aggregates."""
    aliased_aggs = (aggregate.alias(name) for name, aggregate in extra_aggs.items())
    return usage.groupBy(*keys).agg(*summed_measures(usage), *aliased_aggs)


def mean_per_request(total_column: str, alias: str) -> Column:
    """Divide a summed measure by the request count."""
    return F.expr(f"try_divide({total_column}, request_count) AS {alias}")


def avg_latency_ms() -> Column:
    return mean_per_request("total_latency_ms", "avg_latency_ms")


def employee_labels(employees: DataFrame) -> DataFrame:
    """Select employee attributes, renaming the key to ``employee_email`` to avoid ambiguity."""
    return employees.select(*ROSTER_COLUMNS).withColumnRenamed(
        "email", "employee_email"
    )


def with_employees(rollup: DataFrame, employees: DataFrame) -> DataFrame:
    """Left-join employee attributes onto pre-aggregated usage. Unmatched emails get nulls."""
    join_condition = col("email") == col("employee_email")
    return rollup.join(employee_labels(employees), join_condition, "left")
