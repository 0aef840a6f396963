"""Prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier, so later filters reuse their values.

    Catalyst pushes a filter below a projection by inlining the projected expression, which
    would parse the same JSON or run the same checks once per reference. It does not push a
    filter below the generator that produces its columns.
    """
    computed_df = rows.withColumns(
        {f"_{name}": value for name, value in columns.items()}
    )
    fields_sql = ", ".join(f"`_{name}` AS `{name}`" for name in columns)
    generated_df = computed_df.selectExpr("*", f"inline(array(struct({fields_sql})))")
    return generated_df.drop(*(f"_{name}" for name in columns))
