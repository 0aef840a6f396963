"""Null handling."""

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType


def zero_for_null(rows: DataFrame, *names: str) -> DataFrame:
    """Replace nulls with 0 in the named columns, or in all numeric columns if none are given.

    Unlike ``fillna``, this preserves NaN, so an aggregate corrupted by a bad value stays visible.
    """
    fill_columns = names or [
        f.name for f in rows.schema if isinstance(f.dataType, NumericType)
    ]
    return rows.selectExpr(
        *(
            f"coalesce(`{c}`, 0) AS `{c}`" if c in fill_columns else f"`{c}`"
            for c in rows.columns
        )
    )
