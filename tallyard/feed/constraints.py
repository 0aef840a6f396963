"""Data quality checks for constraints Parquet does not enforce: not null, unique, foreign key."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from tallyard.operators.joins import join_lookup, union_all
from tallyard.tables import DATA_TABLES


def count_nulls(df: DataFrame, table_filters: Mapping[str, Column]) -> DataFrame:
    """Count the nulls in each required column, including columns with a count of zero.

    ``table_filters`` maps each table to the predicate that selects its rows, so several tables
    can be checked in a single pass.
    """
    counts = [
        struct(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            count_if(predicate).alias("checked_rows"),
            count_if(predicate & isnull(column)).alias("null_count"),
        )
        for table, predicate in table_filters.items()
        for column in DATA_TABLES[table].required
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def find_duplicate_keys(dfs_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate key values for each table, with their row counts."""
    keys_df = union_all(
        df.select(lit(table), *DATA_TABLES[table].key).toDF("table_name", "key_value")
        for table, df in dfs_by_table.items()
    )
    counts_df = keys_df.groupBy("table_name", "key_value").agg(
        count("*").alias("row_count")
    )
    return counts_df.where(col("row_count") > 1)


def orphan_sessions(sessions_df: DataFrame, employees_df: DataFrame) -> DataFrame:
    """Return the sessions whose non-null email has no match in the employee directory."""
    with_email_df = sessions_df.where(col("email").isNotNull())
    joined_df = join_lookup(
        with_email_df, "email", employees_df.selectExpr("email AS listed"), "listed"
    )
    return joined_df.where(col("listed").isNull()).drop("listed")
