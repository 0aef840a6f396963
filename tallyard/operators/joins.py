"""Join and union helpers that the DataFrame API does not provide."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql.functions import broadcast, col, desc, expr, lit, pmod, xxhash64

from tallyard.sources.scratch import materialize

# An aggregate that can merge its own partial results without changing the answer, such
# as sum, min or max.
MergeableAggregate = Callable[[Column | str], Column]

MAX_BROADCAST_BYTES = 64 * 2**20
HOT_KEYS = 10_000

_VALUE_OVERHEAD_BYTES = 16
_NUM_SALTS = 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null matches null as it does in ``groupBy``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def _estimate_memory_size(table: DataFrame) -> Column:
    """Build an aggregate that estimates in-memory size, as compressed file size is a poor proxy."""
    size_exprs = (
        f"coalesce(octet_length(string(`{name}`)), 0L) + {_VALUE_OVERHEAD_BYTES}"
        for name in table.columns
    )
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0) AS bytes")


def _fits_broadcast(table: DataFrame) -> bool:
    return (
        table.select(_estimate_memory_size(table)).first().bytes <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough, or a sort-merge join hint otherwise.

    Unlike :func:`materialize_join_side`, this writes nothing, so it suits a table that is cheap
    to read twice.
    """
    return broadcast(table) if _fits_broadcast(table) else table.hint("merge")


def materialize_join_side(rows: DataFrame, *metrics: Column) -> tuple[DataFrame, dict]:
    """Materialize one side of a join, adding a broadcast hint if it is small enough.

    Broadcasting avoids shuffling the other side, which may be skewed. The estimated size and any
    named aggregates in ``metrics`` are observed during the write and returned with the DataFrame.
    """
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, _estimate_memory_size(rows), *metrics)
    )
    is_small = observation.get["bytes"] <= MAX_BROADCAST_BYTES
    return broadcast(materialized_df) if is_small else materialized_df, observation.get


def join_lookup(
    rows: DataFrame, key: str, table: DataFrame, table_key: str
) -> DataFrame:
    """Left-join rows that cannot be pre-aggregated to a lookup table with a unique ``table_key``.

    A small lookup table is broadcast in full. For a larger one, only the entries for the most
    frequent keys are broadcast, so rows with hot keys are never shuffled. The remaining rows,
    which have no significant skew, use a sort-merge join.
    """
    join_condition = col(key) == col(table_key)
    if _fits_broadcast(table):
        return rows.join(broadcast(table), join_condition, "left")

    top_keys_df = rows.groupBy(key).count().orderBy(desc("count")).limit(HOT_KEYS)
    hot_keys_df = broadcast(materialize(top_keys_df.select(key)))
    hot_lookup_df = broadcast(table.join(hot_keys_df, join_condition, "left_semi"))
    # Without the hint, Spark could still auto-broadcast a table whose files compress well.
    full_lookup_df = table.hint("merge")
    return union_all(
        [
            join_null_safe(rows, hot_keys_df, [key], "left_semi").join(
                hot_lookup_df, join_condition, "left"
            ),
            join_null_safe(rows, hot_keys_df, [key], "left_anti").join(
                full_lookup_df, join_condition, "left"
            ),
        ]
    )


def with_group_totals(
    rows: DataFrame,
    by: str,
    spread_by: str,
    **totals: tuple[MergeableAggregate, Column | str],
) -> DataFrame:
    """Add group-level aggregates to each row, given as ``name=(aggregate, column)``.

    A window over the group would put a hot key in one task, so each group is salted with a hash
    of ``spread_by``. Only the partial aggregates go through a window. They are joined back on
    group and salt, so no rows are replicated and the join is not skewed.
    """
    salted_df = rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(_NUM_SALTS)))
    partial_totals_df = salted_df.groupBy(by, "_salt").agg(
        *(agg_func(column).alias(name) for name, (agg_func, column) in totals.items())
    )
    group_window = Window.partitionBy(by)
    totals_df = partial_totals_df.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in totals.items()
        }
    )
    return join_null_safe(salted_df, totals_df, [by, "_salt"]).drop("_salt")
