"""Top-k lists, global row numbers and size-limited batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyard.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame, top_n: int, *order_by: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's first ``top_n`` rows in order, with a leading 1-based ``place`` column.

    Each task keeps only its local top rows before the shuffle. Spark applies this optimization
    to a limit, and to a row number filter of up to 1,000.
    """
    candidates_df = df if by else df.orderBy(*order_by).limit(top_n)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    ranked_df = candidates_df.select(row_number.alias("place"), "*")
    return ranked_df.where(col("place") <= top_n).orderBy(*by, "place")


def _number_within_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort the rows, adding a partition ID ``_range`` and a ``_number`` that increments within it.

    The result is materialized because range boundaries are sampled and could change if recomputed.
    """
    id_columns = {
        "_range": spark_partition_id(),
        "_number": monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(id_columns))


def with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add each row's zero-based ``position`` in a total order, and the overall ``row_count``.

    The rows are range-partitioned and numbered within each partition. Only the partition
    sizes go through a single task, which converts them to offsets.
    """
    numbered_df = _number_within_partitions(df, order_by)
    partition_sizes_df = numbered_df.groupBy("_range").agg(
        count("*").alias("size"), F.min("_number").alias("first_number")
    )
    preceding_rows = F.sum("size").over(Window.orderBy("_range")) - col("size")
    offsets_df = partition_sizes_df.select(
        "_range",
        (preceding_rows - col("first_number")).alias("_offset"),
        F.sum("size").over(Window.partitionBy()).alias("row_count"),
    )
    position = col("_number") + col("_offset")
    return numbered_df.join(offsets_df, "_range").select(
        *df.columns, position.alias("position"), "row_count"
    )


def with_batch_number(
    df: DataFrame, *order_by: Column | str, size: Column, max_rows: int, max_size: int
) -> DataFrame:
    """Split the ordered rows into batches and add a consecutive, zero-based ``batch`` number.

    A batch has at most ``max_rows`` rows, and its total ``size`` excluding the last row is below
    ``max_size``, so even an oversized row is assigned a batch. A null size counts as 0.
    """
    if min(max_rows, max_size) < 1:
        raise ValueError("a batch needs room for a row")
    # A row's weight is the larger of its fractions of the row and size limits, capped at one batch.
    batch_capacity = max_rows * max_size
    capped_size = least(coalesce(size, lit(0)), lit(max_size)).cast("decimal(19)")
    weighted_df = df.withColumn(
        "_share", greatest(capped_size * max_rows, lit(max_size))
    )

    def sum_preceding_weights(window: WindowSpec) -> Column:
        return F.sum("_share").over(window) - col("_share")

    numbered_df = _number_within_partitions(weighted_df, order_by)
    partition_weights_df = numbered_df.groupBy("_range").agg(
        F.sum("_share").alias("_share")
    )
    offsets_df = partition_weights_df.select(
        "_range", sum_preceding_weights(Window.orderBy("_range")).alias("_offset")
    )
    local_offset = sum_preceding_weights(
        Window.partitionBy("_range").orderBy("_number")
    )
    positioned_df = numbered_df.join(offsets_df, "_range").withColumn(
        "_offset", col("_offset") + local_offset
    )
    return positioned_df.select(
        *df.columns, expr(f"_offset div {batch_capacity} AS batch")
    )
