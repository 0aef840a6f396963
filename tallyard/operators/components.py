"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
never increases the edge count, and it flattens a chain in a number of passes logarithmic in its
length. Edges always point from the larger ``node`` to the smaller ``parent``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, when

from tallyard.operators.joins import with_group_totals
from tallyard.sources.scratch import Scratch


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr(
        "stack(2, node, parent, parent, node) AS (node, neighbour)"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = with_group_totals(
        _symmetrize_edges(edges_df),
        by="node",
        spread_by="neighbour",
        least=(F.min, "neighbour"),
    )
    return min_neighbour_df.where(col("neighbour") > col("node")).select(
        col("neighbour").alias("node"), least("node", "least").alias("parent")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its parents to the smallest of those parents."""
    min_parent_df = with_group_totals(
        edges_df, by="node", spread_by="parent", least=(F.min, "parent")
    )
    src_node = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return min_parent_df.select(src_node.alias("node"), col("least").alias("parent"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    degrees_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(
            count("*").alias("degree"),
            bool_or(col("neighbour") < col("node")).alias("has_parent"),
        )
    )
    return degrees_df.where("has_parent AND degree > 1").isEmpty()


def connected_components(df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Map each ``node`` of an undirected edge list to ``root``, the smallest node in its component.

    Roots and nodes that have only self-loops get no row of their own.
    """
    with Scratch(df.sparkSession) as scratch:
        edges_df = scratch.table(
            df.where(col(src_column) != col(dst_column))
            .select(
                greatest(src_column, dst_column).alias("node"),
                least(src_column, dst_column).alias("parent"),
            )
            .distinct()
        )
        while not _is_star_forest(edges_df):
            next_edges_df = scratch.table(
                _small_star(_large_star(edges_df).distinct()).distinct()
            )
            scratch.release(edges_df)
            edges_df = next_edges_df
        return scratch.keep(edges_df).withColumnRenamed("parent", "root")
