"""Lloyd's k-means, initialized from a given cluster assignment.

No iteration increases the sum of squared distances, so the result is reproducible and never worse
than the initial assignment. Random initialization guarantees neither. Each iteration is one
aggregation over the points and collects only one row per cluster.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, lit, stddev_pop, struct

Centres = Mapping[int, Sequence[float]]


def standardize(points_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Scale each feature to mean 0 and variance 1. A constant feature becomes 0."""
    means, stddevs = points_df.agg(
        array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    return points_df.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(features, means, stddevs)
        }
    )


def _nearest_centre(features: Sequence[str], centres: Centres) -> Column:
    """Return the nearest centre's ID, as one SQL expression because each iteration rebuilds it."""

    def squared_distance_sql(centre: Sequence[float]) -> str:
        diffs = [
            f"(`{name}` - ({coordinate!r}D))"
            for name, coordinate in zip(features, centre)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    distances = f"array({', '.join(map(squared_distance_sql, centres.values()))})"
    cluster_ids = f"array({', '.join(map(str, centres))})"
    nearest_index = f"array_position({distances}, array_min({distances}))"
    return expr(f"element_at({cluster_ids}, int({nearest_index}))")


def _find_farthest_member(
    points_df: DataFrame, features: Sequence[str], is_member: Column, cluster: Row
) -> list:
    """Return the point in the cluster that is farthest from its mean."""
    squared_distance = sum(
        F.pow(col(name) - coordinate, 2)
        for name, coordinate in zip(features, cluster.mean)
    )
    farthest = F.max(struct(squared_distance, array(*features).alias("point")))
    return points_df.where(is_member).agg(farthest["point"]).first()[0]


def refine_clusters(
    points_df: DataFrame,
    features: Sequence[str],
    initial_assignment: Column,
    k: int,
    tolerance: float = 0.02,
) -> Column:
    """Run k-means from ``initial_assignment`` and return each point's cluster ID, from 0 to k-1.

    Iteration stops when the fraction of points nearer to another cluster's mean is at most
    ``tolerance``. An empty cluster is reseeded from one that has multiple distinct points, so all
    k clusters are used unless there are fewer than k distinct points.
    """
    mean = array(*map(avg, features)).alias("mean")
    is_mixed = (array(*map(F.min, features)) != array(*map(F.max, features))).alias(
        "is_mixed"
    )

    def collect_cluster_stats(
        assignment: Column, previous_assignment: Column
    ) -> list[Row]:
        assigned_df = points_df.withColumns(
            {"_cluster": assignment, "_previous": previous_assignment}
        )
        reassigned_count = expr("count_if(_cluster != _previous) AS newcomers")
        grouped = assigned_df.groupBy(col("_cluster").alias("number"))
        return sorted(
            grouped.agg(
                count("*").alias("size"), mean, is_mixed, reassigned_count
            ).collect()
        )

    assignment, clusters = initial_assignment, collect_cluster_stats(
        initial_assignment, initial_assignment
    )
    while clusters:
        centres = {cluster.number: cluster.mean for cluster in clusters}
        empty_cluster_ids = sorted(set(range(k)) - set(centres))
        for cluster_id, to_split in zip(
            empty_cluster_ids, (cluster for cluster in clusters if cluster.is_mixed)
        ):
            centres[cluster_id] = _find_farthest_member(
                points_df, features, assignment == to_split.number, to_split
            )

        next_assignment = _nearest_centre(features, centres)
        next_clusters = collect_cluster_stats(next_assignment, assignment)
        total_reassigned = sum(cluster.newcomers for cluster in next_clusters)
        same_cluster_count = len(clusters) == len(centres) == len(next_clusters)
        if same_cluster_count and total_reassigned <= tolerance * sum(
            cluster.size for cluster in clusters
        ):
            break
        assignment, clusters = next_assignment, next_clusters
    return assignment
