"""Least squares regression without an intercept, fitted for all groups at once.

One aggregation reduces each group to its normal equations, whose size depends only on the
number of features. They are solved as column expressions, one row per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    element_at,
    expr,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

from tallyard.operators.joins import join_null_safe, materialize_join_side

# A feature is collinear if earlier features leave less than this fraction of its sum of squares
# unexplained.
_COLLINEARITY_TOLERANCE = 1e-13


def _eliminate(system: Column, k: Column) -> Column:
    """Apply one Gauss-Jordan step to the augmented matrix. A collinear feature gets weight 0."""
    pivot_row = system[k]
    is_valid_pivot = pivot_row[k] > _COLLINEARITY_TOLERANCE * col("equations")[k][k]
    normalized_row = transform(
        pivot_row, lambda x: when(is_valid_pivot, x / pivot_row[k]).otherwise(0.0)
    )
    return transform(
        system,
        lambda row, i: when(i == k, normalized_row).otherwise(
            zip_with(row, normalized_row, lambda x, y: x - row[k] * y)
        ),
    )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str, by: Sequence[str]
) -> DataFrame:
    """Return one row per group with ``weights`` (in ``features`` order), ``row_count`` and ``rmse``.

    The RMSE is computed in a second pass over the input. Deriving it from the normal equations
    would subtract nearly equal sums, so rounding error would dominate for a good fit.
    """
    terms = [f"double(`{name}`)" for name in (*features, target)]
    equations = [
        array(*(expr(f"sum({feature} * {term})") for term in terms))
        for feature in terms[:-1]
    ]
    reduced_matrix = aggregate(
        lit(list(range(len(features)))), col("equations"), _eliminate
    )
    weights_df, _ = materialize_join_side(
        df.groupBy(*by)
        .agg(array(*equations).alias("equations"))
        .select(
            *by,
            transform(reduced_matrix, lambda row: element_at(row, -1)).alias("weights"),
        )
    )

    prediction = sum(col("weights")[i] * col(name) for i, name in enumerate(features))
    rmse = sqrt(avg(F.pow(col(target) - prediction, 2)))
    errors_df = (
        join_null_safe(df, weights_df, by)
        .groupBy(*by)
        .agg(count("*").alias("row_count"), rmse.alias("rmse"))
    )
    return join_null_safe(weights_df, errors_df, by)
