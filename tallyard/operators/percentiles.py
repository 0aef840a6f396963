"""Exact percentiles without gathering a group's values in one task.

Spark's ``percentile`` holds every distinct value of a group in one aggregation buffer. Here the
first pass builds a histogram of narrow log-scale bins (``_band``), about a thousand per group
regardless of row count. The counts identify the bins that contain the target ranks. The second
pass keeps only the rows in those bins, so few values are shuffled or sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit

from tallyard.operators.joins import (
    MergeableAggregate,
    join_null_safe,
    materialize_join_side,
)
from tallyard.operators.nulls import zero_for_null
from tallyard.operators.running import running_totals

DEFAULT_PERCENTS = (50, 75, 90, 95, 99)

MAX_VALUES_PER_TASK = 2_000_000

# A bin ID that is non-decreasing in the value. Each bin has a relative width under 2%,
# down to values of about 1e-6.
_BAND_SQL = "signum(_value) * rint(log1p(abs(_value) * 1e6) * 64)"


def percentile_name(percent: float) -> str:
    """Return the column name for a percentile, such as ``p95`` or ``p99_9``."""
    return f"p{percent:g}".replace(".", "_")


def _position_sql(percent: float) -> str:
    """Return SQL for a percentile's zero-based, possibly fractional, index in the sorted values."""
    if not 0 <= percent <= 100:
        raise ValueError(f"{percent} is not a percentage")
    return f"((value_count - 1) * {float(percent)!r}D / 100)"


def _interpolate(position: str) -> Column:
    lower = f"min(_value) FILTER (WHERE _ranks_through > floor({position}))"
    upper = f"min(_value) FILTER (WHERE _ranks_through > ceil({position}))"
    fraction = f"max({position} - floor({position}))"
    return expr(
        f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * {fraction})"
    )


def _find_target_bands(
    histogram_df: DataFrame,
    by: Sequence[str],
    positions: Sequence[str],
    agg_funcs: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Return the bins around each position, with their rank offsets and group totals.

    A bin may span several input rows, whose sizes are summed.
    """
    size = col("_size")
    group_window = Window.partitionBy(*by)
    bin_window = group_window.orderBy("_band")
    bin_size = F.sum(size).over(
        bin_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    ranked_df = histogram_df.withColumns(
        {
            "_size": bin_size,
            "_ranks_before": F.sum(size).over(bin_window) - bin_size,
            "value_count": F.sum(size).over(group_window),
            **{
                name: agg_func(name).over(group_window)
                for name, agg_func in agg_funcs.items()
            },
        }
    )
    predicates = (
        f"{position} BETWEEN _ranks_before - 1 AND _ranks_before + _size"
        for position in positions
    )
    return ranked_df.where(" OR ".join(predicates))


def _with_cumulative_counts(
    counts_df: DataFrame, bin_keys: Sequence[str], max_bin_size: int
) -> DataFrame:
    """Make ``_count`` cumulative within each bin, in slices if a bin may be too large for a task."""
    if max_bin_size > MAX_VALUES_PER_TASK:
        # Nulls have their own bin, so any sort key works for them.
        sortable_df = counts_df.withColumn("_place", coalesce("_value", lit(0.0)))
        slice_size = MAX_VALUES_PER_TASK // 4
        return running_totals(
            sortable_df, "_place", {"_count": F.sum}, bin_keys, (), slice_size
        )
    value_window = Window.partitionBy(*bin_keys).orderBy("_value")
    return counts_df.withColumn("_count", F.sum("_count").over(value_window))


def exact_percentiles(
    df: DataFrame,
    value: Column,
    percents: Sequence[float] = DEFAULT_PERCENTS,
    by: Sequence[str] = (),
    weight: str | None = None,
    also_across: str | None = None,
    **totals: tuple[MergeableAggregate, Column | str],
) -> DataFrame:
    """Compute linearly interpolated percentiles of ``value`` and a ``value_count`` per group.

    Nulls are ignored, and a group with no values has null percentiles. ``weight`` names a column
    of frequency weights. ``also_across`` names a column in ``by`` to roll up, which is null in
    the added subtotal rows. ``totals``, each given as ``name=(aggregate, column)``, are computed
    in the first pass to save the caller a third scan.
    """
    positions = {
        percentile_name(percent): _position_sql(percent) for percent in percents
    }
    binned_df = df.withColumn("_value", value.cast("double")).withColumns(
        {"_band": expr(_BAND_SQL), "_count": col(weight) if weight else lit(1)}
    )
    bin_keys = [*by, "_band"]
    total_columns = ["value_count", *totals]
    source_bin_keys = ["_own" if name == also_across else name for name in bin_keys]
    if also_across:
        binned_df = binned_df.withColumnRenamed(also_across, "_own")
    histogram_df = binned_df.groupBy(*source_bin_keys).agg(
        expr("sum(if(_value IS NULL, 0, _count)) AS _size"),
        *(agg_func(column).alias(name) for name, (agg_func, column) in totals.items()),
    )
    if also_across:
        histogram_df = histogram_df.withColumn(
            also_across, explode(array("_own", lit(None)))
        )
    agg_funcs = {name: agg_func for name, (agg_func, _) in totals.items()}
    target_bins_df, metrics = materialize_join_side(
        _find_target_bands(histogram_df, by, list(positions.values()), agg_funcs),
        F.max("_size").alias("largest"),
    )

    counts_df = (
        join_null_safe(
            binned_df.select(*source_bin_keys, "_value", "_count"),
            target_bins_df,
            source_bin_keys,
        )
        .groupBy(*bin_keys, "_value")
        .agg(
            F.sum("_count").alias("_count"),
            *(F.max(name).alias(name) for name in ("_ranks_before", *total_columns)),
        )
    )
    return (
        _with_cumulative_counts(counts_df, bin_keys, metrics["largest"] or 0)
        .withColumn("_ranks_through", col("_ranks_before") + col("_count"))
        .groupBy(*by)
        .agg(
            *(F.max(name).alias(name) for name in total_columns),
            *(
                _interpolate(position).alias(name)
                for name, position in positions.items()
            ),
        )
    )


def column_percentiles(
    df: DataFrame, column: str, percents: Sequence[float] = DEFAULT_PERCENTS
) -> DataFrame:
    """Return a column's exact percentiles as one row, all zero if the column has no values."""
    return zero_for_null(
        exact_percentiles(df, col(column), percents).drop("value_count")
    )
