"""Sigma clipping: iteratively remove each group's outliers until none remain.

The input is read once into a histogram of each group's distinct values. Clipping only narrows
the range of retained values, so a group's state fits in one row. While any histogram is too
large for one task, each round is a distributed aggregation. Once all unconverged histograms
fit, the remaining rounds run as a single array fold, which avoids dozens of tiny jobs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    first,
    get,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallyard.functions.binding import let
from tallyard.operators.joins import join_null_safe
from tallyard.operators.series import ANOMALY_THRESHOLD
from tallyard.sources.scratch import Scratch, materialize

MAX_VALUES_PER_TASK = 100_000

_EXACT_DECIMAL_TYPE = "decimal(38, 0)"
_SUM_COLUMNS = ("count", "total", "squares")


def _build_clip_state(
    sums: Sequence[Column], min_value: Column, max_value: Column, rounds: Column
) -> Column:
    """Build a group's state from the exact count, sum and sum of squares of its retained values."""
    count, total, sum_squares = sums
    # Centring on the integer part of the mean in exact arithmetic avoids the catastrophic
    # cancellation of a floating-point sum of squares when values are large and close together.
    int_mean = call_function("div", total, count)
    remainder = total % count
    sum_sq_deviations = (sum_squares - int_mean * (total + remainder)).cast(
        "double"
    ) - F.pow(remainder, 2) / count
    return struct(
        *(value.alias(name) for name, value in zip(_SUM_COLUMNS, sums)),
        (total.cast("double") / count).alias("mean"),
        sqrt(try_divide(sum_sq_deviations, count - 1)).alias("stddev"),
        min_value.alias("min"),
        max_value.alias("max"),
        rounds.alias("rounds"),
    )


def _aggregate_clip_state(rounds: Column) -> Column:
    return _build_clip_state(
        [F.sum(name) for name in _SUM_COLUMNS], F.min("value"), F.max("value"), rounds
    )


def _is_outlier(value: Column, state: Column, threshold: float) -> Column:
    return (F.abs(value - state["mean"]) > threshold * state["stddev"]).eqNullSafe(True)


def _has_outliers(state: Column, threshold: float) -> Column:
    return _is_outlier(state["min"], state, threshold) | _is_outlier(
        state["max"], state, threshold
    )


def _count_leading_bins(bins: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count bins whose value satisfies ``predicate`` by binary search. They must come first."""

    def advance(count: Column, stride: Column) -> Column:
        probe = get(bins, count + stride - 1)["value"]
        return when(predicate(probe), count + stride).otherwise(count)

    return aggregate(lit([2**bit for bit in reversed(range(30))]), lit(0), advance)


def _clip_until_converged(
    bins: Column, initial_state: Column, threshold: float
) -> Column:
    """Run all remaining rounds on a sorted array of bins that hold cumulative sums.

    Every round removes at least one bin, so one step per bin is always enough.
    """

    def clip_once(state: Column, _: Column) -> Column:
        def is_below_lower_bound(value: Column) -> Column:
            is_clipped = (value < state["mean"]) & _is_outlier(value, state, threshold)
            return (value < state["min"]) | is_clipped

        def is_within_upper_bound(value: Column) -> Column:
            is_clipped = (value > state["mean"]) & _is_outlier(value, state, threshold)
            return (value <= state["max"]) & ~is_clipped

        def build_next_state(bounds: Column) -> Column:
            preceding_bin, first_bin, last_bin = (
                get(bins, i) for i in (bounds[0] - 1, bounds[0], bounds[1] - 1)
            )
            sums = [
                last_bin[name] - coalesce(preceding_bin[name], lit(0))
                for name in _SUM_COLUMNS
            ]
            return _build_clip_state(
                sums, first_bin["value"], last_bin["value"], state["rounds"] + 1
            )

        bounds = array(
            _count_leading_bins(bins, is_below_lower_bound),
            _count_leading_bins(bins, is_within_upper_bound),
        )
        return when(
            _has_outliers(state, threshold), let(bounds, build_next_state)
        ).otherwise(state)

    return aggregate(bins, initial_state, clip_once)


def sigma_clip(
    df: DataFrame,
    value_column: str,
    by: Sequence[str],
    threshold: float = ANOMALY_THRESHOLD,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Return per-group statistics of a 32-bit integer column after iterative sigma clipping.

    Each round removes all values more than ``threshold`` sample standard deviations from the
    mean. The result has ``row_count``, ``kept_count``, ``rounds``, ``mean``, ``stddev``, ``min``
    and ``max``. ``max_values_per_task`` affects only the execution strategy, not the result.
    """
    if threshold < 1:
        raise ValueError("a threshold below one deviation could remove every value")

    non_null_df = df.where(col(value_column).isNotNull())
    counts_df = materialize(
        non_null_df.groupBy(*by, col(value_column).alias("value")).count()
    )
    weighted_value = col("count").cast(_EXACT_DECIMAL_TYPE) * col("value")
    histogram_df = counts_df.withColumns(
        {"total": weighted_value, "squares": weighted_value * col("value")}
    )

    state = col("kept")
    bin_count = F.count("*").alias("width")
    has_outliers = _has_outliers(state, threshold)

    def get_retained_bins(group_state_df: DataFrame) -> DataFrame:
        in_range = col("value").between(state["min"], state["max"])
        return join_null_safe(histogram_df, group_state_df, by).where(in_range)

    with Scratch(df.sparkSession) as scratch:
        state_df = scratch.table(
            histogram_df.groupBy(*by).agg(
                F.sum("count").alias("row_count"),
                _aggregate_clip_state(lit(0)).alias("kept"),
                bin_count,
            )
        )
        while not state_df.where(
            has_outliers & (col("width") > max_values_per_task)
        ).isEmpty():
            rounds = F.max(state["rounds"] + has_outliers.cast("int"))
            next_state_df = scratch.table(
                get_retained_bins(state_df)
                .where(~_is_outlier(col("value"), state, threshold))
                .groupBy(*by, "row_count")
                .agg(_aggregate_clip_state(rounds).alias("kept"), bin_count)
            )
            scratch.release(state_df)
            state_df = next_state_df
        scratch.keep(state_df)

    value_window = Window.partitionBy(*by).orderBy("value")
    clipped_df = (
        get_retained_bins(state_df.where(has_outliers))
        .withColumns({name: F.sum(name).over(value_window) for name in _SUM_COLUMNS})
        .groupBy(*by, "row_count")
        .agg(
            first(state).alias("kept"),
            sort_array(collect_list(struct("value", *_SUM_COLUMNS))).alias("bins"),
        )
        .select(
            *by,
            "row_count",
            inline(array(_clip_until_converged(col("bins"), state, threshold))),
        )
    )
    stats_df = (
        state_df.where(~has_outliers)
        .select(*by, "row_count", "kept.*")
        .unionByName(clipped_df)
    )
    return stats_df.withColumnRenamed("count", "kept_count").select(
        *by, "row_count", "kept_count", "rounds", "mean", "stddev", "min", "max"
    )
