"""Running totals over ordered groups that may be too large for a single task.

This is the building block for as-of joins ("the latest prompt before this request") and for
sweep-line queries ("sessions open at this timestamp").

Rows with the same timestamp are pre-aggregated before the shuffle. Each group is then split into
slices at hash-sampled timestamps, so slices hold a similar number of distinct timestamps even
when the data is skewed in time, and no window partition spans more than one slice. Each slice is
seeded with the cumulative totals of the preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.window import WindowSpec

from tallyard.operators.evaluation import with_pushdown_barrier
from tallyard.operators.joins import MergeableAggregate, join_null_safe, union_all
from tallyard.sources.scratch import materialize

INSTANTS_PER_SLICE = 1_000

# Caps the broadcast size. If more timestamps are sampled than this, slices get larger instead.
MAX_SLICE_BOUNDARIES = 2**18


def _compute_slice_boundaries(
    rows: DataFrame, clock: str, by: Sequence[str], instants_per_slice: int
) -> DataFrame:
    """Return a sorted ``_cuts`` array of slice boundaries for each group that has any."""
    sample_hash = xxhash64(*by, clock)
    return (
        rows.where(sample_hash % instants_per_slice == 0)
        .groupBy(pmod(xxhash64(sample_hash), lit(MAX_SLICE_BOUNDARIES)))
        .agg(F.min(struct(sample_hash, *by, clock)).alias("drawn"))
        .select("drawn.*")
        .groupBy(*by)
        .agg(sort_array(collect_list(clock)).alias("_cuts"))
    )


def _with_slice_index(rows: DataFrame, clock: str, max_boundaries: int) -> DataFrame:
    """Add ``_found``: the number of ``_cuts`` at or before the row, or null if its group has none.

    Uses an 8-ary search unrolled into plain expressions, which stay in the join's generated code.
    A higher-order function would cause the whole array to be copied into every row.
    """
    indexed_df = rows.withColumn("_slice", when(col("_cuts").isNotNull(), 0))
    for bit in reversed(range(0, max_boundaries.bit_length(), 3)):
        when_clauses = (
            f"WHEN get(_cuts, _slice + {offset - 1}) <= `{clock}` THEN {offset}"
            for offset in range(min(7, max_boundaries >> bit) << bit, 0, -(1 << bit))
        )
        step_sql = f"_slice + CASE {' '.join(when_clauses)} ELSE 0 END"
        indexed_df = indexed_df.withColumn("_slice", expr(step_sql))
    # Block predicate pushdown, which would inline every search step into a filter on the slice.
    return with_pushdown_barrier(indexed_df, _found=col("_slice"))


def running_totals(
    rows: DataFrame,
    clock: str,
    running: Mapping[str, MergeableAggregate],
    by: Sequence[str] = (),
    summed: Sequence[str] = (),
    instants_per_slice: int = INSTANTS_PER_SLICE,
) -> DataFrame:
    """Compute cumulative aggregates within each group, ordered by ``clock``.

    Rows that match on all but the ``running`` and ``summed`` columns are merged into one row.

    Args:
        clock: A non-null numeric column to order by.
        running: The columns to accumulate, mapped to their aggregate functions. Each result
            covers all of the group's rows up to and including the current row's timestamp.
        by: The grouping columns.
        summed: The columns to sum when rows are merged.
        instants_per_slice: Mean number of distinct timestamps per slice. Never affects the result.
    """

    def build_running_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: aggregate(name).over(window) for name, aggregate in running.items()
        }

    # Ungrouped input needs a dummy join key. If it were foldable, Spark would plan a cross join.
    keyed_df = rows.withColumn("_only", pmod(F.hash(clock), lit(1)))
    join_keys = by or ["_only"]
    sampled_df = _compute_slice_boundaries(
        keyed_df, clock, join_keys, instants_per_slice
    )
    observation = Observation()
    boundaries_df = materialize(
        sampled_df.observe(observation, F.max(size("_cuts")).alias("cuts"))
    )
    joined_df = join_null_safe(keyed_df, broadcast(boundaries_df), join_keys, "left")
    indexed_df = _with_slice_index(joined_df, clock, observation.get["cuts"] or 0)
    sliced_df = indexed_df.select(*rows.columns, col("_found").alias("_slice"))
    agg_exprs = [aggregate(name).alias(name) for name, aggregate in running.items()]
    group_cols = [name for name in sliced_df.columns if name not in {*running, *summed}]
    merged_df = sliced_df.groupBy(*group_cols).agg(
        *agg_exprs, *(F.sum(name).alias(name) for name in summed)
    )

    prior_slices_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    all_slices_df = boundaries_df.selectExpr(
        *by, "explode(sequence(0, size(_cuts))) AS _slice"
    )
    has_running_value = " OR ".join(f"`{name}` IS NOT NULL" for name in running)
    prior_totals_df = (
        union_all(
            [
                all_slices_df,
                sliced_df.where(has_running_value).where("_slice IS NOT NULL"),
            ]
        )
        .groupBy(*by, "_slice")
        .agg(*agg_exprs)
        .withColumns(build_running_columns(prior_slices_window))
    )

    running_window = Window.partitionBy("_slice", *by).orderBy(asc_nulls_first(clock))
    return (
        union_all([merged_df, prior_totals_df])
        .withColumns(build_running_columns(running_window))
        .where(col(clock).isNotNull())
        .drop("_slice")
    )
