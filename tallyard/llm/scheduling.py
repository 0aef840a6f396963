"""Earliest-deadline-first scheduling of any number of blocks, without a slot-by-slot loop.

Blocks are ranked by deadline. A block never waits for a lower-priority one, so the slots used by
the highest-priority blocks depend only on their release times: they leave a slot idle exactly
where the running total of releases minus slots reaches a new minimum. Each pass uses this to
distribute a group's slots among equal-sized subgroups of ranks, until every group is one block.
Running totals are computed within bounded slot ranges, and only per-range aggregates are combined.
"""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
)

from tallyard.sources.scratch import Scratch

# These control how the work is partitioned and do not affect the schedule.
SLOTS_PER_RANGE = 65_536
_NUM_PARTS = 16

# The low bits of ``monotonically_increasing_id``, which hold the row number within a partition.
_ROW_BITS = 33


def _rank_by_deadline(
    blocks: DataFrame, tie_break_col: str, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Return the blocks with their zero-based deadline rank as ``urgency``, and the block count."""
    sorted_blocks = blocks.orderBy("deadline", tie_break_col)
    indexed = scratch.table(
        sorted_blocks.withColumn("urgency", monotonically_increasing_id())
    )
    partition_id = shiftright("urgency", _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)),
    ]
    rank = lit(offsets)[partition_id] + col("urgency") % 2**_ROW_BITS
    return indexed.withColumn("urgency", rank), offsets[-1]


def _compute_initial_backlogs(
    balances: DataFrame, balance_cols: list[str]
) -> DataFrame:
    """Count the blocks waiting at the start of each range, per group and balance column."""
    preceding_ranges = (
        Window.partitionBy("group")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_totals = balances.groupBy("group", "range").agg(
        *(max_by(name, "slot").alias(name) for name in balance_cols),
        *(F.min(name).alias(f"low_{name}") for name in balance_cols),
    )
    opening_balances = range_totals.withColumns(
        {
            name: coalesce(F.sum(name).over(preceding_ranges), lit(0))
            for name in balance_cols
        }
    )
    running_mins = {
        name: F.min(col(name) + col(f"low_{name}")).over(preceding_ranges)
        for name in balance_cols
    }
    return opening_balances.select(
        "group",
        "range",
        *(
            (col(name) - least(running_mins[name], lit(0))).alias(f"backlog_{name}")
            for name in balance_cols
        ),
    )


def _deal(slots: DataFrame, blocks: DataFrame, group_size: int) -> DataFrame:
    """Move each ``slot`` from its ``group`` of consecutive ranks to the subgroup that fills it."""
    # Balance i is the number of releases in subgroups 0 to i, minus the group's slots.
    balance_cols = [f"balance_{i}" for i in range(_NUM_PARTS - 1)]
    subgroup_sql = f"urgency % {group_size} div {group_size // _NUM_PARTS}"
    releases = blocks.selectExpr(
        "release AS slot",
        f"urgency div {group_size} AS group",
        f"{subgroup_sql} AS part",
    )
    deltas = (
        releases.unionByName(slots, allowMissingColumns=True)
        .groupBy("group", "slot")
        .agg(
            expr("bool_or(part IS NULL) AS is_own"),
            *(
                expr(f"sum(coalesce(int(part <= {i}), -1)) AS {name}")
                for i, name in enumerate(balance_cols)
            ),
        )
    )

    is_large = group_size > SLOTS_PER_RANGE
    slot_window = Window.partitionBy(
        ["group", "range"] if is_large else ["group"]
    ).orderBy("slot")
    running_window, preceding_window = (
        slot_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    balances = deltas.withColumn(
        "range", expr(f"slot div {SLOTS_PER_RANGE}")
    ).withColumns({name: F.sum(name).over(running_window) for name in balance_cols})
    initial_mins = dict.fromkeys(balance_cols, lit(0))
    if is_large:
        balances = balances.join(
            _compute_initial_backlogs(balances, balance_cols), ["group", "range"]
        )
        initial_mins = {name: -col(f"backlog_{name}") for name in balance_cols}

    num_idle_subgroups = sum(
        (col(name) < least(F.min(name).over(preceding_window), initial_min)).cast("int")
        for name, initial_min in initial_mins.items()
    )
    assigned = balances.withColumn(
        "group", col("group") * _NUM_PARTS + num_idle_subgroups
    )
    return assigned.where("is_own").select("slot", "group")


def schedule_earliest_deadline_first(
    blocks: DataFrame, n_slots: int, tie_break_col: str
) -> DataFrame:
    """Return the blocks assigned to slots 0 to ``n_slots - 1``, each with its ``slot``.

    Each slot gets the waiting block with the earliest ``deadline``. Ties go to the lowest value of
    ``tie_break_col``, which must be unique among tied blocks. A block is waiting from its
    ``release`` onwards, and the release times must give every slot at least one waiting block.
    """
    with Scratch(blocks.sparkSession) as scratch:
        ranked, num_blocks = _rank_by_deadline(blocks, tie_break_col, scratch)
        group_size = 1
        while group_size < num_blocks:
            group_size *= _NUM_PARTS
        slots = blocks.sparkSession.range(n_slots).selectExpr(
            "id AS slot", "0L AS group"
        )
        while group_size > 1:
            slots = scratch.table(_deal(slots, ranked, group_size))
            group_size //= _NUM_PARTS
        scheduled = ranked.join(slots.withColumnRenamed("group", "urgency"), "urgency")
        return scratch.keep(scratch.table(scheduled.drop("urgency")))
