"""Repair conversations to strict turn-taking at minimum cost, using a parallel Viterbi search.

A valid conversation is either empty, or an optional system turn followed by user/assistant turn
pairs. Roles are identified by their first character. Each row has at most one defect (the
``fault`` column), the first of these that applies:

* ``blank``: the text contains only ASCII whitespace. The row must be deleted.
* ``duplicate``: an earlier row has the same role and text. The row must be deleted.
* ``truncated``: the last non-whitespace character is not in ``.!?``. Costs 1 extra unless deleted.

The edits and their costs are Keep (0), Rerole to user or assistant (2), Delete (3) and Insert an
empty user or assistant turn (2). Their initials form a conversation's *audit* string. Ties between
minimum-cost repairs are broken by choosing the lexicographically smallest audit string.

Rows are range-partitioned, sorted and split into chunks of bounded size, so no task holds an
entire long conversation and texts are shuffled once. When a conversation spans chunks, rank
convergence (:mod:`tallyard.llm.convergence`) propagates the backward costs across them, and then
each chunk's entry state on the optimal path. Each chunk then traces its edits independently.

Input rows have an integer ``conv_id`` and ``turn``, a ``role`` and a ``text``. Edge cases:

* Rows with a null ``conv_id`` are dropped. A null text is blank, and a null role is invalid.
* Null turns sort first. Rows with the same turn are ordered by role, then by the first 64
  characters of their text, then by its hash. Repeated rows are duplicates.
* Texts are never truncated, other columns are ignored, and empty input produces empty output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    element_at,
    expr,
    isnull,
    lag,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    rtrim,
    size,
    spark_partition_id,
    substring,
    translate,
    try_subtract,
    when,
    xxhash64,
)

from tallyard.functions.binding import let
from tallyard.llm.convergence import Sweep
from tallyard.llm.frames import (
    concat_ordered,
    make_rowwise_udf,
    staging,
    get_column_type,
    with_group_totals,
)
from tallyard.llm.kernels import viterbi
from tallyard.llm.kernels.arrays import (
    Ragged,
    lengths_to_offsets,
    is_run_start,
    pieces,
    run_offsets,
)
from tallyard.sources.scratch import Scratch

DEFECT_TYPES = ("blank", "duplicate", "truncated")

CHUNK_BYTES = 2**20

_WHITESPACE = " \t\n\v\f\r"
_TIE_BREAK_CHARS = 64
_EDITS_PER_SLICE = 10_000

_BACKWARD_COST_SWEEP = Sweep(
    viterbi.backward_steps,
    ["symbols"],
    len(viterbi.VECTORS),
    viterbi.TERMINAL_VECTOR,
    True,
)
_FORWARD_STATE_SWEEP = Sweep(
    viterbi.forward_steps,
    ["symbols", "vector"],
    len(viterbi.STATES),
    viterbi.EMPTY,
    False,
)


def _to_byte_lists(texts: pa.Array) -> Ragged:
    """Convert ASCII strings to a ragged array of bytes."""
    strings = texts.to_pylist()
    return Ragged(
        np.frombuffer("".join(strings).encode(), "S1"),
        lengths_to_offsets([*map(len, strings)]),
    )


def _sort_turns(turns: DataFrame) -> DataFrame:
    """Sort the turns globally and add each row's ``symbol``, before duplicate detection."""
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text")
    # Range keys are sampled, so keep them short. "origin" spreads identical rows to avoid skew.
    sort_keys = [
        "conv_id",
        "turn",
        "role",
        left("text", lit(_TIE_BREAK_CHARS)),
        xxhash64("text"),
    ]
    partitioned = rows.withColumn("origin", spark_partition_id()).repartitionByRange(
        *sort_keys, "origin"
    )
    role_initial = expr("if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'x')")

    def encode_symbol(last_char: Column) -> Column:
        complete_case = when(last_char.isin(*".!?"), role_initial)
        return complete_case.when(
            last_char != "", translate(role_initial, "suax", "SUAX")
        )

    last_char = substring(rtrim("text", lit(_WHITESPACE)), -1, 1)
    return partitioned.sortWithinPartitions(*sort_keys).select(
        *rows.columns,
        role_initial.alias("initial"),
        coalesce(let(last_char, encode_symbol), lit(viterbi.BLANK)).alias("symbol"),
    )


def _split_into_chunks(rows: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split sorted rows into blocks, and each block into one ``chunk`` per conversation.

    A chunk holds its ``rows`` and their ``symbols``, with duplicates within the chunk marked. Only
    a block's first and last chunks, flagged ``on_edge``, can be part of a longer conversation.
    """
    row_columns = ["turn", "role", "text", "initial"]

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in pieces(batches, limit=chunk_bytes):
            indexed = pa.table(
                block.append_column("place", pa.array(np.arange(len(block))))
            )
            grouped = indexed.group_by(["conv_id", "role", "text"], use_threads=False)
            symbols = _to_byte_lists(block["symbol"]).values
            is_duplicate = symbols != viterbi.BLANK.encode()
            is_duplicate[
                grouped.aggregate([("place", "min")])["place_min"].to_numpy()
            ] = False
            marked = (
                np.where(is_duplicate, viterbi.DUPLICATE.encode(), symbols)
                .tobytes()
                .decode()
            )

            offsets = run_offsets(is_run_start(block["conv_id"].to_numpy())).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "conv_id": block["conv_id"].take(offsets[:-1]),
                    "rows": pa.ListArray.from_arrays(
                        offsets, block.select(row_columns).to_struct_array()
                    ),
                    "symbols": [
                        marked[start:end] for start, end in zip(offsets, offsets[1:])
                    ],
                    "on_edge": (offsets[:-1] == 0) | (offsets[1:] == len(block)),
                }
            )

    row_type = rows.select(*row_columns).schema.simpleString()
    schema = f"conv_id {get_column_type(rows, 'conv_id')}, rows array<{row_type}>, symbols string"
    chunks = rows.mapInArrow(build_chunks, f"{schema}, on_edge boolean")
    return chunks.withColumn("chunk", monotonically_increasing_id())


def _mark_cross_chunk_duplicates(boundary_chunks: DataFrame) -> DataFrame:
    """Return each chunk's ``symbols``, also marking duplicates of rows in earlier chunks."""
    rows = boundary_chunks.selectExpr(
        "conv_id",
        "chunk",
        """posexplode(zip_with(rows, split(symbols, ''), (row, symbol) -> struct(
            symbol, concat_ws(':', md5(row.role), md5(coalesce(row.text, ''))) AS content
        ))) AS (place, mark)""",
    ).select("conv_id", "chunk", "place", "mark.*")
    with_first_chunk = with_group_totals(
        rows, ["conv_id", "content"], "chunk", first_chunk=F.min("chunk")
    )
    is_duplicate = (col("first_chunk") < col("chunk")) & (
        col("symbol") != viterbi.BLANK
    )
    symbol = when(is_duplicate, viterbi.DUPLICATE).otherwise(col("symbol"))
    return with_first_chunk.groupBy("chunk").agg(
        concat_ordered(symbol, "place").alias("symbols")
    )


def _compute_trace(vector: Column, state: Column, is_last: Column) -> Column:
    trace_udf = make_rowwise_udf(viterbi.trace, "struct<edits: string, roles: string>")
    return trace_udf("symbols", vector, state, is_last).alias("trace")


def _resolve_chunk_boundaries(
    boundary_chunks: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute each boundary chunk's ``trace``, preceding role, and step and turn offsets."""
    chunk_window = Window.partitionBy("conv_id").orderBy("chunk")
    neighbours = boundary_chunks.select(
        "conv_id",
        "chunk",
        lag("chunk").over(chunk_window).alias("earlier"),
        lead("chunk").over(chunk_window).alias("later"),
        lag(element_at("rows.initial", -1)).over(chunk_window).alias("initial_before"),
    )
    linked = scratch.table(
        neighbours.join(_mark_cross_chunk_duplicates(boundary_chunks), "chunk")
    )
    with_states = _FORWARD_STATE_SWEEP.with_starts(
        _BACKWARD_COST_SWEEP.with_starts(linked, "vector"), "state"
    )
    traced = scratch.table(
        with_states.select(
            "*", _compute_trace(col("vector"), col("state"), isnull("later"))
        )
    )
    counts = {
        "steps_before": length("trace.edits"),
        "turns_before": length(replace("trace.edits", lit("D"))),
    }
    offsets = traced.select(
        "chunk",
        *(
            (F.sum(count).over(chunk_window) - count).alias(name)
            for name, count in counts.items()
        ),
    )
    return traced.select("chunk", "symbols", "trace", "initial_before").join(
        offsets, "chunk"
    )


def _explode_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunks in filter(len, batches):
        edits, roles = (
            _to_byte_lists(chunks["trace"].field(name)) for name in ("edits", "roles")
        )
        rows, symbols, chunk_indices = (
            chunks["rows"].flatten(),
            _to_byte_lists(chunks["symbols"]),
            edits.owners,
        )
        prev_initials = np.roll(_to_byte_lists(rows.field("initial")).values, 1)
        prev_initials[symbols.offsets[:-1]] = _to_byte_lists(
            chunks["initial_before"].fill_null("-")
        ).values

        def assign_positions(counts: np.ndarray, offset_column: str) -> np.ndarray:
            totals = lengths_to_offsets(counts)
            return (
                totals[:-1]
                + (chunks[offset_column].to_numpy() - totals[edits.offsets[:-1]])[
                    chunk_indices
                ]
            )

        is_insert = edits.values == b"I"
        source_indices = pa.array(np.cumsum(~is_insert) - 1, mask=is_insert)
        yield pa.record_batch(
            {
                "conv_id": chunks["conv_id"].take(chunk_indices),
                "step": assign_positions(
                    np.ones(len(chunk_indices), int), "steps_before"
                ),
                "new_turn": assign_positions(edits.values != b"D", "turns_before"),
                "edit": pa.array(edits.values, pa.string()),
                "new_initial": pa.array(roles.values, pa.string()),
                "symbol": pa.array(symbols.values, pa.string()).take(source_indices),
                "follows": pa.array(prev_initials, pa.string()).take(source_indices),
                "row": rows.take(source_indices),
            }
        )


def plan_repairs(turns: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return one row per edit: one for each input row, plus any insertions.

    ``step`` is the edit's zero-based index in its conversation, ``edit`` its one-letter code and
    ``cost`` its cost. ``turn``, ``role``, ``text`` and ``fault`` describe the input row, and
    ``is_illegal`` flags an invalid role transition from the previous row. ``new_turn`` and
    ``new_role`` give the row's position and role in the repaired conversation, and are null for
    deleted rows. ``chunk_bytes`` does not affect the result.
    """
    with staging(turns.sparkSession) as scratch:
        chunks = scratch.keep(
            scratch.table(_split_into_chunks(_sort_turns(turns), chunk_bytes))
        )
        boundary_chunks = chunks.where("on_edge")
        boundary_traces = scratch.keep(
            scratch.table(_resolve_chunk_boundaries(boundary_chunks, scratch))
        )

    interior_chunks = chunks.where("NOT on_edge").select(
        "*",
        _compute_trace(lit(viterbi.TERMINAL_VECTOR), lit(viterbi.EMPTY), lit(True)),
        *(lit(0).alias(name) for name in ("steps_before", "turns_before")),
    )
    resolved_chunks = boundary_chunks.drop("symbols").join(
        boundary_traces.hint("merge"), "chunk"
    )
    schema = (
        f"conv_id {get_column_type(turns, 'conv_id')}, step bigint, new_turn bigint, edit string, "
        "new_initial string, symbol string, follows string, "
        f"row {chunks.schema['rows'].dataType.elementType.simpleString()}"
    )
    edits = interior_chunks.unionByName(
        resolved_chunks, allowMissingColumns=True
    ).mapInArrow(_explode_edits, schema)

    edit, symbol = col("edit"), col("symbol")
    is_truncated = coalesce(symbol.between("A", "Z"), lit(False))
    is_retained = edit != "D"
    edit_cost = coalesce(
        *(when(edit == name, cost) for name, cost in viterbi.EDIT_COSTS.items())
    )
    defect_type = (
        when(symbol == viterbi.BLANK, "blank")
        .when(symbol == viterbi.DUPLICATE, "duplicate")
        .when(is_truncated, "truncated")
    )
    is_valid_transition = concat("follows", "row.initial").isin("su", "ua", "au")
    return edits.select(
        "conv_id",
        "step",
        "edit",
        (
            edit_cost
            + viterbi.TRUNCATION_COST * (is_truncated & is_retained).cast("int")
        ).alias("cost"),
        "row.turn",
        "row.role",
        expr("if(edit = 'I', '', row.text) AS text"),
        defect_type.alias("fault"),
        (expr("edit != 'I' AND follows != '-'") & ~is_valid_transition).alias(
            "is_illegal"
        ),
        when(is_retained, col("new_turn")).alias("new_turn"),
        when(edit == "K", col("row.role"))
        .when(is_retained, expr("if(new_initial = 'u', 'user', 'assistant')"))
        .alias("new_role"),
    )


def apply_repairs(edits: DataFrame) -> DataFrame:
    """Build the repaired conversations from :func:`plan_repairs` output, numbering turns from 0."""
    retained = edits.where("edit != 'D'")
    return retained.selectExpr(
        "conv_id", "new_turn AS turn", "new_role AS role", "text"
    )


def repair_report(edits: DataFrame) -> DataFrame:
    """Summarise :func:`plan_repairs` output per conversation: defects, ``cost`` and ``audit``.

    ``gaps`` counts the missing turn numbers between the first and last turn. ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` are row counts. Edits are pre-aggregated in slices,
    so only the audit string of a long conversation has to fit in a single task.
    """
    metrics = {
        **{name: count_if(col("fault") == name) for name in DEFECT_TYPES},
        "illegal": count_if("is_illegal"),
        "cost": F.sum("cost"),
    }
    slices = edits.groupBy(
        "conv_id", expr(f"step div {_EDITS_PER_SLICE} AS slice")
    ).agg(
        *(metric.alias(name) for name, metric in metrics.items()),
        F.min("turn").cast("bigint").alias("first"),
        F.max("turn").cast("bigint").alias("last"),
        size(collect_set("turn")).alias("turns"),
        concat_ordered(col("edit"), "step").alias("audit"),
    )
    # Turns are sorted across slices, so only a slice's first turn can be double-counted.
    slice_window = Window.partitionBy("conv_id").orderBy("slice")
    overlap = coalesce(lag("last").over(slice_window) == col("first"), lit(False)).cast(
        "int"
    )
    gaps = try_subtract(F.max("last"), F.min("first")) - (F.sum("turns") - 1)
    return (
        slices.withColumn("turns", col("turns") - overlap)
        .groupBy("conv_id")
        .agg(
            when(F.sum("turns") > 0, gaps).otherwise(0).alias("gaps"),
            *(F.sum(name).alias(name) for name in metrics),
            concat_ordered(col("audit"), "slice").alias("audit"),
        )
    )
