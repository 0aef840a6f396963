"""Sweep the chunks of a long sequence in parallel using rank convergence.

Each chunk's start state is its neighbour's end state. Following Maleki, Musuvathi and Mytkowicz
(2014), every chunk initially starts from a guess instead. Sweeps from different start states
usually converge within a few rows, so most end states are already correct. Each correction pass
propagates the end states and recomputes chunks whose start state changed, until none change.

Some sequences always depend on their start state, such as a thousand turns from one speaker, and
would need one pass per chunk. Those still unconverged after :data:`MAX_CORRECTION_PASSES` are
swept from every possible start state, which reduces the sequential work to one lookup per chunk.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count_if, expr, isnull, lit

from tallyard.llm.frames import make_rowwise_udf
from tallyard.llm.kernels.viterbi import Step, sweep
from tallyard.sources.scratch import Scratch

MAX_CORRECTION_PASSES = 3


@dataclass(frozen=True)
class Sweep:
    """A sweep over rows keyed by ``conv_id`` and ``chunk``, with states in ``range(n_values)``.

    Attributes:
        steps: Builds a chunk's steps from the values of its ``columns``.
        first: The initial state of a sequence, also used as the initial guess for each chunk.
        is_backward: Whether a chunk's start state comes from its ``later`` neighbour instead of
            its ``earlier`` one. Both columns hold a ``chunk`` ID or null.
    """

    steps: Callable[..., Sequence[Step]]
    columns: Sequence[str]
    n_values: int
    first: int
    is_backward: bool

    def with_starts(self, chunks: DataFrame, output_column: str) -> DataFrame:
        """Add ``output_column`` with the start state each chunk has in a sequential sweep."""
        upstream, downstream = (
            ("later", "earlier") if self.is_backward else ("earlier", "later")
        )
        initial_state = lit(self.first)
        null_state = lit(None).cast("int")
        # Give chunks with no upstream neighbour a unique join key to avoid skew on null.
        join_condition = coalesce(upstream, -1 - col("chunk")) == col("giver")
        with Scratch(chunks.sparkSession) as scratch:
            initial_guess = {
                "start": initial_state,
                "end": self._end(initial_state, null_state, null_state),
            }
            states = scratch.table(chunks.withColumns(initial_guess))
            for _ in range(MAX_CORRECTION_PASSES):
                end_states = states.selectExpr("chunk AS giver", "end AS given")
                start = coalesce("given", initial_state)
                recomputed = states.join(end_states, join_condition, "left").select(
                    *chunks.columns,
                    start.alias("start"),
                    self._end(start, "start", "end").alias("end"),
                    col("end").alias("last_end"),
                )
                needs_propagation = expr(
                    f"end != last_end AND {downstream} IS NOT NULL"
                )
                changes, previous_states = Observation(), states
                states = scratch.table(
                    recomputed.observe(
                        changes, count_if(needs_propagation).alias("ends")
                    )
                )
                scratch.release(previous_states)
                if not changes.get["ends"]:
                    break
            else:
                unconverged_ids = (
                    states.where(needs_propagation).select("conv_id").distinct()
                )
                unconverged, converged = (
                    states.join(unconverged_ids, "conv_id", how)
                    for how in ("semi", "anti")
                )
                resolved = unconverged.drop("start").join(
                    self._starts_by_table(unconverged), "chunk"
                )
                states = scratch.table(converged.unionByName(resolved))
            return scratch.keep(states).select(
                *chunks.columns, col("start").alias(output_column)
            )

    def _end(self, *state_columns: Column | str) -> Column:
        build_steps = self.steps

        def compute_end_state(
            start: int, previous_start: int | None, previous_end: int | None, *chunk
        ) -> int:
            if start == previous_start:
                return previous_end
            return sweep(build_steps(*chunk), start, previous_start, previous_end)

        return make_rowwise_udf(compute_end_state, "int")(*state_columns, *self.columns)

    def _starts_by_table(self, chunks: DataFrame) -> DataFrame:
        build_steps = self.steps
        n_states = self.n_values
        initial_state = self.first

        def build_transition_table(*chunk) -> list[int]:
            chunk_steps = build_steps(*chunk)
            return [sweep(chunk_steps, start) for start in range(n_states)]

        def propagate_states(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            state = initial_state
            for batch in filter(len, batches):
                start_states = []
                for is_first_chunk, end_states in zip(
                    batch["opens"].to_pylist(), batch["ends"].to_pylist()
                ):
                    start_states.append(initial_state if is_first_chunk else state)
                    state = end_states[start_states[-1]]
                yield batch.select(["chunk"]).append_column(
                    "start", pa.array(start_states, pa.int32())
                )

        is_first_chunk = isnull("later" if self.is_backward else "earlier")
        end_states = make_rowwise_udf(build_transition_table, "array<int>")(
            *self.columns
        )
        return (
            chunks.select(
                "conv_id",
                "chunk",
                is_first_chunk.alias("opens"),
                end_states.alias("ends"),
            )
            .repartition("conv_id")
            .sortWithinPartitions("chunk", ascending=not self.is_backward)
            .mapInArrow(propagate_states, "chunk bigint, start int")
        )
