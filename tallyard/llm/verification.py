"""Verify near-duplicate candidates by exact Jaccard similarity within each candidate bucket (cell).

Members are rows of ``cell``, ``item`` and the ``size`` of the item's set. Each member's text is
shuffled to its cell once and compared there, so pairs are never materialized or shuffled.

A cell that is too large for one task is split into chunks. The first pass compares within
chunks, which resolves most of a large near-duplicate cluster. The second pass compares the
unresolved members against every chunk of their cell, so no link is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    ceil,
    col,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tallyard.llm.frames import get_column_type, with_group_totals
from tallyard.llm.kernels.arrays import is_run_start, pieces
from tallyard.llm.kernels.similarity import Similarity, link_within_groups

TOKENS_PER_CHUNK = 1_000_000

# Adding a fixed token overhead per member also caps the number of members in a chunk.
_SET_OVERHEAD_TOKENS = 200


def _chunk_count(condition: Column) -> Column:
    total_tokens = F.sum(
        when(condition, col("size") + _SET_OVERHEAD_TOKENS).otherwise(0)
    )
    return least(ceil(total_tokens / TOKENS_PER_CHUNK), count_if(condition))


def _assign_chunk(chunk_count_column: str, draw: int = 0) -> Column:
    return pmod(xxhash64("item", "cell", lit(draw)), col(chunk_count_column))


def _all_chunk_ids(chunk_count_column: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(chunk_count_column) - 1)


def with_chunk_counts(members_df: DataFrame) -> DataFrame:
    """Add the number of ``chunks`` that each member's cell needs, and the cell's ``first`` item."""
    return with_group_totals(
        members_df,
        ["cell"],
        "item",
        chunks=_chunk_count(lit(True)),
        first=F.min("item"),
    )


@dataclass(frozen=True)
class Verifier:
    """Compares cell members and links each near-duplicate ``item`` to an ``earlier`` one.

    Attributes:
        texts: The binary ``text`` of every ``item``.
        transitive: Whether a link may represent a chain of similar texts. If false, the two
            texts must be directly similar. Either way a member gets at most one link per task.
    """

    texts: DataFrame
    rule: Similarity
    transitive: bool

    def within_chunks(self, members_df: DataFrame) -> DataFrame:
        """Run the first pass on the output of :func:`with_chunk_counts`.

        Single-chunk cells are fully verified. A member's multi-chunk cells mostly hold the same
        near-duplicates, so it is compared only in the largest. There it is assigned to two
        chunks, which connects their results. The cell's first member is the most likely
        original, so it is replicated to every chunk.
        """
        is_first = col("item") == col("first")
        cell_size_window = Window.partitionBy("item").orderBy(desc("chunks"), "cell")
        selected_df = members_df.withColumn(
            "choice", row_number().over(cell_size_window)
        ).where(is_first | expr("chunks = 1 OR choice = 1"))
        assigned_chunks = array_distinct(
            array(_assign_chunk("chunks"), _assign_chunk("chunks", draw=1))
        )
        chunk_ids = when(is_first, _all_chunk_ids("chunks")).otherwise(assigned_chunks)
        return self._links(
            selected_df,
            transform(chunk_ids, lambda chunk_id: xxhash64("cell", chunk_id)),
        )

    def across_chunks(self, members_df: DataFrame) -> DataFrame:
        """Run the second pass, comparing unresolved (``is_open``) members with their whole cell."""
        chunk_counts_df = with_group_totals(
            members_df.select("cell", "item", "size", "is_open"),
            ["cell"],
            "item",
            having="open_chunks > 0",
            chunks=_chunk_count(lit(True)),
            open_chunks=_chunk_count(col("is_open")),
        )
        build_tiles = transform(
            _all_chunk_ids("open_chunks"),
            lambda i: xxhash64("cell", i, _assign_chunk("chunks")),
        )
        probe_tiles = transform(
            _all_chunk_ids("chunks"),
            lambda chunk_id: xxhash64("cell", _assign_chunk("open_chunks"), chunk_id),
        )
        tile_ids = when(
            col("is_open"), array_union(build_tiles, probe_tiles)
        ).otherwise(build_tiles)
        return self._links(chunk_counts_df, tile_ids)

    def _links(self, members_df: DataFrame, tile_ids: Column) -> DataFrame:
        rule, transitive = self.rule, self.transitive

        def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, key="tile"):
                group_ids = np.cumsum(is_run_start(batch["tile"].to_numpy()))
                match_indices = link_within_groups(
                    group_ids, rule.sets(batch["text"]), rule, transitive
                )
                duplicate_indices = np.flatnonzero(
                    match_indices != np.arange(len(match_indices))
                )
                items = batch["item"]
                yield pa.record_batch(
                    {
                        "item": items.take(duplicate_indices),
                        "earlier": items.take(match_indices[duplicate_indices]),
                    }
                )

        # Never broadcast the members: file size is a poor estimate once their tiles are exploded.
        item_type = get_column_type(members_df, "item")
        return (
            members_df.select("item", explode(tile_ids).alias("tile"))
            .join(self.texts.hint("merge"), "item")
            .repartition("tile")
            .sortWithinPartitions("tile", "item")
            .mapInArrow(find_links, f"item {item_type}, earlier {item_type}")
            .where(col("item") != col("earlier"))
        )
