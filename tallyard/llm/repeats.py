"""Shard a corpus by content, so that one index per shard finds every repeated window.

Searching for each document in every shard's index would be quadratic in the corpus size. Instead,
identical windows share an anchor and therefore a shard, so each is searched only once:

1. Count the anchors in each block of documents. A window whose anchor occurs only once in the
   corpus cannot repeat, so it is skipped.
2. Extract the remaining windows as passages. Anchors with the same counts in the same blocks get
   the same route (shard key), so that duplicated text is shuffled as long passages.
3. Deduplicate the passages before indexing. A skewed route that is still too large for a shard is
   split by anchor, and then by window.
4. Find the repeated spans with each shard's index, and remove them from the documents.

Hashes are only used to assign shards. Repeats are detected by comparing the text itself.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    length,
    lit,
    pmod,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tallyard.llm.frames import drop_null_ids, staging, encode_utf8
from tallyard.llm.kernels.anchors import (
    ByteUnits,
    AnchorRuns,
    find_anchor_runs,
    merge_spans,
)
from tallyard.llm.kernels.arrays import (
    Ragged,
    lengths_to_offsets,
    is_run_start,
    pieces,
    run_offsets,
)
from tallyard.llm.kernels.text import mix64
from tallyard.operators.joins import join_lookup, union_all
from tallyard.sources.scratch import Scratch

BLOCK_BYTES = 2**22
ANCHORS_PER_BUCKET = 2**20

# Content-defined chunking: about one in this many anchors is also a passage boundary. Copies of a
# long text in different contexts then differ only in their first and last passage.
_ANCHORS_PER_PASSAGE = 32

# Periodic text may have no boundary anchor, so passages are also split after this many windows.
_WINDOWS_PER_PASSAGE = 4096

# A text's positions start at a base offset derived from its hash. Base offsets are further apart
# than the longest text, so a position also identifies the text when several share a doc_id.
_TEXT_BASE_OFFSET_SQL = "shiftleft(shiftrightunsigned(xxhash64(text), 33), 32)"

_PASSAGE_SCHEMA = "route int, doc_id bigint, start bigint, length bigint, text binary"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings that define a repeat and how to search for it.

    Attributes:
        units: The unit that texts are split into, such as bytes or words.
        window: The minimum length of a repeat, in units.
        within_documents: Whether repeats within the same document count.
        shard_units: The approximate number of units per shard index.
        find: Takes a shard's passages in corpus order, as a batch with ``doc_id``, ``length``
            and ``text``. Returns each repeated window's passage index and offset in that passage.
    """

    units: type[ByteUnits]
    window: int
    within_documents: bool
    shard_units: int
    find: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("a repeat needs at least one unit")

    @property
    def gram(self) -> int:
        """Anchor n-gram length, chosen for few chance matches but many candidates per window."""
        return math.ceil(0.6 * self.window)


def _to_ragged(lists: pa.ChunkedArray, dtype: type) -> Ragged:
    offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
    return Ragged(pc.list_flatten(lists).to_numpy().view(dtype), offsets)


def _build_span_lists(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)


def _encode_anchors(anchors: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack each anchor's bucket into the upper 32 bits and its fingerprint into the lower 32."""
    return (
        (anchors >> 32) * np.uint64(num_buckets) >> 32 << 32 | anchors & 0xFFFFFFFF
    ).view(np.int64)


def _route_recurring_anchors(
    blocks: DataFrame, config: RepeatSearchConfig, num_buckets: int
) -> DataFrame:
    """Return recurring anchors' fingerprints (``marks``) and ``routes`` per block and bucket.

    Each block emits its distinct anchors and their counts, as one row of arrays per bucket.
    """

    def count_anchors(block: pa.Table) -> pa.Table:
        runs = find_anchor_runs(
            config.units(block["text"].combine_chunks()), config.window, config.gram
        )
        codes, counts = np.unique(
            _encode_anchors(runs.anchor, num_buckets), return_counts=True
        )
        offsets = run_offsets(is_run_start(codes >> 32))
        return pa.table(
            {
                "bucket": codes[offsets[:-1]] >> 32,
                "block": np.full(len(offsets) - 1, block["block"][0].as_py()),
                "marks": Ragged(codes.astype(np.uint32), offsets).to_arrow(),
                "counts": Ragged(
                    counts.clip(max=127).astype(np.int8), offsets
                ).to_arrow(),
            }
        )

    def assign_routes(bucket: pa.Table) -> pa.Table:
        fingerprints = _to_ragged(bucket["marks"], np.uint32)
        counts = _to_ragged(bucket["counts"], np.int8).values
        sorted_keys = np.sort(
            fingerprints.values.astype(np.int64) << 31 | np.arange(len(counts))
        )
        is_anchor_start = is_run_start(sorted_keys >> 31)
        order = sorted_keys & (2**31 - 1)
        is_recurring = ~(is_anchor_start & np.roll(is_anchor_start, -1)) | (
            counts[order] > 1
        )
        order = order[is_recurring]
        block_hashes = mix64(
            bucket["block"].to_numpy()[fingerprints.owners[order]] << 8 | counts[order]
        )
        anchors = Ragged(block_hashes, run_offsets(is_anchor_start[is_recurring]))
        routes = np.zeros(len(counts), np.uint32)
        routes[order] = np.repeat(
            anchors.reduce(np.add, block_hashes) | 1, anchors.lengths
        )
        columns = {
            "bucket": bucket["bucket"],
            "block": bucket["block"],
            "marks": fingerprints.where(routes > 0).to_arrow(),
            "routes": Ragged(routes, fingerprints.offsets).where(routes > 0).to_arrow(),
        }
        return pa.table(columns).filter(fingerprints.count(routes > 0) > 0)

    base_schema = "bucket bigint, block bigint, marks array<int>"
    return (
        blocks.groupBy("block")
        .applyInArrow(count_anchors, f"{base_schema}, counts array<tinyint>")
        .groupBy("bucket")
        .applyInArrow(assign_routes, f"{base_schema}, routes array<int>")
    )


def _build_passage_batch(
    units: ByteUnits,
    runs: AnchorRuns,
    window: int,
    doc_ids: np.ndarray,
    text_starts: np.ndarray,
) -> pa.RecordBatch:
    """Build one passage per run of windows, using the run's ``anchor`` as its route."""
    ends = runs.end + window - 1
    return pa.record_batch(
        {
            "route": runs.anchor.astype(np.int32),
            "doc_id": doc_ids[runs.text],
            "start": runs.start + (text_starts - units.firsts)[runs.text],
            "length": ends - runs.start,
            "text": pa.array(units.passages(runs.start, ends), pa.binary()),
        }
    )


def _extract_candidate_passages(
    texts: DataFrame, config: RepeatSearchConfig
) -> DataFrame:
    """Return passages that cover each window with a recurring anchor exactly once."""
    (total_bytes,) = texts.agg(coalesce(F.sum(length("text") + 16), lit(0))).first()
    bytes_per_anchor = (
        config.units.TYPICAL_BYTES * (config.window - config.gram + 2) / 2
    )
    num_buckets = int(total_bytes / bytes_per_anchor / ANCHORS_PER_BUCKET) + 1
    blocks = texts.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(total_bytes // BLOCK_BYTES + 1))
    )

    def extract_passages(block: pa.Table, block_routes: pa.Table) -> pa.Table:
        fingerprints = _to_ragged(block_routes["marks"], np.uint32)
        recurring_codes = (
            block_routes["bucket"].to_numpy()[fingerprints.owners] << 32
            | fingerprints.values
        )
        units = config.units(block["text"].combine_chunks())
        runs = find_anchor_runs(units, config.window, config.gram)
        route_indices = pc.index_in(
            _encode_anchors(runs.anchor, num_buckets), pa.array(recurring_codes)
        )
        matched = np.flatnonzero(route_indices.is_valid())
        route = _to_ragged(block_routes["routes"], np.uint32).values[
            route_indices.drop_null().to_numpy()
        ]

        text_idx = runs.text[matched]
        start = runs.start[matched]
        end = runs.end[matched]
        is_start = (
            is_run_start(route) | is_run_start(text_idx) | (start != np.roll(end, 1))
        )
        is_start |= is_run_start(runs.anchor[matched]) & (
            runs.anchor[matched] % _ANCHORS_PER_PASSAGE == 0
        )
        offset_in_passage = start - np.maximum.accumulate(np.where(is_start, start, 0))
        is_start |= is_run_start(offset_in_passage // _WINDOWS_PER_PASSAGE)
        merged_runs = AnchorRuns(
            text_idx[is_start],
            start[is_start],
            end[np.roll(is_start, -1)],
            route[is_start],
        )
        doc_ids = block["doc_id"].to_numpy()
        base_offsets = block["origin"].to_numpy()
        return pa.Table.from_batches(
            [
                _build_passage_batch(
                    units, merged_runs, config.window, doc_ids, base_offsets
                )
            ]
        )

    anchor_routes = _route_recurring_anchors(blocks, config, num_buckets)
    return (
        blocks.groupBy("block")
        .cogroup(anchor_routes.groupBy("block"))
        .applyInArrow(extract_passages, _PASSAGE_SCHEMA)
    )


def _split_passages(
    passages: DataFrame, config: RepeatSearchConfig, gram_size: int
) -> DataFrame:
    """Split passages into shorter ones with the same windows, routed by ``gram_size`` anchors."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, limit=BLOCK_BYTES // config.window + 1):
            units = config.units(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            starts = batch["start"].to_numpy()
            runs = find_anchor_runs(units, config.window, gram_size)
            yield _build_passage_batch(units, runs, config.window, doc_ids, starts)

    return passages.select("doc_id", "start", "text").mapInArrow(
        split_batches, _PASSAGE_SCHEMA
    )


def _search_shards(
    unique_passages: DataFrame, config: RepeatSearchConfig, num_shards: int
) -> DataFrame:
    """Index each shard and return each passage's repeated ``spans``, relative to its start."""

    def search_shard(shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by(
            [("doc_id", "ascending"), ("start", "ascending")]
        ).combine_chunks()
        passage_idx, offset = config.find(*sorted_shard.to_batches())
        is_start = is_run_start(passage_idx) | (
            offset - np.roll(offset, 1) > config.window
        )
        offsets = np.searchsorted(
            passage_idx[is_start], np.arange(len(sorted_shard) + 1)
        )
        spans = _build_span_lists(
            offsets, offset[is_start], offset[np.roll(is_start, -1)] + config.window
        )
        return sorted_shard.select(["doc_id", "content", "start"]).append_column(
            "spans", spans
        )

    shard_id = pmod(xxhash64("route"), lit(num_shards))
    sharded = unique_passages.withColumns(
        {"shard": shard_id, "content": xxhash64("text")}
    )
    schema = f"doc_id bigint, content bigint, start bigint, spans {_SPANS_TYPE}"
    return sharded.groupBy("shard").applyInArrow(search_shard, schema)


def _find_spans_for_all_copies(
    passages: DataFrame,
    unique_passages: DataFrame,
    config: RepeatSearchConfig,
    num_shards: int,
) -> DataFrame:
    passage_spans = _search_shards(unique_passages, config, num_shards)
    joined = passages.withColumn("content", xxhash64("text")).join(
        passage_spans.withColumnRenamed("start", "first_start"),
        ["doc_id", "content"],
        "left",
    )
    # A later copy is a repeat in full. Copies that don't count as later use the first copy's spans.
    is_first_sql = (
        "start = first_start" if config.within_documents else "first_start IS NOT NULL"
    )
    spans = expr(
        f"if({is_first_sql}, spans, array(named_struct('start', 0L, 'end', length)))"
    )
    return joined.select("doc_id", "start", explode(spans).alias("span")).selectExpr(
        "doc_id", "start + span.start AS start", "start + span.end AS end"
    )


def _find_repeated_spans(
    passages: DataFrame, config: RepeatSearchConfig, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``doc_id``, ``start`` and ``end`` that together cover all repeats.

    Identical windows share a route, so small routes are searched directly and only skewed routes
    are split further. A route keyed by a whole window has one unique passage and is never skewed.
    """
    for next_gram_size in (config.gram, config.window, None):
        passages = scratch.table(passages)
        first_copy = F.min(struct("doc_id", "start", "length", "route")).alias("first")
        unique_passages = scratch.table(
            passages.groupBy("text").agg(first_copy).select("first.*", "text")
        )
        route_sizes = unique_passages.groupBy(col("route").alias("heavy")).agg(
            F.sum("length").alias("load")
        )
        total_size, max_size = (
            size or 0 for size in route_sizes.agg(F.sum("load"), F.max("load")).first()
        )
        num_shards = total_size // config.shard_units + 1
        if next_gram_size is None or max_size <= config.shard_units:
            yield _find_spans_for_all_copies(
                passages, unique_passages, config, num_shards
            )
            return

        skewed_routes = scratch.table(
            route_sizes.where(col("load") > config.shard_units).select("heavy")
        )
        passages, unique_passages = (
            join_lookup(df, "route", skewed_routes, "heavy")
            for df in (passages, unique_passages)
        )
        unskewed_dfs = (df.where("heavy IS NULL") for df in (passages, unique_passages))
        yield _find_spans_for_all_copies(*unskewed_dfs, config, num_shards)
        passages = _split_passages(
            passages.where("heavy IS NOT NULL"), config, next_gram_size
        )


def _group_spans_by_text(repeated_spans: DataFrame) -> DataFrame:
    """Collect sorted ``spans`` per ``doc_id`` and ``origin``, relative to the start of the text."""
    base_offset = shiftleft(shiftright("start", 32), 32)
    span = struct(*((col(name) - base_offset).alias(name) for name in ("start", "end")))
    sorted_spans = sort_array(collect_list(span)).alias("spans")
    return repeated_spans.groupBy("doc_id", base_offset.alias("origin")).agg(
        sorted_spans
    )


def remove_repeats(docs: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Remove repeated spans from each document.

    Returns ``doc_id``, ``n_units``, ``n_removed``, ``spans`` and the remaining ``text``. The spans
    are the maximal removed ranges, in units, from ``start`` (inclusive) to ``end`` (exclusive).
    """
    texts = drop_null_ids(docs).select(col("doc_id").cast("bigint"), encode_utf8())
    texts = texts.withColumn("origin", expr(_TEXT_BASE_OFFSET_SQL))
    with staging(docs.sparkSession) as scratch:
        repeated_spans = union_all(
            _find_repeated_spans(
                _extract_candidate_passages(texts, config), config, scratch
            )
        )
        spans = scratch.keep(scratch.table(_group_spans_by_text(repeated_spans)))

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            units, flat_spans = config.units(batch["text"]), batch["spans"].flatten()
            text_idx = pc.list_parent_indices(batch["spans"]).to_numpy()
            # Pad with one unit between texts so that spans of adjacent texts are not merged.
            text_starts = units.firsts + np.arange(len(batch))
            start, end = (
                text_starts[text_idx]
                + np.minimum(flat_spans.field(name).to_numpy(), units.counts[text_idx])
                for name in ("start", "end")
            )
            start, end = merge_spans(start[start < end], end[start < end])
            span_lengths = Ragged(
                end - start, np.append(np.searchsorted(start, text_starts), len(start))
            )
            text_idx = span_lengths.owners
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_units": units.counts,
                    "n_removed": span_lengths.reduce(np.add, span_lengths.values),
                    "spans": _build_span_lists(
                        span_lengths.offsets,
                        start - text_starts[text_idx],
                        end - text_starts[text_idx],
                    ),
                    "text": units.without(start - text_idx, end - text_idx),
                }
            )

    schema = f"doc_id bigint, n_units bigint, n_removed bigint, spans {_SPANS_TYPE}, text binary"
    return texts.join(spans, ["doc_id", "origin"], "left").mapInArrow(
        remove_spans, schema
    )
