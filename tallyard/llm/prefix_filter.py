"""Reduce a set-similarity join to small candidate cells with no false negatives (PPJoin).

The filters follow Xiao et al. (2008). Each set's tokens are sorted in one global order, rarest
first. Similar sets then share a token in their short *prefixes*, their *lengths* are within the
threshold of each other, and the *position* of their first shared token leaves both enough tokens
to reach the required overlap. A per-set bitmap gives an additional bound on the overlap.

As a corpus outgrows its vocabulary, even a set's rarest tokens appear in too many prefixes. Sets
that share such a *hot token* are regrouped by pairs of their rare tokens, then by triples and so
on. A group that wider keys do not shrink consists of sets that really are similar, and becomes a
cell.

Input rows have an ``item`` ID (an integer or a struct of integers) and a binary ``text``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type

from tallyard.llm.frames import get_column_type
from tallyard.llm.kernels.arrays import (
    Ragged,
    is_run_start,
    pieces,
    concat_ranges,
    run_offsets,
)
from tallyard.llm.kernels.similarity import (
    Similarity,
    compute_bitmaps,
    compute_fingerprints,
    has_candidate,
    compute_prefixes,
)
from tallyard.llm.kernels.text import mix64
from tallyard.operators.joins import join_lookup, union_all
from tallyard.sources.scratch import materialize

MAX_SETS_PER_TOKEN = 5_000
MAX_PREFIX_WIDTH = 4

_COUNTER_BITS = 20
_COUNTER_ROWS = 16
_ENTRIES_PER_SUB_BATCH = 500_000
_ENTRIES_PER_BUCKET = 200_000
_MIN_BUCKETS = 512
_HOT_TOKEN_SAMPLE_COUNT = 100


def _counter_index(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> (64 - _COUNTER_BITS)).view(np.int64)


def _estimate_log_frequencies(texts: DataFrame, rule: Similarity) -> np.ndarray:
    """Estimate each token's log frequency across all texts using 2^20 hashed counters.

    Any token order shared by all sets gives the same pairs, so hash collisions only add a few
    candidates. In return, the table has a fixed size of 1 MB and needs no join.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**_COUNTER_BITS, np.int64)
        for sub_batch in pieces(batches):
            np.add.at(counts, _counter_index(rule.tokens(sub_batch["text"]).values), 1)
        for row, row_counts in enumerate(np.split(counts, _COUNTER_ROWS)):
            if row_counts.any():
                yield pa.record_batch(
                    {"row": [row], "counts": [row_counts.astype("<f4").tobytes()]}
                )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**_COUNTER_BITS // _COUNTER_ROWS)
        for batch in batches:
            for partial_counts in batch["counts"]:
                counts += np.frombuffer(partial_counts.as_buffer(), "<f4")
        log_counts = np.minimum(6 * np.log2(1 + counts), 255).astype(np.uint8)
        yield pa.record_batch(
            {"row": batch["row"][:1], "counts": [log_counts.tobytes()]}
        )

    schema = "row bigint, counts binary"
    table = np.zeros((_COUNTER_ROWS, 2**_COUNTER_BITS // _COUNTER_ROWS), np.uint8)
    grouped_counts = (
        texts.select("text").mapInArrow(count_tokens, schema).groupBy("row")
    )
    for row, log_counts in grouped_counts.applyInArrow(merge_counts, schema).collect():
        table[row] = np.frombuffer(log_counts, np.uint8)
    return table.ravel()


def compute_distinct_prefixes(
    texts: DataFrame, rule: Similarity, width: int = 1
) -> DataFrame:
    """Return each distinct non-empty set's lowest ``item``, ``size``, ``prefix`` and bitmap."""
    log_frequencies = texts.sparkSession.sparkContext.broadcast(
        _estimate_log_frequencies(texts, rule)
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sub_batch in pieces(batches):
            sets = rule.sets(sub_batch["text"])
            sort_key = (
                sets.owners << 8 | log_frequencies.value[_counter_index(sets.values)]
            )
            rarest_first = Ragged(
                sets.values[np.argsort(sort_key, kind="stable")], sets.offsets
            )
            size = sets.lengths
            prefix = compute_prefixes(rarest_first, rule, width)
            columns = {
                "item": sub_batch["item"],
                "size": size,
                "prefix": prefix.to_arrow(),
            }
            yield pa.record_batch(
                columns | compute_bitmaps(sets) | compute_fingerprints(sets)
            ).filter(size > 0)

    schema = (
        f"item {get_column_type(texts, 'item')}, size bigint, prefix array<bigint>, "
        "bits_a bigint, bits_b bigint, set_a bigint, set_b bigint"
    )
    signature_aggs = (
        first(name).alias(name) for name in ("size", "prefix", "bits_a", "bits_b")
    )
    return (
        texts.mapInArrow(compute_signatures, schema)
        .groupBy("set_a", "set_b")
        .agg(F.min("item").alias("item"), *signature_aggs)
        .drop("set_a", "set_b")
        .withColumn("entries", F.size("prefix"))
    )


def _max_partner_size(size, position, rule: Similarity):
    """Return the maximum size of a matching set when the first shared token is at ``position``."""
    numerator, denominator = rule.ratio
    scaled_overlap = (size - position) * (numerator + denominator)
    return (scaled_overlap - scaled_overlap % numerator) / numerator - size


def _build_grouped_cells(
    sets: DataFrame, rule: Similarity, width: int, left_out: DataFrame | None = None
) -> DataFrame:
    """Group sets by prefix token and keep those with a candidate match in their group.

    ``left_out`` lists the hot tokens to exclude per item, in its ``crowded`` column. The remaining
    tokens are hashed into buckets of bounded size and shuffled as packed binary, because one row
    per token would cost several times as much as the comparisons.
    """
    item_type = to_arrow_type(sets.schema["item"].dataType)
    is_struct = pa.types.is_struct(item_type)
    field_types = [field.type for field in item_type] if is_struct else [item_type]
    item_dtypes = {
        f"item{i}": field_type.to_pandas_dtype()
        for i, field_type in enumerate(field_types)
    }
    base_dtypes = {
        "token": "<u8",
        "size": "<u4",
        "reach": "<u4",
        "bits_a": "<i8",
        "bits_b": "<i8",
    }
    entry_dtype = np.dtype([*base_dtypes.items(), *item_dtypes.items()])
    total_entries = sets.agg(F.sum("entries")).first()[0] or 0
    n_buckets = max(total_entries // _ENTRIES_PER_BUCKET, _MIN_BUCKETS)
    # Spark takes quadratic time to convert a long run of null lists to Arrow.
    hot_tokens = array().cast("array<bigint>")
    if left_out is not None:
        sets = sets.join(
            left_out.select("item", "crowded").hint("merge"), "item", "left"
        )
        hot_tokens = coalesce("crowded", hot_tokens)

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in pieces(
            batches, lambda batch: batch["entries"].to_numpy(), _ENTRIES_PER_SUB_BATCH
        ):
            lengths = sub_batch["entries"].to_numpy()
            tokens = sub_batch["prefix"].flatten().to_numpy()
            entries = np.empty(len(tokens), entry_dtype)
            item_fields = (
                sub_batch["item"].flatten() if is_struct else [sub_batch["item"]]
            )
            set_columns = {
                name: sub_batch[name] for name in ("size", "bits_a", "bits_b")
            }
            for name, column in (
                set_columns | dict(zip(item_dtypes, item_fields))
            ).items():
                entries[name] = np.repeat(column.to_numpy(), lengths)
            position = concat_ranges(np.zeros_like(lengths), lengths) * (width == 1)
            entries["reach"] = np.minimum(
                _max_partner_size(entries["size"], position, rule), 2**32 - 1
            )
            entries["token"] = tokens

            non_hot_indices = np.flatnonzero(
                ~np.isin(tokens, sub_batch["crowded"].flatten().unique())
            )
            bucket_ids = tokens[non_hot_indices] % n_buckets
            order = np.argsort(bucket_ids)
            offsets = run_offsets(is_run_start(bucket_ids[order]))
            buffers = (
                offsets.astype(np.int32) * entry_dtype.itemsize,
                entries.take(non_hot_indices[order]),
            )
            packed = pa.Array.from_buffers(
                pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
            )
            yield pa.record_batch(
                {"bucket": bucket_ids[order[offsets[:-1]]], "text": packed}
            )

    def filter_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in pieces(
            batches, limit=_ENTRIES_PER_BUCKET * entry_dtype.itemsize, key="bucket"
        ):
            entries = np.frombuffer(
                b"".join(sub_batch["text"].to_pylist()), entry_dtype
            )
            encoded_tokens = pa.array(entries["token"].copy()).dictionary_encode()
            group_ids = encoded_tokens.indices.to_numpy().astype(np.int64)
            order = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
            order = order[np.argsort(group_ids[order] << 32 | entries["size"][order])]
            entries, group_ids = entries.take(order), group_ids[order]
            size, max_partner_size = (
                entries[name].astype(np.int64) for name in ("size", "reach")
            )
            bitmaps = np.stack([entries["bits_a"], entries["bits_b"]]).view(np.uint64)
            candidates = has_candidate(group_ids, size, max_partner_size, bitmaps, rule)

            bitmap_hashes = mix64(
                mix64(bitmaps[0, candidates]) + bitmaps[1, candidates]
            ).view(np.int64)
            cells = Ragged(
                bitmap_hashes, run_offsets(is_run_start(group_ids[candidates]))
            )
            cell_ids = np.repeat(cells.reduce(np.minimum, bitmap_hashes), cells.lengths)
            item_fields = [pa.array(entries[name][candidates]) for name in item_dtypes]
            item = (
                pa.StructArray.from_arrays(item_fields, type=item_type)
                if is_struct
                else item_fields[0]
            )
            yield pa.record_batch(
                {"cell": cell_ids, "item": item, "size": size[candidates]}
            )

    return (
        sets.withColumn("crowded", hot_tokens)
        .mapInArrow(pack_entries, "bucket bigint, text binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            filter_groups,
            f"cell bigint, item {get_column_type(sets, 'item')}, size bigint",
        )
    )


def _build_hot_token_cells(entries: DataFrame) -> DataFrame:
    """Apply the length and positional filters without moving a token's sets to a single task.

    The filters only need a partner's ``size`` and ``reach`` (its maximum partner size), so the
    largest ``reach`` per size is sufficient.
    """
    partner_bounds = materialize(
        entries.groupBy("token", "size")
        .agg(
            F.max("reach").alias("reach"),
            F.min(xxhash64("bits_a", "bits_b")).alias("name"),
        )
        .groupBy(col("token").alias("crowd"))
        .agg(
            F.min("name").alias("cell"),
            collect_list(struct("size", "reach")).alias("best"),
        )
    )
    has_partner = "exists(best, other -> other.size <= reach AND size <= other.reach)"
    candidates = join_lookup(entries, "token", partner_bounds, "crowd").where(
        has_partner
    )
    return candidates.select("cell", "item", "size")


def _find_hot_tokens(sets: DataFrame) -> DataFrame:
    """The tokens with over :data:`MAX_SETS_PER_TOKEN` ``members``, and whether each ``thins`` out.

    This only decides which way a token's sets take, never which pairs are found. So it is enough
    to count sets drawn by hash, of which the smallest crowd still has a hundred.
    """
    sample_modulus = max(MAX_SETS_PER_TOKEN // _HOT_TOKEN_SAMPLE_COUNT, 1)
    return (
        sets.where(xxhash64("item") % sample_modulus == 0)
        .select(explode("prefix").alias("crowd"), "last_crowd")
        .groupBy("crowd")
        .agg(
            (count("*") * sample_modulus).alias("members"),
            avg("last_crowd").alias("last_crowd"),
        )
        .where(col("members") > MAX_SETS_PER_TOKEN)
        .selectExpr(
            "crowd",
            "members",
            "last_crowd IS NULL OR 2 * members <= last_crowd AS thins",
        )
    )


def build_candidate_cells(
    sets: DataFrame, rule: Similarity, fetch_texts: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``cell``, ``item`` and ``size`` rows such that any two similar sets share a cell.

    ``sets`` is the output of :func:`compute_distinct_prefixes`, and ``fetch_texts`` looks up the
    texts of the given items. A cell holds the sets with a candidate match for one prefix token, so
    pairs are never enumerated. Its ID is a hash of one member's bitmap, which merges the cells of
    a cluster of near duplicates.
    """
    # Below a threshold of 0.5, the prefix covers most of a set, giving too many token combinations.
    max_width = MAX_PREFIX_WIDTH if rule.threshold >= 0.5 else 1
    cells = []
    sets = sets.withColumn("last_crowd", lit(None).cast("bigint"))
    for width in range(1, max_width + 1):
        hot_tokens = materialize(_find_hot_tokens(sets))
        if hot_tokens.isEmpty():
            cells.append(_build_grouped_cells(sets, rule, width))
            break

        entries = sets.select(
            "*", posexplode("prefix").alias("position", "token")
        ).drop("prefix")
        max_partner_size = _max_partner_size(
            col("size"), col("position") * int(width == 1), rule
        )
        hot_entries = join_lookup(
            entries.withColumn("reach", max_partner_size), "token", hot_tokens, "crowd"
        )
        hot_entries = hot_entries.where("crowd IS NOT NULL").drop("crowd")
        should_widen = col("thins") & (width < max_width)
        hot_tokens_by_item = materialize(
            hot_entries.groupBy("item").agg(
                collect_list("token").alias("crowded"),
                F.max(when(should_widen, col("members"))).alias("last_crowd"),
            )
        )
        grouped_cells = _build_grouped_cells(
            sets, rule, width, left_out=hot_tokens_by_item
        )
        cells.append(
            materialize(
                grouped_cells.union(
                    _build_hot_token_cells(hot_entries.where(~should_widen))
                )
            )
        )

        items_to_widen = hot_tokens_by_item.where("last_crowd IS NOT NULL").select(
            "item", "last_crowd"
        )
        if items_to_widen.isEmpty():
            break
        wider_prefixes = compute_distinct_prefixes(
            materialize(fetch_texts(items_to_widen)), rule, width + 1
        )
        sets = materialize(wider_prefixes.join(items_to_widen, "item"))
    return union_all(cells).distinct()
