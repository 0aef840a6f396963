"""Interleave sources at target weights using proportionate-fair (Pfair) scheduling.

Each source is a shuffled, repeating stream of its documents, split into blocks. For a source with
normalized weight w, block k (zero-based) is released at slot floor(k / w) and is due before slot
ceil((k + 1) / w). Each slot is assigned the released block with the earliest deadline. After any
t slots, each source is within less than one block of its target w * t (Baruah et al., 1996), so
the target weights hold for every prefix of the mixture, not just the whole.

Sizes and weights are DataFrames with one row per source, so the number of sources is unbounded.
Integer weights keep release times and deadlines exact, and a document's position is derived from
its rank within its source. No task sorts an entire source, and only built-in functions are used.
"""

import operator
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    expr,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tallyard.llm.frames import keep_first_per_id, drop_null_ids
from tallyard.llm.scheduling import schedule_earliest_deadline_first
from tallyard.operators.joins import join_lookup
from tallyard.sources.literals import create_literal_df
from tallyard.sources.scratch import materialize

# Integer weight per source, as a mapping or a DataFrame with ``source`` and ``weight`` columns.
# Unlisted sources are pooled with the null source and share its weight.
Weights = Mapping[str | None, int] | DataFrame

# Scale factor that converts a fraction to an integer weight while preserving double precision.
_WEIGHT_SCALE = 10**15

_BLOCKS_PER_SLICE = 10_000
_DOCS_PER_SLICE = 100_000
_MIN_SLICES = 256


def _stream_key(source_col: str) -> Column:
    """Return a non-null key that sorts sources by name, with the null source last."""
    return coalesce(concat(lit("0"), source_col), lit("1"))


def _build_weight_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Validate the weights and return the total ``weight`` per source ``name``."""
    if not isinstance(weights, DataFrame):
        rows = [(source, operator.index(weight)) for source, weight in weights.items()]
        weights = create_literal_df(spark, rows, "source string, weight bigint")
    is_integral = isinstance(weights.schema["weight"].dataType, IntegralType)
    if not is_integral or not weights.where("weight IS NULL OR weight < 0").isEmpty():
        raise ValueError("weights must be whole numbers, and cannot be negative")
    source_name = col("source").cast("string").alias("name")
    return weights.groupBy(source_name).agg(F.sum("weight").alias("weight"))


def _with_stream(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each row as a ``doc`` struct, with its ``doc_id`` and its source's ``stream`` key."""
    nested_docs = drop_null_ids(docs).select(
        "doc_id", col("source").cast("string").alias("source"), struct("*").alias("doc")
    )
    joined_docs = join_lookup(nested_docs, "source", weights.select("name"), "name")
    return joined_docs.select("doc_id", "doc", _stream_key("name").alias("stream"))


def compute_temperature_weights(
    docs: DataFrame, exponent: float = 0.5, max_epochs: float | None = None
) -> DataFrame:
    """Compute a ``weight`` per ``source``, proportional to its size raised to ``exponent``.

    Every source gets a weight, however small. An exponent below 1 upsamples small sources, which
    are then repeated. ``max_epochs`` caps each source's share at that multiple of its share of the
    documents. The excess is redistributed proportionally to the other sources, up to their caps.
    """
    if max_epochs is not None and max_epochs < 1:
        raise ValueError("the sources cannot fill a mixture in less than one epoch")
    source_counts = materialize(
        drop_null_ids(docs)
        .groupBy(col("source").cast("string").alias("source"))
        .count()
    )
    total_docs, max_count = source_counts.agg(F.sum("count"), F.max("count")).first()
    raw_weight = F.pow(col("count") / (max_count or 1), exponent)
    max_share = (
        lit(1.0)
        if max_epochs is None
        else max_epochs * col("count") / (total_docs or 1)
    )

    def deterministic_sum(share: Column) -> Column:
        # Sum as decimals, because a floating-point sum depends on row order.
        return coalesce(F.sum(share.cast("decimal(38, 20)")).cast("double"), lit(0.0))

    # Each iteration redistributes the excess from the previous one, which may cap more sources.
    scale = 0.0
    while True:
        is_uncapped = scale * raw_weight <= max_share
        terms = (when(is_uncapped, raw_weight), when(~is_uncapped, max_share))
        uncapped_weight, capped_share = source_counts.agg(
            *map(deterministic_sum, terms)
        ).first()
        prev_scale = scale
        scale = max(
            scale, (1 - capped_share) / uncapped_weight if uncapped_weight else 0
        )
        if scale == prev_scale or max_epochs is None:
            break
    return source_counts.select(
        "source",
        ceil(least(scale * raw_weight, max_share) * _WEIGHT_SCALE).alias("weight"),
    )


def _generate_blocks(streams: DataFrame, total_weight: int, n_slots: int) -> DataFrame:
    """Generate each ``block`` released within ``n_slots``, with ``release`` and ``deadline``."""
    # Use decimals because the products overflow 64-bit integers.
    total_literal = f"{total_weight}BD"
    step = _BLOCKS_PER_SLICE
    return (
        streams.withColumn(
            "last", expr(f"({n_slots}BD * weight - 1) div {total_literal}")
        )
        .withColumn("first", expr(f"explode(sequence(0L, last, {step}L))"))
        .repartition("stream", "first")
        .withColumn(
            "block", expr(f"explode(sequence(first, least(first + {step - 1}, last)))")
        )
        .selectExpr(
            "stream",
            "stream_size",
            "block",
            f"block * {total_literal} div weight AS release",
            f"((block + 1) * {total_literal} + weight - 1) div weight AS deadline",
        )
    )


def _with_shuffled_rank(stream_docs: DataFrame, n_slices: int, seed: int) -> DataFrame:
    """Add each document's ``rank`` in a seeded permutation of its stream.

    Each stream is sorted in separate slices. Only the slice counts are combined, to get offsets.
    """
    doc_hash = xxhash64("doc_id", lit(seed))
    sliced_docs = stream_docs.withColumn("slice", pmod(doc_hash, lit(n_slices)))
    stream_window = Window.partitionBy("stream")
    offsets = (
        sliced_docs.groupBy("stream", "slice")
        .count()
        .select(
            "stream",
            "slice",
            (F.sum("count").over(stream_window.orderBy("slice")) - col("count")).alias(
                "offset"
            ),
        )
    )
    rank_in_slice = row_number().over(
        Window.partitionBy("stream", "slice").orderBy(doc_hash, "doc_id")
    )
    return sliced_docs.join(offsets, ["stream", "slice"]).withColumn(
        "rank", rank_in_slice - 1 + col("offset")
    )


def schedule_mixture(
    docs: DataFrame,
    weights: Weights,
    length: int | None = None,
    block_docs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Assign documents to positions 0 to ``length - 1`` of a mixture weighted by ``source``.

    ``length`` defaults to the number of documents. A source with too few documents repeats in a
    new ``epoch``. Unused documents, from a source with too many or with a weight of 0, are returned
    with a null ``position``. The weight of an empty source is redistributed to the others.
    Rows are deduplicated by ``doc_id`` and assigned to the source that sorts first. Rows with a
    null ``doc_id`` are dropped, no other columns are read, and empty input gives empty output.

    The output columns are ``doc_id``, ``source``, ``epoch``, ``position``, the document's ``block``
    within its source, and that block's ``release``, ``deadline`` and ``slot``. ``source`` is null
    for pooled sources.
    """
    if block_docs < 1:
        raise ValueError("blocks need at least one document")
    weights = _build_weight_table(docs.sparkSession, weights)
    stream_docs = materialize(
        _with_stream(docs.select("doc_id", "source"), weights)
        .groupBy("doc_id")
        .agg(F.min("stream").alias("stream"))
    )
    stream_sizes = stream_docs.groupBy("stream").agg(count("*").alias("stream_size"))
    positive_weights = weights.where("weight > 0").select(
        _stream_key("name").alias("stream"), "weight"
    )
    streams = materialize(stream_sizes.join(positive_weights, "stream"))
    (total_weight,) = streams.agg(F.sum(col("weight").cast("decimal(38, 0)"))).first()
    total_docs = stream_docs.count()
    length = total_docs if length is None else length

    n_slots = -(-length // block_docs) if total_weight and length > 0 else 0
    blocks = _generate_blocks(
        streams.where(lit(n_slots > 0)), int(total_weight or 1), n_slots
    )
    stream_index_expr = f"(block * {block_docs} + place)"
    schedule_cols = ("block", "release", "deadline", "slot")
    assignments = (
        schedule_earliest_deadline_first(blocks, n_slots, "stream")
        .withColumn("place", expr(f"explode(sequence(0, {block_docs - 1}))"))
        .selectExpr(
            "stream",
            f"{stream_index_expr} % stream_size AS rank",
            f"{stream_index_expr} div stream_size AS epoch",
            f"slot * {block_docs} + place AS position",
            *schedule_cols,
        )
        .where(col("position") < length)
    )
    ranked_docs = _with_shuffled_rank(
        stream_docs, max(_MIN_SLICES, total_docs // _DOCS_PER_SLICE), seed
    )
    return ranked_docs.join(assignments, ["stream", "rank"], "left").selectExpr(
        "doc_id",
        "if(stream = '1', NULL, substr(stream, 2)) AS source",
        "coalesce(epoch, 0L) AS epoch",
        "position",
        *schedule_cols,
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return the mixture: one row per use of a document, with ``position`` and ``epoch`` added.

    ``options`` are passed to :func:`schedule_mixture`. Sort by ``position`` to read it in order.
    For duplicate ``doc_id`` values, the row from the source it was scheduled under is used.
    """
    schedule = schedule_mixture(docs, weights, **options).where(
        col("position").isNotNull()
    )
    stream_docs = _with_stream(
        docs.drop("position", "epoch"), _build_weight_table(docs.sparkSession, weights)
    )
    return (
        keep_first_per_id(stream_docs, "stream")
        .join(schedule, "doc_id")
        .select("doc.*", "position", "epoch")
    )
