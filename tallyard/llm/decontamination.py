"""Find benchmark items inside documents by size-partitioned MinHash containment search.

Containment is the fraction of an item's shingles that also occur in a document. A short item in a
long document has a very low Jaccard similarity, so no single MinHash configuration suits all
sizes. As in LSH Ensemble (Zhu et al., 2016), the sets are partitioned by size, and the signature
length is chosen for each pair of partitions.

Signatures are bottom-k MinHash: a set's k smallest hashes. If a document with at most u shingles
shares m with an item, the probability that none of them is among its k smallest is at most
(1 - k/u)^m, which determines k. If any is, then so is the smallest shared hash, which is always
among the item's own ``size - m + 1`` smallest. Pairs with overlapping signatures are verified
against the actual shingles, so there are no false positives. Only built-in functions are used.

Benchmarks often repeat an instruction or preamble across items, and signatures drawn from this
boilerplate would pair each of those items with every document that quotes it. Item signatures
therefore exclude shingles common to many items. If c shingles are excluded, a match shares at
least m - c of the rest, and the item is assigned to the partition for that size, which preserves
the false-negative bound.

Words are lowercased runs of letters and digits, so matching ignores case, punctuation and line
breaks. Chinese and Japanese are written without spaces, so each of their characters is treated as
a word. An item with fewer words than a shingle becomes a single shingle of its own length, and
matches wherever it appears in full. A text without words matches nothing.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tallyard.functions.binding import let
from tallyard.llm.frames import drop_null_ids, staging, with_group_totals
from tallyard.operators.evaluation import with_pushdown_barrier
from tallyard.operators.joins import join_lookup, union_all
from tallyard.sources.scratch import Scratch

# Signature entries take about 60 bytes each in a broadcast table.
MAX_BROADCAST_ENTRIES = 1_000_000

# A shingle that occurs in more items than this is treated as boilerplate.
MAX_ITEMS_PER_SHINGLE = 4

_NUM_SALTS = 16

# Kana and Han characters.
_CJK_CHAR_PATTERN = r"[\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}]"


def _words(text: str) -> Column:
    normalized = regexp_replace(
        lower(coalesce(text, lit(""))), _CJK_CHAR_PATTERN, " $0 "
    )
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


@dataclass(frozen=True)
class ContainmentSearch:
    """Parameters and thresholds for contamination detection.

    Attributes:
        shingle_words: Number of words per shingle.
        min_containment: Fraction of an item's distinct shingles that a document must contain.
        miss_rate: Maximum false-negative probability for a pair at ``min_containment``. The
            probability drops quickly above that threshold.
        max_short_item_documents: Document frequency limit for items shorter than a shingle, which
            may be answers like "yes". Above it, the item is treated as a common phrase rather than
            a leak: its matches are reported, but do not cause documents to be dropped.
    """

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_rate: float = 1e-4
    max_short_item_documents: int = 10

    def __post_init__(self):
        if not (
            self.shingle_words > 0
            and 0 < self.min_containment <= 1 > self.miss_rate >= 0
        ):
            raise ValueError(f"{self} is out of range")

    def shingles(self, text: str, combine: Callable[..., Column]) -> Column:
        """Return a text's distinct shingles, each built by applying ``combine`` to its words."""

        def build_shingles(words: Column) -> Column:
            num_shingles = greatest(F.size(words) - self.shingle_words + 1, lit(0))
            offsets = range(1, self.shingle_words)
            return transform(
                F.slice(words, 1, num_shingles),
                lambda word, i: combine(
                    word, *(words[i + offset] for offset in offsets)
                ),
            )

        return array_distinct(let(_words(text), build_shingles))

    def min_shared(self, item_size: Column) -> Column:
        """Return the minimum number of an item's shingles that a matching document must contain."""
        return ceil(item_size * self.min_containment - 1e-9).cast("int")

    def signature_length(self, most_in_document: Column, min_overlap: Column) -> Column:
        """Compute k for a document partition and an item partition from their size bounds."""
        sample_fraction = 1 - F.pow(self.miss_rate, 1 / min_overlap)
        return ceil(most_in_document * sample_fraction).cast("int")


def _size_bound(size: Column, round_fn: Callable[[Column], Column]) -> Column:
    """Return the lower or upper bound of a size's partition. Bounds grow by a factor of sqrt(2)."""
    return round_fn(F.pow(2, round_fn(2 * log2(size)) / 2))


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _with_sorted_hashes(
    rows: DataFrame, text: str, search: ContainmentSearch
) -> DataFrame:
    hashed = with_pushdown_barrier(
        rows, hashes=sort_array(search.shingles(text, xxhash64))
    )
    return hashed.where(F.size("hashes") > 0)


def _build_item_signatures(items: DataFrame, search: ContainmentSearch) -> DataFrame:
    hashed = _with_sorted_hashes(items, "item_text", search).select(
        "item_key", "hashes"
    )
    entries = hashed.select("item_key", explode("hashes").alias("hash"))
    is_common = f"items > {MAX_ITEMS_PER_SHINGLE}"
    hashes_by_frequency = sort_array(collect_list(struct("items", "hash")), asc=False)[
        "hash"
    ]
    boilerplate = (
        with_group_totals(
            entries, ["hash"], "item_key", having=is_common, items=count("*")
        )
        .groupBy("item_key")
        .agg(hashes_by_frequency.alias("common"))
    )
    size = F.size("hashes")
    min_shared = search.min_shared(F.size("hashes"))
    excluded = F.slice(coalesce("common", array()), 1, min_shared - 1)
    signature = F.slice(array_except("hashes", excluded), 1, size - min_shared + 1)
    return hashed.join(boilerplate, "item_key", "left").select(
        "item_key",
        min_shared.alias("min_shared"),
        _size_bound(min_shared - F.size(excluded), floor).alias("least_shared"),
        explode(signature).alias("min_hash"),
    )


def _candidates(
    docs: DataFrame, signatures: DataFrame, search: ContainmentSearch
) -> DataFrame:
    """Return the candidate (``doc_id``, ``item_key``) pairs whose signatures overlap."""
    num_entries, min_overlap = signatures.agg(count("*"), F.min("least_shared")).first()
    max_doc_size = _size_bound(F.size("hashes"), ceil)
    doc_signatures = with_pushdown_barrier(
        _with_sorted_hashes(docs, "text", search),
        size=F.size("hashes"),
        most_in_document=max_doc_size,
        signature=F.slice(
            "hashes", 1, search.signature_length(max_doc_size, lit(min_overlap or 1))
        ),
    )
    probes = doc_signatures.select(
        "doc_id",
        "size",
        "most_in_document",
        posexplode("signature").alias("rank", "min_hash"),
    )
    if num_entries <= MAX_BROADCAST_ENTRIES:
        joined = probes.join(broadcast(signatures), "min_hash")
    else:
        salted = probes.withColumn("salt", pmod(F.hash("doc_id"), lit(_NUM_SALTS)))
        replicated = signatures.withColumn(
            "salt", explode(lit(list(range(_NUM_SALTS))))
        )
        joined = salted.join(replicated.hint("merge"), ["min_hash", "salt"])

    signature_length = search.signature_length(
        col("most_in_document"), col("least_shared")
    )
    is_candidate = (col("rank") < signature_length) & (col("size") >= col("min_shared"))
    return joined.where(is_candidate).select("doc_id", "item_key").distinct()


def _find_verified_matches(
    docs: DataFrame, items: DataFrame, search: ContainmentSearch, scratch: Scratch
) -> DataFrame:
    """Return the candidate pairs whose exact shingle ``containment`` meets the threshold."""
    signatures = scratch.table(_build_item_signatures(items, search))
    candidates = scratch.table(_candidates(docs, signatures, search))

    candidate_docs = docs.join(candidates, "doc_id", "left_semi").select(
        "doc_id", search.shingles("text", _join_words).alias("shingles")
    )
    item_shingles = search.shingles("item_text", _join_words).alias("wanted")
    item_lookup = scratch.table(
        items.select(
            col("item_key").alias("key"), "item_id", "item_words", item_shingles
        )
    )
    scored = with_pushdown_barrier(
        join_lookup(candidates, "item_key", item_lookup, "key").join(
            candidate_docs, "doc_id"
        ),
        size=F.size("wanted"),
        shared=F.size(array_intersect("shingles", "wanted")),
    )
    return scored.where(col("shared") >= search.min_shared(col("size"))).selectExpr(
        "doc_id", "item_key", "item_id", "item_words", "shared / size AS containment"
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Return each (``doc_id``, ``item_id``) pair whose exact ``containment`` meets the threshold.

    ``item_words`` is the item's word count and ``item_documents`` is its document frequency.
    ``is_leak`` is false when these identify the item as a common phrase.

    ``benchmark`` has columns ``item_id`` and ``text``. Its rows are deduplicated, an id with two
    texts counts as two items, and items with a null id are still searched for. Documents with a
    null ``doc_id`` are dropped, and rows that share a ``doc_id`` report their highest containment.
    Null texts and empty tables produce no matches.
    """
    doc_texts = drop_null_ids(docs).select("doc_id", "text")
    with staging(docs.sparkSession) as scratch:
        items = scratch.table(
            benchmark.select(
                xxhash64("item_id", "text").alias("item_key"),
                "item_id",
                col("text").alias("item_text"),
                F.size(_words("text")).alias("item_words"),
            ).distinct()
        )
        width = least("item_words", lit(search.shingle_words))
        widths = {n for (n,) in items.select(width).distinct().collect()} - {0}
        matches_by_width = []
        for n in sorted(widths) or [search.shingle_words]:
            # A short item has only one shingle, so a shorter signature would save very little.
            is_short = n < search.shingle_words
            width_search = (
                replace(search, shingle_words=n, miss_rate=0.0) if is_short else search
            )
            matches_by_width.append(
                _find_verified_matches(
                    doc_texts, items.where(width == n), width_search, scratch
                )
            )
        matches = scratch.table(
            union_all(matches_by_width)
            .groupBy("doc_id", "item_key", "item_id", "item_words")
            .agg(F.max("containment").alias("containment"))
        )
        is_rare = col("item_documents") <= search.max_short_item_documents
        is_leak = (col("item_words") >= search.shingle_words) | is_rare
        classified = with_group_totals(
            matches, ["item_key"], "doc_id", item_documents=count("*")
        ).select(
            "doc_id",
            "item_id",
            "containment",
            "item_words",
            "item_documents",
            is_leak.alias("is_leak"),
        )
        return scratch.keep(scratch.table(classified))


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Report each document's ``contaminated`` flag, ``item_ids`` and maximum ``containment``.

    All matched items are listed, but only leaks mark a document as contaminated.
    """
    by_document = matches.groupBy("doc_id").agg(
        bool_or("is_leak").alias("has_leak"),
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    return (
        drop_null_ids(docs)
        .select("doc_id")
        .join(by_document, "doc_id", "left")
        .select(
            "doc_id",
            coalesce("has_leak", lit(False)).alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("containment", lit(0.0)).alias("containment"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Return the documents that do not leak any benchmark item, unchanged."""
    leaks = find_contamination(docs, benchmark, search).where("is_leak")
    return drop_null_ids(docs).join(
        leaks, docs["doc_id"] == leaks["doc_id"], "left_anti"
    )
