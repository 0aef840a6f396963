"""Group spelling variants under their preferred form, using an exact join at edit distance one.

The join uses asymmetric signatures (Qin et al., 2011). In each pair, the shorter or equally long
word emits two disjoint *q-chunks*, with q half its length, and the other emits its positional
*q-grams*. A single edit leaves one chunk intact and shifts it by at most one position, so candidate
pairs are those where a gram equals a chunk within that shift. Every candidate pair is verified.

A common stem or suffix would create a skewed bucket, with ever more pairs as the vocabulary grows.
However, its words match only if they still match with the shared chunk removed. A skewed bucket is
therefore split recursively by the signatures of the remaining characters, until no bucket has more
than :data:`PAIRS_PER_WORD` pairs per word. No bucket is truncated, and the work is linear. When a
single character remains, the alphabet size bounds the bucket.

Edge cases: a null text has no words, null words and counts are dropped, duplicate rows all count,
and ids are not checked. Texts and words are never truncated. Other columns are ignored, and empty
input gives empty output.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    length,
    lit,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from tallyard.llm.frames import staging, with_group_totals
from tallyard.operators.joins import union_all
from tallyard.sources.scratch import Scratch

LETTER_PATTERN = r"[A-Za-z\u00C0-\u00FF]"

PAIRS_PER_WORD = 16
MAX_BUCKET_WORDS = 10_000

# `size` is the length of `rest` on the chunk side. On the gram side, `rest` has `longer` (0 or 1)
# extra characters, which is also a chunk's maximum shift. On the chunk side, `longer` is null.
_SEGMENT_POSITIONS_SQL = """
    flatten(transform(array(0, q), chunk_at -> transform(
        if(longer IS NULL, array(chunk_at), filter(
            sequence(0, size + longer - q), gram_at -> gram_at - chunk_at BETWEEN 0 AND longer
        )),
        at -> struct(chunk_at, at)
    )))
"""

# Spark's `levenshtein` takes quadratic time even with a threshold, so long words are compared from
# their first mismatch onwards, where `other` has the inserted or substituted character.
_IS_ONE_EDIT_APART_SQL = """
    if(length(other) <= 64, levenshtein(word, other, 1) = 1, exists(
        array(array_position(
            zip_with(split(word, ''), split(other, ''), (a, b) -> a <=> b), false
        )),
        at -> substr(word, int(at) + 1 - longer) = substr(other, int(at) + 1)
    ))
"""


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of letters, lowercasing only A to Z."""
    tokens = regexp_extract_all("text", lit(f"{LETTER_PATTERN}{{{min_length},}}+"), 0)
    token = col("run")
    lowercased = translate(token, string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", when(token.rlike("[A-Z]"), lowercased).otherwise(token).alias("word")
    )


def count_words(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its count ``n``."""
    long_words = occurrences.where(length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(count("*").alias("n"))
        .where(col("n") >= min_count)
    )


def _build_join_sides(words: DataFrame) -> DataFrame:
    """Emit each word on the chunk and gram sides of the equal- and unequal-length joins."""
    sides_sql = "array((NULL, 0), (NULL, 1), (0, 0), (1, 1))"
    return (
        words.selectExpr(
            "word", "n", "word AS rest", f"inline({sides_sql}) AS (longer, difference)"
        )
        .withColumn("size", expr("length(word) - coalesce(longer, 0)"))
        .where("size >= 0")
        .withColumn("bucket", xxhash64("size", "difference"))
    )


def _split_buckets(members: DataFrame) -> DataFrame:
    """Rebucket members by each of their chunks or grams, removing that segment from ``rest``."""
    return (
        members.withColumn("q", expr("int(size div 2)"))
        .selectExpr("*", f"inline({_SEGMENT_POSITIONS_SQL})")
        .selectExpr(
            "word",
            "n",
            "longer",
            "left(rest, at) || substr(rest, at + q + 1) AS rest",
            "size - q AS size",
            "xxhash64(bucket, chunk_at, substr(rest, at + 1, q)) AS bucket",
        )
    )


def _filter_candidate_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that pair different words, and flag skewed buckets as ``crowded``."""
    with_counts = with_group_totals(
        members,
        ["bucket"],
        "word",
        having="chunks > 0 AND grams > 0 AND (chunks > 1 OR unequal)",
        chunks=count_if(isnull("longer")),
        grams=count("longer"),
        unequal=F.max("longer") == 1,
    )
    num_words = col("chunks") + col("grams")
    num_pairs = col("chunks").cast("double") * col("grams")
    is_skewed = (num_pairs > PAIRS_PER_WORD * num_words) | (
        num_words > MAX_BUCKET_WORDS
    )
    return with_counts.select(
        *members.columns, (is_skewed & (col("size") > 1)).alias("crowded")
    )


def _verified(members: DataFrame) -> DataFrame:
    chunks = members.where("longer IS NULL").select("bucket", "word", "n")
    grams = members.where("longer IS NOT NULL").selectExpr(
        "bucket", "word AS other", "n AS other_n", "longer"
    )
    candidates = chunks.join(grams.hint("merge"), "bucket").where(
        "longer = 1 OR word < other"
    )
    return (
        candidates.where(_IS_ONE_EDIT_APART_SQL)
        .select("word", "n", "other", "other_n")
        .distinct()
    )


def find_near_pairs(words: DataFrame) -> DataFrame:
    """Find the pairs at edit distance one among distinct words.

    Returns one row per pair, with ``word``, ``n``, ``other`` and ``other_n``.
    """
    with staging(words.sparkSession) as scratch:
        levels = [
            scratch.table(
                _filter_candidate_buckets(_split_buckets(_build_join_sides(words)))
            )
        ]
        while not (skewed := levels[-1].where("crowded")).isEmpty():
            # Deduplicate to avoid fan-out: in a word like "aaaaaa", two shifts give the same gram.
            levels.append(
                scratch.table(
                    _filter_candidate_buckets(_split_buckets(skewed).distinct())
                )
            )
        return scratch.keep(
            scratch.table(_verified(union_all(levels).where("NOT crowded")))
        )


def _with_preferred_forms(
    words: DataFrame, pairs: DataFrame, min_ratio: float
) -> DataFrame:
    symmetric_pairs = pairs.selectExpr(
        "stack(2, word, other, other_n, other, word, n) (word, near, n)"
    )
    top_neighbour = F.min(struct((-col("n")).alias("rank"), "near", "n"))
    neighbour_stats = symmetric_pairs.groupBy("word").agg(
        count("*").alias("n_near"), top_neighbour.alias("best")
    )
    is_variant = col("best.n") >= col("n") * min_ratio
    return words.join(neighbour_stats, "word", "left").select(
        "word",
        when(is_variant, col("best.near")).alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(is_variant, col("best.n")).alias("form_n"),
    )


def _propagate_roots(word_forms: DataFrame, scratch: Scratch) -> DataFrame:
    """Propagate each root to its variants one level at a time, so that no root is a hot key.

    Counts shrink by at least the minimum ratio at each level, so the depth is logarithmic.
    """
    levels = [word_forms.where("form IS NULL").withColumn("root", col("word"))]
    while not levels[-1].isEmpty():
        parents = levels[-1].selectExpr("word AS form", "root")
        levels.append(scratch.table(word_forms.join(parents, "form")))
    return union_all(levels)


def group_variants(words: DataFrame, min_ratio: float = 5) -> DataFrame:
    """Return ``form``, ``root``, ``n_near`` and ``form_n`` for each ``word`` with count ``n``.

    Words are neighbours if they differ by one inserted, deleted or substituted code point, and
    ``n_near`` is the neighbour count. A word's preferred ``form`` is its most frequent neighbour
    (the first in sort order on a tie), provided it is at least ``min_ratio`` times as frequent.
    Otherwise ``form`` and its count ``form_n`` are null. The ``root`` is the end of the chain of
    preferred forms, or the word itself if it has none.
    """
    if min_ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    valid_words = words.where("word IS NOT NULL AND n > 0")
    with staging(words.sparkSession) as scratch:
        vocabulary = scratch.table(
            valid_words.groupBy("word").agg(F.sum("n").alias("n"))
        )
        word_forms = scratch.table(
            _with_preferred_forms(vocabulary, find_near_pairs(vocabulary), min_ratio)
        )
        columns = ("word", "form", "root", "n", "n_near", "form_n")
        return scratch.keep(
            scratch.table(_propagate_roots(word_forms, scratch).select(*columns))
        )
