"""Remove near-duplicate lines using an exact set-similarity join.

Lines are tokenized into words, with ASCII letters lowercased. A line is removed if its token set
is similar to that of any earlier input line, either in a document with a smaller ``doc_id`` or
earlier in the same document. Blank lines are always kept.

Identical sets are deduplicated first, so a footer on a third of all pages is one row of the join.
The rest go through the prefix, positional and length filters and are verified on their full sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    inline,
    lit,
    posexplode,
    split,
    struct,
    transform,
)

from tallyard.functions.binding import let
from tallyard.llm.frames import WORD_CHARACTER, drop_null_ids, staging, encode_utf8
from tallyard.llm.kernels.similarity import Similarity
from tallyard.llm.prefix_filter import build_candidate_cells, compute_distinct_prefixes
from tallyard.llm.verification import Verifier, with_chunk_counts

LINE_SIMILARITY = Similarity(shingle_words=1, threshold=0.8)


def _lines(docs: DataFrame) -> DataFrame:
    exploded = docs.select(
        "doc_id", posexplode(split("text", "\n")).alias("line", "text")
    )
    return exploded.select(struct("doc_id", "line").alias("item"), encode_utf8())


def _get_member_lines(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the :func:`_lines` rows for ``members`` without splitting other documents."""
    line_indices = members.groupBy("item.doc_id").agg(
        collect_set("item.line").alias("wanted")
    )
    selected_lines = let(
        split("text", "\n"), lambda lines: transform("wanted", lambda i: get(lines, i))
    )
    exploded = docs.join(line_indices.hint("merge"), "doc_id").select(
        "doc_id", inline(arrays_zip("wanted", selected_lines)).alias("line", "text")
    )
    return exploded.select(struct("doc_id", "line").alias("item"), encode_utf8())


def find_original_lines(
    docs: DataFrame, rule: Similarity = LINE_SIMILARITY
) -> DataFrame:
    """Return ``doc_id`` and zero-based ``line`` of non-blank lines with no similar earlier line."""
    texts = drop_null_ids(docs).select("doc_id", "text")
    with staging(docs.sparkSession) as scratch:
        sets = scratch.table(compute_distinct_prefixes(_lines(texts), rule))
        cells = scratch.table(
            build_candidate_cells(
                sets, rule, lambda items: _get_member_lines(items, texts)
            )
        )
        members = scratch.table(with_chunk_counts(cells))
        verifier = Verifier(_get_member_lines(members, texts), rule, transitive=False)
        duplicates = scratch.table(
            verifier.within_chunks(members).select("item").distinct()
        )

        multi_chunk_members = members.where("chunks > 1")
        if not multi_chunk_members.isEmpty():
            resolved = duplicates.withColumn("is_open", lit(False))
            flagged = multi_chunk_members.join(resolved, "item", "left").fillna(
                {"is_open": True}
            )
            duplicates = duplicates.union(
                verifier.across_chunks(flagged).select("item")
            )
        return scratch.keep(
            scratch.table(sets.join(duplicates, "item", "left_anti").select("item.*"))
        )


def remove_repeated_lines(
    docs: DataFrame, rule: Similarity = LINE_SIMILARITY
) -> DataFrame:
    """Remove near-duplicate lines from ``text`` and add ``n_lines`` and ``n_removed`` columns.

    Both count only non-blank lines. A null text stays null, and a text with all its lines removed
    becomes empty. The similarity threshold is inclusive. Rows with a null ``doc_id`` are dropped,
    and rows that share a ``doc_id`` all keep their n-th line if it is original in any of them.
    Other columns pass through, and empty input gives empty output.
    """
    originals = (
        find_original_lines(docs, rule)
        .groupBy("doc_id")
        .agg(collect_list("line").alias("lines"))
    )

    def drop_duplicate_lines(lines: Column) -> Column:
        indices = transform(lines, lambda _, i: i)
        non_blank = F.filter(indices, lambda i: lines[i].rlike(WORD_CHARACTER))
        removed = array_except(non_blank, coalesce("originals.lines", array()))
        retained_lines = transform(array_except(indices, removed), lambda i: lines[i])
        return struct(
            array_join(retained_lines, "\n").alias("text"),
            coalesce(array_size(non_blank), lit(0)).alias("n_lines"),
            coalesce(array_size(removed), lit(0)).alias("n_removed"),
        )

    # Pack the input columns into a struct to avoid name collisions with the columns used here.
    packed = drop_null_ids(docs).select(struct("*").alias("doc"))
    joined = packed.join(
        originals.alias("originals"), col("doc.doc_id") == col("doc_id"), "left"
    )
    deduped = joined.select(
        "doc", inline(array(let(split("doc.text", "\n"), drop_duplicate_lines)))
    )
    updated_doc = col("doc")
    for name in ("text", "n_lines", "n_removed"):
        updated_doc = updated_doc.withField(name, col(name))
    return deduped.select(updated_doc.alias("doc")).select("doc.*")
