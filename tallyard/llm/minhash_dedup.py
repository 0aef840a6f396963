"""Group near-duplicate documents by circulant MinHash, LSH banding and exact Jaccard similarity.

Classic MinHash needs one permutation per signature coordinate. C-MinHash (Li and Li, 2022)
needs only two: the first permutes the shingles, and the second, shifted circularly by k, gives
coordinate k. All of a shingle's values are then one contiguous slice of a lookup table.

Documents that match on a band of coordinates are candidates, and are linked only if their full
sets are similar. With the default 32 bands of 5 rows, the false negative rate is 3 in a million
at similarity 0.8, and 7 in a billion at 0.85. Identical sets are deduplicated before banding. A
bucket that is too large for one task, for example because of a widely shared passage, is split by
prefix filtering, which adds no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, struct

from tallyard.llm.frames import (
    drop_null_ids,
    deduplicate_by_id,
    staging,
    get_column_type,
    encode_utf8,
    with_group_totals,
)
from tallyard.llm.kernels.arrays import Ragged, pieces
from tallyard.llm.kernels.similarity import Similarity, compute_fingerprints
from tallyard.llm.kernels.text import mix64
from tallyard.llm.prefix_filter import build_candidate_cells, compute_distinct_prefixes
from tallyard.llm.verification import Verifier, with_chunk_counts
from tallyard.operators.components import connected_components
from tallyard.sources.scratch import Scratch

DOCUMENT_SIMILARITY = Similarity(shingle_words=5, threshold=0.8)

_UNIVERSE_BITS = 21
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes C-MinHash signatures with ``bands * rows`` coordinates."""

    bands: int = 32
    rows: int = 5
    seed: int = 0

    @cached_property
    def _circle(self) -> np.ndarray:
        """The second permutation, with wraparound padding to cover every circular shift."""
        permutation = np.arange(2**_UNIVERSE_BITS, dtype=np.uint32)
        np.random.default_rng(self.seed).shuffle(permutation)
        return np.append(permutation, permutation[: self.bands * self.rows - 1])

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Return the signature matrix, with one row per set."""
        # The first permutation acts on all 64-bit hashes. Its top bits index into the second.
        indices = (
            mix64(sets.values + np.uint64(self.seed)) >> (64 - _UNIVERSE_BITS)
        ).view(np.int64)
        shifts = sliding_window_view(self._circle, self.bands * self.rows)
        min_hashes = np.full(
            (len(sets.lengths), self.bands * self.rows), 2**_UNIVERSE_BITS, np.uint32
        )
        offsets = sets.offsets.tolist()
        for signature, start, end in zip(min_hashes, offsets, offsets[1:]):
            for batch_start in range(start, end, _SHINGLE_BATCH_SIZE):
                values = shifts[
                    indices[batch_start : min(batch_start + _SHINGLE_BATCH_SIZE, end)]
                ]
                np.minimum(signature, values.min(axis=0), out=signature)
        return min_hashes

    def buckets(self, sets: Ragged) -> Ragged:
        """Hash each band of each set's signature to an LSH bucket key."""
        banded = self.signatures(sets).reshape(-1, self.bands, self.rows)
        hashes = mix64(np.arange(self.bands))
        for row in range(self.rows):
            hashes = mix64(hashes + banded[:, :, row])
        return Ragged(hashes.ravel(), np.arange(len(banded) + 1) * self.bands)


def _compute_signatures(
    texts: DataFrame, rule: Similarity, minhash: CirculantMinHash
) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = rule.sets(batch["text"])
            buckets = minhash.buckets(sets).to_arrow()
            columns = {"item": batch["item"], "size": sets.lengths, "buckets": buckets}
            yield pa.record_batch(columns | compute_fingerprints(sets))

    schema = "size bigint, buckets array<bigint>, set_a bigint, set_b bigint"
    return texts.mapInArrow(
        hash_batches, f"item {get_column_type(texts, 'item')}, {schema}"
    )


def _build_candidate_cells(distinct_sets: DataFrame) -> DataFrame:
    """Return the members of shared buckets. Buckets with the same smallest member form one cell."""
    banded = distinct_sets.select("item", "size", explode("buckets").alias("bucket"))
    candidates = with_group_totals(
        banded,
        ["bucket"],
        "item",
        having="cell < last",
        cell=F.min("item"),
        last=F.max("item"),
    )
    return candidates.select("cell", "item", "size").distinct()


def _find_missing_links(
    verifier: Verifier, roots: DataFrame, scratch: Scratch
) -> DataFrame:
    """Find the links among the verifier's texts that the current components are missing.

    Every such link has an endpoint outside its cell's largest component, so only those members
    are flagged ``is_open``.
    """
    prefixes = scratch.table(compute_distinct_prefixes(verifier.texts, verifier.rule))
    get_texts = partial(verifier.texts.join, on="item", how="left_semi")
    members = scratch.table(
        build_candidate_cells(prefixes, verifier.rule, get_texts)
        .join(roots, col("item") == col("node"), "left")
        .select("cell", "item", "size", coalesce("root", "item").alias("root"))
    )
    with_counts = with_group_totals(members, ["cell", "root"], "item", peers=count("*"))
    with_largest = with_group_totals(
        with_counts, ["cell"], "item", largest=F.max(struct("peers", "root"))
    )
    flagged = with_largest.withColumn("is_open", col("root") != col("largest.root"))
    return verifier.across_chunks(scratch.table(flagged))


def near_duplicate_components(
    docs: DataFrame,
    rule: Similarity = DOCUMENT_SIMILARITY,
    minhash: CirculantMinHash | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest ``doc_id`` in a connected component of similar documents, and
    that document is the one kept. A text shorter than a shingle counts as one shingle. A null or
    blank text has no shingles and is never linked. The similarity threshold is inclusive. Rows
    with a null ``doc_id`` are dropped, and rows that share a ``doc_id`` share their links. Other
    columns are not read, and empty input gives empty output.
    """
    texts = drop_null_ids(docs).select(col("doc_id").alias("item"), encode_utf8())
    with staging(docs.sparkSession) as scratch:
        signatures = scratch.table(
            _compute_signatures(texts, rule, minhash or CirculantMinHash())
        )
        with_canonical = scratch.table(
            with_group_totals(
                signatures.where("size > 0"),
                ["set_a", "set_b"],
                "item",
                earlier=F.min("item"),
            )
        )
        members = scratch.table(
            with_chunk_counts(
                _build_candidate_cells(with_canonical.where("item = earlier"))
            )
        )
        links = Verifier(texts, rule, transitive=True).within_chunks(members)
        exact_links = with_canonical.select("item", "earlier")
        roots = connected_components(links.union(exact_links), "item", "earlier")

        multi_chunk_members = members.where("chunks > 1")
        if not multi_chunk_members.isEmpty():
            member_texts = scratch.table(
                texts.join(multi_chunk_members, "item", "left_semi")
            )
            links = _find_missing_links(
                Verifier(member_texts, rule, transitive=True), roots, scratch
            )
            roots = connected_components(links.union(roots), "item", "earlier")

        components = signatures.join(roots, col("item") == col("node"), "left").select(
            col("item").alias("doc_id"),
            col("size").alias("n_shingles"),
            coalesce("root", "item").alias("component_id"),
            col("root").isNull().alias("kept"),
        )
        return scratch.keep(scratch.table(components))


def drop_near_duplicates(
    docs: DataFrame, rule: Similarity = DOCUMENT_SIMILARITY
) -> DataFrame:
    """Keep the first document of each component unchanged, with one row per ``doc_id``."""
    duplicates = near_duplicate_components(docs, rule).where("NOT kept")
    return (
        deduplicate_by_id(docs).join(duplicates, "doc_id", "left_anti").select("doc.*")
    )
