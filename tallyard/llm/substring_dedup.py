"""Remove repeated word sequences, using a compressed FM-index per shard.

Each shard from :mod:`tallyard.llm.repeats` gets an FM-index over its words. The shard's passages
are then streamed through it in corpus order. Backward search gives the matching statistic at
every word: the length of the longest sequence ending there that also occurs elsewhere in the
shard. When that reaches the threshold, the search ends on the interval of suffixes that start with
the window. The first window to reach an interval is the original, and all later ones are repeats.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyard.llm.kernels.anchors import WordUnits
from tallyard.llm.kernels.arrays import lengths_to_offsets, concat_ranges
from tallyard.llm.kernels.fm_index import SEPARATOR, FmIndex
from tallyard.llm.repeats import RepeatSearchConfig, remove_repeats

_SEARCH_BATCH_SIZE = 2**14


def _find_repeated_windows(
    passages: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    lengths = passages["length"].to_numpy()
    words = pc.split_pattern(passages["text"], " ").flatten().dictionary_encode()
    token_ids = np.insert(words.indices.to_numpy() + 1, np.cumsum(lengths), SEPARATOR)
    index = FmIndex(token_ids)

    passage_starts = lengths_to_offsets(lengths + 1)[:-1]
    starts = concat_ranges(passage_starts, lengths - window + 1)
    first_seen = np.full(index.rows, len(token_ids))
    repeat_starts = []
    for batch in np.split(
        starts, range(_SEARCH_BATCH_SIZE, len(starts), _SEARCH_BATCH_SIZE)
    ):
        match_lengths, rows = index.matching_statistics(
            token_ids, batch + window, window, min_count=2
        )
        batch = batch[match_lengths == window]
        rows = rows[match_lengths == window]
        np.minimum.at(first_seen, rows, batch)
        repeat_starts.append(batch[first_seen[rows] < batch])

    starts = np.concatenate(repeat_starts)
    passage_idx = np.searchsorted(passage_starts, starts, "right") - 1
    return passage_idx, starts - passage_starts[passage_idx]


def remove_repeated_words(
    docs: DataFrame, min_words: int = 20, shard_words: int = 400_000
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that also starts earlier in the input.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Words are compared exactly, ignoring the whitespace between them. ``shard_words`` sets the
    size of each index and does not affect the result.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as word offsets, and the
    remaining ``text`` with its original whitespace, for each document. A null text becomes empty.
    Rows with a null ``doc_id`` are dropped, and duplicate rows get the same result. Different
    texts with the same id are treated as parts of one document, ordered by hash, and each has only
    its own repeats removed. Other columns are ignored, and empty input gives empty output.
    """
    find_repeats = partial(_find_repeated_windows, window=min_words)
    config = RepeatSearchConfig(
        WordUnits,
        min_words,
        within_documents=True,
        shard_units=shard_words,
        find=find_repeats,
    )
    deduplicated = remove_repeats(docs, config).withColumnRenamed("n_units", "n_words")
    return deduplicated.withColumn("text", col("text").cast("string"))
