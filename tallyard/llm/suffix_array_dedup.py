"""Remove byte strings that occur in earlier documents, using tiered suffix arrays.

Each shard from :mod:`tallyard.llm.repeats` processes its passages in batches, in corpus order.
Each batch gets a suffix array, which is merge-scanned against the shard's existing levels for long
matches and then added as a level. Levels of equal size are merged, so their number is logarithmic.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyard.llm.kernels.anchors import ByteUnits
from tallyard.llm.kernels.arrays import lengths_to_offsets, concat_ranges
from tallyard.llm.kernels.suffix_levels import SuffixLevels
from tallyard.llm.repeats import RepeatSearchConfig, remove_repeats


def _find_repeated_windows(
    passages: pa.RecordBatch, window: int, batch_size: int
) -> tuple[np.ndarray, np.ndarray]:
    doc_ids = passages["doc_id"].to_numpy()
    lengths = passages["length"].to_numpy()
    passage_starts = lengths_to_offsets(lengths)[:-1]
    window_counts = lengths - window + 1
    starts = concat_ranges(passage_starts, window_counts)
    passage_idx = np.repeat(np.arange(len(lengths)), window_counts)

    index = SuffixLevels(b"".join(passages["text"].to_pylist()), window)
    batches = np.split(starts, range(batch_size, len(starts), batch_size))
    first_seen = np.concatenate([index.add(batch) for batch in batches])

    doc_starts = passage_starts[np.searchsorted(doc_ids, doc_ids)]
    is_repeat = first_seen < doc_starts[passage_idx]
    return (
        passage_idx[is_repeat],
        starts[is_repeat] - passage_starts[passage_idx[is_repeat]],
    )


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 2**20,
    batch_bytes: int = 2**17,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes found in an earlier document.

    Repeats within a single document are kept, and matching uses the original input text. Shard
    and batch sizes do not affect the result.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` as byte offsets, and the
    remaining ``text``, for each document. The text is binary, because a span boundary can fall
    inside a multi-byte character. A null text becomes empty. Rows with a null ``doc_id`` are
    dropped. Rows with the same id are not deduplicated against each other, and each has only its
    own repeats removed. Other columns are ignored, and empty input gives empty output.
    """
    find_repeats = partial(
        _find_repeated_windows, window=min_bytes, batch_size=batch_bytes
    )
    config = RepeatSearchConfig(
        ByteUnits,
        min_bytes,
        within_documents=False,
        shard_units=shard_bytes,
        find=find_repeats,
    )
    return remove_repeats(docs, config).withColumnRenamed("n_units", "n_bytes")
