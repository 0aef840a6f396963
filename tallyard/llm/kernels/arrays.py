"""Ragged arrays backed by flat numpy arrays, and size-bounded rebatching of Arrow data."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sub-batches of this size keep numpy's temporary arrays small while amortising per-call overhead.
SUB_BATCH_BYTES = 2**21

_PER_TEXT_OVERHEAD_BYTES = 32


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first is always true."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_offsets(start_mask: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to run offsets."""
    return np.append(np.flatnonzero(start_mask), len(start_mask))


@dataclass(frozen=True)
class Ragged:
    """Lists stored contiguously in ``values``. List ``i`` starts at ``offsets[i]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values of each list by a boolean mask."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the lists at the given indices."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def heads(self, lengths: np.ndarray) -> "Ragged":
        """Return the first ``lengths[i]`` values of each list ``i``."""
        return Ragged(
            self.values[concat_ranges(self.offsets[:-1], lengths)],
            lengths_to_offsets(lengths),
        )

    def reduce(self, ufunc: np.ufunc, operands: np.ndarray, dtype=None) -> np.ndarray:
        """Reduce ``operands``, one per value, to one result per list. Empty lists yield zero."""
        non_empty = self.lengths > 0
        result = np.zeros(len(non_empty), dtype or operands.dtype)
        result[non_empty] = ufunc.reduceat(
            operands, self.offsets[:-1][non_empty], dtype=result.dtype
        )
        return result

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each list for which ``mask`` is true."""
        return self.reduce(np.add, mask, np.int32).astype(np.int64)

    def sorted(self) -> "Ragged":
        """Return a copy with each list sorted in ascending order."""
        values = self.values.copy()
        offsets = self.offsets.tolist()
        for start, end in zip(offsets, offsets[1:]):
            values[start:end].sort()
        return Ragged(values, self.offsets)

    def distinct(self) -> "Ragged":
        """Return a copy with each list sorted and deduplicated."""
        sorted_lists = self.sorted()
        is_first = is_run_start(sorted_lists.values)
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_lists.where(is_first)

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, viewing values as signed: Spark has no unsigned types."""
        signed = self.values.view(f"i{self.values.itemsize}")
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), signed)


def text_sizes(batch: pa.RecordBatch) -> np.ndarray:
    """Estimate the size in bytes of each row in a batch with a ``text`` column."""
    return (
        pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        + _PER_TEXT_OVERHEAD_BYTES
    )


def pieces(
    batches: Iterable[pa.RecordBatch],
    size_fn: Callable[[pa.RecordBatch], np.ndarray] = text_sizes,
    limit: int = SUB_BATCH_BYTES,
    key: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each output batch as soon as its size reaches ``limit``.

    Consecutive rows with the same ``key`` are never split across batches.
    """
    pending, pending_size, last_key = [], 0, None
    for batch in filter(len, batches):
        can_split = np.ones(len(batch), bool)
        if key:
            keys = batch[key].to_numpy()
            can_split = is_run_start(keys)
            can_split[0], last_key = keys[0] != last_key, keys[-1]
        split_points = np.flatnonzero(can_split)
        size_offsets = lengths_to_offsets(size_fn(batch))
        start = 0
        while True:
            threshold = size_offsets[start] + limit - pending_size
            if (
                split_index := np.searchsorted(size_offsets[split_points], threshold)
            ) == len(split_points):
                break
            yield pa.concat_batches(
                [*pending, batch[start : split_points[split_index]]]
            )
            pending = []
            pending_size = 0
            start = split_points[split_index]
        pending.append(batch[start:])
        pending_size += size_offsets[-1] - size_offsets[start]
    if pending:
        yield pa.concat_batches(pending)


def map_sub_batches(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func`` to the texts in sub-batches, returning one value per text."""
    results = [
        func(sub_batch["text"])
        for sub_batch in pieces([pa.record_batch({"text": texts})])
    ]
    return pa.concat_arrays(results or [func(texts)])
