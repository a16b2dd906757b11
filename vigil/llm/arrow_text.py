"""Arrow helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text handed to one vectorised step: bounds the temporary arrays of a task.
SLICE_BYTES = 8 << 20


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of at most ``limit`` bytes of column
    ``text``; a longer row comes alone.  Empty batches are dropped."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = value_offsets(batch.column(text))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def value_offsets(column: pa.Array) -> np.ndarray:
    """Byte offsets of a string or binary array, one more than it has rows."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    raw = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    return raw[column.offset : column.offset + len(column) + 1].astype(np.int64)


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the ranges ``start .. start + length``, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Offsets of consecutive runs with the given lengths, starting at 0."""
    out = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=out[1:])
    return out
