"""Helpers for the few steps that run NumPy on Arrow batches inside Spark tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BYTES_PER_CHUNK = 32 * 2**20


def rechunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine a task's batches into chunks of about ``BYTES_PER_CHUNK`` to bound memory usage."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BYTES_PER_CHUNK:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def to_matrix(rows: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a 2D NumPy array."""
    values = rows.flatten().to_numpy()
    return values.reshape(len(rows), len(values) // len(rows))


def group_indices_by_value(
    codes: np.ndarray, at_most: int | None = None
) -> list[np.ndarray]:
    """Return the indices of each distinct value in ``codes``, in chunks up to ``at_most`` if set."""
    sorted_indices = np.argsort(codes, kind="stable")
    groups = np.split(
        sorted_indices, np.flatnonzero(np.diff(codes[sorted_indices])) + 1
    )
    chunk_size = at_most or len(codes) + 1
    return [
        group[i : i + chunk_size]
        for group in groups
        for i in range(0, len(group), chunk_size)
    ]
