"""Helpers for processing Arrow data in small chunks within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about 1 MiB to bound downstream memory use."""
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def chunk_slices(count: int, chunk_size: int) -> Iterator[slice]:
    return (
        slice(start, min(start + chunk_size, count))
        for start in range(0, count, chunk_size)
    )


def iter_python_values(values: pa.Array) -> Iterator:
    return (value.as_py() for value in values)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``dim`` columns."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = values
    return matrix
