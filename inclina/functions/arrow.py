"""Conversions between Arrow columns of equal-length lists and numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into one binary value to avoid per-element serialization in Spark."""
    rows, width = matrix.shape
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    return pa.Array.from_buffers(
        pa.binary(width * matrix.itemsize), rows, buffers
    ).cast("binary")


def unpack_rows(packed: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack the output of :func:`pack_rows` into a matrix. Requires at least one row."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    start = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset]
    data = packed.buffers()[2].slice(start, packed.total_values_length)
    return np.frombuffer(data, dtype).reshape(len(packed), -1)
