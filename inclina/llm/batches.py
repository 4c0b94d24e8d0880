"""Helpers for processing text with numpy in size-bounded batches, and for ragged arrays.

Variable-length lists are stored as a flat ``values`` array plus ``offsets``: list i is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType

from inclina.llm.tables import DOC_ID, TEXT

SLICE_BYTES = 2 << 20

KeepColumns = Sequence[Column | str]


def select_with_clean_text(docs: DataFrame, keep: KeepColumns) -> DataFrame:
    """Select ``keep`` and ``text``, mapping null text to empty and invalid UTF-8 to U+FFFD."""
    return docs.select(*keep, make_valid_utf8(coalesce(TEXT, lit(""))).alias(TEXT))


def result_schema(docs: DataFrame, keep: KeepColumns, added_ddl: str) -> StructType:
    """Build a nullable schema of the ``keep`` columns followed by the ``added_ddl`` fields."""
    return StructType(
        [*docs.select(*keep).schema, *StructType.fromDDL(added_ddl)]
    ).toNullable()


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches by the byte size of their last (text) column, never splitting a text."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch.columns[-1]).to_numpy()) // SLICE_BYTES
        )
        for start, stop in pairwise([*run_starts(slice_ids), len(batch)]):
            yield batch.slice(start, stop - start)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    added_ddl: str,
    keep: KeepColumns = (DOC_ID,),
) -> DataFrame:
    """Apply ``func`` to batches of texts, producing one output row per row of ``docs``.

    The output has the ``keep`` columns, then the ``added_ddl`` columns returned by ``func``.
    """
    schema = result_schema(docs, keep, added_ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            *keep_arrays, texts = batch.columns
            yield pa.record_batch([*keep_arrays, *func(texts)], schema.names)

    return select_with_clean_text(docs, keep).mapInArrow(map_partition, schema)


def to_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    binary = texts.cast(pa.large_binary())
    _, offset_buf, data = binary.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def from_utf8(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. Inverse of :func:`to_utf8`."""
    offset_buf = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(len(offsets) - 1, offset_buf, pa.py_buffer(data))


def wrap_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a fixed prefix and suffix to each text."""
    return pc.binary_join_element_wise(prefix, texts.cast(pa.string()), suffix, "")


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list into one binary value to avoid per-element serialization in Spark."""
    offset_buf = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buf, pa.py_buffer(values)]
    )


def unpack_lists(packed: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of :func:`pack_lists` into flat values and offsets."""
    data, offsets = to_utf8(packed)
    return np.frombuffer(data, dtype), offsets // np.dtype(dtype).itemsize


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
