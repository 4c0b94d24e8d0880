"""Explode array columns into their Cartesian product and write the result as Parquet.

The output has hundreds of times more rows than the input, and Spark's Parquet writer processes it
one value at a time. Instead, each task explodes its partition with vectorized operations and writes
it with Arrow. The files are standard Parquet with all rows and columns materialized.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from inclina.sources import files
from inclina.sources.store import Table

# Maximum number of output rows a task generates at a time, regardless of array length.
_GROUP_ROWS = 2**17


def explode_arrays(df: DataFrame, array_cols: Sequence[str]) -> DataFrame:
    """Explode ``array_cols`` into one row per combination, with struct fields as columns."""
    for name in array_cols:
        df = df.select("*", inline(name)).drop(name)
    return df


class ExplodedTable(Table):
    """A table that stores the result of :func:`explode_arrays` on the rows written to it.

    Paths that are not locally mounted may only be accessible to Spark, so they use Spark's writer.
    """

    def __init__(self, spark: SparkSession, path: str, array_cols: Sequence[str]):
        super().__init__(spark, path)
        self._lists = list(array_cols)

    def _write(self, df: DataFrame, batch: str) -> None:
        super()._write(df, batch)
        self._schema = explode_arrays(df, self._lists).schema

    def _save(self, df: DataFrame, version_dir: str) -> None:
        exploded_df = explode_arrays(df, self._lists)
        if not files.mounted_path(self.spark, version_dir):
            super()._save(exploded_df, version_dir)
            return
        # An empty write reserves the directory and preserves the schema if there are no rows.
        super()._save(exploded_df.limit(0), version_dir)
        with files.scratch(self.spark, version_dir) as staging_dir:
            for file_name in _write_files(
                df, self._lists, files.mounted_path(self.spark, staging_dir)
            ):
                files.move(
                    self.spark,
                    f"{staging_dir}/{file_name}",
                    f"{version_dir}/{file_name}",
                )


def _write_files(df: DataFrame, array_cols: list[str], output_dir: str) -> list[str]:
    """Write up to one file per partition and return the names from accepted task attempts."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = f"part-{uuid.uuid4().hex}.zstd.parquet"
        writer = None
        with ExitStack() as stack:
            for chunk in (
                chunk
                for batch in batches
                for chunk in _explode_batch(batch, array_cols)
            ):
                writer = writer or stack.enter_context(
                    pq.ParquetWriter(
                        f"{output_dir}/{file_name}", chunk.schema, compression="zstd"
                    )
                )
                writer.write_batch(chunk)
        if writer:
            yield pa.record_batch({"name": [file_name]})

    return [
        file_name
        for (file_name,) in df.mapInArrow(write_partition, "name string").collect()
    ]


def _explode_batch(
    batch: pa.RecordBatch, array_cols: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield exploded rows in chunks, using a mixed-radix index with one digit per array."""
    sizes = np.array(
        [batch[name].value_lengths().fill_null(0) for name in array_cols], np.int64
    )
    row_counts = sizes.prod(axis=0)
    offsets = sizes.cumsum(axis=1) - sizes
    row_ends = row_counts.cumsum()
    total_rows = row_counts.sum()
    flat_arrays = [batch[name].flatten() for name in array_cols]
    parent_batch = batch.drop_columns(array_cols)
    for start in range(0, total_rows, _GROUP_ROWS):
        indices = np.arange(start, min(start + _GROUP_ROWS, total_rows))
        parent_indices = row_ends.searchsorted(indices, "right")
        chunk = parent_batch.take(parent_indices)
        stride = row_counts[parent_indices]
        indices -= row_ends[parent_indices] - stride
        for elements, size, offset in zip(flat_arrays, sizes, offsets):
            stride //= size[parent_indices]
            positions, indices = np.divmod(indices, stride)
            for field, values in zip(
                elements.type,
                elements.take(offset[parent_indices] + positions).flatten(),
            ):
                chunk = chunk.append_column(field.name, values)
        yield chunk
