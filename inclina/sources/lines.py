"""Read text files as DataFrames of numbered lines for delivery validation."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from inclina.session import checkpoint
from inclina.sources import files

_SCHEME_AND_HOST_PATTERN = "^[^:/]+:(?://[^/]*)?+"


def read_text_splits(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read the lines under ``path`` with their source file and input split offset.

    File names are relative to ``path`` to distinguish same-named files in different directories.
    """
    depth = (
        re.sub(_SCHEME_AND_HOST_PATTERN, "", files.qualified(spark, path))
        .rstrip("/")
        .count("/")
    )
    relative_path = regexp_replace(
        "_metadata.file_path", f"{_SCHEME_AND_HOST_PATTERN}(?:/[^/]*){{0,{depth}}}/", ""
    )
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        "_metadata.file_path",
        url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("raw_line"),
    )


def with_line_numbers(splits_df: DataFrame) -> DataFrame:
    """Add 1-based line numbers per file without shuffling each file into a single partition.

    Each split is read in order, so a line's number is its position within the split plus the line
    counts of the file's preceding splits.
    """
    lines_df = checkpoint(
        splits_df.withColumn("read_no", monotonically_increasing_id())
    )
    cumulative_window = Window.partitionBy("file_path").orderBy("split_start")
    offsets_df = (
        lines_df.groupBy("file_path", "split_start")
        .agg(count("*").alias("length"), F.max("read_no").alias("last_read_no"))
        .withColumn(
            "shift", F.sum("length").over(cumulative_window) - col("last_read_no")
        )
    )
    return lines_df.join(offsets_df, ["file_path", "split_start"]).select(
        "file_name", (col("read_no") + col("shift")).alias("line_no"), "raw_line"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path`` as ``(file_name, line_no, raw_line)`` rows."""
    return with_line_numbers(read_text_splits(spark, spark.read, path))
