"""Readers for input tables stored as Parquet or TSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import NumericType, StructType

from inclina.schema import (
    EVENT_SCHEMA,
    INPUT_SCHEMAS,
    LINE_SCHEMA,
    PROFILE_SCHEMA,
    profile_columns,
    profile_schema,
)
from inclina.sources import files
from inclina.sources.lines import read_lines

# Tokens treated as null in the numeric columns of text files.
NUMERIC_NULL_VALUES = ("", "NA", "NaN")


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read unquoted TSV files that have the same header.

    With a ``schema``, columns are matched by header name and a malformed line fails the job;
    use :mod:`inclina.sources.deliveries` for files that may contain malformed lines. Without a
    schema, types are inferred, which takes an extra pass.
    """
    reader = spark.read.options(
        sep="\t", header=True, quote="", enforceSchema=False, mode="FAILFAST"
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    typed_cols = []
    for field in StructType.fromDDL(schema):
        raw_col = col(field.name)
        if isinstance(field.dataType, NumericType):
            raw_col = when(~raw_col.isin(*NUMERIC_NULL_VALUES), raw_col)
        typed_cols.append(raw_col.cast(field.dataType).alias(field.name))
    return reader.csv(path).select(*typed_cols)


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a TSV event log, parsing event times as ``timestamp_ntz``."""
    return read_table(spark, path, EVENT_SCHEMA)


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the named input with its declared schema.

    ``NAME.parquet`` takes precedence over the tab-separated ``NAME.csv``, which may also be in a
    ``train`` or ``test`` subdirectory. A raw-line input may instead be a ``NAME`` directory of
    delivered files. Profile schemas are built from the ``v<number>`` columns in the input.
    """
    schema = INPUT_SCHEMAS[name]
    parquet_path = f"{input_dir}/{name}.parquet"
    if files.exists(spark, parquet_path):
        if schema == PROFILE_SCHEMA:
            schema = profile_schema(
                profile_columns(spark.read.parquet(parquet_path).columns)
            )
        return spark.read.schema(schema).parquet(parquet_path)
    if schema == LINE_SCHEMA and files.exists(spark, f"{input_dir}/{name}"):
        return read_lines(spark, f"{input_dir}/{name}")
    for path in (
        f"{input_dir}/{name}.csv",
        f"{input_dir}/{name.partition('_')[0]}/{name}.csv",
    ):
        if files.exists(spark, path):
            if schema == PROFILE_SCHEMA:
                header = spark.read.csv(path, sep="\t", header=True).columns
                schema = profile_schema(profile_columns(header))
            return read_table(spark, path, schema)
    raise FileNotFoundError(f"No input named {name} in {input_dir}")


def read_inputs(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """Read the named inputs in the order given."""
    return [read_input(spark, input_dir, name) for name in names]
