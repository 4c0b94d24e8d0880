"""Helpers for expressions over hundreds of columns or constants.

Building such an expression node by node costs several JVM calls per node. These helpers pass a
single string instead.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, get, inline, lit
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array expression that the optimizer constant-folds into a single literal."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def constant_struct_array(rows: Iterable[Sequence], schema: str) -> Column:
    """Build a constant array of structs from tuples matching ``schema``."""
    struct = StructType.fromDDL(schema)
    return constant_array(
        (dict(zip(struct.names, row)) for row in rows), struct.simpleString()
    )


def constant_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame that, unlike ``createDataFrame``, needs no Python workers."""
    return spark.range(0, 1, 1, 1).select(inline(constant_struct_array(rows, schema)))


def name_at(names: Sequence[str], index: Column | str) -> Column:
    """Look up the name at a 0-based index."""
    return get(constant_array(names, "string"), index)


def double_array(columns: Iterable[str]) -> Column:
    """Combine the named columns into one ``array<double>``."""
    items = ", ".join(f"double({quoted(name)})" for name in columns)
    return expr(f"array({items})").cast("array<double>")
