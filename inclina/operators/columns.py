"""Helpers for selecting, dropping, filling and reshaping columns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inclina.functions.event_labels import parse_numeric_code
from inclina.functions.literals import double_array, quoted
from inclina.schema import FEATURES_COL, FLAG, USER_ID_COL


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return df.selectExpr(*map(quoted, names))


def select_by_pattern(df: DataFrame, pattern: str) -> DataFrame:
    """Select the columns whose names fully match a regular expression."""
    return select_columns(
        df, [name for name in df.columns if re.fullmatch(pattern, name)]
    )


def select_columns_from(
    df: DataFrame, start_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, followed by every column from ``start_col`` onward."""
    trailing_cols = df.columns[df.columns.index(start_col) :]
    return select_columns(
        df, [*keep, *(name for name in trailing_cols if name not in keep)]
    )


def drop_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns, raising on unknown names so a typo cannot leave a feature in a model."""
    missing_cols = sorted(set(names) - set(df.columns))
    if missing_cols:
        raise ValueError(
            f"Cannot drop columns that do not exist: {', '.join(missing_cols)}"
        )
    return df.drop(*names)


def fill_missing(
    df: DataFrame, value: int = 0, columns: Sequence[str] | None = None
) -> DataFrame:
    """Fill nulls and NaNs with ``value``, using ``str(value)`` for string columns."""
    subset = None if columns is None else list(columns)
    return df.fillna(value, subset).fillna(str(value), subset)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns."""
    return df.replace(
        float("nan"), None, [name for name, dtype in df.dtypes if dtype == "double"]
    )


def round_statistics(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Round mean and std columns to six decimals so float error does not create distinct values."""
    names = df.columns if subset is None else subset
    return df.withColumns(
        {n: F.round(n, 6) for n in names if n.endswith(("_mean", "_std"))}
    )


def cast_codes_to_numeric(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse string columns of numeric codes into numeric features."""
    return df.withColumns({name: parse_numeric_code(name) for name in names})


def assemble_features(
    df: DataFrame, exclude: Sequence[str] = (USER_ID_COL, FLAG)
) -> DataFrame:
    """Assemble columns into a numeric feature array, passing ``exclude`` columns through."""
    dtypes = {name: dtype for name, dtype in df.dtypes if name not in exclude}
    numeric_df = cast_codes_to_numeric(
        df, [name for name, dtype in dtypes.items() if dtype == "string"]
    )
    passthrough_cols = [name for name in df.columns if name in exclude]
    return numeric_df.select(
        *passthrough_cols, double_array(dtypes).alias(FEATURES_COL)
    )


def array_to_columns(df: DataFrame, array_col: str, names: Sequence[str]) -> DataFrame:
    """Replace an array column with one named column per element."""
    element_exprs = (
        f"{quoted(array_col)}[{i}] AS {quoted(name)}" for i, name in enumerate(names)
    )
    return df.selectExpr(
        *(quoted(name) for name in df.columns if name != array_col), *element_exprs
    )


def columns_to_array(df: DataFrame, names: Sequence[str], array_col: str) -> DataFrame:
    """Replace the named columns with one array column at the position of ``names[0]``."""
    retained_cols = [name for name in df.columns if name not in names[1:]]
    array_expr = f"array({', '.join(map(quoted, names))}) AS {quoted(array_col)}"
    return df.selectExpr(
        *(array_expr if name == names[0] else quoted(name) for name in retained_cols)
    )
