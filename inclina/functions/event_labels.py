"""Parsing of event labels, which are paths of the form ``module-page-action``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, get, split, when

SEPARATOR = "-"


def label_level(label: Column | str, level: int) -> Column:
    """Return the label segment at the 1-based ``level``, or null if there are fewer segments."""
    return get(split(label, SEPARATOR), level - 1)


def label_suffix(label: Column | str) -> Column:
    """Return everything after the second dash (``c-d`` for ``a-b-c-d``), or null without one."""
    return get(split(label, SEPARATOR, 3), 2)


def parse_numeric_code(code_col: str) -> Column:
    """Parse a label segment of one to nine ASCII digits as a numeric feature, defaulting to 0."""
    is_number = col(code_col).rlike(r"\A[0-9]{1,9}\z")
    return when(is_number, col(code_col).try_cast("double")).otherwise(0.0)
