"""Crosses: sums, differences and products of pairs of columns.

Thirty columns give 1,305 crosses. They are described once, as :class:`Cross` values, and computed
at the last moment in the form that a step needs: named columns, one list, or one row per value.
Shuffles therefore carry the thirty columns and never the crosses.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, inline, transform, when

from inclina.functions.literals import (
    constant_struct_array,
    constant_dataframe,
    double_array,
    quoted,
)
from inclina.operators.population import union_by_name
from inclina.session import spread

# The suffix in a cross's name, and its operator.
OPERATIONS = {"plus": "+", "sub": "-", "mul": "*"}


class FeatureCross(NamedTuple):
    """``left`` combined with ``right`` by one of :data:`OPERATIONS`."""

    name: str
    left: str
    right: str
    operation: str


Feature = str | FeatureCross


def pairwise_crosses(
    columns: Sequence[str], operations: Sequence[str] = tuple(OPERATIONS)
) -> list[FeatureCross]:
    """Each operation on each pair of columns, named like ``v2_v10_sub``."""
    pairs = combinations(columns, 2)
    return [
        FeatureCross(f"{a}_{b}_{op}", a, b, op) for a, b in pairs for op in operations
    ]


def pairwise_products(columns: Sequence[str]) -> list[FeatureCross]:
    """The product of each pair of columns, named like ``v2_v10``."""
    return [FeatureCross(f"{a}_{b}", a, b, "mul") for a, b in combinations(columns, 2)]


def parse_cross(name: str) -> FeatureCross | None:
    """The cross of two profile columns that ``name`` stands for, in either form, if any."""
    match = re.fullmatch(rf"([vV]\d+)_([vV]\d+)(?:_({'|'.join(OPERATIONS)}))?", name)
    return match and FeatureCross(name, match[1], match[2], match[3] or "mul")


def get_feature_names(features: Sequence[Feature]) -> list[str]:
    """The names of columns and crosses."""
    return [
        feature if isinstance(feature, str) else feature.name for feature in features
    ]


def get_source_columns(features: Sequence[Feature]) -> list[str]:
    """The columns that ``features`` are computed from."""
    return list(
        dict.fromkeys(name for feature in features for name in _get_operands(feature))
    )


def with_crosses(df: DataFrame, crosses: Sequence[FeatureCross]) -> DataFrame:
    """Add one named column per cross."""
    added = (
        f"double({quoted(left)}) {OPERATIONS[operation]} {quoted(right)} AS {quoted(name)}"
        for name, left, right, operation in crosses
    )
    return df.selectExpr("*", *added)


def with_interaction(df: DataFrame, a: str, b: str) -> DataFrame:
    """Add the one product ``a_b``."""
    return with_crosses(df, pairwise_products([a, b]))


def build_feature_array(features: Sequence[Feature]) -> Column:
    """The values of ``features`` as one list."""
    parents, formulas = _build_formula_lookup(features)

    def from_parents(values: Column) -> Column:
        return transform(
            formulas,
            lambda f: _apply_operation(
                f["operation"], get(values, f["a"]), get(values, f["b"])
            ),
        )

    # Passing the parents through a one-element list builds them once, not once per feature.
    return transform(array(parents), from_parents)[0]


def iter_feature_values(
    features: Sequence[Feature], parents: np.ndarray
) -> Iterator[np.ndarray]:
    """Within a task, the values of each feature, from rows of the :func:`parents_of` columns."""
    columns = dict(zip(get_source_columns(features), np.ascontiguousarray(parents.T)))
    combine = {"plus": np.add, "sub": np.subtract, "mul": np.multiply}
    for feature in features:
        left, right = (columns[name] for name in _get_operands(feature))
        yield (
            left
            if isinstance(feature, str)
            else combine[feature.operation](left, right)
        )


def unpivot_features(
    df: DataFrame,
    features: Sequence[Feature],
    keep: Sequence[str] = (),
    per_task: int | None = None,
) -> DataFrame:
    """One row per input row and feature, to be aggregated in the same stage.

    Beside the ``keep`` columns, it has the feature's ``position`` in the list, its ``value``, and
    the values ``left`` and ``right`` of its parents. With ``per_task``, no task makes the rows of
    more features than that; the tasks of all features read the same shuffled parents.
    """
    parents, formulas = _build_formula_lookup(features)
    bands = [formulas]
    if per_task and features:
        bands = [
            F.slice(formulas, at + 1, per_task)
            for at in range(0, len(features), per_task)
        ]
    rows = spread(df.select(*keep, parents.alias("_parents")))
    left = get("_parents", "a")
    right = get("_parents", "b")
    return union_by_name(*(rows.select("*", inline(band)) for band in bands)).select(
        *keep,
        "position",
        _apply_operation(col("operation"), left, right).alias("value"),
        left.alias("left"),
        right.alias("right"),
    )


def map_positions_to_names(
    found: DataFrame, features: Sequence[Feature], name: str = "feature"
) -> DataFrame:
    """Replace ``position`` by the feature's name. A feature without a row gets one of nulls."""
    numbered = enumerate(get_feature_names(features))
    layout = constant_dataframe(
        found.sparkSession, numbered, f"position int, {name} string"
    )
    return layout.join(found, "position", "left").drop("position")


def _get_operands(feature: Feature) -> tuple[str, str]:
    return (
        (feature, feature)
        if isinstance(feature, str)
        else (feature.left, feature.right)
    )


def _build_formula_lookup(features: Sequence[Feature]) -> tuple[Column, Column]:
    """The parent columns as a list, and a constant table of how each feature follows from it.

    Looping over this table keeps the generated code small; one expression per cross would exceed
    what the JVM compiles.
    """
    parents = {name: place for place, name in enumerate(get_source_columns(features))}
    formulas = []
    for position, feature in enumerate(features):
        operation = (
            -1
            if isinstance(feature, str)
            else list(OPERATIONS).index(feature.operation)
        )
        formulas.append(
            (position, operation, *(parents[name] for name in _get_operands(feature)))
        )
    table = constant_struct_array(formulas, "position int, operation int, a int, b int")
    return double_array(parents), table


def _apply_operation(operation: Column, left: Column, right: Column) -> Column:
    return (
        when(operation == 0, left + right)
        .when(operation == 1, left - right)
        .when(operation == 2, left * right)
        .otherwise(left)
    )
