"""One-hot encoding, standard scaling and sparse vectorization of records.

Encoders are fitted once and then reused, so training and scoring have the same feature layout.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    broadcast,
    col,
    concat,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
    zip_with,
)

from inclina.functions.literals import (
    constant_array,
    constant_struct_array,
    constant_dataframe,
    double_array,
    quoted,
)
from inclina.functions.statistics import is_non_constant
from inclina.operators.columns import array_to_columns
from inclina.operators.joins import salted_join
from inclina.operators.ordering import with_row_number
from inclina.operators.profiling import categorical_levels, text_levels
from inclina.sources.store import Table

_MAX_BROADCAST_TERMS = 200_000


@dataclass(frozen=True)
class OneHot:
    """A fitted one-hot encoder.

    ``numbers`` lists the passthrough columns and ``indicators`` the ``(column, level)`` pairs.
    """

    numbers: list[str]
    indicators: list[tuple[str, float | str]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_distinct: int = 10
    ) -> OneHot:
        """Create an indicator per level for columns with up to ``max_distinct`` distinct values."""
        string_cols = [
            name for name, dtype in df.dtypes if dtype == "string" and name in columns
        ]
        levels = categorical_levels(
            df, [name for name in columns if name not in string_cols], max_distinct
        )
        levels |= text_levels(df, string_cols, max_distinct)
        numeric_cols = [name for name in columns if name not in levels]
        return cls(
            numeric_cols, [(name, level) for name in levels for level in levels[name]]
        )

    def number_list(self) -> Column:
        """Return the non-categorical columns as an array."""
        return double_array(self.numbers)

    def indicator_list(self) -> Column:
        """Return an array of 0/1 indicators. Missing or unseen values encode as all zeros."""
        predicates = (
            f"{quoted(name)} <=> {_to_sql_literal(level)}"
            for name, level in self.indicators
        )
        return expr(f"array({', '.join(predicates)})").cast("array<int>")

    def encoded(self) -> Column:
        """Return one array of the numeric values followed by the indicators."""
        return concat(self.number_list(), self.indicator_list())

    def as_columns(self, df: DataFrame) -> DataFrame:
        """Replace each categorical column with indicator columns named ``{column}_{level}``.

        Levels are formatted according to the column's data type, without scientific notation.
        """
        dtypes = dict(df.dtypes)
        names = [
            f"{name}_{_format_level(level, dtypes[name])}"
            for name, level in self.indicators
        ]
        encoded_df = df.withColumn("_indicators", self.indicator_list()).drop(
            *dict(self.indicators)
        )
        return array_to_columns(encoded_df, "_indicators", names)


@dataclass(frozen=True)
class Scaler:
    """A fitted standard scaler for an array column.

    ``moments`` holds each feature's mean and population standard deviation (None if constant).
    """

    moments: list[tuple[float, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, values: Column) -> Scaler:
        """Compute the mean and standard deviation at each position of the ``values`` array."""
        moments_df = (
            df.select(posexplode(values).alias("position", "value"))
            .groupBy("position")
            .agg(avg("value"), when(is_non_constant("value"), stddev_pop("value")))
        )
        return cls([(mean, stddev) for _, mean, stddev in sorted(moments_df.collect())])

    def scaled(self, values: Column, constant: float | None = None) -> Column:
        """Return the z-scores of ``values``, or ``constant`` where the fitted variance is zero."""

        def z_score(value: Column, stats: Column) -> Column:
            score = try_divide(value - stats["mean"], stats["deviation"])
            return when(stats["deviation"] > 0, score).otherwise(constant)

        moments = constant_struct_array(self.moments, "mean double, deviation double")
        return zip_with(values, moments, z_score)


@dataclass(frozen=True)
class ProfileEncoder:
    """One-hot encoding followed by standard scaling."""

    one_hot: OneHot
    scaler: Scaler

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_distinct: int = 10
    ) -> ProfileEncoder:
        """Fit the one-hot encoder and the scaler on ``df``."""
        one_hot = OneHot.fit(df, columns, max_distinct)
        return cls(one_hot, Scaler.fit(df, one_hot.encoded()))

    def features(self) -> Column:
        """Return the scaled feature array. Features that were constant during fitting are 0."""
        return self.scaler.scaled(self.one_hot.encoded(), constant=0.0)

    def save(self, table: Table) -> None:
        """Save one row per feature with its source column, level (indicators only) and moments."""
        entries = [
            (name, None) for name in self.one_hot.numbers
        ] + self.one_hot.indicators
        rows = [
            (i, *entry, *stats)
            for i, (entry, stats) in enumerate(zip(entries, self.scaler.moments))
        ]
        schema = (
            "position int, name string, level double, mean double, deviation double"
        )
        table.write(constant_dataframe(table.spark, rows, schema))

    @classmethod
    def load(cls, table: Table) -> ProfileEncoder:
        """Load an encoder written by :meth:`save`."""
        rows = sorted(table.read().collect())
        numeric_cols = [row.name for row in rows if row.level is None]
        indicators = [(row.name, row.level) for row in rows if row.level is not None]
        return cls(
            OneHot(numeric_cols, indicators),
            Scaler([(row.mean, row.deviation) for row in rows]),
        )


def build_vocabulary(
    records: DataFrame, numeric_cols: Sequence[str], text: Sequence[str]
) -> DataFrame:
    """Build a ``(term, slot)`` vocabulary of numeric column names and ``column=value`` terms.

    Terms are indexed in bytewise order. The cardinality of the text columns grows with the data,
    so the vocabulary stays a DataFrame rather than being collected to the driver.
    """
    terms = array(*map(_term, text)).cast("array<string>")
    text_terms_df = records.select(explode(terms).alias("term")).dropna().distinct()
    numeric_terms_df = constant_dataframe(
        records.sparkSession, [(name,) for name in numeric_cols], "term string"
    )
    return with_row_number(text_terms_df.union(numeric_terms_df), ["term"], "slot")


def vectorize_records(
    records: DataFrame,
    numeric_cols: Sequence[str],
    text: Sequence[str],
    vocabulary: DataFrame,
) -> DataFrame:
    """Replace the given columns with a sparse vector's ``dimension``, ``slots`` and ``entries``.

    Out-of-vocabulary text values are ignored. The records are shuffled only if the vocabulary is
    too large to broadcast.
    """
    numeric_slots = dict(
        vocabulary.filter(col("term").isin(list(numeric_cols))).collect()
    )
    indexed_df = records
    dimension = vocabulary.count()
    for name in text:
        lookup_df = vocabulary.toDF("_term", f"_slot_{name}")
        indexed_df = indexed_df.withColumn("_term", _term(name))
        if dimension <= _MAX_BROADCAST_TERMS:
            indexed_df = indexed_df.join(broadcast(lookup_df), "_term", "left")
        else:
            term_counts_df = records.groupBy(_term(name).alias("_term")).count()
            indexed_df = salted_join(
                indexed_df, lookup_df, "_term", term_counts_df, "left"
            )

    text_slots = array(*(f"_slot_{name}" for name in text)).cast("array<int>")
    slots = concat(
        constant_array((numeric_slots[name] for name in numeric_cols), "int"),
        text_slots,
    )
    values = concat(double_array(numeric_cols), array_repeat(lit(1.0), len(text)))
    entries = zip_with(
        slots, values, lambda s, v: struct(s.alias("slot"), v.alias("value"))
    )
    non_zero = F.filter(entries, lambda e: e["slot"].isNotNull() & (e["value"] != 0))
    return indexed_df.withColumn("_entries", sort_array(non_zero)).select(
        *records.drop(*numeric_cols, *text).columns,
        lit(dimension).cast("int").alias("dimension"),
        col("_entries.slot").alias("slots"),
        col("_entries.value").alias("entries"),
    )


def _to_sql_literal(level: float | str) -> str:
    if isinstance(level, str):
        return f"string(X'{level.encode().hex()}')"
    return f"double('{level!r}')"


def _format_level(level: float | str, kind: str) -> str:
    if kind in ("double", "float"):
        return np.format_float_positional(level, trim="0")
    return level if kind == "string" else np.format_float_positional(level, trim="-")


def _term(column: str) -> Column:
    return concat(lit(f"{column}="), column)
