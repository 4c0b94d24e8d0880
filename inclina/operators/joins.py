"""Salted joins for skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from inclina.session import get_num_shuffle_partitions

_ROWS_PER_SALT = 500
_MAX_HOT_KEYS = 50_000


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    key_counts: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``skewed_df`` to ``lookup_df``, which has about one row per ``key``, salting hot keys.

    Rows with a hot key are spread across tasks, and the matching lookup row is replicated per salt.
    ``key_counts`` optionally provides a precomputed ``count`` per key. To bound the broadcast, only
    the 50,000 most frequent keys are salted; any other key has under 1/50,000 of the rows.
    """
    key_counts = skewed_df.groupBy(key).count() if key_counts is None else key_counts
    num_partitions = lit(get_num_shuffle_partitions(skewed_df.sparkSession))
    hot_keys = broadcast(
        key_counts.filter(col("count") > _ROWS_PER_SALT)
        .orderBy(desc("count"), key)
        .limit(_MAX_HOT_KEYS)
        .select(
            key,
            least(ceil(col("count") / _ROWS_PER_SALT), num_partitions).alias("_salts"),
        )
    )
    num_salts = coalesce("_salts", lit(1))
    salted_df = skewed_df.join(hot_keys, key, "left").select(
        *skewed_df.columns, pmod(xxhash64(*skewed_df.columns), num_salts).alias("_salt")
    )
    replicated_df = lookup_df.join(hot_keys, key, "left").select(
        *lookup_df.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
