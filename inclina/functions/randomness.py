"""Deterministic pseudo-random numbers derived from row contents.

Unlike ``rand``, results do not depend on row order or partitioning and are stable across task
retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def seeded_hash(seed: int, *columns: Column | str) -> Column:
    """Return a uniformly distributed 64-bit hash of the seed and columns."""
    return xxhash64(lit(seed).cast("bigint"), *columns)


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(seeded_hash(seed, *columns), 11) / float(1 << 53)
