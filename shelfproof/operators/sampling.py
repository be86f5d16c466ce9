"""Deterministic sampling by key hash, independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from shelfproof.operators.ranking import take_ordered

_DOUBLE_BITS = 53


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic, uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 64 - _DOUBLE_BITS) / float(
        2**_DOUBLE_BITS
    )


def seeded_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample exactly `size` rows uniformly without replacement, or all rows if there are fewer."""
    return take_ordered(df, [uniform_hash(lit(seed), key), key], size)
