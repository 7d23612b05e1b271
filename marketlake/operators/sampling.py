"""Repeatable, partition-independent sampling by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 53


def hash_unit(key: str, seed: int):
    """A number in [0, 1) determined by the key's value and the seed alone."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(_SCALE)).cast("double") / _SCALE


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Keep each row whose key hashes below ``fraction``; no shuffle, no driver state."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(hash_unit(key, seed) < F.lit(fraction))
