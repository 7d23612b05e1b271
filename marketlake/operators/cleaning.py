"""Whole-row cleaning of raw tables.

Cleaning removes exact repeated rows (nulls compare equal; case and spaces
count) and then rows that are null in every column.  It never trims, casts or
fills, so rows that share a key but differ elsewhere all stay.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column.

    Planned as a partial and a final hash aggregate, so copies collapse on the
    map side before the shuffle.
    """
    return df.dropDuplicates()


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating-point columns."""
    col = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def all_missing(df: DataFrame) -> Column:
    """True when every column of the row is null (NaN counts as null)."""
    cond = F.lit(True)
    for name in df.columns:
        cond = cond & is_missing(df, name)
    return cond


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows null (or NaN) in every column; an empty string is a value."""
    return df.dropna(how="all")


def clean_table(df: DataFrame) -> DataFrame:
    """Repeated rows removed, then rows empty in every column."""
    return drop_empty_rows(drop_duplicate_rows(df))


def clean_tables(tables: Mapping[str, DataFrame], suffix: str = "_cleaned") -> dict[str, DataFrame]:
    """Clean every table of a name -> table mapping; results are named ``<name><suffix>``.

    Nothing runs here: each result is a lazy plan.
    """
    return {f"{name}{suffix}": clean_table(df) for name, df in tables.items()}


def dedupe_by_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the row whose ``order_by`` values are smallest.

    A ``min`` over a struct is an ordinary aggregate, so it combines on the map
    side and a key holding a third of all rows costs no more than any other.
    Nulls sort first in the struct, i.e. a null value counts as smallest.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    picked = F.min(F.struct(*[F.col(c) for c in order_by + rest])).alias("_pick")
    return (df.groupBy(*keys).agg(picked)
            .select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in order_by + rest])
            .select(*df.columns))
