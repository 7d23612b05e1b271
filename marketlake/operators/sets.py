"""Set operations over tables of the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """Every row of both tables, duplicates kept (SQL ``UNION ALL``), matched by column name.

    A plain concatenation of the two plans: no shuffle, no deduplication.
    """
    return first.unionByName(second.select(*first.columns))


def intersect_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """The distinct rows found in both tables (SQL ``INTERSECT``)."""
    return first.intersect(second.select(*first.columns))
