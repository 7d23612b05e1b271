"""Numbering rows within groups when one group may hold a large share of all rows.

``row_number().over(Window.partitionBy(g).orderBy(..))`` sorts each group in
one task, so a group holding a third of all rows is sorted by one task.  Here
each group is cut further by a coarse bucket that follows the order (the day
of a timestamp the order starts with): rows are numbered within (group,
bucket), and the rows of the group's earlier buckets are added as an offset.
The offsets come from one small aggregate, a row per (group, bucket), so no
task ever holds more than one bucket of one group.  Nothing depends on how
the rows happen to be partitioned, so the numbers are the same on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def row_number_within(df: DataFrame, group: str, order: list[Column], bucket: Column,
                      name: str = "row_number") -> DataFrame:
    """``df`` with ``name``: 1, 2, ... within each ``group`` value, in ``order``.

    ``order`` must make the order total (end it with a unique column), and
    ``bucket`` must follow it: a row in a smaller bucket comes earlier in the
    order, and null buckets come last.  Null groups are numbered as one group.
    """
    rows = df.withColumn(BUCKET, bucket)
    local = rows.withColumn(
        "_local", F.row_number().over(Window.partitionBy(group, BUCKET).orderBy(*order)))
    before = (Window.partitionBy(group).orderBy(F.col(BUCKET).asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (rows.groupBy(group, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .drop("_n"))
    same = local[group].eqNullSafe(offsets[group]) & local[BUCKET].eqNullSafe(offsets[BUCKET])
    return local.join(offsets, same).select(
        *[local[c] for c in df.columns],
        (local["_local"] + offsets["_offset"]).cast("int").alias(name))


def runs_within(df: DataFrame, group: str, order: list[str], bucket: Column, values: list[str],
                name: str = "run") -> DataFrame:
    """``df`` with ``name``: 1, 2, ... for each run of rows with equal ``values`` in a group.

    Rows are taken by the ``order`` columns, nulls first, with ``bucket`` following it as in
    :func:`row_number_within`; null values are equal.  Each bucket is looked at by itself and
    hands one row on to the group's others: its first and last values and how often they
    change in between.
    """
    inside = Window.partitionBy(group, BUCKET).orderBy(*order)
    by_bucket = Window.partitionBy(group).orderBy(BUCKET)

    def changes(previous: Column, current: Column, window) -> Column:
        """1 where the values differ from the previous ones; 0 at the start."""
        return F.when(F.row_number().over(window) == 1, 0).otherwise((~previous.eqNullSafe(current)).cast("int"))

    rows = df.withColumn(BUCKET, bucket).withColumn("_values", F.struct(*values))
    local = (rows.withColumn("_changed", changes(F.lag("_values").over(inside), F.col("_values"), inside))
             .withColumn("_local", F.sum("_changed").over(inside)))
    rank = F.struct(*order)
    steps = local.groupBy(group, BUCKET).agg(F.min_by("_values", rank).alias("_first"),
                                             F.max_by("_values", rank).alias("_last"), F.sum("_changed").alias("_inner"))
    steps = steps.withColumn("_outer", changes(F.lag("_last").over(by_bucket), F.col("_first"), by_bucket))
    offsets = steps.select(F.col(group).alias("_group"), F.col(BUCKET).alias("_at"),
                           (1 + F.sum(F.col("_outer") + F.col("_inner")).over(by_bucket) - F.col("_inner")).alias("_offset"))
    same = F.col(group).eqNullSafe(F.col("_group")) & F.col(BUCKET).eqNullSafe(F.col("_at"))
    return local.join(offsets, same).select(*df.columns, (F.col("_local") + F.col("_offset")).cast("int").alias(name))


def rank_within(df: DataFrame, group: str, by: str, ranges: int = 64, name: str = "rank") -> DataFrame:
    """``df`` with ``name``: each row's rank in its group by falling ``by``, as SQL's ``rank()``.

    A group is cut into value ranges of similar size, and rows are ranked within a range. The
    numbers of rows in higher ranges, at most ``ranges`` for each group, are then added.
    Equal values always share a range.  Null values come last.
    """
    cuts = df.groupBy(F.col(group).alias("_group")).agg(
        F.percentile_approx(by, [i / ranges for i in range(1, ranges)]).alias("_cuts"))
    lower = F.size(F.filter("_cuts", lambda cut: cut < F.col(by)))
    rows = (df.join(cuts, F.col(group).eqNullSafe(F.col("_group")))
            .withColumn(BUCKET, F.when(F.col(by).isNotNull(), lower).otherwise(-1)).drop("_cuts", "_group"))
    within = Window.partitionBy(group, BUCKET).orderBy(F.col(by).desc_nulls_last())
    higher = Window.partitionBy("_group").orderBy(F.col("_at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(F.col(group).alias("_group"), F.col(BUCKET).alias("_at")).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(higher), F.lit(0))))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col(BUCKET) == F.col("_at"))
    return (rows.withColumn("_local", F.rank().over(within)).join(offsets, same)
            .select(*df.columns, (F.col("_local") + F.col("_offset")).cast("int").alias(name)))
