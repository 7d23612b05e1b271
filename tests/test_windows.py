"""Windows over groups that span many tasks."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlake.operators.windows import rank_within, runs_within


def test_runs_continue_over_buckets(spark):
    pick = random.Random(3)
    data = [(pick.choice(["a", "b", None]), at, pick.choice(["x", "x", "x", None, "y"])) for at in range(400)]
    table = spark.createDataFrame(data, "g string, at int, v string").repartition(5)
    found = {r.at: r.run for r in runs_within(table, "g", ["at"], F.floor(F.col("at") / 7), ["v"]).collect()}
    last = {}
    for group, at, value in data:
        run, previous = last.get(group, (0, object()))
        last[group] = run + (value != previous), value
        assert found[at] == last[group][0]


def test_ranks_equal_those_of_one_window(spark):
    pick = random.Random(4)
    data = [(i, pick.choice(["big"] * 8 + ["small", None]), pick.choice([None, *range(300)])) for i in range(3000)]
    table = spark.createDataFrame(data, "id int, g string, v int")
    plain = table.withColumn("rank", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())))
    assert sorted(map(str, rank_within(table, "g", "v").collect())) == sorted(map(str, plain.collect()))
