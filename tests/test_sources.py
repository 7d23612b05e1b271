"""Sources and sinks: written to a new scratch folder, read back and compared."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake.operators.partition_sink import hand_over
from marketlake.plans import quality
from marketlake.plans.quality import orphan_keys, profile_columns
from marketlake.sources import  lake
from marketlake.tables import read_table

# Made-up review texts with the awkward parts real exports carry.
AWKWARD_TEXTS = ['linha um\nlinha dois', 'com "aspas" e, vírgula', '  espaços  ', 'crlf\r\nfim',
                 'emoji 😀 e acentuação', '', None]


def test_hand_over_passes_every_row_in_bounded_batches(spark, scratch):
    seen = f"{scratch}/seen"
    os.makedirs(seen)

    def store(batch, partition_id, batch_no):
        batch.to_parquet(f"{seen}/{partition_id}-{batch_no}.parquet")

    df = spark.range(2500).repartition(3)
    stored = hand_over(df, store, batch_rows=400)
    assert spark.read.parquet(seen).count() == 2500  # handed over inside the call
    stored.count()
    receipts = stored.collect()
    assert sum(r.rows for r in receipts) == 2500 and max(r.rows for r in receipts) <= 400
    assert spark.read.parquet(seen).count() == 2500


def test_save_modes_sequence(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    outcomes = lake.write_sequence(df, f"{scratch}/t")
    assert outcomes == [("overwrite", "written"), ("append", "written"), ("error", "refused"),
                        ("ignore", "written")]
    assert spark.read.parquet(f"{scratch}/t").count() == 4


def test_month_partitions_replace_only_months_written(spark, scratch):
    path = f"{scratch}/by_month"
    rows = spark.createDataFrame(
        [("a", dt.datetime(2018, 1, 5)), ("b", dt.datetime(2018, 2, 5)), ("c", None)],
        "id string, order_purchase_timestamp timestamp_ntz")
    lake.write_by_purchase_month(rows, path)
    lake.write_by_purchase_month(rows.where("id = 'b'").withColumn("id", F.lit("b2")), path)
    back = lake.read_by_purchase_month(spark, path, rows.schema)
    got = {(r.id, r.purchase_month) for r in back.collect()}
    assert got == {("a", "2018-01"), ("b2", "2018-02"), ("c", None)}
    pruned = back.where(F.col("purchase_month") == "2018-01")
    assert "PartitionFilters" in pruned._jdf.queryExecution().executedPlan().toString()


def test_profile_and_orphans_match_brute_force(spark, odd_dir):
    orders = read_table(spark, odd_dir, "shop_orders")
    rows = orders.collect()
    profile = {r.column_name: r for r in profile_columns(orders, "o").collect()}
    for i, name in enumerate(orders.columns):
        values = [r[i] for r in rows]
        assert profile[name].rows == len(values)
        assert profile[name].nulls == sum(v is None for v in values)
        assert profile[name].distinct_values == len({v for v in values if v is not None})
    items = read_table(spark, odd_dir, "shop_order_items")
    parents = {r.order_id for r in orders.select("order_id").collect()}
    child = [r.order_id for r in items.select("order_id").collect() if r.order_id is not None]
    got = orphan_keys(items, "order_id", orders, "order_id", "x").first()
    assert got.child_rows == len(child)
    assert got.orphan_rows == sum(k not in parents for k in child)
    assert got.orphan_keys == len({k for k in child if k not in parents})


def test_quarantine_splits_rows_into_two_tables(spark, scratch, odd_dir):
    orders = read_table(spark, odd_dir, "shop_orders")
    both = quality.invalid_orders_quarantine(spark, orders, f"{scratch}/validated")
    clean = quality.read_clean(spark, f"{scratch}/validated")
    held = quality.read_quarantine(spark, f"{scratch}/validated")
    assert "reason" not in clean.columns and held.where("reason IS NULL").count() == 0
    assert clean.count() + held.count() == both.count() == quality.validate_orders(orders).count()
    assert held.count() > 0
