"""Operators on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import hours_between
from marketlake.functions.text import canonical_name, single_line, words
from marketlake.operators.cleaning import (clean_table, dedupe_by_key,
                                           drop_empty_rows)
from marketlake.operators.current_state import current_state, merge_upsert
from marketlake.operators.delivery import add_delivery_metrics, delivery_class
from marketlake.operators.sampling import hash_sample
from marketlake.operators.sets import intersect_rows, union_rows
from marketlake.operators.windows import row_number_within
from marketlake.plans import inputs
from marketlake.schemas import ORDERS

T = dt.datetime
ORDER_COLS = ORDERS.fieldNames()


def orders_df(spark, rows):
    return spark.createDataFrame(rows, ORDERS)


# ---------------------------------------------------------------- cleaning


def test_clean_drops_exact_copies_and_empty_rows_only(spark):
    df = spark.createDataFrame(
        [("a", None, 1.0), ("a", None, 1.0), ("a", "", 1.0), ("A", None, 1.0),
         (None, None, None), (None, None, float("nan")), (" a", None, 1.0)],
        "k string, v string, x double")
    got = sorted(clean_table(df).collect(), key=str)
    assert len(got) == 4  # copies collapse; '' and case and spaces count; all-null rows go
    assert Row(k="a", v="", x=1.0) in got
    assert Row(k=" a", v=None, x=1.0) in got


def test_cleaning_twice_equals_cleaning_once(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (None, None), (2, None)], "a int, b string")
    once = clean_table(df)
    assert once.exceptAll(clean_table(once)).count() == 0
    assert clean_table(once).count() == once.count() == 2


def test_drop_empty_rows_keeps_partial_rows(spark):
    df = spark.createDataFrame([(None, None), (None, 1), ("", None)], "a string, b int")
    assert drop_empty_rows(df).count() == 2


def test_dedupe_by_key_picks_smallest_and_handles_a_hot_key(spark):
    rows = [("hot", 5 - i % 5, f"c{i}") for i in range(200)] + [("cold", 2, "z"), ("cold", 1, "y")]
    df = spark.createDataFrame(rows, "k string, rank int, city string")
    got = {r.k: (r.rank, r.city) for r in dedupe_by_key(df, ["k"], ["rank", "city"]).collect()}
    assert got == {"hot": (1, "c104"), "cold": (1, "y")}


# ---------------------------------------------------------------- delivery metrics


def test_delivery_metrics_count_calendar_days(spark):
    rows = [
        ("late", "c", "delivered", T(2018, 1, 1, 23, 59), None, None,
         T(2018, 1, 12, 0, 1), T(2018, 1, 10)),
        ("early", "c", "delivered", T(2018, 1, 1, 0, 0), None, None,
         T(2018, 1, 5, 12, 0), T(2018, 1, 10)),
        ("before", "c", "delivered", T(2018, 1, 5, 0, 0), None, None,
         T(2018, 1, 3, 0, 0), T(2018, 1, 10)),
        ("nopurchase", "c", "delivered", None, None, None, T(2018, 1, 3), T(2018, 1, 10)),
        ("open", "c", "shipped", T(2018, 1, 1), None, None, None, T(2018, 1, 10)),
    ]
    got = {r.order_id: r for r in add_delivery_metrics(orders_df(spark, rows)).collect()}
    assert (got["late"].delivery_lead_time, got["late"].estimated_delivery_time,
            got["late"].delay_days) == (11, 9, 2)
    assert got["late"].order_delivered_customer_date == dt.date(2018, 1, 12)
    assert got["early"].delay_days == -5
    assert got["before"].delivery_lead_time == -2
    assert got["nopurchase"].delay_days is None
    assert got["open"].delivery_lead_time is None and got["open"].estimated_delivery_time == 9
    classes = {r.order_id: r.c for r in add_delivery_metrics(orders_df(spark, rows)).select(
        "order_id", delivery_class(F.col("order_delivered_customer_date"),
                                   F.col("delay_days")).alias("c")).collect()}
    assert classes == {"late": "late", "early": "early", "before": "early",
                       "nopurchase": "unknown", "open": "undelivered"}


def test_malformed_date_text_becomes_null_or_raises_when_strict(spark):
    df = spark.createDataFrame(
        [("o", "2018-01-01 10:00:00", "2018-01-03", "not a date")],
        "order_id string, order_purchase_timestamp string, "
        "order_delivered_customer_date string, order_estimated_delivery_date string")
    df = df.withColumn("order_purchase_timestamp", F.to_timestamp_ntz("order_purchase_timestamp"))
    row = add_delivery_metrics(df).first()
    assert row.delivery_lead_time == 2 and row.estimated_delivery_time is None
    with pytest.raises(Exception):
        add_delivery_metrics(df, strict=True).collect()


# ---------------------------------------------------------------- current state


SNAPSHOTS = [
    ("o1", "c1", "Shipped ", T(2018, 1, 1), T(2018, 1, 1, 5), T(2018, 1, 2), None, T(2018, 1, 20)),
    ("o1", "c1", "delivered", T(2018, 1, 1), T(2018, 1, 1, 5), T(2018, 1, 2), T(2018, 1, 9),
     T(2018, 1, 20)),
    ("o2", "c2", "processing", T(2018, 2, 1), None, None, None, T(2018, 2, 20)),
    ("o2", "c2", "APPROVED", T(2018, 2, 1), T(2018, 2, 2), None, None, T(2018, 2, 20)),
    ("o3", "c3", "created", T(2018, 3, 1), None, None, None, None),
    ("o3", "c3", "created", T(2018, 3, 1), None, None, None, None),
    (None, "c4", "created", T(2018, 3, 1), None, None, None, None),
    (None, None, None, None, None, None, None, None),
]


def test_current_state_picks_the_latest_snapshot(spark):
    got = {r.order_id: r for r in current_state(orders_df(spark, SNAPSHOTS)).collect()}
    assert set(got) == {"o1", "o2", "o3"}
    assert got["o1"].order_status == "delivered"
    assert got["o2"].order_status == "approved"
    assert got["o3"].order_status == "created"


def test_current_state_laws(spark):
    base = orders_df(spark, SNAPSHOTS)
    state = current_state(base)
    shuffled = orders_df(spark, list(reversed(SNAPSHOTS)) + SNAPSHOTS[:3])
    assert current_state(shuffled).exceptAll(state).count() == 0
    assert current_state(state).exceptAll(state).count() == 0
    first, second = orders_df(spark, SNAPSHOTS[:3]), orders_df(spark, SNAPSHOTS[3:])
    merged = merge_upsert(current_state(first), second)
    assert merged.exceptAll(state).count() == 0 and state.exceptAll(merged).count() == 0
    assert merge_upsert(merged, second).exceptAll(merged).count() == 0


# ---------------------------------------------------------------- joins


# ---------------------------------------------------------------- sets and sampling


def test_union_keeps_duplicates_and_intersect_is_distinct(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([("x", 1), ("z", 3)], "v string, k int")
    assert union_rows(a, b).count() == 5
    assert [tuple(r) for r in intersect_rows(a, b).collect()] == [(1, "x")]


def test_hash_sample_is_repeatable_and_depends_on_the_key_only(spark):
    ids = spark.range(20000).select(F.col("id").cast("string").alias("order_id"))
    first = hash_sample(ids, "order_id", 0.1, seed=3)
    again = hash_sample(ids.repartition(7), "order_id", 0.1, seed=3)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    assert 1700 < first.count() < 2300


# ---------------------------------------------------------------- functions


def test_text_folding(spark):
    # Made-up spellings of one city, in both Unicode forms.
    df = spark.createDataFrame([("  São  Paulo ",), ("são paulo",), ("SAO PAULO",)], "c string")
    assert {r.n for r in df.select(canonical_name(F.col("c")).alias("n")).collect()} == {"sao paulo"}
    lines = spark.createDataFrame([("a\r\nb\nc  d ",)], "t string")
    assert lines.select(single_line(F.col("t"))).first()[0] == "a b c d"
    toks = spark.createDataFrame([("Ótimo, produto! 10/10 ótimo",)], "t string")
    assert toks.select(words(F.col("t"))).first()[0] == ["ótimo", "produto", "ótimo"]


def test_row_numbers_within_a_hot_group_match_a_window(spark):
    rows = ([("hot", i % 37, f"o{i:04d}") for i in range(3000)]
            + [("cold", 1, "b"), ("cold", None, "a"), (None, 2, "z"), (None, 1, "y")])
    df = spark.createDataFrame(rows, "person string, ts int, order_id string")
    order = [F.col("ts").asc_nulls_last(), F.col("order_id").asc()]
    got = row_number_within(df, "person", order, bucket=F.floor(F.col("ts") / 5), name="seq")
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("person").orderBy(*order)))
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_hours_between_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        # Daylight saving began in this zone at midnight on 2017-10-15, a local
        # time that does not exist there.
        df = spark.createDataFrame([(T(2017, 10, 14, 12), T(2017, 10, 16, 12)),
                                    (T(2017, 10, 15), T(2017, 10, 15, 2, 30, 0, 500000))],
                                   "a timestamp_ntz, b timestamp_ntz")
        got = [r[0] for r in df.select(hours_between(F.col("b"), F.col("a"))).collect()]
        assert got == [48.0, 2.5 + 0.5 / 3600]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
