"""Versioned tables: publishing, restoring, star tables and silver refreshed from arrivals."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.cleaning import clean_table
from marketlake.plans import star
from marketlake.schemas import SHOP_TABLES
from marketlake.tables import read_table


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def raw_tables(spark, base_dir) -> dict:
    return {stem: read_table(spark, base_dir, name) for name, stem in SHOP_TABLES.items()}


def test_star_joins_keep_every_fact_once(spark, odd_dir, scratch):
    raw = raw_tables(spark, odd_dir)
    categories = read_table(spark, odd_dir, "category_translation")
    for _ in range(2):
        tables = star.publish_star(spark, raw, categories, scratch, "gold_star")
    items, payments = tables["fact_items"], tables["fact_payments"]
    assert items.agg(F.sum("price"), F.sum("freight_value")).first() == clean_table(raw["order_items"]).agg(
        F.sum("price"), F.sum("freight_value")).first()
    assert payments.agg(F.sum("payment_value")).first() == clean_table(raw["payments"]).agg(F.sum("payment_value")).first()
    for fact, name, key in ((items, "dim_orders", "order_id"), (items, "dim_products", "product_id"),
                            (items, "dim_sellers", "seller_id"), (payments, "dim_orders", "order_id"),
                            (items, "dim_customers", "customer_id")):
        known = fact.where(F.col(key).isNotNull())
        assert known.select(key).join(tables[name], key).count() == known.count()
        assert tables[name].count() == tables[name].select(key).distinct().count()
    assert "product_category_name_english" in tables["dim_products"].columns
