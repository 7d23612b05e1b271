"""Gold as fact and dimension tables.

The wide silver table repeats each payment once per item, so sums over it are too high. Here
items and payments stay one row each, and everything they refer to lies in a dimension with
one row per key. Keys that only a fact knows get a dimension row too, so joining a fact to
its dimensions neither drops nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.cleaning import clean_table, dedupe_by_key
from marketlake.operators.current_state import current_state
from marketlake.operators.delivery import PURCHASED, add_delivery_metrics
from marketlake.operators.joins import join_on
from marketlake.plans.gold import COMPRESSION, DATABASE, create_database, switch_table
from marketlake.plans.sql_common import CLEAN_ITEMS, CURRENT_STATE, with_ctes
from marketlake.schemas import SHOP_TABLES
from marketlake.session import new_work_dir
from marketlake.sources import versions
from marketlake.tables import read_table

FOLDER = "Star"


def dimension(source: DataFrame, key: str, facts: list[DataFrame]) -> DataFrame:
    """One row per non-null key of ``source`` or of any fact; other columns null where unknown."""
    rows = dedupe_by_key(source.where(F.col(key).isNotNull()), [key], [c for c in source.columns if c != key])
    for fact in facts:
        rows = rows.join(fact.select(key).where(F.col(key).isNotNull()).distinct(), key, "full")
    return rows


def fact_tables(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Every cleaned item and payment row, with the customer and purchase date of its order.

    ``raw`` holds the raw tables by file stem. Orders count in their current state; both
    columns are null for an unknown order.
    """
    of_order = current_state(raw["orders"]).select("order_id", "customer_id", F.to_date(PURCHASED).alias("purchase_date"))
    items = clean_table(raw["order_items"]).join(of_order, "order_id", "left")
    return {
        "fact_items": items.select("order_id", "order_item_id", "product_id", "seller_id", "customer_id",
                                   "purchase_date", "shipping_limit_date", "price", "freight_value"),
        "fact_payments": clean_table(raw["payments"]).join(of_order, "order_id", "left"),
    }


def dimension_tables(raw: Mapping[str, DataFrame], categories: DataFrame,
                     facts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Orders with their delivery metrics, customers, products with English names, and sellers."""
    items, payments = facts["fact_items"], facts["fact_payments"]
    orders = add_delivery_metrics(current_state(raw["orders"]))
    english = (categories.groupBy("product_category_name")
               .agg(F.min("product_category_name_english").alias("product_category_name_english")))
    return {
        "dim_orders": dimension(orders, "order_id", [items, payments]),
        "dim_customers": dimension(raw["customers"], "customer_id", [items, payments]),
        "dim_products": dimension(join_on(raw["products"], english, "product_category_name"), "product_id", [items]),
        "dim_sellers": dimension(raw["sellers"], "seller_id", [items]),
    }


def publish_star(spark: SparkSession, raw: Mapping[str, DataFrame], categories: DataFrame, gold_root: str,
                 database: str = DATABASE) -> dict[str, DataFrame]:
    """Publish the six tables in ``database``, replacing earlier ones; returns them as stored.

    All six are written into a new version folder before the first of them is switched, so a
    run that fails while writing changes nothing. The dimensions take their keys from the
    facts as written.
    """
    create_database(spark, database, f"{gold_root.rstrip('/')}/_catalog/{database}.db")
    _, folder = versions.new_version(spark, f"{gold_root.rstrip('/')}/{FOLDER}")

    def stored(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        for name, rows in tables.items():
            rows.write.option("compression", COMPRESSION).parquet(f"{folder}/{name}")
        return {name: spark.read.parquet(f"{folder}/{name}") for name in tables}

    facts = stored(fact_tables(raw))
    dimensions = stored(dimension_tables(raw, categories, facts))
    return {name: switch_table(spark, f"{database}.{name}", f"{folder}/{name}") for name in [*facts, *dimensions]}


def gold_star_schema(spark: SparkSession, base_dir: str, gold_root: str | None = None) -> DataFrame:
    """Publish the lake's tables as facts and dimensions; returns the published item facts."""
    raw = {stem: read_table(spark, base_dir, name) for name, stem in SHOP_TABLES.items()}
    published = publish_star(spark, raw, read_table(spark, base_dir, "category_translation"),
                             gold_root or new_work_dir(spark, "gold"))
    return published["fact_items"]


GOLD_STAR_SCHEMA_SQL = with_ctes(CURRENT_STATE, CLEAN_ITEMS) + """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, o.customer_id,
       CAST(o.order_purchase_timestamp AS DATE) AS purchase_date, i.shipping_limit_date, i.price,
       i.freight_value
FROM clean_items i LEFT JOIN current_state o ON i.order_id = o.order_id"""
