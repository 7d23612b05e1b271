"""The derived inputs most reports share.

* cleaned tables: exact repeated rows counted once, empty rows dropped;
* order metrics: cleaned orders with dates and delivery metrics, snapshots kept;
* current orders: one row per order (its current state) with the metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.cleaning import clean_table
from marketlake.operators.current_state import current_state
from marketlake.operators.delivery import add_delivery_metrics
from marketlake.tables import read_table


def cleaned(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return clean_table(read_table(spark, base_dir, name))


def order_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned order rows (snapshots kept) with dates and delivery metrics."""
    return add_delivery_metrics(cleaned(spark, base_dir, "shop_orders"))


def current_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order id, its current state, with dates and delivery metrics."""
    return add_delivery_metrics(current_state(read_table(spark, base_dir, "shop_orders")))


def customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaned(spark, base_dir, "shop_customers")


def items(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaned(spark, base_dir, "shop_order_items")


def payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaned(spark, base_dir, "shop_payments")


def reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaned(spark, base_dir, "shop_reviews")


def products(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaned(spark, base_dir, "shop_products")


def sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaned(spark, base_dir, "shop_sellers")


def customer_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders that have a customer, with the customer's columns."""
    cust = customers(spark, base_dir)
    return current_orders(spark, base_dir).join(cust, "customer_id", "inner")
