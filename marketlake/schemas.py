"""Declared schemas of the raw exports.

Raw CSV files carry no types.  Inferring them reads zip-code prefixes such as
``01037`` as integers and money as doubles, so the pipeline always passes these
schemas when it parses the raw layer.
"""

from __future__ import annotations

from pyspark.sql.types import (DecimalType, DoubleType, IntegerType, StringType,
                               StructField, StructType, TimestampNTZType)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ORDERS = _schema(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("order_status", StringType()),
    ("order_purchase_timestamp", TimestampNTZType()),
    ("order_approved_at", TimestampNTZType()),
    ("order_delivered_carrier_date", TimestampNTZType()),
    ("order_delivered_customer_date", TimestampNTZType()),
    ("order_estimated_delivery_date", TimestampNTZType()),
)

CUSTOMERS = _schema(
    ("customer_id", StringType()),
    ("customer_unique_id", StringType()),
    ("customer_zip_code_prefix", StringType()),
    ("customer_city", StringType()),
    ("customer_state", StringType()),
)

ORDER_ITEMS = _schema(
    ("order_id", StringType()),
    ("order_item_id", IntegerType()),
    ("product_id", StringType()),
    ("seller_id", StringType()),
    ("shipping_limit_date", TimestampNTZType()),
    ("price", MONEY),
    ("freight_value", MONEY),
)

PAYMENTS = _schema(
    ("order_id", StringType()),
    ("payment_sequential", IntegerType()),
    ("payment_type", StringType()),
    ("payment_installments", IntegerType()),
    ("payment_value", MONEY),
)

REVIEWS = _schema(
    ("review_id", StringType()),
    ("order_id", StringType()),
    ("review_score", IntegerType()),
    ("review_comment_title", StringType()),
    ("review_comment_message", StringType()),
    ("review_creation_date", TimestampNTZType()),
    ("review_answer_timestamp", TimestampNTZType()),
)

PRODUCTS = _schema(
    ("product_id", StringType()),
    ("product_category_name", StringType()),
    ("product_name_length", IntegerType()),
    ("product_description_length", IntegerType()),
    ("product_photos_qty", IntegerType()),
    ("product_weight_g", IntegerType()),
    ("product_length_cm", IntegerType()),
    ("product_height_cm", IntegerType()),
    ("product_width_cm", IntegerType()),
)

SELLERS = _schema(
    ("seller_id", StringType()),
    ("seller_zip_code_prefix", StringType()),
    ("seller_city", StringType()),
    ("seller_state", StringType()),
)

GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", StringType()),
    ("geolocation_lat", DoubleType()),
    ("geolocation_lng", DoubleType()),
    ("geolocation_city", StringType()),
    ("geolocation_state", StringType()),
)

CATEGORY_TRANSLATION = _schema(
    ("_id", StringType()),
    ("product_category_name", StringType()),
    ("product_category_name_english", StringType()),
)

# The category documents as read back, without their document id.
CATEGORY_DOCUMENT = _schema(
    ("product_category_name", StringType()),
    ("product_category_name_english", StringType()),
)

MANIFEST = _schema(
    ("csv_relative_url", StringType()),
    ("file_name", StringType()),
)

# Raw table name (the file stem in the raw layer) -> declared schema.
RAW_SCHEMAS: dict[str, StructType] = {
    "orders": ORDERS,
    "customers": CUSTOMERS,
    "order_items": ORDER_ITEMS,
    "payments": PAYMENTS,
    "reviews": REVIEWS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "geolocation": GEOLOCATION,
}

# Lake table name -> raw file stem, for the eight shop exports.
SHOP_TABLES: dict[str, str] = {
    "shop_orders": "orders",
    "shop_customers": "customers",
    "shop_order_items": "order_items",
    "shop_payments": "payments",
    "shop_reviews": "reviews",
    "shop_products": "products",
    "shop_sellers": "sellers",
    "shop_geolocation": "geolocation",
}
