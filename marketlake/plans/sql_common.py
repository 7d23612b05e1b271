"""Shared building blocks of the SQL statements kept beside each report.

Each report module states, as plain SQL over the raw tables, what its job
returns; the test suite runs that SQL in DuckDB and compares.  These common
table expressions spell out the shared inputs once.
"""

# Orders cleaned: distinct rows, minus the row null in every column.
CLEAN_ORDERS = """
clean_orders AS (
  SELECT DISTINCT * FROM shop_orders
  WHERE NOT (order_id IS NULL AND customer_id IS NULL AND order_status IS NULL
             AND order_purchase_timestamp IS NULL AND order_approved_at IS NULL
             AND order_delivered_carrier_date IS NULL
             AND order_delivered_customer_date IS NULL
             AND order_estimated_delivery_date IS NULL)
)"""

# Cleaned orders with dates and delivery metrics (calendar days).
ORDER_METRICS = CLEAN_ORDERS + """,
order_metrics AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
         order_delivered_carrier_date,
         CAST(order_delivered_customer_date AS DATE) AS order_delivered_customer_date,
         CAST(order_estimated_delivery_date AS DATE) AS order_estimated_delivery_date,
         CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                        CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_lead_time,
         CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                        CAST(order_estimated_delivery_date AS DATE)) AS INTEGER) AS estimated_delivery_time,
         CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                        CAST(order_delivered_customer_date AS DATE))
              - date_diff('day', CAST(order_purchase_timestamp AS DATE),
                          CAST(order_estimated_delivery_date AS DATE)) AS INTEGER) AS delay_days
  FROM clean_orders
)"""

# One row per order id: the snapshot that wins by the current-state rule.
CURRENT_STATE = """
current_state AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
         order_delivered_carrier_date, order_delivered_customer_date,
         order_estimated_delivery_date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY order_delivered_customer_date DESC NULLS LAST,
               order_delivered_carrier_date DESC NULLS LAST,
               order_approved_at DESC NULLS LAST,
               order_status DESC NULLS LAST,
               customer_id DESC NULLS LAST,
               order_purchase_timestamp DESC NULLS LAST,
               order_estimated_delivery_date DESC NULLS LAST) AS rn
    FROM (SELECT order_id, customer_id, lower(trim(order_status)) AS order_status,
                 order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                 order_delivered_customer_date, order_estimated_delivery_date
          FROM shop_orders WHERE order_id IS NOT NULL) s
  ) r WHERE rn = 1
)"""

# Current orders with dates and delivery metrics.
CURRENT_ORDERS = CURRENT_STATE + """,
current_orders AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
         order_delivered_carrier_date,
         CAST(order_delivered_customer_date AS DATE) AS order_delivered_customer_date,
         CAST(order_estimated_delivery_date AS DATE) AS order_estimated_delivery_date,
         CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                        CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_lead_time,
         CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                        CAST(order_estimated_delivery_date AS DATE)) AS INTEGER) AS estimated_delivery_time,
         CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                        CAST(order_delivered_customer_date AS DATE))
              - date_diff('day', CAST(order_purchase_timestamp AS DATE),
                          CAST(order_estimated_delivery_date AS DATE)) AS INTEGER) AS delay_days
  FROM current_state
)"""

# Distinct rows of the other tables (their all-null rows cannot occur where
# a column is never null; customers, items, payments and sellers have one).
CLEAN_CUSTOMERS = """
clean_customers AS (SELECT DISTINCT * FROM shop_customers)"""
CLEAN_ITEMS = """
clean_items AS (SELECT DISTINCT * FROM shop_order_items)"""
CLEAN_PAYMENTS = """
clean_payments AS (SELECT DISTINCT * FROM shop_payments)"""
CLEAN_REVIEWS = """
clean_reviews AS (SELECT DISTINCT * FROM shop_reviews)"""
CLEAN_PRODUCTS = """
clean_products AS (SELECT DISTINCT * FROM shop_products)"""
CLEAN_SELLERS = """
clean_sellers AS (SELECT DISTINCT * FROM shop_sellers)"""


def with_ctes(*ctes: str) -> str:
    """A ``WITH`` clause joining the given common table expressions."""
    return "WITH " + ",".join(ctes) + "\n"

# The silver rows: cleaned orders with their metrics, left-joined in turn to
# customers (only the customer's key kept), payments, items, products, sellers
# and the category lookup as loaded (not cleaned, document id dropped).
SILVER = ",".join([ORDER_METRICS, CLEAN_CUSTOMERS, CLEAN_PAYMENTS, CLEAN_ITEMS, CLEAN_PRODUCTS,
                   CLEAN_SELLERS]) + """,
silver AS (
  SELECT pr.product_category_name, o.order_id, o.order_status, o.order_purchase_timestamp,
         o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
         o.order_estimated_delivery_date, o.delivery_lead_time, o.estimated_delivery_time,
         o.delay_days, c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix,
         c.customer_city, c.customer_state, p.payment_sequential, p.payment_type,
         p.payment_installments, p.payment_value, i.order_item_id, i.product_id, i.seller_id,
         i.shipping_limit_date, i.price, i.freight_value, pr.product_name_length,
         pr.product_description_length, pr.product_photos_qty, pr.product_weight_g,
         pr.product_length_cm, pr.product_height_cm, pr.product_width_cm,
         s.seller_zip_code_prefix, s.seller_city, s.seller_state,
         t.product_category_name_english
  FROM order_metrics o
  LEFT JOIN clean_customers c ON o.customer_id = c.customer_id
  LEFT JOIN clean_payments p ON o.order_id = p.order_id
  LEFT JOIN clean_items i ON o.order_id = i.order_id
  LEFT JOIN clean_products pr ON i.product_id = pr.product_id
  LEFT JOIN clean_sellers s ON i.seller_id = s.seller_id
  LEFT JOIN category_translation t ON pr.product_category_name = t.product_category_name
)"""
