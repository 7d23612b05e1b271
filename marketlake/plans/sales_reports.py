"""Reports on items sold: revenue, categories, sellers, baskets and routes.

Items are counted once per exact row.  Per-order measures are reduced to one
row per order *before* meeting the orders, so no join fans out and every
aggregate combines on the map side; the one seller that holds a large share of
all items is therefore no hotter than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import year_month
from marketlake.functions.geo import haversine_km
from marketlake.operators.windows import rank_within
from marketlake.plans import inputs
from marketlake.plans.geo_reports import zip_centroid_frame
from marketlake.plans.sql_common import (CLEAN_CUSTOMERS, CLEAN_ITEMS, CLEAN_PRODUCTS,
                                         CLEAN_REVIEWS, CLEAN_SELLERS, CURRENT_ORDERS, with_ctes)
from marketlake.tables import read_table


def _takings():
    """Price plus freight of an item, a missing price counting as zero."""
    return F.coalesce(F.col("price"), F.lit(0)) + F.col("freight_value")


def price_range_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cheapest and dearest priced item per category as stored (null: unknown)."""
    items = inputs.items(spark, base_dir).where(F.col("price").isNotNull())
    cats = inputs.products(spark, base_dir).select("product_id", "product_category_name")
    return (items.join(cats, "product_id", "left").groupBy("product_category_name")
            .agg(F.count(F.lit(1)).alias("items"), F.min("price").alias("min_price"),
                 F.max("price").alias("max_price")))


PRICE_RANGE_PER_CATEGORY_SQL = with_ctes(CLEAN_ITEMS, CLEAN_PRODUCTS) + """
SELECT p.product_category_name, count(*) AS items, min(i.price) AS min_price,
       max(i.price) AS max_price
FROM clean_items i LEFT JOIN clean_products p ON i.product_id = p.product_id
WHERE i.price IS NOT NULL GROUP BY p.product_category_name"""


def _items_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.items(spark, base_dir).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(_takings()).alias("takings"))


def daily_orders_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, items and item takings (price + freight) per purchase day."""
    orders = inputs.current_orders(spark, base_dir).select("order_id", "order_purchase_timestamp")
    rows = orders.join(_items_per_order(spark, base_dir), "order_id", "left")
    return rows.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.sum("takings"), F.lit(0)).cast("decimal(23,2)").alias("revenue"))


DAILY_ORDERS_REVENUE_SQL = with_ctes(CURRENT_ORDERS, CLEAN_ITEMS) + """
SELECT CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
       count(DISTINCT o.order_id) AS orders, count(i.order_id) AS items,
       CAST(coalesce(sum(coalesce(i.price, 0) + i.freight_value), 0) AS DECIMAL(23,2)) AS revenue
FROM current_orders o LEFT JOIN clean_items i ON i.order_id = o.order_id
GROUP BY 1"""


def daily_revenue_deviation(spark: SparkSession, base_dir: str, days: int = 28) -> DataFrame:
    """How far each day's takings stray from the ``days`` calendar days before it.

    Every calendar day from the first to the last purchase has a row.  Each day adds its
    revenue to the days that look back on it, so no window gathers the series in one task.
    """
    daily = (daily_orders_revenue(spark, base_dir).where(F.col("purchase_date").isNotNull())
             .select("purchase_date", "revenue"))
    span = daily.agg(F.min("purchase_date").alias("first"), F.max("purchase_date").alias("last"))
    calendar = (span.where(F.col("first").isNotNull())
                .select(F.explode(F.sequence("first", "last")).alias("purchase_date")))
    series = calendar.join(daily, "purchase_date", "left").select(
        "purchase_date", F.coalesce("revenue", F.lit(0)).cast("decimal(23,2)").alias("revenue"))
    revenue = F.col("revenue").cast("double")
    before = (series.select("purchase_date", "revenue",
                            F.explode(F.sequence(F.lit(1), F.lit(days))).alias("later"))
              .groupBy(F.date_add("purchase_date", F.col("later")).alias("purchase_date"))
              .agg(F.count(F.lit(1)).alias("n"), F.avg(revenue).alias("expected"),
                   F.stddev_pop(revenue).alias("spread"),
                   (F.min("revenue") < F.max("revenue")).alias("varies"))
              .where(F.col("n") == days))
    return series.join(before, "purchase_date", "left").select(
        "purchase_date", "revenue", "expected",
        F.when(F.col("varies"), (revenue - F.col("expected")) / F.col("spread")).alias("score"))


DAILY_REVENUE_DEVIATION_SQL = f"""
WITH daily AS (SELECT * FROM ({DAILY_ORDERS_REVENUE_SQL}) d WHERE purchase_date IS NOT NULL),
calendar AS (
  SELECT CAST(unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY)) AS DATE)
           AS purchase_date FROM daily),
series AS (
  SELECT c.purchase_date, CAST(coalesce(d.revenue, 0) AS DECIMAL(23,2)) AS revenue
  FROM calendar c LEFT JOIN daily d ON c.purchase_date = d.purchase_date),
past AS (
  SELECT *, count(*) OVER w AS n, avg(CAST(revenue AS DOUBLE)) OVER w AS mean,
         stddev_pop(CAST(revenue AS DOUBLE)) OVER w AS spread,
         min(revenue) OVER w AS low, max(revenue) OVER w AS high
  FROM series WINDOW w AS (ORDER BY purchase_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT purchase_date, revenue, CASE WHEN n = 28 THEN mean END AS expected,
       CASE WHEN n = 28 AND low < high THEN (revenue - mean) / spread END AS score
FROM past"""


def late_delivery_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late orders per purchase month and cause: a late hand-over by the seller or a slow carrier.

    The seller is the cause when the carrier got the order after the latest shipping limit
    of its items.  Without a hand-over time or items the cause is unknown.
    """
    limits = read_table(spark, base_dir, "shop_order_items").groupBy("order_id").agg(
        F.max("shipping_limit_date").alias("ship_by"))
    late = inputs.current_orders(spark, base_dir).where(F.col("delay_days") > 0)
    handed = F.col("order_delivered_carrier_date")
    cause = (F.when(handed.isNull() | F.col("ship_by").isNull(), "unknown")
             .when(handed > F.col("ship_by"), "seller").otherwise("carrier"))
    return (late.join(limits, "order_id", "left")
            .groupBy(year_month(F.col("order_purchase_timestamp")).alias("purchase_month"),
                     cause.alias("cause"))
            .agg(F.count(F.lit(1)).alias("orders"), F.avg("delay_days").alias("avg_delay_days")))


LATE_DELIVERY_CAUSES_SQL = with_ctes(CURRENT_ORDERS) + """
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month,
       CASE WHEN o.order_delivered_carrier_date IS NULL OR i.ship_by IS NULL THEN 'unknown'
            WHEN o.order_delivered_carrier_date > i.ship_by THEN 'seller'
            ELSE 'carrier' END AS cause,
       count(*) AS orders, avg(o.delay_days) AS avg_delay_days
FROM current_orders o
LEFT JOIN (SELECT order_id, max(shipping_limit_date) AS ship_by FROM shop_order_items GROUP BY 1) i
  ON o.order_id = i.order_id
WHERE o.delay_days > 0 GROUP BY 1, 2"""


def monthly_revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items, revenue and freight per purchase month and product category."""
    orders = inputs.current_orders(spark, base_dir).select(
        "order_id", year_month(F.col("order_purchase_timestamp")).alias("year_month"))
    cats = inputs.products(spark, base_dir).select("product_id", "product_category_name")
    rows = (inputs.items(spark, base_dir).join(orders, "order_id")
            .join(cats, "product_id", "left"))
    return rows.groupBy("year_month", "product_category_name").agg(
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        F.sum("freight_value").alias("freight"))


MONTHLY_REVENUE_BY_CATEGORY_SQL = with_ctes(CURRENT_ORDERS, CLEAN_ITEMS, CLEAN_PRODUCTS) + """
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS year_month, p.product_category_name,
       count(*) AS items, CAST(coalesce(sum(i.price), 0) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(i.freight_value) AS DECIMAL(22,2)) AS freight
FROM clean_items i JOIN current_orders o ON i.order_id = o.order_id
LEFT JOIN clean_products p ON i.product_id = p.product_id
GROUP BY 1, 2"""


def seller_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items, orders, revenue, mean delay and mean review score per seller."""
    items = inputs.items(spark, base_dir)
    volume = items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(22,2)").alias("revenue"))
    pairs = items.select("seller_id", "order_id").distinct()
    delays = (inputs.current_orders(spark, base_dir).select("order_id", "delay_days")
              .where(F.col("delay_days").isNotNull()))
    delay = pairs.join(delays, "order_id").groupBy("seller_id").agg(
        F.avg("delay_days").alias("avg_delay_days"))
    scores = (inputs.reviews(spark, base_dir).where(F.col("review_score").isNotNull())
              .select("order_id", "review_score"))
    score = pairs.join(scores, "order_id").groupBy("seller_id").agg(
        F.avg("review_score").alias("avg_review_score"))
    return (volume.join(delay, "seller_id", "left").join(score, "seller_id", "left")
            .select("seller_id", "items", "orders", "revenue", "avg_delay_days",
                    "avg_review_score"))


SELLER_SCORECARD_SQL = with_ctes(CURRENT_ORDERS, CLEAN_ITEMS, CLEAN_REVIEWS) + """,
pairs AS (SELECT DISTINCT seller_id, order_id FROM clean_items),
vol AS (SELECT seller_id, count(*) AS items, count(DISTINCT order_id) AS orders,
               CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS revenue
        FROM clean_items GROUP BY 1),
dl AS (SELECT p.seller_id, avg(o.delay_days) AS avg_delay_days
       FROM pairs p JOIN current_orders o ON p.order_id = o.order_id
       WHERE o.delay_days IS NOT NULL GROUP BY 1),
sc AS (SELECT p.seller_id, avg(r.review_score) AS avg_review_score
       FROM pairs p JOIN clean_reviews r ON p.order_id = r.order_id
       WHERE r.review_score IS NOT NULL GROUP BY 1)
SELECT v.seller_id, v.items, v.orders, v.revenue, dl.avg_delay_days, sc.avg_review_score
FROM vol v LEFT JOIN dl USING (seller_id) LEFT JOIN sc USING (seller_id)"""


def freight_share_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price and freight totals of priced items, and the freight share, per customer state."""
    states = inputs.customer_orders(spark, base_dir).select("order_id", "customer_state")
    items = inputs.items(spark, base_dir).where(F.col("price").isNotNull())
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("p"),
        F.sum("freight_value").alias("f"))
    totals = per_order.join(states, "order_id").groupBy("customer_state").agg(
        F.sum("n").cast("bigint").alias("items"),
        F.sum("p").cast("decimal(22,2)").alias("price_total"),
        F.sum("f").cast("decimal(22,2)").alias("freight_total"))
    whole = F.col("price_total") + F.col("freight_total")
    return totals.withColumn(
        "freight_share",
        F.when(whole == 0, None).otherwise(
            F.col("freight_total").cast("double") / whole.cast("double")))


FREIGHT_SHARE_BY_STATE_SQL = with_ctes(CURRENT_ORDERS, CLEAN_CUSTOMERS, CLEAN_ITEMS) + """
SELECT c.customer_state, count(*) AS items,
       CAST(sum(i.price) AS DECIMAL(22,2)) AS price_total,
       CAST(sum(i.freight_value) AS DECIMAL(22,2)) AS freight_total,
       CASE WHEN sum(i.price) + sum(i.freight_value) = 0 THEN NULL
            ELSE CAST(sum(i.freight_value) AS DOUBLE)
                 / CAST(sum(i.price) + sum(i.freight_value) AS DOUBLE) END AS freight_share
FROM clean_items i JOIN current_orders o ON i.order_id = o.order_id
JOIN clean_customers c ON o.customer_id = c.customer_id
WHERE i.price IS NOT NULL GROUP BY c.customer_state"""


def basket_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders by number of items, with the mean number of distinct products."""
    per_order = inputs.items(spark, base_dir).groupBy("order_id").agg(
        F.count(F.lit(1)).cast("int").alias("items"),
        F.count_distinct("product_id").alias("products"))
    orders = inputs.current_orders(spark, base_dir).select("order_id")
    return (per_order.join(orders, "order_id").groupBy("items")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg("products").alias("distinct_products")))


BASKET_SIZE_DISTRIBUTION_SQL = with_ctes(CURRENT_ORDERS, CLEAN_ITEMS) + """,
per_order AS (SELECT order_id, CAST(count(*) AS INTEGER) AS items,
                     count(DISTINCT product_id) AS products
              FROM clean_items GROUP BY 1)
SELECT items, count(*) AS orders, avg(products) AS distinct_products
FROM per_order p JOIN current_orders o ON p.order_id = o.order_id GROUP BY items"""


def category_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders containing both categories, for every pair bought together.

    Orders are first reduced to their sorted set of categories and identical
    baskets are counted together; pairs are then listed once per distinct
    basket (bounded by the category list), not once per order.
    """
    cats = (inputs.products(spark, base_dir).select("product_id", "product_category_name")
            .where(F.col("product_category_name").isNotNull()))
    baskets = (inputs.items(spark, base_dir).select("order_id", "product_id")
               .join(cats, "product_id")
               .groupBy("order_id").agg(
                   F.array_sort(F.collect_set("product_category_name")).alias("cats"))
               .where(F.size("cats") >= 2)
               .groupBy("cats").agg(F.count(F.lit(1)).alias("weight")))
    pairs = baskets.select(
        "weight",
        F.explode(F.flatten(F.transform(
            F.sequence(F.lit(0), F.size("cats") - 2),
            lambda i: F.transform(
                F.slice("cats", i + 2, F.size("cats")),
                lambda b: F.struct(F.element_at("cats", i + 1).alias("a"), b.alias("b"))))))
        .alias("pair"))
    return (pairs.groupBy(F.col("pair.a").alias("category_a"), F.col("pair.b").alias("category_b"))
            .agg(F.sum("weight").alias("orders")))


CATEGORY_PAIR_COUNTS_SQL = with_ctes(CLEAN_ITEMS, CLEAN_PRODUCTS) + """,
oc AS (SELECT DISTINCT i.order_id, p.product_category_name AS cat
       FROM clean_items i JOIN clean_products p ON i.product_id = p.product_id
       WHERE p.product_category_name IS NOT NULL)
SELECT a.cat AS category_a, b.cat AS category_b, count(*) AS orders
FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.cat < b.cat
GROUP BY 1, 2"""


def seller_revenue_rank_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sellers ranked by item revenue within each category (ties share a rank)."""
    cats = (inputs.products(spark, base_dir).select("product_id", "product_category_name")
            .where(F.col("product_category_name").isNotNull()))
    revenue = (inputs.items(spark, base_dir).where(F.col("price").isNotNull())
               .join(cats, "product_id")
               .groupBy("product_category_name", "seller_id")
               .agg(F.sum("price").alias("revenue")))
    return rank_within(revenue, "product_category_name", "revenue")


SELLER_REVENUE_RANK_BY_CATEGORY_SQL = with_ctes(CLEAN_ITEMS, CLEAN_PRODUCTS) + """,
rev AS (SELECT p.product_category_name, i.seller_id,
               CAST(sum(i.price) AS DECIMAL(22,2)) AS revenue
        FROM clean_items i JOIN clean_products p ON i.product_id = p.product_id
        WHERE i.price IS NOT NULL AND p.product_category_name IS NOT NULL GROUP BY 1, 2)
SELECT product_category_name, seller_id, revenue,
       CAST(rank() OVER (PARTITION BY product_category_name ORDER BY revenue DESC) AS INTEGER)
         AS rank
FROM rev"""


def top_categories_by_revenue(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` categories with the highest item revenue, with their English name."""
    cats = (inputs.products(spark, base_dir).select("product_id", "product_category_name")
            .where(F.col("product_category_name").isNotNull()))
    revenue = (inputs.items(spark, base_dir).where(F.col("price").isNotNull())
               .join(cats, "product_id").groupBy("product_category_name")
               .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue")))
    order = [F.col("revenue").desc(), F.col("product_category_name").asc()]
    top = revenue.orderBy(*order).limit(k)
    names = (read_table(spark, base_dir, "category_translation")
             .groupBy("product_category_name")
             .agg(F.min("product_category_name_english").alias("english_name")))
    return (top.join(names, "product_category_name", "left")
            .select(F.row_number().over(Window.orderBy(*order)).alias("position"),
                    "product_category_name", "english_name", "items", "revenue"))


TOP_CATEGORIES_BY_REVENUE_SQL = with_ctes(CLEAN_ITEMS, CLEAN_PRODUCTS) + """,
rev AS (SELECT p.product_category_name, count(*) AS items,
               CAST(sum(i.price) AS DECIMAL(22,2)) AS revenue
        FROM clean_items i JOIN clean_products p ON i.product_id = p.product_id
        WHERE i.price IS NOT NULL AND p.product_category_name IS NOT NULL GROUP BY 1),
names AS (SELECT product_category_name, min(product_category_name_english) AS english_name
          FROM category_translation GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, r.product_category_name) AS INTEGER)
         AS position,
       r.product_category_name, n.english_name, r.items, r.revenue
FROM rev r LEFT JOIN names n ON r.product_category_name = n.product_category_name
ORDER BY revenue DESC, r.product_category_name LIMIT 10"""


def _item_routes(spark: SparkSession, base_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Items with their current order, customer and seller (all matched).

    ``extra`` names further item columns to carry along.
    """
    orders = inputs.customer_orders(spark, base_dir).select(
        "order_id", "delay_days", "customer_state", "customer_zip_code_prefix")
    sellers = inputs.sellers(spark, base_dir).select(
        "seller_id", "seller_state", "seller_zip_code_prefix")
    return (inputs.items(spark, base_dir).select("order_id", "seller_id", *(extra or []))
            .join(orders, "order_id").join(sellers, "seller_id"))


def route_late_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders and late share per route from seller state to customer state."""
    rows = (_item_routes(spark, base_dir).where(F.col("delay_days").isNotNull())
            .select("seller_state", "customer_state", "order_id",
                    (F.col("delay_days") > 0).alias("late"))
            .distinct())
    late = F.count_if("late")
    return rows.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"), late.alias("late_orders"),
        (late / F.count(F.lit(1))).alias("late_share"))


ROUTE_LATE_SHARE_SQL = with_ctes(CURRENT_ORDERS, CLEAN_CUSTOMERS, CLEAN_ITEMS, CLEAN_SELLERS) + """,
r AS (SELECT DISTINCT s.seller_state, c.customer_state, o.order_id, o.delay_days > 0 AS late
      FROM clean_items i JOIN current_orders o ON i.order_id = o.order_id
      JOIN clean_customers c ON o.customer_id = c.customer_id
      JOIN clean_sellers s ON i.seller_id = s.seller_id
      WHERE o.delay_days IS NOT NULL)
SELECT seller_state, customer_state, count(*) AS orders,
       count(*) FILTER (WHERE late) AS late_orders,
       (count(*) FILTER (WHERE late)) / count(*) AS late_share
FROM r GROUP BY 1, 2"""


def seller_customer_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items and mean great-circle distance (km) per seller state and customer state."""
    centroids = (zip_centroid_frame(read_table(spark, base_dir, "shop_geolocation"))
                 .select("geolocation_zip_code_prefix", "lat", "lng"))
    seller_at = centroids.select(F.col("geolocation_zip_code_prefix").alias("seller_zip_code_prefix"),
                                 F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    customer_at = centroids.select(
        F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"),
        F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    rows = (_item_routes(spark, base_dir)
            .join(seller_at, "seller_zip_code_prefix").join(customer_at, "customer_zip_code_prefix"))
    dist = haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
    return rows.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"), F.avg(dist).alias("avg_distance_km"))


SELLER_CUSTOMER_DISTANCE_SQL = with_ctes(CURRENT_ORDERS, CLEAN_CUSTOMERS, CLEAN_ITEMS,
                                         CLEAN_SELLERS) + """,
centroids AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat,
         avg(geolocation_lng) AS lng
  FROM (SELECT DISTINCT * FROM shop_geolocation) g
  WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34
  GROUP BY 1),
routes AS (
  SELECT s.seller_state, c.customer_state, radians(sc.lat) AS p1, radians(cc.lat) AS p2,
         radians(cc.lat) - radians(sc.lat) AS dp, radians(cc.lng) - radians(sc.lng) AS dl
  FROM clean_items i JOIN current_orders o ON i.order_id = o.order_id
  JOIN clean_customers c ON o.customer_id = c.customer_id
  JOIN clean_sellers s ON i.seller_id = s.seller_id
  JOIN centroids sc ON s.seller_zip_code_prefix = sc.zip
  JOIN centroids cc ON c.customer_zip_code_prefix = cc.zip)
SELECT seller_state, customer_state, count(*) AS items,
       avg(2 * 6371.0 * asin(least(1.0, sqrt(sin(dp / 2) ^ 2
                                             + cos(p1) * cos(p2) * sin(dl / 2) ^ 2))))
         AS avg_distance_km
FROM routes GROUP BY 1, 2"""


def seller_late_share_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per seller and purchase month: delivered orders with a delay, late ones, late share.

    An order counts once for each seller with an item in it.  Items are first
    reduced to distinct (seller, order) pairs, so a seller's many items in one
    order never inflate its count, and the hot seller's pairs aggregate on the
    map side like any other key's.
    """
    pairs = inputs.items(spark, base_dir).select("seller_id", "order_id").distinct()
    orders = (inputs.current_orders(spark, base_dir).where(F.col("delay_days").isNotNull())
              .select("order_id", "delay_days",
                      year_month(F.col("order_purchase_timestamp")).alias("year_month")))
    late = F.count_if(F.col("delay_days") > 0)
    return (pairs.join(orders, "order_id").groupBy("seller_id", "year_month")
            .agg(F.count(F.lit(1)).alias("delivered_orders"), late.alias("late_orders"),
                 (late / F.count(F.lit(1))).alias("late_share")))


SELLER_LATE_SHARE_BY_MONTH_SQL = with_ctes(CURRENT_ORDERS, CLEAN_ITEMS) + """,
pairs AS (SELECT DISTINCT seller_id, order_id FROM clean_items)
SELECT p.seller_id, strftime(o.order_purchase_timestamp, '%Y-%m') AS year_month,
       count(*) AS delivered_orders, count(*) FILTER (WHERE o.delay_days > 0) AS late_orders,
       CAST(count(*) FILTER (WHERE o.delay_days > 0) AS DOUBLE) / count(*) AS late_share
FROM pairs p JOIN current_orders o ON p.order_id = o.order_id
WHERE o.delay_days IS NOT NULL GROUP BY 1, 2"""


def freight_per_kg_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Freight paid per kilogram shipped, per seller state and customer state.

    Items of current orders with a customer, a known seller and a product of
    known positive weight count; the freight total is exact, the weight is in
    kilograms.
    """
    weights = (inputs.products(spark, base_dir).where(F.col("product_weight_g") > 0)
               .select("product_id", "product_weight_g"))
    rows = (_item_routes(spark, base_dir, extra=["product_id", "freight_value"])
            .join(weights, "product_id"))
    kg = F.sum("product_weight_g").cast("double") / F.lit(1000.0)
    out = rows.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("freight_value").cast("decimal(22,2)").alias("freight_total"),
        kg.alias("weight_kg"))
    return out.withColumn("freight_per_kg",
                          F.col("freight_total").cast("double") / F.col("weight_kg"))


FREIGHT_PER_KG_BY_ROUTE_SQL = with_ctes(CURRENT_ORDERS, CLEAN_CUSTOMERS, CLEAN_ITEMS,
                                        CLEAN_PRODUCTS, CLEAN_SELLERS) + """,
r AS (
  SELECT s.seller_state, c.customer_state, i.freight_value, p.product_weight_g
  FROM clean_items i JOIN current_orders o ON i.order_id = o.order_id
  JOIN clean_customers c ON o.customer_id = c.customer_id
  JOIN clean_sellers s ON i.seller_id = s.seller_id
  JOIN clean_products p ON i.product_id = p.product_id
  WHERE p.product_weight_g > 0)
SELECT seller_state, customer_state, count(*) AS items,
       CAST(sum(freight_value) AS DECIMAL(22,2)) AS freight_total,
       CAST(sum(product_weight_g) AS DOUBLE) / 1000.0 AS weight_kg,
       CAST(sum(freight_value) AS DOUBLE) / (CAST(sum(product_weight_g) AS DOUBLE) / 1000.0)
         AS freight_per_kg
FROM r GROUP BY 1, 2"""
