"""Reports on payments: takings, instalments, shares and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans import inputs
from marketlake.plans.sql_common import CLEAN_ITEMS, CLEAN_PAYMENTS, CURRENT_ORDERS, with_ctes


def takings_per_payment_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments, paying orders and total value per payment type (payment grain)."""
    return inputs.payments(spark, base_dir).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("total_value"))


TAKINGS_PER_PAYMENT_TYPE_SQL = with_ctes(CLEAN_PAYMENTS) + """
SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
       CAST(sum(payment_value) AS DECIMAL(22,2)) AS total_value
FROM clean_payments GROUP BY 1"""


def installment_profile(spark: SparkSession, base_dir: str,
                        payment_type: str = "credit_card") -> DataFrame:
    """Card payments, total and mean value per number of instalments."""
    cards = inputs.payments(spark, base_dir).where(F.col("payment_type") == payment_type)
    return (cards.groupBy("payment_installments")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("payment_value").alias("total_value"))
            .withColumn("avg_value",
                        F.col("total_value").cast("double") / F.col("payments")))


INSTALLMENT_PROFILE_SQL = with_ctes(CLEAN_PAYMENTS) + """
SELECT payment_installments, count(*) AS payments,
       CAST(sum(payment_value) AS DECIMAL(22,2)) AS total_value,
       CAST(sum(payment_value) AS DOUBLE) / count(*) AS avg_value
FROM clean_payments WHERE payment_type = 'credit_card' GROUP BY 1"""


def payment_share_of_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payment beside its order's paid total and its share of it.

    The order total is an aggregate joined back rather than a window over the
    order: the aggregate combines on the map side and the join splits a hot
    order id across tasks, where a window would hold it in one.
    """
    pays = inputs.payments(spark, base_dir)
    totals = pays.groupBy("order_id").agg(F.sum("payment_value").alias("order_paid"))
    share = F.when(F.col("order_paid") == 0, None).otherwise(
        F.col("payment_value").cast("double") / F.col("order_paid").cast("double"))
    return (pays.join(totals, "order_id")
            .select("order_id", "payment_sequential", "payment_value", "order_paid",
                    share.alias("share")))


PAYMENT_SHARE_OF_ORDER_SQL = with_ctes(CLEAN_PAYMENTS) + """
SELECT order_id, payment_sequential, payment_value,
       CAST(sum(payment_value) OVER (PARTITION BY order_id) AS DECIMAL(22,2)) AS order_paid,
       CASE WHEN sum(payment_value) OVER (PARTITION BY order_id) = 0 THEN NULL
            ELSE CAST(payment_value AS DOUBLE)
                 / CAST(sum(payment_value) OVER (PARTITION BY order_id) AS DOUBLE) END AS share
FROM clean_payments"""


def payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per current order: item total, paid total, their difference and an outcome."""
    orders = inputs.current_orders(spark, base_dir).select("order_id")
    item_total = inputs.items(spark, base_dir).groupBy("order_id").agg(
        F.sum(F.coalesce(F.col("price"), F.lit(0)) + F.col("freight_value")).alias("item_total"))
    paid_total = inputs.payments(spark, base_dir).groupBy("order_id").agg(
        F.sum("payment_value").alias("paid_total"))
    rows = orders.join(item_total, "order_id", "left").join(paid_total, "order_id", "left")
    diff = F.col("paid_total") - F.col("item_total")
    outcome = (F.when(F.col("item_total").isNull(), "no_items")
               .when(F.col("paid_total").isNull(), "no_payment")
               .when(diff == 0, "match").otherwise("mismatch"))
    return rows.select("order_id", "item_total", "paid_total", diff.alias("difference"),
                       outcome.alias("outcome"))


PAYMENT_RECONCILIATION_SQL = with_ctes(CURRENT_ORDERS, CLEAN_ITEMS, CLEAN_PAYMENTS) + """,
it AS (SELECT order_id, CAST(sum(coalesce(price, 0) + freight_value) AS DECIMAL(23,2)) AS t
       FROM clean_items GROUP BY 1),
pt AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(22,2)) AS t
       FROM clean_payments GROUP BY 1)
SELECT o.order_id, it.t AS item_total, pt.t AS paid_total,
       CAST(pt.t - it.t AS DECIMAL(24,2)) AS difference,
       CASE WHEN it.t IS NULL THEN 'no_items' WHEN pt.t IS NULL THEN 'no_payment'
            WHEN pt.t - it.t = 0 THEN 'match' ELSE 'mismatch' END AS outcome
FROM current_orders o LEFT JOIN it ON it.order_id = o.order_id
LEFT JOIN pt ON pt.order_id = o.order_id"""
