"""Delivery metrics on order rows.

``delivery_lead_time`` is the delivered date minus the purchase date,
``estimated_delivery_time`` the promised date minus the purchase date, both in
calendar days ignoring the time of day, and ``delay_days`` is lead minus
estimate: positive means late, negative early.  Any null input gives null, so a
null purchase time nulls the delay even when both other dates are set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import as_date, day_diff

PURCHASED = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"
PROMISED = "order_estimated_delivery_date"
METRICS = ["delivery_lead_time", "estimated_delivery_time", "delay_days"]


def add_delivery_metrics(orders: DataFrame, strict: bool = False) -> DataFrame:
    """Turn the delivered and promised times into dates and append the metrics.

    With ``strict`` a malformed date text raises instead of becoming null.
    """
    out = orders.withColumns({
        DELIVERED: as_date(orders, DELIVERED, strict),
        PROMISED: as_date(orders, PROMISED, strict),
    })
    lead = day_diff(F.col(DELIVERED), F.col(PURCHASED))
    estimate = day_diff(F.col(PROMISED), F.col(PURCHASED))
    return out.withColumns({
        "delivery_lead_time": lead,
        "estimated_delivery_time": estimate,
    }).withColumn("delay_days", F.col("delivery_lead_time") - F.col("estimated_delivery_time"))


def delivery_class(delivered: Column, delay: Column) -> Column:
    """'undelivered', 'unknown' (no delay), 'early', 'on_time' or 'late'."""
    return (F.when(delivered.isNull(), "undelivered")
            .when(delay.isNull(), "unknown")
            .when(delay < 0, "early")
            .when(delay == 0, "on_time")
            .otherwise("late"))


def delay_bucket(delivered: Column, delay: Column) -> Column:
    """Like :func:`delivery_class`, with late split into 1-7 and 8+ days."""
    return (F.when(delivered.isNull(), "undelivered")
            .when(delay.isNull(), "unknown")
            .when(delay < 0, "early")
            .when(delay == 0, "on_time")
            .when(delay <= 7, "late_1_7")
            .otherwise("late_8_plus"))
