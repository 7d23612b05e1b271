"""Reports on orders alone: delivery performance, status, age and extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import age_days, year_month
from marketlake.operators.current_state import current_state, normalize_status
from marketlake.operators.windows import row_number_within
from marketlake.operators.delivery import delivery_class as classify
from marketlake.plans import inputs
from marketlake.operators.sampling import hash_sample
from marketlake.plans.sql_common import CURRENT_ORDERS, CURRENT_STATE, ORDER_METRICS, with_ctes
from marketlake.tables import read_table

DEFAULT_AS_OF = dt.date(2018, 10, 17)


def order_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest known state of every order (one row per non-null order id)."""
    return current_state(read_table(spark, base_dir, "shop_orders"))


ORDER_CURRENT_STATE_SQL = with_ctes(CURRENT_STATE) + "SELECT * FROM current_state"


def order_delivery_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned order rows with delivery dates and lead, promise and delay in days."""
    return inputs.order_metrics(spark, base_dir)


ORDER_DELIVERY_METRICS_SQL = with_ctes(ORDER_METRICS) + "SELECT * FROM order_metrics"


def late_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows delivered later than promised (positive delay)."""
    return inputs.order_metrics(spark, base_dir).where(F.col("delay_days") > 0)


LATE_ORDERS_SQL = with_ctes(ORDER_METRICS) + "SELECT * FROM order_metrics WHERE delay_days > 0"

NARROW_COLUMNS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                  "delivery_lead_time", "estimated_delivery_time", "delay_days"]


def order_extract_narrow(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order metrics rows, narrowed to ids, status, purchase time and metrics."""
    return inputs.order_metrics(spark, base_dir).select(*NARROW_COLUMNS)


ORDER_EXTRACT_NARROW_SQL = with_ctes(ORDER_METRICS) + \
    f"SELECT {', '.join(NARROW_COLUMNS)} FROM order_metrics"


def orders_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Any ``n`` order metrics rows, for a quick look (a limit is the feature)."""
    return inputs.order_metrics(spark, base_dir).limit(n)


def delivery_summary_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per current status: orders, delivered orders, mean lead and delay, late orders."""
    orders = inputs.current_orders(spark, base_dir)
    return orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("order_delivered_customer_date").alias("delivered_orders"),
        F.avg("delivery_lead_time").alias("avg_lead_days"),
        F.avg("delay_days").alias("avg_delay_days"),
        F.count_if(F.col("delay_days") > 0).alias("late_orders"),
    )


DELIVERY_SUMMARY_BY_STATUS_SQL = with_ctes(CURRENT_ORDERS) + """
SELECT order_status, count(*) AS orders,
       count(order_delivered_customer_date) AS delivered_orders,
       avg(delivery_lead_time) AS avg_lead_days, avg(delay_days) AS avg_delay_days,
       count(*) FILTER (WHERE delay_days > 0) AS late_orders
FROM current_orders GROUP BY order_status"""


def orders_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and delivered orders per calendar year and month of purchase."""
    orders = inputs.current_orders(spark, base_dir)
    ts = F.col("order_purchase_timestamp")
    return (orders.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count("order_delivered_customer_date").alias("delivered_orders")))


ORDERS_PER_MONTH_SQL = with_ctes(CURRENT_ORDERS) + """
SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
       count(*) AS orders, count(order_delivered_customer_date) AS delivered_orders
FROM current_orders GROUP BY 1, 2"""


def status_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per purchase month ('YYYY-MM') and current status."""
    orders = inputs.current_orders(spark, base_dir)
    return (orders.groupBy(year_month(F.col("order_purchase_timestamp")).alias("year_month"),
                           "order_status")
            .agg(F.count(F.lit(1)).alias("orders")))


STATUS_BY_MONTH_SQL = with_ctes(CURRENT_ORDERS) + """
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month, order_status,
       count(*) AS orders
FROM current_orders GROUP BY 1, 2"""


def delivery_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current order labelled early, on_time, late, undelivered or unknown."""
    orders = inputs.current_orders(spark, base_dir)
    return orders.select(
        "order_id",
        classify(F.col("order_delivered_customer_date"), F.col("delay_days"))
        .alias("delivery_class"))


DELIVERY_CLASS_SQL = with_ctes(CURRENT_ORDERS) + """
SELECT order_id,
       CASE WHEN order_delivered_customer_date IS NULL THEN 'undelivered'
            WHEN delay_days IS NULL THEN 'unknown'
            WHEN delay_days < 0 THEN 'early'
            WHEN delay_days = 0 THEN 'on_time'
            ELSE 'late' END AS delivery_class
FROM current_orders"""

CLOSED_STATUSES = ["canceled", "unavailable"]


def undelivered_order_age(spark: SparkSession, base_dir: str,
                          as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Age in days on ``as_of`` of every open order (undelivered, not closed)."""
    orders = inputs.current_orders(spark, base_dir)
    open_orders = orders.where(
        F.col("order_delivered_customer_date").isNull()
        & ~F.coalesce(F.col("order_status"), F.lit("")).isin(CLOSED_STATUSES))
    return open_orders.select(
        "order_id", "order_status",
        age_days(F.lit(as_of), F.col("order_purchase_timestamp")).alias("age_days"))


UNDELIVERED_ORDER_AGE_SQL = with_ctes(CURRENT_ORDERS) + """
SELECT order_id, order_status,
       CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), DATE '2018-10-17') AS INTEGER)
         AS age_days
FROM current_orders
WHERE order_delivered_customer_date IS NULL
  AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')"""


def orders_without_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders whose id matches no payment (an anti join).

    The payment side is reduced to its distinct order ids first, combined on
    the map side, so an order with a very large share of all payments reaches
    the join as one row.
    """
    orders = inputs.current_orders(spark, base_dir)
    paid = read_table(spark, base_dir, "shop_payments").select("order_id").distinct()
    return (orders.join(paid, "order_id", "left_anti")
            .select("order_id", "order_status", "order_purchase_timestamp"))


ORDERS_WITHOUT_PAYMENT_SQL = with_ctes(CURRENT_ORDERS) + """
SELECT order_id, order_status, order_purchase_timestamp FROM current_orders o
WHERE NOT EXISTS (SELECT 1 FROM shop_payments p WHERE p.order_id = o.order_id)"""


def most_delayed_orders(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` current orders with the largest delay (ties by order id)."""
    orders = inputs.current_orders(spark, base_dir).where(F.col("delay_days").isNotNull())
    order = [F.col("delay_days").desc(), F.col("order_id").asc()]
    # orderBy + limit plans as a per-partition top-k merged once: no full sort.
    top = orders.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        "order_id", "delay_days", "order_purchase_timestamp", "order_delivered_customer_date")


MOST_DELAYED_ORDERS_SQL = with_ctes(CURRENT_ORDERS) + """
SELECT CAST(row_number() OVER (ORDER BY delay_days DESC, order_id) AS INTEGER) AS position,
       order_id, delay_days, order_purchase_timestamp, order_delivered_customer_date
FROM current_orders WHERE delay_days IS NOT NULL
ORDER BY delay_days DESC, order_id LIMIT 20"""


def orders_as_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cleaned order row as a JSON document; null columns are left out."""
    orders = inputs.cleaned(spark, base_dir, "shop_orders")
    return orders.select(
        "order_id",
        F.to_json(F.struct(*orders.columns),
                  {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}).alias("document"))


def order_sample(spark: SparkSession, base_dir: str, fraction: float = 0.1,
                 seed: int = 42) -> DataFrame:
    """A repeatable sample of the distinct order ids.

    Each id is kept when a hash of (seed, id) falls below ``fraction``, so the
    choice depends on the id and seed alone, never on partitioning or on other
    rows.
    """
    ids = read_table(spark, base_dir, "shop_orders").select("order_id") \
        .where(F.col("order_id").isNotNull()).distinct()
    return hash_sample(ids, "order_id", fraction, seed)


# Oldest snapshot first: the reverse of the current-state precedence, a missing
# time first.
SNAPSHOT_ORDER = ["order_delivered_customer_date", "order_delivered_carrier_date",
                  "order_approved_at", "order_status", "customer_id",
                  "order_purchase_timestamp", "order_estimated_delivery_date"]


def order_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How orders move between statuses across their snapshots.

    Each order's distinct snapshots (status trimmed and lower-cased) are put
    oldest first by the current-state rule and numbered; each snapshot is
    paired with the next by an equi-join on (order, number), so no order's
    snapshots are ever held in one task.  Output: per (from_status,
    to_status) with a change of status, the orders that made that move.
    """
    rows = normalize_status(inputs.cleaned(spark, base_dir, "shop_orders")) \
        .where(F.col("order_id").isNotNull()).distinct()
    # Snapshots without a delivery come first: their bucket is a day before any delivery.
    first_day = F.coalesce(F.to_date("order_delivered_customer_date"),
                           F.to_date(F.lit("1900-01-01")))
    oldest_first = [F.col(c).asc_nulls_first() for c in SNAPSHOT_ORDER]
    numbered = row_number_within(rows, "order_id", oldest_first, bucket=first_day, name="seq")
    earlier = numbered.select("order_id", "seq", F.col("order_status").alias("from_status"))
    later = numbered.select("order_id", (F.col("seq") - 1).alias("seq"),
                            F.col("order_status").alias("to_status"))
    moves = (earlier.join(later, ["order_id", "seq"])
             .where(~F.col("from_status").eqNullSafe(F.col("to_status"))))
    return moves.groupBy("from_status", "to_status").agg(
        F.count_distinct("order_id").alias("orders"))


ORDER_STATUS_TRANSITIONS_SQL = """
WITH s AS (
  SELECT DISTINCT order_id, customer_id, lower(trim(order_status)) AS order_status,
         order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
         order_delivered_customer_date, order_estimated_delivery_date
  FROM shop_orders WHERE order_id IS NOT NULL),
n AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
           order_delivered_customer_date ASC NULLS FIRST,
           order_delivered_carrier_date ASC NULLS FIRST, order_approved_at ASC NULLS FIRST,
           order_status ASC NULLS FIRST, customer_id ASC NULLS FIRST,
           order_purchase_timestamp ASC NULLS FIRST,
           order_estimated_delivery_date ASC NULLS FIRST) AS seq
  FROM s)
SELECT a.order_status AS from_status, b.order_status AS to_status,
       count(DISTINCT a.order_id) AS orders
FROM n a JOIN n b ON a.order_id = b.order_id AND b.seq = a.seq + 1
WHERE a.order_status IS DISTINCT FROM b.order_status
GROUP BY 1, 2"""


STAGES = ("awaiting_approval", "awaiting_handover", "in_transit")


def open_orders_by_day(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Orders waiting in each stage at the end of every day, and those of them past their promise.

    Canceled and unavailable orders, and delivered ones without a delivery time, are left out,
    since nobody knows when they stopped waiting.  An order adds one entry and one exit to each
    stage it waits in; running totals over the days give the counts, so the work does not grow
    with the time that orders wait.
    """
    orders = inputs.current_orders(spark, base_dir).where(
        F.col("order_purchase_timestamp").isNotNull()
        & ~F.coalesce(F.col("order_status").isin("canceled", "unavailable"), F.lit(False))
        & ~F.coalesce((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNull(), F.lit(False)))
    never, last = F.lit(dt.date(9999, 1, 1)), F.lit(as_of)
    bought, approved, handed_over, delivered, promised = (
        F.coalesce(F.to_date(c), never) for c in (
            "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
            "order_delivered_customer_date", "order_estimated_delivery_date"))
    spans = [(bought, F.least(approved, handed_over, delivered)),
             (F.greatest(bought, approved), F.least(handed_over, delivered)), (F.greatest(bought, handed_over), delivered)]
    moves = []
    for stage, (start, end) in zip(STAGES, spans):
        late = F.greatest(start, F.date_add(promised, 1))
        for column, first in (("orders", start), ("overdue", late)):
            counts = [F.lit(int(column == c)) for c in ("orders", "overdue")]
            for day, sign in ((first, 1), (end, -1)):
                moves.append(F.when(first < end, F.struct(day.alias("day"), F.lit(stage).alias("stage"),
                                                          (counts[0] * sign).alias("orders"), (counts[1] * sign).alias("overdue"))))
    changes = (orders.select(F.inline(F.filter(F.array(*moves), lambda m: m.isNotNull()))).where(F.col("day") <= last)
               .groupBy("day", "stage").agg(F.sum("orders").alias("orders"), F.sum("overdue").alias("overdue")))
    days = (orders.agg(F.min(bought).alias("first")).where(F.col("first") <= last)
            .select(F.explode(F.sequence("first", last)).alias("day"))
            .select("day", F.explode(F.array(*map(F.lit, STAGES))).alias("stage")))
    so_far = Window.partitionBy("stage").orderBy("day")
    return days.join(changes, ["day", "stage"], "left").select(
        "day", "stage", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("orders", "overdue")))


OPEN_ORDERS_BY_DAY_SQL = with_ctes(CURRENT_ORDERS) + """,
waiting AS (
  SELECT *, CAST(order_purchase_timestamp AS DATE) AS bought FROM current_orders
  WHERE order_purchase_timestamp IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
    AND NOT (coalesce(order_status, '') = 'delivered' AND order_delivered_customer_date IS NULL)),
days AS (SELECT CAST(unnest(generate_series(min(bought), DATE '2018-10-17', INTERVAL 1 DAY)) AS DATE) AS day FROM waiting),
stages AS (SELECT unnest(['awaiting_approval', 'awaiting_handover', 'in_transit']) AS stage),
placed AS (
  SELECT d.day, w.order_estimated_delivery_date < d.day AS late,
         CASE WHEN w.order_delivered_customer_date <= d.day THEN 'delivered'
              WHEN CAST(w.order_delivered_carrier_date AS DATE) <= d.day THEN 'in_transit'
              WHEN CAST(w.order_approved_at AS DATE) <= d.day THEN 'awaiting_handover'
              ELSE 'awaiting_approval' END AS stage
  FROM days d JOIN waiting w ON w.bought <= d.day)
SELECT d.day, s.stage, count(p.day) AS orders, count(p.day) FILTER (WHERE p.late) AS overdue
FROM days d CROSS JOIN stages s LEFT JOIN placed p ON p.day = d.day AND p.stage = s.stage GROUP BY 1, 2"""
