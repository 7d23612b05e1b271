"""Reports on orders by customer: states, people, cohorts and recency.

A *person* is a ``customer_unique_id``; each order has its own customer record
(``customer_id``), so people are found by joining current orders to the
cleaned customer table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.text import canonical_name
from marketlake.operators.joins import join_customers
from marketlake.operators.windows import row_number_within, runs_within
from marketlake.plans import inputs
from marketlake.plans.sql_common import (CLEAN_CUSTOMERS, CLEAN_PAYMENTS, CURRENT_ORDERS,
                                         ORDER_METRICS, with_ctes)
from marketlake.tables import read_table

DEFAULT_AS_OF = dt.date(2018, 10, 17)
PERSON = "customer_unique_id"

# Current orders joined to their customers; unmatched orders left out.
_CUSTOMER_ORDERS = with_ctes(CURRENT_ORDERS, CLEAN_CUSTOMERS, """
customer_orders AS (
  SELECT o.*, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city,
         c.customer_state
  FROM current_orders o JOIN clean_customers c ON o.customer_id = c.customer_id
)""")


def orders_per_customer_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders per customer state; orders without a customer fall in null."""
    orders = inputs.current_orders(spark, base_dir)
    states = inputs.customers(spark, base_dir).select("customer_id", "customer_state")
    return (orders.join(states, "customer_id", "left")
            .groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders")))


ORDERS_PER_CUSTOMER_STATE_SQL = with_ctes(CURRENT_ORDERS, CLEAN_CUSTOMERS) + """
SELECT c.customer_state, count(*) AS orders
FROM current_orders o LEFT JOIN clean_customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_state"""


def mean_lead_time_per_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean lead time and delay per customer state, over delivered orders."""
    rows = inputs.customer_orders(spark, base_dir).where(F.col("delivery_lead_time").isNotNull())
    return rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("delivery_lead_time").alias("avg_lead_days"),
        F.avg("delay_days").alias("avg_delay_days"))


MEAN_LEAD_TIME_PER_STATE_SQL = _CUSTOMER_ORDERS + """
SELECT customer_state, count(*) AS orders, avg(delivery_lead_time) AS avg_lead_days,
       avg(delay_days) AS avg_delay_days
FROM customer_orders WHERE delivery_lead_time IS NOT NULL GROUP BY customer_state"""


def state_delivery_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late share and mean lead time per customer state, over orders with a delay."""
    rows = inputs.customer_orders(spark, base_dir).where(F.col("delay_days").isNotNull())
    late = F.count_if(F.col("delay_days") > 0)
    return rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        late.alias("late_orders"),
        (late / F.count(F.lit(1))).alias("late_share"),
        F.avg("delivery_lead_time").alias("avg_lead_days"))


STATE_DELIVERY_PERFORMANCE_SQL = _CUSTOMER_ORDERS + """
SELECT customer_state, count(*) AS delivered_orders,
       count(*) FILTER (WHERE delay_days > 0) AS late_orders,
       (count(*) FILTER (WHERE delay_days > 0)) / count(*) AS late_share,
       avg(delivery_lead_time) AS avg_lead_days
FROM customer_orders WHERE delay_days IS NOT NULL GROUP BY customer_state"""


def repeat_customer_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """People with an order, those with two or more, and their ratio."""
    per_person = inputs.customer_orders(spark, base_dir).groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("n"))
    repeat = F.count_if(F.col("n") >= 2)
    return per_person.agg(
        F.count(F.lit(1)).alias("customers"),
        repeat.alias("repeat_customers"),
        (repeat / F.count(F.lit(1))).alias("repeat_rate"))


REPEAT_CUSTOMER_RATE_SQL = _CUSTOMER_ORDERS + """
SELECT count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       (count(*) FILTER (WHERE n >= 2)) / count(*) AS repeat_rate
FROM (SELECT customer_unique_id, count(*) AS n FROM customer_orders GROUP BY 1) t"""


def _month_index(col):
    return F.year(col) * 12 + F.month(col)


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """People of each first-purchase month buying again, per later month offset."""
    rows = (inputs.customer_orders(spark, base_dir)
            .where(F.col("order_purchase_timestamp").isNotNull())
            .select(PERSON, _month_index(F.col("order_purchase_timestamp")).alias("m")))
    first = rows.groupBy(PERSON).agg(F.min("m").alias("c"))
    active = rows.distinct().join(first, PERSON)
    sizes = first.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (active.groupBy("c", (F.col("m") - F.col("c")).cast("int").alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("customers")))
    cohort = F.format_string("%04d-%02d", ((F.col("c") - 1) / 12).cast("int"),
                             ((F.col("c") - 1) % 12 + 1).cast("int"))
    return (counts.join(sizes, "c")
            .select(cohort.alias("cohort"), "month_offset", "customers", "cohort_size"))


COHORT_RETENTION_SQL = _CUSTOMER_ORDERS + """,
months AS (
  SELECT DISTINCT customer_unique_id,
         year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp) AS m
  FROM customer_orders WHERE order_purchase_timestamp IS NOT NULL
),
firsts AS (SELECT customer_unique_id, min(m) AS c FROM months GROUP BY 1),
sizes AS (SELECT c, count(*) AS cohort_size FROM firsts GROUP BY c)
SELECT printf('%04d-%02d', (f.c - 1) // 12, (f.c - 1) % 12 + 1) AS cohort,
       CAST(m.m - f.c AS INTEGER) AS month_offset, count(*) AS customers,
       any_value(s.cohort_size) AS cohort_size
FROM months m JOIN firsts f USING (customer_unique_id) JOIN sizes s ON s.c = f.c
GROUP BY f.c, m.m - f.c"""


def customer_rfm_measures(spark: SparkSession, base_dir: str,
                          as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency (days since the last purchase), frequency and money paid, per person."""
    paid = (inputs.payments(spark, base_dir).groupBy("order_id")
            .agg(F.sum("payment_value").alias("paid")))
    rows = inputs.customer_orders(spark, base_dir).join(paid, "order_id", "left")
    return rows.groupBy(PERSON).agg(
        F.datediff(F.lit(as_of), F.max(F.to_date("order_purchase_timestamp"))).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(22,2)").alias("monetary"))


CUSTOMER_RFM_MEASURES_SQL = _CUSTOMER_ORDERS + "," + CLEAN_PAYMENTS + """,
paid AS (SELECT order_id, sum(payment_value) AS paid FROM clean_payments GROUP BY 1)
SELECT customer_unique_id,
       CAST(date_diff('day', max(CAST(order_purchase_timestamp AS DATE)), DATE '2018-10-17')
            AS INTEGER) AS recency_days,
       count(*) AS frequency,
       CAST(coalesce(sum(paid), 0) AS DECIMAL(22,2)) AS monetary
FROM customer_orders LEFT JOIN paid USING (order_id) GROUP BY customer_unique_id"""


def customers_active_both_years(spark: SparkSession, base_dir: str,
                                first_year: int = 2017, second_year: int = 2018) -> DataFrame:
    """People with a current order purchased in each of two years (a set intersection)."""
    rows = inputs.customer_orders(spark, base_dir)
    year = F.year("order_purchase_timestamp")
    first = rows.where(year == first_year).select(PERSON)
    second = rows.where(year == second_year).select(PERSON)
    return first.intersect(second)


CUSTOMERS_ACTIVE_BOTH_YEARS_SQL = _CUSTOMER_ORDERS + """
SELECT customer_unique_id FROM customer_orders WHERE year(order_purchase_timestamp) = 2017
INTERSECT
SELECT customer_unique_id FROM customer_orders WHERE year(order_purchase_timestamp) = 2018"""


def customer_order_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person's orders numbered 1, 2, ... by purchase time, ties by order id.

    Numbered per person and purchase day, with the orders of earlier days
    added, rather than in one window per person, so a person with a very
    large share of all orders is spread over many tasks.
    """
    rows = inputs.customer_orders(spark, base_dir).select(
        PERSON, "order_id", "order_purchase_timestamp")
    order = [F.col("order_purchase_timestamp").asc_nulls_last(), F.col("order_id").asc()]
    return row_number_within(rows, PERSON, order,
                             bucket=F.to_date("order_purchase_timestamp"), name="order_seq")


CUSTOMER_ORDER_SEQUENCE_SQL = _CUSTOMER_ORDERS + """
SELECT customer_unique_id, order_id, order_purchase_timestamp,
       CAST(row_number() OVER (PARTITION BY customer_unique_id
                               ORDER BY order_purchase_timestamp ASC NULLS LAST, order_id)
            AS INTEGER) AS order_seq
FROM customer_orders"""


ADDRESS = ["customer_zip_code_prefix", "city", "customer_state"]


def customer_address_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person's addresses in turn, with the time from which and until which each was valid.

    Successive orders with the same address form one period; case, accents and spacing of the
    city do not count.  A return to an earlier address opens a new period.
    """
    people = inputs.customers(spark, base_dir).withColumn("city", canonical_name(F.col("customer_city")))
    bought = "order_purchase_timestamp"
    orders = (inputs.current_orders(spark, base_dir).where(F.col(bought).isNotNull())
              .select("order_id", "customer_id", bought)
              .join(people.select("customer_id", PERSON, *ADDRESS), "customer_id"))
    periods = (runs_within(orders, PERSON, [bought, "order_id"], F.to_date(bought), ADDRESS, "period")
               .groupBy(PERSON, "period", *ADDRESS)
               .agg(F.min(bought).alias("valid_from"), F.count(F.lit(1)).alias("orders")))
    following = periods.select(F.col(PERSON).alias("_person"), (F.col("period") - 1).alias("_before"),
                               F.col("valid_from").alias("valid_to"))
    same = F.col(PERSON).eqNullSafe(F.col("_person")) & (F.col("period") == F.col("_before"))
    return periods.join(following, same, "left").select(PERSON, "period", *ADDRESS, "valid_from", "valid_to", "orders")


CUSTOMER_ADDRESS_HISTORY_SQL = _CUSTOMER_ORDERS + """,
addresses AS (
  SELECT customer_unique_id, order_id, order_purchase_timestamp AS bought, customer_zip_code_prefix,
         trim(regexp_replace(lower(strip_accents(customer_city)), '\\s+', ' ', 'g')) AS city, customer_state
  FROM customer_orders WHERE order_purchase_timestamp IS NOT NULL),
moves AS (
  SELECT *, CASE WHEN row_number() OVER w > 1
                  AND lag(customer_zip_code_prefix) OVER w IS NOT DISTINCT FROM customer_zip_code_prefix
                  AND lag(city) OVER w IS NOT DISTINCT FROM city
                  AND lag(customer_state) OVER w IS NOT DISTINCT FROM customer_state
                 THEN 0 ELSE 1 END AS moved
  FROM addresses WINDOW w AS (PARTITION BY customer_unique_id ORDER BY bought, order_id)),
numbered AS (
  SELECT *, CAST(sum(moved) OVER (PARTITION BY customer_unique_id ORDER BY bought, order_id) AS INTEGER) AS period
  FROM moves)
SELECT customer_unique_id, period, customer_zip_code_prefix, city, customer_state, min(bought) AS valid_from,
       lead(min(bought)) OVER (PARTITION BY customer_unique_id ORDER BY period) AS valid_to, count(*) AS orders
FROM numbered GROUP BY customer_unique_id, period, customer_zip_code_prefix, city, customer_state"""


def order_customer_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late each order row was and who placed it (orders without a customer kept)."""
    return join_customers(inputs.order_metrics(spark, base_dir), inputs.customers(spark, base_dir))


ORDER_CUSTOMER_DELIVERY_SQL = with_ctes(ORDER_METRICS, CLEAN_CUSTOMERS) + """
SELECT o.order_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date,
       o.order_estimated_delivery_date, o.delivery_lead_time, o.estimated_delivery_time,
       o.delay_days, c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix,
       c.customer_city, c.customer_state
FROM order_metrics o LEFT JOIN clean_customers c ON o.customer_id = c.customer_id"""


def approx_distinct_customers_by_state(spark: SparkSession, base_dir: str,
                                       rsd: float = 0.01) -> DataFrame:
    """Estimated distinct people per customer state (HyperLogLog++, error ``rsd``).

    Sketches merge on the map side, so the estimate costs one small shuffle and
    repeated rows never change it.
    """
    customers = read_table(spark, base_dir, "shop_customers")
    return customers.groupBy("customer_state").agg(
        F.approx_count_distinct(PERSON, rsd).cast("double").alias("people"))


def customer_orders_with_leads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders that have a customer and a lead time: (customer_state, delivery_lead_time)."""
    return (inputs.customer_orders(spark, base_dir)
            .where(F.col("delivery_lead_time").isNotNull())
            .select("customer_state", "delivery_lead_time"))


def approx_lead_time_percentiles(spark: SparkSession, base_dir: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lead time per customer state.

    Each value returned occurs in its state; its rank is within
    ``1 / accuracy`` of the exact rank, relative to the state's orders.  The
    per-state sketches merge on the map side, so a state holding most orders
    costs one small shuffle like any other.
    """
    rows = customer_orders_with_leads(spark, base_dir)
    pct = F.percentile_approx("delivery_lead_time", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), pct.alias("p"))
    return out.select("customer_state", "orders",
                      *[F.col("p")[i].cast("int").alias(n) for i, n in
                        enumerate(["p50", "p90", "p99"])])
