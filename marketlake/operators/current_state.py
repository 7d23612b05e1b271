"""The current state of every order, from its snapshots.

Order exports repeat an order as it moves on (shipped, then delivered), with
status spellings that differ in case and spaces.  The current state of an
``order_id`` is the snapshot with the latest delivery time, then the latest
carrier hand-over, then the latest approval (a missing time never wins), then
the greatest status, then the greatest remaining values in column order.

The rule is a maximum over a struct, so it is an ordinary aggregate: it
combines on the map side (a hot order id costs nothing extra), ignores row
order and batch boundaries, and re-applying it to its own output, or to the
output merged with new snapshots, gives the same answer.  Upserts and stream
micro-batches therefore reuse it unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.cleaning import drop_empty_rows

KEY = "order_id"
# Precedence of the columns that decide between two snapshots of one order.
PRECEDENCE = [
    "order_delivered_customer_date",
    "order_delivered_carrier_date",
    "order_approved_at",
    "order_status",
]


def normalize_status(orders: DataFrame) -> DataFrame:
    """Status trimmed and lower-cased, so 'Delivered ' equals 'delivered'."""
    return orders.withColumn("order_status", F.lower(F.trim(F.col("order_status"))))


def current_state(orders: DataFrame) -> DataFrame:
    """One row per non-null ``order_id``: its winning snapshot, all columns from it."""
    rows = normalize_status(drop_empty_rows(orders)).where(F.col(KEY).isNotNull())
    rest = [c for c in rows.columns if c != KEY and c not in PRECEDENCE]
    order = PRECEDENCE + rest
    # Nulls sort lowest inside a struct, so max() prefers a present value.
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    return (rows.groupBy(KEY).agg(best)
            .select(KEY, *[F.col(f"_best.{c}").alias(c) for c in order])
            .select(*orders.columns))


def merge_upsert(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a batch of order snapshots into a current-state table by ``order_id``.

    Matched ids keep whichever of the target row and the batch rows wins by the
    state rule, unmatched ids are inserted and nothing is deleted.  Merging the
    same batch twice changes nothing.
    """
    return current_state(target.unionByName(changes.select(*target.columns)))
