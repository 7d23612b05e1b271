"""Keeping silver up to date as exports arrive.

The raw layer keeps each arrival in a folder of its own. New rows of any table lead to the
orders they bear on; only these orders are joined again, and only the purchase months they
fall in are written again. All other rows of those months are carried over as stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.dates import year_month
from marketlake.operators.delivery import PURCHASED
from marketlake.plans.silver import ROLES, build_silver, find_hot_orders
from marketlake.schemas import RAW_SCHEMAS
from marketlake.session import new_work_dir
from marketlake.sources import fs, versions
from marketlake.sources.csv import bronze_discover, write_csv
from marketlake.sources.lake import PARTITION_COLUMN

#: The column by which rows of a table lead to the rows of another.
KEYS = {"orders": "order_id", "order_items": "order_id", "payments": "order_id", "customers": "customer_id",
        "products": "product_id", "sellers": "seller_id"}


def land_exports(spark: SparkSession, exports_dir: str, raw_root: str, arrival: str) -> None:
    """Copy the CSV exports in a folder into the raw layer as one named arrival.

    Landing the same arrival again replaces it. Tables without an export are left out.
    """
    for name, rows in bronze_discover(spark, exports_dir, RAW_SCHEMAS, multi_line={"reviews"}).items():
        write_csv(rows, f"{raw_root.rstrip('/')}/{arrival}/{name}.csv")


def raw_arrivals(spark: SparkSession, raw_root: str) -> dict[str, dict[str, DataFrame]]:
    """The tables of every arrival in the raw layer."""
    return {e.name: bronze_discover(spark, e.path, RAW_SCHEMAS, multi_line={"reviews"})
            for e in sorted(fs.list_dir(spark, raw_root), key=lambda e: e.name) if e.is_dir}


def _stacked(spark: SparkSession, arrivals: list[dict[str, DataFrame]]) -> dict[str, DataFrame]:
    """Each table silver needs, over all given arrivals."""
    found = {}
    for name in ROLES:
        parts = [tables[name] for tables in arrivals if name in tables]
        found[name] = reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], RAW_SCHEMAS[name])
    return found


def _matching(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose key is (or is not) among ``keys``; a null key matches a null key."""
    name = keys.columns[0]
    wanted = keys.select(F.col(name).alias("_wanted"))
    return rows.join(wanted, F.col(name).eqNullSafe(F.col("_wanted")), how)


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows, stored for this run: worked out once, and of a size that Spark knows when it plans joins."""
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def affected_orders(new: dict[str, DataFrame], everything: dict[str, DataFrame],
                    earlier: dict[str, DataFrame]) -> DataFrame:
    """The distinct ``order_id`` of the orders that new rows bear on.

    An order, item or payment row names its order. A customer bears on the orders that carry
    their id, a product or seller on the orders with such an item. Rows of these lookups that
    an earlier arrival already brought change nothing and lead nowhere, so lookups may be
    exported whole each time.
    """
    found = [new[name].select("order_id") for name in ("orders", "order_items", "payments")]
    for name, via in (("customers", "orders"), ("products", "order_items"), ("sellers", "order_items")):
        if new[name].isEmpty():
            continue
        key = KEYS[name]
        known = _matching(earlier[name], new[name].select(key).distinct())
        fresh = _stored(new[name].subtract(known).select(key).distinct(), f"new-{name}")
        found.append(everything[via].join(fresh, key, "left_semi").select("order_id"))
    return reduce(DataFrame.union, found).distinct()


def read_refreshed_silver(spark: SparkSession, silver_root: str) -> DataFrame:
    """Silver as the refreshes have left it."""
    finished = versions.finished_versions(spark, silver_root)
    schema = spark.read.parquet(finished[max(finished)]).drop(PARTITION_COLUMN).schema
    return versions.read_partitions(spark, silver_root, PARTITION_COLUMN, schema)


def refresh_silver(spark: SparkSession, exports_dir: str, arrival: str, raw_root: str, categories: DataFrame,
                   silver_root: str) -> DataFrame:
    """Take newly arrived exports into the raw layer and bring silver up to date; returns silver.

    Whatever the order in which rows arrive, silver equals one built from all of them at once.
    Taking in an arrival again, also after a stop midway, gives the same rows: readers move to
    the renewed months together, once all are written. The category lookup is small and read
    whole; when a translation changes, build silver anew.
    """
    land_exports(spark, exports_dir, raw_root, arrival)
    arrivals = raw_arrivals(spark, raw_root)
    everything = _stacked(spark, list(arrivals.values()))
    month = year_month(F.col(PURCHASED))
    _, target = versions.new_version(spark, silver_root)
    if not versions.finished_versions(spark, silver_root):
        renewed = build_silver(everything, categories, hot=find_hot_orders(spark, everything))
    else:
        stored = read_refreshed_silver(spark, silver_root)
        orders = _stored(affected_orders(
            _stacked(spark, [arrivals[arrival]]), everything,
            _stacked(spark, [t for name, t in arrivals.items() if name != arrival])), "affected-orders")
        part = {name: _stored(_matching(everything[name], orders), f"affected-{name}")
                for name in ("orders", "order_items", "payments")}
        months = [r[0] for r in part["orders"].select(month).distinct().collect()]
        if not months:
            return stored
        for name, via in (("customers", "orders"), ("products", "order_items"), ("sellers", "order_items")):
            part[name] = everything[name].join(part[via].select(KEYS[name]).distinct(), KEYS[name], "left_semi")
        kept = versions.read_partitions(spark, silver_root, PARTITION_COLUMN, stored.schema, only=months)
        renewed = (build_silver(part, categories, hot=find_hot_orders(spark, part))
                   .union(_matching(kept, orders, "left_anti")))
    (renewed.withColumn(PARTITION_COLUMN, month).hint("rebalance", PARTITION_COLUMN)
     .write.partitionBy(PARTITION_COLUMN).parquet(target))
    return read_refreshed_silver(spark, silver_root)
