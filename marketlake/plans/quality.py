"""Data-quality jobs: profiles, duplicate counts, orphan keys and quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from marketlake.operators.cleaning import all_missing, clean_table
from marketlake.schemas import RAW_SCHEMAS, SHOP_TABLES
from marketlake.tables import read_table

ORDER_STATUSES = ["delivered", "shipped", "canceled", "unavailable", "invoiced",
                  "processing", "created", "approved"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _column_values(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, c, v): one row per cell, the value as exact text, NaN as null."""
    def value(name: str):
        col = F.col(name)
        if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
            col = F.when(F.isnan(col), None).otherwise(col)
        return col.cast("string")

    cells = F.explode(F.array(*[F.struct(F.lit(n).alias("c"), value(n).alias("v"))
                                for n in df.columns]))
    return (df.select(F.lit(table_name).alias("table_name"), cells.alias("p"))
            .select("table_name", "p.c", "p.v"))


def _profile(cells: DataFrame) -> DataFrame:
    """Rows, nulls and distinct values per (table_name, column) from their cells.

    Cells are counted per distinct value first (combined on the map side), so
    one shuffle of partial counts serves every column of every table.  Text
    forms are exact for every type, so distinctness is unchanged.
    """
    per_value = cells.groupBy("table_name", "c", "v").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("table_name", "c").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("v").alias("distinct_values"))
    return per_column.select("table_name", F.col("c").alias("column_name"),
                             F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"),
                             F.col("distinct_values").cast("bigint"))


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls (NaN counts) and distinct non-null values of every column of one table."""
    return _profile(_column_values(df, table_name))


def column_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, nulls and distinct values of every column of the raw shop tables.

    All tables' cells are stacked first, so the whole profile is two
    aggregates, not two per table.
    """
    return _profile(_union([_column_values(read_table(spark, base_dir, t), t)
                            for t in SHOP_TABLES]))


def duplicate_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, empty rows, rows after cleaning, and first-column keys that still repeat.

    Distinct rows are counted with their multiplicity, then regrouped by the
    first column; both steps are map-side-combined aggregates.
    """
    key = df.columns[0]
    distinct_rows = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_m"))
                     .withColumn("_empty", all_missing(df)))
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("_m").alias("rows"),
        F.sum(F.when(F.col("_empty"), F.col("_m")).otherwise(0)).alias("empties"),
        F.count_if(~F.col("_empty")).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("empties"), F.lit(0)).cast("bigint").alias("all_null_rows"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("cleaned_rows"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 0)).alias("first_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("repeated_keys"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "all_null_rows", "cleaned_rows",
             "first_keys", "repeated_keys")


def duplicate_row_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw shop table: rows cleaning removes and keys that still repeat."""
    return _union([duplicate_counts(read_table(spark, base_dir, t), t) for t in SHOP_TABLES])


# child table, child key, parent table, parent key: every relation checked.
RELATIONS = [
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("shop_payments", "order_id", "shop_orders", "order_id"),
    ("shop_order_items", "order_id", "shop_orders", "order_id"),
    ("shop_order_items", "product_id", "shop_products", "product_id"),
    ("shop_order_items", "seller_id", "shop_sellers", "seller_id"),
    ("shop_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_products", "product_category_name", "category_translation", "product_category_name"),
    ("shop_customers", "customer_zip_code_prefix", "shop_geolocation",
     "geolocation_zip_code_prefix"),
    ("shop_sellers", "seller_zip_code_prefix", "shop_geolocation",
     "geolocation_zip_code_prefix"),
]


def _keys(df: DataFrame, relations: list[tuple[str, str]]) -> DataFrame:
    """(relation, k): one row per non-null key that each row of ``df`` holds, for each relation."""
    held = F.explode(F.array(*[F.struct(F.lit(name).alias("relation"), F.col(key).cast("string").alias("k"))
                               for name, key in relations]))
    return df.select(held.alias("held")).select("held.*").where(F.col("k").isNotNull())


def _orphans(relations: list[str], children: DataFrame, parents: DataFrame) -> DataFrame:
    """Per relation: child rows with a key, those whose key has no parent, and their distinct keys.

    Child rows are counted per key before the join, so a hot key costs nothing extra.
    """
    per_key = children.groupBy("relation", "k").agg(F.count(F.lit(1)).alias("n"))
    marked = per_key.join(parents.distinct().withColumn("found", F.lit(True)), ["relation", "k"], "left")
    orphan = F.col("found").isNull()
    counted = marked.groupBy("relation").agg(
        F.sum("n").alias("child_rows"), F.sum(F.when(orphan, F.col("n")).otherwise(0)).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"))
    names = children.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, relations))).alias("relation"))
    return names.join(counted, "relation", "left").select(
        "relation", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("child_rows", "orphan_rows", "orphan_keys")))


def orphan_keys(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                relation: str) -> DataFrame:
    """Child rows with a key, those whose key has no parent, and their distinct keys."""
    return _orphans([relation], _keys(child, [(relation, child_key)]), _keys(parent, [(relation, parent_key)]))


def orphan_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphaned child rows and keys for every relation between the tables.

    Each child table is cleaned once for all its relations.  Parents give only their keys,
    so their raw rows do.
    """
    names = {r: f"{r[0]}.{r[1]}>{r[2]}.{r[3]}" for r in RELATIONS}

    def keys(table: int, key: int, clean: bool) -> DataFrame:
        found = []
        for name in dict.fromkeys(r[table] for r in RELATIONS):
            df = read_table(spark, base_dir, name)
            found.append(_keys(clean_table(df) if clean else df,
                               [(names[r], r[key]) for r in RELATIONS if r[table] == name]))
        return _union(found)

    return _orphans(list(names.values()), keys(0, 1, True), keys(2, 3, False))


def order_validation_reason(orders: DataFrame):
    """The first failed check of a raw order row, or null when it passes."""
    status = F.lower(F.trim(F.col("order_status")))
    purchased = F.col("order_purchase_timestamp")
    return (F.when(F.col("order_id").isNull(), "missing_id")
            .when(purchased.isNull(), "missing_purchase")
            .when(status.isNull() | ~status.isin(ORDER_STATUSES), "bad_status")
            .when(F.col("order_delivered_customer_date") < purchased, "delivered_before_purchase")
            .when(F.col("order_approved_at") < purchased, "approved_before_purchase"))


def validate_orders(orders: DataFrame) -> DataFrame:
    """Raw order rows (empty rows dropped, repeats kept) with their rejection reason."""
    rows = orders.where(~all_missing(orders))
    return rows.withColumn("reason", order_validation_reason(rows))


OUTCOME = "outcome"


def write_quarantine(validated: DataFrame, path: str) -> None:
    """Write valid rows to the clean table and invalid rows, with reason, to quarantine.

    One pass and one write, partitioned by outcome: the clean table is the
    folder ``outcome=clean`` and the quarantine ``outcome=quarantine``, so every
    input row lands in exactly one of them without caching or reading the
    input twice.  Overwriting replaces both tables together.
    """
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    (validated.withColumn(OUTCOME, outcome)
     .write.mode("overwrite").partitionBy(OUTCOME).parquet(path))


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """The clean order rows, without a reason column."""
    return spark.read.parquet(f"{path}/{OUTCOME}=clean").drop("reason")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined order rows with their reason."""
    return spark.read.parquet(f"{path}/{OUTCOME}=quarantine")


def invalid_orders_quarantine(spark: SparkSession, orders: DataFrame, path: str) -> DataFrame:
    """Validate order rows, split them into clean and quarantine tables, read both back.

    Returns every kept row once, with its reason (null for clean rows).
    """
    write_quarantine(validate_orders(orders), path)
    schema = validate_orders(orders).schema
    both = spark.read.schema(schema).option("basePath", path).parquet(path)
    return both.select(*schema.fieldNames())


# The validated order rows, stated as SQL over the raw orders table.
INVALID_ORDERS_QUARANTINE_SQL = """
SELECT *,
       CASE WHEN order_id IS NULL THEN 'missing_id'
            WHEN order_purchase_timestamp IS NULL THEN 'missing_purchase'
            WHEN lower(trim(order_status)) IS NULL OR lower(trim(order_status)) NOT IN (
                 'delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing',
                 'created', 'approved') THEN 'bad_status'
            WHEN order_delivered_customer_date < order_purchase_timestamp
                 THEN 'delivered_before_purchase'
            WHEN order_approved_at < order_purchase_timestamp THEN 'approved_before_purchase'
       END AS reason
FROM shop_orders
WHERE NOT (order_id IS NULL AND customer_id IS NULL AND order_status IS NULL
           AND order_purchase_timestamp IS NULL AND order_approved_at IS NULL
           AND order_delivered_carrier_date IS NULL AND order_delivered_customer_date IS NULL
           AND order_estimated_delivery_date IS NULL)"""


# ---------------------------------------------------------------- SQL statements
# The quality reports stated as SQL over the raw tables, generated from the
# declared schemas: one SELECT per table, column or relation.

def _all_null(table: str) -> str:
    columns = RAW_SCHEMAS[SHOP_TABLES[table]].fieldNames()
    return " AND ".join(f"{c} IS NULL" for c in columns)


def _column_profile_sql(table: str) -> str:
    parts = []
    for field in RAW_SCHEMAS[SHOP_TABLES[table]].fields:
        c = field.name
        if isinstance(field.dataType, (DoubleType, FloatType)):
            missing, value = f"{c} IS NULL OR isnan({c})", f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
        else:
            missing, value = f"{c} IS NULL", c
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                     f"count(*) FILTER (WHERE {missing}) AS nulls, "
                     f"count(DISTINCT {value}) AS distinct_values FROM {table}")
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(_column_profile_sql(t) for t in SHOP_TABLES)


def _duplicate_sql(table: str) -> str:
    key = RAW_SCHEMAS[SHOP_TABLES[table]].fieldNames()[0]
    cleaned = f"(SELECT DISTINCT * FROM {table} WHERE NOT ({_all_null(table)}))"
    return (f"SELECT '{table}' AS table_name, "
            f"(SELECT count(*) FROM {table}) AS rows, "
            f"(SELECT count(*) FROM {table} WHERE {_all_null(table)}) AS all_null_rows, "
            f"(SELECT count(*) FROM {cleaned} c) AS cleaned_rows, "
            f"(SELECT count(DISTINCT {key}) FROM {cleaned} c) AS first_keys, "
            f"(SELECT count(*) FROM (SELECT {key} FROM {cleaned} c WHERE {key} IS NOT NULL "
            f"GROUP BY {key} HAVING count(*) > 1) r) AS repeated_keys")


DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(_duplicate_sql(t) for t in SHOP_TABLES)


def _cleaned_sql(table: str) -> str:
    if table == "category_translation":
        return table
    return f"(SELECT DISTINCT * FROM {table} WHERE NOT ({_all_null(table)}))"


def _orphan_sql(child: str, child_key: str, parent: str, parent_key: str) -> str:
    return (f"SELECT '{child}.{child_key}>{parent}.{parent_key}' AS relation, "
            f"count(*) AS child_rows, count(*) FILTER (WHERE p.k IS NULL) AS orphan_rows, "
            f"count(DISTINCT c.{child_key}) FILTER (WHERE p.k IS NULL) AS orphan_keys "
            f"FROM {_cleaned_sql(child)} c "
            f"LEFT JOIN (SELECT DISTINCT {parent_key} AS k FROM {_cleaned_sql(parent)} x) p "
            f"ON c.{child_key} = p.k WHERE c.{child_key} IS NOT NULL")


ORPHAN_KEY_REPORT_SQL = "\nUNION ALL\n".join(_orphan_sql(*r) for r in RELATIONS)
