"""Streaming jobs over order export files.

Sources are folders that receive export files; each job reads them with the
declared order schema and keeps its progress in a checkpoint, so it can be
stopped at any point and resumed.  Sinks write each micro-batch into its own
``batch_id=N`` folder with a dynamic overwrite: a batch replayed after a
failure rewrites exactly the same folder, so no change is lost or doubled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketlake.functions.dates import utc_micros
from marketlake.operators.cleaning import all_missing
from marketlake.operators.current_state import current_state
from marketlake.schemas import ORDERS

BATCH = "batch_id"
EVENT_TIME = "order_purchase_timestamp"
WATERMARK_TIME = "_event_time"


def order_file_stream(spark: SparkSession, source_dir: str, schema: StructType = ORDERS,
                      fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    """Order export files arriving in ``source_dir``, read with a declared schema."""
    reader = spark.readStream.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.options(header="true", multiLine="true", escape='"')
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(source_dir)


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's output into its own folder, replacing a replay."""
    (batch.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_current_state(stream: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Upsert every micro-batch into the current-state order table.

    Each batch drops rows null in every column and reduces its snapshots by
    the current-state rule.  Because that rule is a maximum, the table is the
    same rule over all batch outputs: :func:`read_current_state`.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(current_state(batch.where(~all_missing(batch))), batch_id, table_path)

    return _run(stream.writeStream.foreachBatch(upsert)
                .option("checkpointLocation", checkpoint), available_now)


THROUGH = "through_batch"


def _upserts(spark: SparkSession, table_path: str, schema: StructType,
             after: int | None = None) -> DataFrame:
    """The per-batch upsert rows, optionally only those of batches after ``after``."""
    rows = spark.read.parquet(table_path)
    if after is not None:
        rows = rows.where(F.col(BATCH) > F.lit(after))
    return rows.select(*schema.fieldNames())


def compact_current_state(spark: SparkSession, table_path: str, snapshot_path: str,
                          schema: StructType = ORDERS) -> int:
    """Write the current state through the latest completed batch to ``snapshot_path``.

    The snapshot records the last batch it includes, so
    :func:`read_current_state` can start from it and read only later
    batches: reading stays proportional to the orders plus the recent
    changes, however long the stream has run.  ``snapshot_path`` should be a
    new folder; nothing is deleted, and the batch folders it covers can be
    expired by the table's retention policy.  Returns the last batch included.
    """
    last = spark.read.parquet(table_path).agg(F.max(BATCH)).first()[0]
    if last is None:
        raise ValueError(f"no completed batch in {table_path}")
    # Only batches up to ``last`` are read, even if another batch lands meanwhile.
    state = current_state(spark.read.parquet(table_path).where(F.col(BATCH) <= F.lit(last))
                          .select(*schema.fieldNames()))
    state.withColumn(THROUGH, F.lit(last)).write.mode("errorifexists").parquet(snapshot_path)
    return int(last)


def read_current_state(spark: SparkSession, table_path: str,
                       schema: StructType = ORDERS,
                       snapshot_path: str | None = None) -> DataFrame:
    """The current state of every order as of the last completed micro-batch.

    With ``snapshot_path`` (written by :func:`compact_current_state`), the
    snapshot is merged with the batches after it instead of re-reducing every
    batch; the state rule is a maximum, so both give the same rows.
    """
    if snapshot_path is None:
        return current_state(_upserts(spark, table_path, schema))
    snapshot = spark.read.parquet(snapshot_path)
    through = snapshot.agg(F.max(THROUGH)).first()[0]
    return current_state(snapshot.select(*schema.fieldNames())
                         .unionByName(_upserts(spark, table_path, schema, after=through)))


def start_hourly_counts(stream: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Running row counts per purchase hour; late rows still count.

    The counts live in the checkpointed state store (no watermark: a row is
    counted however late it arrives); each batch emits the updated windows.
    They are at most one row for each hour on the calendar, however many orders come,
    so a batch writes them as one file, not one for each partition of the state.
    """
    counts = (stream.where(F.col(EVENT_TIME).isNotNull())
              .groupBy(F.window(EVENT_TIME, "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("rows"))
              .select(F.col("w.start").alias("window_start"), "rows"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.repartition(1), batch_id, table_path)

    return _run(counts.writeStream.outputMode("update").foreachBatch(emit)
                .option("checkpointLocation", checkpoint), available_now)


def read_hourly_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest count of every hour window."""
    updates = spark.read.parquet(table_path)
    latest = F.max(F.struct(F.col(BATCH), F.col("rows"))).alias("last")
    return (updates.groupBy("window_start").agg(latest)
            .select(F.col("window_start").cast("timestamp_ntz").alias("window_start"),
                    F.col("last.rows").alias("rows")))


def start_dedupe_within_watermark(stream: DataFrame, output_path: str, checkpoint: str,
                                  delay: dt.timedelta,
                                  available_now: bool = True) -> StreamingQuery:
    """Drop repeated order rows, keeping duplicate state only within the watermark.

    A repeat that arrives while its first copy is within ``delay`` of the
    watermark (the latest purchase time seen minus ``delay``) is dropped;
    state older than the watermark is evicted, so state stays bounded however
    long the stream runs.  As with every watermarked stateful operator in
    Spark, a row whose purchase time is already behind the watermark when it
    arrives is dropped as late: choose ``delay`` to cover how late exports can
    arrive.

    Watermarks need a time-zone-aware timestamp, so the time-zone-less
    purchase time is read as a UTC instant, whatever the session zone, for the
    watermark only.
    """
    columns = stream.columns
    timed = stream.withColumn(WATERMARK_TIME,
                              F.timestamp_micros(utc_micros(F.col(EVENT_TIME))))
    deduped = (timed.withWatermark(WATERMARK_TIME, f"{int(delay.total_seconds())} seconds")
               .dropDuplicatesWithinWatermark(columns)
               .select(*columns))
    return _run(deduped.writeStream.format("parquet").outputMode("append")
                .option("path", output_path).option("checkpointLocation", checkpoint),
                available_now)
