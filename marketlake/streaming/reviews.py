"""Alerts for poorly scored reviews arriving on a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketlake.schemas import REVIEWS

ALERT_COLUMNS = ["review_id", "order_id", "review_score", "review_creation_date"]
LOW_SCORES = (1, 2)


def review_file_stream(spark: SparkSession, source_dir: str, schema: StructType = REVIEWS,
                       fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(source_dir)


def low_score_alerts(reviews: DataFrame) -> DataFrame:
    """One alert per distinct review row scored 1 or 2 (null scores never alert).

    Exact repeats are dropped with state kept for every row seen: a repeat may
    arrive at any distance, so no watermark can bound it without re-alerting.
    """
    return (reviews.where(F.col("review_score").isin(*LOW_SCORES))
            .dropDuplicates().select(*ALERT_COLUMNS))


def start_low_score_alerts(stream: DataFrame, output_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Append alerts to ``output_path``; the file sink commits each batch once."""
    writer = (low_score_alerts(stream).writeStream.format("parquet").outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
