"""Lake folders: queries by path, save modes and month-partitioned tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlake.functions.dates import year_month

SAVE_MODES = ("overwrite", "append", "error", "ignore")


def query_by_path(spark: SparkSession, sql_template: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Run SQL over files addressed by location only, with no table registered.

    ``sql_template`` names the files as ``{files}``, e.g.
    ``SELECT count(*) FROM {files}``.
    """
    files = f"{fmt}.`{path}`"
    return spark.sql(sql_template.format(files=files))


def write_with_mode(df: DataFrame, path: str, mode: str, fmt: str = "parquet") -> None:
    """One write in a save mode: overwrite, append, error (raise if data) or ignore."""
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    df.write.mode(mode).format(fmt).save(path)


def write_sequence(df: DataFrame, path: str, modes: Sequence[str] = SAVE_MODES,
                   fmt: str = "parquet") -> list[tuple[str, str]]:
    """Write ``df`` to ``path`` once per mode, in order; report each outcome.

    A write refused in 'error' mode raises inside Spark before any file is
    touched; the refusal is recorded and the sequence goes on.
    """
    outcomes = []
    for mode in modes:
        try:
            write_with_mode(df, path, mode, fmt)
            outcomes.append((mode, "written"))
        except Exception as exc:  # only the refusal of 'error' mode is expected
            if mode != "error" or "already exists" not in str(exc).lower():
                raise
            outcomes.append((mode, "refused"))
    return outcomes


PARTITION_COLUMN = "purchase_month"


def write_by_purchase_month(df: DataFrame, path: str,
                            ts_column: str = "order_purchase_timestamp") -> None:
    """Store rows in one folder per purchase month ('YYYY-MM'; null has its own).

    Only the months present in ``df`` are replaced; other months stay.  Rows are
    rebalanced by month, so a month has few files, and a large month is split.
    """
    rows = df.withColumn(PARTITION_COLUMN, year_month(F.col(ts_column)))
    (rows.hint("rebalance", PARTITION_COLUMN).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION_COLUMN).parquet(path))


def read_by_purchase_month(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a month-partitioned table of rows of ``schema``, with the month as text.

    A filter on ``purchase_month`` prunes the folders of other months before
    any file is opened.
    """
    full = StructType(schema.fields + [StructField(PARTITION_COLUMN, StringType(), True)])
    return spark.read.option("basePath", path).schema(full).parquet(path)
