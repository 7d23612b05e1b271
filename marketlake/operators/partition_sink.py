"""Handing rows in batches to a caller's function on the executors.

For stores with no Spark connector: each task cuts its rows into Arrow record
batches of at most ``batch_rows`` rows and passes each to ``handler`` (as a
pandas DataFrame).  The hand-over runs inside the call, which returns the stored
receipts, one per batch, so reading them again hands nothing over twice.
A retried task hands its batches over again, so handlers should be
idempotent (e.g. keyed by partition and batch number).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

RECEIPT_SCHEMA = "partition_id int, batch_no int, rows bigint"


def hand_over(df: DataFrame, handler: Callable[[pd.DataFrame, int, int], None],
              batch_rows: int = 1000) -> DataFrame:
    """Call ``handler(batch, partition_id, batch_no)`` for every batch; return receipts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        n = 0
        for record_batch in batches:
            for start in range(0, record_batch.num_rows, batch_rows):
                piece = record_batch.slice(start, batch_rows)
                handler(piece.to_pandas(), part, n)
                yield pa.RecordBatch.from_pydict(
                    {"partition_id": [part], "batch_no": [n], "rows": [piece.num_rows]},
                    schema=pa.schema([("partition_id", pa.int32()), ("batch_no", pa.int32()),
                                      ("rows", pa.int64())]))
                n += 1

    return df.mapInArrow(run, RECEIPT_SCHEMA).checkpoint()
