"""Streaming jobs over order files."""

from __future__ import annotations

import datetime as dt
import glob
from collections import Counter

from marketlake.schemas import ORDERS
from marketlake.streaming import orders as order_streams


def test_each_batch_of_hourly_counts_is_one_file(spark, scratch):
    """Rows without a purchase time are skipped; repeated and late rows count, also after a stop."""
    start = dt.datetime(2017, 12, 31, 12, 59, 59)
    hours = [start + dt.timedelta(hours=i) for i in range(40)]
    arrivals = [[*hours, *hours[:3], None], [None], [hours[0], hours[-1], start + dt.timedelta(days=99)]]
    for times in arrivals:
        rows = [("o", None, None, at, None, None, None, None) for at in times]
        spark.createDataFrame(rows, ORDERS).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = order_streams.order_file_stream(spark, f"{scratch}/in")
        order_streams.start_hourly_counts(stream, f"{scratch}/counts", f"{scratch}/checkpoint").awaitTermination()
    found = order_streams.read_hourly_counts(spark, f"{scratch}/counts")
    want = Counter(at.replace(minute=0, second=0) for times in arrivals for at in times if at)
    assert {r.window_start: r.rows for r in found.collect()} == want and found.count() == len(want)
    files = Counter(path.split("/")[-2] for path in glob.glob(f"{scratch}/counts/*/part-*"))
    assert files == {"batch_id=0": 1, "batch_id=2": 1}
