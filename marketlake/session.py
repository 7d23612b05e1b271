"""Session settings and the shared work area.

Jobs never choose machine-local scratch space.  Whatever a job must write on its
own account (a raw copy, a silver snapshot, a stream checkpoint) goes below the
shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on:
# * adaptive execution re-plans joins and shuffle sizes at runtime, coalescing
#   small shuffle partitions towards the advisory size and splitting skewed
#   join partitions (one seller holds a large share of all items);
# * scans cut files into splits of at most 256 MB;
# * stream state (deduplication keys, running counts) lives in RocksDB, off the
#   JVM heap, so large state does not pressure executor memory;
# * timestamps are time-zone-less, so the session zone is pinned to keep dates
#   stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "marketlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job must not fall back to a folder
    only one machine can see.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder name below the shared root for one run."""
    return f"{shared_root(spark)}/marketlake/{purpose}-{uuid.uuid4().hex[:12]}"
