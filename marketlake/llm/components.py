"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _forest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace one partition's links by one link from each node to its smallest node there."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[node] != top:
            parent[node], node = top, parent[node]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = [n for n in parent if root(n) != n]
    for i in range(0, len(nodes), 100_000):
        part = nodes[i:i + 100_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int64()), pa.array([root(n) for n in part], pa.int64())],
            ["node", "low"])


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node that has a link to another node.

    ``links`` holds two long columns of node ids; order and repeats do not matter, and
    links with a null end or from a node to itself are ignored. ``component`` is the
    smallest node id reachable. Each partition first shrinks its links to a forest, then
    alternating star steps join the forests. The number of steps grows with the logarithm
    of the graph's size. Every step is checkpointed, which cuts the lineage.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    stars = (links.where(a != b)
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
             .mapInArrow(_forest, "node long, low long").distinct().checkpoint())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return stars.select("node", F.col("low").alias("component"))
        before = state
        # Larger neighbours of a node move to its smallest neighbour.
        both = stars.union(stars.select("low", "node"))
        lowest = both.groupBy("node").agg(F.min("low").alias("m"))
        large = (both.join(lowest, "node").where(F.col("low") > F.col("node"))
                 .select(F.col("low").alias("node"), F.least("node", "m").alias("low")).distinct())
        # Smaller neighbours of a node move to the smallest of them.
        lowest = large.groupBy("node").agg(F.min("low").alias("m"))
        stars = (large.join(lowest, "node").where(F.col("low") > F.col("m"))
                 .select(F.col("low").alias("node"), F.col("m").alias("low"))
                 .union(lowest.select("node", F.col("m").alias("low")))
                 .distinct().checkpoint())
