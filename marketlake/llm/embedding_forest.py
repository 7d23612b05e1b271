"""Near-duplicate vectors by cosine, found with a forest of random projection trees.

Each tree splits the vectors again and again by a random projection. Vectors near a split go
down both sides: as far from it as linked vectors commonly lie apart. Splits avoid crowded
places, and a group too dense to be split without parting many linked pairs stays one leaf.
All pairs inside a leaf are compared exactly, large leaves in tiles that are dealt over many
tasks. A pair that meets in several leaves counts in the first of them only.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.tasks import complete_groups, runs
from marketlake.tables import read_table

ROUTED = "tile long, leaf long, side int, leaves array<long>, node long, copies long, vector binary"
#: Most vectors that a tile holds from one side, about.
TILE = 2048
#: Of a node's vectors, the share that may go down both sides of a split.
MOST_OVERLAP = 0.25
WITHIN, FIRST, SECOND = range(3)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees: per inner node a direction and the overlap around its split."""

    directions: np.ndarray  # trees, nodes, dimensions
    low: np.ndarray  # trees, nodes; infinite where all vectors go left
    high: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, gap: float, seed: int) -> Forest:
        """Place the splits by a ``sample`` of unit vectors; linked ones lie at most ``gap`` apart.

        Along a random direction two vectors differ by their distance over the square root of
        the dimensions, on average. The overlap is three quarters as wide.
        """
        random = np.random.default_rng(seed)
        nodes, dimensions = (1 << depth) - 1, sample.shape[1]
        directions = random.normal(size=(trees, nodes, dimensions)).astype(np.float32)
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        low, high = np.full((2, trees, nodes), np.inf, np.float32)
        half = 0.375 * gap / math.sqrt(dimensions)
        for tree in range(trees):
            members = {0: np.arange(len(sample))}
            for node in range(nodes):
                own = members.pop(node, ())
                if len(own) < 16:
                    continue
                along = sample[own] @ directions[tree, node]
                places = np.quantile(along, np.linspace(0.1, 0.9, 161))
                ordered = np.sort(along)
                both = (np.searchsorted(ordered, places + half) - np.searchsorted(ordered, places - half)) / len(own)
                uneven = np.abs(np.searchsorted(ordered, places) / len(own) - 0.5)
                best = np.argmin(both + uneven / 2)
                if both[best] <= MOST_OVERLAP:
                    low[tree, node], high[tree, node] = places[best] - half, places[best] + half
                    left = along <= places[best]
                    members[2 * node + 1], members[2 * node + 2] = own[left], own[~left]
        return cls(directions, low, high)

    def route(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and the leaves they reach, by row and then by leaf."""
        trees, nodes, _ = self.directions.shape
        rows, leaves = [], []
        for tree in range(trees):
            row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
            while len(node) and node[0] < nodes:
                along = np.einsum("ij,ij->i", vectors[row], self.directions[tree, node])
                left, right = along <= self.high[tree, node], along > self.low[tree, node]
                left |= ~right
                row = np.concatenate([row[left], row[right]])
                node = np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
            rows.append(row)
            leaves.append(node - nodes + tree * (nodes + 1))
        row, leaf = np.concatenate(rows), np.concatenate(leaves)
        order = np.lexsort((leaf, row))
        return row[order], leaf[order]


def _unit_rows(column: pa.Array) -> np.ndarray:
    rows = np.array(column.to_pylist(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # no overflow or underflow in the squares
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _routed(batches: Iterable[pa.RecordBatch], forests) -> Iterator[tuple]:
    """Per vector length: the rows, their unit vectors, and the leaves that they reach."""
    for batch in batches:
        lengths = np.array([len(v) for v in batch.column(2)])
        for length in np.unique(lengths):
            part = batch.filter(pa.array(lengths == length))
            vectors = _unit_rows(part.column(2))
            forest, first = forests.value[int(length)]
            row, leaf = forest.route(vectors.astype(np.float32))
            yield part, vectors, row, leaf + first


def _leaf_sizes(batches: Iterable[pa.RecordBatch], forests) -> Iterator[pa.RecordBatch]:
    for _, _, _, leaf in _routed(batches, forests):
        leaves, sizes = np.unique(leaf, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(leaves), pa.array(sizes)], ["leaf", "size"])


def _route(batches: Iterable[pa.RecordBatch], forests, blocks) -> Iterator[pa.RecordBatch]:
    """Each vector once for every tile that it is compared in.

    A leaf is cut into as many blocks as ``blocks`` says. One tile compares the vectors of a
    block with each other, and one those of any two blocks.
    """
    before = np.cumsum(blocks.value * (blocks.value + 1) // 2)
    for part, vectors, row, leaf in _routed(batches, forests):
        starts = np.searchsorted(row, np.arange(len(vectors) + 1))
        sets = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(leaf))
        data = pa.array([v.tobytes() for v in vectors], pa.binary())
        count = blocks.value[leaf]
        own = part.column(0).to_numpy()[row] * 0x9E3779B1 % 2**31 % count
        at = np.repeat(np.arange(len(row)), count)
        other = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
        small, large = np.minimum(own[at], other), np.maximum(own[at], other)
        tile = before[leaf[at]] - 1 - (large * (large + 1) // 2 + small)
        side = np.where(own[at] == other, WITHIN, np.where(own[at] < other, FIRST, SECOND)).astype(np.int32)
        for i in range(0, len(at), 10_000):
            own_rows = pa.array(row[at[i:i + 10_000]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(tile[i:i + 10_000]), pa.array(leaf[at[i:i + 10_000]]), pa.array(side[i:i + 10_000]),
                 sets.take(own_rows), part.column(0).take(own_rows), part.column(1).take(own_rows), data.take(own_rows)],
                ["tile", "leaf", "side", "leaves", "node", "copies", "vector"])


def _met_before(leaf: int, a: list[list[int]], b: list[list[int]]) -> np.ndarray:
    """For each pair of an ``a`` and a ``b``, whether a leaf before ``leaf`` holds both."""
    earlier = [[x for x in own if x < leaf] for own in [*a, *b]]
    known, column = np.unique([x for own in earlier for x in own], return_inverse=True)
    marks = np.zeros((len(earlier), len(known)), np.float32)
    marks[np.repeat(np.arange(len(earlier)), list(map(len, earlier))), column] = 1
    return marks[:len(a)] @ marks[len(a):].T > 0


def _lowest_linked(near: np.ndarray) -> np.ndarray:
    """For each position of a symmetric matrix, the lowest one that it reaches."""
    low, left = np.arange(len(near)), np.ones(len(near), bool)
    for start in range(len(near)):
        reached = np.array([start]) if left[start] else np.empty(0, int)
        left[reached] = False
        while len(reached):
            reached = np.flatnonzero(near[reached].any(axis=0) & left)
            left[reached], low[reached] = False, start
    return low


def _compare(batches: Iterable[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Per tile and linked vector: the copies of its partners first met here, and a lower node."""
    for table in complete_groups(batches, "tile"):
        table = table.combine_chunks()
        found = []
        for s, e in zip(*runs(table["tile"].to_numpy())):
            side = table["side"].slice(s, e - s).to_numpy()
            a, b = s + np.flatnonzero(side != SECOND), s + np.flatnonzero(side != FIRST)
            within = side[0] == WITHIN
            if min(len(a), len(b)) < 1 + within:
                continue
            first, second = (np.frombuffer(b"".join(table["vector"].take(pa.array(x)).to_pylist())).reshape(len(x), -1)
                             for x in (a, b))
            near = first @ second.T >= threshold
            if within:
                np.fill_diagonal(near, False)
            rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
            if not len(rows):
                continue
            near, a, b = near[np.ix_(rows, columns)], a[rows], b[columns]
            leaves = (table["leaves"].take(pa.array(x)).to_pylist() for x in (a, b))
            new = (near & ~_met_before(table["leaf"][s].as_py(), *leaves)).astype(np.float64)
            (a_node, a_copies), (b_node, b_copies) = (
                [table[c].take(pa.array(x)).to_numpy() for c in ("node", "copies")] for x in (a, b))
            links, node = new @ b_copies, a_node
            if not within:
                links, node = np.concatenate([links, a_copies @ new]), np.concatenate([a_node, b_node])
                near = np.block([[np.zeros((len(a), len(a)), bool), near], [near.T, np.zeros((len(b), len(b)), bool)]])
            found.append((node, links.astype(np.int64), node[_lowest_linked(near)]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                             ["node", "links", "low"])


def linked_vectors(vectors: DataFrame, threshold: float = 0.9, trees: int = 8, leaf_size: int = 400,
                   sample_size: int = 60_000, seed: int = 17,
                   id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Vectors are linked when their cosine in double precision is at least ``threshold``.
    ``n_links`` counts the rows linked directly, ``component_id`` is the smallest id
    reachable, and ``kept`` marks the row with that id. Vectors that are null, empty or zero
    or hold null or non-finite components have no links; vectors of different lengths are
    never linked. Equal vectors are compared once and counted as often as they occur. Rows
    need an id; a null id gets null results.

    The trees are fitted on at most ``sample_size`` distinct vectors of each length, chosen
    by hash. Every vector is indexed. Leaves hold about ``leaf_size`` vectors while the
    sample allows for so many leaves, and grow with the data beyond that. Groups in which most
    vectors are linked stay whole, and comparing them takes time by the square of their size.
    """
    spark = vectors.sparkSession
    value = F.col(vector_column).cast("array<double>")
    usable = (F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x)
                                            & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                          F.when(usable, value).alias("vector"))
    classes = (rows.where("vector IS NOT NULL AND vec_id IS NOT NULL").groupBy("vector")
               .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
               .select("node", "copies", "vector").checkpoint())
    forests, first = {}, 0
    for length, count in classes.groupBy(F.size("vector")).count().orderBy(F.size("vector")).collect():
        own = classes.where(F.size("vector") == length)
        part = math.ceil(2**31 * min(1.0, 1.1 * sample_size / count))
        sample = (own.where(F.pmod(F.xxhash64("node"), F.lit(2**31)) < part)
                  .select("vector").limit(sample_size).toPandas()["vector"])
        depth = max(0, math.ceil(math.log2(max(1.0, min(count / leaf_size, len(sample) / 8)))))
        unit = (_unit_rows(pa.array(sample.tolist())) if len(sample) else np.zeros((0, length)))
        forests[length] = Forest.fit(unit.astype(np.float32), trees, depth, math.sqrt(2 - 2 * threshold), seed), first
        first += trees << depth
    shared = spark.sparkContext.broadcast(forests)  # bounded by the sample's size
    sizes = (classes.mapInArrow(partial(_leaf_sizes, forests=shared), "leaf long, size long")
             .groupBy("leaf").agg(F.sum("size").alias("size")).collect())  # one row for each leaf
    blocks = np.ones(first, np.int64)
    for leaf, size in sizes:
        blocks[leaf] = -(-size // TILE)
    found = (classes.mapInArrow(partial(_route, forests=shared, blocks=spark.sparkContext.broadcast(blocks)), ROUTED)
             .repartition("tile").sortWithinPartitions("tile")
             .mapInArrow(partial(_compare, threshold=threshold), "node long, links long, low long")
             .groupBy("node", "low").agg(F.sum("links").alias("links")).checkpoint())
    groups = connected_components(found.select("node", "low"))
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (classes.join(totals, "node", "left").join(groups, "node", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return (rows.join(named, "vector", "left")
            .select("vec_id", F.when(F.col("vec_id").isNotNull(), F.coalesce("n_links", F.lit(0))).alias("n_links"),
                    F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def linked_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of the whole ``embeddings`` table at a cosine of 0.9 or more."""
    return linked_vectors(read_table(spark, base_dir, "embeddings"))
