"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Two fingerprints within ``radius`` bits agree in at least one of ``radius + 1`` bit
blocks, and their population counts differ by ``radius`` at most. A tile therefore holds
the fingerprints that share one block value and one population count, together with those
whose count is up to ``radius`` lower. All other pairs of tiles are skipped without losing
a link. Inside a tile, numpy compares with exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.tasks import bound_batches, complete_groups, runs
from marketlake.tables import read_table

BITS = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A bit is set
    when more than half of the shingles' 64-bit hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = (zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(p), 42) for p in parts), dtype="<u8")
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        octets = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterable[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))],
                                         ["doc_id", "mark"])


def close_pairs(marks: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect all of ``marks`` lying within ``radius`` bits, one per mark at most.

    Marks must be sorted by population count. Each newly reached mark is compared once with
    the marks not reached yet whose population count is near enough.
    """
    counts = np.bitwise_count(marks).astype(np.int64)
    if len(marks) <= 1024:
        near = np.bitwise_count(marks[:, None] ^ marks[None, :]) <= radius
        if near.sum() == len(marks):
            return []
    left, links = np.arange(len(marks)), []
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            tile, reached = reached[:256], reached[256:]
            low, high = counts[tile].min() - radius, counts[tile].max() + radius
            start, end = np.searchsorted(counts[left], [low, high + 1])
            others = left[start:end]
            near = np.bitwise_count(marks[others][:, None] ^ marks[tile][None, :]) <= radius
            hit = near.any(axis=1)
            links += zip(others[hit].tolist(), tile[near[hit].argmax(axis=1)].tolist())
            left = np.concatenate([left[:start], others[~hit], left[end:]])
            reached = np.concatenate([reached, others[hit]])
    return links


def _tile_links(batches: Iterable[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for table in complete_groups(batches, "tile"):
        tiles = table["tile"].to_numpy()
        marks = table["mark"].to_numpy().view(np.uint64)
        starts, ends = runs(tiles)
        pairs = starts[(ends - starts) == 2]
        pairs = pairs[np.bitwise_count(marks[pairs] ^ marks[pairs + 1]) <= radius]
        a, b = [marks[pairs]], [marks[pairs + 1]]
        for s, e in zip(starts, ends):
            if e - s > 2:
                own = marks[s:e]
                own = own[np.argsort(np.bitwise_count(own), kind="stable")]
                if links := close_pairs(own, radius):
                    i, j = np.array(links).T
                    a.append(own[i])
                    b.append(own[j])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])


def _tiles(radius: int):
    """The tiles a fingerprint belongs to: its own and those of higher population counts."""
    blocks = radius + 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    found = []
    for i in range(blocks):
        width = edges[i + 1] - edges[i]
        value = F.shiftrightunsigned("mark", edges[i])
        value = value if width == BITS else value.bitwiseAND((1 << width) - 1)
        found += [F.xxhash64(F.lit(i), value, F.bit_count("mark") + F.lit(up))
                  for up in range(radius + 1)]
    return F.array(*found)


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id reachable over links, the document's own included.
    Null and empty texts have fingerprint zero and are linked like any other. Rows that
    repeat an id each get a result. A null id keeps its row and never names a component
    unless all its documents lack an id. Other columns of ``docs`` are not read.
    """
    bound_batches(docs.sparkSession)
    prints = (docs.select(F.col(id_column).cast("long").alias("doc_id"),
                          F.col(text_column).cast("string").alias("text"))
              .mapInArrow(partial(_fingerprints, shingle=shingle), "doc_id long, mark long")
              .checkpoint())
    links = (prints.select("mark").distinct()
             .select("mark", F.explode(_tiles(radius)).alias("tile"))
             .repartition("tile").sortWithinPartitions("tile")
             .mapInArrow(partial(_tile_links, radius=radius), "a long, b long"))
    groups = connected_components(links)
    firsts = prints.groupBy("mark").agg(F.min("doc_id").alias("first"))
    named = (firsts.join(groups, firsts["mark"] == groups["node"], "left")
             .select("mark", "first", F.coalesce("component", "mark").alias("root")).checkpoint())
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return (prints.join(named.select("mark", "root").join(smallest, "root"), "mark")
            .select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash groups of the whole ``documents`` table: 3-word shingles, at most 2 bits apart."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
