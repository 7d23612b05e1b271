"""Packing whole documents into as few training sequences as possible.

Documents are first put where they fit best. A local search then exchanges documents
between underfull sequences. Every exchange makes the fuller of two sequences fuller still,
so the sum of squared fills rises until sequences run empty.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.packing import load_encoding
from marketlake.llm.tasks import bound_batches
from marketlake.tables import read_table

END_ID = 0
PIECES = "doc_id long, piece long, start long, length long, ids_crc32 long"


class Shelf:
    """Items by an integer key, with the largest key up to a bound found in one step."""

    def __init__(self, most: int):
        self.items: list[dict[int, None]] = [{} for _ in range(most + 1)]
        self.keys = 0  # bit k is set while items with key k are present

    def add(self, key: int, item: int) -> None:
        self.items[key][item] = None
        self.keys |= 1 << key

    def remove(self, key: int, item: int) -> None:
        del self.items[key][item]
        if not self.items[key]:
            self.keys ^= 1 << key

    def take(self, key: int) -> int:
        """Remove and return the item that was added last under ``key``."""
        item, _ = self.items[key].popitem()
        if not self.items[key]:
            self.keys ^= 1 << key
        return item

    def largest(self, bound: int) -> int:
        """The largest key from 1 to ``bound`` that has items, or 0."""
        return max((self.keys & (2 << bound) - 2).bit_length() - 1, 0)


def best_fit(sizes: list[int], capacity: int, order: Iterable[int]) -> list[list[int]]:
    """Put each item, in the given order, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    open_bins = Shelf(capacity)  # keyed by fill
    for item in order:
        fill = open_bins.largest(capacity - sizes[item])
        if fill:
            at = open_bins.take(fill)
            bins[at].append(item)
        else:
            at = len(bins)
            bins.append([item])
        if fill + sizes[item] < capacity:
            open_bins.add(fill + sizes[item], at)
    return bins


def exchange(bins: list[list[int]], sizes: list[int], capacity: int) -> list[list[int]]:
    """Exchange items between underfull bins until they are full or no exchange helps.

    The fullest open bin is filled first. It takes one item from another open bin and gives
    back none (a move), one or two, whichever leaves the least room. All other open bins are
    at most as full, so each exchange raises the sum of squared fills. Items never exceed
    ``capacity``; every item is in exactly one of the bins returned.
    """
    held = [set(b) for b in bins]
    fills = [sum(sizes[i] for i in b) for b in bins]
    home = {i: at for at, b in enumerate(bins) for i in b}
    waiting, offered = Shelf(capacity), Shelf(capacity)
    for at, fill in enumerate(fills):
        if 0 < fill < capacity:
            waiting.add(fill, at)
            for i in held[at]:
                offered.add(sizes[i], i)
    while fill := waiting.largest(capacity):
        at = waiting.take(fill)
        for i in held[at]:
            offered.remove(sizes[i], i)
        while room := capacity - fills[at]:
            own = {sizes[i]: i for i in sorted(held[at], reverse=True)}  # one item of each size
            best, taken, given = 0, 0, ()
            for count in range(3):
                for back in combinations(own.values(), count):
                    less = sum(sizes[i] for i in back)
                    size = offered.largest(min(room + less, capacity))
                    if size - less > best:
                        best, taken, given = size - less, size, back
                        if best == room:
                            break
                if best == room:
                    break
            if not best:
                break
            new = offered.take(taken)
            other = home[new]
            waiting.remove(fills[other], other)
            held[other].remove(new)
            held[at].add(new)
            home[new] = at
            for i in given:
                held[at].remove(i)
                held[other].add(i)
                home[i] = other
                offered.add(sizes[i], i)
            fills[at] += best
            fills[other] -= best
            if fills[other]:
                waiting.add(fills[other], other)
    return [sorted(b) for b in held if b]


def pack_whole(sizes: list[int], capacity: int) -> list[list[int]]:
    """Divide items into few bins: best fit, then exchanges for as long as bins run empty.

    The search starts from the items as they come and, unless that gives the fewest bins
    possible, once more from the longest item to the shortest.
    """
    fewest = -(-sum(sizes) // capacity)
    found: list[list[int]] = []
    for order in range(len(sizes)), sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        bins, before = best_fit(sizes, capacity, order), len(sizes) + 1
        while fewest < len(bins) < before:
            before = len(bins)
            bins = exchange(bins, sizes, capacity)
        if not found or len(bins) < len(found):
            found = bins
        if len(found) == fewest:
            break
    return found


def _pieces(batches: Iterable[pa.RecordBatch], tokenizer: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encoding = load_encoding(tokenizer)
    end = END_ID.to_bytes(4, "little")
    for batch in batches:
        rows = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all").tobytes() + end
            total = len(ids) // 4
            edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
            rows += [(doc, n, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for n, (a, b) in enumerate(zip(edges, edges[1:]))]
        columns = zip(*rows) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                         ["doc_id", "piece", "start", "length", "ids_crc32"])


def _place(batches: Iterable[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Pack the pieces of one partition; only their lengths are looked at."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    sizes = table["length"].to_pylist()
    bins = pack_whole(sizes, capacity)
    order = np.concatenate(bins)
    lengths = np.array(sizes)[order]
    counts = np.array([len(b) for b in bins])
    before = np.cumsum(lengths) - lengths
    starts = np.repeat(before[np.cumsum(counts) - counts], counts)
    number = np.repeat(np.arange(len(bins)), counts) + (TaskContext.get().partitionId() << 40)
    placed = (table.take(pa.array(order)).append_column("sequence_id", pa.array(number))
              .append_column("offset", pa.array(before - starts)))
    yield from placed.to_batches(10_000)


def pack_best_fit(docs: DataFrame, tokenizer: str, capacity: int = 2048, block: int = 50_000,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return one row per piece of a document, with its place in a training sequence.

    A document's tokens are the ids of its text followed by an end id; null texts count as
    empty, so every row gives a piece. Only documents longer than ``capacity`` are cut: all
    their pieces are full but the first, which may be shorter. ``start`` and ``length`` say
    which tokens a piece holds, ``sequence_id`` and ``offset`` where it lies. ``tokenizer`` is
    the path of a file of byte-level BPE ranks that every executor can read. Rows that repeat
    an id are packed one by one. Other columns are not read.

    Texts stay where they are. Only the lengths of the pieces are dealt out, about ``block``
    of them to a task, which bounds its memory and leaves at most about one underfull
    sequence for each.
    """
    bound_batches(docs.sparkSession)
    pieces = (docs.select(F.col(id_column).cast("long").alias("doc_id"),
                          F.col(text_column).cast("string").alias("text"))
              .mapInArrow(partial(_pieces, tokenizer=tokenizer, capacity=capacity), PIECES).checkpoint())
    blocks = -(-pieces.count() // block) or 1
    return (pieces.repartition(blocks)
            .mapInArrow(partial(_place, capacity=capacity), PIECES + ", sequence_id long, offset long")
            .withColumn("piece", F.col("piece").cast("int")))


def best_fit_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The whole ``documents`` table in sequences of at most 2048 tokens, cut only where it must be."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_best_fit(read_table(spark, base_dir, "documents"), tokenizer)
