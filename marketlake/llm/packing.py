"""Packing tokenized documents into training sequences of nearly equal length.

Each task packs the documents of its own partition, so nothing is shuffled. Documents
longer than a sequence give off full sequences first. What is left over is gathered into
blocks of a fixed number of sequences and divided by multiway differencing.
"""

from __future__ import annotations

import base64
import heapq
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tasks import bound_batches
from marketlake.tables import read_table

END_ID = 1
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


#: How a byte-level tokenizer splits text before it merges bytes.
SPLIT = (r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s""")
END_OF_TEXT = "<|endoftext|>"


def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    """A byte-level BPE encoding from a file of base64 tokens with their ranks.

    The end-of-text marker takes the id after the last rank. Where a text contains it, it
    becomes that id, as the tokenizers library does by default.
    """
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Divide ``sizes`` into ``windows`` groups of nearly equal sums (Karmarkar-Karp).

    Returns the positions in each group. Every size starts as a partition of its own. The
    two partitions with the widest spread are merged again and again, the fullest group of
    one with the emptiest of the other.
    """
    heap = []
    for i, size in enumerate(sizes):
        heap.append((-size, i, [size] + [0] * (windows - 1), [[i]] + [[] for _ in range(windows - 1)]))
    heapq.heapify(heap)
    if not heap:
        return [[] for _ in range(windows)]
    while len(heap) > 1:
        _, tie, loads, members = heapq.heappop(heap)
        _, _, others, other_members = heapq.heappop(heap)
        merged = sorted(((a + b, k) for k, (a, b) in enumerate(zip(loads, reversed(others)))),
                        reverse=True)
        low = merged[-1][0]
        groups = [members[k] + other_members[windows - 1 - k] for _, k in merged]
        heapq.heappush(heap, (low - merged[0][0], tie, [s - low for s, _ in merged], groups))
    return heap[0][3]


def fill_windows(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Divide pieces into the fewest windows of ``capacity``, as ``(piece, start, length)``.

    The window count rises whenever the pieces exceed the capacity of the windows. Where
    differencing leaves a window too full, the end of its largest piece moves to windows
    with room.
    """
    windows = max(1, -(-sum(sizes) // capacity))
    filled = [[(i, 0, sizes[i]) for i in group] for group in difference(sizes, windows)]
    excess = []
    for window in filled:
        over = sum(n for _, _, n in window) - capacity
        while over > 0:
            at = max(range(len(window)), key=lambda k: window[k][2])
            piece, start, length = window.pop(at)
            moved = min(over, length)
            if length > moved:
                window.append((piece, start, length - moved))
            excess.append((piece, start + length - moved, moved))
            over -= moved
    for window in filled:
        room = capacity - sum(n for _, _, n in window)
        while room > 0 and excess:
            piece, start, length = excess.pop()
            taken = min(room, length)
            window.append((piece, start, taken))
            if length > taken:
                excess.append((piece, start + taken, length - taken))
            room -= taken
    return [window for window in filled if window]


def _pack(batches: Iterable[pa.RecordBatch], tokenizer: str, capacity: int, block: int,
          ) -> Iterator[pa.RecordBatch]:
    encoding = load_encoding(tokenizer)
    end = END_ID.to_bytes(4, "little")
    sequence = TaskContext.get().partitionId() << 40
    pool: list[tuple[int | None, int, bytes, int]] = []  # doc_id, start, ids, document's tokens
    pooled = 0
    rows: list[tuple] = []

    def place(doc, start, ids, total, at, offset):
        rows.append((doc, start, len(ids) // 4, zlib.crc32(ids), total, at, offset))

    def flush(pieces):
        nonlocal sequence
        for window in fill_windows([len(p[2]) // 4 for p in pieces], capacity):
            offset = 0
            for piece, start, length in window:
                doc, first, ids, total = pieces[piece]
                place(doc, first + start, ids[4 * start:4 * (start + length)], total, sequence, offset)
                offset += length
            sequence += 1

    def drain():
        nonlocal rows
        columns = list(zip(*rows)) if rows else [[]] * 7
        rows = []
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all").tobytes() + end
            total = len(ids) // 4
            whole = total - total % capacity
            for start in range(0, whole, capacity):
                place(doc, start, ids[4 * start:4 * (start + capacity)], total, sequence, 0)
                sequence += 1
            if whole < total:
                pool.append((doc, whole, ids[4 * whole:], total))
                pooled += total - whole
            if pooled >= block * capacity:
                # The last piece is cut so that this block fills its windows exactly.
                doc, start, ids, total = pool.pop()
                rest = pooled - block * capacity
                kept = len(ids) // 4 - rest
                flush(pool + ([(doc, start, ids[:4 * kept], total)] if kept else []))
                pool = [(doc, start + kept, ids[4 * kept:], total)] if rest else []
                pooled = rest
        yield drain()
    if pool:
        flush(pool)
    yield drain()


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, block: int = 64,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return one row per piece of a document, with its place in a training sequence.

    A document's tokens are the ids of its text followed by an end id; null texts count as
    empty, so every row gives at least one token. ``start`` and ``length`` say which of
    the document's tokens the piece holds, ``sequence_id`` and ``offset`` where it lies.
    ``tokenizer`` is the path of a file of byte-level BPE ranks that every executor can read.
    Rows that repeat an id are packed one by one. Other columns are not read.
    """
    bound_batches(docs.sparkSession)
    return (docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.col(text_column).cast("string").alias("text"))
            .mapInArrow(partial(_pack, tokenizer=tokenizer, capacity=capacity, block=block), SCHEMA))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The whole ``documents`` table in sequences of at most 2048 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, base_dir, "documents"), tokenizer)
