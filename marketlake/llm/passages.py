"""Passages that repeat across documents, found by short windows of words.

Windows of eight words are chosen by their content alone, so a copy shows the same ones
wherever it is pasted. A window that a document of a smaller id holds too is followed word
by word to both ends of the copy. Every window meets only the document that keeps it, so
the work grows with the text and not with the number of copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.tasks import bound_batches, free_names, own_columns, runs
from marketlake.tables import read_table

SPAN = 8
#: Of so many neighbouring windows at least one is compared; chosen ones leave no word between them.
REACH = 8
AROUND = REACH - 1
MOST_CHARS = 4_000_000
MOST_BITS = 27
PARTS = 64
SPACE = np.array([chr(c).isspace() for c in range(0x3002)])
MIX = np.uint64(0x9E3779B97F4A7C15)
NONE = np.uint64(2**64 - 1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def _over_neighbours(pick: np.ufunc, values: np.ndarray) -> np.ndarray:
    """``pick`` over each run of ``REACH`` (a power of two) neighbours."""
    step = 1
    while step < REACH:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _windows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, and per word its text, start, end and hash; then the chosen windows and their hashes.

    A window is chosen if its hash is the least of ``REACH`` neighbours, or if it opens or
    closes a sentence of at least its length.
    """
    for batch in batches:
        ids, texts = batch.column(0).to_numpy(), [t or "" for t in batch.column(1).to_pylist()]
        sizes = np.array([len(t) + 1 for t in texts], np.int64)
        slices = np.cumsum(sizes) // MOST_CHARS
        for s, e in zip(*runs(slices)):
            joined = "\n".join(texts[s:e])
            codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
            edges = np.flatnonzero(np.diff(SPACE[np.minimum(codes, len(SPACE) - 1)], prepend=True, append=True))
            start, end = edges[::2], edges[1::2]
            count = len(start) - SPAN + 1
            if count < 1:
                continue
            words = np.fromiter(map(xxhash.xxh64_intdigest, joined.lower().split()), np.uint64, len(start))
            firsts = np.cumsum(sizes[s:e]) - sizes[s:e]
            text = np.searchsorted(firsts, start, "right") - 1
            last = codes[end - 1]
            closes = (last == ord(".")) | (last == ord("!")) | (last == ord("?"))
            after = np.searchsorted(start, np.flatnonzero(codes == ord("\n")))
            closes[after[after > 0] - 1] = True
            rolled = np.zeros(count, np.uint64)
            for k in range(SPAN):
                rolled = _mix(rolled + words[k:k + count])
            inside = text[:count] == text[SPAN - 1:]
            rolled[~inside] = NONE
            least = _over_neighbours(np.minimum, np.pad(rolled, AROUND, constant_values=NONE))
            chosen = _over_neighbours(np.maximum, least) == rolled
            closed = np.cumsum(closes)
            whole = closed[SPAN - 2:-1] == closed[:count] - closes[:count]
            chosen |= whole & (np.append(True, closes[:count - 1]) | closes[SPAN - 1:])
            at = np.flatnonzero(chosen & inside)
            yield ids[s:e], text, start - firsts[text], end - firsts[text], words, at, rolled[at]


def _hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, text, _, _, _, at, hashes in _windows(batches):
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(ids[text[at]])],
                                         ["window", "doc_id"])


PLACES = "key long, doc_id long, word int, start int, near binary, edges binary"


def _fixed(rows: np.ndarray) -> pa.Array:
    """One binary value per row."""
    data = pa.py_buffer(np.ascontiguousarray(rows))
    return pa.Array.from_buffers(pa.binary(rows.shape[1] * rows.itemsize), len(rows), [None, data]).cast(pa.binary())


def _places(batches: Iterable[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Where the windows stand that may repeat, with the hashes and edges of the words around.

    A window that very many documents hold is dealt over ``PARTS`` keys, and the document
    that keeps it is present under each of them.
    """
    bitmap, common, keeps = shared.value
    mask = np.uint64(len(bitmap) * 8 - 1)
    before, behind = -np.arange(1, AROUND + 1), np.arange(SPAN, SPAN + AROUND)
    for ids, text, start, end, words, at, hashes in _windows(batches):
        bits = (hashes & mask).astype(np.int64)
        met = (bitmap[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)
        at, hashes = at[met], hashes[met]
        doc = ids[text[at]]
        key, copies = hashes.view(np.int64).copy(), np.ones(len(at), np.int64)
        part = _mix(doc.astype(np.uint64) + MIX) % np.uint64(PARTS)
        if len(common):
            found = np.minimum(np.searchsorted(common, key), len(common) - 1)
            spread = common[found] == key
            copies[spread & (keeps[found] == doc)] = PARTS
            row = np.repeat(np.arange(len(at)), copies)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
            part = np.where(copies[row] > 1, nth.astype(np.uint64), part[row])
            key = np.where(spread[row], _mix(hashes[row] + part + np.uint64(1)).view(np.int64), key[row])
            at, doc = at[row], doc[row]
        first = np.searchsorted(text, text[at])
        for i in range(0, len(at), 10_000):
            own = at[i:i + 10_000]
            around = own[:, None] + np.concatenate([before, behind])
            held = np.clip(around, 0, len(text) - 1)
            there = (held == around) & (text[held] == text[own][:, None])
            near = np.where(there, np.maximum(words[held].astype(np.uint32), 1), 0).astype(np.uint32)
            left, right = held[:, :AROUND], np.minimum(own[:, None] + np.arange(SPAN - 1, SPAN + AROUND), len(text) - 1)
            edges = np.concatenate([start[own][:, None] - start[left], end[right] - start[own][:, None]], axis=1)
            # Bytes of equal weight stand together, which compresses well.
            planes = edges.astype(np.int32).view(np.uint8).reshape(len(own), -1, 4).transpose(0, 2, 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[i:i + 10_000]), pa.array(doc[i:i + 10_000]),
                 pa.array((own - first[i:i + 10_000]).astype(np.int32)), pa.array(start[own].astype(np.int32)),
                 _fixed(near), _fixed(planes.reshape(len(own), -1))],
                ["key", "doc_id", "word", "start", "near", "edges"])


def _follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The copy around each window, followed in the first document that holds the window."""
    keeper = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        table = pa.Table.from_batches([batch] if keeper is None else [keeper, batch]).combine_chunks()
        starts, ends = runs(table["key"].to_numpy())
        lead = np.repeat(starts, ends - starts)
        keeper = table.slice(int(starts[-1]), 1).to_batches()[0]
        doc = table["doc_id"].to_numpy()
        copied = np.flatnonzero(doc != doc[lead])
        if not len(copied):
            continue
        near = np.frombuffer(b"".join(table["near"].to_pylist()), np.uint32).reshape(len(doc), 2, AROUND)
        same = (near[copied] == near[lead[copied]]) & (near[copied] > 0)
        left, right = np.cumprod(same, axis=2).sum(axis=2).T
        planes = np.frombuffer(b"".join(table["edges"].to_pylist()), np.uint8).reshape(len(doc), 4, -1)[copied]
        edges = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int32)[:, :, 0]
        row = np.arange(len(copied))
        word, start = (table[c].to_numpy()[copied] for c in ("word", "start"))
        back = np.where(left > 0, edges[row, left - 1], 0)
        columns = (word - left, word + SPAN + right, start - back, start + edges[row, AROUND + right])
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[copied]), *(pa.array(c.astype(np.int32)) for c in columns), pa.array(doc[lead[copied]])],
            ["doc_id", "word", "stop", "start", "end", "kept"])


COPIES = "doc_id long, word int, stop int, start int, end int, kept long"


def _repeating(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """A bitmap of the windows met twice, and the commonest ones with the documents that keep them.

    The bitmap only spares work: its size is bounded, and a bit set for nothing does no harm.
    """
    met = (texts.mapInArrow(_hashes, "window long, doc_id long").groupBy("window")
           .agg(F.count("*").alias("n"), F.min("doc_id").alias("kept")).where("n > 1").checkpoint())
    distinct, total = met.agg(F.count("*"), F.sum("n")).first()
    if not distinct:
        return None
    size = min(MOST_BITS, max(15, (32 * distinct).bit_length()))
    bit = F.col("window").bitwiseAND((1 << size) - 1) + 1
    blocks = (met.select(F.bitmap_bucket_number(bit).alias("block"), F.bitmap_bit_position(bit).alias("bit"))
              .repartition("block").groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    bitmap = np.zeros((1 << size - 15, 4096), np.uint8)
    for block, bits in blocks:
        bitmap[block - 1] = np.frombuffer(bits, np.uint8)
    common = met.where(F.col("n") > total / 2000).select("window", "kept").orderBy("window").collect()  # under 2000
    windows, keeps = np.array([tuple(r) for r in common], np.int64).reshape(-1, 2).T
    return bitmap.ravel(), windows, keeps


def repeated_passages(docs: DataFrame, least_words: int = 25, gap: int = 12, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Return the passages that documents share with documents of a smaller id.

    Each row has ``doc_id``, ``start`` and ``end`` (code points, end exclusive), ``words`` and
    ``kept_in``, the ids of the documents that keep the passage. All words of a row stand in
    those documents too; upper and lower case count as equal. Shared spans with at most
    ``gap`` other words between them count together, and are left alone when they have fewer
    than ``least_words`` words in all. Every shared run of 15 words is found, and of shorter
    ones at least those that open or close a sentence with eight words. Null and empty texts
    and rows without an id give no passage; rows that repeat an id are one document.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = (docs.where(F.col(id_column).isNotNull())
             .select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")))
    repeating = _repeating(texts)
    if repeating is None:
        copies = spark.createDataFrame([], COPIES)
    else:
        shared = spark.sparkContext.broadcast(repeating)
        copies = (texts.mapInArrow(partial(_places, shared=shared), PLACES)
                  .repartition("key").sortWithinPartitions("key", "doc_id", "word")
                  .mapInArrow(_follow, COPIES))

    by_place = Window.partitionBy("doc_id").orderBy("word", "stop")
    reached = F.max("stop").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    spans = (copies.withColumn("reached", reached)
             .withColumn("span", F.sum(F.when(F.col("word") <= F.col("reached"), 0).otherwise(1)).over(by_place))
             .groupBy("doc_id", "span")
             .agg(F.min("word").alias("word"), F.max("stop").alias("stop"), F.min("start").alias("start"),
                  F.max("end").alias("end"), F.array_sort(F.collect_set("kept")).alias("kept_in")))
    by_span = Window.partitionBy("doc_id").orderBy("span")
    far = F.col("word") - F.lag("stop").over(by_span) > gap
    return (spans.withColumn("far", far.cast("int")).withColumn("run", F.sum(F.coalesce("far", F.lit(0))).over(by_span))
            .withColumn("words", (F.col("stop") - F.col("word")).cast("long"))
            .withColumn("all", F.sum("words").over(Window.partitionBy("doc_id", "run")))
            .where(F.col("all") >= least_words)
            .select("doc_id", F.col("start").cast("long"), F.col("end").cast("long"), "words", "kept_in"))


def cut_passages(docs: DataFrame, passages: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Remove the given passages from the texts of ``docs``; all other columns stay."""
    doc, found = free_names(docs, "_doc", "_spans")
    spans = passages.groupBy(F.col("doc_id").alias(doc)).agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias(found))

    @F.udf("string", useArrow=True)
    def cut(text, spans):
        if text is None or spans is None:
            return text
        kept, at = [], 0
        for start, end in spans:
            kept.append(text[at:start])
            at = max(at, end)
        return "".join([*kept, text[at:]])

    joined = docs.join(spans, F.col(id_column) == F.col(doc), "left")
    return joined.withColumn(text_column, cut(F.col(text_column), found)).select(*own_columns(docs))


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages that repeat across the whole ``documents`` table."""
    return repeated_passages(read_table(spark, base_dir, "documents"))
