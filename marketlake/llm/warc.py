"""Web archives written and read as a table of record chunks.

A payload travels as rows of record id and chunk number, never as one value, and each row
carries the digest of everything up to its end. Long payloads become WARC segments: a
first record and its continuations. A payload is always cut inside the text that starts a
WARC record, so no block contains it, and Spark's text reader can split archives at the
record starts without any false one.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tasks import bound_batches
from marketlake.session import new_work_dir
from marketlake.tables import read_table

MAGIC = "WARC/1.1\r\n"
GAP = "\r\n\r\n"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CHUNK = 1 << 20
FLUSH = 8 << 20
CHUNKS = ("page_id long, record string, chunk int, last boolean, digest string, "
          "payload_bytes long, payload_digest string, data binary")
SEGMENTS = ("page_id long, record string, chunk int, last boolean, record_type string, "
            "refers_to long, payload_bytes long, payload_digest string, data binary")


def _base32(digest) -> str:
    return base64.b32encode(digest.digest()).decode()


def split_payload(text: str, size: int = CHUNK) -> Iterator[bytes]:
    """Cut a payload into chunks of at most ``size`` characters, in UTF-8.

    None contains the start of a WARC record. An empty payload is one empty chunk.
    """
    start = 0
    while True:
        end = min(start + size, len(text))
        if (at := text.find(MAGIC, start, end)) >= 0:
            end = at + 4
        yield text[start:end].encode()
        start = end
        if start >= len(text):
            return


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(),
             "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)],
                                      [name for name, _ in fields])


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for page, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            sha, size = hashlib.sha1(), 0
            for data in split_payload(text.as_py() or ""):
                sha.update(data)
                size += len(data)
            rows.append((page, size, _base32(sha)))
        yield _batch(rows, "page_id long, payload_bytes long, payload_digest string")


def _chunks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    task, row = TaskContext.get().partitionId(), 0
    for batch, digests in ((b, next(_digests([b]))) for b in batches):
        rows, held = [], 0
        for page, text, total, digest in zip(batch.column(0).to_pylist(), batch.column(1),
                                             *(c.to_pylist() for c in digests.columns[1:])):
            row += 1
            sha, done = hashlib.sha1(), 0
            for number, data in enumerate(split_payload(text.as_py() or "", size), 1):
                sha.update(data)
                done += len(data)
                rows.append((page, f"{task}-{row}", number, done == total, _base32(sha), total, digest, data))
                held += len(data)
                if held >= FLUSH:
                    yield _batch(rows, CHUNKS)
                    rows, held = [], 0
        yield _batch(rows, CHUNKS)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   chunk: int = CHUNK, id_column: str = "page_id", text_column: str = "html") -> None:
    """Write one WARC record per page below ``folder``, as gzip-compressed archive files.

    Of pages with equal payloads, the one with the largest id is written as a response and
    the others as revisits that refer to it. Null payloads count as empty. Pages without an
    id are responses unless a page with an id has their payload. ``date`` is the capture
    time that the records name.
    """
    bound_batches(pages.sparkSession)
    plain = pages.select(F.col(id_column).cast("long").alias("page_id"),
                         F.col(text_column).cast("string").alias("text"))
    newest = (plain.mapInArrow(_digests, "page_id long, payload_bytes long, payload_digest string")
              .groupBy("payload_digest", "payload_bytes").agg(F.max("page_id").alias("newest")))
    rows = plain.mapInArrow(partial(_chunks, size=chunk), CHUNKS).join(
        newest, ["payload_digest", "payload_bytes"])
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("newest")), F.lit(False))
    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                    F.lit("#"), "record")
    first = F.col("chunk") == 1
    segmented = ~(first & F.col("last")) & ~revisit
    block = F.when(revisit, F.lit(b"")).when(first, F.concat(F.lit(HTTP), "data")).otherwise(F.col("data"))
    line = lambda key, value, when=None: (
        F.concat(F.lit(f"{key}: "), value.cast("string"), F.lit("\r\n")) if when is None
        else F.when(when, F.concat(F.lit(f"{key}: "), value.cast("string"), F.lit("\r\n"))).otherwise(""))
    header = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(revisit, "revisit").when(first, "response").otherwise("continuation")),
        line("WARC-Record-ID", F.concat(name, F.when(first, "").otherwise(
            F.concat(F.lit("/"), F.col("chunk").cast("string"))), F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("newest").cast("string"), F.lit(">")), revisit),
        line("WARC-Segment-Number", F.col("chunk"), segmented),
        line("WARC-Segment-Origin-ID", F.concat(name, F.lit(">")), segmented & ~first),
        line("WARC-Segment-Total-Length", F.col("payload_bytes") + len(HTTP), segmented & F.col("last")),
        line("WARC-Payload-Length", F.col("payload_bytes")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(GAP))
    (rows.where(~revisit | first)
     .select(F.concat(F.encode(header, "UTF-8"), block).cast("string").alias("value"))
     .write.text(folder, compression="gzip", lineSep=GAP))


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of one segment with their digest taken, segments of longer ones with their data."""
    for batch in batches:
        rows = []
        for value in batch.column(0):
            head, _, block = value.as_py().partition(GAP.encode())
            fields = dict(line.split(": ", 1) for line in
                          head.decode().removeprefix(MAGIC).split("\r\n") if ": " in line)
            block = block[:int(fields["Content-Length"])]
            kind = fields["WARC-Type"]
            number = int(fields.get("WARC-Segment-Number", 1))
            origin = fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"])
            page, _, record = origin.removeprefix("<urn:page:").removesuffix(">").partition("#")
            page = int(page) if page else None
            if kind == "revisit":
                refers = int(fields["WARC-Refers-To"].removeprefix("<urn:page:").removesuffix(">"))
                rows.append((page, record, 1, True, kind, refers, int(fields["WARC-Payload-Length"]),
                             fields["WARC-Payload-Digest"].removeprefix("sha1:"), None))
                continue
            if number == 1:
                block = block.partition(GAP.encode())[2]
            last = "WARC-Segment-Number" not in fields or "WARC-Segment-Total-Length" in fields
            alone = number == 1 and last
            rows.append((page, record, number, last, "response", None, len(block),
                         _base32(hashlib.sha1(block)) if alone else None, None if alone else block))
        yield _batch(rows, SEGMENTS)


def _resume(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest records from their segments in order, holding one segment at a time."""
    sha, size = hashlib.sha1(), 0
    for batch in batches:
        rows = []
        for page, record, number, last, data in zip(*(batch.column(i).to_pylist() for i in range(4)),
                                                    batch.column(8)):
            if number == 1:
                sha, size = hashlib.sha1(), 0
            sha.update(data.as_py())
            size += len(data.as_py())
            if last:
                rows.append((page, record, number, last, "response", None, size, _base32(sha), None))
        yield _batch(rows, SEGMENTS)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read archives back as one row per record, with length and digest of its whole payload.

    Both are taken from the payload itself for responses, and from the header for revisits.
    """
    bound_batches(spark)
    found = (spark.read.text(folder, lineSep=GAP + MAGIC).select(F.col("value").cast("binary"))
             .mapInArrow(_parse, SEGMENTS))
    whole = found.where("payload_digest IS NOT NULL")
    long = (found.where("payload_digest IS NULL").repartition("record")
            .sortWithinPartitions("record", "chunk").mapInArrow(_resume, SEGMENTS))
    return whole.union(long).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and return what the archives hold."""
    folder = new_work_dir(spark, "archives")
    write_archives(read_table(spark, base_dir, "pages"), folder)
    return read_archives(spark, folder)
