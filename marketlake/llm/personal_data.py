"""Personal data in texts: fixed patterns, and terms that give protected values away.

A protected value is an e-mail, network address, card or phone number. A term reveals a
value as far as their pointwise mutual information reaches the information content of the
value itself: a name seen only beside one address identifies it as well as the address
does. Both are estimated from the numbers of distinct texts that hold the value, the term
and both of them near each other, over the whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tasks import bound_batches, free_names, own_columns
from marketlake.tables import read_table

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
GENERALISE_AT = 0.8
REMOVE_AT = 0.95
LEAST_CONTEXTS = 3
NEAR_WORDS = 10
BITMAP_BITS = 23
EDGES = ".,;:!?()[]{}<>\"'`*#$%&|"

DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
#: A run of digits is consumed whole even where no address follows, so each is read once.
ADDRESS = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"\S+")
FOUND = ("doc_id long, text_key long, spans array<struct<kind:string,start:int,end:int>>, "
         "near array<struct<entity:long,context:long,term:string>>")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Read outwards from each @, which gives the leftmost matches in linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            done = domain.end()
        else:
            done = max(done, at + 1)
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each e-mail, address, card and phone number, in that order."""
    spans = [("email", s, e) for s, e in _emails(text)]
    if not re.search("[0-9]", text):
        return spans
    for m in ADDRESS.finditer(text):
        if m[1] and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def _key(text: str) -> int:
    """The hash that Spark's xxhash64 gives a string."""
    digest = xxhash.xxh64_intdigest(text, 42)
    return digest - (digest >> 63 << 64)


def _contexts(text: str, spans: list[tuple[str, int, int]]) -> Iterator[dict]:
    """The terms within a few words of each protected value."""
    for kind, start, end in spans:
        # Words end at white space, so a slice with room for long words is enough.
        before = text[max(0, start - 40 * NEAR_WORDS):start].lower().split()[-NEAR_WORDS:]
        after = text[end:end + 40 * NEAR_WORDS].lower().split()[:NEAR_WORDS]
        entity, context = _key(f"{kind}:{text[start:end].lower()}"), _key(" ".join(before + after))
        for term in {w.strip(EDGES) for w in before + after}:
            if len(term) > 1 and not re.search("[0-9@]", term):
                yield {"entity": entity, "context": context, "term": term}


def _find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    near = pa.list_(pa.struct([("entity", pa.int64()), ("context", pa.int64()), ("term", pa.string())]))
    for batch in batches:
        spans, terms, keys = [], [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            own = pattern_spans(text)
            spans.append([{"kind": k, "start": s, "end": e} for k, s, e in own])
            terms.append(list(_contexts(text, own)))
            keys.append(_key(text))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(keys), pa.array(spans, span), pa.array(terms, near)],
            ["doc_id", "text_key", "spans", "near"])


def _bitmap(rows: DataFrame, hashed: Column) -> np.ndarray | None:
    """A bitmap of fixed size with a bit set for the hash in each row; None without rows."""
    mask = (1 << BITMAP_BITS) - 1
    bits = rows.select(hashed.bitwiseAND(mask).alias("bit")).distinct().toPandas()["bit"]
    if len(bits) == 0:
        return None
    found = np.zeros(1 << BITMAP_BITS, bool)
    found[bits.to_numpy()] = True
    return np.packbits(found, bitorder="little")


def _likely(text: str, bitmap: np.ndarray) -> list[str]:
    """The distinct terms of a text whose bit is set."""
    terms = list({w.strip(EDGES) for w in set(text.lower().split())})
    bits = np.fromiter((xxhash.xxh64_intdigest(t, 42) for t in terms), np.uint64, len(terms))
    bits = (bits & np.uint64((1 << BITMAP_BITS) - 1)).astype(np.int64)
    return [terms[i] for i in np.flatnonzero(bitmap[bits >> 3] >> (bits & 7).astype(np.uint8) & 1)]


def _revealing_terms(texts: DataFrame, found: DataFrame) -> DataFrame | None:
    """Terms with the share of a protected value's information that they disclose."""
    spark = texts.sparkSession
    near = found.select("text_key", F.explode("near").alias("n")).select("text_key", "n.*").distinct().checkpoint()
    known = (near.select("entity", "term", "context").distinct().groupBy("entity", "term").count()
             .where(F.col("count") >= LEAST_CONTEXTS).select("entity", "term"))
    pairs = (near.select("entity", "term", "text_key").distinct().groupBy("entity", "term")
             .agg(F.count("*").alias("both")).join(known, ["entity", "term"]).checkpoint())
    entities = near.select("entity", "text_key").distinct().groupBy("entity").agg(F.count("*").alias("entity_n"))
    bitmap = _bitmap(pairs, F.xxhash64("term"))
    if bitmap is None:
        return None
    copies = found.groupBy("text_key").count().checkpoint()
    copied = _bitmap(copies.where("count > 1"), F.col("text_key"))
    shared = spark.sparkContext.broadcast((bitmap, copied))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Term counts of texts that occur once; texts that may have copies are listed by key."""
        bitmap, copied = shared.value
        for batch in batches:
            once, listed = [], []
            for text in batch.column(1).to_pylist():
                terms, key = _likely(text or "", bitmap), _key(text or "")
                bit = key & (1 << BITMAP_BITS) - 1
                if copied is not None and copied[bit >> 3] >> (bit & 7) & 1:
                    listed.append((key, terms))
                else:
                    once += terms
            counted = pa.array(once, pa.string()).value_counts()
            keys = [None] * len(counted) + [k for k, _ in listed]
            terms = [[t] for t in counted.field("values").to_pylist()] + [t for _, t in listed]
            n = counted.field("counts").to_pylist() + [1] * len(listed)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(terms, pa.list_(pa.string())), pa.array(n, pa.int64())],
                ["text_key", "terms", "n"])

    counted = texts.mapInArrow(count, "text_key long, terms array<string>, n long").checkpoint()
    # Copies have equal lists, so one of each is enough.
    single = (counted.where("text_key IS NOT NULL").groupBy("text_key")
              .agg(F.first("terms").alias("terms"), F.first("n").alias("n")))
    terms = (counted.where("text_key IS NULL").unionByName(single).select(F.explode("terms").alias("term"), "n")
             .groupBy("term").agg(F.sum("n").alias("term_n")))
    total = F.lit(float(copies.count()))
    mutual = F.log(total * F.col("both") / (F.col("term_n") * F.col("entity_n")))
    return (pairs.join(entities, "entity").join(terms, "term")
            .where(F.col("entity_n") < total)
            .withColumn("disclosed", mutual / F.log(total / F.col("entity_n")))
            .where(F.col("disclosed") >= GENERALISE_AT)
            .groupBy("term").agg(F.max("disclosed").alias("disclosed")).checkpoint())


def _term_spans(texts: DataFrame, terms: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """Where the revealing terms stand, per document text."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                wanted = set(_likely(text or "", shared.value)) - {""}
                for m in WORD.finditer(text or "") if wanted else ():
                    if (term := m[0].lower().strip(EDGES)) in wanted:
                        start = m.start() + len(m[0]) - len(m[0].lstrip(EDGES))
                        rows.append((doc, _key(text), term, start, start + len(m[0].strip(EDGES))))
            columns = list(zip(*rows)) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "text_key", "term", "start", "end"])

    return (texts.mapInArrow(locate, "doc_id long, text_key long, term string, start int, end int")
            .join(terms, "term").groupBy("doc_id", "text_key")
            .agg(F.array_sort(F.collect_set(F.struct(
                F.when(F.col("disclosed") >= REMOVE_AT, f"{TERM}-remove").otherwise(TERM).alias("kind"),
                "start", "end"))).alias("terms")))


def personal_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return ``doc_id, text_key, spans`` for every row of ``docs``.

    ``spans`` lists ``kind, start, end`` (code points, end exclusive) by kind and then start:
    e-mails, network addresses, cards and phones, then revealing terms. A term is of kind
    ``term`` when it discloses at least 80 % of a value's information and is to be
    generalised, and of kind ``term-remove`` from 95 % on. It must stand near the value in
    three different contexts; copies of one context count once. Terms inside another span
    are left out. Null texts count as empty. Rows may repeat an id or have none.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    found = texts.mapInArrow(_find, FOUND).checkpoint()
    terms = _revealing_terms(texts, found)
    bitmap = None if terms is None else _bitmap(terms, F.xxhash64("term"))
    if bitmap is None:
        return found.drop("near")
    placed = _term_spans(texts, terms, bitmap).withColumnsRenamed({"doc_id": "_doc", "text_key": "_key"})
    free = F.filter("terms", lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return (found.join(placed, found["doc_id"].eqNullSafe(placed["_doc"]) & (found["text_key"] == placed["_key"]), "left")
            .select("doc_id", "text_key", F.when(F.col("terms").isNull(), F.col("spans"))
                    .otherwise(F.concat("spans", free)).alias("spans")))


def sanitise(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Replace personal data in the texts of ``docs``; all other columns stay.

    Protected values become their kind in angle brackets, revealing terms ``<TERM>``, and
    the most revealing ones are removed. Texts without personal data stay as they are.
    """
    doc, key, spans, text_key = free_names(docs, "_doc", "_key", "_spans", "_text_key")
    found = (personal_spans(docs, id_column, text_column).where(F.size("spans") > 0)
             .select(F.col("doc_id").alias(doc), F.col("text_key").alias(key), F.col("spans").alias(spans))
             .dropDuplicates([doc, key]))

    @F.udf("string", useArrow=True)
    def redact(text, spans):
        if not text or not spans:
            return text
        kept, at = [], 0
        for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
            if start >= at:
                kept += [text[at:start], "" if kind == f"{TERM}-remove" else f"<{kind.upper()}>"]
            at = max(at, end)
        return "".join([*kept, text[at:]])

    hashed = F.xxhash64(F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    joined = docs.withColumn(text_key, hashed).join(
        found, F.col(id_column).eqNullSafe(F.col(doc)) & (F.col(text_key) == F.col(key)), "left")
    return joined.withColumn(text_column, redact(F.col(text_column), spans)).select(*own_columns(docs))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of personal data in the whole ``documents`` table."""
    spans = personal_spans(read_table(spark, base_dir, "documents"))
    of = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: ~s["kind"].startswith(TERM))
    return spans.select("doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
