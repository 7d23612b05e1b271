"""Languages of web pages from several kinds of evidence, joined by Bayes' rule.

The text gives a likelihood by its character trigrams. The declared markup language and
the last part of the address count as much as they have proven to agree with the texts of
all pages. The prior is the mix of languages on the page's host, smoothed towards that of
its domain and of the whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tasks import bound_batches
from marketlake.tables import read_table

BUCKETS = 1 << 14
#: Elements whose content is no text, and how each ends.
HIDDEN = re.compile(r"(?ai)<(script|style)\b")
HIDDEN_ENDS = {name: re.compile(rf"(?ai)</{name}\s*>") for name in ("script", "style")}
#: No text counts for more than this many trigrams, since its trigrams depend on each other.
MOST_EVIDENCE = 30.0
SMOOTHING = 5.0


def visible_text(html: str) -> str:
    """A page without tags, comments, scripts and styles, each replaced by a space.

    One pass over the page: an ending that is missing once is not looked for again. What is
    never closed counts as a plain tag, or as text where no ``>`` follows.
    """
    kept, at, missing = [], 0, set()
    while (start := html.find("<", at)) >= 0:
        end = -1
        if html.startswith("<!--", start) and "comment" not in missing:
            end = html.find("-->", start + 4) + 3
            if end < 3:
                missing.add("comment")
                end = -1
        elif (hidden := HIDDEN.match(html, start)) and (name := hidden[1].lower()) not in missing:
            closing = HIDDEN_ENDS[name].search(html, hidden.end())
            if closing:
                end = closing.end()
            else:
                missing.add(name)
        if end < 0:
            end = html.find(">", start) + 1
            if not end:
                break
        kept.append(html[at:start])
        at = end
    return " ".join([*kept, html[at:]])


def _trigrams(text: str) -> np.ndarray:
    codes = np.frombuffer(f"  {text.lower()}  ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    mixed = codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA77) + codes[2:] * np.uint64(0xC2B2AE3D)
    return np.bincount((mixed >> np.uint64(7)).astype(np.int64) % BUCKETS, minlength=BUCKETS)


def train_profiles(docs: DataFrame, most_texts: int = 2000, text_column: str = "text",
                   lang_column: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and their log trigram frequencies, from at most ``most_texts`` texts each.

    Texts are chosen by a hash of the text. Rows without a language or text are left out.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).cast("string").alias("text"))
    rows = rows.where("lang IS NOT NULL AND text IS NOT NULL AND lang != ''")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, most_texts / n)))) if sizes else None
    if share is None:
        return [], np.zeros((0, BUCKETS))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[lang] = totals.get(lang, 0) + _trigrams(text.as_py())
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(total[at])],
                                             ["lang", "bucket", "n"])

    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    found = (chosen.mapInArrow(count, "lang string, bucket long, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())  # languages times buckets
    langs = sorted(sizes)
    counts = np.full((len(langs), BUCKETS), 0.5)
    counts[found["lang"].map(langs.index).to_numpy(int), found["bucket"].to_numpy(int)] += found["n"].to_numpy(float)
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True))


def _normalised(logs: Column) -> Column:
    top = F.array_max(logs)
    odds = F.transform(logs, lambda x: F.exp(x - top))
    total = F.aggregate(odds, F.lit(0.0), lambda a, x: a + x)
    return F.transform(odds, lambda x: x / total)


def _mix_by(rows: DataFrame, keys: list[str], languages: int, name: str) -> DataFrame:
    """Summed text posteriors per group, one value per language."""
    return rows.groupBy(*keys).agg(*(F.sum(F.col("text_odds")[i]).alias(f"_{i}") for i in range(languages))).select(
        *keys, F.array(*(F.col(f"_{i}") for i in range(languages))).alias(name))


def page_languages(pages: DataFrame, languages: list[str], profiles: np.ndarray, id_column: str = "page_id",
                   url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Return ``page_id, lang, probability, text_lang, declared, suffix`` for every row of ``pages``.

    Null and empty pages have no text evidence and take their language from the address.
    Where nothing speaks for a language, ties go to the first by name. A page's own text
    does not count in the prior of its host. Without any trained language, results are null.
    """
    bound_batches(pages.sparkSession)
    url, html = F.col(url_column).cast("string"), F.col(html_column).cast("string")
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    part = lambda n: F.substring_index(F.col("host"), ".", -n)
    rows = pages.select(
        F.col(id_column).cast("long").alias("page_id"), host.alias("host"),
        F.lower(F.regexp_extract(F.coalesce(html, F.lit("")), r"""(?is)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2,3})\b""", 1)).alias("declared"),
        html.alias("html")).withColumns({"domain": part(2), "suffix": part(1)})
    if not languages:
        return rows.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"),
                           F.lit(None).cast("string").alias("text_lang"), "declared", "suffix")
    shared = pages.sparkSession.sparkContext.broadcast(profiles)  # languages times buckets

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = []
            for page in batch.column(4):
                text = " ".join(visible_text(page.as_py() or "").split())
                counts = _trigrams(text) if text else np.zeros(BUCKETS)
                logs.append(shared.value @ counts * min(1.0, MOST_EVIDENCE / max(1, counts.sum())))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(logs, pa.list_(pa.float64()))],
                ["page_id", "host", "domain", "declared", "text_logs"])

    n = len(languages)
    weighed = (rows.select("page_id", "host", "domain", "declared", "html")
               .mapInArrow(weigh, "page_id long, host string, domain string, declared string, text_logs array<double>")
               .withColumns({"text_odds": _normalised(F.col("text_logs")), "suffix": part(1)}).checkpoint())

    each = lambda f: F.array(*(f(i) for i in range(n)))
    everywhere = _mix_by(weighed, [], n, "all_mix")
    size = lambda mix: reduce(lambda a, b: a + b, (F.col(mix)[i] for i in range(n)))
    joined = weighed.join(F.broadcast(everywhere))  # one row
    for keys, name in ((["declared"], "declared_mix"), (["suffix"], "suffix_mix"), (["domain"], "domain_mix"), (["host"], "host_mix")):
        joined = joined.join(_mix_by(weighed, keys, n, name), keys)
    overall = lambda i: (F.col("all_mix")[i] + 1) / (size("all_mix") + n)
    own = lambda mix, i: F.greatest(F.col(mix)[i] - F.col("text_odds")[i], F.lit(0.0))
    # The page's own share is taken out, so that no text counts twice.
    smooth = lambda mix, parent: lambda i: (own(mix, i) + SMOOTHING * parent(i)) / (size(mix) - 1 + SMOOTHING)
    prior = smooth("host_mix", smooth("domain_mix", overall))
    # What a declaration or suffix says: how much likelier it makes each language than usual.
    says = lambda mix, i: F.log(smooth(mix, overall)(i) / overall(i))
    logs = each(lambda i: F.col("text_logs")[i] + F.log(prior(i))
                + F.when(F.col("declared") != "", says("declared_mix", i)).otherwise(0.0)
                + F.when(F.col("suffix") != "", says("suffix_mix", i)).otherwise(0.0))
    names = F.array(*(F.lit(x) for x in languages))
    best = lambda odds: names[(F.array_position(odds, F.array_max(odds)) - 1).cast("int")]
    return joined.withColumn("odds", _normalised(logs)).select(
        "page_id", best(F.col("odds")).alias("lang"), F.array_max("odds").alias("probability"),
        best(F.col("text_odds")).alias("text_lang"), "declared", "suffix")


def web_page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Languages of the whole ``pages`` table, with text profiles from the ``documents`` table."""
    languages, profiles = train_profiles(read_table(spark, base_dir, "documents"))
    return page_languages(read_table(spark, base_dir, "pages"), languages, profiles)
