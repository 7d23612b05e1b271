"""Rule-based quality filtering with thresholds that follow each language and source.

Everything here is built from DataFrame functions, so it runs inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.tables import read_table

SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """Reject documents whose ``measure`` lies far above what their group usually has.

    The threshold is the group's median, plus ``spread`` times the distance from the median
    to the upper ``quantile``, but at least ``slack`` above the median, so that a group of
    nearly equal documents does not reject the first that differs.
    """

    measure: str
    quantile: float
    spread: float
    slack: float


RULES = (
    Rule("word_length", 0.75, 10.0, 0.5),
    Rule("word_density", 0.75, 10.0, 0.02),
    Rule("symbol_share", 0.75, 3.0, 0.05),
    Rule("repeat_share", 0.9, 25.0, 0.2),
    Rule("line_share", 0.9, 3.0, 0.4),
)
SKETCH_SIZE = 400
PRIOR_ROWS = 200


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


def text_measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the measures that the rules use to every row of ``docs``; null counts as empty.

    ``n_words`` and ``word_chars`` count the words and the code points in them,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines`` the lines that have a word,
    ``n_dup_lines`` those equal to an earlier line, and ``n_repeat_words`` the words inside
    three-word windows that occur twice or more. Windows are compared by a 64-bit hash.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACE)) != "")
    counted = docs.withColumns({
        "_words": words, "_lines": lines,
        "word_chars": F.length(F.translate(text, SPACE, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
    })
    starts = F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0)))
    windows = F.transform(starts, lambda w, i: F.struct(
        F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"), i.alias("i")))
    sorted_windows = counted.withColumns({
        "_windows": F.sort_array(windows),
        "n_words": F.size("_words").cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    }).drop("_words", "_lines")

    def repeated(window: Column, k: Column) -> Column:
        same = lambda other: F.coalesce(F.get("_windows", other)["h"] == window["h"], F.lit(False))
        return same(k - 1) | same(k + 1)

    positions = F.sort_array(F.transform(F.filter("_windows", repeated), lambda w: w["i"]))
    covered = F.aggregate(
        positions, F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda seen, i: F.struct(i.alias("last"),
                                 (seen["n"] + F.least(F.lit(3), i - seen["last"])).alias("n")),
        lambda seen: seen["n"])
    return sorted_windows.withColumn("n_repeat_words", covered).drop("_windows")


def group_limits(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row of thresholds (``max_<measure>``) per ``_lang`` and ``_source``.

    Each comes from mergeable quantile sketches. A source's own threshold counts with its
    number of rows and that of its language with ``PRIOR_ROWS``; the language's is blended
    with the one of all rows in the same way. Thresholds thus move smoothly as a group grows.
    """
    names = [r.measure for r in rules]
    by_source = measured.groupBy("_lang", "_source").agg(
        F.count("*").alias("n"),
        *(F.kll_sketch_agg_double(m, F.lit(SKETCH_SIZE)).alias(m) for m in names)).checkpoint()
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in names)]

    def limits(sketches: DataFrame, prefix: str) -> DataFrame:
        keys = [c for c in sketches.columns if c not in (*names, "n")]
        return sketches.select(*keys, F.col("n").alias(f"{prefix}_n"), *(
            (_quantile(r.measure, 0.5) + F.greatest(
                (_quantile(r.measure, r.quantile) - _quantile(r.measure, 0.5)) * r.spread,
                F.lit(r.slack))).alias(f"{prefix}_{r.measure}") for r in rules))

    def blend(prefix: str, measure: str, wider: Column) -> Column:
        n = F.col(f"{prefix}_n")
        return (n * F.col(f"{prefix}_{measure}") + PRIOR_ROWS * wider) / (n + PRIOR_ROWS)

    own = limits(by_source, "own").withColumn("_all", F.lit(1))
    lang = limits(by_source.groupBy("_lang").agg(*merged), "lang")
    overall = limits(by_source.groupBy(F.lit(1).alias("_all")).agg(*merged), "all")
    both = own.join(lang, own["_lang"].eqNullSafe(lang["_lang"])).drop(lang["_lang"])
    return both.join(overall, "_all").select("_lang", "_source", *(
        blend("own", m, blend("lang", m, F.col(f"all_{m}"))).alias(f"max_{m}") for m in names))


def _quantile(sketch: str, rank: float) -> Column:
    return F.kll_sketch_get_quantile_double(sketch, F.lit(rank))


def quality_verdicts(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id",
                     text_column: str = "text", lang_column: str = "lang",
                     source_column: str = "source") -> DataFrame:
    """Return one verdict row per row of ``docs``: its id, measures, ``base_failed``, ``kept``.

    ``base_failed`` marks documents under 50 words and those with over half of their words
    in repeated windows. Of the others, ``kept`` is false where a measure exceeds the
    threshold of the document's language and source. Null languages and sources are groups
    of their own; null texts count as empty. Repeated rows each get a verdict.
    Documents that fail the base rules do not count towards the thresholds.
    """
    base = text_measures(docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("_text"),
        F.col(lang_column).cast("string").alias("_lang"),
        F.col(source_column).cast("string").alias("_source")), "_text").drop("_text")
    measured = base.withColumns({
        "word_length": _share("word_chars", "n_words"),
        "word_density": _share("n_words", "word_chars"),
        "symbol_share": _share("n_symbols", "word_chars"),
        "repeat_share": _share("n_repeat_words", "n_words"),
        "line_share": _share("n_dup_lines", "n_lines"),
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    }).checkpoint()
    limits = group_limits(measured.where("NOT base_failed"), rules)
    within = F.lit(True)
    for rule in rules:
        within = within & (F.col(rule.measure) <= F.col(f"max_{rule.measure}"))
    joined = measured.alias("m").join(
        limits.alias("t"), F.col("m._lang").eqNullSafe(F.col("t._lang"))
        & F.col("m._source").eqNullSafe(F.col("t._source")), "left")
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & within).alias("kept"))


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdicts of the quality rules for the whole ``documents`` table."""
    return quality_verdicts(read_table(spark, base_dir, "documents"))
