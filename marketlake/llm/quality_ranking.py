"""Document quality learnt from preferences between pairs of documents (Bradley-Terry).

A document's strength is a weighted sum of text features. The chance that one document is
better than another is the logistic function of the difference of their strengths, so the
weights come from logistic loss on feature differences between good and poor documents. All
pairs count: documents are gathered by strength, since a pair's loss depends on nothing else.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tasks import bound_batches
from marketlake.tables import read_table

CUT = 0.3
# Strengths are counted in this many bins per unit, those beyond FAR in the outermost ones.
BINS, FAR = 20, 30
BYTE_GROUPS = tuple(np.frombuffer(g, np.uint8) for g in (
    bytes(range(65, 91)), b"0123456789", b".,;:", b"!?", b"#*$%&|<>@^~_=+\\/{}[]", b" \t\n\r",
    bytes(range(128, 256))))


def features(text: str | None) -> np.ndarray:
    """Shares of kinds of bytes, repetition of words and lines, and sizes, over the whole text."""
    text = text or ""
    octets = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    size, n = max(1, octets.sum()), max(1, len(words))
    own = np.array([
        *(octets[g].sum() / size for g in BYTE_GROUPS),
        len(set(words)) / n, len(set(zip(words, words[1:]))) / n, sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / max(1, len(lines)), min(size / n, 40) / 10, math.log1p(len(words)) / 10,
        math.log1p(len(lines) / n)])
    return np.concatenate([own, own * own])


@dataclass(frozen=True)
class Ranking:
    """Weights of standardised features, and the strength at which documents pass."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0
    spread: float = 1.0

    def standard(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.scale, -8, 8)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 that reach ``CUT`` where the strength reaches the threshold."""
        logit = 4 * (self.standard(rows) @ self.weights - self.threshold) / self.spread + math.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["_id", "features"])


def _score(batches: Iterable[pa.RecordBatch], ranking: Ranking) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            rows = np.array([features(text.as_py()) for text in batch.column(1)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ranking.score(rows))], ["doc_id", "score"])


def _sums(batches: Iterable[pa.RecordBatch], ranking: Ranking | None) -> Iterator[pa.RecordBatch]:
    """One task's sums of the rows ``[1, features]``.

    With a ranking they are standardised and summed per kind (even keys: poor) and bin of
    strength; without one they are summed once per column, weighted by that column.
    """
    width = len(features("")) + 1
    sums = np.zeros((width if ranking is None else 2 * (2 * FAR * BINS + 1), width))
    for batch in batches:
        rows = batch.column(1).flatten().to_numpy().reshape(-1, width - 1)
        if ranking is None:
            rows = np.column_stack([np.ones(len(rows)), rows])
            sums += rows.T @ rows
        else:
            rows = ranking.standard(rows)
            place = np.rint((np.clip(rows @ ranking.weights, -FAR, FAR) + FAR) * BINS).astype(np.int64)
            good = batch.column(0).to_numpy(zero_copy_only=False)
            np.add.at(sums, 2 * place + good, np.column_stack([np.ones(len(rows)), rows]))
    keys = np.flatnonzero(sums[:, 0]) if ranking else np.arange(width)
    yield pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, sums[keys].T)], ["key", *map(str, range(width))])


def _total(known: DataFrame, ranking: Ranking | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Keys and sums of :func:`_sums` over all rows."""
    columns = ", ".join(f"`{i}` double" for i in range(len(features("")) + 1))
    found = known.mapInArrow(partial(_sums, ranking=ranking), f"key long, {columns}").groupBy("key").sum().toPandas()
    found = found.sort_values("key").to_numpy(np.float64)
    return found[:, 0].astype(np.int64), found[:, 2:]


def _pair_loss(keys: np.ndarray, sums: np.ndarray, weights: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Mean logistic loss over all pairs of a good and a poor document, and its slope.

    Documents of one bin count with their mean, which is within 1 / (2 * BINS) of their strengths.
    """
    (n, good), (m, poor) = ((part[:, 0], part[:, 1:] / part[:, :1]) for part in (sums[keys % 2 == 1], sums[keys % 2 == 0]))
    lead = (good @ weights)[:, None] - poor @ weights
    share = np.outer(n / n.sum(), m / m.sum())
    wrong = share / (1 + np.exp(np.clip(lead, -500, 500)))
    return (float((share * np.logaddexp(0, -lead)).sum() + penalty / 2 * weights @ weights),
            penalty * weights - wrong.sum(1) @ good + wrong.sum(0) @ poor)


def fit_ranking(known: DataFrame, steps: int = 60, penalty: float = 1e-3) -> Ranking:
    """Learn from every pair of a good and a poor document of ``known`` (``good, features``).

    Every step is one pass over the rows, which brings back sums per bin of strength. Steps follow
    the slope by the BFGS method. The threshold is the quantile of the strengths at the share of
    poor documents. With labels of one kind only there is nothing to prefer, and every document
    passes or none.
    """
    _, moments = _total(known)
    width = len(features(""))
    weights = np.zeros(width)
    if not len(moments) or not moments[0, 0]:
        return Ranking(weights, weights + 1, weights, -1.0)
    mean = moments[0, 1:] / moments[0, 0]
    covariance = moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(covariance), 0)) + 1e-6
    ranking = Ranking(mean, scale, weights)
    keys, sums = _total(known, ranking)
    if len(set(keys % 2)) < 2:
        return replace(ranking, threshold=-1.0 if keys[0] % 2 else 1.0)
    loss, slope = _pair_loss(keys, sums, weights, penalty)
    # The curvature where all strengths are equal.
    inverse = np.linalg.inv(covariance / np.outer(scale, scale) / 2 + (penalty + 1e-6) * np.eye(width))
    move = -inverse @ slope
    for _ in range(steps):
        tried = replace(ranking, weights=ranking.weights + move)
        new_keys, new_sums = _total(known, tried)
        new_loss, new_slope = _pair_loss(new_keys, new_sums, tried.weights, penalty)
        if new_loss > loss + 1e-7:
            move = move / 4
            continue
        turn, gain = new_slope - slope, loss - new_loss
        ranking, keys, sums, loss, slope = tried, new_keys, new_sums, new_loss, new_slope
        if gain < 1e-5:
            break
        if move @ turn > 0:
            side = np.eye(width) - np.outer(move, turn) / (move @ turn)
            inverse = side @ inverse @ side.T + np.outer(move, move) / (move @ turn)
        move = -inverse @ slope
    strength = sums[:, 1:] @ ranking.weights / sums[:, 0]
    order = np.argsort(strength)
    n, strength = sums[order, 0], strength[order]
    poor = sums[keys % 2 == 0, 0].sum()
    spread = math.sqrt(np.average((strength - np.average(strength, weights=n)) ** 2, weights=n)) + 1e-6
    rank = poor - poor / n.sum() + 0.5
    return replace(ranking, threshold=float(np.interp(rank, np.cumsum(n) - n / 2, strength)), spread=spread)


def train_ranking(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality") -> Ranking:
    """Fit a ranking on every labelled document.

    Null ids and labels are left out; an id labelled both ways counts as good. Labels meet the
    features, not the texts, so no text is shuffled.
    """
    bound_batches(docs.sparkSession)
    known = (labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
             .groupBy(F.col(id_column).cast("long").alias("_id")).agg((F.max(label_column) == 1).alias("good")))
    rows = (docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
            .mapInArrow(_features, "_id long, features array<double>"))
    return fit_ranking(rows.join(known, "_id").select("good", "features").checkpoint())


def quality_scores(docs: DataFrame, ranking: Ranking, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Return ``doc_id, score`` for every row of ``docs``; null texts count as empty.

    Scores lie between 0 and 1. Documents from 0.3 on pass.
    """
    bound_batches(docs.sparkSession)
    return (docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
            .mapInArrow(partial(_score, ranking=ranking), "doc_id long, score double"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table; every fifth id, by checksum, is held out."""
    docs, labels = (read_table(spark, base_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    ranking = train_ranking(docs, labels.where(~held_out))
    return quality_scores(docs, ranking).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
