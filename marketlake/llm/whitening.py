"""Whitening of vectors through the exact characteristic polynomial of their scatter.

Coordinates are integers, so the scatter matrix is exact. Its characteristic polynomial is
found modulo many primes, by one Hessenberg reduction each, and put together by the Chinese
remainder theorem. All roots are real, so sign changes count them exactly and bisection
gives them to any precision. An inverse iteration for each root then gives its component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from functools import partial
from math import comb, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.tables import read_table

DIGITS = 50  # of each root, relative to the trace
EXACT = 2**53  # integers up to here are exact as doubles
RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def _by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the vectors of each length, without the empty ones."""
    lengths = column.value_lengths().to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        at = np.flatnonzero(lengths == length)
        yield at, column.take(pa.array(at)).flatten().to_numpy().reshape(-1, length)


def _largest(x: np.ndarray) -> int:
    return max(int(x.max()), -int(x.min()))


def products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` as exact Python integers."""
    step = EXACT // max(_largest(x), 1) ** 2
    if step < 16:
        return x.astype(object).T @ x.astype(object)
    total = np.zeros((x.shape[1], x.shape[1]), object)
    for i in range(0, len(x), step):
        part = x[i:i + step].astype(np.float64)
        total += (part.T @ part).astype(np.int64)
    return total


def _partial_products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per vector length, this task's products of coordinates, with a constant 1 before them."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, x in _by_length(batch.column(0)):
            x = np.concatenate([np.ones((len(x), 1), np.int64), x], axis=1)
            totals[x.shape[1]] = totals.get(x.shape[1], 0) + products(x)
    yield from _matrix_rows({(size, row): values for size, total in totals.items() for row, values in enumerate(total)})


def _added_products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for size, row, values in zip(*(c.to_pylist() for c in batch.columns)):
            totals[size, row] = totals.get((size, row), 0) + np.array([int(v) for v in values], object)
    yield from _matrix_rows(totals)


def _matrix_rows(totals: dict[tuple[int, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
    keys = list(totals)
    yield pa.RecordBatch.from_arrays(
        [pa.array([k[0] for k in keys], pa.int32()), pa.array([k[1] for k in keys], pa.int32()),
         pa.array([[str(v) for v in totals[k]] for k in keys], pa.list_(pa.string()))], ["size", "row", "sums"])


def primes_below(bound: int) -> Iterator[int]:
    """Primes under ``bound`` (at most 2**32), falling."""
    for n in range(bound - 1 | 1, 61, -2):
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        for base in 2, 7, 61:  # these three prove every number of 32 bits
            power = pow(base, odd, n)
            if power != 1 and all(pow(power, 1 << i, n) != n - 1 for i in range(twos)):
                break
        else:
            yield n


def characteristic_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo a prime under 2**31, the constant one first."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        at = k + 1 + below[0]
        h[[k + 1, at]] = h[[at, k + 1]]
        h[:, [k + 1, at]] = h[:, [at, k + 1]]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1]) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % p).sum(axis=1)) % p
    found = np.zeros((size + 1, size + 1), np.int64)  # polynomials of the leading blocks
    found[0, 0] = 1
    chains = np.ones(size, np.int64)  # products of the entries below the diagonal
    for k in range(size):
        if k:
            chains[:k] = chains[:k] * h[k, k - 1] % p
        found[k + 1, 1:] = found[k, :-1]
        weights = h[:k + 1, k] * np.append(chains[:k], 1) % p
        found[k + 1] = (found[k + 1] - (weights[:, None] * found[:k + 1] % p).sum(axis=0)) % p
    return found[size]


def _residues(batches: Iterable[pa.RecordBatch], matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [characteristic_modulo(matrix, p).tolist() for p in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["prime", "residues"])


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Coefficients of det(x - scatter), the constant one first; one prime at a time on the executors.

    ``scatter`` is a positive semidefinite matrix of integers. Its trace bounds every
    coefficient, which tells how many primes determine them.
    """
    size, trace = len(scatter), int(np.trace(scatter))
    most = max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    chosen, modulus = [], 1
    for p in primes_below(2**31):
        if modulus > 2 * most:
            break
        chosen.append(p)
        modulus *= p
    tasks = min(len(chosen), spark.sparkContext.defaultParallelism)
    rows = (spark.createDataFrame([(p,) for p in chosen], "prime long").repartition(tasks)
            .mapInArrow(partial(_residues, matrix=scatter), "prime long, residues array<long>").collect())
    total = [0] * (size + 1)
    for p, residues in rows:
        others = modulus // p
        weight = others * pow(others, -1, p)
        total = [(t + weight * r) % modulus for t, r in zip(total, residues)]
    return [t - modulus if 2 * t > modulus else t for t in total]


def largest_roots(polynomial: list[int], count: int, bound: int, bits: int) -> list[int]:
    """The largest ``count`` roots times ``2**bits``, rounded down, falling and with repeats.

    All roots must be real and between 0 and ``bound``. Then a polynomial has exactly as many
    roots above a point as its expansion around that point has changes of sign.
    """
    size = len(polynomial) - 1
    scaled = [c << bits * (size - k) for k, c in enumerate(polynomial)]

    def above(point: int) -> int:
        shifted = scaled.copy()
        for i in range(size):
            for j in range(size - 1, i - 1, -1):
                shifted[j] += point * shifted[j + 1]
        signs = [c > 0 for c in shifted if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def positive(point: int) -> bool:
        value = 0
        for c in reversed(scaled):
            value = value * point + c
        return value > 0

    known = {0: above(0), bound + 1 << bits: 0}  # roots above the points tried so far
    found = []
    for nth in range(1, count + 1):
        if nth > known[0]:
            found.append(0)
            continue
        low = max(p for p, n in known.items() if n >= nth)
        high = min(p for p, n in known.items() if n < nth)
        while high - low > 1 and known[low] - known[high] > 1:
            middle = low + high >> 1
            known[middle] = above(middle)
            low, high = (middle, high) if known[middle] >= nth else (low, middle)
        sign = known[low] % 2 == 0
        while high - low > 1:  # one root is left, where the sign changes
            middle = low + high >> 1
            low, high = (middle, high) if positive(middle) == sign else (low, middle)
        found.append(low)
    return found


def null_vector(matrix: np.ndarray, root: Decimal, others: list[np.ndarray], tiny: Decimal) -> np.ndarray:
    """The unit vector that ``matrix - root`` maps nearly to zero, at right angles to ``others``.

    One step of inverse iteration: the root is so exact that its direction outweighs all else.
    """
    size = len(matrix)
    start = np.array([Decimal(int(v)) for v in np.random.default_rng(len(others)).integers(1, 1000, size)], object)
    for other in others:
        start = start - other * (other @ start)
    a = np.concatenate([matrix - root * np.eye(size, dtype=int), start[:, None]], axis=1)
    for k in range(size):
        at = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, at]] = a[[at, k]]
        a[k, k] = a[k, k] or tiny
        a[k + 1:, k:] = a[k + 1:, k:] - (a[k + 1:, k] / a[k, k])[:, None] * a[k, k:]
    found = np.array([Decimal(0)] * size, object)
    for k in reversed(range(size)):
        found[k] = (a[k, size] - a[k, k + 1:size] @ found[k + 1:]) / a[k, k]
    for _ in range(2):
        found = found / (found @ found).sqrt()
        for other in others:
            found = found - other * (other @ found)
    found = found / (found @ found).sqrt()
    return found if found[np.argmax(np.abs(found))] > 0 else -found


@dataclass(frozen=True)
class Whitening:
    """How vectors of one length are whitened."""

    n: int  # distinct vectors that it was fitted on
    sums: list[int]
    weights: np.ndarray  # dimensions, components; zero for components without variance
    varies: np.ndarray
    explained: np.ndarray
    identity_error: float | None

    @classmethod
    def fit(cls, spark: SparkSession, sums: np.ndarray, components: int) -> Whitening:
        """From the products of all coordinates, with a constant 1 before them."""
        n, first = int(sums[0, 0]), sums[0, 1:]
        scatter = n * sums[1:, 1:] - np.outer(first, first)  # n * n times the covariance
        size, trace = len(scatter), int(np.trace(scatter))
        count = min(components, size)
        roots, bits = [0] * count, 0
        if trace:
            bits = max(0, int(DIGITS * 3.33) - trace.bit_length())
            roots = largest_roots(characteristic_polynomial(spark, scatter), count, trace, bits)
        weights, found = np.zeros((size, count)), []
        with localcontext() as context:
            context.prec = DIGITS + 20
            exact = np.array([[Decimal(int(v)) for v in row] for row in scatter], object)
            values = [Decimal(r) / (1 << bits) for r in roots]
            for k, value in enumerate(values):
                if value:
                    found.append(null_vector(exact, value, found, Decimal(trace).scaleb(-DIGITS - 10)))
                    weights[:, k] = (found[-1] * (n / value.sqrt())).astype(np.float64)
            error = None
            if found:
                used = np.array([[Decimal(w) for w in row[:len(found)]] for row in weights.tolist()], object)
                spread = used.T @ exact @ used / (n * n) - np.eye(len(found), dtype=int)
                error = float(np.abs(spread).max())
            explained = np.array([float(v / trace) if trace else np.nan for v in values])
        return cls(n, [int(s) for s in first], weights, np.array(roots) > 0, explained, error)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The sum of (n * x - sums) ** 2 per vector; None where it exceeds a long."""
        whole = np.array([s // self.n for s in self.sums], object)
        rest = np.array([s % self.n for s in self.sums], object)
        near = x.astype(object) - whole
        if len(near) and max(_largest(near), self.n) ** 2 * len(rest) < 2**62:
            near, rest = near.astype(np.int64), rest.astype(np.int64)
        squares, mixed = (near * near).sum(axis=1).tolist(), (near * rest).sum(axis=1).tolist()
        last = sum(int(r) ** 2 for r in rest)
        exact = [self.n ** 2 * s - 2 * self.n * m + last for s, m in zip(squares, mixed)]
        return [v if v < 2**63 else None for v in exact]

    def whiten(self, x: np.ndarray) -> np.ndarray:
        whole = np.array([s // self.n for s in self.sums], object)
        rest = np.array([s % self.n / self.n for s in self.sums])
        near = x.astype(object) - whole if _largest(x) > 2**61 else x - whole.astype(np.int64)
        return (near.astype(np.float64) - rest) @ self.weights


def _whiten(batches: Iterable[pa.RecordBatch], models) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, x in _by_length(batch.column(1)):
            model = models.value[x.shape[1]]
            count = len(model.explained)
            ids = batch.column(0).take(pa.array(np.repeat(at, count)))
            values = model.whiten(x).ravel()
            unknown = ~np.tile(model.varies, len(x))
            share = np.tile(model.explained, len(x))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(values), model.n)),
                 pa.array(model.deviations(x), pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), count))),
                 pa.array(values, mask=unknown), pa.array(share, mask=np.isnan(share)),
                 pa.array([model.identity_error] * len(values), pa.float64())],
                [c.split()[0] for c in RESULT.split(", ")])


def whiten_vectors(vectors: DataFrame, components: int = 16, scale: float = 64.0, id_column: str = "vec_id",
                   vector_column: str = "embedding") -> DataFrame:
    """Return every vector's coordinate along each principal component, with unit variance.

    Vectors that are null or hold null or non-finite entries are left out, as are empty ones.
    Entries become integers, rounded down in steps of ``1 / scale``; those beyond a long take
    its largest or smallest value. Each distinct vector counts once in the fit (``n`` of
    them), however often it occurs. Vectors of different lengths are fitted apart.

    One row per vector and component: ``component`` from 1, by falling variance; ``deviation``,
    the vector's squared distance from the mean times ``n * n``, exact (null beyond a long);
    ``whitened``; ``explained``, the component's share of all variance; ``identity_error``,
    how far the covariance of the whitened vectors is from the identity. Where a component
    has no variance, ``whitened`` is null. Rows that repeat an id, or have none, stay.

    The driver and every task hold square matrices of the vectors' length, never vectors.
    """
    spark = vectors.sparkSession
    value = F.col(vector_column).cast("array<double>")
    usable = F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = (vectors.where(usable)
            .select(F.col(id_column).cast("long").alias("vec_id"), F.transform(value, lambda c: F.floor(c * scale)).alias("x")))
    schema = "size int, row int, sums array<string>"
    sums = (rows.select("x").distinct().mapInArrow(_partial_products, schema)
            .repartition("size", "row").mapInArrow(_added_products, schema).orderBy("size", "row").collect())
    models = {}
    for size in sorted({r["size"] for r in sums}):
        own = np.array([[int(v) for v in r["sums"]] for r in sums if r["size"] == size], object)
        models[size - 1] = Whitening.fit(spark, own, components)
    return rows.mapInArrow(partial(_whiten, models=spark.sparkContext.broadcast(models)), RESULT)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 16 whitened components of the whole ``embeddings`` table."""
    return whiten_vectors(read_table(spark, base_dir, "embeddings"))
