"""Whitening: the exact polynomial and its roots, and the result against a plain decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from marketlake.llm import whitening
from marketlake.tables import read_table


def test_polynomial_and_roots_are_exact(spark):
    # An integer matrix with the known roots 9, 5, 5, 2 and 0, turned by integer rotations of length 9.
    turn = np.eye(5, dtype=int) * 9
    turn[:3, :3] = [[1, 8, 4], [8, 1, -4], [-4, 4, -7]]
    matrix = (turn @ np.diag([9, 5, 5, 2, 0]) @ turn.T).astype(object)
    found = whitening.characteristic_polynomial(spark, matrix)
    roots = [r * 81 for r in (9, 5, 5, 2, 0)]
    want = [1]
    for root in roots:
        want = [a - root * b for a, b in zip([0, *want], [*want, 0])]
    assert found == want
    scaled = whitening.largest_roots(found, 5, sum(roots), 40)
    assert all(abs(s - (r << 40)) <= 1 for s, r in zip(scaled, roots))


def test_products_are_exact_for_wide_numbers():
    x = np.array([[2**40, -3, 1], [2**40 + 1, 5, -(2**62)], [7, 0, 2]], np.int64)
    want = [[sum(int(a) * int(b) for a, b in zip(x[:, i], x[:, j])) for j in range(3)] for i in range(3)]
    assert whitening.products(x).tolist() == want


def check(found, ids, vectors, count):
    x = np.floor(np.array(vectors, float) * 64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    want = (x - sums / n) @ directions[:, :count] / np.sqrt(values[:count])
    rows = {(r.vec_id, r.component): r for r in found}
    assert len(rows) == len(found) == len(ids) * count
    got = np.array([[rows[i, k + 1].whitened for k in range(count)] for i in ids])
    signs = np.sign((got * want).sum(axis=0))
    assert np.abs(got * signs - want).max() < 1e-8
    for i, own in zip(ids, x):
        assert rows[i, 1].n == n and rows[i, 1].deviation == sum((n * int(v) - int(s)) ** 2 for v, s in zip(own, sums))
    assert np.allclose([rows[ids[0], k + 1].explained for k in range(count)], values[:count] / values.sum(), rtol=1e-9)
    assert found[0].identity_error < 1e-9


def test_embeddings_match_a_plain_decomposition(spark, sf0001):
    data = read_table(spark, sf0001, "embeddings").toPandas()
    check(whitening.whitened_embeddings(spark, sf0001).collect(), data.vec_id.tolist(), data.embedding.tolist(), 16)


@pytest.mark.parametrize("copies", [1, 40])
def test_copies_count_once_and_odd_vectors_are_left_out(spark, copies):
    pick = np.random.default_rng(2)
    vectors = (pick.normal(size=(60, 4)) * [1, 2, 3, 4] + 100).tolist()
    vectors += [vectors[0]] * copies
    odd = [None, [], [float("nan")] * 4, [None] * 4, [1.0, 2.0, float("inf"), 0.0]]
    data = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, n int")
    check(whitening.whiten_vectors(data).collect(), list(range(len(vectors))), vectors, 4)


def test_vectors_without_variance_and_empty_tables(spark):
    schema = "vec_id long, embedding array<double>"
    flat = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 5.0]), (None, [1.0, 2.0]), (4, [3.0]), (5, [1e300, 0.0, 1.0])], schema)
    found = {(r.vec_id, r.component): r for r in whitening.whiten_vectors(flat).collect()}
    assert abs(found[1, 1].whitened) == pytest.approx(1) and found[1, 1].explained == 1 and found[1, 2].whitened is None
    assert found[None, 1].whitened == found[1, 1].whitened and found[4, 1].whitened is None and found[5, 3].explained is None
    assert whitening.whiten_vectors(flat.limit(0)).count() == 0
