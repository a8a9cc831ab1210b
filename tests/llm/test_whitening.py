"""Exact whitening against NumPy, and on made-up tables that leave no variance or repeat it."""

from __future__ import annotations

import numpy as np
import pytest

from kestrel.llm.spectrum import combined, enough_primes, largest_roots, null_vectors, polynomial_modulo
from kestrel.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string"


def test_whitened_coordinates_equal_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.2, (300, 9)).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, "x"), (1001, [None] + [0.5] * 8, "x"), (1002, [float("nan")] * 9, "x"),
           (1003, [float("inf")] * 9, "x"), (1004, [0.5], "x"), (1005, [], "x")]
    copies = [(2000 + i, vectors[0].tolist(), None) for i in range(200)]
    got = whiten(spark.createDataFrame([*rows, *odd, *copies], SCHEMA).repartition(7), "vec_id", "embedding").collect()
    assert len(got) == 4 * 500
    x = np.floor(256 * vectors.astype(float)).astype(int)
    sums, n = x.sum(0), len(x)
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    for k in range(4):
        mine = np.array([r.whitened for r in sorted(got, key=lambda r: r.vec_id) if r.component == k + 1 and r.vec_id < 300])
        want = (x - sums / n) @ axes[:, -1 - k] / values[-1 - k] ** 0.5
        assert min(abs(mine - want).max(), abs(mine + want).max()) < 1e-9
    for r in got:
        row = x[r.vec_id if r.vec_id < 300 else 0]
        assert r.n == n and r.deviation == ((n * row - sums) ** 2).sum() and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)


def test_tables_without_variance(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "x") for i in range(3)], SCHEMA)
    assert whiten(same, "vec_id", "embedding").count() == whiten(same.limit(0), "vec_id", "embedding").count() == 0
    line = spark.createDataFrame([(i, [float(i), 1e9], "x") for i in range(5)], SCHEMA)
    assert [r.component for r in whiten(line, "vec_id", "embedding").collect()] == [1] * 5


def test_repeated_roots_have_perpendicular_vectors():
    matrix = [[5, 1, 1, 0], [1, 5, 1, 0], [1, 1, 5, 0], [0, 0, 0, 4]]  # roots 7, 4, 4 and 4
    primes = enough_primes(matrix)
    polynomial = combined([polynomial_modulo(matrix, p) for p in primes], primes)
    assert polynomial == [1, -19, 132, -400, 448]
    roots, shift = largest_roots(polynomial, 4)
    vectors = null_vectors(matrix, roots, shift)
    assert [r / 2**shift for r in roots] == [7, 4, 4, 4]
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-12)
    assert np.allclose(vectors @ np.array(matrix), vectors * [[7], [4], [4], [4]], atol=1e-12)
