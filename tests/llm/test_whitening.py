"""Whitening and its eigenvectors against a direct solver, on small odd tables."""

from __future__ import annotations

import numpy as np
import pytest

from smogwatch.llm.spectrum import count_above, leading_eigenpairs
from smogwatch.llm.whitening import GRID, OFFSET, whiten

SCHEMA = "vec_id long, vector array<float>, component string, n int"
DRAW = np.random.default_rng(5)
ROTATION = np.linalg.qr(DRAW.normal(size=(12, 12)))[0]


@pytest.mark.parametrize("matrix", [
    np.cov(DRAW.normal(size=(40, 12)).T), np.cov(DRAW.normal(size=(4, 12)).T), np.eye(9), np.zeros((3, 3)), np.ones((6, 6)), np.array([[2.0]]),
    np.diag([5.0, 5, 5, 3, 3, 1, 0, 0, 0]), ROTATION @ np.diag([9.0] * 3 + [9 - 1e-9] * 3 + [1] * 6) @ ROTATION.T, np.array([[0.0, 1], [1, 0]]),
], ids=["spread", "low rank", "identity", "zero", "ones", "single", "repeated", "nearly equal", "both signs"])
def test_eigenpairs(matrix):
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_eigenpairs(matrix, 8)
    exact = np.linalg.eigvalsh(matrix)[::-1]
    assert np.allclose(values, exact[:8], atol=1e-13 * max(1, exact[0]))
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * max(1, exact[0]))
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-13)
    between = (exact[:-1] + exact[1:])[exact[:-1] - exact[1:] > 1e-6] / 2
    assert [count_above(matrix, shift) for shift in between] == [int((exact > shift).sum()) for shift in between]


def odd_vectors():
    vectors = (DRAW.normal(size=(60, 10)) * np.linspace(0.1, 1, 10)).astype(np.float32).tolist()
    odd = [None, [], [None] * 10, [0.5] * 9 + [None], [0.5] * 9 + [float("nan")], [float("inf")] + [0.5] * 9, [0.5] * 7]
    return [(i, v, "c", 1) for i, v in enumerate(vectors + vectors[:3] + odd)] + [(0, vectors[0], "c", 1), (None, vectors[1], "c", 1)]


def test_whitening_equals_direct_solver(spark):
    rows = odd_vectors()
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(7), "vector", "vec_id").collect()
    usable = [(i, v) for i, v, *_ in rows if v and len(v) == 10 and None not in v and np.isfinite(v).all()]
    x = np.floor(GRID * np.array([v for _, v in usable])).astype(np.int64) + OFFSET
    n = len(x)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    whitened = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    deviation = np.square(n * x - x.sum(axis=0)).sum(axis=1)
    expected = sorted((str(i), k + 1, n, int(d), round(abs(w[k]), 7)) for (i, _), d, w in zip(usable, deviation, whitened) for k in range(8))
    assert sorted((str(r.vec_id), r.component, r.n, r.deviation, round(abs(r.whitened), 7)) for r in found) == expected
    assert {round(r.explained, 9) for r in found} == {round(v / values.sum(), 9) for v in values[::-1][:8]}
    assert max(r.identity_error for r in found) < 1e-9


def test_whitening_without_variance(spark):
    assert whiten(spark.createDataFrame([], SCHEMA), "vector", "vec_id").count() == 0
    assert whiten(spark.createDataFrame([(1, None, "c", 1)], SCHEMA), "vector", "vec_id").count() == 0
    single = whiten(spark.createDataFrame([(1, [0.5, 0.25], "c", 1)], SCHEMA), "vector", "vec_id").collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained) for r in single] == [(1, 1, 0, None, 0), (2, 1, 0, None, 0)]
