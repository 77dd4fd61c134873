"""Eigenvectors against numpy's, and whitened rows against a computation over all of them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattlane.llm.whitening import fit_whitening, fixed_point, leading_eigenvectors, whiten


def spectrum(values: list[float], seed: int = 0) -> np.ndarray:
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return (q * values) @ q.T


@pytest.mark.parametrize("matrix", [
    spectrum([5, 4, 3, 2, 1, 0.5]), spectrum([3, 3, 3, 1, 1, 0]), spectrum([1 + 1e-9 * k for k in range(40)]),
    spectrum([2.0**-k for k in range(30)]), spectrum(np.linspace(1, 90, 200).tolist()), np.eye(7), np.diag([1.0, 9, 4]),
    np.array([[3.0]]), np.ones((5, 5)), 1e-9 * spectrum([5, 4, 3]), 1e12 * spectrum([5, 5, 3, 1])])
def test_leading_eigenvectors(matrix):
    k = min(16, len(matrix))
    values, vectors = leading_eigenvectors(matrix, 16)
    norm = np.abs(np.linalg.eigvalsh(matrix)).max()
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], rtol=0, atol=1e-13 * norm)
    assert np.abs(vectors.T @ vectors - np.eye(k)).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * norm


SCHEMA = "vec_id long, vector array<float>, x string, whitened int"


def frame(spark, vectors: list):
    rows = [(i, v, "text", i) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).select("vec_id", fixed_point(F.col("vector"), 64, 1_000_000).alias("x"))


def test_whitened_rows(spark):
    random = np.random.default_rng(2)
    good = (random.standard_normal((300, 12)) @ random.standard_normal((12, 12))).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0], [3e38] * 12]
    vectors = frame(spark, good + odd + [good[0]] * 200)
    model = fit_whitening(vectors, components=5)
    x = np.array([[int(np.floor(float(np.float32(c)) * 64)) + 1_000_000 for c in v] for v in good])
    centred = x - x.mean(axis=0)
    assert model.n == 300 and model.sums.tolist() == x.sum(axis=0).tolist() and model.identity_error < 1e-9
    assert np.allclose(model.explained, np.linalg.eigvalsh(centred.T @ centred)[::-1][:5] / (centred**2).sum(), rtol=1e-9)
    rows = whiten(vectors, model).collect()
    assert sorted(r.vec_id for r in rows) == [*range(300), *range(307, 507)]
    for r in rows:
        v = x[r.vec_id if r.vec_id < 300 else 0]
        assert r.deviation == sum((300 * int(a) - int(s)) ** 2 for a, s in zip(v, model.sums))
        assert np.allclose(r.whitened, (v - x.mean(axis=0)) @ model.components / np.sqrt(model.variances), atol=1e-8)


def test_fewer_components_than_asked(spark):
    flat = fit_whitening(frame(spark, [[float(k), 2.0 * k, 5.0] for k in range(9)]), components=3)
    assert len(flat.variances) == 1 and flat.identity_error < 1e-9
    assert fit_whitening(frame(spark, [[1.0, 2.0]] * 5)) is None
    assert fit_whitening(frame(spark, [None, []])) is None
    assert fit_whitening(frame(spark, [[1.0]]).limit(0)) is None
