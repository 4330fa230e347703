"""Whitening against numpy's eigenvectors, on vectors made up for the tests."""

import numpy as np
import pytest

from hrledger.llm.whitening import leading_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, component int, n string"


def rows_of(spark, vectors):
    return spark.createDataFrame([(2**60 + k, v, 1, "extra") for k, v in enumerate(vectors)], SCHEMA)


def test_matches_all_eigenvectors(spark):
    spread = np.linspace(3, 0.5, 40)
    vectors = [[float(c) for c in row * spread] for row in np.random.default_rng(5).standard_normal((600, 40))]
    odd = [None, [], [None] * 40, [float("nan")] * 40, [float("-inf")] + [0.0] * 39, [1.0, 2.0]]
    found = whiten(rows_of(spark, vectors + vectors[:30] + odd)).toPandas()

    x = np.floor(1024 * np.array(vectors + vectors[:30], np.float32).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    found = found.sort_values(["vec_id", "component"])
    assert found["vec_id"].tolist() == [2**60 + k for k in range(n) for _ in range(8)]
    got = found["whitened"].to_numpy().reshape(n, 8)
    assert np.abs(got * np.sign((got * expected).sum(axis=0)) - expected).max() < 1e-9
    assert found["deviation"].tolist() == [int(v) for v in ((n * x - sums) ** 2).sum(axis=1) for _ in range(8)]
    assert np.allclose(found["explained"][:8], values[::-1][:8] / values.sum(), rtol=1e-12)
    assert set(found["n"]) == {n} and found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-9


@pytest.mark.parametrize("vectors,components", [([], 0), ([None], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [1.0, 3.0]], 1), ([[1e30, 0.0], [0.0, 1.0]], 1)])
def test_few_or_equal_vectors(spark, vectors, components):
    found = whiten(rows_of(spark, vectors)).collect()
    assert len(found) == components * len([v for v in vectors if v])
    assert all(abs(abs(r["whitened"]) - 1) < 1e-9 for r in found)


@pytest.mark.parametrize("values", [2.0 ** -np.arange(90), np.r_[1e6, np.ones(89)], np.r_[np.ones(5), np.zeros(85)], np.linspace(1, 1.5, 90)])
def test_spectra(values):
    """Steep, flat, repeated and vanishing eigenvalues."""
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((90, 90)))[0]
    matrix = turn * values @ turn.T
    found, axes = leading_eigenvectors(lambda q: matrix @ q, 90, 8)
    assert np.allclose(found, np.sort(values)[::-1][:8], atol=1e-12 * values.max())
    assert np.abs(matrix @ axes - axes * found).max() < 1e-11 * values.max()
    assert np.abs(axes.T @ axes - np.eye(8)).max() < 1e-12
