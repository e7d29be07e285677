"""Whitening against numpy's double-precision eigenvectors, and eigenvectors of clustered eigenvalues."""

from fractions import Fraction

import numpy as np
import pytest

from logsift.llm import whitening


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(400, 6)) * [3, 2, 1, 0.5, 0.2, 0.1] + 1).astype(np.float32)
    x[50:90] = x[50]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0] * 5, [nan] * 6, [inf] * 6, [None] * 6]
    rows = [(i, v.tolist(), "kept") for i, v in enumerate(x)] + [(1000 + i, v, "kept") for i, v in enumerate(odd)]
    return x, spark.createDataFrame(rows, "vec_id long, embedding array<float>, deviation string").repartition(3)


def test_whitened_vectors(spark, table):
    x, frame = table
    model = whitening.fit_whitening(spark, frame, 4)
    steps = np.floor(x.astype(float) * 256).astype(int)
    fit = np.unique(steps, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert model.n == len(fit) and model.sums == fit.sum(0).tolist() and model.identity_error < 1e-9
    assert model.values == pytest.approx(values[:4]) and model.explained == pytest.approx(values[:4] / values.sum())
    want = ((steps - fit.mean(0)) @ vectors / np.sqrt(values))[:, :4]
    got = {r.vec_id: r for r in whitening.whiten(frame, model).collect()}
    assert set(got) == set(range(len(x)))
    white = np.array([got[i].whitened for i in range(len(x))])
    assert np.abs(white * np.sign((white * want).sum(0)) - want).max() < 1e-9
    assert [got[i].deviation for i in range(len(x))] == ((len(fit) * steps - fit.sum(0)) ** 2).sum(1).tolist()


def test_rows_without_variance(spark, table):
    frame = table[1]
    same = frame.where("vec_id between 50 and 89")
    model = whitening.fit_whitening(spark, same, 4)
    assert model.n == 1 and model.identity_error is None
    assert {tuple(r.whitened) for r in whitening.whiten(same, model).collect()} == {(None,) * 4}
    assert whitening.fit_whitening(spark, frame.limit(0), 4) is None
    large = spark.createDataFrame([(1, [3e38, 1.0]), (2, [-3e38, 2.0])], "vec_id long, embedding array<float>")
    model = whitening.fit_whitening(spark, large, 2)
    assert {r.deviation for r in whitening.whiten(large, model).collect()} == {None}


@pytest.mark.parametrize("gap", [1.0, 1e-6, 1e-10, 0.0])
def test_clustered_eigenvalues(gap):
    rng = np.random.default_rng(5)
    basis = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    want = np.array([5, 3 + gap, 3, 3 - gap, 1, 1, 0.5, 0.1, 1e-3, 1e-7, 1e-7, 0])
    matrix = (basis * want) @ basis.T
    values, vectors = whitening.refined_eigenvectors((matrix + matrix.T) / 2)
    assert values == pytest.approx(np.sort(want)[::-1], abs=1e-14)
    assert np.abs(vectors.T @ vectors - np.eye(12)).max() < 1e-15
    # The residual is checked in exact fractions, because doubles cannot show it.
    exact = [[Fraction(v) for v in row] for row in ((matrix + matrix.T) / 2)]
    first = [Fraction(v) for v in vectors[:, 0]]
    residual = max(abs(sum(a * b for a, b in zip(row, first)) - Fraction(values[0]) * first[i]) for i, row in enumerate(exact))
    assert residual < 1e-14
