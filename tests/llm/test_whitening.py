"""Whitening against an eigendecomposition of the covariance, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from equiscope.llm import whitening

SCHEMA = "vec_id long, vector array<long>, component string, n string"


def frame(spark, vectors: list):
    return spark.createDataFrame([(i, v, "c", None) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_against_eigenvectors(spark):
    draw = np.random.default_rng(4)
    whole = np.floor(draw.normal(size=(200, 6)) * [90, 60, 40, 25, 15, 8] @ draw.normal(size=(6, 6))).astype(int)
    whole = np.concatenate([whole, whole[:20]]) + 1_000_000
    odd = [None, [1, None, 3, 4, 5, 6], [None] * 6]
    found = whitening.whiten(frame(spark, [*whole.tolist(), *odd]), 4).orderBy("vec_id", "component").toPandas()
    n, sums = len(whole), whole.sum(axis=0)
    assert found["vec_id"].tolist() == np.repeat(np.arange(n), 4).tolist()
    assert found["component"].tolist() == [1, 2, 3, 4] * n and set(found["n"]) == {n}
    assert found["deviation"].tolist() == np.repeat(((n * whole - sums) ** 2).sum(axis=1), 4).tolist()
    centred = (n * whole - sums) / n
    variances, vectors = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ vectors / np.sqrt(variances))[:, ::-1][:, :4]
    made = found["whitened"].to_numpy().reshape(n, 4)
    assert np.allclose(made * np.sign((made * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(found["explained"][:4], variances[::-1][:4] / variances.sum())
    assert found["identity_error"].max() < 1e-9


def test_equal_and_missing_variances(spark):
    """Three directions of equal variance, one constant entry, and one that repeats another."""
    corners = [[a, b, c, 7, a] for a in (0, 2) for b in (0, 2) for c in (0, 2)]
    found = whitening.whiten(frame(spark, corners), 5).toPandas()
    assert sorted(set(found["component"])) == [1, 2, 3] and found["identity_error"].max() < 1e-9
    assert np.allclose(found.groupby("component")["explained"].first(), [0.5, 0.25, 0.25])


def test_no_vectors_and_no_variance(spark):
    assert whitening.whiten(frame(spark, []), 3).count() == 0
    assert whitening.whiten(frame(spark, [None, [None, 1]]), 3).count() == 0
    assert whitening.whiten(frame(spark, [[5, 5]] * 4), 3).count() == 0
    with pytest.raises(Exception, match="different lengths"):
        whitening.whiten(frame(spark, [[1, 2], [1, 2, 3]]), 3)


def test_bidiagonal_matrix_keeps_singular_values():
    draw = np.random.default_rng(1)
    rows = draw.normal(size=(30, 8)) @ np.diag([5, 5, 3, 2, 1, 0.5, 0.1, 0])

    def products(direction):
        values = rows @ direction
        return np.concatenate([[values @ values], values @ rows])

    matrix, right = whitening.bidiagonalised(products, 8)
    assert np.allclose(right @ right.T, np.eye(8), atol=1e-12)
    assert np.count_nonzero(np.triu(matrix, 2)) == np.count_nonzero(np.tril(matrix, -1)) == 0
    assert np.allclose(np.linalg.svd(matrix)[1], np.linalg.svd(rows)[1], atol=1e-9)


def test_whole_numbers(spark):
    rows = spark.createDataFrame([([0.26, -0.01, float("nan"), float("-inf"), None],), (None,)], "v array<float>")
    assert [r[0] for r in rows.select(whitening.whole_numbers("v", 64)).collect()] == [[16, -1, None, None, None], None]
