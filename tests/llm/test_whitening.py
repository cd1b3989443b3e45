"""Whitening of embeddings against numpy's eigenvalues and exact sums, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from calendula.llm import whitening
from calendula.llm.nearest import integer_vectors

SCHEMA = "vec_id long, embedding array<double>, component string, n int"


def test_eigenvectors_equal_numpy():
    rng = np.random.default_rng(3)
    for size in (1, 2, 3, 17, 40):
        q = np.linalg.qr(rng.normal(size=(size, size)))[0]
        for values in (rng.random(size) * 9, np.sort([5.0] * (size // 2) + [1.0] * (size - size // 2)), np.r_[rng.random(size - 1), 1e6]):
            matrix = q @ np.diag(values) @ q.T
            matrix = (matrix + matrix.T) / 2
            diagonal, off, back = whitening.tridiagonal(matrix)
            count = min(size, 6)
            found = whitening.leading_eigenvalues(diagonal, off, count)
            assert found == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:count], rel=1e-9, abs=1e-9)
            vectors = whitening.eigenvectors(diagonal, off, found) @ back.T
            assert np.abs(vectors @ vectors.T - np.eye(count)).max() < 1e-9
            assert np.abs(matrix @ vectors.T - vectors.T * found).max() < 1e-9 * np.abs(matrix).max() * size


def test_rows_equal_exact_sums_and_numpy(spark):
    rng = np.random.default_rng(0)
    x = np.round(rng.normal(size=(200, 6)) * [5, 3, 2, 1, 1, 0.5], 1)
    x[40:110] = x[0]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("-inf")] * 6), (904, [1.0]), (905, []), (None, x[1].tolist()), (0, x[0].tolist())]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    table = spark.createDataFrame([(i, v, "clash", 1) for i, v in rows], SCHEMA).repartition(7)
    found = whitening.whitened(integer_vectors(table)).toPandas().sort_values(["component", "vec_id"])
    whole = np.floor(x * 256).astype(int)
    fit = np.unique(whole, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 4 * 202 and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    for k in range(1, 5):
        part = found[(found["component"] == k) & (found["vec_id"] >= 0)].drop_duplicates("vec_id")
        assert [int(d) for d in part["deviation"]] == [int(((n * v - sums) ** 2).sum()) for v in whole]
        white = (whole - sums / n) @ vectors[:, -k] / np.sqrt(values[-k])
        assert np.abs(part["whitened"] * np.sign(white[1] * part["whitened"].iloc[1]) - white).max() < 1e-9
        assert part["explained"].iloc[0] == pytest.approx(values[-k] / values.sum(), rel=1e-12)


def test_without_variance_or_rows(spark):
    for rows in ([], [(1, [0.5, 0.5]), (2, [0.5, 0.5])], [(1, None)]):
        assert whitening.whitened(integer_vectors(spark.createDataFrame([(i, v, "", 1) for i, v in rows], SCHEMA))).count() == 0
    line = [(i, [float(i), 2.0 * i]) for i in range(9)]
    assert {r.component for r in whitening.whitened(integer_vectors(spark.createDataFrame([(i, v, "", 1) for i, v in line], SCHEMA))).collect()} == {1}


def test_whole_query(spark, sf001):
    rows = whitening.whitened_embeddings(spark, sf001)
    assert dict(rows.dtypes)["deviation"] == "bigint"
    usable = integer_vectors(spark.read.parquet(f"{sf001}/embeddings.parquet")).count()
    assert rows.count() == 4 * usable
