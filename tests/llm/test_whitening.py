"""Whitening of embeddings against exact sums and a double-precision solver, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from kirana.llm import whitening


def symmetric(values: np.ndarray, seed: int = 1) -> np.ndarray:
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return (turn * values) @ turn.T


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 2, 40),
        np.append(np.ones(10) + np.arange(10) * 1e-9, np.linspace(2, 3, 20)),
        np.repeat([1.0, 0.5, 1e-6], 8),
        np.zeros(5),
        np.array([3.0]),
    ],
    ids=["spread", "clustered", "repeated", "none", "single"],
)
def test_refined_eigenvectors_are_right_to_double_precision(values):
    matrix = symmetric(values)
    rough = np.linalg.eigh(matrix.astype(np.float32))[1]
    found, vectors = whitening.refine_eigenvectors(matrix, rough)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13


def test_whitened_vectors_match_exact_sums(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 6)) @ rng.normal(size=(6, 6)) + 500
    vectors[:, 5] = 7  # no variance
    vectors[1::3] = vectors[0]
    odd = [(None, vectors[3].tolist()), (2000, None), (2001, [1.0, None] * 3), (2002, [float("inf")] * 6)]
    odd += [(2003, [float("nan")] * 6), (2004, [1.0]), (2005, [])]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(i, v, 1) for i, v in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened int").repartition(5)
    usable = whitening.complete_vectors(table)
    model = whitening.fit(usable, 6)
    got = {r.vec_id: r for r in whitening.whiten(usable, model).collect()}
    assert sorted(got, key=lambda i: -1 if i is None else i) == [None, *range(900)]

    points = np.floor(64 * np.vstack([vectors, vectors[3]])).astype(int) + 1_000_000
    away = (points * len(points) - points.sum(0)).astype(object)
    white = np.array([got[i].whitened for i in [*range(900), None]])
    assert [got[i].deviation for i in [*range(900), None]] == (away**2).sum(1).tolist()
    assert (white[:, 5] == 0).all()
    assert np.abs(np.cov(white[:, :5].T, bias=True) - np.eye(5)).max() < 1e-9
    assert model.identity_error < 1e-9
    variances = np.linalg.eigvalsh(np.cov(points.T, bias=True))[::-1]
    assert np.allclose(model.variances, variances, rtol=1e-9, atol=1e-6)
    assert whitening.fit(usable.limit(0)) is None


def test_a_deviation_beyond_a_long_is_null(spark):
    rows = [(i, [float(i % 2) * 2**33]) for i in range(400)]
    vectors = whitening.complete_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert whitening.whiten(vectors, whitening.fit(vectors)).filter("deviation is not null").count() == 0


def test_embeddings_job_on_odd_and_empty_tables(spark, odd, tmp_path):
    rows = whitening.whitened_embeddings(spark, odd)
    assert rows.groupBy("vec_id", "component").count().count() == 32 * rows.select("vec_id").distinct().count()
    assert rows.first().identity_error < 1e-4
    none = spark.read.parquet(f"{odd}/embeddings.parquet").limit(0)
    none.write.parquet(f"{tmp_path}/embeddings.parquet")
    empty = whitening.whitened_embeddings(spark, str(tmp_path))
    assert empty.count() == 0
    assert empty.dtypes == rows.dtypes
