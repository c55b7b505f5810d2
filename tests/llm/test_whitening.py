"""Whitening against exact arithmetic on small matrices and direct computation."""

from fractions import Fraction

import numpy as np
import pytest

from marketlens.llm.whitening import (
    PLACES, characteristic_polynomial, exact_gram, largest_roots, null_vectors, whitened_components, whitened_embeddings,
)


def plain_polynomial(matrix):
    """Faddeev and LeVerrier's method in fractions."""
    n = len(matrix)
    matrix = np.array([[Fraction(int(v)) for v in row] for row in matrix], object)
    unit = np.array([[Fraction(i == j) for j in range(n)] for i in range(n)], object)
    inner, coefficients = unit * 0, [Fraction(1)]
    for k in range(1, n + 1):
        inner = matrix @ inner + coefficients[-1] * unit
        coefficients.append(-np.trace(matrix @ inner) / k)
    return [int(c) for c in reversed(coefficients)]


def gram_of(rng, n, size, rank=None):
    half = rng.integers(-size, size, (n, rank or n)).astype(object)
    return half @ half.T


@pytest.mark.parametrize("rank", [None, 3, 1])
def test_polynomial_is_exact(spark, rank):
    matrix = gram_of(np.random.default_rng(1), 9, 10**12, rank)
    assert characteristic_polynomial(spark, matrix) == plain_polynomial(matrix)


def test_gram_of_large_entries():
    rows = np.random.default_rng(2).integers(-(1 << 56), 1 << 56, (5000, 3))
    assert (exact_gram(rows) == rows.T.astype(object) @ rows.astype(object)).all()


def test_equal_and_close_roots():
    # eigenvalues 10^12 + 1, 10^12 (twice), 5, 0 in a rotated basis: a permutation keeps them whole
    values = [5, 10**12, 10**12 + 1, 0, 10**12]
    matrix = np.diag(values).astype(object)
    found = largest_roots(plain_polynomial(matrix), 5)
    assert found == [(10**12 + 1 << PLACES, 1), (10**12 << PLACES, 2), (5 << PLACES, 1)]
    basis = null_vectors(matrix, found[1][0], 2)
    assert np.allclose(basis @ basis.T, np.eye(2), atol=1e-14)
    assert np.abs(basis[:, [0, 2, 3]]).max() < 1e-14


def check(rows, vectors, k):
    """Compare result rows with NumPy's eigenvectors of the same covariance."""
    grid = {i: np.floor(64 * np.array(v, float)) for i, v in vectors.items()}
    x = np.stack(list(grid.values()))
    n, centred = len(x), x - x.mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1][:k], basis[:, ::-1][:, :k]
    got = {(r.vec_id, r.component): r for r in rows}
    assert len(got) == len(rows) == n * k
    expected = centred @ basis / np.sqrt(values)
    scores = np.array([[got[i, c + 1].whitened for c in range(k)] for i in grid])
    assert np.allclose(np.abs((scores * expected).mean(axis=0)), 1, atol=1e-9)
    for at, i in enumerate(grid):
        exact = sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[at], x.sum(axis=0)))
        assert got[i, 1].deviation == exact and got[i, 1].n == n
    assert np.allclose([got[next(iter(grid)), c + 1].explained for c in range(k)], values / np.var(x, axis=0).sum(), rtol=1e-9)
    assert rows[0].identity_error < 1e-9


def test_odd_rows(spark):
    rng = np.random.default_rng(3)
    good = {i: (rng.normal(size=6) * [5, 4, 3, 2, 1, 0] + 1e5).astype(np.float32).tolist() for i in range(40)}
    bad = [None, [], [1.0] * 5, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("-inf")] + [0.0] * 5]
    rows = [(i, v, 0) for i, v in [*good.items(), *enumerate(bad, 100)]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, grid int")
    check(whitened_components(vectors).collect(), good, 5)
    assert whitened_components(vectors.limit(0)).count() == 0
    assert whitened_components(vectors.where("vec_id = 1")).count() == 0
    twice = whitened_components(vectors.unionAll(vectors), k=2).collect()
    assert len(twice) == 160 and twice[0].n == 80


def test_sample_tables(spark, small_dir):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()}
    check(whitened_embeddings(spark, small_dir).collect(), vectors, 32)
