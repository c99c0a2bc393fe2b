"""Exact principal components against plain computations, on small invented vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsentry.llm import whitening


def some_vectors(n, dims, seed=3, common=0.0):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, dims)) @ np.diag(1 / np.arange(1, dims + 1)) + common).astype(np.float32)


def table(spark, scratch, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "more") for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string").repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
    return whitening.whitened_embeddings(spark, scratch)


def test_polynomial_and_roots_are_exact(spark):
    rng = np.random.default_rng(1)
    # a product of whole matrices with known roots: a diagonal turned by a reflection of whole numbers
    roots = [10**15 + 1, 10**15, 10**15, 7, 7, 0]
    v = rng.integers(-9, 9, 6).astype(object)
    turn = int(v.dot(v)) * np.eye(6, dtype=int).astype(object) - 2 * np.outer(v, v)
    matrix = turn.dot(np.diag(np.array(roots, object))).dot(turn)
    scale = int(v.dot(v)) ** 2
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    wanted = [1]
    for r in roots:
        wanted = [a - r * scale * b for a, b in zip([0, *wanted], [*wanted, 0])]
    assert polynomial == wanted
    found = whitening.largest_roots(polynomial, 6, sum(roots) * scale + 1)
    assert [r * scale - 1 for r in roots] == found
    assert [whitening.roots_above(polynomial, x * scale) for x in (0, 6, 7, 10**15, 10**16)] == [5, 5, 3, 1, 0]


@pytest.mark.parametrize("dims", [1, 3, 12])
def test_whitened_vectors_equal_a_plain_computation(spark, scratch, dims):
    vectors = some_vectors(400, dims, common=50.0)
    odd = [None, [None] * dims, [float("nan")] * dims, [float("inf")] * dims, [1.0] * (dims + 1), []]
    got = table(spark, scratch, [*vectors, *odd, vectors[0]]).toPandas().sort_values(["component", "vec_id"])
    x = np.floor(1024 * np.concatenate([vectors, vectors[:1]]).astype(float))
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True).reshape(dims, dims))
    count = min(8, dims)
    assert len(got) == 401 * count and (got.n == 401).all() and (got.identity_error < 1e-9).all()
    for k in range(count):
        own = got[got.component == k + 1]
        wanted = (x - x.mean(axis=0)) @ directions[:, -1 - k] / np.sqrt(variances[-1 - k])
        sign = np.sign(wanted @ own.whitened.to_numpy())
        assert np.allclose(own.whitened, sign * wanted, atol=1e-7)
        assert np.allclose(own.explained, variances[-1 - k] / variances.sum())
    sums = x.sum(axis=0)
    first = got[got.component == 1]
    assert first.deviation.tolist() == [int(((401 * row - sums) ** 2).sum()) for row in x.astype(int)]


def test_nearly_equal_variances_are_told_apart(spark):
    """Components of a matrix whose two largest roots differ by one part in 10**18 are right to the last digit."""
    matrix = np.array([[10**18, 1, 0], [1, 10**18, 0], [0, 0, 5]], object)
    fitted = whitening.principal_components(spark, 1, np.zeros(3, object), matrix)
    half = np.sqrt(0.5)
    assert np.allclose(np.abs(fitted.directions), [[half, half, 0], [half, half, 0], [0, 0, 1]], atol=1e-15)
    assert np.sign(fitted.directions[0, 0]) == np.sign(fitted.directions[0, 1])


def test_equal_variances_give_components_at_right_angles(spark):
    fitted = whitening.principal_components(spark, 1, np.zeros(4, object), np.diag(np.array([9, 9, 9, 0], object)))
    assert np.allclose(fitted.directions @ fitted.directions.T, np.eye(3)) and np.allclose(fitted.variances, 9)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_without_variance_there_are_no_rows(spark, scratch, vectors):
    assert table(spark, scratch, vectors).collect() == []


def test_very_large_entries_are_summed_exactly(spark, scratch):
    got = table(spark, scratch, [[1e30, 1.0], [-1e30, 2.0], [0.0, 4.0]])
    row = got.where("component = 1").orderBy("vec_id").select(F.col("deviation"), "whitened").collect()
    assert [r.deviation for r in row[:2]] == [None, None] and abs(row[0].whitened) == pytest.approx(np.sqrt(1.5))
    assert row[2].deviation == (3 * 1024 * 4 - 1024 * 7) ** 2
