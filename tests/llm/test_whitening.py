"""Whitening against exact fractions, and eigenvectors against known ones."""

import math
from fractions import Fraction

import numpy as np
import pytest

from arenastat.llm import whitening

COLUMNS = "vec_id long, embedding array<float>, label int, X string, n int"


def turned(values, seed=3):
    """A symmetric matrix with the given eigenvalues, and its eigenvectors, in
    extended precision: reflections keep them exact to rounding."""
    r, d = np.random.default_rng(seed), len(values)
    q = np.eye(d, dtype=np.longdouble)
    for _ in range(3):
        v = r.normal(size=d).astype(np.longdouble)
        q = q - 2 * np.outer(q @ v, v) / (v @ v)
    return q * np.array(values, np.longdouble) @ q.T, q


@pytest.mark.parametrize("values", [
    np.linspace(9, 1, 40), [5, 1 + 3e-9, 1 + 2e-9, 1 + 1e-9, 1, 0.5, 0.25, 1e-3], [1e6, 1e6 - 1e-4, 3, 2, 1, 0, 0, 0]])
def test_eigenvectors_have_double_precision(values):
    matrix, expected = turned(values)
    found, vectors = whitening.eigen(matrix)
    assert np.abs(found - np.array(values)).max() < 4e-15 * max(values)
    for k, value in enumerate(values):
        if list(values).count(value) == 1:
            sign = np.sign(vectors[:, k] @ expected[:, k].astype(float))
            assert np.abs(vectors[:, k] * sign - expected[:, k]).max() < 1e-8 * (1e-7 if k == 0 and values[1] < 5 else 1)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14


def rows_of(n=300, d=9):
    r = np.random.default_rng(5)
    data = r.normal(size=(n, d)) @ r.normal(size=(d, d)) + 40
    rows = [(k, [float(np.float32(c)) for c in x], 1, "x", 0) for k, x in enumerate(data)]
    # Rows made up to be left out: no vector, no entries, entries that are null or not finite.
    odd = [None, [], [None] * d, [1.0] * (d - 1) + [None], [math.nan] * d, [math.inf] + [0.0] * (d - 1)]
    return [*rows, rows[0], rows[0], (None, rows[5][1], *[None] * 3), *((900 + k, x, 1, "x", 0) for k, x in enumerate(odd))]


def test_rows_equal_those_of_exact_sums(spark):
    rows = rows_of()
    made = whitening.whiten(spark.createDataFrame(rows, COLUMNS).repartition(4)).collect()
    used = [(r[0], tuple(math.floor(256 * c) for c in r[1])) for r in rows
            if r[1] and all(c is not None and math.isfinite(c) for c in r[1])]
    fit = sorted({x for _, x in used})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = [[Fraction(n * a - s, n) for a, s in zip(x, sums)] for x in fit]
    covariance = np.array([[float(sum(x[i] * x[j] for x in centred) / n) for j in range(len(sums))] for i in range(len(sums))])
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(made) == 4 * len(used)
    by_row = {}
    for r in made:
        by_row.setdefault((r.vec_id, r.deviation), {})[r.component] = r
    signs = None
    for vec_id, x in used:
        found = by_row[vec_id, sum((n * a - s) ** 2 for a, s in zip(x, sums))]
        wanted = np.array([a - s / n for a, s in zip(x, sums)]) @ vectors[:, :4] / np.sqrt(values[:4])
        got = np.array([found[k].whitened for k in range(1, 5)])
        signs = np.sign(got * wanted) if signs is None else signs
        assert np.allclose(got, wanted * signs, atol=1e-9)
        assert np.allclose([found[k].explained for k in range(1, 5)], values[:4] / values.sum(), rtol=1e-12)
        assert {r.n for r in found.values()} == {n} and found[1].identity_error < 1e-10


def test_tables_without_variance(spark):
    assert whitening.whiten(spark.createDataFrame([], COLUMNS)).count() == 0
    same = spark.createDataFrame([(k, [0.5, 2.0], 1, "x", 0) for k in range(3)], COLUMNS)
    assert whitening.whiten(same).count() == 0
    two = same.union(spark.createDataFrame([(9, [0.5, 1.0], 1, "x", 0)], COLUMNS))
    assert sorted(r.whitened for r in whitening.whiten(two).collect()) == pytest.approx([-1, 1, 1, 1]) or \
        sorted(r.whitened for r in whitening.whiten(two).collect()) == pytest.approx([-1, -1, -1, 1])
    with pytest.raises(ValueError):
        whitening.whiten(same.union(spark.createDataFrame([(9, [0.5], 1, "x", 0)], COLUMNS)))


def test_distances_beyond_64_bits_are_null():
    x = np.array([[2**40, 0], [0, 0]])
    assert whitening._deviations(x, 2, np.array([2.0**40, 0.0])) == [None, None]
    assert whitening._deviations(np.array([[2**30, 0], [1, 0]]), 2, np.array([2.0**30 + 1, 0.0])) == [(2**30 - 1) ** 2] * 2
