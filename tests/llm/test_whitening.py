"""Whitening against a dense eigendecomposition of the exact covariance."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from radtrack.llm.whitening import Spectrum, finite_vectors, fit_whitening, whiten

SCHEMA = "vec_id long, vector array<{}>, component string"


@settings(max_examples=150, deadline=None)
@given(st.integers(1, 9), st.integers(1, 40), st.integers(0, 10**6), st.sampled_from(["normal", "repeated", "scaled", "sparse"]))
def test_rank_one_updates_equal_a_dense_solver(size, count, seed, kind):
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(count, size))
    if kind == "repeated":
        rows = np.repeat(rows[:2], count, 0)
    elif kind == "scaled":
        rows *= 10.0 ** np.arange(0, -size, -1)
    elif kind == "sparse":
        rows[rng.random(rows.shape) < 0.6] = 0
    found = Spectrum(size)
    for row in rows:
        found.add(row)
    scatter = rows.T @ rows
    scale = max(np.abs(scatter).max(), 1e-300)
    assert np.allclose(found.values, np.linalg.eigvalsh(scatter), rtol=0, atol=1e-12 * scale)
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(size), atol=1e-11)
    assert np.allclose(found.vectors * found.values @ found.vectors.T, scatter, rtol=0, atol=1e-11 * scale)
    blocks = Spectrum(size)
    blocks.add_rows(rows)
    assert np.allclose(blocks.values, found.values, rtol=0, atol=1e-11 * scale)


def exact(rows):
    """Covariance of whole numbers, centred as fractions."""
    n, sums = len(rows), [sum(c) for c in zip(*rows)]
    centred = [[n * x - s for x, s in zip(row, sums)] for row in rows]
    return np.array([[float(Fraction(sum(r[i] * r[j] for r in centred), n**3)) for j in range(len(sums))] for i in range(len(sums))])


@pytest.mark.parametrize("parts", [1, 40])
def test_whitened_vectors(spark, parts):
    rng = np.random.default_rng(3)
    raw = rng.normal(size=(900, 6)) * [300, 200, 120, 60, 30, 0] + 100_000
    rows = np.floor(raw).astype(int).tolist() + [[100_300, 99_900, 100_000, 100_000, 100_000, 100_000]] * 450
    table = spark.createDataFrame([(i, r, "clashing name") for i, r in enumerate(rows)], SCHEMA.format("long")).repartition(parts)
    fit = fit_whitening(spark, table, 4)
    assert fit.n == 1350 and fit.sums == np.sum(rows, 0).tolist() and fit.identity_error < 1e-12
    covariance = exact(rows)
    values, vectors = (x[..., ::-1] for x in np.linalg.eigh(covariance))
    assert len(fit.values) == np.linalg.matrix_rank(covariance) and np.allclose(fit.values, values[:len(fit.values)], rtol=1e-12)
    found = whiten(table, fit, 4).toPandas().pivot(index="vec_id", columns="component", values="whitened")
    expected = (np.array(rows) - np.mean(rows, 0)) @ vectors[:, :4] / np.sqrt(values[:4])
    assert list(found.columns) == [1, 2, 3, 4] and list(found.index) == list(range(1350))
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-9)
    shares = {r["component"]: r["explained"] for r in whiten(table, fit, 4).select("component", "explained").distinct().collect()}
    assert np.allclose([shares[k] for k in range(1, 5)], values[:4] / np.trace(covariance))


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, []), (7, [1.0]),
            (None, [3.0, 2.0]), (8, [1.0, 2.0])]
    table = spark.createDataFrame([(*r, None) for r in rows], SCHEMA.format("double"))
    kept = finite_vectors(table, "vector")
    assert {r["vec_id"] for r in kept.collect()} == {1, None, 8}
    fit = fit_whitening(spark, kept)
    assert len(fit.values) == 1  # the second entry never varies
    assert sorted(abs(round(r["whitened"], 6)) for r in whiten(kept, fit).collect()) == [0.707107, 0.707107, 1.414214]


def test_tables_without_vectors_or_variance(spark):
    table = spark.createDataFrame([], SCHEMA.format("double"))
    assert finite_vectors(table, "vector").count() == 0 and fit_whitening(spark, table) is None
    same = spark.createDataFrame([(1, [2.0, 2.0], ""), (2, [2.0, 2.0], "")], SCHEMA.format("double"))
    fit = fit_whitening(spark, same)
    assert len(fit.values) == 0 and fit.identity_error == 0 and whiten(same, fit).count() == 0
