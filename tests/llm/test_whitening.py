"""Whitening against a plain eigendecomposition, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from crewbooks.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, component string"


def matrices():
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.standard_normal((40, 40)))[0]
    close = np.ones(40) + 1e-10 * np.arange(40)
    close[:3] = 5, 5 + 1e-13, 9
    thin = rng.standard_normal((6, 30))
    full = rng.standard_normal((90, 64))
    return {"full": full.T @ full / 90, "equal": np.eye(40) * 3, "few directions": thin.T @ thin, "close": turn * close @ turn.T,
            "one": np.full((1, 1), 2.0), "two": np.diag([1e-9, 4.0]), "none": np.zeros((3, 3))}


@pytest.mark.parametrize("name", matrices())
def test_components_are_the_leading_eigenvectors(name):
    v = matrices()[name]
    values, vectors = whitening.components(v, 16)
    want = np.linalg.eigvalsh(v)[::-1]
    assert len(values) == min(16, (want > want[0] * 1e-14).sum())
    assert np.allclose(values, want[: len(values)], rtol=0, atol=1e-13 * max(want[0], 1))
    assert np.allclose(v @ vectors, vectors * values, rtol=0, atol=1e-13 * max(want[0], 1))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_rows_are_whitened(spark):
    rng = np.random.default_rng(4)
    vectors = [[float(x) for x in v] for v in rng.standard_normal((60, 5)) * [3, 2, 1, 1, 0]]
    odd = [None, [], [1.0], [None] * 5, [float("nan")] * 5, [1.0, 2.0, float("-inf"), 0.0, 0.0]]
    rows = [(i, v, "x", "y") for i, v in enumerate([*vectors, *vectors[:7], *odd])] + [(0, vectors[0], "x", "y")]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()

    x = np.floor(np.array(vectors, np.float32).astype(float) * 64) + 1_000_000
    apart = x - x.mean(axis=0)
    values, turn = np.linalg.eigh(apart.T @ apart / 60)
    want = (apart @ turn / np.sqrt(np.maximum(values, 1e-300)))[:, ::-1][:, :4]  # the last dimension never varies
    assert len(got) == 68 * 4 and set(got.vec_id) == set(range(67)) and set(got.n) == {60}
    table = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(table[:60]), np.abs(want)) and np.array_equal(table[60:], table[:7])
    assert got.identity_error.max() < 1e-12
    assert np.allclose(got.groupby("component").explained.first(), values[::-1][:4] / values.sum())
    assert [int(x) for x in got.groupby("vec_id").deviation.first()[:60]] == [int(sum((60 * r - x.sum(axis=0)) ** 2)) for r in x]


def test_tables_without_variance(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], "", "")] * 3, SCHEMA)).count() == 0


def test_deviations_beyond_64_bits():
    x = np.array([[2**40, 0], [0, 3]])
    assert whitening.deviations(x, 1, np.array([0, 0])).to_pylist() == [2**80, 9]
