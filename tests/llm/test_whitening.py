"""Singular values and directions against numpy, whitening against plain linear algebra."""

import math

import numpy as np
import pytest

from eddy.llm import whitening

DRAW = np.random.default_rng(4)
TURN = np.linalg.qr(DRAW.normal(size=(40, 40)))[0]
MATRICES = {
    "random": np.linalg.qr(DRAW.normal(size=(200, 40)), mode="r"),
    "steep": np.linalg.qr(DRAW.normal(size=(200, 40)) / 2.0 ** np.arange(40), mode="r"),
    "equal values": TURN @ np.diag([5.0] * 10 + [2] * 20 + [1e-5] * 10) @ TURN.T,
    "diagonal": np.diag([3.0, 3, 3, 1, 1, 2]),
    "low rank": DRAW.normal(size=(20, 3)) @ DRAW.normal(size=(3, 20)),
    "zero": np.zeros((4, 4)),
    "one": np.array([[-2.0]]),
}


@pytest.mark.parametrize("name", MATRICES)
def test_directions_match_numpy(name):
    r = MATRICES[name]
    values, directions = whitening.principal_directions(r, 40)
    want = np.linalg.svd(r, compute_uv=False) ** 2
    assert len(values) == {"low rank": 3, "zero": 0}.get(name, len(r))
    np.testing.assert_allclose(values, want[:len(values)], rtol=1e-9)
    np.testing.assert_allclose(directions.T @ directions, np.eye(len(values)), atol=1e-10)
    np.testing.assert_allclose(r.T @ (r @ directions), directions * values,
                               atol=1e-12 * max(1, want[0]))


def test_small_singular_values_keep_their_digits():
    a, b = 10.0 ** -np.arange(12), 10.0 ** -np.arange(11) / 3
    values = whitening.squared_singular_values(a, b)
    assert math.isclose(math.prod(values), math.prod(a * a), rel_tol=1e-12)


def test_whitening_matches_plain_algebra(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    points = DRAW.normal(size=(300, 6)) @ np.diag([5, 3, 2, 1, 0.5, 0]) + 7
    odd = [None, [], [None] + [1.0] * 5, [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate([*points.tolist(), *odd])] + [(3, points[3].tolist(), "y")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(7)
    df = df.select("vec_id", whitening.fixed_point("embedding").alias("x"), "n")
    got = whitening.whiten(df, vector_col="x", components=4).collect()

    x = np.floor(64 * np.vstack([points, points[3:4]])) + 1_000_000
    n, centred = len(x), x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    z = centred @ vectors / np.sqrt(np.abs(values))
    assert len(got) == n * 4 and {r.n for r in got} == {n}
    sums = [int(s) for s in x.sum(0)]
    for c in range(4):
        own = sorted((r for r in got if r.component == c + 1), key=lambda r: r.vec_id)
        ids = [r.vec_id for r in own]
        assert ids == sorted([*range(300), 3])
        mine = np.array([r.whitened for r in own])
        assert min(np.abs(mine - s * z[ids, c]).max() for s in (1, -1)) < 1e-8
        assert all(math.isclose(r.explained, values[c] / values.sum(), rel_tol=1e-9) for r in own)
        assert [int(r.deviation) for r in own] == [
            sum((n * int(v) - s) ** 2 for v, s in zip(x[i], sums)) for i in ids]
    assert max(r.identity_error for r in got) < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None)], [(1, [5, 5]), (2, [5, 5])], [(1, [5])]):
        df = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
        assert whitening.whiten(df).collect() == []
