import math

import numpy as np
import pytest

from foldwise.llm.bidiagonal import top_directions
from foldwise.llm.whitening import whiten


def checked(x, k):
    """The k strongest directions of x, after testing them against a dense eigenvalue solver."""
    values, vectors = top_directions(np.linalg.qr(x, mode="r"), k)
    square = x.T @ x
    want = np.linalg.eigvalsh(square)[::-1]
    assert np.allclose(values, want[: len(values)], rtol=1e-10, atol=1e-12 * max(want[0], 1e-300))
    assert np.all(want[len(values) : k] <= 1e-12 * max(want[0], 1e-300))
    if len(values):
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
        assert np.linalg.norm(square @ vectors - vectors * values) < 1e-11 * want[0]
    return values


def test_directions_of_odd_matrices():
    rng = np.random.default_rng(7)
    turn = lambda n: np.linalg.qr(rng.normal(size=(n, n)))[0]
    for size in (1, 2, 3, 17, 64):
        assert len(checked(rng.normal(size=(80, size)) * rng.uniform(0.1, 5, size), 6)) == min(size, 6)
    checked(rng.normal(size=(90, 40)) * np.logspace(0, -9, 40), 8)
    checked(turn(16), 16)  # all values are equal
    for _ in range(5):
        checked(turn(12) @ np.diag([3, 3, 3, 2, 2, 1] + [0.1] * 6) @ turn(12), 6)
    checked(np.eye(5), 5)
    assert len(checked(np.zeros((4, 4)), 3)) == 0 and len(checked(np.ones((9, 4)), 3)) == 1
    for _ in range(200):  # small whole numbers: zero columns, equal rows, few rows
        shape = rng.integers(1, 10, 2)
        checked(rng.integers(-2, 3, shape).astype(float), 4)


def whole(vector):
    return [math.floor(256 * c) for c in vector]


@pytest.fixture(scope="module")
def embedded(spark):
    rng = np.random.default_rng(1)
    spread = np.array([5.0, 3.0, 2.0, 1.0, 0.5, 0.1])
    rows = [(i, [float(x) for x in rng.normal(size=6) * spread + 1]) for i in range(400)]
    rows += [rows[3]] * 150 + [(None, rows[5][1]), (7, rows[6][1]), (1000, [0.5, -0.25])]
    bad = [(2000, None), (2001, [1.0, None]), (2002, [math.nan] * 6), (2003, [math.inf] * 6)]
    schema = "vec_id long, embedding array<double>, x string, id int, n int, component int"
    return spark.createDataFrame([(*r, "a", 1, 2, 3) for r in rows + bad], schema).repartition(20), rows


def test_whitened_rows_equal_a_dense_computation(embedded):
    table, rows = embedded
    x = np.array([whole(v) + [0] * (6 - len(v)) for _, v in rows])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    got = {}
    for r in whiten(table).collect():
        got.setdefault((r.vec_id, r.deviation), []).append(r)
    assert sum(map(len, got.values())) == 4 * len(rows)
    white = (x - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    for (i, _), vector, row in zip(rows, x, white):
        mine = sorted(got[i, int(((n * vector - sums) ** 2).sum())], key=lambda r: r.component)
        assert {r.component for r in mine} == {1, 2, 3, 4} and {r.n for r in mine} == {n}
        assert np.allclose(sorted({abs(round(r.whitened, 9)) for r in mine}), sorted({abs(round(float(w), 9)) for w in row}), atol=1e-8)
        assert mine[0].explained == pytest.approx(values[-1] / values.sum()) and mine[0].identity_error < 1e-9


def test_tables_without_variance_give_nothing(embedded, spark):
    table, _ = embedded
    assert whiten(table.limit(0)).count() == 0
    assert whiten(table.where("vec_id = 3")).count() == 0
    assert whiten(spark.createDataFrame([(1, []), (2, None)], "vec_id long, embedding array<double>")).count() == 0
    few = whiten(table.where("vec_id IN (1, 2)")).collect()
    assert [(r.component, round(abs(r.whitened), 9)) for r in few] == [(1, 1.0)] * 2
