"""Whitening against the same sums in plain Python integers."""

import numpy as np
import pytest

from lanedrift.llm import whitening


def test_product_sums_are_exact():
    rng = np.random.default_rng(5)
    for high in (1, 300, 2**39):
        x = rng.integers(-high, high + 1, size=(131, 4))
        assert (whitening.product_sums(x) == x.astype(object).T @ x.astype(object)).all()


def test_components_match_plain_covariance(spark):
    rng = np.random.default_rng(8)
    # A mean far from zero, made-up spreads, and three rows of one vector.
    vectors = rng.standard_normal((200, 6)) * [5, 3, 2, 1, 0.5, 0.2] + [900, 0, 0, -4, 0, 0]
    vectors[1] = vectors[2] = vectors[0]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [1.0]), (905, [])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = whitening.whitened_components(table).collect()
    x = np.floor(vectors * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    assert {r.vec_id: r.deviation for r in found} == {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for i, row in enumerate(x)}
    assert {r.n for r in found} == {198} and len(found) == 800
    variances = np.linalg.eigvalsh(np.cov(fit.T, bias=True))[::-1]
    assert [r.explained for r in found if r.vec_id == 7] == pytest.approx((variances / variances.sum())[:4])
    assert found[0].identity_error < 1e-9
    seen = {}
    for r in found:
        seen[r.vec_id, r.component] = r.whitened
    first = {tuple(row): i for i, row in reversed(list(enumerate(x.tolist())))}
    coordinates = np.array([[seen[i, c] for c in range(1, 5)] for i in first.values()])
    assert np.cov(coordinates.T, bias=True) == pytest.approx(np.eye(4), abs=1e-9)


def test_flat_directions_and_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 2.0]), (2, [2.0, 2.0])], "vec_id long, embedding array<float>")
    found = whitening.whitened_components(table).collect()
    assert sorted((r.vec_id, r.component, abs(r.whitened), r.explained) for r in found) == [(1, 1, 1, 1), (2, 1, 1, 1), (2, 1, 1, 1)]
    assert whitening.whitened_components(table.where("vec_id = 1")).collect() == []
    assert whitening.whitened_components(table.where("vec_id = 9")).collect() == []
