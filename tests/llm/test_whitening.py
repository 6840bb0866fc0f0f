"""Whitening against exact fractions; all vectors are made up for the tests."""

import math
from fractions import Fraction

import numpy as np
import pytest

from lumbung.llm.whitening import scatter, whiten

SCHEMA = "vec_id long, embedding array<float>, size int, whitening string, row string"


def as_rows(vectors):
    return [(i, v, 7, "old", "x") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("top", [1, 2, 200, 2**30, 2**61])
def test_scatter_is_exact(top):
    x = np.random.default_rng(top).integers(-top, top, size=(131, 5))
    whole = x.astype(object)
    assert (scatter(x) == whole.T @ whole).all()


def test_equals_exact_covariance(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))).astype("float32").tolist()
    vectors += vectors[:80] * 3 + [None, [None] * 6, [1.0, float("nan"), 0.0, 0.0, 0.0, 0.0], [float("inf")] + [0.0] * 5]
    df = spark.createDataFrame(as_rows(vectors), SCHEMA).repartition(5)
    rows = {r.vec_id: r for r in whiten(df, "embedding", components=4).collect()}
    assert sorted(rows) == list(range(540))

    x = {i: tuple(math.floor(64 * c) + 1_000_000 for c in v) for i, v in enumerate(vectors[:540])}
    distinct = sorted(set(x.values()))
    n, sums = len(distinct), [sum(column) for column in zip(*distinct)]
    centred = [[Fraction(c) - Fraction(s, n) for c, s in zip(v, sums)] for v in distinct]
    covariance = [[float(sum(v[i] * v[j] for v in centred) / n) for j in range(6)] for i in range(6)]
    variances, directions = np.linalg.eigh(np.array(covariance))
    explained = (variances / variances.sum())[::-1][:4]
    signs = {}
    for i, row in rows.items():
        got = row.whitening
        assert (got.n, row["size"], row["row"]) == (n, 7, "x")
        assert got.deviation == sum((n * c - s) ** 2 for c, s in zip(x[i], sums))
        assert np.allclose(got.explained, explained, rtol=1e-9) and got.identity_error < 1e-9
        offset = np.array([float(c - Fraction(s, n)) for c, s in zip(x[i], sums)])
        wanted = (offset @ directions / np.sqrt(variances))[::-1][:4]
        for k in range(4):
            if abs(wanted[k]) > 1e-3:
                assert signs.setdefault(k, np.sign(wanted[k] * got.whitened[k])) == np.sign(wanted[k] * got.whitened[k])
        assert np.allclose(np.abs(got.whitened), np.abs(wanted), atol=1e-8)


def test_odd_vectors(spark):
    def facts(vectors):
        rows = whiten(spark.createDataFrame(as_rows(vectors), SCHEMA), "embedding").collect()
        return {r.vec_id: (r.whitening.n, int(r.whitening.deviation), r.whitening.whitened) for r in rows}

    assert facts([]) == {} and facts([None]) == {}
    assert facts([[1.0, 2.0]]) == {0: (1, 0, [None, None])}
    mixed = facts([[0.0, 1.0], [1.0, 1.0], [5.0], [7.0], [], [3e30], [1.0, 1.0]])
    assert mixed[0][:2] == (2, 64**2) and mixed[1] == mixed[6] and mixed[4] == (1, 0, [])
    assert abs(mixed[0][2][0]) == pytest.approx(1) and mixed[0][2][1] is None
    assert mixed[2][0] == 3 and len(mixed[5][2]) == 1
