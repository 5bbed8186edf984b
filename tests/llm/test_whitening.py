"""Whitened vectors against a plain numpy version, with odd rows among them."""

import math

import numpy as np
import pytest

from tillstar.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, whitened string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x", "x") for i, v in rows], SCHEMA)


@pytest.mark.parametrize("count_copies", [True, False])
def test_components_match_numpy(spark, count_copies):
    rng = np.random.default_rng(5)
    points = (rng.normal(size=(60, 6)) @ rng.normal(size=(6, 6)) * 0.3).astype(np.float32)
    rows = [(i, points[i % 60 if i < 70 else 0].tolist()) for i in range(150)]
    odd = [(200, None), (201, [None] * 6), (202, [math.nan] * 6), (203, [math.inf] * 6), (204, []), (205, [1.0]), (3, rows[3][1])]
    got = whitening.whiten(vectors(spark, rows + odd), components=4, count_copies=count_copies).collect()

    usable = rows + odd[-1:]
    x = np.floor(64 * np.array([v for _, v in usable], np.float32).astype(float)).astype(int) + 1_000_000
    fit = x if count_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    best = np.argsort(-variances)[:4]
    want = (x - sums / n) @ directions[:, best] / np.sqrt(variances[best])
    deviations = ((n * x - sums) ** 2).sum(axis=1)
    assert len(got) == len(usable)
    assert {r["n"] for r in got} == {n} and got[0]["identity_error"] < 1e-9
    np.testing.assert_allclose(got[0]["explained"], variances[best] / variances.sum(), rtol=1e-9)
    by_id = dict(zip((i for i, _ in usable), zip(deviations, want)))
    sign = None
    for row in got:
        deviation, place = by_id[row["vec_id"]]
        assert int(row["deviation"]) == deviation
        sign = np.sign(np.array(row["whitened"]) * place) if sign is None else sign
        np.testing.assert_allclose(np.array(row["whitened"]) * sign, place, atol=1e-8)


def test_tables_without_variance(spark):
    assert whitening.whiten(vectors(spark, [])).count() == 0
    assert whitening.whiten(vectors(spark, [(1, None)])).count() == 0
    equal = whitening.whiten(vectors(spark, [(1, [0.5, 2.0]), (2, [0.5, 2.0])])).collect()
    assert [(r["whitened"], int(r["deviation"]), r["identity_error"]) for r in equal] == [([], 0, 0.0)] * 2


def test_deviation_is_exact_beyond_64_bits():
    rows = np.array([[2 ** 39, 0], [5, 7]])
    sums, n = [2 ** 39 + 5, 7], 10 ** 9
    assert whitening.squared_deviation(rows, sums, n) == [sum((n * int(x) - s) ** 2 for x, s in zip(row, sums)) for row in rows]
