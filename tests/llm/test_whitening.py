"""Whitening of small made-up tables of vectors against covariances computed in the plain way."""

from __future__ import annotations

import math

import numpy as np
import pytest

from vaultspark.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string, x int"


def test_components_match_plain_covariance(spark):
    draw = np.random.default_rng(3)
    good = (draw.normal(size=(60, 6)) @ draw.normal(size=(6, 6))).astype(np.float32).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] + [0.0] * 5, [math.inf] + [0.0] * 5, [1.0, 2.0]]
    rows = [(i, v, "clash", 1) for i, v in enumerate(good + good[:20] + odd)]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(got) == 80 * 4 and {r["n"] for r in got} == {60}

    x = np.floor(np.array(good, float) * 256)
    centered = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centered.T @ centered / 60)
    values, axes = values[::-1], axes[:, ::-1]
    for r in got:
        own, k = r["vec_id"] % 60, r["component"] - 1
        assert r["deviation"] == sum((60 * int(a) - int(s)) ** 2 for a, s in zip(x[own], x.sum(axis=0), strict=True))
        assert abs(r["whitened"]) == pytest.approx(abs(centered[own] @ axes[:, k]) / values[k] ** 0.5, abs=1e-9)
        assert r["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[0.5, 0.25]], [[0.5, 0.25]] * 3])
def test_tables_without_variance_give_no_rows(spark, vectors):
    assert whiten(spark.createDataFrame([(i, v, "", 0) for i, v in enumerate(vectors)], SCHEMA)).count() == 0


def test_components_without_variance_are_left_out(spark):
    rows = [(i, [float(i), 2.0 * i, 1.0], "", 0) for i in range(5)]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["component"] for r in got} == {1} and got[0]["explained"] == pytest.approx(1)


def test_entries_too_large_for_exact_sums_are_refused(spark):
    rows = [(i, [1e15 * i, 0.0], "", 0) for i in range(3)]
    with pytest.raises(Exception, match="too large"):
        whiten(spark.createDataFrame(rows, SCHEMA)).collect()
