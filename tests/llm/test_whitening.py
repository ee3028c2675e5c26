"""Whitened components against a full eigendecomposition in numpy, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from memberlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, component string"


def frame(spark, vectors):
    rows = [(at, None if v is None else [None if c is None else float(c) for c in v], "clash", "clash") for at, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("width", [3, 40])
def test_whitened_components_match_numpy(spark, width):
    draw = np.random.default_rng(width)
    vectors = list((draw.standard_normal((300, width)) * np.linspace(0.4, 1.1, width)).astype(np.float32))
    vectors += [vectors[7]] * 90  # copies do not count towards the covariance
    odd = [None, [None] * width, [float("nan"), *[0.0] * (width - 1)], [float("inf"), *[0.0] * (width - 1)]]
    rows = whitening.whiten(frame(spark, [*vectors, *odd]).repartition(4)).toPandas()
    x = np.floor(256 * np.array(vectors, dtype=float))
    fit = np.unique(x, axis=0)
    n = len(fit)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    count = min(4, width)
    assert len(rows) == count * len(vectors) and set(rows["n"]) == {n}
    assert rows["identity_error"].max() < 1e-10
    deviation = ((n * x.astype(int) - fit.sum(axis=0).astype(int)) ** 2).sum(axis=1)
    for component, part in rows.groupby("component"):
        part = part.sort_values("vec_id")
        assert part["vec_id"].tolist() == list(range(len(vectors))) and part["deviation"].tolist() == deviation.tolist()
        value, axis = values[-component], axes[:, -component]
        expected = (x - fit.mean(axis=0)) @ axis / np.sqrt(value)
        sign = np.sign(expected @ part["whitened"])
        np.testing.assert_allclose(part["whitened"] * sign, expected, atol=1e-9)
        np.testing.assert_allclose(part["explained"], value / values.sum(), rtol=1e-10)


def test_vectors_on_a_line_have_one_component(spark):
    rows = whitening.whiten(frame(spark, [[at, 2 * at, 0] for at in range(9)])).collect()
    assert {r.component for r in rows} == {1} and len(rows) == 9
    assert all(abs(r.explained - 1) < 1e-12 for r in rows)


def test_nothing_varies(spark):
    assert whitening.whiten(frame(spark, [])).collect() == []
    assert whitening.whiten(frame(spark, [[1, 2], [1, 2], None, []])).collect() == []
