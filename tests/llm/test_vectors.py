"""Whitening and hard negatives against plain versions, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardstar.llm import negatives, whitening
from wardstar.llm.vectors import finite

ODD = [(900, None, 1), (901, [float("nan")] * 6, 1), (902, [None] * 6, 1), (903, [1.0], 1), (904, [], 1), (905, [float("inf")] * 6, 1)]
SCHEMA = "vec_id long, embedding array<double>, label int"


def test_whitened_vectors_are_uncorrelated(spark, monkeypatch):
    monkeypatch.setattr(whitening, "TOGETHER", 20)  # the repeated vector then counts as frequent
    rng = np.random.default_rng(1)
    points = np.floor(rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) * 256).astype(int)
    points[50:120] = points[50]
    rows = spark.createDataFrame([(k, x.tolist(), "own") for k, x in enumerate(points)], "vec_id long, x array<long>, block string")
    for by_count in (False, True):
        part = points if by_count else np.unique(points, axis=0)
        variances = np.linalg.eigvalsh(np.cov(part.T, bias=True))[::-1]
        found, model, error = whitening.whiten(rows, 3, by_count)
        values = {r["vec_id"]: r["whitened"] for r in found.collect()}
        assert len(values) == 200 and error < 1e-9
        assert model.spread.n == len(part) and model.spread.sums == part.sum(axis=0).tolist()
        assert np.allclose(model.explained, variances[:3] / variances.sum())
        values = np.array([values[k] for k in range(200)])
        assert (values[50:120] == values[50]).all()
        fitted = values if by_count else np.unique(values, axis=0)
        assert np.allclose(np.cov(fitted.T, bias=True), np.eye(3))
        assert np.allclose(values * np.sqrt(model.variances), (points - part.mean(axis=0)) @ model.directions.T)


def test_vectors_that_cannot_be_whitened(spark):
    rows = spark.createDataFrame([(k, [3, 4]) for k in range(5)], "vec_id long, x array<long>")
    found, model, _ = whitening.whiten(rows, 2)
    assert [r["whitened"] for r in found.collect()] == [[]] * 5 and model.explained == []
    found, model, _ = whitening.whiten(rows.limit(0), 2)
    assert found.count() == 0 and model is None
    line = spark.createDataFrame([(k, [k, 2 * k]) for k in range(5)], "vec_id long, x array<long>")
    found, model, _ = whitening.whiten(line, 2)
    assert {len(r["whitened"]) for r in found.collect()} == {1} and np.allclose(model.explained, 1)


def test_only_finite_vectors_of_the_commonest_length_are_used(spark):
    vectors = spark.createDataFrame([(1, [0.0] * 6, 1), (2, [1.0] * 6, None), *ODD], SCHEMA)
    assert {r["vec_id"] for r in finite(vectors).collect()} == {1, 2}
    assert finite(vectors.limit(0)).count() == 0


@pytest.mark.parametrize("size", [3, 300, 100_000, 30_000_000])
def test_packed_products_are_exact(size):
    """Up to vectors whose fields no longer fit in a double."""
    rng = np.random.default_rng(size)
    rows, anchors = rng.integers(-size, size, (101, 7)), rng.integers(-size, size // 2, (13, 7))
    assert (negatives.PackedRows(rows, anchors).scores(anchors) == anchors @ rows.T).all()
    with pytest.raises(ValueError, match="too long"):
        negatives.PackedRows(rows * (1 << 62) // size, anchors)


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ROWS", 20)  # several blocks of both
    monkeypatch.setattr(negatives, "ANCHORS", 5)
    rng = np.random.default_rng(5)
    points = np.round(rng.normal(size=(12, 1, 6)) + rng.normal(size=(12, 30, 6)) * 0.4, 1).reshape(-1, 6)
    points[100:180] = points[100]  # ties
    labels = rng.integers(0, 3, 360)
    labels[7] = 9  # has no positives
    data = [(k, x.tolist(), int(label)) for k, (x, label) in enumerate(zip(points, labels))]
    vectors = spark.createDataFrame([*data, data[3], *ODD, (906, data[0][1], None), (None, data[0][1], 1)], SCHEMA)
    found = negatives.hard_negatives(vectors, F.col("vec_id") % 7 == 0).collect()
    x, wanted = np.floor(points * 256).astype(int), set()
    for a in range(0, 360, 7):
        scores = (x @ x[a]).tolist()
        order = sorted(range(360), key=lambda k: (-scores[k], k))
        for p in [k for k in order if labels[k] == labels[a] and k != a][:5]:
            hard = [k for k in order if labels[k] != labels[a] and 80 * scores[p] <= 100 * scores[k] <= 100 * scores[p]]
            wanted |= {(a, p, rank, k, scores[p], scores[k]) for rank, k in enumerate(hard[:5], 1)}
    assert len(found) == len(wanted) > 900 and {tuple(r) for r in found} == wanted
    assert negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
