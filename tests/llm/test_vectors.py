"""Whitening and clustering against plain computations on whole numbers, with irregular rows among them."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tripledger.llm import queries as Q
from tripledger.llm.clustering import CentroidSearch, cluster_vectors
from tripledger.llm.eigen import leading_eigenpairs
from tripledger.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    """Vectors of 64 entries with repeats and rows that can't be used, made up for the test."""
    chance = np.random.default_rng(3)
    good = (chance.normal(size=(300, 64)) * np.linspace(0.2, 2, 64)).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 63, [None, *[1.0] * 63], [math.nan, *[1.0] * 63], [math.inf, *[1.0] * 63]]
    return [(i, v, 0) for i, v in enumerate([*good, *good[:40], *odd])]


@pytest.fixture
def embeddings(spark, rows, tmp_path):
    spark.createDataFrame(rows, VECTORS).withColumnsRenamed({"label": "grid"}).write.parquet(str(tmp_path / "embeddings.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("matrix,count", [
    (np.diag([5.0, 5, 5, 1, 0, 0]), 4), (np.eye(1), 16), (np.zeros((3, 3)), 2),
    (np.diag(np.r_[np.full(5, 3.0), np.linspace(0, 1, 195)]), 8), (np.cov(np.random.default_rng(0).normal(size=(150, 400))), 10)])
def test_leading_eigenpairs(matrix, count):
    values, vectors = leading_eigenpairs(lambda m: matrix @ m, len(matrix), count)
    scale = max(np.abs(matrix).max(), 1e-300)
    assert np.abs(values - np.sort(np.linalg.eigvalsh(matrix))[::-1][:count]).max() < 1e-12 * scale + 1e-300
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() <= 1e-11 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


def test_whitening_equals_the_dense_decomposition(spark, rows, embeddings):
    out = Q.whitened_embeddings(spark, embeddings).toPandas().sort_values(["vec_id", "component"])
    grid = np.array([[math.floor(64 * x) + 1_000_000 for x in v] for _, v, _ in rows[:340]], np.int64)
    fit = np.unique(grid, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = (fit - 1_000_000) - (fit - 1_000_000).mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1][:, :16]
    away = (grid - 1_000_000) - (fit - 1_000_000).mean(0)
    expected = away @ vectors / np.sqrt(values[:16])
    got = out["whitened"].to_numpy().reshape(-1, 16)
    assert np.abs(got * np.sign((got * expected).sum(0)) - expected).max() < 1e-9
    assert out["vec_id"].tolist() == np.repeat(np.arange(340), 16).tolist() and set(out["n"]) == {300}
    exact = [sum((n * int(x) - int(s)) ** 2 for x, s in zip(v, sums)) for v in grid]
    assert out["deviation"].tolist() == np.repeat(exact, 16).tolist()
    assert np.allclose(out["explained"][:16], values[:16] / values.sum(), rtol=1e-12)
    assert 0 <= out["identity_error"].iloc[0] < 1e-10


def test_whitening_of_few_rows(spark):
    line = spark.createDataFrame([(1, [0.0, 0.0], 0), (2, [1.0, 2.0], 0), (None, [2.0, 4.0], 0), (4, [5.0], 0)], VECTORS)
    out, model = whiten(line)
    assert len(model.eigenvalues) == 1 and model.rows == 3 and model.explained[0] == pytest.approx(1)
    assert sorted(abs(r["whitened"][0]) for r in out.collect()) == pytest.approx([0, 1.5**0.5, 1.5**0.5])
    out, model = whiten(line.limit(1))
    assert [tuple(r) for r in out.collect()] == [(1, [], 0)]
    out, model = whiten(line.limit(0))
    assert model is None and out.count() == 0


def test_clusters_equal_a_plain_search(spark, rows, embeddings):
    kept = {i: np.array([math.floor(64 * x) for x in v]) for i, v, _ in rows[:340]}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]
    centroids = [kept[i] for i in first]
    nearest = lambda v: min((int(((v - c) ** 2).sum()), k) for k, c in enumerate(centroids))
    for _ in range(3):
        mine = {i: nearest(v)[1] for i, v in kept.items()}
        members = [[kept[i] for i in kept if mine[i] == k] for k in range(16)]
        centroids = [sum(m) // len(m) if m else centroids[k] for k, m in enumerate(members)]
    final = {i: nearest(v) for i, v in kept.items()}
    inertia = [sum(d for d, k in final.values() if k == c) for c in range(16)]
    digest = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    expected = {i: (k, d, inertia[k], sum(inertia), digest[k]) for i, (d, k) in final.items()}
    assert {r[0]: tuple(r)[1:] for r in Q.embedding_clusters(spark, embeddings).collect()} == expected


def test_search_is_exact_on_ties_and_skips_distant_centroids():
    chance = np.random.default_rng(5)
    centroids = np.repeat(chance.integers(-9, 9, (20, 8)), 2, axis=0) + np.repeat(np.arange(10), 4)[:, None] * 50
    vectors = np.concatenate([centroids, chance.integers(-20, 500, (500, 8)), np.zeros((1, 8), int)])
    number, distance, compared = CentroidSearch(centroids).nearest(vectors)
    plain = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
    assert (number == plain.argmin(1)).all() and (distance == plain.min(1)).all()
    assert compared < plain.size / 2


def test_fewer_rows_than_clusters(spark):
    few = spark.createDataFrame([(1, [0.5, 1.0], 0), (1, [0.5, 1.0], 0), (2, [9.0, 1.0], 0)], VECTORS)
    out = cluster_vectors(few, dimensions=2).collect()
    assert sorted((r["vec_id"], r["distance"]) for r in out) == [(1, 0), (1, 0), (2, 0)]
    assert cluster_vectors(few.limit(0)).count() == 0
