"""Clustering by the threshold algorithm against plain arithmetic."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tripflow.llm import centroid_clusters as cc


def brute_force(rows, clusters, rounds, width, scale=1024):
    points = {}
    for i, v in rows:
        if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v):
            points.setdefault(i, []).append([math.floor(scale * x) for x in v])
    flat = [(i, p) for i, of in points.items() for p in of]
    flat.sort(key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [p for _, p in flat[:clusters]]
    near = lambda p: min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        held = {}
        for _, p in flat:
            held.setdefault(near(p)[1], []).append(p)
        centroids = [[sum(x) // len(held[k]) for x in zip(*held[k])] if k in held else c for k, c in enumerate(centroids)]
    return sorted((i, near(p)[1], near(p)[0]) for i, p in flat), centroids


@pytest.mark.parametrize("clusters, width", [(8, 5), (40, 3), (3, 12)])
def test_clusters_match_plain_arithmetic(spark, clusters, width):
    rng = np.random.default_rng(clusters)
    vectors = rng.normal(size=(400, width)).round(1)  # rounding makes ties
    vectors[100:230] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5, vectors[5].tolist())]
    odd = [(900, None), (901, [float("nan")] * width), (902, [None] + [1.0] * (width - 1)), (903, [1.0] * (width + 1)), (904, [float("inf")] * width), (905, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5)
    found, centroids = cc.cluster_vectors(table, clusters, 4, width)
    expected, moved = brute_force(rows + odd, clusters, 4, width)
    assert sorted(map(tuple, found.collect())) == expected
    assert centroids.tolist() == moved


def test_search_ends_early_without_losing_ties():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-20, 20, (300, 2))
    points = rng.integers(-25, 25, (2000, 2))
    cluster, distance = cc.nearest_centroids(points, centroids)
    every = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(4, [1.0, 2.0]), (9, [3.0, 4.0])], "vec_id long, embedding array<double>")
    found, centroids = cc.cluster_vectors(table, 8, 2, 2)
    assert len(centroids) == 2 and {r["distance"] for r in found.collect()} == {0}
    none, _ = cc.cluster_vectors(table.limit(0), 8, 2, 2)
    assert none.isEmpty() and none.columns == ["vec_id", "cluster", "distance"]
