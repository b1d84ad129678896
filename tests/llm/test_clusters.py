"""Clusters of vectors against a brute-force version, on rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pytest

from pitwall.llm import centroid_clusters


def brute_force(rows, components, clusters=8, rounds=10, seed=3):
    """Every distance from its definition, in whole numbers of any size."""
    kept = [
        (i, [math.floor(1024 * x) for x in v]) for i, v in rows
        if v is not None and len(v) == components and all(x is not None and math.isfinite(x) for x in v)
    ]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    found = [(i, *nearest(v)) for i, v in kept]
    per = [sum(d for _, d, k in found if k == c) for c in range(len(centroids))]
    return sorted((i, k, d, per[k], sum(per), centroids[k]) for i, d, k in found)


def test_clusters_match_brute_force_with_odd_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=4) + i % 5).tolist()) for i in range(200)]
    rows += [(200, None), (201, []), (202, [1.0, None, 0.0, 0.0]), (203, [math.nan, 0.0, 0.0, 0.0]), (204, [math.inf, 0.0, 0.0, 0.0])]
    rows += [(205, [1.0, 2.0, 3.0]), (206, [0.0] * 4), (207, rows[3][1]), (3, rows[3][1])]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, cluster int, dots int")
    found = centroid_clusters.cluster_vectors(table.repartition(7), components=4)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, 4)


def test_equal_distances_go_to_the_smaller_number_and_few_vectors_make_few_clusters(spark):
    rows = [(i, [float(i % 2)]) for i in range(5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = centroid_clusters.cluster_vectors(table, components=1)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, 1)
    assert centroid_clusters.cluster_vectors(table.limit(0), components=1).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_embeddings(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    stored = [tuple(r) for r in spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "embedding").collect()]
    expected = [
        (*r[:5], hashlib.sha256(",".join(map(str, r[5])).encode()).hexdigest()) for r in brute_force(stored, 64)
    ]
    assert sorted(tuple(r) for r in centroid_clusters.clustered_embeddings(spark, path).collect()) == expected
