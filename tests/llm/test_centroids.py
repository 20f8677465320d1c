"""Clusters of vectors, against a plain version that measures every distance."""

from __future__ import annotations

import hashlib
from math import floor

import numpy as np
import pytest

from ledgerlens.llm.centroids import cluster_vectors, nearest_centroids, neighbour_lists

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows: list[tuple], clusters: int, rounds: int, dims: int, seed: int = 3) -> dict:
    whole = [(i, v) for i, v, *_ in rows if v is not None and len(v) == dims and all(x is not None and np.isfinite(x) for x in v)]
    points = [(i, [floor(1024 * float(np.float32(x))) for x in v]) for i, v in whole]
    seeds = sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), p) for i, p in points if i is not None)
    centres = [p for _, p in seeds[:clusters]]
    gap = lambda p, c: sum((a - b) ** 2 for a, b in zip(p, c, strict=True))
    nearest = lambda p: min((gap(p, c), k) for k, c in enumerate(centres))
    for _ in range(rounds):
        own = [nearest(p)[1] for _, p in points]
        groups = [[p for (_, p), o in zip(points, own, strict=True) if o == k] for k in range(len(centres))]
        centres = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, centres, strict=True)]
    return sorted(((i is None, i or 0), nearest(p)[1], nearest(p)[0], centres[nearest(p)[1]]) for i, p in points)


@pytest.mark.parametrize("clusters", [1, 3, 40])
def test_search_finds_the_first_of_the_nearest_centroids(clusters):
    rng = np.random.default_rng(clusters)
    # Few distinct coordinates, so that many centroids are equally near or equal.
    points, centroids = rng.integers(-3, 4, (2000, 3)), rng.integers(-3, 4, (clusters, 3))
    gaps = ((points[:, None] - centroids) ** 2).sum(axis=2)
    best, distance = nearest_centroids(points, centroids, neighbour_lists(centroids))
    assert (best == gaps.argmin(axis=1)).all() and (distance == gaps.min(axis=1)).all()


def test_clusters_match_the_plain_version(spark):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(i % 3, 0.3, 4)).tolist(), "x") for i in range(300)]
    rows += [rows[0], rows[0], (None, [0.5] * 4, None), (900, None, "y"), (901, [1.0] * 3, "y"), (902, [1.0, None, 1.0, 1.0], "y")]
    rows += [(903, [1.0, float("nan"), 1.0, 1.0], "y"), (904, [float("inf")] * 4, "y"), (905, [], "y")]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(7), clusters=5, rounds=4, dims=4).collect()
    got = sorted(((r.vec_id is None, r.vec_id or 0), r.cluster, r.distance, r.centroid) for r in found)
    assert got == plain_clusters(rows, 5, 4, 4)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    assert all(r.cluster_inertia == sum(o.distance for o in found if o.cluster == r.cluster) for r in found)


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [3e38, -3e38], "")], SCHEMA)
    found = {r.vec_id: (r.distance, r.centroid) for r in cluster_vectors(two, dims=2).collect()}
    assert found[1] == (0, [1024, 2048]) and found[2][0] == 0 and found[2][1][0] == -found[2][1][1] > 1 << 28
    none = cluster_vectors(two.where("vec_id > 5"), dims=2)
    assert none.collect() == [] and none.columns == ["vec_id", "cluster", "distance", "centroid", "cluster_inertia", "inertia"]
