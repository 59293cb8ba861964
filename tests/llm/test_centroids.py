"""Clusters against plain k-means over whole numbers, and the bounds against measured distances."""

import hashlib
import math

import numpy as np
import pytest

from scrubline.llm import centroids
from scrubline.sources.tables import read_table


def plain_clusters(rows, dimensions=64, count=8, rounds=10, seed=3):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    middle = np.array([v for _, v in order[:count]], dtype=np.int64)
    points = np.array([v for _, v in kept], dtype=np.int64)
    for turn in range(rounds + 1):
        squares = ((points[:, None] - middle[None]) ** 2).sum(2)
        own = squares.argmin(1)
        if turn < rounds:
            middle = np.array([points[own == c].sum(0) // (own == c).sum() if (own == c).any() else middle[c] for c in range(len(middle))])
    return sorted((-1 if i is None else i, int(c), int(d)) for (i, _), c, d in zip(kept, own, squares.min(1))), middle


def found_rows(clustering):
    return sorted((-1 if i is None else i, c, d) for i, c, d in clustering.members.select("id", "cluster", "distance").collect())


def test_odd_vectors_and_small_tables(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 4)) + rng.integers(0, 5, (300, 1)))]
    rows += [(500, None), (501, []), (502, [1.0] * 3), (503, [None, 1.0, 1.0, 1.0]), (504, [float("nan")] * 4), (505, [float("inf")] * 4)]
    rows += [(7, rows[7][1]), (7, rows[8][1]), (None, [0.5, -0.5, 0.0, 2.0]), (600, [0.0] * 4), (601, [0.0] * 4)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").selectExpr("*", "1 AS cluster", "2 AS id")
    found = centroids.cluster_vectors(table, dimensions=4)
    want, middle = plain_clusters(rows, 4)
    assert found_rows(found) == want
    assert found.centroids.tolist() == middle.tolist()
    assert sum(found.inertia) == sum(d for _, _, d in want)
    for few in (1, 3):
        clusters = centroids.cluster_vectors(table.where(f"vec_id < {few}"), dimensions=4)
        assert found_rows(clusters) == plain_clusters(rows[:few], 4)[0]
    assert centroids.cluster_vectors(table.limit(0), dimensions=4).members.count() == 0


@pytest.mark.parametrize("spread", [0.0, 3.0])
def test_bounds_hold_and_spare_comparisons(spread):
    rng = np.random.default_rng(9)
    points = (1000 * (rng.normal(size=(3000, 6)) + spread * rng.integers(0, 4, (3000, 1)))).astype(np.int64)
    middle = points[:8].copy()
    state = np.zeros(3000, "u2"), np.zeros(3000), np.zeros(3000)
    centroids.assign(points, *state, centroids.Step(middle))
    compared = 0
    for _ in range(12):
        cluster, upper, lower = state
        moved = np.array([points[cluster == c].mean(0) if (cluster == c).any() else middle[c] for c in range(8)]).astype(np.int64)
        radius = np.array([upper[cluster == c].max(initial=0) for c in range(8)])
        drift = np.linalg.norm((moved - middle).astype(float), axis=1)
        closer = centroids.approach(middle, moved, radius)
        assert (closer <= [np.delete(drift, c).max() + 1e-9 for c in range(8)]).all()
        middle = moved
        compared += centroids.assign(points, *state, centroids.Step(middle, drift, closer))
        squares = ((points[:, None] - middle[None]) ** 2).sum(2)
        distance = np.sqrt(squares)
        assert (cluster == squares.argmin(1)).all()
        assert (upper >= distance[np.arange(3000), cluster]).all()
        distance[np.arange(3000), cluster] = np.inf
        assert (lower <= distance.min(1)).all()
    assert compared < 12 * 3000 * 0.8


def test_query_equals_plain_clusters(spark, small_dir):
    rows = [(r["vec_id"], r["embedding"]) for r in read_table(spark, small_dir, "embeddings").collect()]
    want, middle = plain_clusters(rows)
    found = centroids.embedding_clusters(spark, small_dir).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in found) == want
    for row in found:
        text = ",".join(map(str, middle[row["cluster"]].tolist()))
        assert row["centroid_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert row["cluster_inertia"] == sum(d for _, c, d in want if c == row["cluster"])
        assert row["inertia"] == sum(d for _, _, d in want)
