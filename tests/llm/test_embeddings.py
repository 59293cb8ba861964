"""Near-duplicate links and nearest neighbours of vectors against brute force."""

import numpy as np
import pytest

from scrubline.llm import embedding_pairs, neighbours


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 8))
    rows = [(centres[i % 30] + 0.15 * rng.standard_normal(8) * (i % 3)).tolist() for i in range(600)]
    rows = [(i, v, i % 2) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] * 8, [None] * 8, [1.0] * 3]
    return rows + [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(1010, rows[0][1], None), (None, rows[0][1], 0)]


@pytest.mark.parametrize("leaf, centres", [(8, 100), (8, 4), (256, 32)])
def test_links_match_brute_force(spark, vectors, monkeypatch, leaf, centres):
    monkeypatch.setattr(embedding_pairs, "BLOCK", 100)
    monkeypatch.setattr(embedding_pairs, "LEAF", leaf)
    monkeypatch.setattr(embedding_pairs, "CENTRES", centres)
    frame = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>, label int").selectExpr("*", "1 AS unit")
    found = {r["id"]: (r["n_links"], r["component"]) for r in embedding_pairs.near_duplicate_vectors(frame).collect()}
    good = [row for row in vectors if (row[0] is None or row[0] < 600)]
    x = np.array([v for _, v, _ in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([label for *_, label in good])
    near = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    reach = near.copy()
    for _ in range(10):
        reach = (reach.astype(int) @ reach) > 0
    ids = np.array([i if i is not None else 10**9 for i, *_ in good])
    assert found == {i: (int(near[n].sum()) - 1, int(ids[reach[n]].min())) for n, (i, *_) in enumerate(good)} | {
        i: (0, i) for i in [*range(1000, 1007), 1010]
    }


def test_neighbours_reach_the_recall(spark, vectors):
    frame = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>, label int").selectExpr("*", "1 AS leaf")
    rows = neighbours.nearest_neighbours(frame, "vec_id % 7 = 0", k=5).collect()
    good = [(i, v) for i, v, _ in vectors if i is not None and (i < 600 or i == 1010)]
    ids, x = np.array([i for i, _ in good]), np.array([v for _, v in good])
    hits = 0
    queries = [i for i in ids if i % 7 == 0]
    for query in queries:
        away = np.sqrt(((x - x[ids == query][0]) ** 2).sum(1))
        away[ids == query] = np.inf
        mine = sorted((r["rank"], r["id"], r["score"]) for r in rows if r["query_id"] == query)
        assert [r[0] for r in mine] == [1, 2, 3, 4, 5]
        assert all(abs(away[ids == i][0] - score) < 1e-12 for _, i, score in mine)
        hits += len({i for _, i, _ in mine} & set(ids[np.lexsort((ids, away))[:5]].tolist()))
    assert hits >= 0.9 * 5 * len(queries)
    assert neighbours.nearest_neighbours(frame.limit(0), "true").count() == 0


def test_an_outlier_in_a_nearly_empty_leaf_still_gets_all_its_neighbours(spark):
    rng = np.random.default_rng(8)
    blobs = np.repeat(100 * np.eye(4), 500, axis=0) + rng.normal(size=(2000, 4))
    lonely = np.array([[-5000.0, 0, 0, 1], [-5001.0, 0, 0, 1], [0, -9000.0, 0, 1]])
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([blobs, lonely]))]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), "vec_id >= 2000", k=10)
    counts = {r["query_id"]: r["count"] for r in found.groupBy("query_id").count().collect()}
    assert counts == {2000: 10, 2001: 10, 2002: 10}
