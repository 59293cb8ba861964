"""Approximate nearest neighbours by best-bin-first search of a hierarchical k-means tree.

K-means splits a bounded sample again and again into a tree of cells. Every vector is
filed under the leaf it falls into. A query visits leaves in the order of a priority
queue over the branches it has not taken yet. How many leaves it visits follows from
exact searches for a few calibration vectors: enough to find the wanted share of their
true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.llm.embedding_pairs import usable
from scrubline.session import new_work_path
from scrubline.sources.tables import read_table

#: The tree is fitted on at most so many vectors.
SAMPLE_ROWS = 20_000
BRANCHES = 16
MOST_LEAVES = 1024
#: Vectors that one task compares with the queries of their leaf.
CELL_ROWS = 2048
CALIBRATION_ROWS = 128
#: The share of true neighbours to find.
RECALL = 0.97


class MeansTree:
    """Centres of nested k-means cells. ``children`` of a node are node numbers; leaves have a number of their own."""

    def __init__(self, points: np.ndarray, leaves: int):
        self.centres, self.children, self.leaf = [points.mean(0)], [[]], {0: 0}
        rng = np.random.default_rng(0)
        cells = [(-len(points), 0, np.arange(len(points)))]
        while cells and len(self.leaf) + BRANCHES - 1 <= leaves:
            size, node, members = heapq.heappop(cells)
            if -size < 2 * BRANCHES:
                break
            centres, owner = _means(points[members], rng)
            if len(centres) < 2:
                continue
            number = self.leaf.pop(node)
            for c, centre in enumerate(centres):
                child = len(self.centres)
                self.centres.append(centre)
                self.children.append([])
                self.children[node].append(child)
                self.leaf[child] = len(self.leaf) if c else number
                part = members[owner == c]
                heapq.heappush(cells, (-len(part), child, part))
        self.leaf = {node: number for number, node in enumerate(self.leaf)}
        self.inner = {node: np.stack([self.centres[c] for c in kids]) for node, kids in enumerate(self.children) if kids}

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf each point falls into, by its nearest centre on every level."""
        found, todo = np.zeros(len(points), np.int64), [(0, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if node in self.inner:
                nearest = _distances(points[rows], self.inner[node]).argmin(1)
                todo += [(child, rows[nearest == c]) for c, child in enumerate(self.children[node]) if (nearest == c).any()]
            else:
                found[rows] = self.leaf[node]
        return found

    def visits(self, point: np.ndarray, most: int | None = None) -> list[int]:
        """Leaves in the order of best-bin-first search: always the nearest open branch next."""
        queue, order = [(0.0, 0)], []
        while queue and len(order) < (most or len(self.leaf)):
            _, node = heapq.heappop(queue)
            while node in self.inner:
                away = _distances(point[None], self.inner[node])[0]
                best = int(away.argmin())
                for c, child in enumerate(self.children[node]):
                    if c != best:
                        heapq.heappush(queue, (float(away[c]), child))
                node = self.children[node][best]
            order.append(self.leaf[node])
        return order


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of ``a`` and ``b``, by one matrix product."""
    return np.maximum(0, (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T)


def _means(points: np.ndarray, rng: np.random.Generator, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """K-means centres without empty cells, and each point's cell."""
    centres = np.unique(points[rng.choice(len(points), BRANCHES, replace=False)], axis=0)
    for _ in range(rounds):
        used, owner = np.unique(_distances(points, centres).argmin(1), return_inverse=True)
        sums = np.zeros((len(used), points.shape[1]))
        np.add.at(sums, owner, points)
        centres = sums / np.bincount(owner)[:, None]
    return centres, owner


def _nearest(queries: np.ndarray, ids: np.ndarray, points: np.ndarray, point_ids: np.ndarray, k: int) -> Iterator[tuple]:
    """For each query its ``k`` nearest points as (query id, point id, distance), ties to the smaller id."""
    for at in range(0, len(queries), 256):
        rough = _distances(queries[at : at + 256], points)
        for query, own, row in zip(queries[at : at + 256], ids[at : at + 256], rough):
            row[point_ids == own] = np.inf
            limit = np.partition(row, min(k, len(row)) - 1)[min(k, len(row)) - 1]
            near = np.flatnonzero((row <= limit * (1 + 1e-6) + 1e-6) & (row < np.inf))
            away = np.sqrt(((points[near] - query) ** 2).sum(1))
            for i in np.lexsort((point_ids[near], away))[:k]:
                yield int(own), int(point_ids[near[i]]), float(away[i])


def _matrix(vectors) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in vectors])


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of the candidates that the tasks found for each query."""
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def exact_neighbours(rows: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """The true neighbours of a bounded number of queries (``id``, ``vector``) among all ``rows``."""
    points, ids = _matrix(queries["vector"]), queries["id"].to_numpy()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = _nearest(points, ids, _matrix(batch["vector"]), batch["id"].to_numpy(), k)
                yield pd.DataFrame(found, columns=["query_id", "id", "score"])

    return _best(rows.select("id", "vector").mapInPandas(search, "query_id bigint, id bigint, score double"), k)


def nearest_neighbours(
    rows: DataFrame, is_query: str, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10, recall: float = RECALL
) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` (Euclidean distance) of each query's ``k`` nearest rows found.

    Queries are the rows for which the SQL condition ``is_query`` holds; candidates are all rows with
    another id. Vectors that are NULL, zero, hold NULL or non-finite numbers or differ in length from
    most take no part, nor do rows without an id. Repeated rows count once. No rows give none.
    """
    spark = rows.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    rows = rows.where(usable(vector) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), vector.alias("vector"), F.coalesce(F.expr(is_query), F.lit(False)).alias("asks")
    )
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    rows = rows.where(F.size("vector") == length["length"]).dropDuplicates(["id"])
    sample = rows.orderBy(F.xxhash64("id", F.lit(3))).limit(SAMPLE_ROWS).select("id", "vector").toPandas()
    tree = MeansTree(_matrix(sample["vector"]), max(1, min(MOST_LEAVES, length["count"] // 128)))

    @F.pandas_udf("int")
    def leaf(vectors: pd.Series) -> pd.Series:
        return pd.Series(tree.leaf_of(_matrix(vectors)) if len(vectors) else [], dtype="int32")

    path = new_work_path(spark, "tree-leaves")
    rows.withColumn("leaf", leaf("vector")).write.parquet(path)
    filed = spark.read.parquet(path)

    trial = sample.head(CALIBRATION_ROWS)
    true = exact_neighbours(filed, trial, k).join(filed.select("id", "leaf"), "id").select("query_id", "leaf").collect()
    places = {i: {leaf: n for n, leaf in enumerate(tree.visits(v))} for i, v in zip(trial["id"], _matrix(trial["vector"]))}
    needed = sorted(places[row["query_id"]][row["leaf"]] + 1 for row in true)
    visits = needed[min(len(needed) - 1, int(recall * len(needed)))] if needed else 1

    held = dict(filed.groupBy("leaf").count().collect())

    def route(vector: np.ndarray) -> list[int]:
        """The leaves to search: the calibrated number, or more until they hold ``k`` other rows."""
        wanted, found = visits, tree.visits(vector, visits)
        while sum(held.get(leaf, 0) for leaf in found) <= k and wanted < length["count"]:
            wanted *= 2
            found = tree.visits(vector, wanted)
        return found

    @F.pandas_udf("array<int>")
    def leaves(vectors: pd.Series) -> pd.Series:
        return vectors.map(lambda v: route(np.asarray(v, dtype=np.float64)))

    cells = F.create_map(*(F.lit(x) for leaf, count in held.items() for x in (leaf, -(-count // CELL_ROWS))))[F.col("leaf")]
    points = filed.select("leaf", F.pmod(F.xxhash64("id"), cells).cast("int").alias("cell"), F.lit(False).alias("asks"), "id", "vector")
    asked = filed.where("asks").repartition(F.col("id")).select("id", "vector", F.explode(leaves("vector")).alias("leaf"))
    asked = asked.select("leaf", F.explode(F.sequence(F.lit(0), cells - 1)).alias("cell"), F.lit(True).alias("asks"), "id", "vector")

    def search(cell: pa.Table) -> pa.Table:
        asks, ids = cell["asks"].to_numpy(), cell["id"].to_numpy()
        found = []
        if asks.any() and not asks.all():
            vectors = _matrix(cell["vector"].to_numpy())
            found = [*_nearest(vectors[asks], ids[asks], vectors[~asks], ids[~asks], k)]
        columns = [*zip(*found)] or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    found = points.unionByName(asked).groupBy("leaf", "cell").applyInArrow(search, "query_id bigint, id bigint, score double")
    return _best(found, k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector of ``<base>/embeddings``."""
    found = nearest_neighbours(read_table(spark, base, "embeddings"), "vec_id % 100 = 0", k=10)
    return found.withColumnRenamed("id", "vec_id")
