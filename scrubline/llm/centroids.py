"""K-means in whole numbers, with bounds that spare most distance computations.

Every vector keeps an upper bound of the distance to its own centroid and a lower bound of
the distance to all others. When centroids move, the lower bound must be loosened by how much
any other centroid can have come closer. That is less than its full movement: all vectors of a
cluster lie in a sphere around the old centroid, and in the plane through that sphere's centre
and the movement, the angle under which the sphere is seen bounds the approach. Vectors whose
bounds still part their own centroid from the others keep it; the rest are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.session import new_work_path
from scrubline.sources.tables import read_table

#: Vectors are held and compared in blocks of at most so many.
BLOCK_ROWS = 4096
#: Scaled components beyond this can't be measured in 64-bit distances.
LARGEST = 2**27
#: Bounds are widened by this share, far more than double precision can be off.
SLACK = 1e-9
BLOCKS = "id array<bigint>, points binary, cluster binary, upper binary, lower binary, sums array<bigint>, radius array<double>"


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """``id`` and ``point``, each component being floor(scale * x), of all vectors that can be clustered.

    Left out are NULL vectors, those of another length, and those with a component that is NULL, not
    finite or too large for 64-bit distances.
    """
    scaled = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(F.col(vector_col), lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    kept = vectors.where((F.size(vector_col) == dimensions) & usable)
    return kept.select(F.col(id_col).cast("bigint").alias("id"), F.transform(scaled, lambda x: x.cast("int")).alias("point"))


def first_centroids(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """The points whose ``<seed>:<id>`` has the smallest SHA-256, in that order; ties go to the smaller point."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    rows = points.orderBy(F.sha2(name, 256), "point").limit(count).select("point").collect()
    return np.array([row["point"] for row in rows], dtype=np.int64)


def approach(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, how much closer any other centroid can have come to a vector of it.

    ``radius`` bounds the distance of a cluster's vectors from its old centroid. Seen from another
    old centroid, those vectors lie within the sphere's half-angle of the line to its centre. A move
    by ``d`` brings the centroid closer to a vector by at most ``d`` times the cosine of the angle
    between the move and that vector.
    """
    old, new = old.astype(float), new.astype(float)
    moves = new - old
    drift = np.linalg.norm(moves, axis=1)
    closer = np.full(len(old), -np.inf if len(old) > 1 else 0.0)
    for own in range(len(old)):
        for other in range(len(old)):
            if own == other:
                continue
            towards = old[own] - old[other]
            distance = np.linalg.norm(towards)
            bound = drift[other]
            if drift[other] and distance > radius[own]:
                cosine = np.clip(towards @ moves[other] / (distance * drift[other]), -1, 1)
                angle = np.arccos(cosine) - np.arcsin(radius[own] / distance)
                bound *= np.cos(max(0.0, angle))
            closer[own] = max(closer[own], bound)
    return closer


@dataclass
class Step:
    """What a pass over the vectors needs: the centroids, and how far bounds moved since the last pass."""

    centroids: np.ndarray
    drift: np.ndarray | None = None
    closer: np.ndarray | None = None


def assign(points: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray, step: Step) -> int:
    """Give every point its nearest centroid, in place; returns how many had to be compared with all.

    Distances are exact whole numbers; ties go to the smaller centroid number.
    """
    if step.drift is None:
        unsure = np.arange(len(points))
    else:
        upper += step.drift[cluster] * (1 + SLACK)
        lower -= step.closer[cluster] + np.abs(step.closer[cluster]) * SLACK
        unsure = np.flatnonzero(upper * (1 + SLACK) >= lower * (1 - SLACK))
        own = ((points[unsure] - step.centroids[cluster[unsure]]) ** 2).sum(1)
        upper[unsure] = np.sqrt(own) * (1 + SLACK)
        unsure = unsure[upper[unsure] * (1 + SLACK) >= lower[unsure] * (1 - SLACK)]
    if len(unsure):
        rows = points[unsure]
        squares = np.stack([((rows - centroid) ** 2).sum(1) for centroid in step.centroids], axis=1)
        nearest = squares.argmin(1)
        cluster[unsure] = nearest
        at = np.arange(len(unsure))
        upper[unsure] = np.sqrt(squares[at, nearest]) * (1 + SLACK)
        others = squares.astype(float)
        others[at, nearest] = np.inf
        lower[unsure] = np.sqrt(others.min(1)) * (1 - SLACK)
    return len(unsure)


def _block(ids: pa.Array, points: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray, count: int) -> pa.RecordBatch:
    """One row with a block's vectors, bounds, and per cluster its size, component sums and radius."""
    sums = np.zeros((count, points.shape[1] + 1), np.int64)
    radius = np.zeros(count)
    for number in range(count):
        members = cluster == number
        sums[number] = members.sum(), *points[members].sum(0)
        radius[number] = upper[members].max(initial=0)
    held = [x.tobytes() for x in (points.astype("<i4"), cluster.astype("u2"), upper.astype("<f8"), lower.astype("<f8"))]
    lists = [pa.array([x.ravel().tolist()]) for x in (sums, radius)]
    return pa.RecordBatch.from_arrays(
        [pa.array([ids.to_pylist()], pa.list_(pa.int64())), *(pa.array([x]) for x in held), *lists],
        ["id", "points", "cluster", "upper", "lower", "sums", "radius"],
    )


def _opened(blocks: pa.RecordBatch, dimensions: int) -> Iterator[tuple]:
    """The ids, points, clusters, upper and lower bounds of each block."""
    for at in range(len(blocks)):
        kinds = (("points", "<i4"), ("cluster", "u2"), ("upper", "<f8"), ("lower", "<f8"))
        points, *state = (np.frombuffer(blocks[name][at].as_buffer(), kind).copy() for name, kind in kinds)
        yield blocks["id"][at].values, points.reshape(-1, dimensions).astype(np.int64), *state


def _stored(blocks: DataFrame) -> DataFrame:
    path = new_work_path(blocks.sparkSession, "clusters")
    blocks.write.option("compression", "zstd").parquet(path)
    return blocks.sparkSession.read.parquet(path)


@dataclass
class Clustering:
    """``members`` has ``id``, ``cluster`` and ``distance`` (squared) of every clustered vector."""

    members: DataFrame
    centroids: np.ndarray
    inertia: list[int]


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dimensions: int = 64,
    clusters: int = 8,
    rounds: int = 10,
    scale: int = 1024,
    seed: int = 3,
) -> Clustering:
    """Cluster all vectors that ``whole_vectors`` keeps around ``clusters`` centroids.

    Each round assigns every vector to its nearest centroid, then moves each centroid to the floor of
    its vectors' mean; one without vectors stays. After the last round the vectors are assigned once
    more. With fewer vectors than ``clusters`` each is a centroid; without any nothing is returned.
    Repeated rows count each. The bounds are written with the vectors after every round.
    """
    spark = vectors.sparkSession
    points = whole_vectors(vectors, id_col, vector_col, dimensions, scale)
    centroids = first_centroids(points, clusters, seed)
    count = len(centroids)
    if not count:
        return Clustering(points.selectExpr("id", "0 AS cluster", "cast(0 AS bigint) AS distance").limit(0), centroids, [])

    def start(batches: Iterator[pa.RecordBatch], step: Step = Step(centroids)) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(first, BLOCK_ROWS)
                held = part["point"].flatten().to_numpy().reshape(-1, dimensions).astype(np.int64)
                state = np.zeros(len(held), "u2"), np.zeros(len(held)), np.zeros(len(held))
                assign(held, *state, step)
                yield _block(part["id"], held, *state, count)

    blocks = _stored(points.mapInArrow(start, BLOCKS))
    for turn in range(rounds):
        totals = blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)"))).collect()
        spread = blocks.select(F.posexplode("radius")).groupBy("pos").agg(F.max("col")).collect()
        sums = np.array([int(total) for _, total in sorted(totals)], dtype=object).reshape(count, -1)
        radius = np.array([widest for _, widest in sorted(spread)])
        moved = centroids.copy()
        for number, (members, *components) in enumerate(sums):
            if members:
                moved[number] = [total // members for total in components]
        drift = np.linalg.norm((moved - centroids).astype(float), axis=1)
        step = Step(moved, drift, approach(centroids, moved, radius * (1 + SLACK)))
        centroids = moved
        if turn == rounds - 1 or not drift.any():
            break

        def go_on(batches: Iterator[pa.RecordBatch], step: Step = step) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, held, *state in _opened(batch, dimensions):
                    assign(held, *state, step)
                    yield _block(ids, held, *state, count)

        blocks = _stored(blocks.mapInArrow(go_on, BLOCKS))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, held, *state in _opened(batch, dimensions):
                assign(held, *state, step)
                distance = ((held - step.centroids[state[0]]) ** 2).sum(1)
                columns = [ids, pa.array(state[0].astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    members = _stored(blocks.mapInArrow(finish, "id bigint, cluster int, distance bigint"))
    inertia = dict(members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    return Clustering(members, centroids, [int(inertia.get(number, 0)) for number in range(count)])


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The cluster of every usable vector of ``<base>/embeddings``, its squared distance, and each cluster's digest."""
    found = cluster_vectors(read_table(spark, base, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in found.centroids]

    def per_cluster(values: list, kind: str):
        return F.array(*map(F.lit, values)).cast(f"array<{kind}>")[F.col("cluster")]

    return found.members.select(
        F.col("id").alias("vec_id"),
        "cluster",
        "distance",
        per_cluster(found.inertia, "bigint").alias("cluster_inertia"),
        F.lit(sum(found.inertia)).cast("bigint").alias("inertia"),
        per_cluster(digests, "string").alias("centroid_sha256"),
    )
