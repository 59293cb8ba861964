"""Exact near-duplicates among embeddings, by dual traversal of cover trees.

Vectors are scaled to length 1, where a cosine threshold is a distance. A cover tree
holds them in nested levels whose radii halve: each node is a centre with everything
within its radius. The join walks pairs of nodes from the top. It drops a pair whose
covering radii leave no room for a pair within the threshold, links a pair as a whole
if all its vectors must be within, and opens the wider node otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.components import local_roots
from scrubline.operators.graph import connected_components
from scrubline.session import new_work_path
from scrubline.sources.tables import read_table

#: Distinct vectors in one tree; a pair of trees is one row of work.
BLOCK = 2048
#: Nodes with so few vectors are compared directly, by one matrix product.
LEAF = 256
#: So are nodes that more centres of half their radius would be needed to cover: opening them parts next to nothing.
CENTRES = 32
#: Room for rounding in the bounds; pairs within it are compared directly.
SLACK = 1e-7


def usable(vector: Column) -> Column:
    """True if a vector is neither NULL, empty nor zero and has finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


@dataclass
class Tree:
    """A cover tree over rows of ``points``; nodes are ranges of ``order``, children follow their parent."""

    points: np.ndarray
    order: np.ndarray
    first: list[int]
    upto: list[int]
    centre: list[int]
    radius: list[float]
    children: list[list[int]]


def cover_tree(points: np.ndarray) -> Tree:
    """Nested centres: each level covers a node's vectors by centres at most half its radius away."""
    tree = Tree(points, np.empty(len(points), np.int64), [], [], [], [], [])

    def add(members: np.ndarray, at: int) -> int:
        node, centre = len(tree.first), members[0]
        away = np.linalg.norm(points[members] - points[centre], axis=1)
        radius = float(away.max())
        for values, value in ((tree.first, at), (tree.upto, at + len(members)), (tree.centre, centre), (tree.radius, radius)):
            values.append(value)
        tree.children.append([])
        nearest, owner = away, np.zeros(len(members), np.int64)
        centres = 1
        while len(members) > LEAF and centres < CENTRES and nearest.max() > radius / 2:
            far = int(nearest.argmax())
            away = np.linalg.norm(points[members] - points[members[far]], axis=1)
            closer = away < nearest
            nearest, owner[closer] = np.where(closer, away, nearest), centres
            centres += 1
        if centres == 1 or nearest.max() > radius / 2:
            tree.order[at : at + len(members)] = members
            return node
        for c in range(centres):
            part = members[owner == c]
            part = part[np.argsort(nearest[owner == c], kind="stable")]
            tree.children[node].append(add(part, at))
            at += len(part)
        return node

    if len(points):
        add(np.arange(len(points)), 0)
    return tree


def linked_pairs(a: Tree, b: Tree, weight_a: np.ndarray, weight_b: np.ndarray, cosine: float) -> tuple:
    """Links between two trees, or within one if both are the same object.

    Returns, for each tree, the summed weight of the vectors linked to each vector, and links (row in a,
    row in b) that connect what all linked pairs would.
    """
    reach = np.sqrt(max(0.0, 2 - 2 * cosine))
    sums_a, sums_b, links = np.zeros(len(a.points)), np.zeros(len(b.points)), []
    todo = [(0, 0)] if len(a.points) and len(b.points) else []
    while todo:
        i, j = todo.pop()
        away = float(np.linalg.norm(a.points[a.centre[i]] - b.points[b.centre[j]]))
        spread = a.radius[i] + b.radius[j]
        if away > reach + spread + SLACK:
            continue
        rows, columns = a.order[a.first[i] : a.upto[i]], b.order[b.first[j] : b.upto[j]]
        if away + spread < reach - SLACK:
            links += [(np.full(len(columns), rows[0]), columns), (rows, np.full(len(rows), columns[0]))]
            sums_a[rows] += weight_b[columns].sum()
            if a is not b or i != j:
                sums_b[columns] += weight_a[rows].sum()
        elif not a.children[i] and not b.children[j]:
            r, c = np.nonzero(a.points[rows] @ b.points[columns].T >= cosine)
            sums_a[rows] += np.bincount(r, weight_b[columns[c]], len(rows))
            if a is not b or i != j:
                sums_b[columns] += np.bincount(c, weight_a[rows[r]], len(columns))
            # Each column to the first row it reaches and each row to its first column: few links connect them all.
            root = local_roots(len(rows) + len(columns), r, len(rows) + c)
            reached, first = np.unique(c), np.flatnonzero(np.diff(r, prepend=-1))
            links += [(rows[root[len(rows) + reached]], columns[reached]), (rows[r[first]], columns[c[first]])]
        elif a is b and i == j:
            inner = a.children[i]
            todo += [(x, y) for n, x in enumerate(inner) for y in inner[n:]]
        elif b.children[j] and (not a.children[i] or b.radius[j] >= a.radius[i]):
            todo += [(i, y) for y in b.children[j]]
        else:
            todo += [(x, j) for x in a.children[i]]
    return sums_a, sums_b, np.hstack([np.empty((2, 0), np.int64), *map(np.stack, links)]).T


def cosine_links(vectors: DataFrame, cosine: float) -> tuple[DataFrame, DataFrame]:
    """Per distinct vector its number of links, and links that connect all vectors linked to each other.

    ``vectors`` has ``node`` (bigint, unique), ``label``, ``unit`` (array of double) and ``copies``. Only
    vectors of one label are compared. They are dealt into blocks of about ``BLOCK`` by hash; every pair of
    blocks of a label is compared by one task, so a label with most of the rows is spread over many.
    """
    sizes = {row["label"]: row["n"] for row in vectors.groupBy("label").agg(F.count("*").alias("n")).collect()}
    blocks = F.create_map(*(F.lit(x) for label, n in sizes.items() for x in (label, -(-n // BLOCK)))) if sizes else None
    if blocks is None:
        count, block = F.lit(1), F.lit(0)
    else:
        count = blocks[F.col("label")]
        block = F.pmod(F.xxhash64("node", F.lit(7)), count).cast("int")
    own = vectors.withColumn("block", block).withColumn("count", count)
    dealt = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("count") - 1))).select(
        F.struct("label", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).alias("pair"),
        "block",
        "node",
        "unit",
        "copies",
    )

    def compare(rows: pa.Table) -> pa.Table:
        block, node, copies = (rows[c].to_numpy() for c in ("block", "node", "copies"))
        unit = np.stack(rows["unit"].to_numpy())
        sides = [np.flatnonzero(block == b) for b in np.unique(block)]
        one = rows["pair"][0].as_py()
        if len(sides) == 1 and one["low"] != one["high"]:
            sides = []
        trees = [cover_tree(unit[side]) for side in sides]
        sums = np.zeros(len(node))
        links = np.empty((0, 2), np.int64)
        if trees:
            a, b = sides[0], sides[-1]
            to_a, to_b, found = linked_pairs(trees[0], trees[-1], copies[a], copies[b], cosine)
            sums[a] += to_a
            sums[b] += to_b
            root = local_roots(len(node), a[found[:, 0]], b[found[:, 1]])
            links = np.stack([np.arange(len(node)), root], 1)[root != np.arange(len(node))]
        some = np.flatnonzero(sums)
        return pa.table(
            {
                "a": pa.array(np.concatenate((node[some], node[links[:, 0]])), pa.int64()),
                "b": pa.array([None] * len(some) + node[links[:, 1]].tolist(), pa.int64()),
                "links": pa.array(np.concatenate((sums[some], np.zeros(len(links)))).astype(np.int64)),
            }
        )

    path = new_work_path(vectors.sparkSession, "cosine-links")
    dealt.groupBy("pair").applyInArrow(compare, "a bigint, b bigint, links bigint").write.parquet(path)
    found = vectors.sparkSession.read.parquet(path)
    counts = found.where("b IS NULL").groupBy("a").agg(F.sum("links").alias("links"))
    return counts, found.where("b IS NOT NULL").select("a", "b")


def near_duplicate_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = 0.93
) -> DataFrame:
    """``id``, ``n_links`` and ``component`` for every row: rows of one label link at ``cosine`` or more.

    ``component`` is the smallest id reachable over links. Vectors that are NULL, zero or hold NULL or
    non-finite numbers, and rows without a label, link with nothing; nor do vectors of different lengths. Repeated rows link to each other.
    Equal vectors are one node, so a large group of copies costs an aggregation. No rows give none.
    """
    path = new_work_path(rows.sparkSession, "vectors")
    vector = F.col(vector_col).cast("array<double>")
    label = F.concat_ws(":", F.size(vector), F.col(label_col).cast("string"))
    rows.select(
        F.col(id_col).alias("id"),
        F.monotonically_increasing_id().alias("row_number"),
        F.when(usable(vector) & F.col(label_col).isNotNull(), F.struct(label.alias("label"), vector.alias("vector"))).alias("at"),
    ).write.parquet(path)
    rows = rows.sparkSession.read.parquet(path)
    size = F.aggregate("at.vector", F.lit(0.0), lambda total, x: total + x * x)
    largest = F.array_max(F.transform("at.vector", F.abs))
    nodes = (
        rows.where("at IS NOT NULL")
        .groupBy("at")
        .agg(F.min("row_number").alias("node"), F.count("*").alias("copies"), F.min("id").alias("first_id"))
        .checkpoint()
    )
    scaled = nodes.withColumn("at", F.struct("at.label", F.transform("at.vector", lambda x: x / largest).alias("vector")))
    units = scaled.select("node", "copies", "at.label", F.transform("at.vector", lambda x: x / F.sqrt(size)).alias("unit"))
    counts, links = cosine_links(units, cosine)
    groups = connected_components(links).checkpoint()
    members = nodes.select("node", "first_id").join(groups, "node", "left").withColumn("root", F.coalesce("component", "node"))
    smallest = members.groupBy("root").agg(F.min("first_id").alias("smallest"))
    found = (
        nodes.select("at", "node")
        .join(members.select("node", "root"), "node")
        .join(smallest, "root")
        .join(counts.withColumnRenamed("a", "node"), "node", "left")
        .select("at", "smallest", "links")
    )
    return rows.join(found, "at", "left").select(
        "id",
        F.when(F.col("smallest").isNotNull(), F.coalesce("links", F.lit(1)) - 1).otherwise(0).alias("n_links"),
        F.coalesce("smallest", "id").alias("component"),
    )


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of the vectors of ``<base>/embeddings`` with a cosine of 0.93 or more within a label."""
    found = near_duplicate_vectors(read_table(spark, base, "embeddings"), cosine=0.93)
    return found.select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(False)).alias("kept"),
    )
