"""Links between items: what is connected, and who stands above whom.

Both work in rounds of joins whose number grows with the logarithm of the longest
path. An item with very many links costs a partial aggregation, never one task. Every
round is checkpointed, so a lost executor costs at most that round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; linked nodes share a component.

    The component's value is one of its nodes. Links with a NULL end are ignored, and
    repeated links or links of a node to itself change nothing.

    Each round sends every node to the neighbour (or itself) that comes first in a fresh
    pseudo-random order and replaces the links by links between those targets. That removes
    a constant share of the nodes a round, whatever the shape of the graph.
    """
    shared_dir(links.sparkSession)
    links = links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select("a", "b").checkpoint()
    found = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    turn = 0
    while not links.isEmpty():
        def order(column: str, turn: int = turn):
            return F.struct(F.xxhash64(column, F.lit(turn)).alias("rank"), F.col(column).alias("node"))

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        target = (
            both.groupBy("a")
            .agg(F.min(order("b")).alias("first"))
            .select(F.col("a").alias("was"), F.least("first", order("a"))["node"].alias("now"))
            .checkpoint()
        )
        found = (
            found.join(target, found["component"] == target["was"], "left")
            .select("node", F.coalesce("now", "component").alias("component"))
            .checkpoint()
        )
        links = (
            links.join(target, F.col("a") == F.col("was"))
            .select(F.col("now").alias("a"), "b")
            .join(target, F.col("b") == F.col("was"))
            .select("a", F.col("now").alias("b"))
            .where("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
            .checkpoint()
        )
        turn += 1
    return found


def hierarchy_positions(parents: DataFrame) -> DataFrame:
    """``id``, ``top``, ``level`` and ``below`` for every row of ``parents`` (``id``, ``parent``).

    ``id`` must be unique and every non-NULL ``parent`` the id of another row. ``top`` is the item
    reached by going up until there is no parent, ``level`` the steps to it, ``below`` the number
    of items whose way up passes through this one. All three are NULL where the way up never ends.

    Pointer doubling: after each round a row's pointer reaches twice as far up, and ``size`` counts
    the items that are nearer below than that. A row that still has no top when a round settles no
    further row runs in a loop.
    """
    shared_dir(parents.sparkSession)
    is_top = F.col("parent").isNull()
    state = parents.select(
        "id",
        F.coalesce("parent", "id").alias("far"),
        F.when(is_top, 0).otherwise(1).cast("bigint").alias("level"),
        is_top.alias("settled"),
        F.lit(1).cast("decimal(38,0)").alias("size"),
    ).checkpoint()
    reach, open_rows = 1, state.where("NOT settled").count()
    while open_rows:
        gained = state.where(F.col("level") == reach).groupBy("far").agg(F.sum("size").alias("gained"))
        sized = state.join(gained.withColumnRenamed("far", "id"), "id", "left").select(
            "id", "far", "level", "settled", (F.col("size") + F.coalesce("gained", F.lit(0))).cast("decimal(38,0)").alias("size")
        )
        above = state.select(
            F.col("id").alias("far"), F.col("far").alias("next"), F.col("level").alias("more"), F.col("settled").alias("ends")
        )
        moved = sized.where("NOT settled").join(above, "far").select(
            "id", F.col("next").alias("far"), (F.col("level") + F.col("more")).alias("level"), F.col("ends").alias("settled"), "size"
        )
        state = sized.where("settled").unionByName(moved).checkpoint()
        reach *= 2
        left = state.where("NOT settled").count()
        if left == open_rows:
            break
        open_rows = left

    def known(value):
        return F.when(F.col("settled"), value)

    return state.select(
        "id",
        known(F.col("far")).alias("top"),
        known(F.col("level")).alias("level"),
        known(F.col("size") - 1).cast("bigint").alias("below"),
    )
