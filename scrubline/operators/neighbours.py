"""The row before or after each row of a key, also where one key holds a large share of all rows.

A window over the key alone would gather a hot key's rows in one task. Here the rows are
sorted over all tasks by key and order and cut into slices; windows look within a slice, and
only the edge row of each slice is handed to the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrubline.sources.writers import stored


def with_neighbour(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], name: str, after: bool = False
) -> DataFrame:
    """``df`` with the struct ``name``: ``values`` of the row before (or ``after``) within the same ``keys``.

    Rows of a key are ordered by the columns ``order``, ascending with NULL first; they should tell the
    rows of a key apart. The struct is NULL for the first (last) row of a key. The sorted rows are written
    once, because slices must not change between the steps that use them.
    """
    spark = df.sparkSession
    rows = stored(df.repartitionByRange(*keys, *order).withColumn("__slice", F.spark_partition_id()), "sorted-slices")
    value = F.struct(*values)
    look, edge = (F.lead, F.min) if after else (F.lag, F.max)
    inside = Window.partitionBy("__slice", *keys).orderBy(*order)
    # One row per slice, so this window is as small as the list of tasks.
    edges = rows.groupBy("__slice").agg(edge(F.struct(*keys, *order, value.alias("__value"))).alias("__edge"))
    edges = edges.select("__slice", look("__edge").over(Window.orderBy("__slice")).alias("__edge"))
    same_key = F.lit(True)
    for key in keys:
        same_key &= F.col(key).eqNullSafe(F.col(f"__edge.{key}"))
    found = rows.withColumn("__near", look(value).over(inside)).join(edges, "__slice", "left")
    near = F.coalesce("__near", F.when(F.col("__edge").isNotNull() & same_key, F.col("__edge.__value")))
    return found.withColumn(name, near).select(*df.columns, name)
