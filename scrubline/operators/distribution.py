"""Physical layout: clustering rows by key and profiling partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Groups of less common keys for each partition, which are placed as a whole.
SLOTS = 16


def cluster_by_key(df: DataFrame, n: int, key: str, bucket: str = "bucket") -> DataFrame:
    """Deal rows to ``n`` partitions so equal keys share one, tagging each row.

    ``bucket`` is the id of the partition holding the row. The layout holds for the work that follows.
    A key with more than half an even share of the rows is placed on its own account, and the other keys
    fill up what such keys leave free. So no partition holds much more than the larger of an even share and
    the commonest key. There are fewer than ``2 * n`` such keys; only they come to the driver.
    """
    rows = df.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("rows"))
    total = df.count()
    common = rows.where(F.col("rows") * 2 * n > total).orderBy(F.desc("rows"), "__key").collect()
    load, places = [0.0] * n, []
    for row in common:
        places.append((row["__key"], load.index(min(load))))
        load[places[-1][1]] += row["rows"]
    slots, rest = [], (total - sum(load)) / (SLOTS * n)
    for _ in range(SLOTS * n):
        slots.append(load.index(min(load)))
        load[slots[-1]] += rest or 1
    place = F.when(F.lit(False), F.lit(0))
    for value, where in places:
        place = place.when(F.col(key).eqNullSafe(F.lit(value)), F.lit(where))
    place = place.otherwise(F.lit(slots)[F.pmod(F.xxhash64(key), F.lit(len(slots))).cast("int")])
    return df.withColumn("__place", place).repartitionById(n, "__place").drop("__place").withColumn(bucket, F.spark_partition_id())


def shrink(df: DataFrame, n: int) -> DataFrame:
    """At most ``n`` partitions without a shuffle."""
    return df.coalesce(n)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per physical partition, with each partition's share of all rows."""
    counts = df.groupBy(F.spark_partition_id().alias("partition_id")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    # One row per partition, so the global window below is tiny.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.withColumn("share", F.col("rows") / total)
