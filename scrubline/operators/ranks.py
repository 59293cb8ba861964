"""Exact ranks, within groups or over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrubline.sources.writers import stored


def lower_median(df: DataFrame, key: str, value: str, name: str, width: int = 1000) -> DataFrame:
    """``key`` and the exact lower median of its numbers ``value``: the one at rank ceil(n / 2).

    NULL values are left out. Rows are first counted per value inside each task, so a key with very
    many rows is never gathered. The rank is then sought among ranges of ``width``, and among the
    values of one range, so no window holds more rows than a key has ranges, or a range has values.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(
        F.col(key).alias("__key"), F.floor(F.col(value) / width).alias("__range"), F.col(value).alias("__value")
    ).agg(F.count(F.lit(1)).alias("__n"))
    ranges = counts.groupBy("__key", "__range").agg(F.sum("__n").alias("__n"))
    upto = F.sum("__n").over(Window.partitionBy("__key").orderBy("__range"))
    total = F.sum("__n").over(Window.partitionBy("__key"))
    middle = (
        ranges.select("__key", "__range", (upto - F.col("__n")).alias("__below"), upto.alias("__upto"), F.ceil(total / 2).alias("__rank"))
        .where("__below < __rank AND __rank <= __upto")
        .select(F.col("__key").alias("__k"), F.col("__range").alias("__r"), (F.col("__rank") - F.col("__below")).alias("__rank"))
    )
    inside = counts.join(middle, F.col("__key").eqNullSafe(F.col("__k")) & (F.col("__range") == F.col("__r")))
    reached = F.sum("__n").over(Window.partitionBy("__key").orderBy("__value"))
    found = inside.select("__key", "__value", "__n", "__rank", reached.alias("__upto")).where(
        "__upto - __n < __rank AND __rank <= __upto"
    )
    return found.select(F.col("__key").alias(key), F.col("__value").alias(name))


def rows_below(df: DataFrame, value: str, name: str) -> DataFrame:
    """Each distinct ``value`` of ``df`` with the number of rows whose value is strictly smaller.

    Values are counted, then sorted over all tasks; a prefix sum runs within each task's slice, and one
    over the slices' totals. A value that very many rows share is one row here.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    sliced = stored(counts.repartitionByRange(value).withColumn("__slice", F.spark_partition_id()), "value-counts")
    # One row per slice, so this window is as small as the list of tasks.
    earlier = Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy("__slice").agg(F.sum("__n").alias("__total"))
    before = totals.select("__slice", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__before"))
    inside = F.sum("__n").over(Window.partitionBy("__slice").orderBy(value)) - F.col("__n")
    return sliced.withColumn("__inside", inside).join(before, "__slice").select(value, (F.col("__before") + F.col("__inside")).alias(name))
