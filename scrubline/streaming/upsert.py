"""Merging newly landed rows into a curated table that keeps one current row per key.

Each merge appends the rows that are now current, and a narrow list of the
earlier rows they replace. Both are kept in buckets by key, so a merge reads only keys
and arrival times of the buckets its rows fall into, and rewrites nothing.
:func:`current_rows` leaves the replaced rows out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.sources.writers import stored
from scrubline.streaming.batches import before, read_batches, read_touched, write_bucketed


def latest_per_key(rows: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key with the greatest ``order`` (NULL is smallest); ties keep any one of them.

    ``max_by`` over a struct of the row is a partial aggregation, so a key with
    many rows is reduced inside each task before the shuffle.
    """
    others = [c for c in rows.columns if c != key]
    picked = rows.groupBy(key).agg(F.max_by(F.struct(*others), F.struct(order)).alias("__row"))
    return picked.select(key, *[F.col(f"__row.{c}").alias(c) for c in others])


def _not_replaced(rows: DataFrame, replaced: DataFrame, key: str) -> DataFrame:
    """The rows that no merge in ``replaced`` has put another row in place of."""
    return rows.join(replaced, rows[key].eqNullSafe(replaced[key]) & (rows["batch"] == replaced["replaced_batch"]), "left_anti")


def merge_latest(updates: DataFrame, table: str, batch_id: int, key: str = "OrderID", order: str = "received_at") -> None:
    """Update matched keys of the curated ``table`` and insert new ones.

    ``batch_id`` must grow from merge to merge. If a merge fails, run it again with
    the same id before the next one. Merging in batches of any split by ``order``
    gives the same table as one merge of everything (up to the choice among exact ties).
    """
    spark = updates.sparkSession
    types = dict(updates.dtypes)
    new = stored(latest_per_key(updates, key, order), "merge")
    rows = read_touched(f"{table}/rows", f"{key} {types[key]}, {order} {types[order]}", new, key)
    replaced = read_touched(f"{table}/replaced", f"{key} {types[key]}, replaced_batch bigint", new, key)
    current = _not_replaced(before(rows, batch_id), before(replaced, batch_id), key).select(
        F.col(key).alias("__key"), F.col(order).alias("__order"), F.col("batch").alias("__batch")
    )
    later = F.coalesce(F.col(order) > F.col("__order"), F.col("__order").isNull() & F.col(order).isNotNull())
    matched = new.join(current, F.col(key).eqNullSafe(F.col("__key")), "left")
    winners = matched.where(F.col("__batch").isNull() | later)
    write_bucketed(winners.drop("__key", "__order").withColumnRenamed("__batch", "replaced_batch"), f"{table}/rows", batch_id, key)

    written = read_batches(spark, f"{table}/rows", f"{key} {types[key]}, replaced_batch bigint")
    gone = written.where((F.col("batch") == batch_id) & F.col("replaced_batch").isNotNull())
    write_bucketed(gone.select(key, "replaced_batch"), f"{table}/replaced", batch_id, key)


def current_rows(spark: SparkSession, table: str, schema: str, key: str = "OrderID") -> DataFrame:
    """The current row of every key of a table kept by :func:`merge_latest`, with the columns of ``schema``."""
    columns = spark.createDataFrame([], schema)
    replaced = read_batches(spark, f"{table}/replaced", f"{key} {dict(columns.dtypes)[key]}, replaced_batch bigint")
    return _not_replaced(read_batches(spark, f"{table}/rows", schema), replaced, key).select(*columns.columns)
