"""Tables that grow by one folder per batch, so that no batch rewrites earlier files.

A batch that runs again after a failure replaces its own folder only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.sources.writers import folder_exists, write


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as batch ``batch_id`` of ``table``."""
    write(df, f"{table}/batch={batch_id}", mode="overwrite", partition_by=partition_by)


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows of ``table`` with their ``batch``; no rows before the first batch."""
    schema = f"{schema}, batch bigint"
    if not folder_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


def before(rows: DataFrame, batch_id: int) -> DataFrame:
    """The rows of earlier batches."""
    return rows.where(F.col("batch") < batch_id)


#: Folders that each batch of a bucketed table is spread over by key.
BUCKETS = 32


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def write_bucketed(df: DataFrame, table: str, batch_id: int, key: str) -> None:
    """Write ``df`` as batch ``batch_id`` of ``table``, in one folder per bucket of ``key``.

    The bucket of a very common key is written by several tasks.
    """
    write_batch(df.withColumn("bucket", _bucket(key)).hint("rebalance", "bucket"), table, batch_id, partition_by=["bucket"])


def read_touched(table: str, schema: str, keys: DataFrame, key: str) -> DataFrame:
    """The rows of a bucketed ``table`` in those buckets that the rows of ``keys`` fall into.

    Collects at most one number per bucket; the folders of other buckets are not read.
    """
    touched = [row[0] for row in keys.select(_bucket(key)).distinct().collect()]
    return read_batches(keys.sparkSession, table, f"{schema}, bucket int").where(F.col("bucket").isin(touched)).drop("bucket")
