"""Streaming order jobs: exact-copy removal, flagging, quarantine routing and
daily counts over order files landing in a folder.

Exact copies are removed by the stream's own de-duplication state, which
remembers a 128-bit digest of every distinct row, so a copy is dropped however
late it lands. The digests are on the executors' disks, so that they don't fill
the memory of the executors as rows land.

``Status`` depends on all rows of an OrderID, so a repeat that lands much later
changes rows written long before. The flagging jobs don't rewrite those rows.
Each micro-batch appends:

1. its new distinct rows with every repair and flag that the row alone decides;
2. the OrderIDs that this batch brought to more than one row, each listed once.

Readers join the two, which gives every row its present ``Status``. The OrderIDs of
all rows are also kept in buckets, and a batch reads only the buckets that its own
ids fall into. One that runs again after a failure replaces just its own files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scrubline.functions import ORDER_DATE_FORMATS, count_or_default, parse_date
from scrubline.plans.orders_flag import (
    DEFAULT_AS_OF,
    FLAG_COLUMNS,
    FLAGGED_SCHEMA,
    RAW_ORDER_COLUMNS,
    RAW_ORDER_SCHEMA,
    repair_and_flag,
)
from scrubline.plans.orders_quarantine import held_condition
from scrubline.streaming.batches import before, read_batches, read_touched, write_batch, write_bucketed

_STATE = "spark.sql.streaming.stateStore"
#: Settings under which a new stream keeps its state on disk, with one bound on its memory per executor.
#: Counting the rows of the state for the progress reports would look every new row up once more.
STATE_SETTINGS = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}


def raw_order_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Raw order rows of Parquet files landing under ``landing``, with the declared schema."""
    reader = spark.readStream.schema(RAW_ORDER_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing).select(*RAW_ORDER_COLUMNS)


def distinct_order_stream(raw: DataFrame) -> DataFrame:
    """Each distinct whole row once, however late a copy lands (NULLs equal).

    The state holds 16 bytes a row: an MD5 of all its values, each with its length before it.
    """
    texts = (F.col(c).cast("string") for c in raw.columns)
    values = (F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)
    return raw.withColumn("__digest", F.unhex(F.md5(F.concat(*values)))).dropDuplicates(["__digest"]).drop("__digest")


def _run(spark: SparkSession, writer, available_now: bool) -> StreamingQuery:
    """Start the stream with its state on disk; one started earlier goes on with the kind of state it has.

    A stream copies the session's settings when it starts, so the session gets its own back.
    """
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    own = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in own.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start_dedupe(
    spark: SparkSession, landing: str, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each distinct landed row once to Parquet folder ``out``."""
    stream = distinct_order_stream(raw_order_stream(spark, landing))
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
        .outputMode("append")
    )
    return _run(spark, writer, available_now)


def daily_counts(distinct: DataFrame) -> DataFrame:
    """Rows and units per parsed order day over distinct rows; NULL days left out."""
    typed = distinct.select(
        parse_date("OrderDate", ORDER_DATE_FORMATS).alias("OrderDate"),
        count_or_default("Quantity", default=1).alias("Quantity"),
    )
    return (
        typed.where(F.col("OrderDate").isNotNull())
        .groupBy("OrderDate")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("Quantity").cast("bigint")).alias("units"))
    )


def start_daily_counts(
    spark: SparkSession, landing: str, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep Parquet table ``out`` equal to the running per-day counts.

    The aggregate runs in complete mode (one row per order day, so its state
    is small) and each batch rewrites the table; late rows of any age count.
    """
    counts = daily_counts(distinct_order_stream(raw_order_stream(spark, landing)))

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace)
    )
    return _run(spark, writer, available_now)


@dataclass(frozen=True)
class FlaggedTables:
    """Folders of one flagging job: the rows, their OrderIDs, and the OrderIDs on more than one of them."""

    root: str

    @property
    def rows(self) -> str:
        return f"{self.root}/rows"

    @property
    def ids(self) -> str:
        return f"{self.root}/ids"

    @property
    def repeated(self) -> str:
        return f"{self.root}/repeated"


def newly_repeated_ids(ids: DataFrame, batch_id: int) -> DataFrame:
    """OrderIDs that had at most one row before ``batch_id`` and have more with it.

    ``ids`` holds the ``OrderID`` and ``batch`` of every row.
    """
    new = ids.where(F.col("batch") == batch_id).groupBy("OrderID").agg(F.count("OrderID").alias("new_rows"))
    old = before(ids, batch_id).join(new, "OrderID", "left_semi")
    old = old.groupBy("OrderID").agg(F.count("OrderID").alias("old_rows"))
    old_rows = F.coalesce("old_rows", F.lit(0))
    return (
        new.join(old, "OrderID", "left")
        .where((old_rows <= 1) & (old_rows + F.col("new_rows") > 1))
        .select("OrderID")
    )


def start_flagging(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    as_of=DEFAULT_AS_OF,
    discount: str = "replace",
    files: int = 8,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the tables under ``root`` equal to the flagging job over every row landed so far.

    ``discount`` is ``replace`` or ``clamp`` as in the batch jobs. Rows that must be
    held whatever else lands go to folders of their own. ``files`` is the number of
    tasks that write a batch; raise it with the size of the batches.
    """
    tables = FlaggedTables(root)

    def append(batch: DataFrame, batch_id: int) -> None:
        # Both folders of a task stay open, instead of sorting its rows by folder in memory. Holds for this stream only.
        batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", 2)
        flagged = repair_and_flag(batch.withColumn("Status", F.lit("PASS")), as_of, discount)
        flagged = flagged.withColumn("held", held_condition()).drop("Status")
        write_batch(flagged.repartition(files), tables.rows, batch_id, partition_by=["held"])
        written = read_batches(batch.sparkSession, tables.rows, "OrderID bigint")
        new = written.where(F.col("batch") == batch_id).select("OrderID")
        write_bucketed(new, tables.ids, batch_id, "OrderID")
        ids = read_touched(tables.ids, "OrderID bigint", new, "OrderID")
        write_batch(newly_repeated_ids(ids, batch_id).repartition(files), tables.repeated, batch_id)

    stream = distinct_order_stream(raw_order_stream(spark, landing))
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
    return _run(spark, writer, available_now)


def read_flagged(spark: SparkSession, root: str, mark_held: bool = False) -> DataFrame:
    """The present rows of a flagging job, in the batch job's column order.

    With ``mark_held`` they also carry ``held`` (quarantine routing).
    """
    tables = FlaggedTables(root)
    rows = read_batches(spark, tables.rows, f"{FLAGGED_SCHEMA}, held boolean").drop("Status", "batch")
    repeated = read_batches(spark, tables.repeated, "OrderID bigint").select("OrderID", F.lit("FAIL").alias("Status"))
    flagged = rows.join(repeated, "OrderID", "left").withColumn("Status", F.coalesce("Status", F.lit("PASS")))
    flagged = flagged.withColumn("held", F.col("held") | (F.col("Status") == "FAIL"))
    return flagged.select(*RAW_ORDER_COLUMNS, *FLAG_COLUMNS, *(["held"] if mark_held else []))


def clean_table(spark: SparkSession, root: str) -> DataFrame:
    """Rows of a quarantine job's result that are not held."""
    return read_flagged(spark, root, mark_held=True).where(~F.col("held"))


def quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    """Rows of a quarantine job's result that are held."""
    return read_flagged(spark, root, mark_held=True).where(F.col("held"))
