"""Release held orders whose only fault is an address that an earlier good order can supply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions.text import blank_or_null
from scrubline.operators.quality import never_null
from scrubline.plans.orders_flag import DEFAULT_AS_OF, FLAGGED_SCHEMA
from scrubline.plans.orders_quarantine import QUARANTINE_MARKED_SQL, held_condition, write_quarantine
from scrubline.session import new_work_path
from scrubline.sources.tables import read_table
from scrubline.sources.writers import folder_exists, remove_folder, write
from scrubline.streaming.batches import before, read_batches, write_batch


ADDRESS_FLAGS = ("address_missing_flag", "PostalCodeFlag")


def with_donated_address(held: DataFrame, clean: DataFrame) -> DataFrame:
    """``held`` with ``released``: true where a customer's last good address lets a row pass, which it then carries.

    A row is released if it lacks an address, nothing but address and postal code holds it, and its customer
    has a clean order with both. The latest such order (then the greatest OrderID) gives them.
    """
    usable = ~blank_or_null("ShippingAddress") & ~blank_or_null("PostalCode") & ~F.col("PostalCode").isin("NULL", "null")
    donors = clean.where(usable).groupBy("CustomerID").agg(
        F.max(F.struct("received_at", "OrderID", "ShippingAddress", "PostalCode")).alias("donor")
    )
    joined = held.join(donors, "CustomerID", "left").withColumn("__was", F.struct(*ADDRESS_FLAGS))
    judged = joined.withColumns({flag: F.lit(False) for flag in ADDRESS_FLAGS}).withColumn("__held", held_condition())
    released = F.col("__was.address_missing_flag") & F.col("donor").isNotNull() & ~F.col("__held")
    judged = judged.withColumn("released", never_null(released))
    changed = {c: F.when(F.col("released"), F.col(f"donor.{c}")).otherwise(F.col(c)) for c in ("ShippingAddress", "PostalCode")}
    changed |= {flag: F.col(f"__was.{flag}") & ~F.col("released") for flag in ADDRESS_FLAGS}
    return judged.withColumns(changed).select(*held.columns, "released")


def release_held(spark: SparkSession, folder: str, number: int) -> int:
    """Move the releasable rows of ``<folder>/held`` to ``<folder>/clean``; returns how many rows stay held.

    ``clean`` holds a batch for the first run and one for each release; ``number`` must grow from release to
    release. The outcome is written aside before either folder changes. If a release fails halfway, run it
    again with the same number: it then repeats what was decided, so nothing is lost or doubled. With nothing
    left to hold, ``held`` is an empty table.
    """
    plan = f"{folder}/releases/{number}"
    if not folder_exists(spark, f"{plan}/_SUCCESS"):
        held = spark.read.schema(FLAGGED_SCHEMA).parquet(f"{folder}/held")
        clean = before(read_batches(spark, f"{folder}/clean", FLAGGED_SCHEMA), number)
        write(with_donated_address(held, clean), plan, mode="overwrite")
    decided = spark.read.schema(f"{FLAGGED_SCHEMA}, released boolean").parquet(plan)
    write_batch(decided.where("released").drop("released"), f"{folder}/clean", number)
    still_held = decided.where("NOT released").drop("released")
    write(still_held, f"{folder}/held", mode="overwrite")
    return still_held.count()


def orders_quarantine_release(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Split the orders of ``<base>/order_feed`` into clean and held folders, release once, and return the rows of both.

    The folders are new ones under the session's shared folder; when nothing stays held, the held one is removed.
    """
    folder = new_work_path(spark, "orders-release")
    run = write_quarantine(read_table(spark, base, "order_feed"), f"{folder}/clean/batch=0", f"{folder}/held", as_of, files=None)
    if run.held_path and release_held(spark, folder, 1) == 0:
        remove_folder(spark, f"{folder}/held")
    rows = read_batches(spark, f"{folder}/clean", FLAGGED_SCHEMA)
    rows = rows.withColumn("outcome", F.when(F.col("batch") == 0, F.lit("clean")).otherwise(F.lit("released"))).drop("batch")
    if folder_exists(spark, f"{folder}/held"):
        held = spark.read.schema(FLAGGED_SCHEMA).parquet(f"{folder}/held")
        rows = rows.unionByName(held.withColumn("outcome", F.lit("held")))
    return rows.select(
        "OrderID", "CustomerID", "received_at", "ShippingAddress", "PostalCode", "address_missing_flag", "PostalCodeFlag",
        (F.col("outcome") == "held").alias("held"), "outcome",
    )


# DuckDB reference SQL: every quarantined row with its outcome after one release.
RELEASED_ORDERS_SQL = f"""
WITH marked AS ({QUARANTINE_MARKED_SQL}),
donors AS (
  SELECT CustomerID, ShippingAddress AS address, PostalCode AS code FROM marked
  WHERE NOT held AND trim(ShippingAddress) <> '' AND trim(PostalCode) <> '' AND PostalCode NOT IN ('NULL', 'null')
  QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY received_at DESC, OrderID DESC) = 1),
decided AS (
  SELECT marked.*, address, code,
    held AND address_missing_flag AND Status = 'PASS' AND Shipping_Status = 'PASS'
      AND quantity_outlier_flag <> 'EXTREME_OUTLIER' AND donors.CustomerID IS NOT NULL AS released
  FROM marked LEFT JOIN donors USING (CustomerID))
SELECT OrderID, CustomerID, received_at,
  CASE WHEN released THEN address ELSE ShippingAddress END AS ShippingAddress,
  CASE WHEN released THEN code ELSE PostalCode END AS PostalCode,
  address_missing_flag AND NOT released AS address_missing_flag, PostalCodeFlag AND NOT released AS PostalCodeFlag,
  held AND NOT released AS held, CASE WHEN released THEN 'released' WHEN held THEN 'held' ELSE 'clean' END AS outcome
FROM decided"""
