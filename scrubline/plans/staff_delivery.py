"""Bring the staff table up to date from a delivery of CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.operators.dedupe import attach_group_values
from scrubline.plans.staff import STAFF_COLUMNS, STAFF_SCHEMA
from scrubline.sources.readers import CORRUPT_COLUMN, parse_csv_column
from scrubline.sources.writers import write


def parse_delivery(lines: DataFrame) -> DataFrame:
    """Each distinct ``line`` with the staff columns it holds and whether it is ``malformed``."""
    parsed = parse_csv_column(lines.select("line").distinct(), "line", STAFF_SCHEMA, keep=["line"])
    return parsed.select("line", *STAFF_COLUMNS, F.col(CORRUPT_COLUMN).isNotNull().alias("malformed"))


def judge_delivery(delivery: DataFrame) -> DataFrame:
    """``delivery`` with the ``reason`` why a line can't be used, NULL if it can.

    Besides malformed lines and lines without an id, all lines are refused that name one employee in
    different ways: nothing tells which of them is right.
    """
    usable = F.when(~F.col("malformed"), F.col("employee_id"))
    counted = attach_group_values(delivery.withColumn("__id", usable), ["__id"], [F.count(F.lit(1)).alias("__lines")])
    reason = (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(F.col("__id").isNull(), F.lit("missing_id"))
        .when(F.col("__lines") > 1, F.lit("conflicting_id"))
    )
    return counted.withColumn("reason", reason).drop("__id", "__lines", "malformed")


def merge_delivery(staff: DataFrame, delivery: DataFrame, folder: str) -> DataFrame:
    """Write ``<folder>/staff``, the updated table, and ``<folder>/rejected``, the refused lines; return the rows of both.

    A usable line replaces the whole row of its employee, NULLs included, or adds one. ``outcome`` is
    unchanged, updated, added or rejected. Both folders are replaced, so a rerun leaves what one run leaves.
    """
    spark = staff.sparkSession
    judged = judge_delivery(delivery).persist()
    try:
        write(judged.where("reason IS NOT NULL").select("line", "reason"), f"{folder}/rejected", mode="overwrite")
        new = judged.where("reason IS NULL").select(F.col("employee_id").alias("id"), F.struct(*STAFF_COLUMNS).alias("new"))
        old = staff.select(F.struct(*STAFF_COLUMNS).alias("old"))
        merged = old.join(new, F.col("old.employee_id") == F.col("id"), "full")
        outcome = F.when(F.col("new").isNull(), F.lit("unchanged")).when(F.col("old").isNull(), F.lit("added")).otherwise(F.lit("updated"))
        current = merged.select(F.coalesce("new", "old").alias("row"), outcome.alias("outcome")).select("row.*", "outcome")
        write(current, f"{folder}/staff", mode="overwrite")
    finally:
        judged.unpersist()
    rejected = spark.read.parquet(f"{folder}/rejected").withColumn("outcome", F.lit("rejected"))
    return spark.read.parquet(f"{folder}/staff").unionByName(rejected, allowMissingColumns=True).select(
        *STAFF_COLUMNS, "outcome", "reason", "line"
    )
