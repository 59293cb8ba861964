"""Split flagged orders into clean and held rows, write both and count them.

Held rows are those with a repeated OrderID, a bad ship date, a missing
address or postal code on a shipping order, or an extreme quantity. Discount
is clamped to 0..100 here rather than replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.operators.quality import never_null, split_on_flag
from scrubline.plans.order_files import read_flagged
from scrubline.plans.orders_flag import (
    CLAMPED_FLAGGED_ORDERS_SQL,
    DEFAULT_AS_OF,
    RAW_ORDER_COLUMNS,
    flag_orders,
)
from scrubline.sources.tables import read_table
from scrubline.session import new_work_path
from scrubline.sources.writers import folder_exists, write, write_compacted


def held_condition():
    return never_null(
        (F.col("Status") == "FAIL")
        | (F.col("Shipping_Status") != "PASS")
        | F.col("address_missing_flag")
        | F.col("PostalCodeFlag")
        | (F.col("quantity_outlier_flag") == "EXTREME_OUTLIER")
    )


def mark_held(flagged: DataFrame) -> DataFrame:
    """Append ``held``: true when any quality flag fails; never NULL."""
    return flagged.withColumn("held", held_condition())


def quarantine_orders(raw: DataFrame, as_of=None) -> DataFrame:
    """Flag with a clamped discount and mark held rows."""
    return mark_held(flag_orders(raw, as_of, discount="clamp"))


def orders_quarantine(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All flagged rows of ``<base>/order_feed`` with ``held``."""
    return quarantine_orders(read_table(spark, base, "order_feed"), as_of)


def quality_counts(raw: DataFrame, marked: DataFrame) -> DataFrame:
    """rows_in, duplicates_removed, rows_out and rows_held of one run, in one row.

    Each input is reduced by one global aggregation (partial per task) to a
    single row with zeros in the other's columns; the two rows are unioned and
    summed, instead of running a separate ``count()`` action per number.
    """
    zero = F.lit(0).cast("bigint")
    rows_in = raw.agg(
        F.count(F.lit(1)).alias("rows_in"),
        zero.alias("rows_distinct"),
        zero.alias("rows_out"),
        zero.alias("rows_held"),
    )
    split = marked.agg(
        zero.alias("rows_in"),
        F.count(F.lit(1)).alias("rows_distinct"),
        F.count_if(~F.col("held")).alias("rows_out"),
        F.count_if(F.col("held")).alias("rows_held"),
    )
    totals = rows_in.unionByName(split).agg(
        *(F.sum(c).alias(c) for c in ("rows_in", "rows_distinct", "rows_out", "rows_held"))
    )
    return totals.select(
        "rows_in",
        (F.col("rows_in") - F.col("rows_distinct")).alias("duplicates_removed"),
        "rows_out",
        "rows_held",
    )


def orders_quality_counts(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    raw = read_table(spark, base, "order_feed").select(*RAW_ORDER_COLUMNS)
    return quality_counts(raw, quarantine_orders(raw, as_of))


@dataclass
class QuarantineRun:
    """Where one run wrote its outputs, and its row counts."""

    clean_path: str
    held_path: str | None
    rows_in: int
    duplicates_removed: int
    rows_out: int
    rows_held: int


def write_quarantine(
    raw: DataFrame,
    clean_path: str,
    held_path: str,
    as_of=None,
    fmt: str = "parquet",
    files: int | None = 1,
) -> QuarantineRun:
    """Write clean rows (replacing the folder) and held rows only if any exist.

    A quarantine folder of an earlier run is emptied when nothing is held.

    The marked rows are persisted for the two writes and the one-row count,
    then released; a lost executor only costs recomputing its blocks from the
    source. A rerun replaces both folders, so it leaves what one run leaves.

    Each folder gets exactly ``files`` files, each written by one task. With ``None``
    every task writes its own, so no task holds more rows as the data grows.
    """

    def write_files(rows: DataFrame, path: str) -> None:
        if files is None:
            write(rows, path, fmt, mode="overwrite")
        else:
            write_compacted(rows, path, files, fmt)

    raw = raw.select(*RAW_ORDER_COLUMNS)
    marked = quarantine_orders(raw, as_of).persist()
    try:
        counts = quality_counts(raw, marked).first()
        clean, held = split_on_flag(marked, "held")
        write_files(clean.drop("held"), clean_path)
        if counts["rows_held"] > 0 or folder_exists(raw.sparkSession, held_path):
            write_files(held.drop("held"), held_path)
    finally:
        marked.unpersist()
    return QuarantineRun(
        clean_path,
        held_path if counts["rows_held"] > 0 else None,
        counts["rows_in"],
        counts["duplicates_removed"],
        counts["rows_out"],
        counts["rows_held"],
    )


def orders_quarantine_stored(
    spark: SparkSession,
    base: str,
    folder: str | None = None,
    as_of=DEFAULT_AS_OF,
    fmt: str = "parquet",
    files: int | None = 1,
) -> DataFrame:
    """Write the clean and the held rows of ``<base>/order_feed`` to two folders and return the rows of both.

    ``folder`` holds them and defaults to a new one under the session's shared folder. ``fmt`` and ``files``
    are those of ``write_quarantine``: one task writes a file, so ask for more files as the feed grows.
    """
    folder = folder or new_work_path(spark, "orders-quarantine")
    feed = read_table(spark, base, "order_feed")
    run = write_quarantine(feed, f"{folder}/clean", f"{folder}/held", as_of, fmt, files)
    rows = read_flagged(spark, run.clean_path, fmt).withColumn("held", F.lit(False))
    if run.held_path:
        rows = rows.unionByName(read_flagged(spark, run.held_path, fmt).withColumn("held", F.lit(True)))
    return rows


# DuckDB reference SQL: every flagged row (clamped discount) with ``held``.
QUARANTINE_MARKED_SQL = f"""
SELECT *, coalesce(Status = 'FAIL' OR Shipping_Status <> 'PASS' OR address_missing_flag
                   OR PostalCodeFlag OR quantity_outlier_flag = 'EXTREME_OUTLIER', false) AS held
FROM ({CLAMPED_FLAGGED_ORDERS_SQL}) AS flagged"""

# DuckDB reference SQL: the row counts of one quarantine run.
QUALITY_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM order_feed) AS rows_in,
       (SELECT count(*) FROM order_feed) - count(*) AS duplicates_removed,
       count(*) FILTER (WHERE NOT held) AS rows_out,
       count(*) FILTER (WHERE held) AS rows_held
FROM ({QUARANTINE_MARKED_SQL}) AS marked"""
