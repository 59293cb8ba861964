"""Erase customers without recent activity from the stored orders and order documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.operators.nested import is_json_object, parse_json
from scrubline.plans.orders_flag import DEFAULT_AS_OF, as_of_date
from scrubline.session import new_work_path
from scrubline.sources.tables import read_table
from scrubline.sources.writers import stored, write

KEEP_DAYS = 365


def _with_ids(documents: DataFrame) -> DataFrame:
    """``documents`` with the ``ids`` that each names; NULL for lines that aren't one JSON object."""
    ids = parse_json("value", "customer_id string, order_id string")
    return documents.withColumn("ids", F.when(is_json_object("value"), ids))


def expired_customers(orders: DataFrame, documents: DataFrame, as_of=None, days: int = KEEP_DAYS) -> DataFrame:
    """The ids of all customers whose last order row and last document landed over ``days`` days before ``as_of``."""
    seen = orders.select("CustomerID", "received_at").unionByName(
        _with_ids(documents).select(F.col("ids.customer_id").alias("CustomerID"), "received_at")
    )
    oldest_kept = F.date_sub(as_of_date(as_of), days).cast("timestamp_ntz")
    last = seen.where("CustomerID IS NOT NULL").groupBy("CustomerID").agg(F.max("received_at").alias("last"))
    return last.where(F.col("last") < oldest_kept).select("CustomerID")


def _document_owner(customer_id: Column, order_id: Column) -> Column:
    """What decides over a document: its customer or, if it names none, its order."""
    return F.coalesce(F.concat(F.lit("customer "), customer_id), F.concat(F.lit("order "), order_id))


def erase_customers(orders: DataFrame, documents: DataFrame, customers: DataFrame, target: str) -> None:
    """Write ``orders`` and ``documents`` anew to folders under ``target``, without all that belongs to ``customers``.

    These are their order rows, the documents with their id, and documents without a customer for one of the
    erased orders. All other rows stay as they are, repeated and unreadable ones too. The inputs aren't touched:
    put the new tables in their place once both are written.
    """
    write(orders.join(customers, "CustomerID", "left_anti").select(*orders.columns), f"{target}/orders")
    erased_orders = orders.join(customers, "CustomerID", "left_semi").select(F.col("OrderID").cast("string").alias("id")).distinct()
    nothing = F.lit(None).cast("string")
    owners = customers.select(_document_owner(F.col("CustomerID"), nothing).alias("owner")).union(
        erased_orders.select(_document_owner(nothing, F.col("id")))
    )
    owned = _with_ids(documents).withColumn("owner", _document_owner(F.col("ids.customer_id"), F.col("ids.order_id")))
    write(owned.join(owners, "owner", "left_anti").select(*documents.columns), f"{target}/documents")


def expired_customer_erasure(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, days: int = KEEP_DAYS) -> DataFrame:
    """Erase expired customers from copies of ``<base>/order_feed`` and ``<base>/order_json``; returns all rows left.

    ``unreadable`` marks document lines that may name a customer but can't be parsed, so someone must look at them.
    """
    orders, documents = read_table(spark, base, "order_feed"), read_table(spark, base, "order_json")
    target = new_work_path(spark, "customers-erased")
    erase_customers(orders, documents, stored(expired_customers(orders, documents, as_of, days), "expired-customers"), target)
    return (
        spark.read.parquet(f"{target}/orders")
        .select(F.lit("orders").alias("source"), F.col("OrderID").cast("string").alias("record"), "received_at", F.lit(False).alias("unreadable"))
        .union(spark.read.parquet(f"{target}/documents").select(F.lit("documents"), "value", "received_at", ~is_json_object("value")))
    )


# DuckDB reference SQL: the rows left at the default run date.
ROWS_LEFT_SQL = f"""
WITH documents AS (
  SELECT value, received_at, good, CASE WHEN good THEN value ->> '$.customer_id' END AS customer, CASE WHEN good THEN value ->> '$.order_id' END AS order_id
  FROM (SELECT *, coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS good FROM order_json) AS lines),
seen AS (SELECT CustomerID AS customer, received_at FROM order_feed UNION ALL SELECT customer, received_at FROM documents WHERE customer IS NOT NULL),
expired AS (SELECT customer FROM seen GROUP BY customer HAVING max(received_at) < DATE '{DEFAULT_AS_OF}' - INTERVAL {KEEP_DAYS} DAY),
erased AS (SELECT DISTINCT CAST(OrderID AS VARCHAR) AS order_id FROM order_feed WHERE CustomerID IN (FROM expired))
SELECT 'orders' AS source, CAST(OrderID AS VARCHAR) AS record, received_at, false AS unreadable
FROM order_feed WHERE CustomerID NOT IN (FROM expired)
UNION ALL
SELECT 'documents', value, received_at, NOT good FROM documents
WHERE NOT coalesce(customer IN (FROM expired), order_id IN (FROM erased), false)"""
