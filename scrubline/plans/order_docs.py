"""Nested JSON order documents landed as text lines.

Each line should hold one JSON object with ``order_id``, ``customer_id``,
``contact`` (phone numbers) and ``order_line_items``. Lines are parsed with a
declared schema bound by field name, so key order and unknown fields do not
matter, and nothing is inferred. Lines that are empty or not one JSON object
are quarantined with a reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.operators.nested import ORDER_DOC_SCHEMA, flatten_order_docs, is_json_object, parse_json
from scrubline.plans.orders_flag import RAW_ORDER_COLUMNS
from scrubline.sources.tables import read_table
from scrubline.sources.writers import stored


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_json")


def parse_order_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines with a parsed ``doc`` struct (all-NULL fields for bad lines)."""
    return lines.withColumn("doc", parse_json(F.col(value), ORDER_DOC_SCHEMA))


def flatten_order_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row per line item x contact of every line, repeated lines included."""
    return flatten_order_docs(parse_order_lines(lines.select(value).where(is_json_object(value)), value))


def order_json_flatten(spark: SparkSession, base: str) -> DataFrame:
    return flatten_order_lines(_lines(spark, base))


def bad_order_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines that are empty (``empty``) or not one JSON object (``malformed``)."""
    v = F.col(value)
    reason = F.when(v.isNull() | (F.trim(v) == ""), F.lit("empty")).when(
        ~is_json_object(v), F.lit("malformed")
    )
    return lines.withColumn("reason", reason).where(F.col("reason").isNotNull())


def order_json_bad_lines(spark: SparkSession, base: str) -> DataFrame:
    """The lines that can't be parsed, from the quarantine table they are written to."""
    return stored(bad_order_lines(_lines(spark, base)).select("value", "received_at", "reason"), "bad-order-lines")


def _well_formed_distinct_docs(spark: SparkSession, base: str) -> DataFrame:
    """Parsed documents of well-formed lines, identical lines counted once."""
    lines = _lines(spark, base).select("value").where(is_json_object("value")).distinct()
    return parse_order_lines(lines)


def line_totals(docs: DataFrame) -> DataFrame:
    """Per non-NULL order id: item count, quantity and amount over its documents.

    Items are summed per document first (no explode, so contacts never
    multiply items), then per order with partial aggregation.
    """
    items = F.coalesce(F.col("doc.order_line_items"), F.array())
    per_doc = docs.where(F.col("doc.order_id").isNotNull()).select(
        F.col("doc.order_id").alias("order_id"),
        F.size(items).cast("bigint").alias("n"),
        F.aggregate(items, F.lit(0).cast("bigint"), lambda acc, it: acc + F.coalesce(it["qty"], F.lit(0).cast("bigint"))).alias("q"),
        F.aggregate(items, F.lit(0.0), lambda acc, it: acc + F.coalesce(it["amount"], F.lit(0.0))).alias("a"),
    )
    return per_doc.groupBy("order_id").agg(
        F.sum("n").alias("item_count"), F.sum("q").alias("total_qty"), F.sum("a").alias("total_amount")
    )


def order_line_totals(spark: SparkSession, base: str) -> DataFrame:
    return line_totals(_well_formed_distinct_docs(spark, base))


def orders_with_line_totals(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct feed OrderID with its feed row count and document line totals.

    Both sides are aggregated to one row per order before the join.
    """
    feed = read_table(spark, base, "order_feed").select(*RAW_ORDER_COLUMNS)
    per_order = feed.groupBy("OrderID").agg(F.count(F.lit(1)).alias("feed_rows"))
    totals = order_line_totals(spark, base)
    joined = per_order.join(totals, per_order["OrderID"].cast("string") == totals["order_id"], "left")
    return joined.select("OrderID", "feed_rows", "item_count", "total_qty", "total_amount")


def order_items_by_product(spark: SparkSession, base: str) -> DataFrame:
    """Per item id (NULL as one group): lines, quantity, amount and largest amount."""
    docs = _well_formed_distinct_docs(spark, base)
    items = docs.select(F.explode("doc.order_line_items").alias("it"))
    return items.groupBy(F.col("it.item_id").alias("item_id")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("it.qty").alias("total_qty"),
        F.sum("it.amount").alias("total_amount"),
        F.max("it.amount").alias("max_amount"),
    )


def orphan_order_documents(spark: SparkSession, base: str) -> DataFrame:
    """Document order ids that match no feed OrderID, with line counts and landing range.

    An anti join against the distinct feed ids; both sides shuffle on the id.
    """
    lines = _lines(spark, base).where(is_json_object("value"))
    docs = parse_order_lines(lines).where(F.col("doc.order_id").isNotNull())
    per_id = docs.groupBy(F.col("doc.order_id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    feed_ids = read_table(spark, base, "order_feed").select(
        F.col("OrderID").cast("string").alias("__feed_id")
    ).distinct()
    return per_id.join(feed_ids, per_id["order_id"] == feed_ids["__feed_id"], "left_anti")



def order_document_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Documents naming a feed order but a customer that order never has in the feed.

    One row per (order id, document customer id) where the order id is a feed
    OrderID and the customer id, trimmed, equals none of that order's trimmed
    feed CustomerIDs. Documents without a customer id are not conflicts.
    ``documents`` counts well-formed lines with the pair (repeats included) and
    ``feed_customers`` the distinct customers the feed has for the order.

    Document pairs and feed pairs are unioned and reduced to one row per
    (order id, customer id), shuffled on the pair, so an order repeated on a
    third of all rows is spread over many tasks. A second aggregation counts
    feed customers per order, and the conflicting pairs are joined to it; both
    sides of that join are already aggregated.
    """
    lines = _lines(spark, base).where(is_json_object("value"))
    docs = parse_order_lines(lines).select(
        F.col("doc.order_id").alias("order_id"),
        F.trim("doc.customer_id").alias("customer_id"),
        F.lit(1).alias("doc_line"),
        F.lit(False).alias("in_feed"),
        "received_at",
    ).where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull() & (F.col("customer_id") != ""))
    feed = read_table(spark, base, "order_feed").select(
        F.col("OrderID").cast("string").alias("order_id"),
        F.trim("CustomerID").alias("customer_id"),
        F.lit(0).alias("doc_line"),
        F.lit(True).alias("in_feed"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
    )
    pairs = docs.unionByName(feed).groupBy("order_id", "customer_id").agg(
        F.sum("doc_line").alias("documents"),
        F.max("in_feed").alias("in_feed"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    per_order = pairs.where(F.col("in_feed")).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("feed_customers")
    )
    conflicts = pairs.where(~F.col("in_feed"))
    return conflicts.join(per_order, "order_id").select(
        "order_id",
        F.col("customer_id").alias("document_customer_id"),
        F.col("documents").cast("bigint").alias("documents"),
        "feed_customers",
        "first_received",
        "last_received",
    )


# DuckDB reference SQL for the document queries above.
_DOC_TYPE = (
    '{"contact": ["BIGINT"], "customer_id": "VARCHAR", "order_id": "VARCHAR", '
    '"order_line_items": [{"amount": "DOUBLE", "item_id": "VARCHAR", "qty": "BIGINT"}]}'
)
_WELL_FORMED = "CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END"

FLATTENED_DOCS_SQL = f"""
WITH docs AS (SELECT json_transform(value, '{_DOC_TYPE}') AS d FROM order_json WHERE {_WELL_FORMED})
SELECT d.customer_id, d.order_id, it.amount, it.item_id, it.qty, c AS contact_expanded
FROM docs, unnest(d.order_line_items) AS u(it), unnest(d.contact) AS v(c)"""

BAD_LINES_SQL = f"""
SELECT value, received_at,
  CASE WHEN value IS NULL OR trim(value) = '' THEN 'empty' ELSE 'malformed' END AS reason
FROM order_json WHERE NOT {_WELL_FORMED}"""

DISTINCT_DOCS_SQL = f"""
SELECT json_transform(value, '{_DOC_TYPE}') AS d
FROM (SELECT DISTINCT value FROM order_json WHERE {_WELL_FORMED}) AS lines"""

LINE_TOTALS_SQL = f"""
WITH per_doc AS (
  SELECT d.order_id AS order_id, len(coalesce(d.order_line_items, [])) AS n,
    coalesce(list_sum(list_transform(d.order_line_items, lambda it: coalesce(it.qty, 0))), 0) AS q,
    coalesce(list_sum(list_transform(d.order_line_items, lambda it: coalesce(it.amount, 0.0))), 0.0) AS a
  FROM ({DISTINCT_DOCS_SQL}) AS docs WHERE d.order_id IS NOT NULL)
SELECT order_id, sum(n)::BIGINT AS item_count, sum(q)::BIGINT AS total_qty, sum(a) AS total_amount
FROM per_doc GROUP BY order_id"""

ORDERS_WITH_LINE_TOTALS_SQL = f"""
WITH feed AS (SELECT OrderID, count(*) AS feed_rows FROM order_feed GROUP BY OrderID),
totals AS ({LINE_TOTALS_SQL})
SELECT OrderID, feed_rows, item_count, total_qty, total_amount
FROM feed LEFT JOIN totals ON CAST(feed.OrderID AS VARCHAR) = totals.order_id"""

ITEMS_BY_PRODUCT_SQL = f"""
SELECT it.item_id AS item_id, count(*) AS lines, sum(it.qty)::BIGINT AS total_qty,
  sum(it.amount) AS total_amount, max(it.amount) AS max_amount
FROM ({DISTINCT_DOCS_SQL}) AS docs, unnest(d.order_line_items) AS u(it) GROUP BY it.item_id"""

ORPHAN_DOCUMENTS_SQL = f"""
WITH lines AS (SELECT value, received_at FROM order_json WHERE {_WELL_FORMED}),
docs AS (SELECT json_transform(value, '{_DOC_TYPE}') AS d, received_at FROM lines),
ids AS (SELECT d.order_id AS order_id, received_at FROM docs)
SELECT order_id, count(*) AS documents, min(received_at) AS first_received, max(received_at) AS last_received
FROM ids
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT CAST(OrderID AS VARCHAR) FROM order_feed)
GROUP BY order_id"""

ORDER_DOCUMENT_CONFLICTS_SQL = f"""
WITH docs AS (
  SELECT CASE WHEN {_WELL_FORMED} THEN json_transform(value, '{_DOC_TYPE}') END AS d, received_at
  FROM order_json WHERE {_WELL_FORMED}),
doc_pairs AS (
  SELECT d.order_id AS order_id, trim(d.customer_id) AS customer_id, count(*) AS documents,
    min(received_at) AS first_received, max(received_at) AS last_received
  FROM docs WHERE d.order_id IS NOT NULL AND trim(d.customer_id) <> '' GROUP BY 1, 2),
feed AS (SELECT DISTINCT CAST(OrderID AS VARCHAR) AS order_id, trim(CustomerID) AS customer_id FROM order_feed),
per_order AS (SELECT order_id, count(*) AS feed_customers FROM feed GROUP BY order_id)
SELECT p.order_id, p.customer_id AS document_customer_id, p.documents, o.feed_customers,
  p.first_received, p.last_received
FROM doc_pairs AS p JOIN per_order AS o ON p.order_id = o.order_id
WHERE NOT EXISTS (SELECT 1 FROM feed AS f WHERE f.order_id = p.order_id AND f.customer_id = p.customer_id)"""
