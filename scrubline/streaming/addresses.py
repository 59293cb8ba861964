"""Each customer's shipping addresses as dated versions, kept up by merging newly landed orders.

The table grows by one folder per merge and holds only the points at which an address changed.
Where a version ends, and which one is current, follows from the next point, so no merge rewrites
what earlier ones wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions.text import null_if_token
from scrubline.operators.neighbours import with_neighbour
from scrubline.streaming.batches import before, read_batches, write_batch

CHANGES = "CustomerID string, ShippingAddress string, valid_from timestamp_ntz"


def merge_addresses(orders: DataFrame, table: str, batch_id: int) -> None:
    """Add the address changes of newly landed ``orders`` to ``table``.

    ``batch_id`` must grow from merge to merge, and so must the orders' ``received_at``. Merging the latest
    batch again changes nothing. Addresses are trimmed and null tokens ignored; of several at one time the
    greatest counts.
    """
    address = null_if_token(F.trim("ShippingAddress"))
    seen = (
        orders.select("CustomerID", address.alias("ShippingAddress"), F.col("received_at").alias("valid_from"))
        .where("ShippingAddress IS NOT NULL")
        .groupBy("CustomerID", "valid_from")
        .agg(F.max("ShippingAddress").alias("ShippingAddress"))
    )
    known = before(read_batches(orders.sparkSession, table, CHANGES), batch_id)
    current = known.groupBy("CustomerID").agg(F.max(F.struct("valid_from", "ShippingAddress")).alias("current"))
    later = seen.join(current, "CustomerID", "left").where("current IS NULL OR valid_from > current.valid_from")
    placed = with_neighbour(later, ["CustomerID"], ["valid_from"], ["ShippingAddress"], "previous")
    last = F.coalesce("previous.ShippingAddress", "current.ShippingAddress")
    changed = placed.where(last.isNull() | (last != F.col("ShippingAddress")))
    write_batch(changed.select("CustomerID", "ShippingAddress", "valid_from"), table, batch_id)


def address_history(spark: SparkSession, table: str) -> DataFrame:
    """All versions of a table kept by :func:`merge_addresses`, with the time up to which each was valid."""
    changes = read_batches(spark, table, CHANGES).drop("batch")
    dated = with_neighbour(changes, ["CustomerID"], ["valid_from"], ["valid_from"], "next", after=True)
    ends = F.col("next.valid_from")
    return dated.select("CustomerID", "ShippingAddress", "valid_from", ends.alias("valid_to"), ends.isNull().alias("is_current"))
