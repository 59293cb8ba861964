"""Load clean orders into a sales table with small product and customer tables beside it.

A warehouse is a folder that grows by one numbered load at a time:

* ``sales``: one row per clean order, in buckets by OrderID, with the keys of its product and customer.
* ``products`` and ``customers``: after each load a full table of all ids so far. Readers take the latest.
* ``product_names`` and ``customer_countries``: how often each load saw each name, so that the most frequent
  one can be told without reading earlier sales.

Load numbers must grow. A load that fails halfway can run again with the same number and rows before the next one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions.text import NULL_TOKENS, null_if_token
from scrubline.plans.orders_flag import DEFAULT_AS_OF
from scrubline.plans.orders_quarantine import QUARANTINE_MARKED_SQL, orders_quarantine
from scrubline.plans.reference_sql import null_token_sql
from scrubline.session import new_work_path
from scrubline.sources.writers import folder_exists, stored
from scrubline.streaming.batches import before, read_batches, read_touched, write_batch, write_bucketed

SALES_SCHEMA = (
    "OrderID bigint, product_key bigint, customer_key bigint, OrderDate date, Quantity int, "
    "UnitPrice decimal(10,2), Discount decimal(10,2)"
)


@dataclass(frozen=True)
class Dimension:
    """A small table beside the sales: one row per ``id``, with its ``key`` and the most frequent ``value`` of ``source``."""

    table: str
    counts: str
    id: str
    key: str
    value: str
    source: str

    @property
    def schema(self) -> str:
        return f"{self.key} bigint, {self.id} string, {self.value} string"


PRODUCTS = Dimension("products", "product_names", "ProductID", "product_key", "product_name", "ProductName")
CUSTOMERS = Dimension("customers", "customer_countries", "CustomerID", "customer_key", "customer_country", "Country")


def most_frequent(counts: DataFrame, by: str, value: str, n: str = "n") -> DataFrame:
    """Per ``by`` the ``value`` with the greatest sum of ``n``; of equal ones the smallest, NULL only if there is no other."""
    totals = counts.groupBy(by, value).agg(F.sum(n).alias("total"))
    best = F.min(F.struct(F.col(value).isNull().alias("missing"), (-F.col("total")).alias("rarity"), value))
    return totals.groupBy(by).agg(best.alias("best")).select(by, F.col(f"best.{value}").alias(value))


def dimension(spark: SparkSession, folder: str, of: Dimension, number: int | None = None) -> DataFrame:
    """The table as load ``number`` left it, or the latest load."""
    loads = read_batches(spark, f"{folder}/{of.table}", of.schema)
    if number is not None:
        loads = before(loads, number + 1)
    latest = loads.agg(F.max("batch")).first()[0]
    return loads.where(F.col("batch") == F.lit(latest)).drop("batch")


def _load_dimension(new: DataFrame, folder: str, of: Dimension, number: int) -> DataFrame:
    """Add the ids of ``new`` sales, keep the keys of known ones, and return the table.

    New keys follow the greatest one so far. They have gaps, because each task numbers its own rows. Once a load
    has written its table, running it again changes no key.
    """
    spark = new.sparkSession
    if not folder_exists(spark, f"{folder}/{of.table}/batch={number}/_SUCCESS"):
        value = null_if_token(F.trim(of.source), NULL_TOKENS).alias(of.value)
        write_batch(new.groupBy(of.id, value).agg(F.count(F.lit(1)).alias("n")), f"{folder}/{of.counts}", number)
        counts = before(read_batches(spark, f"{folder}/{of.counts}", f"{of.id} string, {of.value} string, n bigint"), number + 1)
        known = dimension(spark, folder, of, number - 1).select(of.id, of.key)
        greatest = known.agg(F.max(of.key)).first()[0] or 0
        described = most_frequent(counts, of.id, of.value).join(known, of.id, "left")
        key = F.coalesce(of.key, F.monotonically_increasing_id() + F.lit(greatest + 1))
        write_batch(described.select(key.alias(of.key), of.id, of.value), f"{folder}/{of.table}", number)
    return dimension(spark, folder, of, number)


def load_sales(clean: DataFrame, folder: str, number: int) -> None:
    """Add the clean orders that the warehouse in ``folder`` doesn't hold yet.

    Each OrderID is one sale. A sale is final once loaded, so loading rows again changes nothing.
    """
    columns = ("OrderID", "OrderDate", "Quantity", "UnitPrice", "Discount", "ProductID", "ProductName", "CustomerID", "Country")
    clean = stored(clean.select(*columns), "clean-orders")
    known = before(read_touched(f"{folder}/sales", "OrderID bigint", clean, "OrderID"), number).select("OrderID")
    new = stored(clean.join(known, "OrderID", "left_anti"), "new-sales")
    products = _load_dimension(new, folder, PRODUCTS, number).select("ProductID", "product_key")
    customers = _load_dimension(new, folder, CUSTOMERS, number).select("CustomerID", "customer_key")
    sales = new.join(products, "ProductID").join(customers, "CustomerID")
    write_bucketed(sales.select(*(c.split()[0] for c in SALES_SCHEMA.split(", "))), f"{folder}/sales", number, "OrderID")


def sales_with_names(spark: SparkSession, folder: str) -> DataFrame:
    """All sales of the warehouse joined to their products and customers."""
    sales = read_batches(spark, f"{folder}/sales", SALES_SCHEMA)
    joined = sales.join(dimension(spark, folder, PRODUCTS), "product_key").join(dimension(spark, folder, CUSTOMERS), "customer_key")
    return joined.select(
        "OrderID", "product_key", "ProductID", "product_name", "customer_key", "CustomerID", "customer_country",
        "OrderDate", "Quantity", "UnitPrice", "Discount",
    )


def sales_warehouse_load(spark: SparkSession, base: str, folder: str | None = None, number: int = 0, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load the clean orders of ``<base>/order_feed`` and return all sales with the names of their products.

    ``folder`` holds the warehouse and defaults to a new one under the session's shared folder.
    """
    folder = folder or new_work_path(spark, "sales-warehouse")
    load_sales(orders_quarantine(spark, base, as_of).where(~F.col("held")), folder, number)
    return sales_with_names(spark, folder)


def _most_frequent_sql(by: str, source: str) -> str:
    value = null_token_sql(f"trim({source})", NULL_TOKENS)
    return f"""SELECT {by}, arg_min(value, (value IS NULL, -n, value)) AS value
  FROM (SELECT {by}, {value} AS value, count(*) AS n FROM clean GROUP BY ALL) AS counts GROUP BY {by}"""


# DuckDB reference SQL: the loaded sales without the keys, whose values are free.
LOADED_SALES_SQL = f"""
WITH clean AS (SELECT * FROM ({QUARANTINE_MARKED_SQL}) AS marked WHERE NOT held),
products AS ({_most_frequent_sql("ProductID", "ProductName")}),
customers AS ({_most_frequent_sql("CustomerID", "Country")})
SELECT OrderID, ProductID, products.value AS product_name, CustomerID, customers.value AS customer_country,
  OrderDate, Quantity, UnitPrice, Discount
FROM clean JOIN products USING (ProductID) JOIN customers USING (CustomerID)"""
