"""Normalise raw orders and mark the audit views each row belongs to.

Views overlap: a row can be in several, and ``bad_row`` is not the complement
of ``good_row``. Every view is one boolean column of a single normalised
table, so all views come from one scan; each is also registered as a named
temporary view for ad-hoc queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions import (
    NULL_TOKENS,
    ORDER_DATE_FORMATS,
    SHIP_DATE_FORMATS,
    money,
    null_if_token,
    number,
    parse_date,
)
from scrubline.operators.dedupe import attach_group_values
from scrubline.operators.quality import never_null
from scrubline.plans.orders_flag import DEFAULT_AS_OF, RAW_ORDER_COLUMNS, as_of_date
from scrubline.sources.tables import read_table

AUDIT_VIEWS = (
    "valid_discount", "invalid_discount", "good_row", "bad_row",
    "address_conflict", "future_ship", "quantity_over_100",
)
TEXT_COLUMNS = tuple(c for c in RAW_ORDER_COLUMNS if c not in ("OrderID", "received_at"))


def normalise_orders(raw: DataFrame) -> DataFrame:
    """Exact copies removed, padding trimmed, null tokens nulled, values typed."""
    distinct = raw.select(*RAW_ORDER_COLUMNS).dropDuplicates()
    trimmed = distinct.withColumns(
        {c: F.trim(c) for c in ("ShippingAddress", "CustomerName", "City", "Country")}
    )
    nulled = trimmed.withColumns({c: null_if_token(c, NULL_TOKENS) for c in TEXT_COLUMNS})
    qty = F.col("Quantity")
    return nulled.withColumns(
        {
            "OrderDate": parse_date("OrderDate", ORDER_DATE_FORMATS),
            "ShipDate": parse_date("ShipDate", SHIP_DATE_FORMATS),
            "UnitPrice": money("UnitPrice", "double"),
            "Quantity": F.when(qty == "one", F.lit(1)).otherwise(qty.try_cast("int")),
            "Discount": number("Discount", "double"),
        }
    )


def audit_orders(raw: DataFrame, as_of=None) -> DataFrame:
    """Normalised rows with one never-NULL boolean per audit view."""
    norm = normalise_orders(raw)
    with_addresses = attach_group_values(
        norm, ["OrderID"], [F.countDistinct("ShippingAddress").alias("__addresses")]
    )
    price, disc = F.col("UnitPrice"), F.col("Discount")
    views = {
        "valid_discount": disc.between(0, 100),
        "invalid_discount": (disc < 0) | (disc > 100),
        "good_row": (price >= 0) & F.col("Email").isNotNull(),
        "bad_row": (price < 0) & F.col("Email").isNull(),
        "address_conflict": F.col("__addresses") > 1,
        "future_ship": F.col("ShipDate") > as_of_date(as_of),
        "quantity_over_100": F.col("Quantity") > 100,
    }
    return with_addresses.select(
        *RAW_ORDER_COLUMNS, *[never_null(cond).alias(name) for name, cond in views.items()]
    )


def register_audit_views(audited: DataFrame, prefix: str = "orders_") -> list[str]:
    """Register the audited table and one temporary view per audit flag."""
    audited.createOrReplaceTempView(f"{prefix}audit")
    names = []
    for view in AUDIT_VIEWS:
        name = f"{prefix}{view}"
        audited.where(F.col(view)).drop(*AUDIT_VIEWS).createOrReplaceTempView(name)
        names.append(name)
    return names


def orders_audit(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    audited = audit_orders(read_table(spark, base, "order_feed"), as_of)
    register_audit_views(audited)
    return audited


def _audit_sql() -> str:
    from scrubline.plans import reference_sql as R

    trimmed = {"ShippingAddress", "CustomerName", "City", "Country"}
    nulled = ",\n    ".join(
        f"{R.null_token_sql(f'trim({c})' if c in trimmed else c, NULL_TOKENS)} AS {c}"
        for c in TEXT_COLUMNS
    )
    qty = f"CASE WHEN Quantity = 'one' THEN 1 ELSE {R.int_sql('Quantity')} END"
    disc = (
        "CASE WHEN isnan(TRY_CAST(Discount AS DOUBLE)) OR isinf(TRY_CAST(Discount AS DOUBLE)) "
        "THEN NULL ELSE TRY_CAST(Discount AS DOUBLE) END"
    )
    return f"""
WITH distinct_rows AS (SELECT DISTINCT {", ".join(RAW_ORDER_COLUMNS)} FROM order_feed),
nulled AS (SELECT OrderID, received_at,
    {nulled}
  FROM distinct_rows),
typed AS (
  SELECT OrderID, CustomerID, CustomerName, Email,
    {R.date_sql("OrderDate", ORDER_DATE_FORMATS)} AS OrderDate,
    {R.date_sql("ShipDate", SHIP_DATE_FORMATS)} AS ShipDate,
    ProductID, ProductName, CAST({qty} AS INTEGER) AS Quantity,
    {R.money_double_sql("UnitPrice")} AS UnitPrice, {disc} AS Discount,
    PaymentMethod, ShippingAddress, City, Country, PostalCode, OrderStatus, received_at
  FROM nulled),
addresses AS (SELECT OrderID, count(DISTINCT ShippingAddress) AS n FROM typed GROUP BY OrderID)
SELECT t.*,
  coalesce(Discount BETWEEN 0 AND 100, false) AS valid_discount,
  coalesce(Discount < 0 OR Discount > 100, false) AS invalid_discount,
  coalesce(UnitPrice >= 0 AND Email IS NOT NULL, false) AS good_row,
  coalesce(UnitPrice < 0 AND Email IS NULL, false) AS bad_row,
  coalesce(a.n > 1, false) AS address_conflict,
  coalesce(ShipDate > DATE '{DEFAULT_AS_OF}', false) AS future_ship,
  coalesce(Quantity > 100, false) AS quantity_over_100
FROM typed t JOIN addresses a USING (OrderID)"""


# DuckDB reference SQL: the normalised orders with one boolean per audit view.
AUDIT_SQL = _audit_sql()
