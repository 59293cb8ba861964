"""Repair raw order rows and append quality flags.

The raw feed holds text as landed: padded names, null tokens, dates in
several spellings, quantities as words, prices with ``$`` and commas. The job
removes exact copies, marks order ids that appear on several remaining rows,
repairs values in one projection and appends five flags:

* ``Status``: ``FAIL`` when the OrderID is on more than one remaining row.
* ``Shipping_Status``: ship date too far past the run date, or before the order.
* ``quantity_outlier_flag``: ``EXTREME_OUTLIER`` over 1000, ``HIGH_OUTLIER`` over 100.
* ``address_missing_flag`` / ``PostalCodeFlag``: missing while the order ships.

Plan shape: one aggregation shuffle for the exact copies, one partial
aggregation per OrderID, and a join back that adaptive execution turns into a
broadcast when the id counts are small or splits when one id is hot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions import (
    ORDER_DATE_FORMATS,
    SHIP_DATE_FORMATS,
    blank_or_null,
    clamp,
    count_or_default,
    money,
    null_if_token,
    parse_date,
)
from scrubline.operators.dedupe import dedupe_exact, flag_repeated_keys
from scrubline.operators.quality import never_null, required_when, tiers
from scrubline.sources.tables import read_table

# Run date used by the bundled jobs when none is given.
DEFAULT_AS_OF = "2026-07-01"

FUTURE_HORIZON_DAYS = 180
SHIPPING_STATES = ("Shipped", "Delivered", "Out for Delivery")
# Quantity outlier thresholds: (above, label), most severe first.
QUANTITY_TIERS = ((1000, "EXTREME_OUTLIER"), (100, "HIGH_OUTLIER"))

RAW_ORDER_COLUMNS = (
    "OrderID", "CustomerID", "CustomerName", "Email", "OrderDate", "ShipDate",
    "ProductID", "ProductName", "Quantity", "UnitPrice", "Discount", "PaymentMethod",
    "ShippingAddress", "City", "Country", "PostalCode", "OrderStatus", "received_at",
)
FLAG_COLUMNS = (
    "Status", "Shipping_Status", "quantity_outlier_flag", "address_missing_flag", "PostalCodeFlag",
)
# Raw order schema for file and stream sources: every column text except these two.
RAW_ORDER_SCHEMA = ", ".join(
    f"{c} {'bigint' if c == 'OrderID' else 'timestamp_ntz' if c == 'received_at' else 'string'}"
    for c in RAW_ORDER_COLUMNS
)
# Schema of the flagged rows, for reading them back from text files.
FLAGGED_SCHEMA = (
    "OrderID bigint, CustomerID string, CustomerName string, Email string, OrderDate date, "
    "ShipDate date, ProductID string, ProductName string, Quantity int, UnitPrice decimal(10,2), "
    "Discount decimal(10,2), PaymentMethod string, ShippingAddress string, City string, "
    "Country string, PostalCode string, OrderStatus string, received_at timestamp_ntz, "
    "Status string, Shipping_Status string, quantity_outlier_flag string, "
    "address_missing_flag boolean, PostalCodeFlag boolean"
)


def as_of_date(as_of: str | dt.date | Column | None) -> Column:
    """The run date as a Column; ``None`` means today."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    return F.lit(str(as_of)).cast("date")


def replaced_discount(raw: Column) -> Column:
    """Discount tokens become 0 and values over 100 become 10; SQL NULL stays NULL."""
    tokens = ("NULL", "null", "", "NaN", "N/A")
    value = F.when(raw.isin(list(tokens)), F.lit(0)).otherwise(raw.try_cast("decimal(38,18)"))
    return F.when(value > 100, F.lit(10)).otherwise(value).try_cast("decimal(10,2)")


def clamped_discount(raw: Column) -> Column:
    """Discount tokens become 0, then values are clamped to 0..100; SQL NULL stays NULL."""
    tokens = ("NULL", "null", "", "NaN", "N/A")
    value = F.when(raw.isin(list(tokens)), F.lit(0)).otherwise(raw.try_cast("decimal(38,18)"))
    return clamp(value, 0, 100).cast("decimal(10,2)")


def repair_and_flag(df: DataFrame, as_of=None, discount: str = "replace", keep: Sequence[str] = ()) -> DataFrame:
    """Row-local repairs and flags over de-duplicated rows that already carry ``Status``.

    The columns named by ``keep`` are added at the end as they are.
    """
    status = F.col("OrderStatus")
    order_date = parse_date("OrderDate", ORDER_DATE_FORMATS)
    ship_date = parse_date("ShipDate", SHIP_DATE_FORMATS)
    quantity = count_or_default("Quantity", default=1)
    price = money("UnitPrice")
    price = F.when(price < 0, F.lit(0)).otherwise(price).cast("decimal(10,2)")
    disc = (replaced_discount if discount == "replace" else clamped_discount)(F.col("Discount"))
    shipping = F.col("ShippingAddress")
    postal = F.col("PostalCode")
    ships = status.isin(list(SHIPPING_STATES))

    repaired = df.withColumns(
        {
            "CustomerName": F.trim("CustomerName"),
            "Email": null_if_token(F.trim("Email"), ("NULL", "null", "")),
            "OrderDate": order_date,
            "ShipDate": ship_date,
            "Quantity": quantity,
            "UnitPrice": price,
            "Discount": disc,
            "ShippingAddress": F.trim(shipping),
            "address_missing_flag": required_when(ships, blank_or_null(shipping)),
            "PostalCodeFlag": required_when(
                ships, blank_or_null(postal) | never_null(postal.isin("NULL", "null"))
            ),
            "OrderStatus": F.when(status.isin("NULL", "null", ""), F.lit("FAIL")).otherwise(status),
        }
    )
    horizon = F.date_add(as_of_date(as_of), FUTURE_HORIZON_DAYS)
    flagged = repaired.withColumns(
        {
            "Shipping_Status": F.when(F.col("ShipDate") > horizon, F.lit("FAIL_DATE_TOO_FAR_FUTURE"))
            .when(F.col("ShipDate") < F.col("OrderDate"), F.lit("FAIL_SHIPPED_BEFORE_ORDER"))
            .otherwise(F.lit("PASS")),
            "quantity_outlier_flag": tiers(F.col("Quantity"), QUANTITY_TIERS, "NORMAL"),
        }
    )
    return flagged.select(*RAW_ORDER_COLUMNS, *FLAG_COLUMNS, *keep)


def flag_orders(raw: DataFrame, as_of=None, discount: str = "replace") -> DataFrame:
    """Remove exact copies, then repair values and append the five flags.

    ``discount`` is ``replace`` (over 100 becomes 10) or ``clamp`` (0..100).
    """
    distinct = dedupe_exact(raw.select(*RAW_ORDER_COLUMNS))
    with_status = flag_repeated_keys(distinct, "OrderID", "Status")
    return repair_and_flag(with_status, as_of, discount)


def orders_flag(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Flagged orders of ``<base>/order_feed``."""
    return flag_orders(read_table(spark, base, "order_feed"), as_of)


_RAW_COLS_SQL = ", ".join(RAW_ORDER_COLUMNS)


def _flagged_orders_sql(discount: str) -> str:
    from scrubline.plans import reference_sql as R

    tokens = R.tokens_sql(("NULL", "null", "", "NaN", "N/A"))
    raw_disc = f"CASE WHEN Discount IN {tokens} THEN 0 ELSE TRY_CAST(Discount AS DECIMAL(38,18)) END"
    if discount == "replace":
        disc = f"CAST(CASE WHEN ({raw_disc}) > 100 THEN 10 ELSE ({raw_disc}) END AS DECIMAL(10,2))"
    else:
        disc = (
            f"CAST(CASE WHEN ({raw_disc}) < 0 THEN 0 WHEN ({raw_disc}) > 100 THEN 100 "
            f"ELSE ({raw_disc}) END AS DECIMAL(10,2))"
        )
    qty = R.count_word_sql("Quantity")
    price = R.money_decimal_sql("UnitPrice")
    ships = "OrderStatus IN ('Shipped', 'Delivered', 'Out for Delivery')"
    return f"""
WITH distinct_rows AS (SELECT DISTINCT {_RAW_COLS_SQL} FROM order_feed),
counted AS (SELECT *, count(OrderID) OVER (PARTITION BY OrderID) AS id_rows FROM distinct_rows),
repaired AS (
  SELECT OrderID, CustomerID, trim(CustomerName) AS CustomerName,
    CASE WHEN trim(Email) IN ('NULL', 'null', '') THEN NULL ELSE trim(Email) END AS Email,
    {R.date_sql("OrderDate", ORDER_DATE_FORMATS)} AS OrderDate,
    {R.date_sql("ShipDate", SHIP_DATE_FORMATS)} AS ShipDate,
    ProductID, ProductName,
    CAST(CASE WHEN ({qty}) IS NULL OR ({qty}) <= 0 THEN 1 ELSE ({qty}) END AS INTEGER) AS Quantity,
    CAST(CASE WHEN ({price}) < 0 THEN 0 ELSE ({price}) END AS DECIMAL(10,2)) AS UnitPrice,
    {disc} AS Discount,
    PaymentMethod, trim(ShippingAddress) AS ShippingAddress, City, Country, PostalCode,
    CASE WHEN OrderStatus IN ('NULL', 'null', '') THEN 'FAIL' ELSE OrderStatus END AS OrderStatus,
    received_at,
    CASE WHEN id_rows > 1 THEN 'FAIL' ELSE 'PASS' END AS Status,
    coalesce({ships} AND (ShippingAddress IS NULL OR trim(ShippingAddress) = ''), false)
      AS address_missing_flag,
    coalesce({ships} AND (PostalCode IS NULL OR trim(PostalCode) = '' OR PostalCode IN ('NULL', 'null')),
      false) AS PostalCodeFlag
  FROM counted)
SELECT {", ".join(RAW_ORDER_COLUMNS)}, Status,
  CASE WHEN ShipDate > DATE '{DEFAULT_AS_OF}' + INTERVAL {FUTURE_HORIZON_DAYS} DAY
         THEN 'FAIL_DATE_TOO_FAR_FUTURE'
       WHEN ShipDate < OrderDate THEN 'FAIL_SHIPPED_BEFORE_ORDER'
       ELSE 'PASS' END AS Shipping_Status,
  CASE WHEN Quantity > 1000 THEN 'EXTREME_OUTLIER' WHEN Quantity > 100 THEN 'HIGH_OUTLIER'
       ELSE 'NORMAL' END AS quantity_outlier_flag,
  address_missing_flag, PostalCodeFlag
FROM repaired"""


# DuckDB reference SQL: flagged orders at the default run date.
FLAGGED_ORDERS_SQL = _flagged_orders_sql("replace")
# The same with the discount clamped to 0..100, as the quarantine job flags it.
CLAMPED_FLAGGED_ORDERS_SQL = _flagged_orders_sql("clamp")
