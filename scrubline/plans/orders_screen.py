"""Screen narrow web orders into clean rows and rejects with a reason.

Rows are normalised once and then classified by an ordered rule list in a
single projection, so both outputs come from one scan of the input and every
de-duplicated row lands in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions import NULL_TOKENS, SCREEN_DATE_FORMATS, count_from_text, money, null_if_token, parse_date
from scrubline.operators.quality import Rule, label_first_failure, split_on
from scrubline.session import new_work_path
from scrubline.sources.tables import read_table
from scrubline.sources.writers import write

WEB_ORDER_COLUMNS = (
    "OrderID", "CustomerName", "Email", "OrderDate", "ShipDate", "Quantity",
    "UnitPrice", "Discount", "ShippingAddress", "PostalCode", "OrderStatus",
)
# Quantity text that marks a test or placeholder order.
BLOCKED_QUANTITIES = ("abc", "xyz", "test")
MAX_QUANTITY = 100
MAX_SHIP_LAG_DAYS = 180
REJECT_REASONS = (
    "blocklisted_quantity", "quantity_out_of_range", "discount_out_of_range",
    "ship_date_invalid", "ship_lag_too_long", "missing_email", "missing_name", "missing_price",
)


def screen_rules(raw_quantity, q, discount) -> list[Rule]:
    od, sd = F.col("OrderDate"), F.col("ShipDate")
    return [
        Rule("blocklisted_quantity", ~F.lower(F.trim(raw_quantity)).isin(list(BLOCKED_QUANTITIES))
             | raw_quantity.isNull()),
        Rule("quantity_out_of_range", q.between(1 - MAX_QUANTITY, MAX_QUANTITY - 1)),
        Rule("discount_out_of_range", discount.isNotNull() & discount.between(0, 100)),
        Rule("ship_date_invalid", od.isNotNull() & sd.isNotNull() & (sd >= od)),
        Rule("ship_lag_too_long", F.datediff(sd, od) < MAX_SHIP_LAG_DAYS),
        Rule("missing_email", F.col("Email").isNotNull()),
        Rule("missing_name", F.col("CustomerName").isNotNull()),
        Rule("missing_price", F.col("UnitPrice").isNotNull()),
    ]


def screen_orders(raw: DataFrame) -> DataFrame:
    """De-duplicated, normalised rows with ``reject_reason`` (NULL for clean rows)."""
    distinct = raw.select(*WEB_ORDER_COLUMNS).dropDuplicates()
    trimmed = distinct.withColumns(
        {c: F.trim(c) for c in ("CustomerName", "ShippingAddress", "PostalCode", "Email")}
    )
    nulled = trimmed.withColumns({c: null_if_token(c, NULL_TOKENS) for c in WEB_ORDER_COLUMNS})
    raw_quantity = nulled["Quantity"]
    q = count_from_text(raw_quantity)
    discount = F.coalesce(F.col("Discount"), F.lit("0")).try_cast("decimal(38,18)")
    typed = nulled.withColumns(
        {
            "OrderDate": parse_date("OrderDate", SCREEN_DATE_FORMATS),
            "ShipDate": parse_date("ShipDate", SCREEN_DATE_FORMATS),
            "__raw_quantity": raw_quantity,
            "__q": q,
            "__discount": discount,
            "Quantity": F.abs(q.cast("bigint")).try_cast("int"),
            "UnitPrice": F.abs(money("UnitPrice", "double")),
            "Discount": discount.try_cast("decimal(10,2)"),
        }
    )
    labelled = label_first_failure(
        typed, screen_rules(F.col("__raw_quantity"), F.col("__q"), F.col("__discount"))
    )
    return labelled.select(*WEB_ORDER_COLUMNS, "reject_reason")


def orders_screen(spark: SparkSession, base: str) -> DataFrame:
    """All screened rows of ``<base>/web_orders``, clean and rejected."""
    return screen_orders(read_table(spark, base, "web_orders"))


def write_screen(raw: DataFrame, clean_path: str, rejects_path: str, fmt: str = "parquet") -> None:
    """Write the clean table and the reject table from one labelled pass.

    The labelled rows are persisted so the two writes share one scan and one
    de-duplication shuffle.
    """
    labelled = screen_orders(raw).persist()
    try:
        clean, rejects = split_on(labelled)
        write(clean.drop("reject_reason"), clean_path, fmt, mode="overwrite")
        write(rejects, rejects_path, fmt, mode="overwrite")
    finally:
        labelled.unpersist()


def orders_screen_stored(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Screen ``<base>/web_orders`` into a clean and a reject table, and return the rows of both.

    The folder defaults to a new one under the session's shared folder.
    """
    folder = folder or new_work_path(spark, "web-orders")
    write_screen(read_table(spark, base, "web_orders"), f"{folder}/clean", f"{folder}/rejects")
    clean = spark.read.parquet(f"{folder}/clean").withColumn("reject_reason", F.lit(None).cast("string"))
    return clean.unionByName(spark.read.parquet(f"{folder}/rejects"))


def screen_reason_counts(screened: DataFrame) -> DataFrame:
    """Rows per outcome; clean rows are reported as ``clean``."""
    return screened.groupBy(F.coalesce("reject_reason", F.lit("clean")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def orders_screen_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    return screen_reason_counts(orders_screen(spark, base))



def orders_screen_written(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Screen ``<base>/web_orders`` into clean and reject Parquet folders, then count
    the rows read back from those files per outcome.

    Runs both writes when called. Each outcome is reported with the folder it
    was read from (``clean`` or ``rejects``), so a row written to the wrong
    side, or lost on the way, shows up against the in-memory counts.
    """
    folder = folder or new_work_path(spark, "web-orders-screened")
    clean_path, rejects_path = f"{folder}/clean", f"{folder}/rejects"
    write_screen(read_table(spark, base, "web_orders"), clean_path, rejects_path)
    clean = spark.read.parquet(clean_path).select(F.lit("clean").alias("outcome"), F.lit("clean").alias("output"))
    rejects = spark.read.parquet(rejects_path).select(
        F.coalesce("reject_reason", F.lit("missing_reason")).alias("outcome"), F.lit("rejects").alias("output")
    )
    return clean.unionByName(rejects).groupBy("outcome", "output").agg(F.count(F.lit(1)).alias("rows"))

def _screen_sql() -> str:
    from scrubline.plans import reference_sql as R

    trimmed = {"CustomerName", "ShippingAddress", "PostalCode", "Email"}
    nulled = ",\n    ".join(
        f"{R.null_token_sql(f'trim({c})' if c in trimmed else c, NULL_TOKENS)} AS {c}"
        for c in WEB_ORDER_COLUMNS
    )
    return f"""
WITH distinct_rows AS (SELECT DISTINCT {", ".join(WEB_ORDER_COLUMNS)} FROM web_orders),
nulled AS (SELECT
    {nulled}
  FROM distinct_rows),
typed AS (
  SELECT *, {R.date_sql("OrderDate", SCREEN_DATE_FORMATS)} AS od,
    {R.date_sql("ShipDate", SCREEN_DATE_FORMATS)} AS sd,
    {R.count_word_sql("Quantity")} AS q,
    TRY_CAST(coalesce(Discount, '0') AS DECIMAL(38,18)) AS disc,
    abs({R.money_double_sql("UnitPrice")}) AS price
  FROM nulled)
SELECT OrderID, CustomerName, Email, od AS OrderDate, sd AS ShipDate, CAST(abs(q) AS INTEGER) AS Quantity,
  price AS UnitPrice, TRY_CAST(disc AS DECIMAL(10,2)) AS Discount, ShippingAddress, PostalCode, OrderStatus,
  CASE WHEN lower(trim(Quantity)) IN ('abc', 'xyz', 'test') THEN 'blocklisted_quantity'
       WHEN q IS NULL OR abs(q) >= {MAX_QUANTITY} THEN 'quantity_out_of_range'
       WHEN disc IS NULL OR disc < 0 OR disc > 100 THEN 'discount_out_of_range'
       WHEN od IS NULL OR sd IS NULL OR sd < od THEN 'ship_date_invalid'
       WHEN date_diff('day', od, sd) >= {MAX_SHIP_LAG_DAYS} THEN 'ship_lag_too_long'
       WHEN Email IS NULL THEN 'missing_email'
       WHEN CustomerName IS NULL THEN 'missing_name'
       WHEN price IS NULL THEN 'missing_price' END AS reject_reason
FROM typed"""


# DuckDB reference SQL: every screened web order with its first failed rule.
SCREENED_ORDERS_SQL = _screen_sql()
# DuckDB reference SQL: screened rows per outcome.
SCREEN_REASON_COUNTS_SQL = f"""
SELECT coalesce(reject_reason, 'clean') AS outcome, count(*) AS rows
FROM ({SCREENED_ORDERS_SQL}) AS screened GROUP BY 1"""

# DuckDB reference SQL: the per-outcome counts the written folders must hold.
SCREEN_WRITTEN_COUNTS_SQL = f"""
SELECT outcome, CASE WHEN outcome = 'clean' THEN 'clean' ELSE 'rejects' END AS output, rows
FROM ({SCREEN_REASON_COUNTS_SQL}) AS counts"""
