"""What data owners check: one list of all refused rows, every repaired value, and odd landing volumes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.operators.dedupe import dedupe_exact
from scrubline.operators.relational import union_all
from scrubline.plans.employees import EMPLOYEE_REJECTS_SQL, employee_rejects
from scrubline.plans.order_docs import BAD_LINES_SQL, bad_order_lines
from scrubline.plans.orders_flag import DEFAULT_AS_OF, RAW_ORDER_COLUMNS, repair_and_flag
from scrubline.plans.orders_quarantine import QUARANTINE_MARKED_SQL, orders_quarantine
from scrubline.plans.orders_screen import SCREENED_ORDERS_SQL, orders_screen
from scrubline.plans.staff_files import split_malformed, staff_lines
from scrubline.sources.tables import read_table
from scrubline.sources.writers import stored


def quality_issue_register(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every row that a cleaning job over ``<base>`` rejects or holds, with its source and reason, from one written table."""
    held_because = (
        F.when(F.col("Status") == "FAIL", F.lit("duplicate_order_id"))
        .when(F.col("Shipping_Status") != "PASS", F.lit("ship_date"))
        .when(F.col("address_missing_flag"), F.lit("missing_address"))
        .when(F.col("PostalCodeFlag"), F.lit("missing_postal_code"))
        .otherwise(F.lit("extreme_quantity"))
    )

    def issues(source: str, rows: DataFrame, record: str, reason: Column) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), F.col(record).cast("string").alias("record"), reason.alias("reason"))

    _, malformed = split_malformed(staff_lines(spark, base, "permissive"))
    register = [
        issues("orders", orders_quarantine(spark, base, as_of).where("held"), "OrderID", held_because),
        issues("web_orders", orders_screen(spark, base).where("reject_reason IS NOT NULL"), "OrderID", F.col("reject_reason")),
        issues("employees", employee_rejects(read_table(spark, base, "staff_raw")), "EmployeeID", F.col("reject_reason")),
        issues("order_documents", bad_order_lines(read_table(spark, base, "order_json")), "value", F.col("reason")),
        issues("staff_lines", malformed, "line", F.lit("malformed")),
    ]
    return stored(union_all(register), "quality-issues")


REPAIRED_COLUMNS = (
    "CustomerName", "Email", "OrderDate", "ShipDate", "Quantity", "UnitPrice", "Discount", "ShippingAddress", "OrderStatus",
)
NUMBER_COLUMNS = ("Quantity", "UnitPrice", "Discount")


def _plain_number(text: Column) -> Column:
    """A plain decimal number without needless zeros, so that equal numbers have equal text; NULL for other text."""
    short = F.regexp_replace(F.regexp_replace(text, r"^(-?)0+(?=[0-9])", "$1"), r"(\.[0-9]*?)0+$", "$1")
    short = F.regexp_replace(short, r"\.$", "")
    return F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), F.when(short == "-0", F.lit("0")).otherwise(short))


def repair_log(raw: DataFrame, as_of=None) -> DataFrame:
    """One row per distinct raw order row and value that the flagging job changes, with the text before and after.

    Plain numbers are compared by value. Rows are repaired and compared in one pass, without a join.
    """
    distinct = dedupe_exact(raw.select(*RAW_ORDER_COLUMNS))
    before = F.struct(*(F.col(c).cast("string").alias(c) for c in REPAIRED_COLUMNS)).alias("before")
    repaired = repair_and_flag(distinct.select("*", before, F.lit("PASS").alias("Status")), as_of, keep=["before"])

    def change(name: str) -> Column:
        old, new = F.col(f"before.{name}"), F.col(name).cast("string")
        same = old.eqNullSafe(new)
        if name in NUMBER_COLUMNS:
            same |= F.coalesce(_plain_number(old) == _plain_number(new), F.lit(False))
        return F.struct(F.lit(name).alias("column_name"), old.alias("before"), new.alias("after"), same.alias("same"))

    changes = repaired.select("OrderID", "received_at", F.inline(F.array(*map(change, REPAIRED_COLUMNS))))
    return changes.where("NOT same").drop("same")


def orders_repair_log(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The repair log of ``<base>/order_feed``, from the table it is written to."""
    return stored(repair_log(read_table(spark, base, "order_feed"), as_of), "repair-log")


WEEKS = 7


def volume_alerts(feed: DataFrame, factor: float = 2) -> DataFrame:
    """Rows landed on every day from the first to the last, against the median of the same weekday in the weeks before.

    Days without rows count as 0. A day with fewer than seven such weeks behind it has no usual number.
    """
    landed = feed.groupBy(F.col("received_at").cast("date").alias("landed_on")).agg(F.count(F.lit(1)).alias("rows"))
    span = landed.agg(F.min("landed_on").alias("first"), F.max("landed_on").alias("last"))
    days = span.where("first IS NOT NULL").select("first", F.explode(F.sequence("first", "last")).alias("landed_on"))
    weeks = F.explode(F.array(*(F.date_add("landed_on", 7 * week) for week in range(1, WEEKS + 1))))
    past = landed.select(weeks.alias("landed_on"), "rows").groupBy("landed_on").agg(F.collect_list("rows").alias("past"))
    found = days.join(landed, "landed_on", "left").join(past, "landed_on", "left")
    known = F.coalesce("past", F.expr("cast(array() AS array<bigint>)"))
    filled = F.sort_array(F.concat(known, F.array_repeat(F.lit(0).cast("bigint"), WEEKS - F.size(known))))
    usual = F.when(F.date_sub("landed_on", 7 * WEEKS) >= F.col("first"), filled[WEEKS // 2])
    found = found.select("landed_on", F.coalesce("rows", F.lit(0)).alias("rows"), usual.alias("usual_rows"))
    outcome = (
        F.when(F.col("usual_rows").isNull(), F.lit("no_history"))
        .when(F.col("rows") * factor < F.col("usual_rows"), F.lit("low"))
        .when(F.col("rows") > F.col("usual_rows") * factor, F.lit("high"))
        .otherwise(F.lit("normal"))
    )
    return found.withColumn("outcome", outcome)


def landing_volume_alerts(spark: SparkSession, base: str, factor: float = 2) -> DataFrame:
    return volume_alerts(read_table(spark, base, "order_feed"), factor)


# DuckDB reference SQL. The register leaves out the CSV lines, which DuckDB can't judge by the same rules.
QUALITY_ISSUES_SQL = f"""
SELECT 'orders' AS source, CAST(OrderID AS VARCHAR) AS record,
  CASE WHEN Status = 'FAIL' THEN 'duplicate_order_id' WHEN Shipping_Status <> 'PASS' THEN 'ship_date'
       WHEN address_missing_flag THEN 'missing_address' WHEN PostalCodeFlag THEN 'missing_postal_code'
       ELSE 'extreme_quantity' END AS reason
FROM ({QUARANTINE_MARKED_SQL}) AS marked WHERE held
UNION ALL SELECT 'web_orders', OrderID, reject_reason FROM ({SCREENED_ORDERS_SQL}) AS screened WHERE reject_reason IS NOT NULL
UNION ALL SELECT 'employees', EmployeeID, reject_reason FROM ({EMPLOYEE_REJECTS_SQL}) AS rejects
UNION ALL SELECT 'order_documents', value, reason FROM ({BAD_LINES_SQL}) AS lines"""

VOLUME_ALERTS_SQL = """
WITH landed AS (SELECT CAST(received_at AS DATE) AS day, count(*) AS n FROM order_feed GROUP BY 1),
days AS (
  SELECT CAST(unnest(generate_series((SELECT min(day) FROM landed), (SELECT max(day) FROM landed), INTERVAL 1 DAY)) AS DATE) AS day),
filled AS (SELECT day, coalesce(n, 0) AS rows FROM days LEFT JOIN landed USING (day)),
compared AS (
  SELECT a.day, a.rows, CASE WHEN count(b.day) = 7 THEN CAST(median(b.rows) AS BIGINT) END AS usual_rows
  FROM filled AS a LEFT JOIN filled AS b ON b.day < a.day AND a.day - b.day <= 49 AND (a.day - b.day) % 7 = 0 GROUP BY ALL)
SELECT day AS landed_on, rows, usual_rows,
  CASE WHEN usual_rows IS NULL THEN 'no_history' WHEN rows * 2 < usual_rows THEN 'low'
       WHEN rows > usual_rows * 2 THEN 'high' ELSE 'normal' END AS outcome
FROM compared"""
