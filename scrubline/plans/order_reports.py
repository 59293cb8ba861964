"""Reports over raw and flagged orders: duplicates, lateness, profiles, summaries.

Every report is an aggregation with map-side partial aggregation, so a hot
customer or product (one holds about a tenth of the feed) is combined inside
each task before anything shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions import (
    NULL_TOKENS,
    ORDER_DATE_FORMATS,
    SCREEN_DATE_FORMATS,
    SHIP_DATE_FORMATS,
    epoch_seconds_to_date,
    null_if_token,
    parse_date,
    parse_date_or_epoch,
)
from scrubline.operators.dedupe import count_copies, duplicate_keys, rows_of_conflicting_keys
from scrubline.operators.distribution import cluster_by_key, partition_profile
from scrubline.operators.profile import text_null_profile
from scrubline.operators.relational import top_k
from scrubline.plans import reference_sql as R
from scrubline.plans.orders_flag import DEFAULT_AS_OF, FLAGGED_ORDERS_SQL, RAW_ORDER_COLUMNS, orders_flag
from scrubline.plans.orders_quarantine import QUARANTINE_MARKED_SQL, orders_quarantine
from scrubline.plans.orders_screen import WEB_ORDER_COLUMNS
from scrubline.sources.tables import read_table

TEXT_COLUMNS = tuple(c for c in RAW_ORDER_COLUMNS if c not in ("OrderID", "received_at"))


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_feed").select(*RAW_ORDER_COLUMNS)


def duplicate_order_ids(spark: SparkSession, base: str) -> DataFrame:
    """Order ids left on two or more rows once exact copies are removed."""
    return duplicate_keys(_feed(spark, base).dropDuplicates(), ["OrderID"], "rows")


def order_address_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Every row of orders shipped to more than one distinct normalised address."""
    distinct = _feed(spark, base).dropDuplicates()
    norm = distinct.withColumn(
        "ShippingAddress", null_if_token(F.trim("ShippingAddress"), NULL_TOKENS)
    )
    rows = rows_of_conflicting_keys(norm, "OrderID", "ShippingAddress", "AddressCount")
    return rows.select(
        "OrderID", "CustomerID", "CustomerName", "ShippingAddress", "received_at", "AddressCount"
    )


def near_duplicate_orders(spark: SparkSession, base: str) -> DataFrame:
    """Rows that are not exact copies but match once surrounding spaces are trimmed.

    Exact copies are first combined into (row, copies); the trimmed rows are
    then grouped, so each distinct raw row is shuffled once.
    """
    copies = count_copies(_feed(spark, base), "__copies")
    trimmed = copies.withColumns({c: F.trim(c) for c in TEXT_COLUMNS})
    grouped = trimmed.groupBy(*RAW_ORDER_COLUMNS).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("__copies").alias("rows")
    )
    return grouped.where(F.col("variants") > 1).select("OrderID", "received_at", "variants", "rows")


def order_feed_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing, token, padded and non-ASCII counts per text column of the feed."""
    return text_null_profile(_feed(spark, base), TEXT_COLUMNS)


def order_dates_epoch(spark: SparkSession, base: str) -> DataFrame:
    """Order dates parsed from text, with Unix epoch seconds as a last resort."""
    feed = _feed(spark, base)
    return feed.select("OrderID", "OrderDate", parse_date_or_epoch("OrderDate").alias("order_day"))



# Date columns of the raw feed and the formats the cleaning jobs accept for each, in the order tried.
DATE_COLUMN_FORMATS = {"OrderDate": ORDER_DATE_FORMATS, "ShipDate": SHIP_DATE_FORMATS}
# Web-order date columns and the screen's formats, in the order tried.
WEB_DATE_COLUMN_FORMATS = {"OrderDate": SCREEN_DATE_FORMATS, "ShipDate": SCREEN_DATE_FORMATS}


def date_outcome(c: Column, formats) -> Column:
    """``missing`` for NULL or blank text, else the first format that parses it,
    else ``epoch_seconds`` for digit text that is a Unix time, else ``unparsed``."""
    outcome = F.when(c.isNull() | (F.trim(c) == ""), F.lit("missing"))
    for fmt in formats:
        outcome = outcome.when(F.try_to_date(c, fmt).isNotNull(), F.lit(fmt))
    return outcome.when(epoch_seconds_to_date(c).isNotNull(), F.lit("epoch_seconds")).otherwise(F.lit("unparsed"))


def date_format_profile(df: DataFrame, column_formats: dict) -> DataFrame:
    """Per date column and outcome: rows and the smallest example text.

    Shows which spellings the data really carries before date rules are
    chosen: how many values each accepted format takes first, how many only
    read as epoch seconds, and how many no rule reads. Every row counts,
    copies included. All columns are stacked from one scan and counted with a
    partial aggregation over a handful of groups.
    """
    stacked = df.select(
        F.inline(
            F.array(
                *(
                    F.struct(
                        F.lit(name).alias("column"),
                        F.col(name).alias("text"),
                        date_outcome(F.col(name), formats).alias("outcome"),
                    )
                    for name, formats in column_formats.items()
                )
            )
        )
    )
    return stacked.groupBy("column", "outcome").agg(
        F.count(F.lit(1)).alias("rows"), F.min("text").alias("example")
    )


def order_date_format_profile(spark: SparkSession, base: str) -> DataFrame:
    """Date spellings of the raw order feed under the flagging job's formats."""
    return date_format_profile(_feed(spark, base), DATE_COLUMN_FORMATS)


def web_orders_date_format_profile(spark: SparkSession, base: str) -> DataFrame:
    """Date spellings of the web orders under the screen's formats (day-first before
    month-first), to see how many screen rejects come from date text."""
    web = read_table(spark, base, "web_orders").select(*WEB_ORDER_COLUMNS)
    return date_format_profile(web, WEB_DATE_COLUMN_FORMATS)

def late_order_rows(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    """Rows that landed more than ``days`` after their order date."""
    feed = _feed(spark, base)
    dated = feed.select(
        "OrderID",
        parse_date("OrderDate", ORDER_DATE_FORMATS).alias("OrderDate"),
        "received_at",
    ).withColumn("days_late", F.datediff(F.to_date("received_at"), F.col("OrderDate")))
    return dated.where(F.col("OrderDate").isNotNull() & (F.col("days_late") > days))


def customer_quality_summary(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer, flagged order rows counted by flag."""
    flagged = orders_flag(spark, base, as_of)
    return flagged.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("Status") == "FAIL").alias("duplicate_id_rows"),
        F.count_if(F.col("Shipping_Status") != "PASS").alias("bad_ship_rows"),
        F.count_if(F.col("address_missing_flag")).alias("missing_address_rows"),
        F.count_if(F.col("PostalCodeFlag")).alias("missing_postal_rows"),
        F.count_if(F.col("quantity_outlier_flag") == "EXTREME_OUTLIER").alias("extreme_quantity_rows"),
    )


def daily_quality_report(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per order day (NULL dates as one group): rows, held rows and held share."""
    marked = orders_quarantine(spark, base, as_of)
    daily = marked.groupBy("OrderDate").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("held")).alias("held_rows")
    )
    return daily.withColumn("held_share", F.col("held_rows") / F.col("rows"))


def top_orders_by_value(spark: SparkSession, base: str, k: int = 10, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The ``k`` flagged rows with the highest quantity x unit price."""
    flagged = orders_flag(spark, base, as_of).where(F.col("UnitPrice").isNotNull())
    valued = flagged.select(
        "OrderID", "CustomerID", "Quantity", "UnitPrice",
        (F.col("Quantity").cast("decimal(10,0)") * F.col("UnitPrice")).cast("decimal(21,2)").alias("line_value"),
        "received_at",
    )
    return top_k(valued, k, [F.col("line_value").desc(), F.col("OrderID").asc(), F.col("received_at").asc()])


def product_sales_summary(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per product: rows, units and unit price range over flagged rows."""
    flagged = orders_flag(spark, base, as_of)
    return flagged.groupBy("ProductID").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("Quantity").cast("bigint")).alias("units"),
        F.avg(F.col("UnitPrice").cast("double")).alias("price_avg"),
        F.min("UnitPrice").alias("price_min"),
        F.max("UnitPrice").alias("price_max"),
    )


def approx_distinct_customers_daily(spark: SparkSession, base: str, lg_config_k: int = 14) -> DataFrame:
    """Per landing day: exact rows and a sketch estimate of distinct customers.

    The DataSketches HLL sketch (``hll_sketch_agg``) is built per task and
    merged after the shuffle, so state per day stays a few kilobytes however
    many rows the day holds. Small days are counted nearly exactly (the sketch
    keeps a list of hashes until it fills), and ``lg_config_k`` 14 puts the
    relative standard error of large days under 1%. HyperLogLog++
    (``approx_count_distinct``) misses by several percent on days with only a
    few dozen customers, so it is not used here.
    """
    feed = _feed(spark, base)
    return feed.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("CustomerID", lg_config_k)).alias("customers"),
    )


def approx_price_percentiles(
    spark: SparkSession, base: str, accuracy: int = 10000, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Per product: exact count and approximate 50th, 90th and 99th percentile prices.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    1/accuracy of the group size) and merges sketches across tasks, so a hot
    product never needs its prices gathered in one place.
    """
    flagged = orders_flag(spark, base, as_of).where(F.col("UnitPrice").isNotNull())
    q = F.percentile_approx("UnitPrice", [0.5, 0.9, 0.99], accuracy)
    agg = flagged.groupBy("ProductID").agg(F.count(F.lit(1)).alias("prices"), q.alias("__q"))
    return agg.select(
        "ProductID", "prices",
        F.col("__q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("__q")[1].cast("decimal(10,2)").alias("p90"),
        F.col("__q")[2].cast("decimal(10,2)").alias("p99"),
    )


# Literal order status lookup: (status, status_code, is_final).
ORDER_STATUS_ROWS = [
    ("Delivered", 1, True),
    ("Shipped", 2, False),
    ("Pending", 3, False),
    ("Out for Delivery", 4, False),
    ("Cancelled", 5, True),
    ("Returned", 6, True),
]


def order_status_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Raw order rows joined to the literal status table (exact, case-sensitive match).

    The lookup is a fixed six-row literal, so broadcasting it is bounded.
    """
    status = spark.createDataFrame(ORDER_STATUS_ROWS, "status string, status_code int, is_final boolean")
    feed = _feed(spark, base).select("OrderID", "OrderStatus")
    joined = feed.join(F.broadcast(status), feed["OrderStatus"] == status["status"], "left")
    return joined.select("OrderID", "OrderStatus", "status_code", "is_final")


def orders_union_sources(spark: SparkSession, base: str) -> DataFrame:
    """Wide feed rows then web rows on their common columns, tagged by source."""
    feed = _feed(spark, base).select(
        F.col("OrderID").cast("string").alias("OrderID"), *WEB_ORDER_COLUMNS[1:]
    ).withColumn("source", F.lit("feed"))
    web = read_table(spark, base, "web_orders").select(*WEB_ORDER_COLUMNS).withColumn("source", F.lit("web"))
    return feed.union(web)


def web_orders_exact_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """Distinct whole rows of the web orders, each with its number of copies."""
    return count_copies(read_table(spark, base, "web_orders").select(*WEB_ORDER_COLUMNS), "copies")


def orders_cluster_by_customer(spark: SparkSession, base: str, n: int = 16) -> DataFrame:
    """All feed rows in ``n`` partitions clustered by customer, tagged with the partition."""
    return cluster_by_key(_feed(spark, base), n, "CustomerID", "bucket")


def orders_partition_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows per physical partition of the feed as read, with each partition's share."""
    return partition_profile(_feed(spark, base))


def product_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Products sold under more than one spelling of their name.

    ``spellings`` counts distinct non-NULL names as stored; ``names`` counts them
    after trimming spaces and lower-casing, so ``names`` over 1 is a real
    catalogue conflict while ``names`` of 1 is padding or case only.
    ``null_rows`` counts the product's rows with no name and ``rows`` all of
    them. Rows are first reduced to distinct (product, name) pairs with their
    row counts, combined inside each task, so a hot product moves one row per
    task and name.
    """
    pairs = _feed(spark, base).groupBy("ProductID", "ProductName").agg(F.count(F.lit(1)).alias("n"))
    per_product = pairs.groupBy("ProductID").agg(
        F.count("ProductName").alias("spellings"),
        F.count_distinct(F.lower(F.trim("ProductName"))).alias("names"),
        F.sum(F.when(F.col("ProductName").isNull(), F.col("n")).otherwise(F.lit(0))).alias("null_rows"),
        F.sum("n").alias("rows"),
    )
    return per_product.where(F.col("spellings") > 1)


def customer_email_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Customers whose order rows carry more than one distinct email address.

    Addresses are compared with spaces trimmed and in lower case; null tokens
    count as missing. ``emails`` is the number of distinct addresses and
    ``rows`` the customer's rows that carry one. The (customer, address) pairs
    are combined inside each task first, so the hot customer costs one row per
    task and address.
    """
    email = F.lower(null_if_token(F.trim("Email"), NULL_TOKENS))
    pairs = (
        _feed(spark, base)
        .select("CustomerID", email.alias("email"))
        .where(F.col("email").isNotNull())
        .groupBy("CustomerID", "email")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_customer = pairs.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("emails"), F.sum("n").alias("rows")
    )
    return per_customer.where(F.col("emails") > 1)



def customer_latest_contact(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: the most recently landed usable email and shipping address.

    Text is trimmed and null tokens count as missing; emails are lower-cased.
    The address fields (street, city, country, postal code) come together from
    the latest row that has a street. On equal arrival times the larger text
    wins, so the choice is the same on every run. ``rows`` and
    ``last_received`` cover all of the customer's rows, copies included.

    Each choice is a ``max`` over a struct led by the arrival time, which is
    combined inside each task before the shuffle on the customer, so a
    customer with a third of all rows never gathers them in one place.
    """
    def clean(c: str) -> Column:
        return null_if_token(F.trim(c), NULL_TOKENS)

    email = F.lower(clean("Email"))
    street = clean("ShippingAddress")
    latest_email = F.max(F.when(email.isNotNull(), F.struct(F.col("received_at").alias("at"), email.alias("v"))))
    latest_address = F.max(
        F.when(
            street.isNotNull(),
            F.struct(
                F.col("received_at").alias("at"),
                street.alias("street"),
                clean("City").alias("city"),
                clean("Country").alias("country"),
                clean("PostalCode").alias("postal"),
            ),
        )
    )
    per_customer = _feed(spark, base).groupBy("CustomerID").agg(
        latest_email.alias("e"),
        latest_address.alias("a"),
        F.count(F.lit(1)).alias("rows"),
        F.max("received_at").alias("last_received"),
    )
    return per_customer.select(
        "CustomerID",
        F.col("e.v").alias("Email"),
        F.col("e.at").alias("email_received_at"),
        F.col("a.street").alias("ShippingAddress"),
        F.col("a.city").alias("City"),
        F.col("a.country").alias("Country"),
        F.col("a.postal").alias("PostalCode"),
        F.col("a.at").alias("address_received_at"),
        "rows",
        "last_received",
    )

# DuckDB reference SQL for the reports above (default parameters).
_RAW = ", ".join(RAW_ORDER_COLUMNS)

DUPLICATE_ORDER_IDS_SQL = f"""
SELECT OrderID, count(*) AS rows FROM (SELECT DISTINCT {_RAW} FROM order_feed) AS d
GROUP BY OrderID HAVING count(*) > 1"""

ADDRESS_CONFLICTS_SQL = f"""
WITH d AS (
  SELECT OrderID, CustomerID, CustomerName,
    {R.null_token_sql("trim(ShippingAddress)", NULL_TOKENS)} AS ShippingAddress, received_at
  FROM (SELECT DISTINCT {_RAW} FROM order_feed) AS x),
n AS (SELECT OrderID, count(DISTINCT ShippingAddress) AS AddressCount FROM d GROUP BY OrderID
      HAVING count(DISTINCT ShippingAddress) > 1)
SELECT d.OrderID, CustomerID, CustomerName, ShippingAddress, received_at, AddressCount
FROM d JOIN n USING (OrderID)"""

NEAR_DUPLICATE_ORDERS_SQL = f"""
WITH copies AS (SELECT {_RAW}, count(*) AS n FROM order_feed GROUP BY ALL),
trimmed AS (
  SELECT OrderID, received_at, {", ".join(f"trim({c}) AS {c}" for c in TEXT_COLUMNS)}, n FROM copies)
SELECT OrderID, received_at, count(*) AS variants, sum(n)::BIGINT AS rows
FROM trimmed GROUP BY OrderID, received_at, {", ".join(TEXT_COLUMNS)} HAVING count(*) > 1"""

FEED_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS sql_nulls,
  count(*) FILTER (WHERE trim({c}) IN {R.tokens_sql(NULL_TOKENS)}) AS null_tokens,
  count(*) FILTER (WHERE {c} <> trim({c})) AS padded,
  count(*) FILTER (WHERE regexp_matches({c}, '[^\\x00-\\x7F]')) AS non_ascii
FROM order_feed"""
    for c in TEXT_COLUMNS
)

ORDER_DATES_EPOCH_SQL = f"""
SELECT OrderID, OrderDate,
  coalesce({R.date_sql("OrderDate", ("yyyy-MM-dd", "MM/dd/yyyy", "yyyy/MM/dd", "dd-MM-yyyy"))},
           CASE WHEN regexp_full_match(OrderDate, '[0-9]+')
                THEN DATE '1970-01-01' + CAST(floor(CAST(OrderDate AS HUGEINT) / 86400) AS INTEGER) END)
    AS order_day
FROM order_feed"""

LATE_ORDER_ROWS_SQL = f"""
SELECT OrderID, OrderDate, received_at, days_late FROM (
  SELECT OrderID, {R.date_sql("OrderDate", ORDER_DATE_FORMATS)} AS OrderDate, received_at,
    CAST(date_diff('day', {R.date_sql("OrderDate", ORDER_DATE_FORMATS)}, CAST(received_at AS DATE)) AS INTEGER)
      AS days_late
  FROM order_feed) AS x
WHERE OrderDate IS NOT NULL AND days_late > 7"""

CUSTOMER_QUALITY_SUMMARY_SQL = f"""
SELECT CustomerID, count(*) AS rows,
  count(*) FILTER (WHERE Status = 'FAIL') AS duplicate_id_rows,
  count(*) FILTER (WHERE Shipping_Status <> 'PASS') AS bad_ship_rows,
  count(*) FILTER (WHERE address_missing_flag) AS missing_address_rows,
  count(*) FILTER (WHERE PostalCodeFlag) AS missing_postal_rows,
  count(*) FILTER (WHERE quantity_outlier_flag = 'EXTREME_OUTLIER') AS extreme_quantity_rows
FROM ({FLAGGED_ORDERS_SQL}) AS f GROUP BY CustomerID"""

DAILY_QUALITY_REPORT_SQL = f"""
SELECT OrderDate, count(*) AS rows, count(*) FILTER (WHERE held) AS held_rows,
  count(*) FILTER (WHERE held) / count(*) AS held_share
FROM ({QUARANTINE_MARKED_SQL}) AS m GROUP BY OrderDate"""

TOP_ORDERS_BY_VALUE_SQL = f"""
SELECT OrderID, CustomerID, Quantity, UnitPrice,
  CAST(CAST(Quantity AS DECIMAL(10,0)) * UnitPrice AS DECIMAL(21,2)) AS line_value, received_at
FROM ({FLAGGED_ORDERS_SQL}) AS f WHERE UnitPrice IS NOT NULL
ORDER BY line_value DESC, OrderID, received_at LIMIT 10"""

PRODUCT_SALES_SUMMARY_SQL = f"""
SELECT ProductID, count(*) AS rows, sum(Quantity)::BIGINT AS units,
  avg(CAST(UnitPrice AS DOUBLE)) AS price_avg, min(UnitPrice) AS price_min, max(UnitPrice) AS price_max
FROM ({FLAGGED_ORDERS_SQL}) AS f GROUP BY ProductID"""

ORDER_STATUS_LOOKUP_SQL = """
SELECT OrderID, OrderStatus, s.status_code, s.is_final
FROM order_feed LEFT JOIN (VALUES ('Delivered', 1, true), ('Shipped', 2, false), ('Pending', 3, false),
  ('Out for Delivery', 4, false), ('Cancelled', 5, true), ('Returned', 6, true))
  AS s(status, status_code, is_final) ON OrderStatus = s.status"""

_WEB = ", ".join(WEB_ORDER_COLUMNS)
ORDERS_UNION_SOURCES_SQL = f"""
SELECT CAST(OrderID AS VARCHAR) AS OrderID, {", ".join(WEB_ORDER_COLUMNS[1:])}, 'feed' AS source
FROM order_feed
UNION ALL
SELECT {_WEB}, 'web' AS source FROM web_orders"""

WEB_ORDERS_EXACT_DEDUPE_SQL = f"SELECT {_WEB}, count(*) AS copies FROM web_orders GROUP BY ALL"

PRODUCT_NAME_VARIANTS_SQL = """
SELECT ProductID, count(DISTINCT ProductName) AS spellings,
  count(DISTINCT lower(trim(ProductName))) AS names,
  count(*) FILTER (WHERE ProductName IS NULL) AS null_rows, count(*) AS rows
FROM order_feed GROUP BY ProductID HAVING count(DISTINCT ProductName) > 1"""

CUSTOMER_EMAIL_CONFLICTS_SQL = f"""
WITH e AS (SELECT CustomerID, lower({R.null_token_sql("trim(Email)", NULL_TOKENS)}) AS email FROM order_feed)
SELECT CustomerID, count(DISTINCT email) AS emails, count(email) AS rows
FROM e GROUP BY CustomerID HAVING count(DISTINCT email) > 1"""


def _date_outcome_sql(col: str, formats) -> str:
    whens = " ".join(
        f"WHEN regexp_full_match({col}, '{R.DATE_SHAPES[f][0]}') "
        f"AND try_strptime({col}, '{R.DATE_SHAPES[f][1]}') IS NOT NULL THEN '{f}'"
        for f in formats
    )
    epoch = (
        f"regexp_full_match({col}, '[0-9]+') "
        f"AND floor(TRY_CAST({col} AS DECIMAL(38,0)) / 86400) <= 2932896"
    )
    return (
        f"CASE WHEN {col} IS NULL OR trim({col}) = '' THEN 'missing' {whens} "
        f"WHEN {epoch} THEN 'epoch_seconds' ELSE 'unparsed' END"
    )


def _date_format_profile_sql(table: str, column_formats: dict) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS column, {_date_outcome_sql(name, formats)} AS outcome, "
        f"count(*) AS rows, min({name}) AS example FROM {table} GROUP BY 2"
        for name, formats in column_formats.items()
    )


# DuckDB reference SQL: rows and smallest example per date column and parse outcome.
DATE_FORMAT_PROFILE_SQL = _date_format_profile_sql("order_feed", DATE_COLUMN_FORMATS)
WEB_DATE_FORMAT_PROFILE_SQL = _date_format_profile_sql("web_orders", WEB_DATE_COLUMN_FORMATS)


def _customer_latest_contact_sql() -> str:
    def clean(c: str) -> str:
        return R.null_token_sql(f"trim({c})", NULL_TOKENS)

    return f"""
WITH f AS (
  SELECT CustomerID, received_at, lower({clean("Email")}) AS email, {clean("ShippingAddress")} AS street,
    {clean("City")} AS city, {clean("Country")} AS country, {clean("PostalCode")} AS postal
  FROM order_feed),
c AS (SELECT CustomerID, count(*) AS rows, max(received_at) AS last_received FROM f GROUP BY CustomerID),
e AS (
  SELECT CustomerID, email, received_at AS email_received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY received_at DESC, email DESC) AS rn
    FROM f WHERE email IS NOT NULL) AS ranked WHERE rn = 1),
a AS (
  SELECT CustomerID, street, city, country, postal, received_at AS address_received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY received_at DESC, street DESC,
      city DESC NULLS LAST, country DESC NULLS LAST, postal DESC NULLS LAST) AS rn
    FROM f WHERE street IS NOT NULL) AS ranked WHERE rn = 1)
SELECT c.CustomerID, e.email AS Email, e.email_received_at, a.street AS ShippingAddress, a.city AS City,
  a.country AS Country, a.postal AS PostalCode, a.address_received_at, c.rows, c.last_received
FROM c LEFT JOIN e ON c.CustomerID = e.CustomerID LEFT JOIN a ON c.CustomerID = a.CustomerID"""


# DuckDB reference SQL: per customer, the latest usable email and address by arrival.
CUSTOMER_LATEST_CONTACT_SQL = _customer_latest_contact_sql()
