"""Reports over cleaned orders: sales with totals, price outliers, repeated submissions and product pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions.dates import microseconds
from scrubline.functions.text import null_if_token, title_case
from scrubline.operators.neighbours import with_neighbour
from scrubline.operators.nested import is_json_object, parse_json
from scrubline.operators.ranks import lower_median
from scrubline.plans.order_docs import DISTINCT_DOCS_SQL
from scrubline.plans.orders_flag import DEFAULT_AS_OF, FLAGGED_ORDERS_SQL, orders_flag
from scrubline.plans.orders_quarantine import QUARANTINE_MARKED_SQL, orders_quarantine
from scrubline.plans.reference_sql import initcap_sql, null_token_sql
from scrubline.session import new_work_path
from scrubline.sources.readers import read_csv
from scrubline.sources.tables import read_table
from scrubline.sources.writers import stored, write

SALES_REPORT_SCHEMA = "level string, month string, country string, rows bigint, units bigint, sales double"


def sales_report(clean: DataFrame) -> DataFrame:
    """Rows, units and sales of clean orders: in total, per month, and per month and country.

    One aggregation gives all three levels. ``level`` says which one a row belongs to, so an unknown
    month or country (NULL) can't be taken for a total. Sums are exact decimals until the last step.
    Without orders only the total remains, all zeros.
    """
    lines = clean.select(
        F.date_format("OrderDate", "yyyy-MM").alias("month"),
        title_case(null_if_token(F.trim("Country"))).alias("country"),
        F.lit(1).cast("bigint").alias("n"),
        F.col("Quantity").cast("bigint").alias("units"),
        F.coalesce(
            F.col("Quantity").cast("decimal(10,0)") * F.col("UnitPrice") * (100 - F.coalesce("Discount", F.lit(0)).cast("decimal(10,2)")),
            F.lit(0),
        ).cast("decimal(38,4)").alias("hundredfold"),
    )
    # A line of zeros makes sure that the total exists; it forms no month or country of its own.
    zero = clean.sparkSession.range(1).selectExpr(
        "cast(NULL AS string) AS month", "cast(NULL AS string) AS country", "0L AS n", "0L AS units", "cast(0 AS decimal(38,4)) AS hundredfold"
    )
    level = F.element_at(F.array(F.lit("country"), F.lit("month"), F.lit("?"), F.lit("total")), F.grouping_id().cast("int") + 1)
    totals = (
        lines.unionByName(zero)
        .groupingSets([["month", "country"], ["month"], []], "month", "country")
        .agg(
            level.alias("level"),
            F.sum("n").alias("rows"),
            F.sum("units").alias("units"),
            (F.sum("hundredfold").cast("double") / 100).alias("sales"),
        )
    )
    return totals.where("level = 'total' OR rows > 0").select("level", "month", "country", "rows", "units", "sales")


def report_order() -> list[Column]:
    """The total, then each month (unknown last): its own total above its countries (unknown last)."""
    return [F.col("level") != "total", F.asc_nulls_last("month"), F.col("level") != "month", F.asc_nulls_last("country")]


def sales_report_with_totals(spark: SparkSession, base: str, target: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the sales report of ``<base>/order_feed`` as one CSV file with a header, and return its lines in order."""
    target = target or new_work_path(spark, "sales-report")
    report = sales_report(orders_quarantine(spark, base, as_of).where(~F.col("held")))
    write(report.repartition(1).sortWithinPartitions(*report_order()), target, "csv")
    return read_csv(spark, target, SALES_REPORT_SCHEMA, header=True).orderBy(*report_order())


def price_outliers(flagged: DataFrame, factor: int = 10) -> DataFrame:
    """Rows priced at least ``factor`` times above or below their product's usual price.

    The usual price is the exact lower median of the product's prices above 0.
    """
    priced = stored(flagged.where("UnitPrice > 0").select("OrderID", "ProductID", "UnitPrice", "received_at"), "priced-orders")
    usual = lower_median(priced, "ProductID", "UnitPrice", "usual_price")
    direction = F.when(F.col("UnitPrice") >= factor * F.col("usual_price"), F.lit("high")).when(
        F.col("UnitPrice") * factor <= F.col("usual_price"), F.lit("low")
    )
    found = priced.join(usual, "ProductID").withColumn("direction", direction).where(F.col("direction").isNotNull())
    return found.select("OrderID", "ProductID", "UnitPrice", "usual_price", "direction", "received_at")


def order_price_outliers(spark: SparkSession, base: str, factor: int = 10, as_of=DEFAULT_AS_OF) -> DataFrame:
    return price_outliers(orders_flag(spark, base, as_of), factor)


def repeated_submissions(feed: DataFrame, hours: int = 24) -> DataFrame:
    """Orders for a product that the same customer had ordered under another id at most ``hours`` before.

    Copies of one order id count once, by their first landing.
    """
    orders = feed.groupBy("CustomerID", "ProductID", "OrderID").agg(F.min("received_at").alias("landed_at"))
    found = with_neighbour(orders, ["CustomerID", "ProductID"], ["landed_at", "OrderID"], ["OrderID", "landed_at"], "previous")
    apart = microseconds("landed_at") - microseconds("previous.landed_at")
    return found.where(apart <= hours * 3_600_000_000).select(
        "CustomerID",
        "ProductID",
        "OrderID",
        "landed_at",
        F.col("previous.OrderID").alias("previous_order_id"),
        F.floor(apart / 1_000_000).alias("seconds_after"),
    )


def double_submitted_orders(spark: SparkSession, base: str, hours: int = 24) -> DataFrame:
    return repeated_submissions(read_table(spark, base, "order_feed"), hours)


#: Items of a basket that one group of rows pairs with as many others; larger baskets are spread over groups.
BASKET_BLOCK = 256


def product_pairs(items: DataFrame) -> DataFrame:
    """For every two products that share a basket: the baskets with both, with each, and the lift over chance.

    ``items`` has distinct rows of ``order_id`` and ``item_id`` and is read more than once; counting its
    baskets runs an action. A large basket is cut into blocks, and each pair of blocks is joined by itself,
    so no task has to pair all its products. Every pair counts.
    """
    baskets = items.select("order_id").distinct().count()
    sizes = items.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / BASKET_BLOCK).alias("blocks"))
    dealt = items.join(sizes, "order_id").select(
        "order_id", "item_id", F.pmod(F.xxhash64("item_id"), F.col("blocks")).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"),
    )
    left = dealt.withColumnRenamed("item_id", "item_a")
    right = dealt.select("order_id", F.col("other").alias("block"), F.col("block").alias("other"), F.col("item_id").alias("item_b"))
    pairs = left.join(right, ["order_id", "block", "other"]).where("item_a < item_b")
    counted = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders"))
    single = items.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    found = counted.join(single.select(F.col("item_id").alias("item_a"), F.col("n").alias("orders_a")), "item_a").join(
        single.select(F.col("item_id").alias("item_b"), F.col("n").alias("orders_b")), "item_b"
    )
    lift = F.col("orders").cast("double") * baskets / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return found.select("item_a", "item_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Product pairs over the order documents of ``<base>/order_json``; all documents of an order are one basket."""
    lines = read_table(spark, base, "order_json").where(is_json_object("value"))
    doc = lines.select(parse_json("value").alias("doc"))
    items = doc.select(F.col("doc.order_id").alias("order_id"), F.explode("doc.order_line_items.item_id").alias("item_id"))
    return product_pairs(stored(items.where("order_id IS NOT NULL AND item_id IS NOT NULL").distinct(), "basket-items"))


# DuckDB reference SQL for the reports above.
_COUNTRY = null_token_sql("trim(Country)", ("NULL", "null", "N/A", "NaN", ""))
SALES_REPORT_SQL = f"""
WITH clean AS (
  SELECT strftime(OrderDate, '%Y-%m') AS month, trim({initcap_sql(f"({_COUNTRY})")}) AS country, Quantity,
    coalesce(CAST(Quantity AS DECIMAL(10,0)) * UnitPrice * CAST(100 - coalesce(Discount, 0) AS DECIMAL(11,2)), 0) AS hundredfold
  FROM ({QUARANTINE_MARKED_SQL}) AS marked WHERE NOT held)
SELECT 'total' AS level, NULL AS month, NULL AS country, count(*) AS rows,
  coalesce(sum(Quantity), 0)::BIGINT AS units, coalesce(sum(hundredfold), 0)::DOUBLE / 100 AS sales FROM clean
UNION ALL SELECT 'month', month, NULL, count(*), sum(Quantity)::BIGINT, sum(hundredfold)::DOUBLE / 100 FROM clean GROUP BY month
UNION ALL SELECT 'country', month, country, count(*), sum(Quantity)::BIGINT, sum(hundredfold)::DOUBLE / 100 FROM clean GROUP BY month, country
ORDER BY level <> 'total', month NULLS LAST, level <> 'month', country NULLS LAST"""

PRICE_OUTLIERS_SQL = f"""
WITH priced AS (SELECT OrderID, ProductID, UnitPrice, received_at FROM ({FLAGGED_ORDERS_SQL}) AS flagged WHERE UnitPrice > 0),
usual AS (SELECT ProductID, quantile_disc(UnitPrice, 0.5) AS usual_price FROM priced GROUP BY ProductID)
SELECT OrderID, ProductID, UnitPrice, usual_price,
  CASE WHEN UnitPrice >= 10 * usual_price THEN 'high' ELSE 'low' END AS direction, received_at
FROM priced JOIN usual USING (ProductID) WHERE UnitPrice >= 10 * usual_price OR UnitPrice * 10 <= usual_price"""

REPEATED_SUBMISSIONS_SQL = """
WITH orders AS (
  SELECT CustomerID, ProductID, OrderID, min(received_at) AS landed_at FROM order_feed GROUP BY ALL),
placed AS (
  SELECT *, lag(OrderID) OVER w AS previous_order_id, lag(landed_at) OVER w AS before FROM orders
  WINDOW w AS (PARTITION BY CustomerID, ProductID ORDER BY landed_at, OrderID))
SELECT CustomerID, ProductID, OrderID, landed_at, previous_order_id,
  (epoch_us(landed_at) - epoch_us(before)) // 1000000 AS seconds_after
FROM placed WHERE epoch_us(landed_at) - epoch_us(before) <= 86400000000"""

PRODUCT_PAIRS_SQL = f"""
WITH items AS (
  SELECT DISTINCT d.order_id AS order_id, it.item_id AS item_id FROM ({DISTINCT_DOCS_SQL}) AS docs, unnest(d.order_line_items) AS u(it)
  WHERE d.order_id IS NOT NULL AND it.item_id IS NOT NULL),
single AS (SELECT item_id, count(*) AS n FROM items GROUP BY item_id),
pairs AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS orders
  FROM items AS a JOIN items AS b ON a.order_id = b.order_id AND a.item_id < b.item_id GROUP BY ALL)
SELECT item_a, item_b, orders, x.n AS orders_a, y.n AS orders_b,
  orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM items) / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN single AS x ON item_a = x.item_id JOIN single AS y ON item_b = y.item_id"""
