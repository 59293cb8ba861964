"""Clean orders for outsiders: customers under pseudonyms, and no row that singles out a small group."""

from __future__ import annotations

import hmac
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions.text import NULL_TOKENS, null_if_token, title_case
from scrubline.functions.user import apply_scalar
from scrubline.plans.orders_flag import DEFAULT_AS_OF
from scrubline.plans.orders_quarantine import QUARANTINE_MARKED_SQL, orders_quarantine
from scrubline.plans.reference_sql import initcap_sql, null_token_sql
from scrubline.sources.writers import stored

#: What outsiders could know about a customer: rows that agree in all of it form a group.
GROUP = ("country", "area", "order_month")


def pseudonym(c: Column | str, secret: bytes) -> Column:
    """A keyed digest (HMAC-SHA-256) of a text: one per text, and no one can work it out without ``secret``.

    This is a Python function, because SQL functions would show the secret in every plan and event log.
    """

    def digest(text: str | None) -> str | None:
        return None if text is None else hmac.new(secret, text.encode(), "sha256").hexdigest()

    return apply_scalar(digest, c, "string")


def hide_small_groups(rows: DataFrame, k: int) -> DataFrame:
    """``rows`` where every group of equal country, area and month (NULLs equal) has at least ``k`` customers.

    Smaller groups lose their area first. Groups that are still too small after that are left out. Customers are
    counted over the distinct members of each group, so the rows themselves are joined once, to one row per group.
    """
    rows = rows.withColumn("group", F.struct(*GROUP))
    members = stored(rows.select("group", "customer").distinct(), "group-members")
    large = F.count_distinct("customer") >= k
    without_area = F.col("group").withField("area", F.lit(None).cast("string"))
    groups = members.groupBy("group").agg(large.alias("large")).select(
        "group", F.when(F.col("large"), F.col("group")).otherwise(without_area).alias("shown")
    )
    kept = members.join(groups, "group").groupBy("shown").agg(large.alias("large")).where("large").select("shown")
    released = rows.join(groups.join(kept, "shown"), "group")
    return released.withColumn("area", F.col("shown.area")).drop("group", "shown")


def anonymise_orders(clean: DataFrame, secret: bytes, k: int = 5) -> DataFrame:
    """Clean orders without personal data, in groups of at least ``k`` customers each.

    Only pseudonyms reach the written intermediate tables.
    """
    postal = null_if_token(F.trim("PostalCode"))
    rows = clean.select(
        pseudonym("CustomerID", secret).alias("customer"),
        F.date_format("OrderDate", "yyyy-MM").alias("order_month"),
        title_case(null_if_token(F.trim("Country"))).alias("country"),
        F.substring(postal, 1, 1).alias("area"),
        "ProductID", "Quantity", "UnitPrice", "Discount",
    )
    released = hide_small_groups(stored(rows, "orders-under-pseudonyms"), k)
    return released.select("customer", "order_month", "country", "area", "ProductID", "Quantity", "UnitPrice", "Discount")


def orders_anonymised_release(
    spark: SparkSession, base: str, secret: bytes | None = None, k: int = 5, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """The clean orders of ``<base>/order_feed`` for release.

    Releases with the same ``secret`` give a customer the same pseudonym. Without one, a new secret is drawn and
    forgotten, so that no one can link this release to another.
    """
    clean = orders_quarantine(spark, base, as_of).where(~F.col("held"))
    return anonymise_orders(clean, secret or secrets.token_bytes(32), k)


_COUNTRY_SQL = initcap_sql(f"({null_token_sql('trim(Country)', NULL_TOKENS)})")

# DuckDB reference SQL: the released rows for groups of five, with CustomerID in place of the pseudonym.
RELEASED_GROUPS_SQL = f"""
WITH clean AS (
  SELECT CustomerID, strftime(OrderDate, '%Y-%m') AS order_month, trim({_COUNTRY_SQL}) AS country,
    substring({null_token_sql("trim(PostalCode)", NULL_TOKENS)}, 1, 1) AS area, ProductID, Quantity, UnitPrice, Discount
  FROM ({QUARANTINE_MARKED_SQL}) AS marked WHERE NOT held),
sized AS (
  SELECT clean.* REPLACE (CASE WHEN customers >= 5 THEN area END AS area)
  FROM clean JOIN (SELECT country AS c, area AS a, order_month AS m, count(DISTINCT CustomerID) AS customers FROM clean GROUP BY ALL) AS groups
    ON country IS NOT DISTINCT FROM c AND area IS NOT DISTINCT FROM a AND order_month IS NOT DISTINCT FROM m)
SELECT sized.*
FROM sized JOIN (SELECT country AS c, area AS a, order_month AS m FROM sized GROUP BY ALL HAVING count(DISTINCT CustomerID) >= 5) AS groups
  ON country IS NOT DISTINCT FROM c AND area IS NOT DISTINCT FROM a AND order_month IS NOT DISTINCT FROM m"""
