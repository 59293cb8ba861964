"""Queries without one fixed answer: sketches, physical layout and JSON text.

Each is checked against a brute-force computation of what it promises, on the
shared tables and on a small table the test builds with awkward rows.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import duck_views, rows_of, sql_rows
from scrubline.operators.distribution import cluster_by_key, shrink
from scrubline.plans import order_reports, orders_flag, staff

FOLDERS = ["sf0.01", "odd"]


def _built_feed(spark, folder: str) -> str:
    """Write a small order_feed under ``folder`` and return the folder.

    Made-up rows: one customer holds most rows, prices repeat, a NULL and a
    padded customer id, and one price per product for a lone product.
    """
    rows = []
    day = dt.datetime(2025, 3, 1, 10, 0)
    for i in range(60):
        customer = "C000000007" if i % 3 else f"C{i:09d}"
        rows.append(
            (i // 2, customer, "Ann", "a@x.io", "2025-03-01", "2025-03-04", f"P{i % 4:05d}", "Pen",
             str(1 + i % 5), f"{10 + (i % 7)}.50", "5", "card", "1 Main St", "Oslo", "Norway",
             "01234", "Shipped", day + dt.timedelta(days=i % 3))
        )
    rows.append((900, None, "Bo", None, "2025-03-02", None, "P00009", "Cup", "two", "$3.00", None,
                 None, None, None, None, None, "Pending", day))
    rows.append((901, " C000000007 ", "Bo", None, "2025-03-02", None, "P00009", "Cup", "1", "NaN",
                 None, None, None, None, None, None, None, day))
    df = spark.createDataFrame(rows, orders_flag.RAW_ORDER_SCHEMA)
    df.write.mode("overwrite").parquet(os.path.join(folder, "order_feed.parquet"))
    return folder


@pytest.fixture(params=FOLDERS + ["built"])
def feed_dir(request, spark, data_root, tmp_path):
    if request.param == "built":
        return _built_feed(spark, str(tmp_path))
    return os.path.join(data_root, request.param)


def test_distinct_customers_estimate(spark, feed_dir):
    got = {r[0]: (r[1], r[2]) for r in rows_of(order_reports.approx_distinct_customers_daily(spark, feed_dir))}
    con = duck_views(feed_dir)
    want = sql_rows(con, """
        SELECT CAST(received_at AS DATE), count(*), count(DISTINCT CustomerID)
        FROM order_feed GROUP BY 1""")
    assert len(got) == len(want)
    for day, rows, customers in want:
        est_rows, est_customers = got[day]
        assert est_rows == rows
        assert abs(est_customers - customers) <= 0.05 * customers, (day, est_customers, customers)


def _rank_within(sorted_values, value, q: float) -> bool:
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_price_percentiles_by_rank(spark, feed_dir):
    got = rows_of(order_reports.approx_price_percentiles(spark, feed_dir))
    con = duck_views(feed_dir)
    prices = defaultdict(list)
    for product, price in sql_rows(
        con, f"SELECT ProductID, UnitPrice FROM ({orders_flag.FLAGGED_ORDERS_SQL}) AS f "
        "WHERE UnitPrice IS NOT NULL"
    ):
        prices[product].append(price)
    assert sorted(r[0] for r in got) == sorted(prices)
    for product, count, p50, p90, p99 in got:
        values = sorted(prices[product])
        assert count == len(values)
        for q, p in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert _rank_within(values, p, q), (product, q, p)


def test_cluster_by_customer_layout(spark, feed_dir):
    n = 16
    df = order_reports.orders_cluster_by_customer(spark, feed_dir, n)
    assert df.rdd.getNumPartitions() == n
    got = rows_of(df)
    buckets = defaultdict(set)
    for r in got:
        assert 0 <= r[-1] < n
        buckets[r[1]].add(r[-1])
    assert all(len(b) == 1 for b in buckets.values())
    # The tag names the partition the row sits in.
    tagged = df.select((F.col("bucket") == F.spark_partition_id()).alias("same")).distinct()
    assert [r[0] for r in tagged.collect()] == [True]
    feed = spark.read.parquet(os.path.join(feed_dir, "order_feed.parquet"))
    assert Counter(r[:-1] for r in got) == Counter(rows_of(feed.select(*orders_flag.RAW_ORDER_COLUMNS)))


def test_a_common_key_gets_a_partition_to_itself(spark):
    keys = [*["hot"] * 1000, *[None] * 800, *(f"k{i % 300}" for i in range(2200))]
    dealt = cluster_by_key(spark.createDataFrame([(k,) for k in keys], "key string"), 4, "key")
    sizes, places = Counter(), defaultdict(set)
    for key, bucket in dealt.collect():
        sizes[bucket] += 1
        places[key].add(bucket)
    assert sum(sizes.values()) == len(keys) and len(places) == 302 and {len(p) for p in places.values()} == {1}
    assert max(sizes.values()) < 1200
    assert cluster_by_key(dealt.limit(0).select("key"), 4, "key").count() == 0


def test_partition_profile_counts_every_row(spark, feed_dir):
    got = rows_of(order_reports.orders_partition_profile(spark, feed_dir))
    total = spark.read.parquet(os.path.join(feed_dir, "order_feed.parquet")).count()
    assert sum(r[1] for r in got) == total
    assert len({r[0] for r in got}) == len(got)
    assert math.isclose(sum(r[2] for r in got), 1.0, rel_tol=1e-9)


def _built_staff(spark, folder: str) -> str:
    """Write a small staff table: NULLs in every nullable column, odd text."""
    rows = [
        (1, 10, "Ann", 30, "F", 5000.5, dt.date(2020, 1, 31)),
        (2, None, None, None, None, None, None),
        (3, 13, 'Zoë "Q" O\'Neil, Jr.', 41, "male", 0.0, dt.date(1999, 12, 1)),
        (4, 2, "Line\nBreak", 19, "M", 1e9, dt.date(2024, 2, 29)),
    ]
    schema = ("employee_id bigint, department_id int, name string, age int, gender string, "
              "salary double, hire_date date")
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, "staff.parquet"))
    return folder


@pytest.mark.parametrize("folder", FOLDERS + ["built"])
def test_staff_json_round_trip(spark, data_root, tmp_path, folder):
    base = _built_staff(spark, str(tmp_path)) if folder == "built" else os.path.join(data_root, folder)
    table = spark.read.parquet(os.path.join(base, "staff.parquet"))
    docs = staff.staff_to_json(spark, base)
    parsed = docs.select("employee_id", F.from_json("doc", table.schema).alias("d"))
    assert parsed.where(~F.col("employee_id").eqNullSafe(F.col("d.employee_id"))).count() == 0
    assert Counter(rows_of(parsed.select("d.*"))) == Counter(rows_of(table))
    assert Counter(r[0] for r in rows_of(docs)) == Counter(r[0] for r in rows_of(table.select("employee_id")))
    for (_, doc), row in zip(sorted(rows_of(docs)), sorted(rows_of(table), key=lambda r: r[0])):
        obj = json.loads(doc)
        assert set(obj) == {k for k, v in zip(table.columns, row) if v is not None}
        if row[-1] is not None:
            assert obj["hire_date"] == row[-1].isoformat()


def test_shrinking_needs_no_shuffle(spark):
    rows = spark.range(0, 1000, 1, 12)
    fewer = shrink(rows, 5)
    assert fewer.rdd.getNumPartitions() == 5 and fewer.count() == 1000
    assert "Exchange" not in fewer._jdf.queryExecution().executedPlan().toString()
    assert shrink(rows, 50).rdd.getNumPartitions() == 12
