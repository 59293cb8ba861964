"""Order reports on rows built for the test, with expected values written by hand."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from scrubline.functions.dates import microseconds
from scrubline.operators.neighbours import with_neighbour
from scrubline.operators.ranks import lower_median
from scrubline.plans import order_analysis as analysis


def test_sales_report_keeps_unknown_months_apart_from_totals(spark):
    rows = [
        (dt.date(2025, 3, 1), " united STATES ", 2, Decimal("10.00"), Decimal("50.00")),
        (dt.date(2025, 3, 9), "N/A", 1, Decimal("1.10"), None),
        (None, "france", 3, None, None),
        (None, None, 1, Decimal("2.00"), Decimal("0.00")),
    ]
    schema = "OrderDate date, Country string, Quantity int, UnitPrice decimal(10,2), Discount decimal(10,2)"
    orders = spark.createDataFrame(rows, schema)
    assert [tuple(r) for r in analysis.sales_report(orders).orderBy(*analysis.report_order()).collect()] == [
        ("total", None, None, 4, 7, 13.1),
        ("month", "2025-03", None, 2, 3, 11.1),
        ("country", "2025-03", "United States", 1, 2, 10.0),
        ("country", "2025-03", None, 1, 1, 1.1),
        ("month", None, None, 2, 4, 2.0),
        ("country", None, "France", 1, 3, 0.0),
        ("country", None, None, 1, 1, 2.0),
    ]
    assert [tuple(r) for r in analysis.sales_report(orders.limit(0)).collect()] == [("total", None, None, 0, 0, 0.0)]


def test_report_is_one_file_in_order(spark, small_dir, tmp_path):
    found = analysis.sales_report_with_totals(spark, small_dir, f"{tmp_path}/report").collect()
    (file,) = (tmp_path / "report").glob("part-*")
    lines = file.read_text().splitlines()
    assert lines[0] == "level,month,country,rows,units,sales"
    assert [tuple(line.split(",")[:3]) for line in lines[1:]] == [(r["level"], r["month"] or "", r["country"] or "") for r in found]
    assert lines[1].startswith("total,,,")


def test_lower_median_by_hand(spark):
    rows = [("a", x) for x in (5, 1, 1, 9)] + [("b", 7)] + [(None, 3000), (None, 2), ("c", None)] + [("hot", i % 5000) for i in range(20000)]
    found = lower_median(spark.createDataFrame(rows, "k string, v int"), "k", "v", "usual").collect()
    assert {r["k"]: r["usual"] for r in found} == {"a": 1, "b": 7, None: 2, "hot": 2499}


def test_outliers_on_both_sides(spark):
    rows = [(i, "p", Decimal(x), None) for i, x in enumerate(["10", "10", "11", "100", "99.99", "1", "1.01", "0", "100"])]
    rows += [(20, "single", Decimal("5"), None)]
    flagged = spark.createDataFrame(rows, "OrderID bigint, ProductID string, UnitPrice decimal(10,2), received_at timestamp_ntz")
    found = analysis.price_outliers(flagged).collect()
    assert sorted((r["OrderID"], r["direction"]) for r in found) == [(3, "high"), (5, "low"), (8, "high")]


def test_neighbours_of_a_hot_key_across_slices(spark):
    rng = random.Random(1)
    rows = [("hot", n) for n in range(3000)] + [(None, n) for n in range(5)] + [(f"k{n}", n) for n in range(40)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "k string, n int").repartition(8)
    width = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for after, step in ((False, -1), (True, 1)):
            found = with_neighbour(table, ["k"], ["n"], ["n"], "near", after).collect()
            assert len(found) == len(rows)
            known = set(rows)
            for k, n, near in found:
                assert (near and near["n"]) == (n + step if (k, n + step) in known else None), (k, n)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", width)


def test_repeated_submissions_name_the_one_before(spark):
    start = dt.datetime(2025, 3, 30, 1, 0, 0, 500_000)
    day, second = dt.timedelta(days=1), dt.timedelta(seconds=1)
    rows = [
        ("c", "p", 1, start), ("c", "p", 1, start + second), ("c", "p", 2, start + second * 1.9), ("c", "p", 3, start + second * 1.9),
        ("c", "p", 4, start + second * 1.9 + day), ("c", "p", 5, start + second * 2 + 2 * day), ("c", "q", 6, start), ("d", "p", 7, start),
    ]
    feed = spark.createDataFrame(rows, "CustomerID string, ProductID string, OrderID bigint, received_at timestamp_ntz")
    found = analysis.repeated_submissions(feed).collect()
    assert sorted((r["OrderID"], r["previous_order_id"], r["seconds_after"]) for r in found) == [(2, 1, 1), (3, 2, 0), (4, 3, 86400)]


def test_microseconds_do_not_depend_on_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        times = spark.sql("SELECT timestamp_ntz'2025-03-30 02:30:00.25' AS t UNION ALL SELECT timestamp_ntz'1969-12-31 23:59:59'")
        assert [r[0] for r in times.select(microseconds("t")).collect()] == [1743301800250000, -1000000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_pairs_of_a_large_basket(spark, monkeypatch):
    monkeypatch.setattr(analysis, "BASKET_BLOCK", 7)
    baskets = {"big": range(60), "small": [1, 2, 3], "one": [5]}
    items = spark.createDataFrame([(o, f"i{n:02}") for o, ns in baskets.items() for n in ns], "order_id string, item_id string")
    found = {(r["item_a"], r["item_b"]): r for r in analysis.product_pairs(items).collect()}
    assert len(found) == 60 * 59 // 2
    assert found["i01", "i03"][2:5] == (2, 2, 2) and abs(found["i01", "i03"]["lift"] - 1.5) < 1e-12
    assert found["i05", "i06"][2:5] == (1, 2, 1)
    assert analysis.product_pairs(items.where(F.lit(False))).count() == 0
