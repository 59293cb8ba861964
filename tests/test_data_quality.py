"""The repair log against the flagged rows, and volume alerts and ranks on rows built for the test."""

import datetime as dt
import re
from decimal import Decimal

from conftest import assert_same_rows
from scrubline.operators.ranks import rows_below
from scrubline.plans import data_quality
from scrubline.plans.orders_flag import RAW_ORDER_COLUMNS, repair_and_flag


def test_log_holds_every_changed_value(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/order_feed.parquet").select(*RAW_ORDER_COLUMNS).distinct()
    flagged = repair_and_flag(raw.selectExpr("*", "'PASS' AS Status", "struct(*) AS old"), "2026-07-01", keep=["old"]).collect()
    want = []
    for row in flagged:
        for name in data_quality.REPAIRED_COLUMNS:
            old, new = row["old"][name], None if row[name] is None else str(row[name])
            number = name in data_quality.NUMBER_COLUMNS and old is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", old)
            if old != new and not (number and new is not None and Decimal(old) == Decimal(new)):
                want.append((row["OrderID"], row["received_at"], name, old, new))
    found = data_quality.repair_log(raw.union(raw), "2026-07-01").collect()
    assert_same_rows(list(map(tuple, found)), want)


def test_days_without_rows_are_low(spark):
    start = dt.datetime(2025, 1, 1, 23, 30)
    days = [n for n in range(0, 64) for _ in range(0 if n == 56 else 9 if n == 58 else 4)]
    feed = spark.createDataFrame([(start + dt.timedelta(days=n),) for n in days], "received_at timestamp_ntz")
    found = {(r["landed_on"] - start.date()).days: tuple(r)[1:] for r in data_quality.volume_alerts(feed).collect()}
    assert len(found) == 64
    assert found[48] == (4, None, "no_history") and found[49] == (4, 4, "normal")
    assert found[56] == (0, 4, "low") and found[58] == (9, 4, "high") and found[63] == (4, 4, "normal")
    assert data_quality.volume_alerts(feed.limit(0)).count() == 0


def test_rows_below_count_ties_once(spark):
    values = [5, 1, 1, 3, 5, 5, 9, None]
    found = dict(rows_below(spark.createDataFrame([(v,) for v in values], "v int"), "v", "below").collect())
    assert found == {None: 0, 1: 1, 3: 3, 5: 4, 9: 7}
