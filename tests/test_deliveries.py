"""Merged deliveries, address histories and compacted text files on rows built for the test."""

import datetime as dt
import random

from pyspark.sql import functions as F

from scrubline.plans import staff_delivery
from scrubline.session import new_work_path
from scrubline.streaming.addresses import address_history, merge_addresses


def test_lines_update_add_or_are_refused(spark, tmp_path):
    # Employees are made up for the test.
    staff = spark.createDataFrame(
        [(n, 1, f"old {n}", 30, "F", 100.0, dt.date(2020, 1, 1)) for n in (1, 2, 3)],
        "employee_id bigint, department_id int, name string, age int, gender string, salary double, hire_date date",
    )
    lines = ["1,2,new,,M,5,2021-01-01", "1,2,new,,M,5,2021-01-01", "9,,,,,,", "2,1,a,1,F,1,2020-01-01", "2,1,b,1,F,1,2020-01-01",
             ",1,x,1,F,1,2020-01-01", "3,1,x,old,F,1,2020-01-01", "short"]
    delivery = staff_delivery.parse_delivery(spark.createDataFrame([(line,) for line in lines], "line string"))
    for _ in range(2):
        found = staff_delivery.merge_delivery(staff, delivery, f"{tmp_path}/merged").collect()
        current = {r["employee_id"]: (r["name"], r["outcome"]) for r in found if r["outcome"] != "rejected"}
        assert current == {1: ("new", "updated"), 2: ("old 2", "unchanged"), 3: ("old 3", "unchanged"), 9: (None, "added")}
        refused = {r["line"]: r["reason"] for r in found if r["outcome"] == "rejected"}
        assert refused == {lines[3]: "conflicting_id", lines[4]: "conflicting_id", lines[5]: "missing_id", lines[6]: "malformed", "short": "malformed"}
        assert len(found) == 9
    row = next(r for r in found if r["employee_id"] == 1)
    assert (row["age"], row["salary"], row["hire_date"]) == (None, 5.0, dt.date(2021, 1, 1))


def plain_history(rows):
    seen = {}
    for customer, address, at in rows:
        address = (address or "").strip(" ")
        if address not in ("", "NULL", "null", "NaN", "N/A"):
            seen[customer, at] = max(seen.get((customer, at), ""), address)
    found = []
    for (customer, at), address in sorted(seen.items()):
        if found and found[-1][0] == customer and found[-1][1] == address:
            continue
        if found and found[-1][0] == customer:
            found[-1][3] = at
        found.append([customer, address, at, None])
    return sorted(tuple(f) + (f[3] is None,) for f in found)


def test_any_batches_give_the_same_history(spark):
    rng = random.Random(6)
    start = dt.datetime(2025, 1, 1)
    rows = [
        (rng.choice("abcc"), rng.choice([" A ", "A", "B", "B", "b", None, "NULL", " "]), start + dt.timedelta(hours=rng.randrange(60)))
        for _ in range(200)
    ]
    want = plain_history(rows)
    for cuts in ([], [20], [5, 6, 40]):
        table = new_work_path(spark, "history")
        bounds = [0, *cuts, 60]
        for number, (low, high) in enumerate(zip(bounds, bounds[1:])):
            batch = [r for r in rows if low <= (r[2] - start).total_seconds() / 3600 < high]
            orders = spark.createDataFrame(batch, "CustomerID string, ShippingAddress string, received_at timestamp_ntz")
            merge_addresses(orders, table, number)
        assert sorted(map(tuple, address_history(spark, table).collect())) == want
    merge_addresses(orders, table, number)
    merge_addresses(orders, table, number + 1)
    assert sorted(map(tuple, address_history(spark, table).collect())) == want
