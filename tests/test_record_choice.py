"""Choosing one record per employee and classifying date text, on small built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from scrubline.functions import ORDER_DATE_FORMATS
from scrubline.plans.employees import STAFF_RAW_COLUMNS, latest_employee_records
from scrubline.plans.order_reports import date_outcome


def _raw(spark, rows):
    full = [tuple(r.get(c) for c in STAFF_RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in STAFF_RAW_COLUMNS))


def test_most_complete_row_wins_then_salary_then_values(spark):
    # Made-up employee rows with padding, blanks and NULLs.
    rows = [
        {"EmployeeID": "E1", "FullName": "Ann Lee", "Salary": "90000"},
        {"EmployeeID": " E1 ", "FullName": "Ann Lee", "Salary": "85000", "Email": "ann@example.org"},
        {"EmployeeID": "E1", "FullName": "   ", "Salary": "99000", "Email": "x"},
        {"EmployeeID": "E2", "FullName": "Bo Ray", "Salary": "eighty thousand"},
        {"EmployeeID": "E2", "FullName": "Bo Ray", "Salary": "ninety thousand"},
        {"EmployeeID": "E3", "FullName": "Cy", "Salary": "5"},
        {"EmployeeID": "E3", "FullName": "Cyd", "Salary": "5"},
        {"EmployeeID": "E3", "FullName": None, "Salary": "5", "Country": "Zed"},
        {"EmployeeID": "E4", "FullName": "Di", "Salary": None},
    ]
    got = {r["EmployeeID"]: r for r in latest_employee_records(_raw(spark, rows)).collect()}
    assert set(got) == {"E1", "E2", "E3", "E4"}
    assert (got["E1"]["Salary"], got["E1"]["Email"], got["E1"]["rows"]) == ("85000", "ann@example.org", 3)
    assert got["E1"]["filled_fields"] == 4
    assert (got["E2"]["Salary"], got["E2"]["salary_value"]) == ("ninety thousand", 90000)
    assert got["E3"]["FullName"] == "Cyd"
    assert (got["E4"]["salary_value"], got["E4"]["rows"]) == (0, 1)


def test_choice_does_not_depend_on_row_order(spark):
    # Made-up rows that tie on completeness and salary.
    rows = [{"EmployeeID": "E9", "FullName": n, "Salary": "1"} for n in ("Al", "Bo", "Al", "Cy")]
    df = _raw(spark, rows)
    one = latest_employee_records(df.repartition(3)).collect()
    two = latest_employee_records(df.orderBy(F.desc("FullName")).coalesce(1)).collect()
    assert one == two
    assert one[0]["FullName"] == "Cy"


def test_date_outcomes(spark):
    # Made-up date text, including impossible dates, padding and epoch seconds.
    values = [
        ("2024-01-31", "yyyy-MM-dd"),
        ("01/31/2024", "MM/dd/yyyy"),
        ("2024/01/31", "yyyy/MM/dd"),
        ("2024-02-30", "unparsed"),
        (" 2024-01-31", "unparsed"),
        ("31-01-2024", "unparsed"),
        ("1704482488", "epoch_seconds"),
        ("", "missing"),
        ("   ", "missing"),
        (None, "missing"),
        ("NULL", "unparsed"),
    ]
    df = spark.createDataFrame([(v,) for v, _ in values], "d string")
    got = [r[0] for r in df.select(date_outcome(F.col("d"), ORDER_DATE_FORMATS)).collect()]
    assert got == [o for _, o in values]
