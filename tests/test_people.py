"""Customer groups, reporting lines and department checks on rows built for the test."""

import datetime as dt

from scrubline.plans import employee_structure


def test_reporting_lines_by_hand(spark):
    rows = [("a", None), ("b ", "a"), ("b", "zz"), ("c", " b"), ("c", "a"), ("d", "d"), ("e", "f"), ("f", "e"), ("g", "e"), ("A", "a")]
    clean = spark.createDataFrame(rows, "EmployeeID string, ManagerID string")
    found = {r[0]: tuple(r)[1:] for r in employee_structure.reporting_lines(clean).collect()}
    none = (None, None, None)
    assert found == {"a": ("a", 0, 3), "b": ("a", 1, 0), "c": ("a", 1, 0), "A": ("a", 1, 0), "d": ("d", 0, 0), "e": none, "f": none, "g": none}


def test_posting_in_force_decides(spark):
    def day(n):
        return dt.date(2026, 7, n)

    clean = spark.createDataFrame(
        [("a", " sales"), ("a", " sales"), ("b", "It"), ("c", ""), ("d", "It"), ("e", "It"), ("f", None)], "EmployeeID string, Department string"
    )
    postings = [(1, "a", 5, day(1)), (2, "a", 6, day(2)), (4, "b", 6, day(1)), (3, "b", 5, day(1)), (5, "c", 5, day(1)), (6, "d", 99, day(1)), (7, "e", 5, day(2)), (8, "f", None, day(1))]
    table = spark.createDataFrame(postings, "posting_id bigint, EmployeeID string, department_id int, valid_from date")
    departments = spark.createDataFrame([(5, "Sales"), (6, "HR")], "department_id int, department_name string")
    found = employee_structure.check_departments(clean, table, departments, "2026-07-01").collect()
    assert {r["EmployeeID"]: (r["posted_id"], r["outcome"]) for r in found} == {
        "a": (5, "match"), "b": (6, "mismatch"), "c": (5, "no_name"), "d": (99, "unknown_department"),
        "e": (None, "no_posting"), "f": (None, "unknown_department"),
    }
    assert len(found) == 6
