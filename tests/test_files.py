"""CSV line modes, file round trips and writes, checked against the source tables
and against a plain-Python reading of the CSV lines."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of
from scrubline.plans import orders_flag
from scrubline.plans.employees import STAFF_RAW_COLUMNS
from scrubline.session import new_work_path
from scrubline.sources.readers import parse_csv_column
from scrubline.sources.writers import write_partitioned

_INT = re.compile(r"[+-]?[0-9]+")
_DOUBLE = re.compile(r"\s*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[dDfF]?\s*")  # Spark's CSV parser takes Java's suffixes


def _valid(kind: str, text: str) -> bool:
    if text == "":
        return True
    if kind in ("bigint", "int"):
        if not _INT.fullmatch(text):
            return False
        limit = 2**63 if kind == "bigint" else 2**31
        return -limit <= int(text) < limit
    if kind == "double":
        return bool(_DOUBLE.fullmatch(text))
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return False
        try:
            dt.date.fromisoformat(text)
        except ValueError:
            return False
    return True


def python_malformed(line: str) -> bool:
    """Reference reading of one line: seven fields, each empty or of its type."""
    fields = next(csv.reader([line]))
    kinds = ("bigint", "int", "string", "int", "string", "double", "date")
    return len(fields) != 7 or not all(_valid(k, f) for k, f in zip(kinds, fields))


def test_failfast_on_clean_lines_equals_dropmalformed(spark):
    # Made-up employee lines for the test; the last one quotes a comma.
    lines = spark.createDataFrame(
        [("1,2,Ann Lee,30,F,1000.5,2020-01-02",), ('2,3,"Lee, Ann",41,M,,2019-12-31',)], "line string"
    )
    schema = "employee_id bigint, department_id int, name string, age int, gender string, salary double, hire_date date"
    fail = rows_of(parse_csv_column(lines, "line", schema, "fail"))
    drop = rows_of(parse_csv_column(lines, "line", schema, "drop"))
    assert_same_rows(fail, drop)
    assert sorted(fail)[1][2] == "Lee, Ann"


def test_raw_csv_round_trip_of_awkward_text(spark):
    # Made-up values: padding, empty text next to NULL, quotes, commas, accents.
    rows = [(" 007 ", "", None, 'say "hi"', "a,b", "Reñé")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    target = new_work_path(spark, "test-awkward-csv")
    from scrubline.sources.readers import read_csv
    from scrubline.sources.writers import write

    write(df, target, "csv")
    assert [tuple(r) for r in read_csv(spark, target, header=True).collect()] == rows


def test_partitioned_write_splits_a_hot_value(spark):
    # Made-up rows: department 7 holds half of them, so its folder must be
    # written by several tasks, while every row still comes back once.
    rows = [(i, 7 if i % 2 == 0 else i % 5, f"name {i}") for i in range(4000)]
    df = spark.createDataFrame(rows, "id long, dept int, name string").repartition(8)
    target = new_work_path(spark, "test-hot-partition")
    keys = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.enabled")
    saved = {k: spark.conf.get(k) for k in keys}
    spark.conf.set(keys[0], "4k")
    spark.conf.set(keys[1], "false")
    try:
        write_partitioned(df, target, ["dept"])
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    hot = [f for f in os.listdir(os.path.join(target, "dept=7")) if f.startswith("part-")]
    assert len(hot) > 1
    back = spark.read.parquet(target).select("id", "dept", "name")
    assert_same_rows(rows_of(back), [tuple(r) for r in rows])
