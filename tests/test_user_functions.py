"""User Python functions applied to a column, against the same function run in plain Python."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from scrubline.functions.user import apply_scalar
from scrubline.plans.staff import tenth_of_whole_salary

# Made-up salaries, including the values that trip up conversions.
SALARIES = [198750.0, 3.0, 0.0, -1234.9, None, float("nan"), float("inf"), 1e16, 2.5e-7]


def _salaries(spark):
    return spark.createDataFrame([(i, s) for i, s in enumerate(SALARIES)], "id int, salary double")


def test_typed_result_matches_python(spark):
    df = _salaries(spark).select("id", apply_scalar(tenth_of_whole_salary, "salary", "double").alias("b"))
    got = dict(df.collect())
    for i, s in enumerate(SALARIES):
        want = tenth_of_whole_salary(s)
        assert (got[i] is None and want is None) or math.isclose(got[i], want, rel_tol=0, abs_tol=0)


def test_untyped_result_is_python_text(spark):
    df = _salaries(spark).select("id", apply_scalar(tenth_of_whole_salary, F.col("salary")).alias("b"))
    got = dict(df.collect())
    for i, s in enumerate(SALARIES):
        want = tenth_of_whole_salary(s)
        assert got[i] == (None if want is None else str(want))


def test_function_sees_null_as_none(spark):
    df = _salaries(spark).select("id", apply_scalar(lambda v: v is None, "salary", "boolean").alias("b"))
    got = dict(df.collect())
    assert got == {i: s is None for i, s in enumerate(SALARIES)}
