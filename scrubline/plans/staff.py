"""Queries over typed employees and their departments.

``departments`` is a small lookup, but nothing here hints a broadcast: adaptive
execution broadcasts it at run time when its measured size is small and keeps a
shuffle join when it is not.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.functions import recode
from scrubline.functions.user import apply_scalar
from scrubline.operators.nested import to_json_doc
from scrubline.operators.relational import group_max
from scrubline.sources.tables import read_table

STAFF_COLUMNS = ("employee_id", "department_id", "name", "age", "gender", "salary", "hire_date")
STAFF_SCHEMA = (
    "employee_id bigint, department_id int, name string, age int, gender string, "
    "salary double, hire_date date"
)
# Gender recoding to one letter; everything else (NULL too) becomes the default.
GENDER_CODES = {"Male": "M", "Female": "F"}
GENDER_DEFAULT = "O"


def _staff(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "staff").select(*STAFF_COLUMNS)


def _departments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "departments")


def staff_to_json(spark: SparkSession, base: str) -> DataFrame:
    """Each employee row as one JSON object; NULL fields left out, dates as yyyy-MM-dd."""
    staff = _staff(spark, base)
    return staff.select("employee_id", to_json_doc(staff, list(STAFF_COLUMNS), "doc"))


def staff_department_max_salary(spark: SparkSession, base: str) -> DataFrame:
    """Every employee with the highest salary of their department (NULL department as one group)."""
    return group_max(_staff(spark, base), "salary", ["department_id"], "dept_max_salary")


def staff_sorted(spark: SparkSession, base: str) -> DataFrame:
    """Employees in a total order: department (NULL first), salary descending (NULL last), id."""
    return _staff(spark, base).orderBy(
        F.col("department_id").asc_nulls_first(),
        F.col("salary").desc_nulls_last(),
        F.col("employee_id").asc(),
    )


def staff_salary_totals(spark: SparkSession, base: str) -> DataFrame:
    """One row: employee count and sum, mean, least and greatest salary."""
    return _staff(spark, base).agg(
        F.count(F.lit(1)).alias("employees"),
        F.sum("salary").alias("salary_sum"),
        F.avg("salary").alias("salary_avg"),
        F.min("salary").alias("salary_min"),
        F.max("salary").alias("salary_max"),
    )


def staff_count_by_department(spark: SparkSession, base: str) -> DataFrame:
    """Per department id (NULL as one group): employees, salaried employees, mean salary."""
    return _staff(spark, base).groupBy("department_id").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count("salary").alias("salaried"),
        F.avg("salary").alias("avg_salary"),
    )


def department_payroll(spark: SparkSession, base: str) -> DataFrame:
    """Per department: staff count, total salary and whether it exceeds the budget.

    Staff are aggregated per department first, so the join sees one row per
    department on both sides.
    """
    per_dept = (
        _staff(spark, base)
        .where(F.col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(F.count(F.lit(1)).alias("employees"), F.sum("salary").alias("payroll"))
    )
    depts = _departments(spark, base)
    joined = depts.join(per_dept, "department_id", "left")
    payroll = F.coalesce(F.col("payroll"), F.lit(0.0))
    return joined.select(
        "department_id",
        "department_name",
        F.coalesce(F.col("employees"), F.lit(0)).cast("bigint").alias("employees"),
        payroll.alias("payroll"),
        "budget",
        (payroll > F.col("budget")).alias("over_budget"),
    )



def department_headcount_history(spark: SparkSession, base: str) -> DataFrame:
    """Per department (NULL as one group) and hire month: hires and running headcount.

    ``headcount`` counts staff hired in that month or earlier. Staff without a
    hire date cannot be placed in time and are left out. Hires are counted per
    (department, month) first, so the running-sum window sorts one row per
    month of each department, however large the department is.
    """
    monthly = (
        _staff(spark, base)
        .where(F.col("hire_date").isNotNull())
        .groupBy("department_id", F.trunc("hire_date", "month").alias("hire_month"))
        .agg(F.count(F.lit(1)).alias("hired"))
    )
    running = Window.partitionBy("department_id").orderBy("hire_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn("headcount", F.sum("hired").over(running))

def _dept_prefixed(spark: SparkSession, base: str) -> DataFrame:
    return _departments(spark, base).select(
        F.col("department_id").alias("dept_department_id"),
        "department_name", "city", "country", "budget",
    )


def staff_departments_inner(spark: SparkSession, base: str) -> DataFrame:
    """Employees whose department exists, with the department's id and name."""
    staff = _staff(spark, base)
    depts = _dept_prefixed(spark, base)
    joined = staff.join(depts, staff["department_id"] == depts["dept_department_id"], "inner")
    return joined.select("employee_id", "name", "department_id", "dept_department_id", "department_name")


def staff_departments_left(spark: SparkSession, base: str) -> DataFrame:
    """Every employee with department details, NULL-padded when unknown."""
    staff = _staff(spark, base)
    depts = _dept_prefixed(spark, base)
    joined = staff.join(depts, staff["department_id"] == depts["dept_department_id"], "left")
    return joined.select(*STAFF_COLUMNS, *depts.columns)


def staff_departments_residual(spark: SparkSession, base: str, listed=(1, 2)) -> DataFrame:
    """Left join on id AND a listed-department condition kept inside the match.

    Rows failing the listed condition keep their row with NULL department
    columns; the condition must stay in the join, not after it.
    """
    staff = _staff(spark, base)
    depts = _dept_prefixed(spark, base)
    cond = (staff["department_id"] == depts["dept_department_id"]) & staff["department_id"].isin(list(listed))
    joined = staff.join(depts, cond, "left")
    return joined.select(*STAFF_COLUMNS, *depts.columns)


def staff_recode_stamp(spark: SparkSession, base: str, as_of="2026-07-01 08:30:00") -> DataFrame:
    """Gender recoded to M, F or O, and each row stamped with the load date and time.

    ``as_of`` pins the stamp; ``None`` stamps with the current time of the run.
    """
    if as_of is None:
        ts = F.current_timestamp()
    else:
        value = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
        ts = F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
    staff = _staff(spark, base)
    return staff.select(
        "employee_id", "department_id", "name", "age", "salary", "hire_date",
        recode("gender", GENDER_CODES, GENDER_DEFAULT).alias("gender"),
        F.to_date(ts).alias("load_date"),
        ts.alias("load_ts"),
    )


def staff_high_earners(spark: SparkSession, base: str, threshold: float = 100000, departments=(1, 2, 3)) -> DataFrame:
    """Employees above a salary threshold in a department set, or aged 60 and over.

    The predicate is pushed down to the Parquet scan; NULL comparisons are not true.
    """
    staff = _staff(spark, base)
    cond = (F.col("salary") > threshold) & (
        F.col("department_id").isin(list(departments)) | (F.col("age") >= 60)
    )
    return staff.where(cond)


def staff_bonus(spark: SparkSession, base: str) -> DataFrame:
    """Bonus as a tenth of salary, as a double and as the text a plain Python function returns.

    ``bonus_text`` reproduces ``str(int(salary) * 0.1)`` natively: the
    truncated salary times 0.1 in double arithmetic, written as the shortest
    decimal that reads back as that double, with at least one digit after the point.
    """
    staff = _staff(spark, base)
    product = F.col("salary").try_cast("bigint").cast("double") * F.lit(0.1)
    return staff.select(
        "employee_id",
        "salary",
        (F.col("salary") * F.lit(0.10)).alias("bonus"),
        shortest_double_text(product).alias("bonus_text"),
    )


def shortest_double_text(x):
    """Shortest round-trip decimal text of a double, with a ``.0`` for whole numbers.

    Spark's cast gives the shortest digits, but in exponent form from ten million on
    (``1.0E7``); those values are written out.
    """
    text = x.cast("string")
    written_out = F.regexp_replace(x.try_cast("decimal(38,10)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(written_out, text)).otherwise(text)


def whole_salary_tenth_rule():
    """The bonus rule as a plain Python function, built here so that Spark ships
    its code to the Python workers by value: workers need only the standard
    library, not this package.
    """

    def tenth_of_whole_salary(salary):
        """A tenth of the salary truncated to a whole number, in float arithmetic.

        ``None``, NaN and infinite salaries give ``None`` rather than failing the task.
        """
        if salary is None or not math.isfinite(salary):
            return None
        return int(salary) * 0.1

    return tenth_of_whole_salary


tenth_of_whole_salary = whole_salary_tenth_rule()


def staff_bonus_udf(spark: SparkSession, base: str) -> DataFrame:
    """The bonus as a team's own Python rule computes it, typed and untyped.

    ``bonus`` declares a double result; ``bonus_text`` declares none, so it is
    the text Python's ``str`` gives. Values go to Python in Arrow batches. The
    native :func:`staff_bonus` writes the same text without leaving the JVM;
    prefer native expressions whenever the rule can be written as one.
    """
    staff = _staff(spark, base)
    return staff.select(
        "employee_id",
        "salary",
        apply_scalar(tenth_of_whole_salary, "salary", "double").alias("bonus"),
        apply_scalar(tenth_of_whole_salary, "salary").alias("bonus_text"),
    )


# DuckDB reference SQL for the staff queries above (default parameters).
_STAFF = ", ".join(STAFF_COLUMNS)
_DEPT = "d.department_id AS dept_department_id, d.department_name, d.city, d.country, d.budget"

DEPARTMENT_MAX_SALARY_SQL = f"""
SELECT {_STAFF}, max(salary) OVER (PARTITION BY department_id) AS dept_max_salary FROM staff"""

SORTED_STAFF_SQL = f"""
SELECT {_STAFF} FROM staff
ORDER BY department_id ASC NULLS FIRST, salary DESC NULLS LAST, employee_id ASC"""

SALARY_TOTALS_SQL = """
SELECT count(*) AS employees, sum(salary) AS salary_sum, avg(salary) AS salary_avg,
  min(salary) AS salary_min, max(salary) AS salary_max FROM staff"""

COUNT_BY_DEPARTMENT_SQL = """
SELECT department_id, count(*) AS employees, count(salary) AS salaried, avg(salary) AS avg_salary
FROM staff GROUP BY department_id"""

DEPARTMENT_PAYROLL_SQL = """
SELECT d.department_id, d.department_name, count(s.employee_id) AS employees,
  coalesce(sum(s.salary), 0.0) AS payroll, d.budget, coalesce(sum(s.salary), 0.0) > d.budget AS over_budget
FROM departments d LEFT JOIN staff s ON s.department_id = d.department_id
GROUP BY d.department_id, d.department_name, d.budget"""

STAFF_DEPARTMENTS_INNER_SQL = """
SELECT s.employee_id, s.name, s.department_id, d.department_id AS dept_department_id, d.department_name
FROM staff s JOIN departments d ON s.department_id = d.department_id"""

STAFF_DEPARTMENTS_LEFT_SQL = f"""
SELECT {", ".join("s." + c for c in STAFF_COLUMNS)}, {_DEPT}
FROM staff s LEFT JOIN departments d ON s.department_id = d.department_id"""

STAFF_DEPARTMENTS_RESIDUAL_SQL = f"""
SELECT {", ".join("s." + c for c in STAFF_COLUMNS)}, {_DEPT}
FROM staff s LEFT JOIN departments d ON s.department_id = d.department_id AND s.department_id IN (1, 2)"""

RECODE_STAMP_SQL = """
SELECT employee_id, department_id, name, age, salary, hire_date,
  CASE gender WHEN 'Male' THEN 'M' WHEN 'Female' THEN 'F' ELSE 'O' END AS gender,
  DATE '2026-07-01' AS load_date, TIMESTAMP '2026-07-01 08:30:00' AS load_ts
FROM staff"""

HIGH_EARNERS_SQL = f"""
SELECT {_STAFF} FROM staff WHERE salary > 100000 AND (department_id IN (1, 2, 3) OR age >= 60)"""

BONUS_SQL = """
SELECT employee_id, salary, salary * 0.10 AS bonus,
  CAST(CAST(trunc(salary) AS BIGINT) * 0.1 AS VARCHAR) AS bonus_text
FROM staff"""

# DuckDB reference SQL for the user-function bonus.
BONUS_UDF_SQL = """
SELECT employee_id, salary,
  CASE WHEN isfinite(salary) THEN CAST(trunc(salary) AS BIGINT) * 0.1::DOUBLE END AS bonus,
  CASE WHEN isfinite(salary) THEN CAST(CAST(trunc(salary) AS BIGINT) * 0.1::DOUBLE AS VARCHAR) END
    AS bonus_text
FROM staff"""

# DuckDB reference SQL: hires per department and month with the running headcount.
HEADCOUNT_HISTORY_SQL = """
WITH monthly AS (
  SELECT department_id, CAST(date_trunc('month', hire_date) AS DATE) AS hire_month, count(*) AS hired
  FROM staff WHERE hire_date IS NOT NULL GROUP BY 1, 2)
SELECT department_id, hire_month, hired,
  sum(hired) OVER (PARTITION BY department_id ORDER BY hire_month) AS headcount
FROM monthly"""
