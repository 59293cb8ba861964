"""How cleaned employees stand to each other and to their departments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.operators.graph import hierarchy_positions
from scrubline.plans.employees import CLEAN_EMPLOYEES_SQL, kept_employees
from scrubline.plans.orders_flag import DEFAULT_AS_OF, as_of_date
from scrubline.sources.tables import read_table
from scrubline.sources.writers import stored


def reporting_lines(clean: DataFrame) -> DataFrame:
    """The top of every employee's reporting line, the steps to it, and all direct and indirect reports.

    An employee's manager is the smallest ManagerID of the employee's rows that is another known employee;
    without one the employee is a top. Where the way up runs into a loop, all three values are NULL.
    """
    rows = clean.select(F.trim("EmployeeID").alias("id"), F.trim("ManagerID").alias("manager")).distinct()
    rows = stored(rows, "employee-managers")
    ids = rows.select("id").distinct()
    known = rows.where("manager <> id").join(ids.withColumnRenamed("id", "manager"), "manager")
    managers = known.groupBy("id").agg(F.min("manager").alias("parent"))
    found = hierarchy_positions(ids.join(managers, "id", "left").select("id", "parent"))
    return found.select(
        F.col("id").alias("EmployeeID"),
        F.col("top").alias("top_manager"),
        F.col("level").cast("int").alias("level"),
        F.col("below").alias("all_reports"),
    )


def employees_reporting_lines(spark: SparkSession, base: str) -> DataFrame:
    return reporting_lines(kept_employees(read_table(spark, base, "staff_raw")))


def check_departments(clean: DataFrame, postings: DataFrame, departments: DataFrame, as_of=None) -> DataFrame:
    """Each employee's named department against the one of the latest posting not after ``as_of``.

    Of several postings from one day the greatest posting_id counts. ``outcome`` tells whether the names
    match, or what is missing.
    """
    latest = (
        postings.where(F.col("valid_from") <= as_of_date(as_of))
        .groupBy("EmployeeID")
        .agg(F.max(F.struct("valid_from", "posting_id", "department_id")).alias("posting"))
        .select("EmployeeID", F.col("posting.department_id").alias("posted_id"), F.lit(True).alias("posted"))
    )
    names = departments.select(F.col("department_id").alias("posted_id"), F.col("department_name").alias("posted_name"))
    same = F.lower(F.trim("Department")) == F.lower(F.trim("posted_name"))
    outcome = (
        F.when(F.col("posted").isNull(), F.lit("no_posting"))
        .when(F.col("posted_name").isNull(), F.lit("unknown_department"))
        .when(F.col("Department").isNull() | (F.col("Department") == ""), F.lit("no_name"))
        .when(same, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    found = clean.select("EmployeeID", "Department").distinct().join(latest, "EmployeeID", "left").join(names, "posted_id", "left")
    return found.select("EmployeeID", "Department", "posted_id", "posted_name", outcome.alias("outcome"))


def employees_department_check(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    clean, postings, departments = (read_table(spark, base, t) for t in ("staff_raw", "staff_postings", "departments"))
    return check_departments(kept_employees(clean), postings, departments, as_of)


# DuckDB reference SQL: every employee's way up, followed step by step.
REPORTING_LINES_SQL = f"""
WITH RECURSIVE rows AS (SELECT DISTINCT trim(EmployeeID) AS id, trim(ManagerID) AS manager FROM ({CLEAN_EMPLOYEES_SQL}) AS clean),
parents AS (
  SELECT id, min(manager) FILTER (WHERE manager <> id AND manager IN (SELECT id FROM rows)) AS parent FROM rows GROUP BY id),
ways AS (
  SELECT id, id AS place, 0 AS steps FROM parents
  UNION ALL SELECT ways.id, parent, steps + 1 FROM ways JOIN parents ON ways.place = parents.id
  WHERE parent IS NOT NULL AND steps <= (SELECT count(*) FROM parents)),
tops AS (SELECT ways.id, place AS top, steps FROM ways JOIN parents ON place = parents.id WHERE parent IS NULL),
below AS (SELECT place AS id, count(*) - 1 AS n FROM ways WHERE id IN (SELECT id FROM tops) GROUP BY place)
SELECT id AS EmployeeID, top AS top_manager, steps::INTEGER AS level, CASE WHEN top IS NOT NULL THEN n END AS all_reports
FROM parents LEFT JOIN tops USING (id) LEFT JOIN below USING (id)"""

DEPARTMENT_CHECK_SQL = f"""
WITH latest AS (
  SELECT EmployeeID, department_id AS posted_id FROM staff_postings WHERE valid_from <= DATE '{DEFAULT_AS_OF}'
  QUALIFY row_number() OVER (PARTITION BY EmployeeID ORDER BY valid_from DESC, posting_id DESC) = 1),
named AS (SELECT DISTINCT EmployeeID, Department FROM ({CLEAN_EMPLOYEES_SQL}) AS clean)
SELECT named.EmployeeID, Department, posted_id, department_name AS posted_name,
  CASE WHEN latest.EmployeeID IS NULL THEN 'no_posting' WHEN department_name IS NULL THEN 'unknown_department'
       WHEN coalesce(Department, '') = '' THEN 'no_name'
       WHEN lower(trim(Department)) = lower(trim(department_name)) THEN 'match' ELSE 'mismatch' END AS outcome
FROM named LEFT JOIN latest USING (EmployeeID) LEFT JOIN departments ON posted_id = department_id"""
