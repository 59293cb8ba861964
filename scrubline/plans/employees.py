"""Clean raw employee records exported as text.

Rows with an invalid name or a blocked joining date are dropped (and are
available as rejects with the first reason they fail); gender, dates,
department and salary are normalised. Salaries may be written as English
number phrases; they are parsed by a native Spark expression, not a Python
function, so the whole job stays in generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions import BIRTH_DATE_FORMATS, ISO_DATE, number_phrase_value, parse_date, recode, title_case
from scrubline.operators.quality import Rule, label_first_failure, matches
from scrubline.sources.tables import read_table
from scrubline.sources.writers import stored

STAFF_RAW_COLUMNS = (
    "EmployeeID", "FullName", "Gender", "DateOfBirth", "JoiningDate", "ExitDate",
    "Department", "Designation", "Salary", "ManagerID", "Email", "PhoneNumber",
    "EmploymentStatus", "Country",
)
# A valid name: runs of ASCII letters joined by one whitespace, hyphen or apostrophe.
NAME_PATTERN = r"^[a-zA-Z]+(?:[\s\-'][a-zA-Z]+)*\z"
# Joining-date text that marks a placeholder export value.
BLOCKED_JOINING_DATE = "invalid_date"
# Gender spellings mapped to single letters; anything else becomes NULL.
GENDER_LETTERS = {"Male": "M", "M": "M", "Female": "F", "F": "F"}


def _trimmed_distinct(raw: DataFrame) -> DataFrame:
    distinct = raw.select(*STAFF_RAW_COLUMNS).dropDuplicates()
    return distinct.withColumns({"FullName": F.trim("FullName"), "Department": F.trim("Department")})


def employee_rules() -> list[Rule]:
    joining = F.col("JoiningDate")
    return [
        Rule("invalid_name", matches(F.col("FullName"), NAME_PATTERN)),
        Rule("invalid_joining_date", joining.isNotNull() & (joining != BLOCKED_JOINING_DATE)),
    ]


def label_employees(raw: DataFrame) -> DataFrame:
    """De-duplicated rows, names and departments trimmed, with ``reject_reason``."""
    return label_first_failure(_trimmed_distinct(raw), employee_rules())


def normalise_employees(kept: DataFrame) -> DataFrame:
    birth = parse_date("DateOfBirth", BIRTH_DATE_FORMATS)
    normalised = kept.withColumns(
        {
            "Gender": recode("Gender", GENDER_LETTERS),
            "DateOfBirth": birth,
            "JoiningDate": parse_date("JoiningDate", ISO_DATE),
            "Department": title_case("Department"),
            "Salary": number_phrase_value("Salary"),
        }
    )
    return normalised.withColumn(
        "error_type",
        F.when(F.col("DateOfBirth").isNull(), F.lit("Null Date of Birth")).otherwise(F.lit("")),
    ).select(*STAFF_RAW_COLUMNS, "error_type")


def kept_employees(raw: DataFrame) -> DataFrame:
    """Kept rows, normalised, in no particular order."""
    labelled = label_employees(raw)
    kept = labelled.where(F.col("reject_reason").isNull()).drop("reject_reason")
    return normalise_employees(kept)


def clean_employees(raw: DataFrame) -> DataFrame:
    """Kept rows, normalised, ordered by EmployeeID (a range-partitioned global sort).

    The other columns break ties, so the rows of a repeated id can be spread over tasks.
    """
    kept = kept_employees(raw)
    return kept.orderBy("EmployeeID", *(c for c in kept.columns if c != "EmployeeID"))


def employee_rejects(raw: DataFrame) -> DataFrame:
    """Rows the cleaning drops, with the first reason; other columns as read."""
    labelled = label_employees(raw)
    return labelled.where(F.col("reject_reason").isNotNull())


def employees_clean(spark: SparkSession, base: str) -> DataFrame:
    return clean_employees(read_table(spark, base, "staff_raw"))


def employees_rejects(spark: SparkSession, base: str) -> DataFrame:
    """The dropped employee rows, from the quarantine table they are written to."""
    return stored(employee_rejects(read_table(spark, base, "staff_raw")), "employee-rejects")


def salary_phrases_parse(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct salary text of the export with its whole-number value."""
    texts = read_table(spark, base, "staff_raw").select("Salary").distinct()
    return texts.select("Salary", number_phrase_value("Salary").alias("value"))


def manager_span(spark: SparkSession, base: str) -> DataFrame:
    """Direct reports per manager among cleaned employees, and whether the manager is known.

    Report rows (manager id, employee id) and identity rows (employee id, no
    report) are unioned and reduced in two aggregations: first to distinct
    (id, report) pairs, shuffled on the pair so a manager with very many
    reports is spread over many tasks, then to one row per id, combined inside
    each task before its shuffle. This needs no join and no list of ids.
    """
    clean = kept_employees(read_table(spark, base, "staff_raw"))
    manager = F.trim("ManagerID")
    reports = clean.where(manager.isNotNull() & (manager != "")).select(
        manager.alias("id"), F.col("EmployeeID").alias("report"), F.lit(False).alias("is_self")
    )
    selves = clean.select(
        F.trim("EmployeeID").alias("id"), F.lit(None).cast("string").alias("report"), F.lit(True).alias("is_self")
    )
    pairs = (
        reports.unionByName(selves)
        .groupBy("id", "report")
        .agg(F.max("is_self").alias("is_self"), F.min("is_self").alias("only_self"))
    )
    per_id = pairs.groupBy("id").agg(
        F.count("report").alias("direct_reports"),
        F.max("is_self").alias("known"),
        F.max(~F.col("only_self")).alias("manages"),
    )
    return per_id.where(F.col("manages")).select(
        F.col("id").alias("ManagerID"), "direct_reports", "known"
    )


def distinct_departments(spark: SparkSession, base: str) -> DataFrame:
    """Distinct department spellings exactly as stored (NULL is one value)."""
    return read_table(spark, base, "staff_raw").select("Department").distinct()



def latest_employee_records(raw: DataFrame) -> DataFrame:
    """One row per trimmed EmployeeID: the most complete of its raw rows.

    Rows are ranked by how many fields hold text other than spaces, then by the
    salary's number-phrase value, then by the row's own values (a NULL ranks
    below any text), so the pick is the same on every run. The ranking key is a
    struct reduced with ``max``, which merges partially inside each task before
    the shuffle on the id: an id repeated on a third of all rows never gathers
    its rows in one place. ``rows`` counts the id's raw rows, copies included.
    """
    filled = sum(
        F.when(F.trim(F.col(c)) != "", F.lit(1)).otherwise(F.lit(0)) for c in STAFF_RAW_COLUMNS
    )
    ranked = raw.select(
        F.trim("EmployeeID").alias("__id"),
        F.struct(
            filled.alias("filled_fields"),
            number_phrase_value("Salary").alias("salary_value"),
            *STAFF_RAW_COLUMNS,
        ).alias("__key"),
    )
    best = ranked.groupBy("__id").agg(F.max("__key").alias("__best"), F.count(F.lit(1)).alias("rows"))
    return best.select(
        F.col("__id").alias("EmployeeID"),
        *(F.col(f"__best.{c}").alias(c) for c in STAFF_RAW_COLUMNS if c != "EmployeeID"),
        F.col("__best.filled_fields").alias("filled_fields"),
        F.col("__best.salary_value").alias("salary_value"),
        "rows",
    )


def staff_latest_record(spark: SparkSession, base: str) -> DataFrame:
    """The current record of every employee in the raw export, chosen by completeness then salary."""
    return latest_employee_records(read_table(spark, base, "staff_raw").select(*STAFF_RAW_COLUMNS))

def _number_phrase_sql(col: str) -> str:
    from scrubline.functions.numbers import NUMBER_WORDS, SCALE_WORDS

    adds = " ".join(f"WHEN '{w}' THEN {v}" for w, v in NUMBER_WORDS.items())
    scales = " ".join(f"WHEN '{w}' THEN {v}" for w, v in SCALE_WORDS.items())
    text = f"regexp_replace(lower({col}), '^\\s+|\\s+$', '', 'g')"
    step = (
        f"lambda acc, w: CASE WHEN (CASE w {adds} END) IS NOT NULL "
        f"THEN {{'g': acc.g + (CASE w {adds} END), 't': acc.t}} "
        f"WHEN w = 'hundred' THEN {{'g': greatest(acc.g, 1) * 100, 't': acc.t}} "
        f"WHEN (CASE w {scales} END) IS NOT NULL "
        f"THEN {{'g': 0::BIGINT, 't': acc.t + greatest(acc.g, 1) * (CASE w {scales} END)}} ELSE acc END"
    )
    phrase = (
        f"list_reduce(regexp_split_to_array({text}, '[\\s\\-]+'), {step}, "
        f"{{'g': 0::BIGINT, 't': 0::BIGINT}})"
    )
    return (
        f"CASE WHEN {col} IS NULL OR {col} = '' THEN 0 "
        f"WHEN regexp_full_match({text}, '-?[0-9]+') THEN coalesce(greatest(TRY_CAST({text} AS BIGINT), 0), 0) "
        f"ELSE ({phrase}).t + ({phrase}).g END"
    )


def _employees_sql() -> tuple[str, str]:
    from scrubline.plans import reference_sql as R

    cols = ", ".join(STAFF_RAW_COLUMNS)
    labelled = f"""
WITH distinct_rows AS (SELECT DISTINCT {cols} FROM staff_raw),
trimmed AS (SELECT * REPLACE (trim(FullName) AS FullName, trim(Department) AS Department) FROM distinct_rows),
labelled AS (
  SELECT *, CASE WHEN NOT coalesce(regexp_full_match(FullName, '[a-zA-Z]+([\\s\\-''][a-zA-Z]+)*'), false)
                   THEN 'invalid_name'
                 WHEN JoiningDate IS NULL OR JoiningDate = 'invalid_date' THEN 'invalid_joining_date'
            END AS reject_reason
  FROM trimmed)"""
    birth = R.date_sql("DateOfBirth", BIRTH_DATE_FORMATS)
    clean = f"""{labelled}
SELECT EmployeeID, FullName,
  CASE WHEN Gender IN ('Male', 'M') THEN 'M' WHEN Gender IN ('Female', 'F') THEN 'F' END AS Gender,
  {birth} AS DateOfBirth, {R.date_sql("JoiningDate", ISO_DATE)} AS JoiningDate, ExitDate,
  trim({R.initcap_sql("Department")}) AS Department, Designation, {_number_phrase_sql("Salary")} AS Salary,
  ManagerID, Email, PhoneNumber, EmploymentStatus, Country,
  CASE WHEN {birth} IS NULL THEN 'Null Date of Birth' ELSE '' END AS error_type
FROM labelled WHERE reject_reason IS NULL ORDER BY EmployeeID"""
    rejects = f"{labelled}\nSELECT * FROM labelled WHERE reject_reason IS NOT NULL"
    return clean, rejects


# DuckDB reference SQL: cleaned employees in id order, and the rows it drops.
CLEAN_EMPLOYEES_SQL, EMPLOYEE_REJECTS_SQL = _employees_sql()

# DuckDB reference SQL: each distinct salary text with its number-phrase value.
SALARY_VALUES_SQL = f"""
SELECT Salary, {_number_phrase_sql("Salary")} AS value FROM (SELECT DISTINCT Salary FROM staff_raw) AS s"""

# DuckDB reference SQL: direct reports per manager among cleaned employees.
MANAGER_SPAN_SQL = f"""
WITH clean AS ({CLEAN_EMPLOYEES_SQL}),
reports AS (
  SELECT trim(ManagerID) AS ManagerID, count(DISTINCT EmployeeID) AS direct_reports FROM clean
  WHERE trim(ManagerID) <> '' GROUP BY 1)
SELECT ManagerID, direct_reports,
  ManagerID IN (SELECT trim(EmployeeID) FROM clean) AS known
FROM reports"""

DISTINCT_DEPARTMENTS_SQL = "SELECT DISTINCT Department FROM staff_raw"

# DuckDB reference SQL: per trimmed id, the raw row with most filled fields, then largest salary value,
# then largest values column by column (NULL lowest).
_FILLED_SQL = " + ".join(f"(CASE WHEN trim({c}) <> '' THEN 1 ELSE 0 END)" for c in STAFF_RAW_COLUMNS)
STAFF_LATEST_RECORD_SQL = f"""
WITH ranked AS (
  SELECT *, {_FILLED_SQL} AS filled_fields, {_number_phrase_sql("Salary")} AS salary_value,
    trim(EmployeeID) AS id
  FROM staff_raw),
ordered AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS rows,
    row_number() OVER (PARTITION BY id ORDER BY filled_fields DESC, salary_value DESC,
      {", ".join(f"{c} DESC NULLS LAST" for c in STAFF_RAW_COLUMNS)}) AS rn
  FROM ranked)
SELECT id AS EmployeeID, {", ".join(c for c in STAFF_RAW_COLUMNS if c != "EmployeeID")},
  filled_fields, salary_value, rows
FROM ordered WHERE rn = 1"""
