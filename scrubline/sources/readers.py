"""File readers with explicit schemas and malformed-record handling.

Declared schemas are the default: inference costs an extra pass over the
files and turns text such as ``007`` into numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scrubline.operators.nested import JSON_SPACE, is_json_object
from scrubline.session import new_work_path

CORRUPT_COLUMN = "_corrupt_record"

_MODES = {"permissive": "PERMISSIVE", "drop": "DROPMALFORMED", "fail": "FAILFAST"}


# Reader null marker that no landed text uses: with it, an unquoted empty field
# reads as NULL while a quoted empty field ("") stays an empty string.
_NO_NULL_TEXT = "\u0000"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    header: bool = False,
    mode: str = "permissive",
    corrupt_column: str | None = None,
    infer: bool = False,
    keep_text: bool = True,
    **options,
) -> DataFrame:
    """Read CSV files.

    ``schema`` binds by position, whatever the header says. ``mode`` is
    ``permissive`` (bad fields become NULL, and with ``corrupt_column`` the raw
    line is kept), ``drop`` (malformed lines give no row) or ``fail`` (the job
    fails on the first malformed line). Column pruning is switched off for this
    read, so a malformed line is judged on all its fields whichever columns a
    later step uses. With ``keep_text`` surrounding spaces are kept, quotes are
    escaped by doubling, and a quoted empty field stays an empty string,
    distinct from an unquoted empty field, which is NULL.
    """
    reader = (
        spark.read.option("header", header)
        .option("mode", _MODES[mode])
        .option("columnPruning", False)
        .option("escape", '"')
    )
    if keep_text:
        reader = (
            reader.option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", _NO_NULL_TEXT)
        )
    if schema is not None:
        if corrupt_column:
            if isinstance(schema, str):
                schema = f"{schema}, {corrupt_column} string"
            else:
                schema = StructType(list(schema.fields)).add(corrupt_column, "string")
            reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def parse_csv_column(
    df: DataFrame,
    column: str,
    schema: str,
    mode: str = "permissive",
    corrupt_column: str = CORRUPT_COLUMN,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse CSV text held one line per row in ``column`` with a declared schema.

    The columns named by ``keep`` come first, as they are.

    Same rules as reading CSV files: fields bind by position, commas inside
    double quotes do not split, a line with the wrong number of fields or a
    non-empty field that is not a valid value of its type is malformed.
    ``permissive`` keeps every line, with the raw text of malformed lines in
    ``corrupt_column``; ``drop`` keeps only well-formed lines; ``fail`` makes
    the job fail on the first malformed line, even under a bare ``count()``.

    Options are always passed to ``from_csv``, which stops the optimizer from
    narrowing its schema, so every field of every line is checked.
    """
    opts = {"mode": "FAILFAST" if mode == "fail" else "PERMISSIVE", "escape": '"'}
    full = schema
    if mode != "fail":
        full = f"{schema}, {corrupt_column} string"
        opts["columnNameOfCorruptRecord"] = corrupt_column
    parsed = df.select(*keep, F.from_csv(F.col(column), full, opts).alias("__row"))
    if mode == "fail":
        # A filter is never pruned away, so parsing (and failing) happens
        # even when no column of the result is used.
        return parsed.where(F.col("__row").isNotNull()).select(*keep, "__row.*")
    rows = parsed.select(*keep, "__row.*")
    if mode == "drop":
        return rows.where(F.col(corrupt_column).isNull()).drop(corrupt_column)
    return rows


def read_json(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    multiline: bool = False,
    corrupt_column: str = CORRUPT_COLUMN,
) -> DataFrame:
    """Read JSON objects: one per line, or spanning lines with ``multiline``.

    With a schema, fields bind by name. A line that isn't exactly one object gives a row of NULLs, an
    empty one gives no row. Without a schema it is inferred, and malformed lines keep their text in
    ``corrupt_column``; see :func:`infer_json_schema`. Multi-line files cannot be split, so keep them small.
    """
    if multiline:
        reader = spark.read.option("multiLine", True)
        return (reader.schema(schema) if schema else reader.option("columnNameOfCorruptRecord", corrupt_column)).json(path)
    lines = read_text(spark, path).where(F.ltrim("value", F.lit(JSON_SPACE)) != "")
    known = schema or infer_json_schema(lines)
    lines = lines.withColumn("__good", is_json_object("value"))
    parsed = lines.select("value", "__good", F.when(F.col("__good"), F.from_json("value", known)).alias("__doc"))
    if schema:
        return parsed.select("__doc.*")
    columns = {name: F.col("__doc")[name] for name in known.names}
    columns[corrupt_column] = F.when(~F.col("__good"), F.col("value"))
    return parsed.select(*(columns[name].alias(name) for name in sorted(columns)))


def infer_json_schema(lines: DataFrame) -> StructType:
    """The schema of all JSON objects in the column ``value``, each field with the type that fits all its values.

    Objects that repeat a field name are left aside, because they would name a column twice. The others are
    written as text once, for Spark's own inference to read.
    """
    spark = lines.sparkSession
    path = new_work_path(spark, "json-lines")
    lines.where(is_json_object("value") & F.try_parse_json("value").isNotNull()).select("value").write.text(path)
    return spark.read.json(path).schema


def read_text(spark: SparkSession, path: str, folder_columns: str | None = None) -> DataFrame:
    """One ``value`` string per line; LF, CR and CRLF each end a line.

    ``folder_columns`` declares the columns of ``name=value`` folders, such as ``"month string"``.
    """
    return spark.read.schema(f"value string, {folder_columns}" if folder_columns else "value string").text(path)
