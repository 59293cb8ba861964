"""Shared pieces of the DuckDB reference SQL that the tests compare the jobs with.

DuckDB parses more loosely than Spark, so each piece states Spark's rule
explicitly: dates must match the digit counts of their pattern before
``strptime`` is tried, and integer text must be all digits before a cast
(DuckDB rounds ``2.5`` to 3 where Spark gives NULL).
"""

from __future__ import annotations

from collections.abc import Sequence

# Spark date pattern -> (full-match digit shape, DuckDB strptime format).
DATE_SHAPES = {
    "yyyy-MM-dd": (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
    "MM/dd/yyyy": (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y"),
    "yyyy/MM/dd": (r"[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d"),
    "dd-MM-yyyy": (r"[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y"),
    "d-M-yyyy": (r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", "%d-%m-%Y"),
}


def date_sql(col: str, formats: Sequence[str]) -> str:
    """First format whose shape and calendar date match, else NULL."""
    parts = [
        f"CASE WHEN regexp_full_match({col}, '{shape}') THEN CAST(try_strptime({col}, '{fmt}') AS DATE) END"
        for shape, fmt in (DATE_SHAPES[f] for f in formats)
    ]
    return f"coalesce({', '.join(parts)})"


def int_sql(col: str) -> str:
    """Spark's ``try_cast(text AS int)``: optional surrounding spaces, sign, digits."""
    return f"CASE WHEN regexp_full_match({col}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST({col} AS INTEGER) END"


def tokens_sql(tokens: Sequence[str]) -> str:
    return "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in tokens) + ")"


def null_token_sql(col: str, tokens: Sequence[str]) -> str:
    return f"CASE WHEN {col} IN {tokens_sql(tokens)} THEN NULL ELSE {col} END"


def money_double_sql(col: str) -> str:
    """``$`` and commas removed, cast to double; NaN and infinities give NULL."""
    v = f"TRY_CAST(regexp_replace({col}, '[$,]', '', 'g') AS DOUBLE)"
    return f"CASE WHEN isnan({v}) OR isinf({v}) THEN NULL ELSE {v} END"


def money_decimal_sql(col: str) -> str:
    return f"TRY_CAST(regexp_replace({col}, '[$,]', '', 'g') AS DECIMAL(10,2))"


def count_word_sql(col: str) -> str:
    """Trimmed lower-case count word zero..ten, or integer text, else NULL."""
    t = f"lower(trim({col}))"
    words = " ".join(
        f"WHEN '{w}' THEN {i}"
        for i, w in enumerate(
            ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine", "ten")
        )
    )
    return f"coalesce(CASE {t} {words} END, {int_sql(t)})"


def initcap_sql(col: str) -> str:
    """Spark's ``initcap``: each space-separated word upper-cased first, rest lower-case."""
    return (
        f"array_to_string(list_transform(string_split(lower({col}), ' '), "
        f"lambda w: upper(w[1]) || w[2:]), ' ')"
    )
