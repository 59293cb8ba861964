"""Text repairs: trimming, null tokens, capitalisation and profiling tests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that stand for a missing value in the landed files
# (matched case-sensitively, as written).
NULL_TOKENS = ("NULL", "null", "N/A", "NaN", "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove surrounding space characters; tabs and inner spaces stay."""
    return F.trim(_col(c))


def strip_whitespace(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (also no-break spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def null_if_token(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Turn the given text tokens into SQL NULL; SQL NULL stays NULL."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None)).otherwise(c)


def blank_or_null(c: Column | str) -> Column:
    """True when the value is NULL or only spaces; never NULL."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def title_case(c: Column | str) -> Column:
    """Capitalise each space-separated word and lower-case the rest (``HR`` gives ``Hr``)."""
    return F.trim(F.initcap(_col(c)))


def is_padded(c: Column | str) -> Column:
    """True when a non-NULL value differs from its space-trimmed form."""
    c = _col(c)
    return c.isNotNull() & (c != F.trim(c))


def has_non_ascii(c: Column | str) -> Column:
    """True when a non-NULL value holds any character outside ASCII."""
    c = _col(c)
    return c.isNotNull() & c.rlike(r"[^\x00-\x7F]")
