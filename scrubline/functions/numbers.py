"""Numeric repairs: counts written as words, money text, bounds, number phrases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubline.functions.lookup import lookup
from scrubline.functions.text import strip_whitespace

# Cardinal words and their values; a number phrase adds them up.
NUMBER_WORDS = {
    "zero": 0, "one": 1, "two": 2, "three": 3, "four": 4, "five": 5, "six": 6, "seven": 7, "eight": 8,
    "nine": 9, "ten": 10, "eleven": 11, "twelve": 12, "thirteen": 13, "fourteen": 14, "fifteen": 15,
    "sixteen": 16, "seventeen": 17, "eighteen": 18, "nineteen": 19, "twenty": 20, "thirty": 30, "forty": 40,
    "fifty": 50, "sixty": 60, "seventy": 70, "eighty": 80, "ninety": 90,
}
# Those accepted in quantity fields.
COUNT_WORDS = {word: value for word, value in NUMBER_WORDS.items() if value <= 10}
# A number written plainly, with or without an exponent; Spark's casts also take type suffixes (12d).
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Scale words that close a group into the total.
SCALE_WORDS = {"thousand": 1000, "million": 1000000, "billion": 1000000000}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_from_text(c: Column | str, words=COUNT_WORDS) -> Column:
    """Trimmed, lower-cased count word or integer text; anything else NULL."""
    t = F.lower(F.trim(_col(c)))
    return F.coalesce(lookup(t, words).cast("int"), t.try_cast("int"))


def count_or_default(c: Column | str, default: int = 1, words=COUNT_WORDS) -> Column:
    """Count from text where missing, unparseable or non-positive values take ``default``."""
    q = count_from_text(c, words)
    return F.when(q.isNull() | (q <= 0), F.lit(default)).otherwise(q).cast("int")


def money(c: Column | str, dtype: str = "decimal(10,2)") -> Column:
    """Money text with ``$`` and thousands commas removed, cast to ``dtype``.

    Unparseable text (``NaN``, ``Infinity``, ``12.5.3``, words) or a value too
    wide for the type gives NULL; the sign is kept.
    """
    text = F.regexp_replace(_col(c), r"[$,]", "")
    value = F.when(text.rlike(PLAIN_NUMBER), text.try_cast(dtype))
    if dtype in ("double", "float"):
        value = F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
    return value


def number(c: Column | str, dtype: str = "double") -> Column:
    """Numeric text cast to ``dtype``; unparseable text, NaN and infinities give NULL."""
    value = F.when(_col(c).rlike(PLAIN_NUMBER), _col(c).try_cast(dtype))
    if dtype in ("double", "float"):
        value = F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
    return value


def clamp(c: Column | str, lo=None, hi=None) -> Column:
    """Clamp to ``lo..hi``; NULL stays NULL (unlike ``greatest``/``least``)."""
    c = _col(c)
    out = c
    if lo is not None:
        out = F.when(c < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(c > F.lit(hi), F.lit(hi)).otherwise(out)
    return out


def number_phrase_value(c: Column | str) -> Column:
    """Whole number written as digits or as an English cardinal phrase.

    NULL or empty text gives 0. Otherwise the text is lower-cased and stripped;
    an optional minus and digits give that number floored at 0. Any other text
    is split on runs of white space and hyphens and scanned left to right with
    a group ``g`` and total ``t``: unit and tens words add to ``g``,
    ``hundred`` sets ``g`` to ``max(g, 1) * 100``, a scale word adds
    ``max(g, 1) * scale`` to ``t`` and resets ``g``; other words are ignored.
    The value is ``t + g``, or NULL if it is too large for a bigint. Runs as one native expression, no Python.
    """
    raw = _col(c)
    text = strip_whitespace(F.lower(raw))
    whole = text.try_cast("bigint")
    words = F.split(text, r"(?U)[\s\-]+")
    word_value = F.create_map(*(F.lit(x) for pair in NUMBER_WORDS.items() for x in pair))
    scales = F.create_map(*[F.lit(x) for kv in SCALE_WORDS.items() for x in kv])
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")

    def step(acc: Column, w: Column) -> Column:
        g, t = acc["g"], acc["t"]
        add = F.try_element_at(word_value, w).cast("bigint")
        scale = F.try_element_at(scales, w).cast("bigint")
        base = F.when(g < one, one).otherwise(g)
        return (
            F.when(add.isNotNull(), F.struct(F.try_add(g, add).alias("g"), t.alias("t")))
            .when(w == "hundred", F.struct(F.try_multiply(base, F.lit(100).cast("bigint")).alias("g"), t.alias("t")))
            .when(scale.isNotNull(), F.struct(zero.alias("g"), F.try_add(t, F.try_multiply(base, scale)).alias("t")))
            .otherwise(acc)
        )

    phrase = F.aggregate(
        words,
        F.struct(zero.alias("g"), zero.alias("t")),
        step,
        lambda acc: F.try_add(acc["t"], acc["g"]),
    )
    return (
        F.when(raw.isNull() | (raw == ""), zero)
        .when(text.rlike(r"^-?[0-9]+$"), F.when(text.startswith("-"), zero).otherwise(whole))
        .otherwise(phrase)
    )
