"""Rules, flags and routing of rows into clean and rejected sets.

A rule is a name and a pass condition; a NULL condition counts as a failure,
so three-valued logic never lets a row slip through both ways. Routing
classifies every row in one projection, so both outputs come from a single
scan of the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named check; rows where ``passes`` is false or NULL fail it."""

    name: str
    passes: Column


def never_null(cond: Column) -> Column:
    """A condition where NULL reads as false."""
    return F.coalesce(cond, F.lit(False))


def first_failure(rules: Sequence[Rule]) -> Column:
    """Name of the first rule a row fails, or NULL when it passes all of them."""
    out = None
    for rule in rules:
        failed = ~never_null(rule.passes)
        out = F.when(failed, F.lit(rule.name)) if out is None else out.when(failed, F.lit(rule.name))
    return out if out is not None else F.lit(None).cast("string")


def label_first_failure(df: DataFrame, rules: Sequence[Rule], out: str = "reject_reason") -> DataFrame:
    """Append the name of the first failed rule (NULL for clean rows)."""
    return df.withColumn(out, first_failure(rules))


def split_on(df: DataFrame, reason: str = "reject_reason") -> tuple[DataFrame, DataFrame]:
    """Split a labelled frame into (clean, rejects); every row lands in exactly one."""
    return df.where(F.col(reason).isNull()), df.where(F.col(reason).isNotNull())


def split_on_flag(df: DataFrame, flag: str) -> tuple[DataFrame, DataFrame]:
    """Split on a never-NULL boolean: (rows where it is false, rows where it is true)."""
    return df.where(~F.col(flag)), df.where(F.col(flag))


def tiers(c: Column, bounds: Sequence[tuple[float, str]], default: str) -> Column:
    """Label of the first ``(threshold, label)`` with ``c > threshold``, else ``default``."""
    out = None
    for threshold, label in bounds:
        cond = c > F.lit(threshold)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def required_when(condition: Column, missing: Column) -> Column:
    """True when ``condition`` holds and the field is ``missing``; never NULL."""
    return never_null(condition & missing)


def matches(c: Column, pattern: str) -> Column:
    """Regular-expression test where NULL fails."""
    return never_null(c.rlike(pattern))
