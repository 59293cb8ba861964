"""Exact copies, repeated keys and conflicting values.

All of these are aggregations, so Spark combines map-side before the shuffle:
a key that holds a large share of the rows is reduced to one partial row per
task before it moves, and the join back is re-planned at run time by adaptive
execution (broadcast when the key table is small, skew split when not).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedupe_exact(df: DataFrame) -> DataFrame:
    """Remove whole-row copies; NULLs compare equal."""
    return df.dropDuplicates()


def count_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """One row per distinct whole row with the number of times it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def attach_group_values(
    df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], null_keys_match: bool = True
) -> DataFrame:
    """Append per-group aggregates to every row of the group.

    The aggregation is partial (map-side), and the join back is left outer, so
    every input row is kept. With ``null_keys_match`` a NULL key forms a group
    of its own, as in ``GROUP BY``.
    """
    keys = list(keys)
    grouped = df.groupBy(*keys).agg(*aggs)
    renamed = grouped.select(
        *[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)],
        *[c for c in grouped.columns if c not in keys],
    )
    cond = None
    for i, k in enumerate(keys):
        left, right = df[k], renamed[f"__key_{i}"]
        c = left.eqNullSafe(right) if null_keys_match else left == right
        cond = c if cond is None else cond & c
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"__key_{i}" for i in range(len(keys))])


def flag_repeated_keys(
    df: DataFrame, key: str, out: str = "Status", fail: str = "FAIL", ok: str = "PASS"
) -> DataFrame:
    """``out`` is ``fail`` on every row whose key occurs on more than one row.

    A NULL key counts as zero occurrences and passes. The join back is
    null-safe so no ``IS NOT NULL`` filter is inferred on one branch only,
    which lets both branches share a single scan and exchange of ``df``.
    """
    counted = attach_group_values(df, [key], [F.count(F.col(key)).alias("__key_rows")])
    flag = F.when(F.col("__key_rows") > 1, F.lit(fail)).otherwise(F.lit(ok))
    return counted.withColumn(out, flag).drop("__key_rows")


def duplicate_keys(df: DataFrame, keys: Sequence[str], name: str = "rows") -> DataFrame:
    """Keys that occur on more than one row, with their row count."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(name))
        .where(F.col(name) > 1)
    )


def distinct_value_counts(df: DataFrame, key: str, col: str, name: str) -> DataFrame:
    """Per key, the number of distinct non-NULL values of ``col``."""
    return df.groupBy(key).agg(F.countDistinct(col).alias(name))


def conflicting_keys(df: DataFrame, key: str, col: str, name: str) -> DataFrame:
    """Keys holding more than one distinct non-NULL value of ``col``."""
    return distinct_value_counts(df, key, col, name).where(F.col(name) > 1)


def rows_of_conflicting_keys(df: DataFrame, key: str, col: str, name: str) -> DataFrame:
    """Every row of the keys found by :func:`conflicting_keys`, with the count."""
    conflicts = conflicting_keys(df, key, col, name)
    return df.join(conflicts, key, "inner")
