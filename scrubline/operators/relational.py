"""Relational helpers: group values on every row, unions, ordering."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.operators.dedupe import attach_group_values


def group_max(df: DataFrame, col: str, by: Sequence[str], out: str) -> DataFrame:
    """Greatest non-NULL ``col`` of each group on every row of the group.

    Computed as a partial aggregate joined back rather than a window, so a group
    holding most rows is still reduced map-side instead of landing in one task.
    NULL group keys form one group.
    """
    return attach_group_values(df, by, [F.max(col).alias(out)])


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Positional n-ary union that keeps duplicates; names come from the first."""
    return functools.reduce(DataFrame.union, frames)


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """First ``k`` rows in the given order, planned as a per-task top-k and merge."""
    return df.orderBy(*order).limit(k)
