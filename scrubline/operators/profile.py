"""Column profiles computed in one scan and one tiny final aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.functions.text import NULL_TOKENS, has_non_ascii, is_padded


def text_null_profile(
    df: DataFrame, cols: Sequence[str], tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Per text column: SQL NULLs, null tokens (after trimming), padded and non-ASCII values.

    All counts come from a single global aggregation (partial per task), which is
    then unpivoted to one row per column.
    """
    measures = []
    for c in cols:
        col = F.col(c)
        measures += [
            F.count_if(col.isNull()).alias(f"{c}__sql_nulls"),
            F.count_if(F.trim(col).isin(list(tokens))).alias(f"{c}__null_tokens"),
            F.count_if(is_padded(col)).alias(f"{c}__padded"),
            F.count_if(has_non_ascii(col)).alias(f"{c}__non_ascii"),
        ]
    wide = df.agg(*measures)
    stack_args = ", ".join(
        f"'{c}', `{c}__sql_nulls`, `{c}__null_tokens`, `{c}__padded`, `{c}__non_ascii`"
        for c in cols
    )
    return wide.selectExpr(
        f"stack({len(cols)}, {stack_args}) as (column_name, sql_nulls, null_tokens, padded, non_ascii)"
    )
