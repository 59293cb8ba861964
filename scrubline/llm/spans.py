"""Marked spans of texts as plain columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def span_summary(found: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """``doc_id``, a count per base kind, a digest of the base kinds' spans, and all ``spans`` as text.

    ``found`` has ``id`` and ``spans`` (structs with kind, start and end) in the order to list them.
    """

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        F.col("id").alias("doc_id"),
        *(F.size(of_kinds(kind)).cast("bigint").alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(_listed(of_kinds(*base_kinds)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
