"""Literal lookups and category recoding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lookup(c: Column | str, mapping: Mapping) -> Column:
    """Value of ``c`` in a literal map; a missing key or NULL gives NULL."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def recode(c: Column | str, mapping: Mapping, default=None) -> Column:
    """Case-sensitive category mapping; anything unmapped (NULL too) gives ``default``."""
    return F.coalesce(lookup(c, mapping), F.lit(default))
