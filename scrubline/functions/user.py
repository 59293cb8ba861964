"""User-supplied Python functions applied to a column.

Built-in expressions stay in generated JVM code and should be preferred; a user
function is the escape hatch for logic they cannot state. Values cross to
Python in Arrow batches, not one row at a time, and the function sees SQL NULL
as ``None``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def apply_scalar(fn: Callable, c: Column | str, return_type: DataType | str | None = None) -> Column:
    """``fn`` applied to each value of ``c``.

    With no ``return_type`` the result is text, as Python's ``str`` writes the
    returned value. A declared type makes the result that type; a value that
    does not fit it is an error.
    """
    if return_type is None:
        wrapped = F.udf(fn, useArrow=True)
    else:
        wrapped = F.udf(fn, return_type, useArrow=True)
    return wrapped(_col(c))
