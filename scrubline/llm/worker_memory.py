"""Objects that a Python process keeps between tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from types import ModuleType


def remembered(key: Hashable, make: Callable[[], object]):
    """What ``make`` returned when this process first asked for ``key``.

    Functions that Spark sends to executors by value get new globals for every task, so the
    objects are kept in a module of the process that needs no file.
    """
    kept = vars(sys.modules.setdefault("scrubline_worker_memory", ModuleType("scrubline_worker_memory")))
    if key not in kept:
        kept[key] = make()
    return kept[key]
