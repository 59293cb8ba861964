"""scrubline: composable PySpark operators that turn messy order and staff
tables into analysis-ready data.

Value rules live in :mod:`scrubline.functions` (``Column -> Column``), table
operators in :mod:`scrubline.operators` (``DataFrame -> DataFrame``), readers and
writers in :mod:`scrubline.sources`, the ready-made jobs in
:mod:`scrubline.plans` and the incremental jobs in :mod:`scrubline.streaming`.
Nothing here triggers an action or changes session settings unless its
docstring says so.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
