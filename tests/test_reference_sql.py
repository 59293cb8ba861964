"""Each job against its DuckDB reference SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, duck_views, rows_of, sql_rows
from scrubline.plans import  employees
from scrubline.plans import orders_audit, orders_flag
from scrubline.plans import orders_quarantine, orders_screen, staff


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sorted_staff_order(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    con = duck_views(base)
    got = rows_of(staff.staff_sorted(spark, base))
    assert_same_rows(got, sql_rows(con, staff.SORTED_STAFF_SQL), ordered=True)


def test_clean_employees_in_id_order(spark, sf_dir):
    ids = [r[0] for r in rows_of(employees.employees_clean(spark, sf_dir))]
    assert ids == sorted(ids)
