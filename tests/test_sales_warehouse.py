"""The sales warehouse: keys and names over several loads, repeated loads and loads that fail halfway."""

import datetime as dt
import os

import pytest

from conftest import assert_same_rows, duck_views, rows_of, sql_rows
from scrubline.plans import sales_warehouse
from scrubline.session import new_work_path

ORDER = "OrderID bigint, ProductID string, ProductName string, CustomerID string, Country string, OrderDate date, Quantity int, UnitPrice decimal(10,2), Discount decimal(10,2)"


def orders(spark, *rows):
    return spark.createDataFrame([(*row, dt.date(2026, 1, 1), 1, None, None) for row in rows], ORDER)


def names(spark, folder):
    rows = sales_warehouse.sales_with_names(spark, folder).collect()
    return {r.OrderID: (r.product_name, r.customer_country) for r in rows}, {r.ProductID: r.product_key for r in rows}, len(rows)


def test_later_loads_keep_keys_and_count_names_over_all_loads(spark, monkeypatch):
    folder = new_work_path(spark, "warehouse")
    first = orders(spark, (1, "p", " Pen", "c", "N/A"), (2, "p", "pen", "c", None), (3, "q", "", "d", "Peru"))
    sales_warehouse.load_sales(first, folder, 0)
    found, keys, n = names(spark, folder)
    assert (found, n) == ({1: ("Pen", None), 2: ("Pen", None), 3: (None, "Peru")}, 3)

    second = first.union(orders(spark, (4, "p", "pen ", "e", "Chad"), (5, "r", "Rod", "c", "Mali")))
    real = sales_warehouse.write_bucketed

    def fails(*_):
        raise RuntimeError("lost connection")

    monkeypatch.setattr(sales_warehouse, "write_bucketed", fails)
    with pytest.raises(RuntimeError):
        sales_warehouse.load_sales(second, folder, 1)
    monkeypatch.setattr(sales_warehouse, "write_bucketed", real)
    for number in (1, 2):
        sales_warehouse.load_sales(second, folder, number)
        found, later, n = names(spark, folder)
        assert n == 5 and found == {1: ("pen", "Mali"), 2: ("pen", "Mali"), 3: (None, "Peru"), 4: ("pen", "Chad"), 5: ("Rod", "Mali")}
        assert keys.items() <= later.items() and len(set(later.values())) == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loaded_sales_match_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = sales_warehouse.sales_warehouse_load(spark, base).drop("product_key", "customer_key")
    assert_same_rows(rows_of(got), sql_rows(duck_views(base), sales_warehouse.LOADED_SALES_SQL))
