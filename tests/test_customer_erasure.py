"""Erasing expired customers: who is expired, which documents go with them, and what a second run does."""

import datetime as dt
import os

import pytest

from conftest import assert_same_rows, duck_views, rows_of, sql_rows
from scrubline.plans import customer_erasure
from scrubline.session import new_work_path

# Made-up orders and documents. With 365 days, customers last seen before 2025-07-01 are expired on 2026-07-01.
OLD, EDGE, NEW = dt.datetime(2025, 6, 30, 23, 59, 59), dt.datetime(2025, 7, 1), dt.datetime(2026, 1, 1)
ORDERS = [("gone", 1, OLD), ("gone", 1, OLD), ("edge", 2, EDGE), ("wrote", 3, OLD), ("gone", 4, OLD), ("stays", 4, NEW)]
DOCUMENTS = {
    '{"customer_id": "gone", "order_id": "2"}': False,
    '{"customer_id": "wrote", "order_id": "1"}': True,
    '{"order_id": "1"}': False,
    '{"customer_id": null, "order_id": "4"}': False,
    '{"customer_id": null, "order_id": "3"}': True,
    '{"customer_id": "", "order_id": "3"}': False,
    '{"order_id": "01"}': True,
    "{}": True,
    '{"customer_id": "gone"': True,
    '{"customer_id": "gone"} and more': True,
    "": True,
}


def test_only_expired_customers_go_and_only_once(spark):
    orders = spark.createDataFrame(ORDERS, "CustomerID string, OrderID bigint, received_at timestamp_ntz")
    documents = spark.createDataFrame([(text, NEW if "wrote" in text else OLD) for text in DOCUMENTS], "value string, received_at timestamp_ntz")
    for _ in range(2):
        expired = customer_erasure.expired_customers(orders, documents, "2026-07-01")
        target = new_work_path(spark, "erased")
        customer_erasure.erase_customers(orders, documents, expired, target)
        orders, documents = spark.read.parquet(f"{target}/orders"), spark.read.parquet(f"{target}/documents")
        assert_same_rows(rows_of(orders), [row for row in ORDERS if row[0] != "gone"])
        assert sorted(r.value for r in documents.collect()) == sorted(text for text, stays in DOCUMENTS.items() if stays)
    assert customer_erasure.expired_customers(orders, documents, "2026-07-01").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rows_left_match_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_same_rows(rows_of(customer_erasure.expired_customer_erasure(spark, base)), sql_rows(duck_views(base), customer_erasure.ROWS_LEFT_SQL))
