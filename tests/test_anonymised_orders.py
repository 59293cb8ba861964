"""Releasing orders to outsiders: group sizes and pseudonyms."""

import hashlib
import hmac
import os
from collections import defaultdict

import pytest

from conftest import assert_same_rows, duck_views, rows_of, sql_rows
from scrubline.plans.anonymised_orders import RELEASED_GROUPS_SQL, hide_small_groups, orders_anonymised_release


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_release_matches_sql_and_hides_small_groups(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = rows_of(orders_anonymised_release(spark, base, b"a secret made up for the test"))
    want = sql_rows(duck_views(base), RELEASED_GROUPS_SQL)
    named = [(hmac.new(b"a secret made up for the test", row[0].encode(), hashlib.sha256).hexdigest(), *row[1:]) for row in want]
    assert_same_rows(got, named)
    members = defaultdict(set)
    for customer, *group in (row[:4] for row in got):
        members[tuple(group)].add(customer)
    assert min(map(len, members.values())) >= 5


def test_areas_go_before_rows_do(spark):
    rows = [("a", "X", "1", "m"), ("b", "X", "1", "m"), ("a", "X", "2", "m"), ("a", "X", None, "m"), ("c", "X", "3", "m"),
            ("a", None, "1", None), ("b", None, "1", None), ("a", "Y", "1", "m"), ("a", "Y", "1", "m")]
    found = hide_small_groups(spark.createDataFrame(rows, "customer string, country string, area string, order_month string"), 2)
    assert_same_rows(rows_of(found), [
        ("a", "X", "1", "m"), ("b", "X", "1", "m"), ("a", "X", None, "m"), ("a", "X", None, "m"), ("c", "X", None, "m"),
        ("a", None, "1", None), ("b", None, "1", None),
    ])
