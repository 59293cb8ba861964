"""Value rules on rows built for the test, with expected values written by hand."""

import pytest
from pyspark.sql import functions as F

from scrubline.functions.numbers import money, number, number_phrase_value
from scrubline.operators.nested import is_json_object
from scrubline.plans import employees, orders_flag, orders_quarantine, orders_screen
from scrubline.plans.staff import shortest_double_text
from scrubline.sources.readers import read_csv, read_json
from scrubline.sources.writers import write


def values(spark, column, texts, kind="string"):
    return [r[0] for r in spark.createDataFrame([(t,) for t in texts], f"v {kind}").select(column).collect()]


def test_number_phrases(spark):
    cases = {
        "ninety-two thousand": 92_000, "one hundred and five": 105, "85000 ": 85_000, "-5": 0, "": 0, None: 0,
        "three billion": 3_000_000_000, "99999999999999999999": None, " ".join(["hundred"] * 10): None,
    }
    assert values(spark, number_phrase_value("v"), cases) == [*cases.values()]


def test_money_and_numbers_take_plain_numbers_only(spark):
    assert values(spark, money("v", "double"), ["$1,234.50", "12d", "7f", "1e3", "-3", "NaN"]) == [1234.5, None, None, 1000.0, -3.0, None]
    assert values(spark, number("v"), ["12d", " 12.5 ", "12.5.3"]) == [None, 12.5, None]


def test_bonus_text_is_plain_decimal(spark):
    given = [1e7, 12345678.9, 12.0, 0.1, float("nan"), None]
    assert values(spark, shortest_double_text(F.col("v")), given, "double") == ["10000000.0", "12345678.9", "12.0", "0.1", "NaN", None]


def test_only_one_whole_object_is_well_formed(spark):
    cases = {'{"a": 1}': True, ' {"a": 1}\n': True, '{"a":1} junk': False, '{"a":1}{"b":2}': False, "{'a':1}": False, "[1]": False, None: False}
    cases |= {'{"a":1,"a":2}': True, '{"a":NaN}': False, '{"a":1}}': False, '{"a":1},"mark":5} {': False, '{"a":[1,2}': False, "{}": True, "": False}
    assert values(spark, is_json_object("v"), cases) == [*cases.values()]


def test_names_with_a_line_break_are_rejected(spark):
    columns = employees.STAFF_RAW_COLUMNS
    rows = [("1", name, *["2020-01-01"] * (len(columns) - 2)) for name in ("Ann", "Ann\n", "Ann-Marie O'Neil")]
    labelled = employees.label_employees(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)))
    assert {r["FullName"]: r["reject_reason"] for r in labelled.collect()} == {
        "Ann": None, "Ann\n": "invalid_name", "Ann-Marie O'Neil": None,
    }


def test_discount_limits_hold_before_rounding(spark):
    assert [str(v) for v in values(spark, orders_flag.replaced_discount(F.col("v")), ["100.004", "100", "7.5", "N/A"])] == [
        "10.00", "100.00", "7.50", "0.00",
    ]


def web_order(number, quantity, discount):
    return (number, "Ann", "ann@example.org", "2025-01-01", "2025-01-02", quantity, "10", discount, "Road 1", "12345", "Shipped")


def test_smallest_quantity_and_discount_over_the_limit_are_rejected(spark):
    rows = [web_order("1", "-2147483648", "0"), web_order("2", "5", "100.004"), web_order("3", "-5", "100")]
    frame = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in orders_screen.WEB_ORDER_COLUMNS))
    assert {r["OrderID"]: (r["Quantity"], r["reject_reason"]) for r in orders_screen.screen_orders(frame).collect()} == {
        "1": (None, "quantity_out_of_range"), "2": (5, "discount_out_of_range"), "3": (5, None),
    }


def test_line_breaks_survive_csv(spark, tmp_path):
    texts = ["a\nb", "c,\"d\"\n\ne", "back\\slash", "plain"]
    write(spark.createDataFrame([(t, str(i)) for i, t in enumerate(texts)], "v string, n string"), f"{tmp_path}/x", "csv")
    back = read_csv(spark, f"{tmp_path}/x", header=True, multiLine=True)
    assert sorted((r["n"], r["v"]) for r in back.collect()) == [(str(i), t) for i, t in enumerate(texts)]


def test_an_earlier_quarantine_is_emptied(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/order_feed.parquet")
    first = orders_quarantine.write_quarantine(raw, f"{tmp_path}/clean", f"{tmp_path}/held", "2026-07-01")
    held = spark.read.parquet(f"{tmp_path}/held").count()
    assert held == first.rows_held > 0
    second = orders_quarantine.write_quarantine(raw.limit(0), f"{tmp_path}/clean", f"{tmp_path}/held", "2026-07-01")
    spark.catalog.refreshByPath(f"{tmp_path}/held")
    assert second.held_path is None and spark.read.parquet(f"{tmp_path}/held").count() == 0


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_quarantine_is_written_in_the_format_and_files_asked_for(spark, small_dir, tmp_path, fmt):
    got = orders_quarantine.orders_quarantine_stored(spark, small_dir, str(tmp_path), fmt=fmt, files=3)
    want = orders_quarantine.orders_quarantine(spark, small_dir)
    for part in ("clean", "held"):
        assert len([*(tmp_path / part).glob(f"part-*{fmt}")]) == 3
    assert got.dtypes == want.dtypes
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


@pytest.mark.parametrize(
    "stored, plain",
    [
        (orders_quarantine.orders_quarantine_stored, orders_quarantine.orders_quarantine),
        (orders_screen.orders_screen_stored, orders_screen.orders_screen),
    ],
)
def test_written_outputs_hold_every_row(spark, small_dir, stored, plain):
    got, want = stored(spark, small_dir), plain(spark, small_dir)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_json_files_are_judged_line_by_line(spark, tmp_path):
    lines = ['{"order_id":"1","x":2}', '{"order_id":"1"} junk', "", "  ", '{"order_id":"1","order_id":"2"}', "[]", '{"x":1.5}']
    (tmp_path / "lines.txt").write_text("\n".join(lines))
    declared = read_json(spark, str(tmp_path), "order_id string").collect()
    assert sorted(str(r[0]) for r in declared) == ["1", "2", "None", "None", "None"]
    inferred = read_json(spark, str(tmp_path))
    assert inferred.dtypes == [("_corrupt_record", "string"), ("order_id", "string"), ("x", "double")]
    assert sorted(map(str, map(tuple, inferred.collect()))) == sorted(
        map(str, [(None, "1", 2.0), (lines[1], None, None), (None, "2", None), ("[]", None, None), (None, None, 1.5)])
    )
