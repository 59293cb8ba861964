"""Streaming jobs on small made-up landings: late repeats, late copies, restarts."""

from __future__ import annotations

import datetime as dt
import pathlib

from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of
from scrubline.plans.orders_flag import RAW_ORDER_COLUMNS, RAW_ORDER_SCHEMA, flag_orders
from scrubline.session import new_work_path
from scrubline.streaming import orders
from scrubline.streaming.batches import read_touched, write_bucketed
from scrubline.streaming.upsert import current_rows, merge_latest


def _row(order_id, name, received, qty="2", date="2025-01-05"):
    # Made-up order row for the test.
    return (
        order_id, "C000000001", name, "a@b.example", date, "2025-01-07", "P00001", "Widget",
        qty, "$10.00", "5", "Card", "1 Main St", "Town", "Land", "01234", "Delivered",
        dt.datetime(2025, 1, received),
    )


def _land(spark, landing, rows):
    spark.createDataFrame(rows, RAW_ORDER_SCHEMA).write.mode("append").parquet(landing)


def _run_all(query):
    query.awaitTermination()
    query.stop()


def test_late_repeat_flips_status_and_late_copy_is_dropped(spark):
    landing, root, ckpt = (new_work_path(spark, x) for x in ("landing", "flag", "ckpt"))
    first = [_row(1, "Ann", 1), _row(2, "Bob", 1)]
    second = [_row(1, "Ann ", 20), _row(2, "Bob", 1), _row(3, "Cy", 21)]
    _land(spark, landing, first)
    _run_all(orders.start_flagging(spark, landing, root, ckpt))
    status = {r.OrderID: r.Status for r in orders.read_flagged(spark, root).collect()}
    assert status == {1: "PASS", 2: "PASS"}
    _land(spark, landing, second)
    _run_all(orders.start_flagging(spark, landing, root, ckpt))
    got = orders.read_flagged(spark, root)
    everything = spark.createDataFrame(first + second, RAW_ORDER_SCHEMA)
    assert_same_rows(rows_of(got), rows_of(flag_orders(everything, "2026-07-01")))
    assert sorted((r.OrderID, r.Status) for r in got.collect()) == [(1, "FAIL"), (1, "FAIL"), (2, "PASS"), (3, "PASS")]


def test_quarantine_moves_a_row_once_its_id_repeats(spark):
    landing, root, ckpt = (new_work_path(spark, x) for x in ("landing", "quarantine", "ckpt"))
    _land(spark, landing, [_row(7, "Ann", 1), _row(8, "Bob", 1)])
    _run_all(orders.start_flagging(spark, landing, root, ckpt, discount="clamp"))
    assert orders.quarantine_table(spark, root).count() == 0
    _land(spark, landing, [_row(7, "Ann", 15, qty="3")])
    _run_all(orders.start_flagging(spark, landing, root, ckpt, discount="clamp"))
    clean = {r.OrderID for r in orders.clean_table(spark, root).collect()}
    held = [r.OrderID for r in orders.quarantine_table(spark, root).collect()]
    assert clean == {8}
    assert sorted(held) == [7, 7]


def _plans_of_writes(spark, monkeypatch, discount):
    """The plans by which the second batch of a flagging job writes each of its tables."""
    plans = {}
    real = orders.write_batch

    def write_batch(df, table, batch_id, **options):
        real(df, table, batch_id, **options)
        plans[pathlib.Path(table).name] = df._jdf.queryExecution().executedPlan().toString()

    monkeypatch.setattr(orders, "write_batch", write_batch)
    landing, root, ckpt = (new_work_path(spark, x) for x in ("landing", "flagged", "ckpt"))
    for day in (1, 2):
        _land(spark, landing, [_row(1, f"Ann {day}", day)])
        _run_all(orders.start_flagging(spark, landing, root, ckpt, discount=discount))
    assert {r.Status for r in orders.read_flagged(spark, root).collect()} == {"FAIL"}
    return plans


def test_each_task_of_the_flagging_job_joins_one_partition(spark, monkeypatch):
    assert "Coalesce " not in _plans_of_writes(spark, monkeypatch, "replace")["repeated"]


def test_each_task_of_the_quarantine_job_joins_one_partition(spark, monkeypatch):
    assert "Coalesce " not in _plans_of_writes(spark, monkeypatch, "clamp")["repeated"]


def test_dedupe_stream_survives_restarts(spark):
    landing, out, ckpt = (new_work_path(spark, x) for x in ("landing", "dedupe", "ckpt"))
    batches = [[_row(1, "Ann", 1), _row(1, "Ann", 1)], [_row(1, "Ann", 1), _row(2, "Bob", 2)], [_row(2, "Bob", 2)]]
    for rows in batches:
        _land(spark, landing, rows)
        _run_all(orders.start_dedupe(spark, landing, out, ckpt))
    got = spark.read.schema(RAW_ORDER_SCHEMA).parquet(out)
    assert sorted(r.OrderID for r in got.collect()) == [1, 2]


def test_quarantine_stream_keeps_its_state_on_disk(spark):
    landing, root, ckpt = (new_work_path(spark, x) for x in ("landing", "quarantine", "ckpt"))
    own = {name: spark.conf.get(name, None) for name in orders.STATE_SETTINGS}
    _land(spark, landing, [_row(1, "Ann", 1)])
    query = orders.start_flagging(spark, landing, root, ckpt, discount="clamp")
    _run_all(query)
    state = query.lastProgress["stateOperators"][0]
    assert any(name.startswith("rocksdb") for name in state["customMetrics"])
    assert {name: spark.conf.get(name, None) for name in orders.STATE_SETTINGS} == own


def test_a_stream_started_with_state_in_memory_goes_on(spark, monkeypatch):
    landing, out, ckpt = (new_work_path(spark, x) for x in ("landing", "dedupe", "ckpt"))
    _land(spark, landing, [_row(1, "Ann", 1)])
    with monkeypatch.context() as earlier:
        earlier.setattr(orders, "STATE_SETTINGS", {})
        _run_all(orders.start_dedupe(spark, landing, out, ckpt))
    _land(spark, landing, [_row(1, "Ann", 1), _row(2, "Bob", 2)])
    _run_all(orders.start_dedupe(spark, landing, out, ckpt))
    assert sorted(r.OrderID for r in spark.read.schema(RAW_ORDER_SCHEMA).parquet(out).collect()) == [1, 2]


def test_daily_counts_include_late_rows(spark):
    landing, out, ckpt = (new_work_path(spark, x) for x in ("landing", "daily", "ckpt"))
    _land(spark, landing, [_row(1, "Ann", 1, qty="2"), _row(2, "Bob", 1, qty="abc")])
    _run_all(orders.start_daily_counts(spark, landing, out, ckpt))
    _land(spark, landing, [_row(3, "Cy", 28, qty="ten"), _row(1, "Ann", 1, qty="2")])
    _run_all(orders.start_daily_counts(spark, landing, out, ckpt))
    got = [tuple(r) for r in spark.read.parquet(out).collect()]
    assert got == [(dt.date(2025, 1, 5), 3, 13)]


def test_merge_in_batches_equals_one_merge(spark):
    rows = [_row(1, "Ann", 1), _row(1, "Ann B", 9), _row(2, "Bob", 3), _row(3, "Cy", 2), _row(3, "Cy C", 5)]
    df = spark.createDataFrame(rows, RAW_ORDER_SCHEMA)
    split = new_work_path(spark, "curated-split")
    day = F.dayofmonth("received_at")
    for batch_id, (lo, hi) in enumerate(((6, 10), (1, 3), (3, 6))):
        merge_latest(df.where((day >= lo) & (day < hi)), split, batch_id)
    merge_latest(df.where((day >= 3) & (day < 6)), split, 2)
    whole = new_work_path(spark, "curated-whole")
    merge_latest(df, whole, 0)
    read = lambda p: rows_of(current_rows(spark, p, RAW_ORDER_SCHEMA))
    assert_same_rows(read(split), read(whole))
    assert sorted((r[0], r[2]) for r in read(split)) == [(1, "Ann B"), (2, "Bob"), (3, "Cy C")]


def _files(root):
    """Data files under a folder, with the time they were written."""
    return {p: p.stat().st_mtime_ns for p in pathlib.Path(root).rglob("*.parquet")}


def test_batches_leave_earlier_files_in_place(spark):
    landing, root, ckpt = (new_work_path(spark, x) for x in ("landing", "flag", "ckpt"))
    curated = new_work_path(spark, "curated")
    seen = {}
    batches = [[_row(1, "Ann", 1), _row(2, "Bob", 1)], [_row(3, "Cy", 2), _row(3, "Di", 2)], [_row(1, "Ann", 3), _row(3, "Ed", 3)]]
    for batch_id, rows in enumerate(batches):
        _land(spark, landing, rows)
        _run_all(orders.start_flagging(spark, landing, root, ckpt))
        merge_latest(spark.createDataFrame(rows, RAW_ORDER_SCHEMA), curated, batch_id)
        now = _files(root) | _files(curated)
        assert seen.items() <= now.items()
        seen = now
    status = sorted((r.OrderID, r.Status) for r in orders.read_flagged(spark, root).collect())
    assert status == [(1, "FAIL"), (1, "FAIL"), (2, "PASS"), (3, "FAIL"), (3, "FAIL"), (3, "FAIL")]
    current = sorted((r.OrderID, r.CustomerName) for r in current_rows(spark, curated, RAW_ORDER_SCHEMA).collect())
    assert current == [(1, "Ann"), (2, "Bob"), (3, "Ed")]


def test_a_small_batch_reads_only_its_buckets(spark):
    table = new_work_path(spark, "bucketed")
    for batch_id in range(2):
        write_bucketed(spark.range(500).withColumnRenamed("id", "OrderID"), table, batch_id, "OrderID")
    few = spark.createDataFrame([(3,), (77,)], "OrderID bigint")
    found = read_touched(table, "OrderID bigint", few, "OrderID").withColumn("file", F.input_file_name())
    assert found.where("OrderID IN (3, 77)").count() == 4
    folders = {r.file.split("bucket=")[1].split("/")[0] for r in found.select("file").distinct().collect()}
    assert 1 <= len(folders) <= 2
    assert "PartitionFilters: [bucket" in found._jdf.queryExecution().executedPlan().toString()


def test_rows_that_differ_in_where_a_null_stands_are_kept(spark):
    row = _row(1, "Ann", 1)
    rows = [row, row, (*row[:3], None, "x", *row[5:]), (*row[:3], "x", None, *row[5:]), (*row[:3], "x-", None, *row[5:])]
    distinct = orders.distinct_order_stream(spark.createDataFrame(rows, RAW_ORDER_SCHEMA))
    assert distinct.columns == [*RAW_ORDER_COLUMNS] and distinct.count() == 4
