"""Releasing held orders: failures halfway, reruns and an empty quarantine."""

import os

import pytest

from conftest import assert_same_rows, rows_of
from scrubline.plans import orders_release
from scrubline.plans.orders_flag import FLAGGED_SCHEMA
from scrubline.plans.orders_quarantine import write_quarantine
from scrubline.session import new_work_path
from scrubline.streaming.batches import read_batches


def both(spark, folder):
    clean = rows_of(read_batches(spark, f"{folder}/clean", FLAGGED_SCHEMA))
    return clean, rows_of(spark.read.parquet(f"{folder}/held"))


def test_a_release_that_fails_halfway_can_run_again(spark, small_dir, monkeypatch):
    feed = spark.read.parquet(f"{small_dir}/order_feed.parquet")
    whole, broken = (new_work_path(spark, name) for name in ("whole", "broken"))
    for folder in (whole, broken):
        run = write_quarantine(feed, f"{folder}/clean/batch=0", f"{folder}/held", "2026-07-01")
    orders_release.release_held(spark, whole, 1)
    want = both(spark, whole)
    assert run.rows_out < len(want[0]) and sum(map(len, want)) == run.rows_out + run.rows_held

    real = orders_release.write

    def fails_at(path):
        def write(df, target, *args, **options):
            if os.path.basename(target) == path:
                raise RuntimeError("lost connection")
            real(df, target, *args, **options)

        return write

    for step in ("1", "held"):
        monkeypatch.setattr(orders_release, "write", fails_at(step))
        with pytest.raises(RuntimeError):
            orders_release.release_held(spark, broken, 1)
    monkeypatch.setattr(orders_release, "write", real)
    for number in (1, 1, 2):
        orders_release.release_held(spark, broken, number)
        for got, expected in zip(both(spark, broken), want):
            assert_same_rows(got, expected)


def test_nothing_held_leaves_no_quarantine_folder(spark, small_dir, tmp_path):
    feed = spark.read.parquet(f"{small_dir}/order_feed.parquet")
    good = feed.where("OrderStatus = 'Pending' AND Quantity = '1' AND ShipDate IS NULL").dropDuplicates(["OrderID"])
    good.write.parquet(f"{tmp_path}/order_feed.parquet")
    found = orders_release.orders_quarantine_release(spark, str(tmp_path))
    assert found.count() == good.count() > 0 == found.where("outcome <> 'clean'").count()


def test_more_tasks_write_the_folders_of_more_rows(spark, small_dir, monkeypatch):
    folder = new_work_path(spark, "release")
    monkeypatch.setattr(orders_release, "new_work_path", lambda *_: folder)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        orders_release.orders_quarantine_release(spark, small_dir)
    finally:
        spark.conf.unset(merging)
    assert len(spark.read.parquet(f"{folder}/clean/batch=0").inputFiles()) > 1
