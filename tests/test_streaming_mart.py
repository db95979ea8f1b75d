"""The streaming mart's batch handler, driven with static batches, ends where one batch load ends."""

from __future__ import annotations

import pytest

from cabgrid.config import Period
from cabgrid.plans import warehouse_reports
from cabgrid.session import fresh_path
from cabgrid.sinks import warehouse
from cabgrid.sources.tables import TripTables
from cabgrid.streaming.mart import MartBatchWriter
from cabgrid.streaming.trips import LatenessBatchWriter
from tests.compare import assert_same_rows

JANUARY = Period.of("2025-01-01", "2025-01-31")


def test_batches_and_a_replay_equal_one_load(spark, small_dir):
    tables = TripTables(spark, small_dir)
    target = warehouse_reports.fresh_target(spark)
    target.ensure(spark)
    work = fresh_path(spark, "stream-test")
    handler = MartBatchWriter(tables.zones(), tables.weather(), JANUARY, target, f"{work}/store", f"{work}/staging")
    # Every row in one of three batches; resends of a trip may land in different batches.
    batches = tables.yellow().randomSplit([1.0, 1.0, 1.0], seed=7)
    for i, b in enumerate(batches):
        handler(b, i)
    handler(batches[1], 1)  # a batch replayed after a failure must not count twice
    got = spark.table(target.table_name).toPandas()
    expected = warehouse_reports.hourly_mart_load(spark, small_dir).toPandas()
    assert_same_rows(got, expected)


def test_a_day_in_many_folders_is_merged_without_loss(spark, small_dir, monkeypatch):
    tables, work = TripTables(spark, small_dir), fresh_path(spark, "stream-test")
    target = warehouse_reports.fresh_target(spark)
    target.ensure(spark)
    start = lambda: MartBatchWriter(
        tables.zones(), tables.weather(), JANUARY, target, f"{work}/store", f"{work}/staging", most_folders=2
    )
    batches = tables.yellow().randomSplit([1.0] * 4, seed=5)
    handler = start()
    for i in range(2):
        handler(batches[i], i)
    day = "2025-01-10"
    assert handler.store.folders(1)[day] == [f"batch={i}/dt={day}" for i in range(2)]

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):  # the third batch merges folders, then stops
        patched.setattr(spark.__class__, "createDataFrame", stopped)
        handler(batches[2], 2)
    handler = start()
    assert handler.store.folders(2) == {}
    handler(batches[2], 2)
    handler(batches[3], 3)
    assert handler.store.folders(3)[day] == [f"merged=2/dt={day}", f"batch=3/dt={day}"]
    assert_same_rows(spark.table(target.table_name).toPandas(), warehouse_reports.hourly_mart_load(spark, small_dir).toPandas())


def test_a_replay_restores_a_day_lost_in_a_stop(spark, small_dir, monkeypatch):
    tables = TripTables(spark, small_dir)
    target = warehouse_reports.fresh_target(spark)
    target.ensure(spark)
    work = fresh_path(spark, "stream-test")
    handler = MartBatchWriter(tables.zones(), tables.weather(), JANUARY, target, f"{work}/store", f"{work}/staging")
    early, late = tables.yellow().randomSplit([3.0, 1.0], seed=3)
    handler(early, 0)

    def stop_half_way(rows, table):
        """The old day is removed and the new one not yet moved in."""
        spark.sql(f"ALTER TABLE {table} DROP PARTITION (dt = '2025-01-10')")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(warehouse, "overwrite_mart_partitions", stop_half_way)
        handler(late, 1)
    handler(late, 1)
    assert_same_rows(spark.table(target.table_name).toPandas(), warehouse_reports.hourly_mart_load(spark, small_dir).toPandas())


def test_a_future_clock_does_not_make_later_rows_late(spark):
    path = fresh_path(spark, "lateness")
    writer = LatenessBatchWriter(path, JANUARY)
    # Made-up pickups; the first batch holds one from a clock set a year ahead.
    for number, stamps in enumerate([["2025-01-05 10:00:00", "2026-01-01 00:00:00"], ["2025-01-05 09:00:00", "2025-01-06 09:00:00"]]):
        batch = spark.createDataFrame([(s,) for s in stamps], "s string")
        writer(batch.selectExpr("cast(s as timestamp_ntz) pickup_ts", "timestamp'2025-01-07' _arrival", "'f' _file"), number)
    second = spark.read.parquet(path).where("batch_id = 1").first()
    assert (second.rows_behind_high_water, second.max_hours_behind) == (1, 1.0)
