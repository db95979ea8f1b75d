"""Backfills and repairs of the stored mart: a stop half-way loses nothing and a second run writes nothing."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from cabgrid.config import Period
from cabgrid.plans import mart
from cabgrid.plans.reload import reload_changed_days
from cabgrid.session import fresh_path
from cabgrid.sinks import warehouse
from cabgrid.sources.tables import TripTables, table_path
from tests.compare import assert_same_rows
from tests.test_warehouse import _load, _target

DAYS = ("2025-01-01", "2025-01-05")


def _files(target):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{target.location}/**/*.parquet", recursive=True)}


def _stop_in_replacement(monkeypatch, job):
    """Run ``job`` until the mart's days are replaced; there a day is removed and nothing is written."""

    replace = warehouse.overwrite_mart_partitions

    def stopped(rows, table, days=None):
        first = rows.agg(F.min("dt")).first()[0]
        replace(rows.limit(0), table, [first] if first else days)
        if not first:  # withdraws notes of days, which comes before replacing them
            return
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "overwrite_mart_partitions", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            job()


def test_weather_backfill_completes_after_a_stop(spark, small_dir, monkeypatch):
    weather = TripTables(spark, small_dir).weather_raw()
    known, target = fresh_path(spark, "weather"), _target()
    weather.where("time < '2025-01-03'").write.parquet(known)
    trips, zones = table_path(small_dir, "yellow_trips"), table_path(small_dir, "taxi_zones")
    mart.load_hourly_mart(spark, trips, zones, known, *DAYS, target)
    staging = fresh_path(spark, "backfill")
    fill = lambda: mart.backfill_weather(spark, target, weather, staging)
    before = spark.table(target.table_name).count()
    _stop_in_replacement(monkeypatch, fill)
    assert spark.table(target.table_name).count() < before
    assert_same_rows(fill().toPandas(), _load(spark, small_dir, _target(), *DAYS).toPandas())
    files = _files(target)
    fill()
    mart.backfill_weather(spark, target, weather)
    assert _files(target) == files


def test_repair_of_an_appended_mart_completes_after_a_stop(spark, small_dir, monkeypatch):
    tables, target = TripTables(spark, small_dir), _target()
    paths = [table_path(small_dir, t) for t in ("yellow_trips", "taxi_zones", "weather_hourly")]
    for _ in range(2):
        mart.load_hourly_mart_as_written(spark, *paths, *DAYS, target)
    staging = fresh_path(spark, "repair")
    repair = lambda folder=None: mart.repair_appended_mart(
        spark, target, tables.yellow(), tables.zones(), tables.weather_raw(), DAYS[1], folder
    )
    _stop_in_replacement(monkeypatch, lambda: repair(staging))
    assert_same_rows(repair(staging).toPandas(), _load(spark, small_dir, _target(), *DAYS).toPandas())
    files = _files(target)
    repair()
    assert _files(target) == files


def test_reload_leaves_files_of_unchanged_days_and_completes_after_a_stop(spark, small_dir, monkeypatch):
    tables, target, period = TripTables(spark, small_dir), _target(), Period.of(*DAYS)
    zones, weather = tables.raw("taxi_zones"), tables.weather_raw()
    load = lambda trips: {r.dt: r.change for r in reload_changed_days(spark, target, trips, zones, weather, period).collect()}
    trips = tables.yellow()
    assert set(load(trips).values()) == {"added"}
    assert_same_rows(spark.table(target.table_name).toPandas(), _load(spark, small_dir, _target(), *DAYS).toPandas())
    files = _files(target)
    assert set(load(trips.union(trips).repartition(5)).values()) == {"unchanged"} and _files(target) == files
    fewer = trips.where("not (to_date(pickup_ts) = '2025-01-02' and pu_location_id = 161)")
    _stop_in_replacement(monkeypatch, lambda: load(fewer))
    # The inputs of the first load are back, but the stop had reached the second of January.
    again = load(trips)
    assert again.pop("2025-01-02") != "unchanged" and set(again.values()) == {"unchanged"}
    assert_same_rows(spark.table(target.table_name).toPandas(), _load(spark, small_dir, _target(), *DAYS).toPandas())
