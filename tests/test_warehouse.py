"""Warehouse semantics: reruns converge, other days survive, bad dimensions stop a load,
append-only writes repeat rows, the session and catalog views answer."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from cabgrid.operators.quality import DimensionCheckError
from cabgrid.plans import mart, warehouse_reports
from cabgrid.sources.tables import table_path
from tests.compare import assert_same_rows


def _target(table="fact_taxi_hourly"):
    return mart.MartTarget(database=f"t_{uuid.uuid4().hex[:10]}", table=table, location=tempfile.mkdtemp(prefix="mart-"))


def _load(spark, folder, target, from_dt, to_dt):
    return mart.load_hourly_mart(
        spark,
        table_path(folder, "yellow_trips"),
        table_path(folder, "taxi_zones"),
        table_path(folder, "weather_hourly"),
        from_dt,
        to_dt,
        target,
    )


def test_rerun_replaces_days_and_keeps_others(spark, small_dir):
    target = _target()
    first = _load(spark, small_dir, target, "2025-01-01", "2025-01-10").toPandas()
    _load(spark, small_dir, target, "2025-01-05", "2025-01-20")
    again = _load(spark, small_dir, target, "2025-01-05", "2025-01-20").toPandas()
    early = again[again["dt"] < "2025-01-05"]
    assert_same_rows(early, first[first["dt"] < "2025-01-05"])
    assert again.groupby(["zone_id", "pickup_hour"], dropna=False).size().max() == 1
    assert sorted(again["dt"].unique())[-1] == "2025-01-20"
    full = _load(spark, small_dir, _target(), "2025-01-01", "2025-01-20").toPandas()
    assert_same_rows(again, full)


def test_repeated_weather_hour_fails_before_writing(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="dims-")
    weather = spark.read.parquet(table_path(small_dir, "weather_hourly"))
    doubled = weather.unionByName(weather.limit(1)).unionByName(
        weather.limit(1).withColumn("time", F.col("time") + F.expr("interval 30 minutes"))
    )
    bad = os.path.join(scratch, "weather_hourly.parquet")
    doubled.write.parquet(bad)
    target = _target()
    with pytest.raises(DimensionCheckError) as err:
        mart.load_hourly_mart(
            spark,
            table_path(small_dir, "yellow_trips"),
            table_path(small_dir, "taxi_zones"),
            bad,
            "2025-01-01",
            "2025-01-31",
            target,
        )
    assert "repeated_key" in str(err.value) and "off_hour" in str(err.value)
    assert not spark.catalog.tableExists(target.table_name)


def test_as_written_appends_and_sums_precipitation(spark, small_dir, duck_small):
    target = _target()
    paths = (table_path(small_dir, "yellow_trips"), table_path(small_dir, "taxi_zones"), table_path(small_dir, "weather_hourly"))
    once = mart.load_hourly_mart_as_written(spark, *paths, "2025-01-01", "2025-01-31", target).toPandas()
    # Only the first instant of the last day survives the literal bound.
    assert once["dt"].max() <= "2025-01-31"
    assert (once[once["dt"] == "2025-01-31"]["pickup_hour"].dt.hour == 0).all()
    with_precip = once[once["precip_mm"].notna()]
    ratio = with_precip["precip_mm"].astype(float) / with_precip["trips_cnt"]
    observed = spark.table(target.table_name).count()
    assert observed == len(once)
    twice = mart.load_hourly_mart_as_written(spark, *paths, "2025-01-01", "2025-01-31", target)
    assert twice.count() == 2 * len(once)
    assert spark.table("top_zones_daily").count() > 0
    assert (ratio >= 0).all()


def test_green_mart_uses_its_own_layout(spark, small_dir):
    green = warehouse_reports.green_hourly_mart_load(spark, small_dir)
    raw = spark.read.parquet(table_path(small_dir, "green_trips"))
    assert green.agg(F.sum("trips_cnt")).first()[0] <= raw.count()
    assert green.count() > 0


def test_all_services_totals(spark, small_dir):
    both = warehouse_reports.all_services_hourly_mart(spark, small_dir)
    totals = {r["service"]: r["n"] for r in both.groupBy("service").agg(F.sum("trips_cnt").alias("n")).collect()}
    yellow = warehouse_reports.hourly_mart_load(spark, small_dir).agg(F.sum("trips_cnt")).first()[0]
    green = warehouse_reports.green_hourly_mart_load(spark, small_dir).agg(F.sum("trips_cnt")).first()[0]
    assert totals == {"yellow": yellow, "green": green}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_mart_integrity_of_a_correct_load(spark, small_dir, odd_dir, duck_small, duck_odd, which):
    from cabgrid.plans import report_sql
    from tests.compare import assert_same_rows

    folder, duck = (small_dir, duck_small) if which == "small" else (odd_dir, duck_odd)
    got = warehouse_reports.mart_integrity_daily(spark, folder).toPandas()
    assert_same_rows(got, duck.execute(report_sql.MART_INTEGRITY_DAILY_SQL).df())
    assert got["passed"].all()


def test_mart_integrity_flags_a_damaged_mart(spark, small_dir):
    from cabgrid.operators.quality import mart_integrity_daily
    from cabgrid.plans import pipeline
    from cabgrid.sources.tables import TripTables

    stored = warehouse_reports.hourly_mart_load(spark, small_dir)
    clean = pipeline.cleaned(TripTables(spark, small_dir), warehouse_reports.JANUARY)
    # Made-up damage: one stored row of 2025-01-05 written twice, and every 2025-01-07 row
    # given a cash share above one.
    repeated = stored.where(F.col("dt") == "2025-01-05").limit(1)
    bad_share = F.when(F.col("dt") == "2025-01-07", F.lit(1.5).cast("decimal(18,4)")).otherwise(F.col("cash_share"))
    damaged = stored.unionByName(repeated).withColumn("cash_share", bad_share)
    rows = {r.dt.isoformat(): r for r in mart_integrity_daily(damaged, clean).collect()}
    assert not rows["2025-01-05"].passed and rows["2025-01-05"].mart_rows == rows["2025-01-05"].zone_hours + 1
    assert rows["2025-01-05"].mart_trips > rows["2025-01-05"].clean_trips
    assert not rows["2025-01-07"].passed and rows["2025-01-07"].share_violations == rows["2025-01-07"].mart_rows
    assert all(r.passed for d, r in rows.items() if d not in ("2025-01-05", "2025-01-07"))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rolling_from_the_stored_mart(spark, small_dir, odd_dir, duck_small, duck_odd, which):
    from cabgrid.plans import report_sql
    from tests.compare import assert_same_rows

    folder, duck = (small_dir, duck_small) if which == "small" else (odd_dir, duck_odd)
    got = warehouse_reports.rolling_7d_from_mart(spark, folder).toPandas()
    assert_same_rows(got, duck.execute(report_sql.ROLLING_7D_FROM_MART_SQL).df())


def test_rolling_from_the_mart_reads_only_the_needed_days(spark, small_dir):
    import contextlib
    import io

    from cabgrid.config import Period
    from cabgrid.operators.trends import rolling_7d_from_mart

    stored = warehouse_reports.hourly_mart_load(spark, small_dir)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        rolling_7d_from_mart(stored, Period.of("2025-01-20", "2025-01-31")).explain("formatted")
    plan = out.getvalue()
    assert "PartitionFilters" in plan and "2025-01-13" in plan


def test_paths_and_period_fall_back_to_the_environment(spark, small_dir, monkeypatch):
    paths = {
        "TRIPS_PATH": table_path(small_dir, "yellow_trips"),
        "ZONES_PATH": table_path(small_dir, "taxi_zones"),
        "WEATHER_PATH": table_path(small_dir, "weather_hourly"),
        "FROM_DT": "2025-01-03",
        "TO_DT": "2025-01-04",
    }
    for name, value in paths.items():
        monkeypatch.setenv(name, value)
    from_env = mart.load_hourly_mart(spark, target=_target()).toPandas()
    explicit = _load(spark, small_dir, _target(), "2025-01-03", "2025-01-04").toPandas()
    assert sorted(from_env["dt"].unique()) == ["2025-01-03", "2025-01-04"]
    assert_same_rows(from_env, explicit)


def test_trips_read_below_a_partitioned_root(spark, small_dir):
    from cabgrid.session import fresh_path
    from cabgrid.sources.trips import read_trips

    root = fresh_path(spark, "raw")
    raw = spark.read.parquet(table_path(small_dir, "yellow_trips"))
    raw.withColumn("month", F.lit("2025-01")).write.partitionBy("month").parquet(root)
    trips = read_trips(spark, f"{root}/month=2025-01", base_path=root)
    assert trips.count() == raw.count()
    assert trips.columns == ["vendor_id", "pickup_ts", "dropoff_ts", "passenger_count", "trip_miles",
                             "pu_location_id", "do_location_id", "total_amount", "payment_type"]
