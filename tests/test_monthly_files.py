"""Loads from inputs that change: files of different layouts, withdrawn trips, keys in other spellings."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from cabgrid.operators.flow_rank import pagerank
from cabgrid.operators.quality import DimensionCheckError
from cabgrid.plans import mart
from cabgrid.schemas import GREEN_LAYOUT, YELLOW_LAYOUT
from cabgrid.sources.tables import table_path
from cabgrid.sources.trips import read_trips
from tests.compare import assert_same_rows
from tests.test_warehouse import _target


def _files(folder):
    return [table_path(folder, t) for t in ("yellow_trips", "taxi_zones", "weather_hourly")]


def test_rerun_empties_a_day_whose_trips_were_withdrawn(spark, small_dir):
    trips, zones, weather = _files(small_dir)
    target = _target()
    mart.load_hourly_mart(spark, trips, zones, weather, "2025-01-01", "2025-01-04", target)
    left = tempfile.mkdtemp(prefix="trips-") + "/left.parquet"
    second = F.to_date("tpep_pickup_datetime") == "2025-01-02"
    spark.read.parquet(trips).where(~second).write.parquet(left)
    again = mart.load_hourly_mart(spark, left, zones, weather, "2025-01-01", "2025-01-03", target).toPandas()
    assert sorted(again["dt"].unique()) == ["2025-01-01", "2025-01-03", "2025-01-04"]
    fresh = mart.load_hourly_mart(spark, left, zones, weather, "2025-01-01", "2025-01-04", _target())
    assert_same_rows(again, fresh.toPandas())


def test_one_zone_id_in_two_spellings_stops_the_load(spark, small_dir):
    trips, zones, weather = _files(small_dir)
    table = spark.read.parquet(zones).withColumn("LocationID", F.col("LocationID").cast("string"))
    csv = tempfile.mkdtemp(prefix="zones-") + "/zones.csv"
    again = table.where("LocationID = '161'").withColumn("LocationID", F.lit("0161"))
    table.union(again).toPandas().to_csv(csv, index=False)
    target = _target()
    with pytest.raises(DimensionCheckError, match="161"):
        mart.load_hourly_mart(spark, trips, csv, weather, "2025-01-01", "2025-01-02", target)
    assert not spark.catalog.databaseExists(target.database)


def test_stored_mart_is_snappy_whatever_the_session_writes(spark, small_dir):
    target = _target()
    before = spark.conf.get("spark.sql.parquet.compression.codec")
    spark.conf.set("spark.sql.parquet.compression.codec", "zstd")
    try:
        mart.load_hourly_mart_as_written(spark, *_files(small_dir), "2025-01-01", "2025-01-02", target)
    finally:
        spark.conf.set("spark.sql.parquet.compression.codec", before)
    files = glob.glob(f"{target.location}/**/*.parquet", recursive=True)
    assert files and all(".snappy." in f for f in files)


@pytest.mark.parametrize(("table", "layout"), [("yellow_trips", YELLOW_LAYOUT), ("green_trips", GREEN_LAYOUT)])
def test_monthly_files_may_differ_but_not_lack_a_column(spark, small_dir, table, layout):
    path = table_path(small_dir, table)
    raw, folder = spark.read.parquet(path), tempfile.mkdtemp(prefix="months-")
    other = raw.withColumn("passenger_count", F.col("passenger_count").cast("double")).select(*reversed(raw.columns))
    raw.coalesce(1).write.parquet(f"{folder}/a.parquet")
    other.coalesce(1).write.parquet(f"{folder}/b.parquet")
    both = read_trips(spark, [f"{folder}/a.parquet", f"{folder}/b.parquet"], layout)
    once = read_trips(spark, path, layout)
    assert_same_rows(both.toPandas(), once.union(once).toPandas())
    raw.drop("payment_type").coalesce(1).write.parquet(f"{folder}/c.parquet")
    with pytest.raises(ValueError, match="payment_type.*c.parquet"):
        read_trips(spark, [f"{folder}/a.parquet", f"{folder}/c.parquet"], layout)


def test_ranks_that_have_not_settled_are_an_error(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0), (3, 2, 1.0)], "src int, dst int, w double")
    with pytest.raises(RuntimeError, match="max_iter"):
        pagerank(edges, damping=0.999, max_iter=10)
