"""The live counts and deduplication with a watermark end where the batch versions end when nothing
arrives too late."""

from __future__ import annotations

from pyspark.sql import functions as F

from cabgrid.config import Period
from cabgrid.operators.cleaning import filter_anomalies, filter_period_whole_days
from cabgrid.session import fresh_path
from cabgrid.sources.tables import TripTables
from cabgrid.streaming import trips as trip_streams
from tests.compare import assert_same_rows

JANUARY = Period.of("2025-01-01", "2025-01-31")


def test_watermarked_counts_equal_batch_counts(spark, small_dir):
    landing = fresh_path(spark, "landing")
    raw = spark.read.parquet(f"{small_dir}/yellow_trips.parquet")
    for part in raw.randomSplit([1.0, 1.0], seed=5):
        part.coalesce(1).write.mode("append").parquet(landing)
    work = fresh_path(spark, "counts")
    query = trip_streams.start_hourly_zone_counts_stream(
        spark, landing, JANUARY, work, trigger={"availableNow": True}, max_files_per_trigger=1, max_lateness="3650 days"
    )
    query.awaitTermination()
    got = trip_streams.read_hourly_zone_counts(spark, work)
    valid = filter_anomalies(filter_period_whole_days(TripTables(spark, small_dir).yellow(), JANUARY))
    w = F.window(F.col("pickup_ts").cast("timestamp"), "1 hour")
    expected = valid.groupBy("pu_location_id", w.alias("w")).count().select(
        "pu_location_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        F.col("count").alias("trips"),
    )
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_watermarked_dedup_keeps_one_row_per_key(spark, small_dir):
    landing = fresh_path(spark, "landing")
    raw = spark.read.parquet(f"{small_dir}/yellow_trips.parquet")
    for part in raw.randomSplit([1.0, 1.0], seed=9):
        part.coalesce(1).write.mode("append").parquet(landing)
    work = fresh_path(spark, "dedup")
    query = trip_streams.start_dedup_stream(
        spark, landing, JANUARY, work, trigger={"availableNow": True}, max_files_per_trigger=1, max_lateness="3650 days"
    )
    query.awaitTermination()
    got = trip_streams.read_unique_trips(spark, work)
    key = ["pickup_ts", "dropoff_ts", "pu_location_id", "do_location_id", "total_amount"]
    valid = filter_anomalies(filter_period_whole_days(TripTables(spark, small_dir).yellow(), JANUARY))
    assert got.count() == got.select(*key).distinct().count() == valid.select(*key).distinct().count()
