"""Reports stay exact when one business key holds most of the rows, spread over many files."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from cabgrid.plans import report_sql, reports
from cabgrid.session import fresh_path
from tests.compare import assert_same_rows

OTHER_TABLES = ["green_trips", "taxi_zones", "weather_hourly"]
HOT_COPIES = 30_000
CORRECTIONS = 1_500


@pytest.fixture(scope="module")
def skewed_dir(spark, small_dir):
    """The small tables with one valid January trip resent HOT_COPIES times and a conflicting
    correction of it (another distance) sent CORRECTIONS times: made-up resends for the test."""
    folder = fresh_path(spark, "skewed")
    raw = spark.read.parquet(f"{small_dir}/yellow_trips.parquet")
    hot = raw.where(
        (F.col("tpep_pickup_datetime") >= F.lit("2025-01-15").cast("timestamp_ntz"))
        & (F.col("trip_distance") > 1)
        & (F.unix_timestamp("tpep_dropoff_datetime") - F.unix_timestamp("tpep_pickup_datetime") > 600)
        & (F.col("total_amount").isNotNull())
    ).orderBy("tpep_pickup_datetime").limit(1)

    def repeated(df, n):
        return df.select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("_copy")).drop("_copy")

    copies = repeated(hot, HOT_COPIES)
    fixes = repeated(hot.withColumn("trip_distance", F.col("trip_distance") + 0.5), CORRECTIONS)
    raw.unionByName(copies).unionByName(fixes).repartition(8).write.parquet(f"{folder}/yellow_trips.parquet")
    for t in OTHER_TABLES:
        spark.read.parquet(f"{small_dir}/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
    return folder


@pytest.fixture(scope="module")
def duck_skewed(skewed_dir):
    con = duckdb.connect()
    for t in ["yellow_trips"] + OTHER_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{skewed_dir}/{t}.parquet/*.parquet')")
    return con


@pytest.mark.parametrize(
    "name",
    ["dedup_trips", "clean_trips", "trip_rejects_by_reason", "duplicate_trip_groups", "data_quality_daily",
     "hourly_duration_percentiles_exact", "vendor_daily_feed_quality", "zone_monthly_summary"],
)
def test_hot_key_reports_match_sql(spark, skewed_dir, duck_skewed, name):
    actual = getattr(reports, name)(spark, skewed_dir).toPandas()
    expected = duck_skewed.execute(getattr(report_sql, name.upper() + "_SQL")).df()
    assert_same_rows(actual, expected)


def test_hot_key_really_dominates(duck_skewed):
    total, top = duck_skewed.execute(
        "SELECT sum(n), max(n) FROM (SELECT count(*) AS n FROM yellow_trips "
        "GROUP BY tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount)"
    ).fetchone()
    assert top > total / 3
