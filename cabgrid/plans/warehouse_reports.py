"""Entry points of the warehouse jobs, each a function of (spark, folder).

Every call loads into a new database whose tables live in a new folder under
the session's shared work folder, then returns the stored rows, so reruns of
a report never see each other's tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabgrid.config import DEFAULT_FROM_DT, DEFAULT_TO_DT, Period
from cabgrid.plans import mart
from cabgrid.schemas import GREEN_LAYOUT
from cabgrid.session import fresh_path, use_wall_clock
from cabgrid.sources.tables import TripTables, table_path

JANUARY = Period.of(DEFAULT_FROM_DT, DEFAULT_TO_DT)


def fresh_target(spark: SparkSession, table: str = "fact_taxi_hourly") -> mart.MartTarget:
    """A mart target in a new database stored in a new folder under the work folder."""
    return mart.MartTarget(
        database=f"cabgrid_{uuid.uuid4().hex[:12]}", table=table, location=fresh_path(spark, "warehouse")
    )


def _paths(folder: str, trips: str = "yellow_trips") -> tuple[str, str, str]:
    return table_path(folder, trips), table_path(folder, "taxi_zones"), table_path(folder, "weather_hourly")


def hourly_mart_load(spark: SparkSession, folder: str) -> DataFrame:
    """The mart after one load of January 2025 into an empty table."""
    trips, zones, weather = _paths(folder)
    return mart.load_hourly_mart(spark, trips, zones, weather, DEFAULT_FROM_DT, DEFAULT_TO_DT, fresh_target(spark))


def hourly_mart_load_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The mart after one run of the original job's logic into an empty table."""
    trips, zones, weather = _paths(folder)
    return mart.load_hourly_mart_as_written(
        spark, trips, zones, weather, DEFAULT_FROM_DT, DEFAULT_TO_DT, fresh_target(spark)
    )


def hourly_mart_daily_increments(spark: SparkSession, folder: str) -> DataFrame:
    """The mart after 31 daily loads of January 2025, in order, into one empty table."""
    trips, zones, weather = _paths(folder)
    return mart.load_hourly_mart_daily(spark, trips, zones, weather, JANUARY, fresh_target(spark))


def green_hourly_mart_load(spark: SparkSession, folder: str) -> DataFrame:
    """The green mart after one load of January 2025 into an empty table."""
    trips, zones, weather = _paths(folder, "green_trips")
    target = fresh_target(spark, "fact_green_taxi_hourly")
    return mart.load_hourly_mart(
        spark, trips, zones, weather, DEFAULT_FROM_DT, DEFAULT_TO_DT, target, layout=GREEN_LAYOUT
    )


def top_zones_daily_view(spark: SparkSession, folder: str) -> DataFrame:
    """The persistent daily top-10 view after loading January 2025."""
    trips, zones, weather = _paths(folder)
    target = fresh_target(spark)
    mart.load_hourly_mart(spark, trips, zones, weather, DEFAULT_FROM_DT, DEFAULT_TO_DT, target)
    return spark.table(target.view_name)


def all_services_hourly_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly zone rows of yellow and green trips together."""
    tables = TripTables(spark, folder)
    return mart.all_services_hourly(tables.yellow(), tables.green(), tables.zones(), tables.weather(), JANUARY)


def mart_borough_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Borough-day rollup read from the stored mart after loading January 2025."""
    stored = hourly_mart_load(spark, folder)
    return borough_daily_rollup(stored)


def borough_daily_rollup(stored: DataFrame) -> DataFrame:
    """Trips, trip-weighted duration and cash share, and revenue per borough and stored day.

    Works on the stored 4-place decimals and converts to double at the end.
    """
    use_wall_clock(stored.sparkSession)
    cnt = F.col("trips_cnt")
    trips = F.sum(cnt)
    return stored.groupBy("borough", "dt").agg(
        trips.cast(T.LongType()).alias("trips"),
        (F.sum(F.col("avg_duration_min") * cnt).cast(T.DoubleType()) / trips).alias("avg_duration_min"),
        F.sum("revenue_usd").cast(T.DoubleType()).alias("revenue_usd"),
        (F.sum(F.col("cash_share") * cnt).cast(T.DoubleType()) / trips).alias("cash_share"),
    )


def mart_integrity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the post-load checks of the mart stored for January 2025."""
    from cabgrid.operators.quality import mart_integrity_daily as checks
    from cabgrid.plans import pipeline

    stored = hourly_mart_load(spark, folder)
    return checks(stored, pipeline.cleaned(TripTables(spark, folder), JANUARY))


# A load period that has a week of stored history before it within January.
AFTER_FIRST_WEEK = Period.of("2025-01-08", "2025-01-31")


def rolling_7d_from_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling 168-hour demand for 8-31 January, read from the mart stored for January 2025."""
    from cabgrid.operators.trends import rolling_7d_from_mart as rolling

    return rolling(hourly_mart_load(spark, folder), AFTER_FIRST_WEEK)


def borough_weekly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per borough and ISO week, the mart stored for January 2025 rolled up for weekly reporting."""
    return weekly_rollup(hourly_mart_load(spark, folder))


def weekly_rollup(stored: DataFrame) -> DataFrame:
    """Trips, revenue and trip-weighted duration, speed and cash share per borough and ISO week.

    Reads only the stored mart (zones × 24 rows a day), weeks starting on
    Monday; a week cut by the period's edges covers the days stored.  Works
    on the stored 4-place decimals and converts to double at the end.
    """
    use_wall_clock(stored.sparkSession)
    cnt = F.col("trips_cnt")
    trips = F.sum(cnt)

    def weighted(c: str):
        return (F.sum(F.col(c) * cnt).cast(T.DoubleType()) / trips).alias(c)

    week = F.date_trunc("week", F.col("dt").cast(T.DateType())).cast(T.DateType())
    return stored.groupBy("borough", week.alias("week_start")).agg(
        F.countDistinct("dt").alias("days"),
        trips.cast(T.LongType()).alias("trips"),
        F.sum("revenue_usd").cast(T.DoubleType()).alias("revenue_usd"),
        weighted("avg_duration_min"),
        weighted("avg_speed_kmh"),
        weighted("cash_share"),
    )
