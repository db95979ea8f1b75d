"""Rolling demand, daily rankings and leaderboards over the hourly zone rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabgrid.config import Period

# Trailing window of the rolling demand: the current hour and the 167 before it.
ROLLING_HOURS = 168


def rolling_7d_rows(hourly: DataFrame, size: int = ROLLING_HOURS) -> DataFrame:
    """Mean ``trips_cnt`` over this zone-hour row and up to ``size`` rows before it.

    Counts rows, not hours, so hours without trips are skipped.
    """
    w = Window.partitionBy("zone_id").orderBy("pickup_hour").rowsBetween(-size, Window.currentRow)
    return hourly.select("zone_id", "pickup_hour", "trips_cnt", F.avg("trips_cnt").over(w).alias("trips_cnt_roll7d"))


def rolling_7d_range(hourly: DataFrame, hours: int = ROLLING_HOURS) -> DataFrame:
    """Mean ``trips_cnt`` over the zone's rows in the ``hours`` hours ending at each row.

    Orders by epoch seconds with a RANGE frame, so the window is exactly
    ``hours`` hours long; hours without trips have no row and are not counted.
    """
    w = (
        Window.partitionBy("zone_id")
        .orderBy(F.unix_seconds(F.col("pickup_hour")))
        .rangeBetween(-(hours - 1) * 3600, Window.currentRow)
    )
    return hourly.select("zone_id", "pickup_hour", "trips_cnt", F.avg("trips_cnt").over(w).alias("trips_cnt_roll7d"))


def rolling_7d_from_mart(stored: DataFrame, period: Period, hours: int = ROLLING_HOURS) -> DataFrame:
    """The exact ``hours``-hour rolling mean of each zone's hourly trips for a loaded period,
    read from the stored mart.

    A mean needs the ``hours - 1`` hours before its hour, so the period's day
    partitions are read together with the days of that history; all other
    ``dt`` partitions are pruned.  The range frame then ignores rows outside
    each window.  The result for the period is the same whether the mart was
    loaded in one run or day by day, as long as the history is stored.
    """
    history_start = period.start - timedelta(hours=hours - 1)
    days = (F.col("dt") >= F.lit(history_start.date().isoformat())) & (F.col("dt") <= F.lit(period.to_dt.isoformat()))
    hourly = stored.where(days).select("zone_id", "pickup_hour", "trips_cnt")
    start = F.to_timestamp(F.lit(f"{period.start:%Y-%m-%d %H:%M:%S}"))
    return rolling_7d_range(hourly, hours).where(F.col("pickup_hour") >= start)


def hour_sequence(period: Period) -> F.Column:
    """An array of every hour of the period as TIMESTAMPs (24 per day)."""
    start = period.start
    end = period.end_exclusive - timedelta(hours=1)
    return F.sequence(
        F.to_timestamp(F.lit(f"{start:%Y-%m-%d %H:%M:%S}")),
        F.to_timestamp(F.lit(f"{end:%Y-%m-%d %H:%M:%S}")),
        F.expr("interval 1 hour"),
    )


def hour_grid(spark: SparkSession, period: Period) -> DataFrame:
    """Every hour of the period as one ``pickup_hour`` column."""
    return spark.range(1).select(F.explode(hour_sequence(period)).alias("pickup_hour"))


def dense_zone_hours(hourly: DataFrame, period: Period) -> DataFrame:
    """One row per (zone with trips, hour of the period); ``trips_cnt`` 0 where none.

    A zone's counts, at most one for each hour of the period, are gathered and followed by a zero for every hour, then
    added up by hour: the trips are read once, no join is needed, and the work follows the number of hours.
    """
    counts = hourly.groupBy("zone_id", "pickup_hour").agg(F.sum("trips_cnt").alias("trips_cnt"))
    by_zone = counts.groupBy("zone_id").agg(F.collect_list(F.struct("pickup_hour", "trips_cnt")).alias("_found"))
    zero = F.lit(0).cast(T.LongType()).alias("trips_cnt")
    none = F.transform(hour_sequence(period), lambda hour: F.struct(hour.alias("pickup_hour"), zero))
    return by_zone.select("zone_id", F.inline(F.concat("_found", none))).groupBy("zone_id", "pickup_hour").agg(
        F.sum("trips_cnt").alias("trips_cnt")
    )


def rolling_7d_dense(hourly: DataFrame, period: Period, hours: int = ROLLING_HOURS) -> DataFrame:
    """Seven-day average of hourly demand per zone, hours without trips counting as zero.

    The divisor is the number of window hours inside the period (``hours``
    once a week has passed).
    """
    dense = dense_zone_hours(hourly, period)
    w = Window.partitionBy("zone_id").orderBy("pickup_hour").rowsBetween(-(hours - 1), Window.currentRow)
    return dense.select(
        "zone_id",
        "pickup_hour",
        "trips_cnt",
        (F.sum("trips_cnt").over(w).cast(T.DoubleType()) / F.count(F.lit(1)).over(w)).alias("trips_cnt_roll7d"),
    )


def rank_zones_daily(daily: DataFrame, count_col: str = "trips_day") -> DataFrame:
    """``rank`` = 1 + zones that day with strictly more trips; ties share a rank and leave gaps."""
    w = Window.partitionBy("dt").orderBy(F.desc(count_col))
    return daily.withColumn("rank", F.rank().over(w).cast(T.IntegerType()))


def top_zones_daily(daily: DataFrame, k: int = 10) -> DataFrame:
    """Daily top-``k`` zones with ties kept, so a day can list more than ``k`` zones.

    The literal ``k`` lets Spark cut each day's rows before the window
    (a window group limit), so only candidate rows are sorted.
    """
    return rank_zones_daily(daily).where(F.col("rank") <= F.lit(k)).select("zone_id", "borough", "dt", "trips_day", "rank")


def daily_rank_change(daily: DataFrame) -> DataFrame:
    """Each zone's daily rank over all zones and its move from the previous day.

    ``prev_rank`` is the zone's rank on the calendar day before (NULL if it had
    no trips then); ``rank_change = prev_rank - rank``, positive when rising.
    """
    ranked = rank_zones_daily(daily).select("dt", "zone_id", "trips_day", "rank")
    before = Window.partitionBy("zone_id").orderBy("dt")
    prev = F.when(F.lag("dt").over(before) == F.date_sub("dt", 1), F.lag("rank").over(before))
    return ranked.withColumn("prev_rank", prev).withColumn("rank_change", F.col("prev_rank") - F.col("rank"))


def peak_hour_per_zone_day(hourly: DataFrame) -> DataFrame:
    """The busiest pickup hour(s) of each zone and day, ties kept, with the share of the day."""
    w = Window.partitionBy("zone_id", "dt")
    scored = hourly.select(
        "zone_id",
        "dt",
        "pickup_hour",
        "trips_cnt",
        F.max("trips_cnt").over(w).alias("_peak"),
        F.sum("trips_cnt").over(w).alias("_day"),
    )
    return scored.where(F.col("trips_cnt") == F.col("_peak")).select(
        "zone_id",
        "dt",
        "pickup_hour",
        "trips_cnt",
        (F.col("trips_cnt").cast(T.DoubleType()) / F.col("_day")).alias("share_of_day"),
    )
