"""How many cabs are occupied at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabgrid.config import Period
from cabgrid.operators.trends import hour_sequence

HOUR = 3600


def trips_in_progress_hourly(trips: DataFrame, services: list[str], period: Period) -> DataFrame:
    """Trips started, most trips at one moment, and occupied minutes, per ``service`` and hour of the period.

    A trip is in progress from its pickup to just before its drop-off, in whole seconds, and counts in
    every hour that it touches.  Within an hour, starts and ends are summed up by second before they are
    accumulated, so that a window holds at most 3,601 rows however many trips there are.
    """
    second = lambda c: F.unix_seconds(F.col(c).cast(T.TimestampType()))
    spans = trips.select("service", second("pickup_ts").alias("a"), second("dropoff_ts").alias("b"))
    first, last = F.floor(F.col("a") / HOUR), F.floor((F.col("b") - 1) / HOUR)
    slices = spans.select("service", "a", "b", F.explode(F.sequence(first, last)).alias("hour"))
    start = F.greatest(F.col("a") - F.col("hour") * HOUR, F.lit(0))
    end = F.least(F.col("b") - F.col("hour") * HOUR, F.lit(HOUR))

    def change(at: Column, cabs: int, seconds: Column, started: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(cabs).alias("cabs"), seconds.alias("seconds"), started.alias("started"))

    begins = (F.col("a") >= F.col("hour") * HOUR).cast("long")
    nothing = F.lit(0).cast("long")
    changes = slices.select(
        "service", "hour", F.inline(F.array(change(start, 1, end - start, begins), change(end, -1, nothing, nothing)))
    )
    by_second = changes.groupBy("service", "hour", "at").agg(*[F.sum(c).alias(c) for c in ("cabs", "seconds", "started")])
    running = Window.partitionBy("service", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    busy = (
        by_second.withColumn("now", F.sum("cabs").over(running))
        .groupBy("service", F.timestamp_seconds(F.col("hour") * HOUR).alias("hour"))
        .agg(F.sum("started").alias("started"), F.max("now").alias("peak"), F.sum("seconds").alias("seconds"))
    )
    hours = trips.sparkSession.range(1).select(F.explode(F.lit(services)).alias("service"), hour_sequence(period).alias("hours"))
    grid = hours.select("service", F.explode("hours").alias("hour"))
    return grid.join(busy, ["service", "hour"], "left").select(
        "service",
        "hour",
        F.coalesce("started", F.lit(0)).cast("long").alias("started_trips"),
        F.coalesce("peak", F.lit(0)).cast("long").alias("peak_trips"),
        (F.coalesce("seconds", F.lit(0)) / 60.0).alias("occupied_min"),
    )
