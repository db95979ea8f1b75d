"""How many rides pooling could save: trips that make the same journey within minutes of each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

JOURNEY = ["dt", "pu_location_id", "do_location_id"]


def shared_ride_potential_daily(trips: DataFrame, max_wait_minutes: int = 5) -> DataFrame:
    """``(dt, pu_location_id, trips, shareable_trips, saved_trips)`` from clean trips with their pickup date.

    Two trips can share a ride if they have the same day, pickup and drop-off location and their pickups lie at most
    ``max_wait_minutes`` apart.  In order of pickup, a journey's trips fall into runs without a longer gap.  Neighbours
    in a run can share, so pairing them one after another leaves at most one trip of a run alone: n trips save
    floor(n / 2) rides, and no other pairing saves more.

    Trips are first counted by second, so the busiest journey has at most 86,400 rows a day to put in order.
    """
    moments = trips.groupBy(*JOURNEY, F.date_trunc("second", "pickup_ts").alias("_at")).agg(F.count(F.lit(1)).alias("_n"))
    in_order = Window.partitionBy(*JOURNEY).orderBy("_at")
    gap = F.unix_timestamp("_at") - F.unix_timestamp(F.lag("_at").over(in_order))
    opens = F.coalesce((gap > 60 * max_wait_minutes).cast("int"), F.lit(1))
    runs = moments.withColumn("_opens", opens).withColumn("_run", F.sum("_opens").over(in_order))
    sizes = runs.groupBy(*JOURNEY, "_run").agg(F.sum("_n").alias("_n"))
    return sizes.groupBy("dt", "pu_location_id").agg(
        F.sum("_n").alias("trips"),
        F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).cast(T.LongType()).alias("shareable_trips"),
        F.sum(F.floor(F.col("_n") / 2)).cast(T.LongType()).alias("saved_trips"),
    )
