"""Attach the pickup hour, pickup date, pickup zone and hourly weather to trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabgrid.functions.trip import pickup_date, pickup_hour
from cabgrid.session import small_side


def with_pickup_buckets(df: DataFrame) -> DataFrame:
    """Add ``pickup_hour`` (start of the pickup hour) and ``dt`` (pickup date)."""
    return df.withColumn("pickup_hour", pickup_hour()).withColumn("dt", pickup_date())


def join_zones(trips: DataFrame, zones: DataFrame, on: str = "pu_location_id") -> DataFrame:
    """Left join of the zone lookup on a location id (the pickup one by default).

    Unmatched trips stay, with NULL zone columns.  The lookup is broadcast only
    after its size is checked.
    """
    z = zones.select("zone_id", "borough", "zone_name")
    return trips.join(small_side(z), trips[on] == z["zone_id"], "left")


def join_weather(df: DataFrame, weather: DataFrame, columns: tuple[str, ...] = ("temp_c", "precip_mm")) -> DataFrame:
    """Left join of the hourly weather on ``pickup_hour``; a missing hour gives NULL readings.

    The weather key must be unique (see the dimension checks), else rows repeat.
    """
    w = weather.select("pickup_hour", *columns)
    return df.join(small_side(w), "pickup_hour", "left")


def enrich_trips(clean: DataFrame, zones: DataFrame, weather: DataFrame) -> DataFrame:
    """Clean trips with pickup hour and date, pickup zone and that hour's weather."""
    zoned = join_zones(with_pickup_buckets(clean), zones)
    return join_weather(zoned, weather).select(
        "pickup_ts",
        "dropoff_ts",
        "pu_location_id",
        "do_location_id",
        "trip_miles",
        "total_amount",
        "payment_type",
        "duration_min",
        "speed_kmh",
        "pickup_hour",
        "dt",
        "zone_id",
        "borough",
        "zone_name",
        "temp_c",
        "precip_mm",
    )


def enrich_trips_by_zone(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Clean trips with pickup hour and date and pickup zone, without weather."""
    return join_zones(with_pickup_buckets(clean), zones)


def zone_of(df: DataFrame, zones: DataFrame, location_col: str, prefix: str) -> DataFrame:
    """Add ``<prefix>zone_name`` for a location id column, NULL when unknown."""
    z = zones.select(F.col("zone_id").alias(f"_{prefix}id"), F.col("zone_name").alias(f"{prefix}zone_name"))
    return df.join(small_side(z), df[location_col] == z[f"_{prefix}id"], "left").drop(f"_{prefix}id")
