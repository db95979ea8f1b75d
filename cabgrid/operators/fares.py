"""Fare audits over cleaned trips: outlying fares per mile and what daily revenue is made of."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabgrid.functions.stats import exact_percentiles_by_band
from cabgrid.operators.metrics import trip_count
from cabgrid.schemas import BUSINESS_KEY
from cabgrid.session import small_side, work_root

# The parts of a yellow trip's total, by source column, and the name of their daily sum.
FARE_PARTS = {
    "fare_amount": "fare_usd",
    "extra": "extra_usd",
    "mta_tax": "mta_tax_usd",
    "tip_amount": "tip_usd",
    "tolls_amount": "tolls_usd",
    "improvement_surcharge": "improvement_surcharge_usd",
    "congestion_surcharge": "congestion_surcharge_usd",
    "Airport_fee": "airport_fee_usd",
    "cbd_congestion_fee": "cbd_congestion_fee_usd",
}


def fare_per_mile_outliers(clean: DataFrame, spreads: float = 3.0) -> DataFrame:
    """Trips whose fare per mile is far from what their location pair pays at that time of day.

    The day has four bands of six hours.  A trip is returned if it lies more than ``spreads`` times the
    distance between the quartiles below the first or above the third quartile of its pair and band.
    ``group_trips`` says how many trips the quartiles rest on.  Trips without a positive fare take no part.
    The trips are checkpointed, so that cleaning them runs once for the quartiles and the comparison.
    """
    work_root(clean.sparkSession)  # makes sure a checkpoint folder is set
    band = F.floor(F.hour("pickup_ts") / 6).cast(T.IntegerType())
    trips = clean.where("fare_amount > 0").select(
        *BUSINESS_KEY,
        band.alias("hour_band"),
        "trip_miles",
        "fare_amount",
        (F.col("fare_amount") / F.col("trip_miles")).alias("fare_per_mile"),
    ).checkpoint()
    group = ["pu_location_id", "do_location_id", "hour_band"]
    quartiles = exact_percentiles_by_band(trips, group, "fare_per_mile", {"_q1": 0.25, "_q3": 0.75}, "group_trips")
    margin = F.lit(spreads) * (F.col("_q3") - F.col("_q1"))
    bounds = quartiles.select(
        F.struct(*group).alias("_group"),
        (F.col("_q1") - margin).alias("low_bound"),
        (F.col("_q3") + margin).alias("high_bound"),
        "group_trips",
    )
    joined = trips.join(small_side(bounds), F.struct(*group).eqNullSafe(F.col("_group")))
    outside = (F.col("fare_per_mile") < F.col("low_bound")) | (F.col("fare_per_mile") > F.col("high_bound"))
    return joined.where(outside).drop("_group").select(
        *BUSINESS_KEY, "hour_band", "trip_miles", "fare_amount", "fare_per_mile", "low_bound", "high_bound", "group_trips"
    )


def revenue_components_daily(zoned: DataFrame) -> DataFrame:
    """Daily revenue per pickup borough split into fares, tips, tolls, taxes and surcharges.

    ``unexplained_usd`` is what the parts leave of the total, and ``mismatched_trips`` counts trips
    without a total or whose parts miss it by half a cent or more.  NULL parts count as 0.
    """
    amount = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in [*FARE_PARTS, "total_amount"]}
    parts = sum((amount[c] for c in FARE_PARTS), F.lit(0.0))
    cents = lambda column: F.round(F.sum(column), 2) + F.lit(0.0)  # no negative zero
    off = F.col("total_amount").isNull() | (F.abs(F.col("total_amount") - parts) >= 0.005)
    return zoned.groupBy("dt", "borough").agg(
        trip_count().alias("trips"),
        *[cents(amount[c]).alias(name) for c, name in FARE_PARTS.items()],
        cents(amount["total_amount"]).alias("revenue_usd"),
        cents(amount["total_amount"] - parts).alias("unexplained_usd"),
        F.count_if(off).alias("mismatched_trips"),
    )
