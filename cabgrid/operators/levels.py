"""One demand report for zones, boroughs and the city, by day and for the whole period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabgrid.functions.stats import exact_percentiles

CASH = 2


def demand_report_all_levels(zoned: DataFrame) -> DataFrame:
    """Trips, revenue, cash share and exact duration percentiles of every level, from one pass over zoned clean trips.

    ``level`` is ``zone``, ``borough`` or ``city``, with NULL in the columns that a level doesn't have, and ``dt`` is
    NULL for the whole period.  Trips are first counted by zone, day and duration.  Each count then goes to the
    six groups it belongs to, so the trips themselves are neither copied nor sorted.  Every group's percentiles are
    those of its own trips.
    """
    counts = zoned.groupBy("zone_id", "borough", "dt", "duration_min").agg(
        F.count(F.lit(1)).alias("_trips"),
        F.sum("total_amount").alias("_revenue"),
        F.count_if(F.col("payment_type") == CASH).alias("_cash"),
    )
    no_zone, no_borough, no_day = (F.lit(None).cast(t) for t in ("int", "string", "date"))

    def group(level: str, borough: F.Column, zone: F.Column, day: F.Column) -> F.Column:
        return F.struct(F.lit(level).alias("level"), borough.alias("borough"), zone.alias("zone_id"), day.alias("dt"))

    groups = [
        group(level, borough, zone, day)
        for level, borough, zone in (
            ("zone", F.col("borough"), F.col("zone_id")),
            ("borough", F.col("borough"), no_zone),
            ("city", no_borough, no_zone),
        )
        for day in (F.col("dt"), no_day)
    ]
    spread = counts.select(F.explode(F.array(*groups)).alias("_group"), "duration_min", "_trips", "_revenue", "_cash")
    names = ["level", "borough", "zone_id", "dt"]
    return exact_percentiles(
        spread.select("_group.*", "duration_min", "_trips", "_revenue", "_cash"),
        names,
        "duration_min",
        {"p50_duration_min": 0.5, "p95_duration_min": 0.95},
        "trips",
        parts=[F.sum("_revenue").alias("_r"), F.sum("_cash").alias("_c")],
        totals=[F.sum("_r").alias("revenue_usd"), F.sum("_c").alias("_paid_cash")],
        weight=F.col("_trips"),
    ).select(
        *names,
        "trips",
        "revenue_usd",
        (F.col("_paid_cash").cast(T.DoubleType()) / F.col("trips")).alias("cash_share"),
        "p50_duration_min",
        "p95_duration_min",
    )
