"""The hourly zone aggregation and its measures.

All measures of a zone-hour are evaluated together in one grouped aggregate,
with partial aggregation before the shuffle.  The two duration percentiles
share one sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabgrid.config import CASH_PAYMENT_TYPE
from cabgrid.functions.stats import exact_percentiles
from cabgrid.operators.enrichment import join_weather
from cabgrid.schemas import MART_COLUMNS, MART_DECIMAL, MART_MEASURES

HOURLY_KEYS = ["zone_id", "borough", "pickup_hour", "dt"]

# Rank accuracy of the approximate duration percentiles: they are off by n / accuracy places at most.
PERCENTILE_ACCURACY = 1000


def trip_count() -> Column:
    return F.count(F.lit(1))


def cash_share(payment: str = "payment_type") -> Column:
    """Fraction of rows paid in cash; a NULL payment code counts as non-cash."""
    return F.count_if(F.col(payment) == F.lit(CASH_PAYMENT_TYPE)).cast(T.DoubleType()) / trip_count()


def trip_measures(accuracy: int = PERCENTILE_ACCURACY, with_weather: bool = True) -> list[Column]:
    """trips_cnt, mean / p50 / p95 duration, mean speed, revenue, cash share and (optionally) weather."""
    measures = [
        trip_count().alias("trips_cnt"),
        F.avg("duration_min").alias("avg_duration_min"),
        F.percentile_approx("duration_min", [0.5, 0.95], accuracy).alias("_duration_pct"),
        F.avg("speed_kmh").alias("avg_speed_kmh"),
        F.sum("total_amount").alias("revenue_usd"),
        cash_share().alias("cash_share"),
    ]
    if with_weather:
        measures += [F.avg("temp_c").alias("temp_c"), F.sum("precip_mm").alias("precip_mm")]
    return measures


def _unpack_percentiles(df: DataFrame) -> DataFrame:
    cols = []
    for c in df.columns:
        if c == "_duration_pct":
            cols.append(F.col(c)[0].alias("p50_duration_min"))
            cols.append(F.col(c)[1].alias("p95_duration_min"))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


HOURLY_OUTPUT = [
    "zone_id",
    "borough",
    "pickup_hour",
    "dt",
    "trips_cnt",
    "avg_duration_min",
    "p50_duration_min",
    "p95_duration_min",
    "avg_speed_kmh",
    "revenue_usd",
    "cash_share",
    "temp_c",
    "precip_mm",
]


def hourly_zone_metrics(enriched: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per pickup zone and hour, as the original job computes it, from enriched trips.

    Unmatched pickups share one NULL zone per hour.  ``temp_c`` is the mean of
    the trips' readings (the hour's reading) and ``precip_mm`` their sum, the
    reading times the trip count.
    """
    agg = enriched.groupBy(*HOURLY_KEYS).agg(*trip_measures(accuracy, with_weather=True))
    return _unpack_percentiles(agg).select(*HOURLY_OUTPUT)


def hourly_zone_metrics_observed(
    zoned: DataFrame, weather: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Hourly zone metrics with the hour's weather reported once, as observed.

    Takes trips with zone and pickup buckets but without weather, aggregates
    them, and only then joins the weather to the hourly rows: the hour is a
    grouping key and unique in the weather, so this equals a per-trip join
    while moving far fewer rows through the join.
    """
    agg = _unpack_percentiles(zoned.groupBy(*HOURLY_KEYS).agg(*trip_measures(accuracy, with_weather=False)))
    return join_weather(agg, weather).select(*HOURLY_OUTPUT)


def hourly_zone_metrics_literal_precip(
    zoned: DataFrame, weather: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """The original job's measures, weather joined after aggregation.

    ``temp_c`` is the hour's reading and ``precip_mm`` the reading times the
    trip count, which is what a per-trip sum yields.
    """
    observed = hourly_zone_metrics_observed(zoned, weather, accuracy)
    return observed.withColumn("precip_mm", F.col("precip_mm") * F.col("trips_cnt").cast(T.DoubleType()))


def hourly_duration_percentiles_exact(enriched: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 95th percentile of duration per zone and hour."""
    return exact_percentiles(
        enriched,
        ["zone_id", "pickup_hour"],
        "duration_min",
        {"p50_duration_min": 0.5, "p95_duration_min": 0.95},
        count_col="trips_cnt",
    ).select("zone_id", "pickup_hour", "trips_cnt", "p50_duration_min", "p95_duration_min")


def daily_zone_trips(hourly: DataFrame) -> DataFrame:
    """Trips per pickup zone and day, summed from the hourly counts."""
    return hourly.groupBy("zone_id", "borough", "dt").agg(F.sum("trips_cnt").cast(T.LongType()).alias("trips_day"))


def to_mart_rows(hourly: DataFrame) -> DataFrame:
    """The 13 stored mart columns in table order: measures as DECIMAL(18,4), rounded
    half up, and ``dt`` as a 'yyyy-MM-dd' string placed last."""
    cols = []
    for c in MART_COLUMNS:
        if c in MART_MEASURES:
            cols.append(F.col(c).cast(MART_DECIMAL).alias(c))
        elif c == "dt":
            cols.append(F.date_format(F.col("dt"), "yyyy-MM-dd").alias("dt"))
        elif c == "trips_cnt":
            cols.append(F.col(c).cast(T.LongType()).alias(c))
        else:
            cols.append(F.col(c))
    return hourly.select(*cols)
