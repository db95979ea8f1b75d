"""Analytic reports over cleaned and enriched trips and over the hourly zone rows.

Each report is one or two grouped aggregates; windows only run over already
aggregated rows (days × zones, or distinct durations of a group), never over
raw trips, so a hot zone or day never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabgrid.config import Period
from cabgrid.functions.stats import exact_percentiles
from cabgrid.functions.trip import day_type, hour_bucket, iso_day_of_week
from cabgrid.operators.enrichment import join_zones, zone_of
from cabgrid.operators.metrics import cash_share, trip_count
from cabgrid.operators.trends import dense_zone_hours, hour_grid
from cabgrid.session import small_side

# Lower bounds, in miles, of the distance histogram bins; the last bin is open.
DISTANCE_BIN_LOWER_MILES = [0.0, 1.0, 2.0, 3.0, 5.0, 10.0, 20.0, 50.0]


def rush_hour_duration(hourly: DataFrame, from_hour: int = 17, to_hour: int = 19) -> DataFrame:
    """Trip-weighted mean duration per borough for pickups in ``[from_hour, to_hour)``."""
    h = F.hour("pickup_hour")
    rush = hourly.where((h >= F.lit(from_hour)) & (h < F.lit(to_hour)))
    return rush.groupBy("borough").agg(
        F.sum("trips_cnt").cast(T.LongType()).alias("trips"),
        (F.sum(F.col("avg_duration_min") * F.col("trips_cnt")) / F.sum("trips_cnt")).alias("avg_duration_min"),
    )


def rain_p95_uplift(enriched: DataFrame) -> DataFrame:
    """Exact p95 duration in wet hours (precipitation > 0) against dry hours, in one row.

    Trips whose hour has no precipitation reading are left out.
    """
    flagged = enriched.where(F.col("precip_mm").isNotNull()).select(
        (F.col("precip_mm") > 0).alias("wet"), "duration_min"
    )
    pct = exact_percentiles(flagged, ["wet"], "duration_min", {"p95": 0.95})
    counts = flagged.groupBy("wet").agg(F.count(F.lit(1)).alias("n"))
    per_set = counts.join(pct, "wet", "left")
    one = per_set.agg(
        F.coalesce(F.max(F.when(F.col("wet"), F.col("n"))), F.lit(0)).cast(T.LongType()).alias("wet_trips"),
        F.coalesce(F.max(F.when(~F.col("wet"), F.col("n"))), F.lit(0)).cast(T.LongType()).alias("dry_trips"),
        F.max(F.when(F.col("wet"), F.col("p95"))).alias("p95_wet"),
        F.max(F.when(~F.col("wet"), F.col("p95"))).alias("p95_dry"),
    )
    return one.withColumn("uplift", F.col("p95_wet") / F.col("p95_dry") - F.lit(1.0))


def top_named_zones(daily: DataFrame, zones: DataFrame, n_days: int, k: int = 5) -> DataFrame:
    """The ``k`` busiest zones by average trips per day over ``n_days`` days, with names.

    Ordered by average descending, then zone id; ``rank_pos`` numbers them 1..k.
    """
    per_zone = daily.where(F.col("zone_id").isNotNull()).groupBy("zone_id").agg(
        (F.sum("trips_day").cast(T.DoubleType()) / F.lit(float(n_days))).alias("avg_trips_day")
    )
    top = per_zone.orderBy(F.desc("avg_trips_day"), F.asc("zone_id")).limit(k)
    named = top.join(small_side(zones.select("zone_id", "zone_name")), "zone_id", "left")
    w = Window.orderBy(F.desc("avg_trips_day"), F.asc("zone_id"))
    return named.select(
        F.row_number().over(w).cast(T.IntegerType()).alias("rank_pos"), "zone_id", "zone_name", "avg_trips_day"
    )


def distance_bin(miles: str = "trip_miles") -> F.Column:
    """Largest bin lower bound not above the distance (upper bounds exclusive)."""
    m = F.col(miles)
    expr = F.lit(None).cast(T.DoubleType())
    for lower in DISTANCE_BIN_LOWER_MILES:
        expr = F.when(m >= F.lit(lower), F.lit(lower)).otherwise(expr)
    return expr


def trip_distance_histogram(zoned: DataFrame) -> DataFrame:
    """Trips, mean duration and mean fare per pickup borough and distance bin."""
    return zoned.groupBy("borough", distance_bin().alias("bin_lower_miles")).agg(
        trip_count().alias("trips"),
        F.avg("duration_min").alias("avg_duration_min"),
        F.avg("total_amount").alias("avg_total_amount"),
    )


def payment_mix_daily(zoned: DataFrame) -> DataFrame:
    """Share of trips and revenue by payment type per borough and day."""
    per_type = zoned.groupBy("dt", "borough", "payment_type").agg(
        trip_count().alias("trips"), F.sum("total_amount").alias("revenue_usd")
    )
    w = Window.partitionBy("dt", "borough")
    return per_type.select(
        "dt",
        "borough",
        "payment_type",
        "trips",
        (F.col("trips").cast(T.DoubleType()) / F.sum("trips").over(w)).alias("trip_share"),
        "revenue_usd",
    )


def revenue_refunds_daily(zoned: DataFrame) -> DataFrame:
    """Daily charges, refunds and net revenue per pickup zone."""
    amount = F.col("total_amount")
    return zoned.groupBy("dt", "zone_id").agg(
        trip_count().alias("trips"),
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0.0)).alias("charged_usd"),
        F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0.0)).alias("refunded_usd"),
        F.count_if(amount < 0).alias("refund_trips"),
        F.count_if(amount.isNull()).alias("null_amount_trips"),
    ).withColumn("net_usd", F.col("charged_usd") + F.col("refunded_usd"))


def od_daily_matrix(clean_with_dt: DataFrame) -> DataFrame:
    """Daily origin-destination counts, mean duration, mean distance and revenue."""
    return clean_with_dt.groupBy("dt", "pu_location_id", "do_location_id").agg(
        trip_count().alias("trips"),
        F.avg("duration_min").alias("avg_duration_min"),
        F.avg("trip_miles").alias("avg_trip_miles"),
        F.sum("total_amount").alias("revenue_usd"),
    )


def zone_pair_duration_percentiles(clean: DataFrame) -> DataFrame:
    """Travel times per pickup-to-drop-off location pair over the period.

    Trips, mean distance, mean duration and the exact nearest-rank median and
    90th percentile of duration.  The percentiles count trips per (pair,
    duration) first, so a busy pair costs a sort of its distinct durations,
    never of its trips.
    """
    return exact_percentiles(
        clean,
        ["pu_location_id", "do_location_id"],
        "duration_min",
        {"p50_duration_min": 0.5, "p90_duration_min": 0.9},
        parts=[F.sum("trip_miles").alias("_miles")],
        totals=[
            F.sum("_cnt").alias("trips"),
            (F.sum("_miles") / F.sum("_cnt")).alias("avg_trip_miles"),
            (F.sum(F.col("duration_min") * F.col("_cnt")) / F.sum("_cnt")).alias("avg_duration_min"),
        ],
    ).select(
        "pu_location_id",
        "do_location_id",
        "trips",
        "avg_trip_miles",
        "avg_duration_min",
        "p50_duration_min",
        "p90_duration_min",
    )


def dropoff_hourly_counts(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Arrivals per drop-off zone and drop-off hour; unknown drop-offs share one NULL zone."""
    with_hour = clean.withColumn("dropoff_hour", hour_bucket("dropoff_ts"))
    zoned = join_zones(with_hour, zones, on="do_location_id")
    return zoned.groupBy("zone_id", "borough", "dropoff_hour").agg(
        trip_count().alias("arrivals"), F.avg("duration_min").alias("avg_duration_min")
    )


def zone_hour_of_week_profile(hourly: DataFrame, period: Period) -> DataFrame:
    """Mean trips per zone for each of the 168 hours of the week, empty hours counting as zero.

    ``occurrences`` is how many times that weekday-hour occurs in the period.
    """
    day, hour = iso_day_of_week("pickup_hour").cast(T.IntegerType()), F.hour("pickup_hour").cast(T.IntegerType())
    return (
        dense_zone_hours(hourly, period)
        .groupBy("zone_id", day.alias("day_of_week"), hour.alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).cast(T.IntegerType()).alias("occurrences"),
            F.sum("trips_cnt").alias("total_trips"),
            F.avg("trips_cnt").alias("avg_trips"),
        )
    )


def weather_bucket_demand(enriched: DataFrame, band_c: float = 5.0) -> DataFrame:
    """Trips per hour, mean duration and mean speed by temperature band and rain."""
    with_readings = enriched.where(F.col("temp_c").isNotNull() & F.col("precip_mm").isNotNull())
    grouped = with_readings.groupBy(
        (F.floor(F.col("temp_c") / F.lit(band_c)) * F.lit(band_c)).cast(T.DoubleType()).alias("temp_band"),
        (F.col("precip_mm") > 0).alias("wet"),
    ).agg(
        F.countDistinct("pickup_hour").alias("hours"),
        trip_count().alias("trips"),
        F.avg("duration_min").alias("avg_duration_min"),
        F.avg("speed_kmh").alias("avg_speed_kmh"),
    )
    return grouped.select(
        "temp_band",
        "wet",
        "hours",
        "trips",
        (F.col("trips").cast(T.DoubleType()) / F.col("hours")).alias("trips_per_hour"),
        "avg_duration_min",
        "avg_speed_kmh",
    )


def yellow_green_daily_zone(yellow_zoned: DataFrame, green_zoned: DataFrame) -> DataFrame:
    """Yellow against green trips and revenue per pickup zone and day, with the green share.

    The two services are stacked and aggregated once, which needs no join.
    """
    cols = ["dt", "zone_id", "total_amount"]
    both = yellow_zoned.select(*cols, F.lit(True).alias("_yellow")).unionByName(
        green_zoned.select(*cols, F.lit(False).alias("_yellow"))
    )
    y = F.col("_yellow")
    agg = both.groupBy("dt", "zone_id").agg(
        F.count_if(y).alias("yellow_count"),
        F.count_if(~y).alias("green_count"),
        F.coalesce(F.sum(F.when(y, F.col("total_amount"))), F.lit(0.0)).alias("yellow_revenue"),
        F.coalesce(F.sum(F.when(~y, F.col("total_amount"))), F.lit(0.0)).alias("green_revenue"),
    )
    return agg.select(
        "dt",
        "zone_id",
        "yellow_count",
        "green_count",
        (F.col("green_count").cast(T.DoubleType()) / (F.col("yellow_count") + F.col("green_count"))).alias("green_share"),
        "yellow_revenue",
        "green_revenue",
    )


def zone_monthly_summary(enriched: DataFrame) -> DataFrame:
    """One row per pickup zone: trips, active days, exact p50/p95 duration, speed, revenue, cash share."""
    keys = ["zone_id", "borough", "zone_name"]
    return exact_percentiles(
        enriched,
        keys,
        "duration_min",
        {"p50_duration_min": 0.5, "p95_duration_min": 0.95},
        parts=[
            F.collect_set("dt").alias("_days"),
            F.sum("speed_kmh").alias("_speed"),
            F.sum("total_amount").alias("_revenue"),
            (cash_share() * trip_count()).alias("_cash"),
        ],
        totals=[
            F.sum("_cnt").alias("trips"),
            F.size(F.array_distinct(F.flatten(F.collect_list("_days")))).cast(T.LongType()).alias("active_days"),
            (F.sum("_speed") / F.sum("_cnt")).alias("avg_speed_kmh"),
            F.sum("_revenue").alias("revenue_usd"),
            (F.sum("_cash") / F.sum("_cnt")).alias("cash_share"),
        ],
    ).select(
        *keys, "trips", "active_days", "p50_duration_min", "p95_duration_min", "avg_speed_kmh", "revenue_usd", "cash_share"
    )


def weather_gap_hours(clean: DataFrame, weather: DataFrame) -> DataFrame:
    """Hours with clean trips but no usable weather: no row ('missing') or a NULL reading."""
    per_hour = clean.groupBy(hour_bucket("pickup_ts").alias("pickup_hour")).agg(trip_count().alias("trips"))
    w = weather.select("pickup_hour", "temp_c", "precip_mm", F.lit(True).alias("_has_row"))
    joined = per_hour.join(small_side(w), "pickup_hour", "left")
    gap = F.when(F.col("_has_row").isNull(), F.lit("missing")).when(
        F.col("temp_c").isNull() | F.col("precip_mm").isNull(), F.lit("null_reading")
    )
    return joined.select("pickup_hour", gap.alias("gap"), "trips").where(F.col("gap").isNotNull())


def borough_speed_by_hour(enriched: DataFrame) -> DataFrame:
    """Mean speed, duration and distance per borough, weekday/weekend and hour of day."""
    return enriched.groupBy(
        "borough", day_type("dt").alias("day_type"), F.hour("pickup_hour").cast(T.IntegerType()).alias("hour_of_day")
    ).agg(
        trip_count().alias("trips"),
        F.avg("speed_kmh").alias("avg_speed_kmh"),
        F.avg("duration_min").alias("avg_duration_min"),
        F.avg("trip_miles").alias("avg_trip_miles"),
    )


def zone_daily_share(hourly: DataFrame) -> DataFrame:
    """Each zone's share of the day's trips and revenue."""
    daily = hourly.groupBy("dt", "zone_id").agg(
        F.sum("trips_cnt").cast(T.LongType()).alias("trips_day"), F.sum("revenue_usd").alias("revenue_day")
    )
    w = Window.partitionBy("dt")
    day_revenue = F.sum("revenue_day").over(w)
    return daily.select(
        "dt",
        "zone_id",
        "trips_day",
        (F.col("trips_day").cast(T.DoubleType()) / F.sum("trips_day").over(w)).alias("trip_share"),
        "revenue_day",
        F.when(day_revenue != 0, F.col("revenue_day") / day_revenue).alias("revenue_share"),
    )


def city_hourly_demand_weather(clean: DataFrame, weather_raw: DataFrame, period: Period) -> DataFrame:
    """Every hour of the period with city-wide trips, mean duration and revenue beside the weather."""
    per_hour = clean.groupBy(hour_bucket("pickup_ts").alias("pickup_hour")).agg(
        trip_count().alias("_trips"),
        F.avg("duration_min").alias("avg_duration_min"),
        F.sum("total_amount").alias("_revenue"),
    )
    hours = hour_grid(clean.sparkSession, period)
    readings = weather_raw.select(
        F.col("time").cast(T.TimestampType()).alias("pickup_hour"),
        F.col("temperature").try_cast(T.DoubleType()).alias("temp_c"),
        F.col("amount_of_precipitation").try_cast(T.DoubleType()).alias("precip_mm"),
        F.col("humidity").try_cast(T.DoubleType()).alias("humidity"),
    )
    joined = hours.join(per_hour, "pickup_hour", "left").join(small_side(readings), "pickup_hour", "left")
    return joined.select(
        "pickup_hour",
        F.coalesce("_trips", F.lit(0)).cast(T.LongType()).alias("trips"),
        "avg_duration_min",
        F.coalesce("_revenue", F.lit(0.0)).alias("revenue_usd"),
        "temp_c",
        "precip_mm",
        "humidity",
    )


def top_routes_daily(clean_with_dt: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup-to-drop-off pairs per day, ties kept, with zone names."""
    pairs = (
        clean_with_dt.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
        .groupBy("dt", "pu_location_id", "do_location_id")
        .agg(trip_count().alias("trips"), F.avg("duration_min").alias("avg_duration_min"))
    )
    w = Window.partitionBy("dt").orderBy(F.desc("trips"))
    top = pairs.withColumn("rank", F.rank().over(w).cast(T.IntegerType())).where(F.col("rank") <= F.lit(k))
    named = zone_of(zone_of(top, zones, "pu_location_id", "pu_"), zones, "do_location_id", "do_")
    return named.select(
        "dt", "pu_location_id", "do_location_id", "pu_zone_name", "do_zone_name", "trips", "avg_duration_min", "rank"
    )


def demand_spike_hours(hourly: DataFrame, period: Period, sigmas: int = 3, min_trips: int = 5) -> DataFrame:
    """Zone-hours whose count is far above the zone's usual count for that hour of the week.

    The usual count of a zone-hour comes from the *other* weeks of the period
    at the same weekday and hour, empty hours counting as zero: their mean
    (``expected_trips``) and population standard deviation.  Leaving the hour
    itself out is what makes a spike detectable: a month holds only four or
    five hours per weekday-hour, and no value can lie more than sqrt(n - 1) <= 2
    population standard deviations above the mean of a set of n values it
    belongs to, so a rule on the joint statistics could never fire.

    Flagged: at least ``min_trips`` trips and more than the other weeks' mean
    plus ``sigmas`` deviations.  ``z_score`` is (trips_cnt - expected) /
    deviation, NULL when the other weeks did not vary.  Each window holds the
    four or five rows of one zone and weekday-hour.
    """
    dense = dense_zone_hours(hourly, period).withColumn("_dow", iso_day_of_week("pickup_hour")).withColumn(
        "_hod", F.hour("pickup_hour")
    )
    w = Window.partitionBy("zone_id", "_dow", "_hod")
    x = F.col("trips_cnt").cast(T.DoubleType())
    scored = dense.select(
        "zone_id",
        "pickup_hour",
        "trips_cnt",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.sum(x).over(w).alias("_s"),
        F.sum(x * x).over(w).alias("_q"),
    ).where(F.col("_n") > 1)
    # In whole numbers, so that a count equal to the limit is never returned:
    # x > m + k * sd  <=>  (n * x - sum) > 0 and its square > k * k * (n * squares - sum * sum), over the n others.
    n = F.col("_n") - 1
    count = F.col("trips_cnt")
    rest, squares = F.col("_s").cast("long") - count, F.col("_q").cast("long") - count * count
    above, spread = n * count - rest, n * squares - rest * rest
    others = (F.col("_n") - 1).cast(T.DoubleType())
    mean_o = (F.col("_s") - x) / others
    loo = scored.withColumn("expected_trips", mean_o)
    var_o = (F.col("_q") - x * x) / others - F.col("expected_trips") * F.col("expected_trips")
    loo = loo.withColumn("_sd", F.sqrt(F.greatest(var_o, F.lit(0.0)))).withColumn("_varies", spread > 0)
    spikes = loo.where(
        (F.col("trips_cnt") >= F.lit(min_trips))
        & (above > 0)
        & (above * above > F.lit(sigmas * sigmas) * spread)
    )
    return spikes.select(
        "zone_id",
        "pickup_hour",
        "trips_cnt",
        "expected_trips",
        F.when(F.col("_varies"), (x - F.col("expected_trips")) / F.col("_sd")).alias("z_score"),
    )


def weekday_weekend_duration(enriched: DataFrame) -> DataFrame:
    """Mean and exact median duration per borough on weekdays and weekends."""
    typed = enriched.withColumn("day_type", day_type("dt"))
    mean = F.sum(F.col("duration_min") * F.col("_cnt")) / F.sum("_cnt")
    return exact_percentiles(
        typed, ["borough", "day_type"], "duration_min", {"p50_duration_min": 0.5}, "trips", totals=[mean.alias("avg_duration_min")]
    ).select("borough", "day_type", "trips", "avg_duration_min", "p50_duration_min")


def borough_hourly_metrics(enriched: DataFrame) -> DataFrame:
    """Hourly metrics rolled up to borough, means taken over trips."""
    return enriched.groupBy("borough", "pickup_hour").agg(
        trip_count().alias("trips_cnt"),
        F.avg("duration_min").alias("avg_duration_min"),
        F.avg("speed_kmh").alias("avg_speed_kmh"),
        F.sum("total_amount").alias("revenue_usd"),
        cash_share().alias("cash_share"),
        F.countDistinct("zone_id").alias("zones"),
    )


def approx_distinct_routes_daily(clean_with_dt: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and HyperLogLog estimates of distinct routes and pickup zones per day.

    ``rsd`` is the sketch's relative standard deviation; the estimates are
    mergeable partial aggregates, so the cost stays one pass at any size.
    """
    pu, do = F.col("pu_location_id"), F.col("do_location_id")
    route = F.when(pu.isNotNull() & do.isNotNull(), F.struct(pu, do))
    return clean_with_dt.groupBy("dt").agg(
        trip_count().alias("trips"),
        F.approx_count_distinct(route, rsd).alias("distinct_routes"),
        F.approx_count_distinct(pu, rsd).alias("distinct_pickup_zones"),
    )


def approx_duration_quantiles_daily(clean_with_dt: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact trips and approximate p50/p90/p99 duration per day from one mergeable sketch.

    The rank error is at most about n / ``accuracy``.
    """
    agg = clean_with_dt.groupBy("dt").agg(
        trip_count().alias("trips"),
        F.percentile_approx("duration_min", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "dt",
        "trips",
        F.col("_q")[0].alias("p50_duration_min"),
        F.col("_q")[1].alias("p90_duration_min"),
        F.col("_q")[2].alias("p99_duration_min"),
    )


def airport_trips_daily(clean_with_dt: DataFrame, airports: DataFrame) -> DataFrame:
    """Trips from and to each airport per day, with mean duration, distance and fare.

    ``airports`` has one row per airport (``airport_id``, ``airport_name``).  A trip between two airports
    counts at both, and one within an airport once in each direction.  ``flat_rate_share`` is the share of
    trips charged the airport flat fare, rate code 2.
    """
    ends = F.array(
        F.struct(F.lit("from").alias("direction"), F.col("pu_location_id").alias("airport_id")),
        F.struct(F.lit("to").alias("direction"), F.col("do_location_id").alias("airport_id")),
    )
    flat = F.when(F.col("RatecodeID") == 2, 1.0).otherwise(0.0)
    return (
        clean_with_dt.select("dt", "duration_min", "trip_miles", "fare_amount", flat.alias("flat"), F.inline(ends))
        .join(small_side(airports), "airport_id")
        .groupBy("dt", "airport_id", "direction", "airport_name")
        .agg(
            trip_count().alias("trips"),
            F.avg("duration_min").alias("avg_duration_min"),
            F.avg("trip_miles").alias("avg_trip_miles"),
            F.avg("fare_amount").alias("avg_fare_usd"),
            F.avg("flat").alias("flat_rate_share"),
        )
    )
